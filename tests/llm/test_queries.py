"""Test that every job runs on an empty corpus and on one where all columns except the IDs are null."""

import pytest

from pitwall.llm import queries
from tests.llm.corpora import write_corpus
from tests.support.compare import JobRuns

EXPECTED_ROWS_FOR_TWO_BLANK_DOCS = {
    queries.personal_data: 2,
    queries.nearest_embeddings: 0,
    queries.near_duplicates: 2,
    queries.source_mixture: 2,
    queries.toxicity_scores: 2,
    queries.document_languages: 2,
    queries.texts_without_boilerplate: 2,
    queries.token_length_histogram: 1,
    queries.packed_documents: 2,
    queries.packed_instructions: 0,
}
ID_COLUMNS = {
    "documents": "doc_id",
    "labels": "doc_id",
    "embeddings": "vec_id",
    "conversations": "conv_id",
}


@pytest.mark.parametrize("rows", [0, 2])
def test_jobs_handle_empty_and_id_only_tables(spark, tmp_path, rows):
    tables = {
        name: [{column: row_id} for row_id in range(rows)]
        for name, column in ID_COLUMNS.items()
    }
    runs = JobRuns(
        spark, {}, write_corpus(tmp_path, **tables), EXPECTED_ROWS_FOR_TWO_BLANK_DOCS
    )
    for job, expected in EXPECTED_ROWS_FOR_TWO_BLANK_DOCS.items():
        assert runs[job].num_rows == min(rows, expected), job.__name__
