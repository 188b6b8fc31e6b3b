import pytest
from pyspark.sql import functions as F

from pitwall.llm.stages import compute_stage_funnel, run_stages
from tests.llm.corpora import write_corpus
from tests.support.compare import assert_same_rows

ROWS = [
    {"doc_id": 1, "text": "ka lo", "source": "web"},
    {"doc_id": 2},
    {"doc_id": 3, "text": "mi", "source": "web"},
]


def filters(started_stages, **conditions):
    """Build one filter stage per condition. Each appends its name to `started_stages` when called."""

    def make_stage(name):
        return lambda spark, docs_df, corpus_dir: started_stages.append(
            name
        ) or docs_df.filter(conditions[name])

    return [(name, make_stage(name)) for name in conditions]


def test_run_resumes_after_last_completed_stage(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=ROWS)
    output_dir = str(tmp_path / "out")
    started_stages = []
    with pytest.raises(Exception, match="lost"):
        run_stages(
            spark,
            filters(
                started_stages,
                first="doc_id < 3",
                second=F.isnull(F.raise_error("lost")),
            ),
            corpus_dir,
            output_dir,
        )
    results = run_stages(
        spark,
        filters(started_stages, first="doc_id < 3", second="doc_id < 2"),
        corpus_dir,
        output_dir,
    )

    assert started_stages == ["first", "second", "second"]
    expected = [
        (0, "documents", "web", 2, 7),
        (0, "documents", None, 1, 0),
        (1, "first", "web", 1, 5),
    ]
    assert_same_rows(
        compute_stage_funnel(results),
        [*expected, (1, "first", None, 1, 0), (2, "second", "web", 1, 5)],
    )


def test_stage_reruns_when_input_changes_and_allows_empty_output(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=ROWS)
    output_dir = str(tmp_path / "out")
    started_stages = []
    run_stages(spark, filters(started_stages, last="true"), corpus_dir, output_dir)
    for _ in range(2):
        assert run_stages(
            spark,
            filters(started_stages, added="false", last="true"),
            corpus_dir,
            output_dir,
        )["last"].isEmpty()
    assert started_stages == ["last", "added", "last"]
