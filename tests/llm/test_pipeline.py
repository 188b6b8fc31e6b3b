import random
from collections import Counter

import pytest

import corpus_pipeline
from pitwall.llm.corpus import DOCUMENT_COLUMNS
from pitwall.runtime.scratch import materialize
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    collect_rows,
    with_colliding_columns,
    write_corpus,
)

FOOTER = "ka lo mi page {} sa po"
CLEAN_DOC_IDS = range(120)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    languages = [*SYLLABLES] * 40
    clean_rows = [
        (
            n,
            f"{generate_text(rng, 300, languages[n])}\n{FOOTER.format(n)}",
            languages[n],
            "hot" if n % 5 else "small",
        )
        for n in CLEAN_DOC_IDS
    ]
    long_text = generate_text(rng, 60_000, "bb")
    edge_case_rows = [
        (200, None, "aa"),
        (201, ""),
        (202, "12 34"),
        (203, "Привет мир"),
        (204, FOOTER.format(204)),
    ]
    duplicate_rows = [
        (300, clean_rows[7][1], None),
        (301, long_text),
        (302, f"{long_text} ei"),
        (303, long_text),
        (303, long_text),
    ]
    return [
        *clean_rows,
        *edge_case_rows,
        *duplicate_rows,
        (None, generate_text(rng, 50, "cc")),
    ]


@pytest.fixture(scope="module")
def outputs(cluster, rows):
    """Run the stages in sequence, adding colliding columns to each input, and return the output rows by stage."""
    docs_df = documents(cluster, rows)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(cluster, with_colliding_columns(docs_df), "unused"))
        rows_by_stage[name] = collect_rows(docs_df)
    return rows_by_stage


def count_ids_after_stage(outputs, stage):
    return Counter(row["doc_id"] for row in outputs[stage])


def test_each_filter_drops_expected_rows_and_keeps_clean_documents(outputs):
    assert count_ids_after_stage(outputs, "language_id") == Counter(
        [*CLEAN_DOC_IDS, 204, 300, 301, 302, 303, 303, None]
    )
    assert count_ids_after_stage(outputs, "line_dedup") == Counter(
        [*CLEAN_DOC_IDS, 300, 301, 302, 303, 303, None]
    )
    assert count_ids_after_stage(outputs, "simhash_near_dedup") == Counter(
        [*CLEAN_DOC_IDS, 301, None]
    )
    assert all(
        tuple(outputs[name][0]) == DOCUMENT_COLUMNS
        for name, _ in corpus_pipeline.STAGES[:-1]
    )


def test_languages_and_texts_are_corrected(outputs):
    docs_by_id = {row["doc_id"]: row for row in outputs["line_dedup"]}
    assert (docs_by_id[301]["lang"], docs_by_id[None]["lang"]) == ("bb", "cc")
    assert [doc_id for doc_id, doc in docs_by_id.items() if "page" in doc["text"]] == [
        0
    ]
    assert all(doc["n_chars"] == len(doc["text"]) for doc in docs_by_id.values())


def test_mixing_favours_small_source_and_sampled_documents_are_packed(outputs, encode):
    source_counts = Counter(row["source"] for row in outputs["mixing"])
    assert (
        source_counts["small"] / 24 > source_counts["hot"] / 96 > 0
        and max(count_ids_after_stage(outputs, "mixing").values()) == 1
    )
    packed_lengths = Counter()
    for segment in outputs["packing"]:
        packed_lengths[segment["doc_id"]] += segment["length"]
    assert packed_lengths == {
        row["doc_id"]: len(encode(row["text"])) + 1 for row in outputs["mixing"]
    }


@pytest.mark.parametrize(
    ("stage", "left"), list(zip(dict(corpus_pipeline.STAGES).values(), (0, 4, 1, 0, 4)))
)
def test_every_stage_handles_null_rows(spark, stage, left):
    assert (
        stage(
            spark,
            documents(spark, [(None, None), (1, None), (2, ""), (2, "")]),
            "unused",
        ).count()
        == left
    )


def test_run_chains_stages(spark, rows, outputs, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[dict(zip(DOCUMENT_COLUMNS, row)) for row in rows]
    )
    assert sorted(
        map(repr, collect_rows(corpus_pipeline.run(spark, corpus_dir)))
    ) == sorted(map(repr, outputs["packing"]))


def test_checkpointed_run_produces_same_output_and_reuses_checkpoints(
    spark, rows, outputs, tmp_path
):
    corpus_dir = write_corpus(
        tmp_path, documents=[dict(zip(DOCUMENT_COLUMNS, row)) for row in rows]
    )
    first_df, second_df = (
        corpus_pipeline.run_with_checkpoints(
            spark, corpus_dir, str(tmp_path / "built")
        )["packing"]
        for _ in range(2)
    )
    assert sorted(map(repr, collect_rows(first_df))) == sorted(
        map(repr, outputs["packing"])
    )
    assert sorted(second_df.inputFiles()) == sorted(first_df.inputFiles())


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
