import random
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import queries
from pitwall.llm.mixing import Margin, fit_mixture, rake, allocate_with_caps
from pitwall.llm.topics import classify_topic_by_keywords
from tests.llm.corpora import documents, collect_rows, with_colliding_columns
from tests.support.archives import sample_archive
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, topic STRING, tokens INT"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"sport": 0.5, "law": 0.5},
}
MARGINS = [Margin(*target) for target in TARGETS.items()]


@pytest.fixture(scope="module")
def corpus(cluster):
    """Build a corpus with a dominant source, correlated columns and a source excluded from the targets."""
    rng = random.Random(1)

    def generate_document(doc_id):
        source = rng.choices(["web", "books", None, "spam"], [12, 3, 3, 2])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.5) else "de"
        topic = "sport" if rng.random() < (0.7 if lang == "en" else 0.4) else "law"
        return (
            doc_id,
            source,
            lang,
            topic,
            rng.randint(1, 200 if source == "books" else 100),
        )

    return create_df(cluster, SCHEMA, list(map(generate_document, range(30_000))))


def compute_token_shares(rows, column, weight_fn):
    token_counts = Counter()
    for row in rows:
        token_counts[row[column]] += row["tokens"] * weight_fn(row)
    return {
        value: count / token_counts.total()
        for value, count in token_counts.items()
        if count
    }


def index_metrics(df):
    """Return each metric keyed by the row's first two values and the metric's column name."""
    return {
        (*row[:2], name): row[name] for row in df.collect() for name in df.columns[2:]
    }


@pytest.mark.parametrize(("size", "max_copies"), [(0.5, 1), (2.0, 4)])
def test_margins_match_targets_in_expectation_and_approximately_in_sample(
    corpus, size, max_copies
):
    mixture = fit_mixture(corpus, MARGINS, size, max_copies)
    rows_with_rates = collect_rows(mixture.draw(corpus))
    sampled_rows = collect_rows(mixture.sample(corpus))
    for column, target in TARGETS.items():
        assert compute_token_shares(
            rows_with_rates, column, lambda row: row["rate"]
        ) == pytest.approx(target, abs=1e-6)
        assert compute_token_shares(
            sampled_rows, column, lambda row: 1
        ) == pytest.approx(target, abs=0.015)
    assert sum(row["tokens"] for row in sampled_rows) == pytest.approx(
        size * sum(row["tokens"] for row in rows_with_rates), rel=0.02
    )
    assert max(row["copy"] for row in sampled_rows) <= max_copies
    assert all(
        row["expected"] == pytest.approx(row["target"])
        for row in collect_rows(mixture.margins)
    )


def test_raking_preserves_odds_ratio():
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    rates = rake(
        np.array([40.0, 10, 20, 30]),
        codes,
        [np.array([10.0, 20]), np.array([15.0, 15])],
        np.inf,
    )
    assert rates[0] * rates[3] == pytest.approx(rates[1] * rates[2])


def test_allocation_redistributes_shortfall_of_capped_value():
    assert allocate_with_caps(
        90, np.array([1.0, 1, 2, 0]), np.array([15.0, 100, 100, 0])
    ).tolist() == [15, 25, 50, 0]


def test_report_shows_conflicting_targets(spark):
    docs_df = create_df(
        spark, SCHEMA, [(1, "web", "en", None, 100), (2, "books", "de", None, 100)]
    )
    margins = [Margin("source", {"web": 9, "books": 1}), Margin("lang", exponent=0)]
    report_df = fit_mixture(docs_df, margins, 0.5).margins.select(
        "value", "target", "expected"
    )
    assert_same_rows(
        report_df, [("web", 90, 50), ("books", 10, 50), ("en", 50, 50), ("de", 50, 50)]
    )


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    mixture = fit_mixture(corpus, MARGINS, 0.3)
    assert_same_rows(mixture.sample(corpus), mixture.sample(corpus.repartition(5)))
    assert (
        not mixture.sample(corpus).exceptAll(mixture.sample(corpus, seed=1)).isEmpty()
    )


def test_distributed_fit_matches_driver_fit(corpus):
    """Cover an excluded source, a null source and an undersized source whose cells reach the maximum rate."""
    margins = [Margin("source", TARGETS["source"]), Margin("lang", exponent=0.7)]
    driver_fit, distributed_fit = (
        fit_mixture(corpus, margins, 0.7, tolerance=0.01, max_fetched_cells=max_cells)
        for max_cells in (8, 7)
    )
    assert index_metrics(distributed_fit.rates) == pytest.approx(
        index_metrics(driver_fit.rates), rel=1e-9
    )
    report = index_metrics(distributed_fit.margins)
    assert report == pytest.approx(index_metrics(driver_fit.margins), rel=1e-9)
    assert report["source", None, "target"] == report["source", None, "available"]


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None, 10),
        (1, "a", "en", None, None),
        *[(2, "b", None, "law", 5)] * 2,
    ]
    docs_df = with_colliding_columns(create_df(spark, SCHEMA, rows))
    margins = [Margin(column, exponent=0) for column in TARGETS]
    result_df = fit_mixture(docs_df, margins, 1.0).draw(docs_df)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert_same_rows(
        result_df.select("doc_id", "copies"), [(None, 1), (1, 0), (2, 1), (2, 1)]
    )
    assert fit_mixture(docs_df.limit(0), margins, 0.5).sample(docs_df).isEmpty()


def test_assigns_topic_with_most_keyword_matches(spark):
    texts = [
        None,
        "nothing telling",
        "The LICENSE of this software server",
        "software licence",
        "Théorème!",
    ]
    topics_df = documents(spark, enumerate(texts)).select(
        classify_topic_by_keywords(spark)
    )
    assert [row[0] for row in topics_df.collect()] == [
        "general",
        "general",
        "computing",
        "computing",
        "science",
    ]


def test_job_downweights_dominant_language(spark):
    rows = collect_rows(queries.source_mixture(spark, sample_archive("sf0.01")))
    smoothed_weights = {
        lang: share**0.7
        for lang, share in compute_token_shares(rows, "lang", lambda row: 1).items()
    }
    expected = {
        lang: weight / sum(smoothed_weights.values())
        for lang, weight in smoothed_weights.items()
    }
    assert len(rows) == 1000 and compute_token_shares(
        rows, "lang", lambda row: row["rate"]
    ) == pytest.approx(expected, abs=1e-6)
