import math
import random
from collections import Counter
from fractions import Fraction

from pitwall.llm import queries
from pitwall.llm.token_counts import LengthHistogram
from tests.llm.corpora import documents, read_sample_rows, with_colliding_columns
from tests.support.archives import sample_archive
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df


def test_job_matches_per_document_tokenization(spark, encode):
    lengths = [
        len(encode(doc["text"])) for doc in read_sample_rows("sf0.01", "documents")
    ]
    expected = [
        (
            length,
            count,
            sum(other <= length for other in lengths) / len(lengths),
            sum(min(n, length) for n in lengths),
        )
        for length, count in Counter(lengths).items()
    ]
    histogram_df = queries.token_length_histogram(spark, sample_archive("sf0.01"))
    assert_same_rows(
        histogram_df.select("length", "documents", "quantile", "truncated_tokens"),
        expected,
    )


def test_computes_quantiles_and_truncation_stats_across_blocks(cluster):
    rng = random.Random(4)
    lengths = sorted(
        [7] * 300 + [int(rng.lognormvariate(8, 2)) + 2 for _ in range(700)]
    )
    histogram = LengthHistogram.of_lengths(create_df(cluster, "n INT", zip(lengths)))
    assert_same_rows(histogram.totals(), [(1000, sum(lengths))])

    probabilities = [0, 0.001, 0.07, 0.3, 0.5, 0.999, 1]
    ranks = [max(math.ceil(Fraction(str(p)) * 1000), 1) for p in probabilities]
    assert_same_rows(
        histogram.quantiles(probabilities),
        [(p, lengths[rank - 1]) for p, rank in zip(probabilities, ranks)],
    )

    limits = [0, 1, 6, 7, 8, 2048, 16_384, 100_000, lengths[-1], 10**10]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected = [
        (
            limit,
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
            sum(n > limit for n in lengths),
        )
        for limit in limits
    ]
    assert_same_rows(histogram.truncated(limits), expected)


def test_handles_edge_case_rows(cluster, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "word"),
        (3, "word"),
        (3, "word"),
        (4, " word" * 2_000_000),
        (5, "word"),
    ]
    docs_df = with_colliding_columns(documents(cluster, rows)).coalesce(1)
    histogram_df = LengthHistogram.of_documents(docs_df, tokenizer).table
    assert_same_rows(
        histogram_df.select("length", "documents"), [(0, 2), (1, 4), (2_000_000, 1)]
    )
    empty_histogram = LengthHistogram.of_documents(docs_df.limit(0), tokenizer)
    assert (
        empty_histogram.totals().isEmpty()
        and empty_histogram.quantiles([0.5]).isEmpty()
        and empty_histogram.truncated([9]).isEmpty()
    )
