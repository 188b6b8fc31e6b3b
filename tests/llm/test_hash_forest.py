import math

import numpy as np
import pytest

from pitwall.llm import queries
from pitwall.llm.corpus import read_table
from pitwall.llm.hash_forest import (
    Forest,
    ForestSettings,
    measure_recall,
    find_nearest_neighbours,
)
from tests.llm.corpora import collect_rows, read_sample_rows, with_colliding_columns
from tests.support.archives import sample_archive
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def assert_nearest_neighbours(result_df, vectors, query_ids, k):
    """Assert that scores are exact, ranks follow scores and recall is at least 0.9. Return the recall."""
    rows_by_query = {query_id: [] for query_id in query_ids}
    for row in collect_rows(result_df.orderBy("query_id", "rank")):
        rows_by_query[row["query_id"]].append(row)
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert [row["score"] for row in rows] == pytest.approx(scores[ids], abs=1e-12)
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        hits += len(set(ids) & set(np.argsort(-scores.round(11), kind="stable")[:k]))
    recall = hits / len(rows_by_query) / k
    assert recall >= 0.9
    return recall


def test_recall_on_sample_data(spark):
    rows = sorted(
        read_sample_rows("sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    neighbours_df = queries.nearest_embeddings(spark, sample_archive("sf0.1"))
    recall = assert_nearest_neighbours(
        neighbours_df, vectors, range(0, len(rows), 20), 20
    )
    embeddings_df = read_table(spark, sample_archive("sf0.1"), "embeddings")
    assert measure_recall(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, 20
    ) == pytest.approx(recall)


def test_recall_across_shards_with_varying_norms_and_many_duplicates(cluster):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((3000, 12)) * rng.lognormal(0, 0.5, (3000, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    embeddings_df = create_df(cluster, VECTORS_SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 50 = 0"),
        embeddings_df,
        10,
        ForestSettings(shard_rows=300, block_rows=25),
    )
    assert_nearest_neighbours(
        neighbours_df, vectors.astype(float), range(0, 3000, 50), 10
    )


def test_search_scores_few_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((200, 32)), 50, axis=0
    ) + 0.3 * rng.standard_normal((10_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest(np.arange(len(vectors)), vectors, ForestSettings())
    for query_id in range(0, len(vectors), 500):
        ids, _, num_scored = forest.search(vectors[query_id], 10, query_id)
        assert set(ids // 50) == {query_id // 50} and num_scored < 200


def test_score_threshold_from_other_shards_stops_search_early():
    vectors = np.random.default_rng(3).standard_normal((5000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest(np.arange(len(vectors)), vectors, ForestSettings())
    unbounded, bounded = (
        forest.search(vectors[7], 10, -1, min_score) for min_score in (-math.inf, 0.8)
    )
    assert bounded.ids.tolist() == [7] and bounded.scored < unbounded.scored / 20


def test_breaks_ties_by_id_and_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [-1.0, 0.0]),
        (4, [9.0, 9.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [5.0, 5.0, 5.0],
    ]
    embeddings_df = with_colliding_columns(
        create_df(
            spark,
            VECTORS_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [7.0, 0.0])],
        )
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id = 1 OR vec_id >= 10"), embeddings_df, 20
    )
    assert_same_rows(neighbours_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)])
    assert find_nearest_neighbours(embeddings_df.limit(0), embeddings_df, 5).isEmpty()
    assert find_nearest_neighbours(embeddings_df, embeddings_df.limit(0), 5).isEmpty()
