"""Approximate nearest neighbours by inner product using an LSH Forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree hashes vectors with random hyperplanes and is stored as a sorted array of those hashes,
so a subtree is a contiguous range. A query descends to its longest matching prefix in each tree,
then ascends all trees synchronously, computing exact scores for the new candidates at each level.

The search uses the stopping criterion of Aumüller et al. (ESA 2019): it ends once a vector as near as
the current k-th best would have been found with the target probability. The recall guarantee therefore
holds on any data; only the fraction of vectors scored depends on how well they cluster.

Vectors are hash-partitioned by id into shards of bounded size, each with its own forest, so duplicate
vectors do not cause skew. Query blocks search the shards in rounds of increasing size. Top scores
from earlier rounds set a threshold that stops later searches sooner and prunes their results.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.workers import prepare_workers
from pitwall.operators.dedupe import first_per_key
from pitwall.runtime.scratch import materialize, materialize_with_metrics

HASH_BITS = 32

_ROW_BITS = 21
_MIN_BLOCK_SIZE = 64
_WAVE_GROWTH_FACTOR = 8
_COGROUP_KEYS = ("shard", "block", "size")
_VECTORS_PER_BATCH = 256
_NEIGHBOUR_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class ForestSettings:
    """Each true neighbour is found with a probability of at least ``recall``. More ``trees`` mean fewer candidates.

    A task holds about ``shard_rows`` vectors, with 8 bytes of index per vector per tree, and ``block_rows`` queries.
    """

    trees: int = 128
    recall: float = 0.92
    shard_rows: int = 32_768
    block_rows: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if self.trees > 1 << (62 - HASH_BITS - _ROW_BITS) or self.shard_rows > 1 << (
            _ROW_BITS - 1
        ):
            raise ValueError(
                "The numbers of a tree and of a row must fit into one 64-bit key beside the hash string."
            )


def find_nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    inner product in double precision, with ties broken by the smaller ``vec_id``. Candidates must have
    the query's dimension and a different id; if there are fewer than ``k``, all are returned.

    Rows with a null id are ignored, as are vectors that are null, all zero, or contain a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    return _search_shards(
        queries_df, vectors_df, k, settings, partial(Forest, settings=settings)
    )


def measure_recall(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> float | None:
    """Return the forest's recall@k against a brute-force search, or ``None`` if there are no true neighbours."""
    join_keys = ["query_id", "vec_id"]
    approx_df = find_nearest_neighbours(queries_df, vectors_df, k, settings).select(
        *join_keys, F.lit(1).alias("found")
    )
    exact_df = _search_shards(queries_df, vectors_df, k, settings, _BruteForceIndex)
    return (
        exact_df.join(approx_df, join_keys, "left")
        .agg(F.avg(F.zeroifnull("found")))
        .first()[0]
    )


def _search_shards(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int,
    settings: ForestSettings,
    build_index: Callable[[np.ndarray, np.ndarray], "Forest | _Exhaustive"],
) -> DataFrame:
    spark = vectors_df.sparkSession
    queries_df, query_metrics = materialize_with_metrics(
        _prepare_vectors(queries_df), size=F.count("*")
    )
    vectors_df, vector_metrics = materialize_with_metrics(
        _prepare_vectors(vectors_df), size=F.count("*")
    )
    num_shards = max(1, math.ceil(vector_metrics["size"] / settings.shard_rows))
    prepare_workers(spark)

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not query_block.num_rows or not shard.num_rows:
            return _NEIGHBOUR_SCHEMA.empty_table()
        index = build_index(*_to_numpy(shard))
        query_ids, query_vectors = _to_numpy(query_block)
        ids, scores, _ = zip(
            *map(
                index.search,
                query_vectors,
                repeat(k),
                query_ids,
                query_block["floor"].to_numpy(),
            )
        )
        return pa.table(
            [
                np.repeat(query_ids, list(map(len, ids))),
                np.hstack(ids),
                np.hstack(scores),
            ],
            _NEIGHBOUR_SCHEMA,
        )

    def run_search_round(shard_ids: range, round_queries_df: DataFrame) -> DataFrame:
        """Search the given shards. Compute cost dominates I/O, so partition by workload rather than data size."""
        min_blocks = min(
            math.ceil(spark.sparkContext.defaultParallelism / len(shard_ids)),
            query_metrics["size"] // _MIN_BLOCK_SIZE,
        )
        block_ids = range(
            max(1, min_blocks, math.ceil(query_metrics["size"] / settings.block_rows))
        )
        num_partitions = min(
            4 * len(shard_ids) * len(block_ids),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        )
        sharded_df = vectors_df.withColumn(
            "shard", _hash_partition_id(num_shards)
        ).filter(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        cogroup_inputs = (
            round_queries_df.withColumn(
                "block", _hash_partition_id(len(block_ids))
            ).withColumn("shard", _explode_partition_ids(shard_ids)),
            sharded_df.withColumn("block", _explode_partition_ids(block_ids)),
        )
        left, right = (
            df.repartition(num_partitions, *_COGROUP_KEYS).groupBy(*_COGROUP_KEYS)
            for df in cogroup_inputs
        )
        return left.cogroup(right).applyInArrow(
            search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
        )

    shards_searched = min(_WAVE_GROWTH_FACTOR, num_shards)
    top_k_df = _rank_top_k(
        run_search_round(
            range(shards_searched), queries_df.withColumn("floor", F.lit(-math.inf))
        ),
        k,
    )
    while shards_searched < num_shards:
        top_k_df, shard_ids = materialize(top_k_df), range(
            shards_searched, min(shards_searched * _WAVE_GROWTH_FACTOR, num_shards)
        )
        thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        round_queries_df = queries_df.join(thresholds_df, "vec_id", "left").fillna(
            {"floor": -math.inf}
        )
        top_k_df = _rank_top_k(
            top_k_df.drop("rank").union(run_search_round(shard_ids, round_queries_df)),
            k,
        )
        shards_searched = shard_ids.stop
    return top_k_df


def _prepare_vectors(vectors_df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = vectors_df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    deduped_df = first_per_key(
        valid_df.select(F.col("vec_id").cast("bigint"), "embedding"),
        ["vec_id"],
        "embedding",
    )
    return deduped_df.withColumn("size", F.size("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(partition_ids: range) -> Column:
    return F.explode(F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1])))


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(float).reshape(table.num_rows, -1)


class SearchResult(NamedTuple):
    """Neighbour ids and scores, nearest first, and the number of candidates ``scored``."""

    ids: np.ndarray
    scores: np.ndarray
    scored: int


class Forest:
    """LSH Forest index for one shard, stored as a single sorted array of packed (tree, hash, row) keys."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, settings: ForestSettings):
        self.ids = ids
        self.vectors = vectors
        self.settings = settings
        norms = np.linalg.norm(vectors, axis=1)
        self.shortest = norms.min()
        self.longest = norms.max()
        rng = np.random.default_rng(settings.seed)
        self.planes = rng.standard_normal(
            (vectors.shape[1], settings.trees * HASH_BITS), np.float32
        )

        keys = np.repeat(np.arange(len(vectors)), settings.trees).reshape(
            len(vectors), -1
        )
        for start in range(0, len(vectors), _VECTORS_PER_BATCH):
            keys[start : start + _VECTORS_PER_BATCH] |= self._keys(
                vectors[start : start + _VECTORS_PER_BATCH]
            )
        self.keys = keys.ravel()
        self.keys.sort()

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        scaled_vectors = (vectors / np.abs(vectors).max(axis=-1, keepdims=True)).astype(
            np.float32
        )
        hashes = np.packbits(scaled_vectors @ self.planes > 0, axis=-1).view(">u4")
        return (np.arange(self.settings.trees) << HASH_BITS | hashes) << _ROW_BITS

    def search(
        self, query: np.ndarray, k: int, query_id: int, min_score: float = -math.inf
    ) -> SearchResult:
        """Return up to ``k`` approximate nearest neighbours that score at least ``min_score``."""
        query_keys = self._keys(query)
        prev_starts = prev_ends = np.searchsorted(self.keys, query_keys)
        adjacent_keys = self.keys[
            np.clip([prev_starts - 1, prev_starts], 0, len(self.keys) - 1)
        ]
        max_prefix_length = max(
            HASH_BITS
            - int((adjacent_keys ^ query_keys).min() >> _ROW_BITS).bit_length(),
            0,
        )

        seen = self.ids == query_id
        query_norm = np.linalg.norm(query)
        ids = self.ids[:0]
        scores = np.empty(0)
        num_scored = 0
        for depth in range(max_prefix_length, -1, -1):
            subtree_span = 1 << (HASH_BITS - depth + _ROW_BITS)
            starts, ends = np.searchsorted(
                self.keys,
                [
                    query_keys & -subtree_span,
                    (query_keys & -subtree_span) + subtree_span,
                ],
            )
            candidates = (
                self.keys[
                    _concat_ranges(
                        np.append(starts, prev_ends), np.append(prev_starts, ends)
                    )
                ]
                & (1 << _ROW_BITS) - 1
            )
            prev_starts, prev_ends = starts, ends
            if len(candidates := _deduplicate_sorted(candidates[~seen[candidates]])):
                seen[candidates], num_scored = True, num_scored + len(candidates)
                new_scores = np.einsum(
                    "ij,j->i", self.vectors.take(candidates, axis=0), query
                )
                ids, scores = _select_top_k(
                    np.append(ids, self.ids[candidates]),
                    np.append(scores, new_scores),
                    k,
                    min_score,
                )
            threshold = scores[-1] if len(ids) == k else min_score
            if self._chance_seen(threshold / query_norm, depth) >= self.settings.recall:
                break
        return SearchResult(ids, scores, num_scored)

    def _chance_seen(self, projection: float, depth: int) -> float:
        """Return a lower bound on the collision probability for a vector with this projection onto the query.

        A collision means sharing a ``depth``-bit hash prefix with the query in at least one tree.
        """
        cosine = projection / (self.longest if projection > 0 else self.shortest)
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** self.settings.trees


@dataclass
class _BruteForceIndex:
    """Exact index that scores every vector, with the same search interface as :class:`Forest`."""

    ids: np.ndarray
    vectors: np.ndarray

    def search(
        self, query: np.ndarray, k: int, query_id: int, min_score: float
    ) -> SearchResult:
        is_candidate = self.ids != query_id
        scores = np.einsum("ij,j->i", self.vectors, query)
        return SearchResult(
            *_select_top_k(self.ids[is_candidate], scores[is_candidate], k, min_score),
            len(scores),
        )


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(ends - sizes.cumsum(), sizes)


def _deduplicate_sorted(indices: np.ndarray) -> np.ndarray:
    indices = np.sort(indices)
    return np.append(indices[:1], indices[1:][indices[1:] != indices[:-1]])


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int, min_score: float
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        min_score = max(min_score, np.partition(scores, -k)[-k])
    ids = ids[scores >= min_score]
    scores = scores[scores >= min_score]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
