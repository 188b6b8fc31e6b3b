"""Exact search for all pairs of 64-bit fingerprints within a Hamming radius, using a vantage-point tree.

A node splits fingerprints by their distance to its vantage point. By the triangle inequality, two
fingerprints within ``radius`` of each other differ by at most ``radius`` in that distance. The
inner branch extends ``radius`` beyond the node's threshold, so every pair falls within at least
one branch and no cross-branch comparisons are needed.

The top of the tree is fitted to a sample and partitions all fingerprints into overlapping shards.
A shard that is too large for one task is recursively repartitioned with its own subtree. Each
final shard is one group of a Spark shuffle and builds the rest of the tree locally. Sampling only
affects shard balance, not the resulting pairs.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import deterministic_uniform
from pitwall.llm.workers import prepare_workers
from pitwall.operators.components import component_labels
from pitwall.operators.joins import lookup_join
from pitwall.runtime.scratch import materialize, materialize_with_metrics

SHARD_SIZE = 8192
MAX_SHARD_SIZE = 1 << 22
SAMPLES_PER_SHARD = 32
MAX_SAMPLE = 1 << 17
MAX_EDGES_PER_TASK = 1 << 16

_LEAF_SIZE = 384
_VANTAGE_CANDIDATES = 6
_COMPARISONS_PER_BATCH = 1 << 20
_PARTS_OF_LARGEST_SHARD = 4
_SUBTREE_SAMPLE = 16 * SAMPLES_PER_SHARD
_PAIR_SCHEMA = "low BIGINT, high BIGINT"


def find_pairs_within_radius(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return the unique pairs of distinct values within ``radius``. ``fingerprints`` must have a single column."""
    return _search_shards(
        fingerprints, radius, shard_size, lambda pairs: np.unique(pairs, axis=1)
    ).distinct()


def find_fingerprint_components(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
) -> DataFrame:
    """Assign the same ``label`` to all fingerprints transitively connected by pairs within ``radius``.

    A ``node`` missing from the result is its own label. Each shard emits one edge per fingerprint
    instead of all pairs, so the output stays linear for dense clusters of near-duplicates. Spark
    contracts the graph until at most ``max_edges_per_task`` edges remain.
    """

    def label_edge_table(edges: pa.Table) -> pa.Table:
        return _pairs_to_table(
            spanning_links(np.stack([_to_uint64(column) for column in edges.columns]))
        )

    def label_in_single_task(edges: DataFrame) -> DataFrame:
        return edges.groupBy().applyInArrow(label_edge_table, _PAIR_SCHEMA)

    return component_labels(
        _search_shards(fingerprints, radius, shard_size, spanning_links),
        label_in_single_task,
        max_edges_per_task,
    )


def _search_shards(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int,
    reduce_pairs: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        pair_batches = [
            reduce_pairs(pairs)
            for pairs in iter_pairs_within_radius(
                np.unique(_to_uint64(shard["point"])), radius
            )
            if pairs.size
        ]
        return _pairs_to_table(
            reduce_pairs(np.hstack(pair_batches))
            if pair_batches
            else np.empty((2, 0), np.uint64)
        )

    shards = assign_overlapping_shards(
        fingerprints, radius, shard_size, max(shard_size, MAX_SHARD_SIZE)
    )
    return shards.groupBy("shard").applyInArrow(search_shard, _PAIR_SCHEMA)


def assign_overlapping_shards(
    fingerprints: DataFrame, radius: int, shard_size: int, max_size: int
) -> DataFrame:
    """Assign each ``point`` to at least one ``shard`` so that any two points within ``radius`` share a shard.

    The top of the tree targets ``shard_size`` points per shard. Shards larger than ``max_size`` are
    split again, unless their points are so close together that no vantage point separates them.
    """
    spark = fingerprints.sparkSession
    fingerprints = fingerprints.toDF("point")
    prepare_workers(spark)
    total = fingerprints.count()
    tree = spark.sparkContext.broadcast(
        ShardTree.fit(_sample_fingerprints(fingerprints, total, shard_size), radius)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shards, points in tree.value.route(_to_uint64(batch["point"])):
                yield pa.record_batch({"shard": shards, "point": points.view(np.int64)})

    assignments = fingerprints.mapInArrow(assign_shards, "shard BIGINT, point BIGINT")
    finalized = []
    while total > max_size:
        sizes = assignments.groupBy("shard").count().filter(F.col("count") > max_size)
        oversized, metrics = materialize_with_metrics(
            sizes, points=F.zeroifnull(F.sum("count"))
        )
        if total := metrics["points"]:
            split_shards = materialize(
                _divided(
                    lookup_join(assignments, oversized, ["shard"]), radius, max_size
                )
            )
            # A hash collision is harmless: the two branches just share a task.
            branches = split_shards.select(
                F.xxhash64("shard", "node").alias("shard"), "point", "node"
            )
            finalized += [
                lookup_join(assignments, oversized, ["shard"], "left_anti"),
                branches.filter("node = 0").drop("node"),
            ]
            assignments = branches.filter("node > 0").drop("node")
    return reduce(DataFrame.unionByName, finalized, assignments)


def _sample_fingerprints(
    fingerprints: DataFrame, total: int, shard_size: int
) -> np.ndarray:
    """Sample about SAMPLES_PER_SHARD fingerprints per shard, capped at MAX_SAMPLE overall."""
    fraction = min(SAMPLES_PER_SHARD / shard_size, MAX_SAMPLE / max(total, 1))
    draw = deterministic_uniform(0, "point")
    return _to_uint64(
        fingerprints.filter(draw < F.lit(fraction))
        .orderBy(draw)
        .limit(MAX_SAMPLE)
        .toArrow()["point"]
    )


def _divided(points: DataFrame, radius: int, max_size: int) -> DataFrame:
    """Route each ``point`` to a leaf ``node`` of a subtree fitted to its ``shard`` of ``count`` points; 0 is the root.

    Shards are processed in slices. Every slice of a shard gets the same small sample, so all fit the same subtree.
    """

    def route_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("point", "ascending")])
        sample, slice_points = np.split(
            _to_uint64(table["point"]), [table.num_rows - table["draw"].null_count]
        )
        routed = ShardTree.fit(sample, radius).route(slice_points)
        nodes, routed_points = map(
            np.concatenate, zip((np.empty(0, np.int64), slice_points[:0]), *routed)
        )
        shard = pa.repeat(table["shard"][0], len(nodes))
        return pa.table(
            {"shard": shard, "node": nodes, "point": routed_points.view(np.int64)}
        )

    slice_size = max_size / _PARTS_OF_LARGEST_SHARD
    num_slices = F.ceil(F.col("count") / slice_size)
    draw = deterministic_uniform(0, "shard", "point")
    fraction = F.least(
        F.lit(SAMPLES_PER_SHARD / slice_size), _SUBTREE_SAMPLE / F.col("count")
    )
    slice_ids = F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice")
    samples = points.filter(draw < fraction).select(
        "shard", slice_ids, "point", draw.alias("draw")
    )
    salted_points = points.select(
        "shard", F.pmod(F.xxhash64("point"), num_slices), "point", F.lit(None)
    )
    slices = samples.union(salted_points).groupBy("shard", "slice")
    return slices.applyInArrow(route_slice, "shard BIGINT, node BIGINT, point BIGINT")


@dataclass(frozen=True)
class ShardTree:
    """The top of the tree as arrays indexed by node. The outer child is at ``inner + 1``; each leaf is a shard."""

    vantage: np.ndarray
    threshold: np.ndarray
    inner: np.ndarray
    radius: int

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int) -> "ShardTree":
        nodes, stack = [(0, 0, 0)], [(0, sample)]
        while stack:
            node, points = stack.pop()
            if len(points) > SAMPLES_PER_SHARD and (
                split := _find_best_split(points, radius)
            ):
                vantage, threshold, branches = split
                nodes[node] = (vantage, threshold, len(nodes))
                stack += enumerate(branches, len(nodes))
                nodes += [(0, 0, 0)] * 2
        vantage, threshold, inner = zip(*nodes)
        return cls(
            np.array(vantage, np.uint64), np.array(threshold), np.array(inner), radius
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(shards, points)`` arrays for each tree level. Points near a boundary go to both branches."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            is_leaf = self.inner[nodes] == 0
            yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            margin = (
                np.bitwise_count(points ^ self.vantage[nodes]) - self.threshold[nodes]
            )
            inner_mask = margin <= self.radius
            outer_mask = margin > 0
            nodes = np.concatenate(
                [self.inner[nodes[inner_mask]], self.inner[nodes[outer_mask]] + 1]
            )
            points = np.concatenate([points[inner_mask], points[outer_mask]])


def _find_best_split(
    points: np.ndarray, radius: int
) -> tuple[int, int, tuple[np.ndarray, np.ndarray]] | None:
    """Return the vantage point, threshold and branches with the fewest comparisons, or None if it saves under 2%."""
    candidates = points[:: -(-len(points) // _VANTAGE_CANDIDATES)]
    distances = np.bitwise_count(candidates[:, None] ^ points)
    distance_cdf = np.cumsum(
        [np.bincount(row, minlength=65 + radius) for row in distances], axis=1
    ) / len(points)
    relative_cost = distance_cdf[:, radius:] ** 2 + (1 - distance_cdf[:, :65]) ** 2
    best, threshold = map(
        int, np.unravel_index(relative_cost.argmin(), relative_cost.shape)
    )
    if relative_cost[best, threshold] > 0.98:
        return None
    branches = (
        points[distances[best] <= threshold + radius],
        points[distances[best] > threshold],
    )
    return int(candidates[best]), threshold, branches


def iter_pairs_within_radius(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Yield pairs within ``radius`` as (2, n) arrays, possibly with duplicates. Points must be sorted and distinct."""
    stack = [points]
    while stack:
        points = stack.pop()
        if len(points) > _LEAF_SIZE and (split := _find_best_split(points, radius)):
            stack += split[2]
            continue
        batch_size = max(1, _COMPARISONS_PER_BATCH // max(len(points), 1))
        for start in range(0, len(points), batch_size):
            remaining = points[start:]
            low, high = np.nonzero(
                np.bitwise_count(remaining[:batch_size, None] ^ remaining) <= radius
            )
            yield remaining[np.stack([low, high])[:, low < high]]


def spanning_links(pairs: np.ndarray) -> np.ndarray:
    """Reduce pairs to one edge from each point to the smallest point in its connected component."""
    points, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    parents = np.arange(len(points))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    root_edges = np.stack([points, points[parents]])
    return root_edges[:, root_edges[0] != root_edges[1]]


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(column, np.int64).view(np.uint64)


def _pairs_to_table(pairs: np.ndarray) -> pa.Table:
    low, high = np.ascontiguousarray(pairs).view(np.int64)
    return pa.table({"low": low, "high": high})
