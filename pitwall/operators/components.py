"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each pass, every node picks as its representative the node with the smallest hash among itself
and its neighbours, and the edges are rewritten between representatives. Each pass removes a constant
fraction of the nodes regardless of graph shape, so even a long chain takes a logarithmic number of
passes, each smaller than the last. Neighbours are aggregated, never collected, so high-degree nodes are safe.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import lookup_join
from pitwall.runtime.scratch import materialize, materialize_result


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component and the component's size.

    ``nodes`` has one distinct, non-null column. ``edges`` has two columns of node IDs; direction,
    duplicates and self-loops are ignored. Returns ``node``, ``component`` and ``size``.
    """
    singletons = nodes.toDF("node").withColumn("label", F.col("node"))
    labelled = materialize_result(
        nodes.sparkSession,
        lambda: _relabel_nodes(singletons, "label", component_labels(edges)),
    )
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labelled, components, ["label"]).drop("label")


def component_labels(
    edges: DataFrame,
    finalize: Callable[[DataFrame], DataFrame] | None = None,
    max_final_edges: int = 0,
) -> DataFrame:
    """Assign the nodes in ``edges`` a ``label``: a representative node shared by their whole component.

    A ``node`` missing from the result is its own label. The last passes do little work, so a caller
    can supply ``finalize`` to label the rest of the graph once at most ``max_final_edges`` edges remain.
    """
    edges = _normalize_edges(edges.toDF("low", "high"))
    label_maps = []
    while (edge_count := edges.count()) > (max_final_edges if finalize else 0):
        label_maps.append(_representatives(edges, seed=len(label_maps)))
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "low", label_maps[-1]), "high", label_maps[-1]
            )
        )
    if edge_count or not label_maps:
        label_maps.append(
            (finalize(edges) if edge_count else edges).toDF("node", "label")
        )

    # Resolve in reverse pass order so the small maps are joined first and the largest only once.
    resolved = label_maps.pop()
    for label_map in reversed(label_maps):
        resolved = _relabel_nodes(label_map, "label", resolved)
    return resolved


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("low != high").selectExpr(
        "least(low, high) AS low", "greatest(low, high) AS high"
    )
    return materialize(ordered.distinct())


def _representatives(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str):
        return F.xxhash64(F.lit(seed), column)

    min_hash_node = F.when(
        hash_node("low") <= hash_node("high"), F.col("low")
    ).otherwise(F.col("high"))
    candidates = edges.select(
        F.explode(F.array("low", "high")).alias("node"), min_hash_node.alias("label")
    )
    return materialize(
        candidates.groupBy("node").agg(
            F.min_by("label", hash_node("label")).alias("label")
        )
    )


def _relabel_nodes(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(rows, labels.toDF(column, "_label"), [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
