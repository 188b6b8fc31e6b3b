"""Exact ranks, row numbers and medians within groups of any size.

A window function sorts a whole group in one task, and a single season or nationality can hold a
third of a table. These operators count the input first. Small inputs use a plain window. Large inputs
are range-partitioned on the sort order and the ranges are summed in parallel; each range is then
offset by the total of the preceding ranges.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import lookup_join
from pitwall.runtime.scratch import materialize, materialize_with_metrics

MAX_WINDOW_ROWS_SETTING = "spark.pitwall.maxWindowRows"
DEFAULT_MAX_WINDOW_ROWS = 200_000

_WEIGHT_COLUMN = "_weight"
_RANGE_COLUMN = "_range"


class SortKey(NamedTuple):
    """A sort column and direction. Nulls sort first when ascending and last when descending."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        return (
            F.desc_nulls_last(self.name)
            if self.descending
            else F.asc_nulls_first(self.name)
        )


def ascending(name: str) -> SortKey:
    return SortKey(name)


def descending(name: str) -> SortKey:
    return SortKey(name, descending=True)


def with_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[SortKey],
    output_column: str = "rank",
) -> DataFrame:
    """Rank rows within each group from 1. Ties share a rank and leave a gap; an empty ``group_by`` ranks globally."""
    ranked = with_preceding_weight(df, group_by, order_by, F.lit(1), output_column)
    return ranked.withColumn(output_column, (F.col(output_column) + 1).cast("int"))


def with_row_number(
    df: DataFrame, order_by: Sequence[SortKey], output_column: str
) -> DataFrame:
    """Number all rows consecutively from 1. ``order_by`` must not produce ties."""
    numbered = with_preceding_weight(
        df, [], order_by, F.lit(1), output_column, ties=False
    )
    return numbered.withColumn(output_column, F.col(output_column) + 1)


def with_preceding_weight(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[SortKey],
    weight: Column,
    output_column: str,
    *,
    ties: bool = True,
) -> DataFrame:
    """Add the sum of ``weight`` over the rows in the same group that sort strictly before each row.

    Pass ``ties=False`` if the sort key is unique within each group; this saves a join on large inputs.
    """
    df, metrics = materialize_with_metrics(
        df.withColumn(_WEIGHT_COLUMN, weight.cast("bigint")), rows_in_all=F.count("*")
    )
    if metrics["rows_in_all"] <= int(
        df.sparkSession.conf.get(MAX_WINDOW_ROWS_SETTING, str(DEFAULT_MAX_WINDOW_ROWS))
    ):
        window = Window.partitionBy(*group_by).orderBy(
            *(key.column() for key in order_by)
        )
        ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        result = df.withColumn(
            output_column,
            F.sum(_WEIGHT_COLUMN).over(window)
            - F.sum(_WEIGHT_COLUMN).over(ties_window),
        )
    elif ties:
        # Tied rows cannot be split across ranges, so pre-aggregate each set of ties into one weighted row.
        join_keys = [*group_by, *(key.name for key in order_by)]
        key_weights = df.groupBy(*join_keys).agg(
            F.sum(_WEIGHT_COLUMN).alias(_WEIGHT_COLUMN)
        )
        result = lookup_join(
            df,
            _prefix_sum_by_range(key_weights, group_by, order_by, output_column).drop(
                _WEIGHT_COLUMN
            ),
            join_keys,
            match_nulls=True,
        )
    else:
        result = _prefix_sum_by_range(df, group_by, order_by, output_column)
    return result.drop(_WEIGHT_COLUMN)


def _prefix_sum_by_range(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[SortKey],
    output_column: str,
) -> DataFrame:
    sort_order = [key.column() for key in order_by]
    # Range boundaries are sampled, so materialize the result: both uses below must see the same ranges.
    ranges = materialize(
        df.repartitionByRange(*group_by, *sort_order).withColumn(
            _RANGE_COLUMN, F.spark_partition_id()
        )
    )

    # A group has one total per range, and only the first group in a range can have a non-zero offset.
    totals = ranges.groupBy(*group_by, _RANGE_COLUMN).agg(
        F.sum(_WEIGHT_COLUMN).alias(_WEIGHT_COLUMN)
    )
    offsets = totals.select(
        *group_by,
        _RANGE_COLUMN,
        _sum_preceding_weights(group_by, [_RANGE_COLUMN]).alias("_carried"),
    ).filter("_carried != 0")

    local_sums = ranges.withColumn(
        output_column, _sum_preceding_weights([*group_by, _RANGE_COLUMN], sort_order)
    )
    return (
        lookup_join(
            local_sums, offsets, [*group_by, _RANGE_COLUMN], "left", match_nulls=True
        )
        .withColumn(output_column, F.col(output_column) + F.zeroifnull("_carried"))
        .drop(_RANGE_COLUMN, "_carried")
    )


def _sum_preceding_weights(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(_WEIGHT_COLUMN).over(preceding_window), F.lit(0))


def top_with_ties(df: DataFrame, metric: str, n: int) -> DataFrame:
    """Keep the rows whose rank by descending ``metric`` is at most ``n``. Nulls are always excluded.

    Filters on the minimum of the top ``n`` values, which avoids computing ranks.
    """
    cutoff = (
        df.select(metric).orderBy(F.desc_nulls_last(metric)).limit(n).agg(F.min(metric))
    )
    return df.filter(F.col(metric) >= cutoff.scalar())


def median_per_group(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return the ``count``, minimum (``least``) and exact ``median`` of the non-null values in each group.

    The median is computed from a histogram, so no task ever holds a group's values in memory.
    """
    histogram = (
        df.filter(F.isnotnull(column))
        .groupBy(*group_by, column)
        .agg(F.count("*").alias("_times"))
    )
    cumulative = with_preceding_weight(
        histogram, group_by, [ascending(column)], F.col("_times"), "_ahead", ties=False
    )
    totals = cumulative.groupBy(*group_by).agg(
        F.sum("_times").alias("count"), F.min(column).alias("least")
    )
    is_median_bin = "2 * _ahead <= count AND count <= 2 * (_ahead + _times)"
    median_bins = lookup_join(cumulative, totals, group_by, match_nulls=True).filter(
        is_median_bin
    )
    return median_bins.groupBy(*group_by, "count", "least").agg(
        F.avg(column).alias("median")
    )
