"""Joins that let Spark split skewed keys. Broadcasting is left to Spark, except for bounded-size bitmaps."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from pitwall.functions.predicates import all_not_null, holds, quoted
from pitwall.runtime.frames import get_unused_column_name

BITMAP_WORDS = 1 << 18


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join facts to a dimension with one row per join key. Supports inner, left, left_semi and left_anti.

    Adaptive query execution splits a skewed partition only if the join has its own shuffles on
    both sides. Plain equality lets an adjacent aggregate or window on the same key reuse the
    join's partitioning, which pins a hot key to one task. Null-safe equality partitions by
    derived expressions that nothing else shares, so it is always used; unless ``match_nulls`` is
    set, null keys are filtered out first and never match.

    An inner join is expressed as a left join followed by a filter on matched rows. Spark may pick either
    side of an inner join as the build side, and would broadcast well-compressed facts that look small on disk.
    """
    if not match_nulls:
        keys_not_null = all_not_null(on)
        dimension = dimension.filter(keys_not_null)
        if how in ("inner", "left_semi"):
            facts = facts.filter(keys_not_null)
    aliases = {
        key: get_unused_column_name(facts, f"_dimension_{key.lower()}") for key in on
    }
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
        )
    )
    dimension = dimension.withColumnsRenamed(aliases)
    if how != "inner":
        return facts.join(dimension, join_condition, how).drop(*aliases.values())

    # The filter must reference both sides, or the optimizer would rewrite this back to an inner join.
    match_column = get_unused_column_name(facts, "_matched")
    joined = facts.join(
        dimension.withColumn(match_column, F.lit(True)), join_condition, "left"
    )
    return joined.filter(F.col(match_column).eqNullSafe(join_condition)).drop(
        match_column, *aliases.values()
    )


def with_match_flag(facts: DataFrame, keys: DataFrame, flag_column: str) -> DataFrame:
    """Add a boolean column indicating whether each row's key is in ``keys``, which must be distinct."""
    flagged = lookup_join(
        facts, keys.withColumn(flag_column, F.lit(True)), keys.columns, "left"
    )
    return flagged.withColumn(flag_column, F.isnotnull(flag_column))


def with_possible_match_flag(
    df: DataFrame, ids: DataFrame, flag_column: str
) -> DataFrame:
    """Flag every row whose integer key columns match a row of ``ids``. False positives are possible.

    The IDs are hashed into a bounded-size bitmap, so ``df`` is not shuffled however many IDs there are.
    """
    hash_sql = f"xxhash64({', '.join(f'TRY_CAST({quoted(name)} AS BIGINT)' for name in ids.columns)})"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 6), {BITMAP_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, INT({hash_sql} & 63))")
    word_column = get_unused_column_name(df, "_word")
    bits_column = get_unused_column_name(df, "_bits")
    bitmap = ids.groupBy(word_index.alias(word_column)).agg(
        F.bit_or(bit_mask).alias(bits_column)
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col(word_column), "left")
    return joined.withColumn(
        flag_column, holds(F.col(bits_column).bitwiseAND(bit_mask) != 0)
    ).drop(word_column, bits_column)


def split_match_candidates(
    df: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches for ``ids``, which an exact join must confirm, and definite non-matches."""
    flag_column = get_unused_column_name(df, "_possible")
    flagged = with_possible_match_flag(df, ids, flag_column)
    return flagged.filter(flag_column).drop(flag_column), flagged.filter(
        f"NOT {flag_column}"
    ).drop(flag_column)


def filter_by_groups(
    df: DataFrame, members: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Keep all rows of every group that occurs in ``members``. Null group keys never match."""
    return lookup_join(df, members.select(*group_by).distinct(), group_by, "left_semi")


def disable_broadcast(facts: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for large tables whose on-disk size is a poor estimate of their in-memory size."""
    return facts.hint("merge")


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size: 8 bytes per column, 8 bytes of overhead and the length of its text."""
    text_columns = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, DateType))
    ]
    lengths = (
        f"zeroifnull(octet_length(CAST({quoted(name)} AS STRING)))"
        for name in text_columns
    )
    return F.expr(" + ".join([f"{8 * (len(df.columns) + 1)}L", *lengths]))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's auto-broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", threshold.lower()).groups()
    return size_bytes <= int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
