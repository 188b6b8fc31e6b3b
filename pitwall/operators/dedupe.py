"""Deduplicate rows by key. Each task reduces its rows map-side before the shuffle, so hot keys stay small.

Deduplication sorts by the key, which is fastest with the highest-cardinality column first. For stored
data, rows with unique keys can skip both the sort and the shuffle: see :func:`split_duplicate_candidates`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.joins import split_match_candidates
from pitwall.runtime.frames import get_unused_column_name
from pitwall.runtime.scratch import materialize

COPIES_COLUMN = "copies"
CONFLICTING_COLUMN = "conflicting"


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be duplicated and rows whose key is definitely unique.

    All rows with the same key end up on the same side, and nulls compare equal. Only a hash of each key is
    shuffled. ``df`` is scanned several times, so it should come from storage.
    """
    hash_column = get_unused_column_name(df, "_code")
    hashed = df.withColumn(hash_column, F.xxhash64(*keys))
    candidates, unique = split_match_candidates(
        hashed,
        materialize(
            hashed.groupBy(hash_column).count().filter("count > 1").select(hash_column)
        ),
    )
    return candidates.drop(hash_column), unique.drop(hash_column)


def mark_as_unique(df: DataFrame) -> DataFrame:
    """Add the columns that :func:`deduplicate_with_stats` would produce for rows with unique keys."""
    return df.withColumns({COPIES_COLUMN: F.lit(1), CONFLICTING_COLUMN: F.lit(False)})


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row per key in sort order. Nulls in a key compare equal.

    Spark plans this as a group limit on both sides of the shuffle: a map task sends at most one
    row per key.
    """
    row_number_column = get_unused_column_name(df, "_place")
    numbered = df.withColumn(
        row_number_column,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    return numbered.filter(f"{row_number_column} = 1").drop(row_number_column)


def deduplicate_with_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with its input row count and a flag for conflicting values.

    A key's rows are all equal if and only if their minimum equals their maximum, so the comparison is
    exact and needs two rows of memory per key. A conflicting key keeps its minimum row. An existing
    ``conflicting`` flag is preserved, so the output can be deduplicated again.
    """
    values = F.struct(
        *(name for name in df.columns if name not in (*keys, CONFLICTING_COLUMN))
    )
    has_conflict = F.min(values) != F.max(values)
    if CONFLICTING_COLUMN in df.columns:
        has_conflict |= F.bool_or(CONFLICTING_COLUMN)
    deduplicated = df.groupBy(*keys).agg(
        F.min(values).alias("_values"),
        F.count("*").alias(COPIES_COLUMN),
        has_conflict.alias(CONFLICTING_COLUMN),
    )
    return deduplicated.select(*keys, "_values.*", COPIES_COLUMN, CONFLICTING_COLUMN)
