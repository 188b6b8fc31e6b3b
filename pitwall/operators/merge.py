"""Merge (upsert) and snapshot diff logic for keyed rows, as plain DataFrame transforms."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.predicates import all_not_null, as_expression, holds, quoted

CHANGE_TYPE_COLUMN = "change"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
UNCHANGED = "unchanged"


class MergeKeyError(ValueError):
    """Raised when the rows to merge have a null or duplicate key."""


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Reject null keys, which would be reinserted on every replay, and duplicate keys, which make a merge ambiguous."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    invalid_key = (
        key_counts.filter((F.col("_rows") > 1) | ~all_not_null(keys))
        .drop("_rows")
        .first()
    )
    if invalid_key is not None:
        raise MergeKeyError(
            f"Merge keys must be unique and free of nulls; found {invalid_key.asDict()}."
        )


@dataclass(frozen=True)
class MergeRule:
    """Rules for merging source rows into a target. Expressions use the aliases ``source`` and ``target``.

    A matched row takes the ``update`` values and keeps its other columns. A new row takes its key
    and the ``insert`` values, with nulls in all other columns. Where ``remove`` is true, a matched
    row is deleted and a new row is not inserted.
    """

    keys: Sequence[str]
    update: Mapping[str, Column | str]
    insert: Mapping[str, Column | str]
    remove: Column | str = "false"

    def __post_init__(self) -> None:
        if set(self.keys) & {*self.update, *self.insert}:
            raise ValueError(
                f"The keys {list(self.keys)} always come from the source and cannot be given values."
            )


def source_assignments(*columns: str) -> dict[str, str]:
    """Build merge assignments that copy the given columns from the source."""
    return {name: f"source.{quoted(name)}" for name in columns}


def compute_merged_rows(
    target: DataFrame, source: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the post-merge rows for the keys in ``source``, in the target's schema."""
    unknown_columns = {*rule.update, *rule.insert} - set(target.columns)
    if unknown_columns:
        raise ValueError(f"The target has no columns {sorted(unknown_columns)}.")
    join_condition = F.expr(
        " AND ".join(
            f"source.{quoted(key)} = target.{quoted(key)}" for key in rule.keys
        )
    )
    is_matched = F.isnotnull(f"target.{quoted(rule.keys[0])}")
    insert_assignments = {**source_assignments(*rule.keys), **rule.insert}

    def merge_column(field) -> Column:
        update_value = as_expression(
            rule.update.get(field.name, f"target.{quoted(field.name)}")
        )
        insert_value = as_expression(insert_assignments.get(field.name, "NULL"))
        return F.when(is_matched, update_value.cast(field.dataType)).otherwise(
            insert_value.cast(field.dataType)
        )

    joined = source.alias("source").join(target.alias("target"), join_condition, "left")
    return joined.filter(~holds(rule.remove)).select(
        *(merge_column(field).alias(field.name) for field in target.schema)
    )


def diff_rows(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    ignore: Sequence[str] = (),
    *,
    deletes: bool = True,
) -> DataFrame:
    """Classify each key as an insert, update, delete or unchanged, comparing all columns except ``ignore``.

    Comparisons are null-safe. Deletes carry the old values and all other rows the new ones. With
    ``deletes=False``, ``after`` is a partial snapshot and keys missing from it are omitted.
    """
    compared_columns = [name for name in before.columns if name not in ignore]

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*keys, F.struct(*before.columns).alias(alias))

    is_unchanged = F.expr(
        " AND ".join(
            f"_before.{quoted(name)} <=> _after.{quoted(name)}"
            for name in compared_columns
        )
    )
    change_type = (
        F.when(F.isnull("_before"), INSERT)
        .when(F.isnull("_after"), DELETE)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATE)
    )
    joined = pack_as_struct(after, "_after").join(
        pack_as_struct(before, "_before"), list(keys), "full" if deletes else "left"
    )
    return joined.select(
        F.coalesce("_after", "_before").alias("_row"),
        change_type.alias(CHANGE_TYPE_COLUMN),
    ).select("_row.*", CHANGE_TYPE_COLUMN)
