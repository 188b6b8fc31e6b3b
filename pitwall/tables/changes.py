"""Row-level changes to stored tables: upsert, merge, update and delete.

Parquet files are immutable, so changes are copy-on-write: flag the existing rows to remove,
compute the rows to add, and rewrite only the affected partitions. Finding those partitions
reads only the key or condition columns, and only in partitions that can contain the keys.
"""

from collections.abc import Callable, Mapping, Sequence, Set
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.predicates import as_expression, holds
from pitwall.operators.joins import (
    fits_broadcast,
    lookup_join,
    disable_broadcast,
    estimate_row_bytes,
    filter_by_groups,
    split_match_candidates,
    with_match_flag,
)
from pitwall.operators.merge import MergeRule, compute_merged_rows, require_unique_keys
from pitwall.runtime.measures import compute_metrics
from pitwall.runtime.scratch import materialize, materialize_with_metrics, scratch_scope
from pitwall.tables.catalog import Table
from pitwall.tables.layout import Layout, Partition

_STALE = "_stale"


@dataclass(frozen=True)
class ChangedPartitions:
    """The partitions a change adds rows to (``gaining``) or removes rows from (``losing``). No others are written."""

    gaining: Set[Partition] = frozenset()
    losing: Set[Partition] = frozenset()


@dataclass(frozen=True)
class _MarkedRows:
    """Complete partitions with stale rows flagged. ``in_place`` means they have not been shuffled since the scan.

    ``spared`` holds rows known to be unaffected without a join. They are excluded from ``rows`` and never shuffled.
    """

    rows: DataFrame
    in_place: bool
    spared: DataFrame | None = None


@dataclass(frozen=True)
class _KeySet:
    """Distinct keys, their estimated in-memory size, and the partition values they determine, used for pruning."""

    rows: DataFrame
    size: int
    reach: Set[Partition]


@scratch_scope()
def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    check_keys: bool = True,
    before_write: Callable[[ChangedPartitions], None] | None = None,
) -> ChangedPartitions:
    """Replace existing rows that match on ``keys`` and insert the rest.

    Null or duplicate keys are rejected before anything is written. Pass ``check_keys=False`` to
    skip that shuffle if the input is already deduplicated. ``before_write`` is called before any
    existing rows are modified, while they can still be read from their original partitions.
    """
    rows = table.conform(rows)
    if not check_keys and table.is_new():
        return _write_partitions(table, rows)
    rows, gaining, key_set = _stage_rows(table, rows, keys, table.layout)
    if check_keys:
        require_unique_keys(rows, keys)
    return _rewrite_partitions(
        table, _mark_keys(table, key_set), rows, gaining, before_write=before_write
    )


@scratch_scope()
def merge(
    table: Table, source: DataFrame, rule: MergeRule, *, check_keys: bool = True
) -> ChangedPartitions:
    """Update, insert and delete rows according to ``rule``. Keys are validated as in :func:`upsert`."""
    layout = table.layout
    if not check_keys and table.is_new():
        return _write_partitions(
            table, compute_merged_rows(table.read().limit(0), source, rule)
        )
    source, _, key_set = _stage_rows(table, source, rule.keys, Layout())
    if check_keys:
        require_unique_keys(source, rule.keys)
    marked = _mark_keys(table, key_set)
    matched_df, metrics = materialize_with_metrics(
        marked.rows.filter(_STALE), losing=layout.distinct_partitions()
    )
    merged_df = compute_merged_rows(
        matched_df.drop(_STALE, *layout.hidden), source, rule
    )
    merged_df, gaining, _ = _stage_rows(table, merged_df, rule.keys, layout)
    return _rewrite_partitions(
        table, marked, merged_df, gaining, set(map(tuple, metrics["losing"]))
    )


@scratch_scope()
def fold_into(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    reduce: Callable[[DataFrame], DataFrame],
) -> ChangedPartitions:
    """Union ``rows`` with the existing rows for the same keys, apply ``reduce`` and upsert the result.

    ``reduce`` must return one row per key. If it is insensitive to input order and duplicates, the write
    is order-independent and idempotent. ``rows`` is read several times and must not contain null keys.
    """
    rows = table.conform(rows)
    if not table.is_new():
        existing_df = table.scan_near(rows, keys).drop(*table.layout.hidden)
        rows = rows.unionByName(filter_by_groups(existing_df, rows, keys))
    return upsert(table, reduce(rows), keys, check_keys=False)


@scratch_scope()
def insert_missing(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Append rows whose keys are not in the table, without rewriting existing files."""
    rows = materialize(table.conform(rows))
    require_unique_keys(rows, keys)
    if not table.is_new():
        existing_keys_df = table.scan_near(rows, keys).select(*keys)
        rows = lookup_join(rows, disable_broadcast(existing_keys_df), keys, "left_anti")
    table.append(rows)


@scratch_scope()
def replace_groups(
    table: Table, rows: DataFrame, group: Sequence[str], groups: DataFrame | None = None
) -> ChangedPartitions:
    """Replace all existing rows in each group, such as a race, with the group's new rows.

    Defaults to the groups present in ``rows``. List them in ``groups`` instead if some should end up empty.
    """
    rows = table.conform(rows)
    if table.is_new():
        return _write_partitions(table, rows)
    rows, gaining, _ = _stage_rows(table, rows, group, table.layout)
    return _rewrite_partitions(
        table,
        _mark_groups(table, (rows if groups is None else groups).select(*group)),
        rows,
        gaining,
    )


@scratch_scope()
def delete_groups(table: Table, groups: DataFrame) -> ChangedPartitions:
    """Delete rows that match ``groups`` on all of its columns. Groups with no match are ignored."""
    if table.is_new():
        return ChangedPartitions()
    return _rewrite_partitions(table, _mark_groups(table, groups))


@scratch_scope()
def update_where(
    table: Table, condition: Column | str, values: Mapping[str, Column | str]
) -> ChangedPartitions:
    """Update rows matching a deterministic condition. All values are evaluated against the original row."""
    updated_df = (
        table.read()
        .filter(condition)
        .withColumns({name: as_expression(value) for name, value in values.items()})
    )
    updated_df = table.conform(updated_df)
    marked, losing = _mark_where(table, condition)
    return _rewrite_partitions(
        table, marked, updated_df, table.layout.partitions_of(updated_df), losing
    )


@scratch_scope()
def delete_where(table: Table, condition: Column | str) -> ChangedPartitions:
    """Delete rows matching a deterministic condition. Rows where it evaluates to null are kept."""
    marked, losing = _mark_where(table, condition)
    return _rewrite_partitions(table, marked, losing=losing)


def _mark_where(
    table: Table, condition: Column | str
) -> tuple[_MarkedRows, Set[Partition]]:
    """Flag rows matching a condition and find their partitions. Partitions the condition excludes are pruned."""
    flagged_df = table.scan().withColumn(_STALE, holds(condition))
    metrics = compute_metrics(
        flagged_df.filter(_STALE).select(*table.layout.columns),
        losing=table.layout.distinct_partitions(),
    )
    return _MarkedRows(flagged_df, in_place=True), set(map(tuple, metrics["losing"]))


def _mark_groups(table: Table, groups: DataFrame) -> _MarkedRows:
    return _mark_keys(
        table, _stage_rows(table, groups.distinct(), groups.columns, Layout())[2]
    )


def _mark_keys(table: Table, keys: _KeySet) -> _MarkedRows:
    """Flag rows matching ``keys``, broadcasting the keys when they fit to avoid shuffling the table.

    Otherwise, shuffle only the rows that may share an ID with a key, such as rows for the races in a delivery.
    """
    candidates_df = table.scan().filter(
        table.layout.fixed_by(keys.rows.columns).selects(keys.reach)
    )
    if fits_broadcast(table.spark, keys.size):
        return _MarkedRows(
            with_match_flag(candidates_df, F.broadcast(keys.rows), _STALE),
            in_place=True,
        )
    unaffected_df = None
    if id_columns := table.layout.ids_among(keys.rows.columns):
        candidates_df, unaffected_df = split_match_candidates(
            candidates_df, keys.rows.select(*id_columns)
        )
    return _MarkedRows(
        with_match_flag(candidates_df, disable_broadcast(keys.rows), _STALE),
        in_place=False,
        spared=unaffected_df,
    )


def _stage_rows(
    table: Table, rows: DataFrame, keys: Sequence[str], layout: Layout
) -> tuple[DataFrame, Set[Partition], _KeySet]:
    """Materialize rows for reuse, collecting their partitions in ``layout`` and key statistics in the same pass."""
    key_layout = table.layout.fixed_by(keys)
    staged_df, metrics = materialize_with_metrics(
        key_layout.with_blocks(layout.with_blocks(rows)),
        partitions=layout.distinct_partitions(),
        reach=key_layout.distinct_partitions(),
        size=F.sum(estimate_row_bytes(rows.select(*keys))),
    )
    key_set = _KeySet(
        staged_df.select(*keys), metrics["size"] or 0, set(map(tuple, metrics["reach"]))
    )
    return (
        staged_df.drop(*table.layout.hidden),
        set(map(tuple, metrics["partitions"])),
        key_set,
    )


def _write_partitions(table: Table, rows: DataFrame) -> ChangedPartitions:
    return ChangedPartitions(gaining=table.overwrite_partitions(rows).partitions)


def _find_partitions_with_deletes(
    layout: Layout, marked: _MarkedRows
) -> tuple[Set[Partition], Set[Partition]]:
    """Return the partitions that contain stale rows, and the subset in which every row is stale."""
    flagged_df = marked.rows
    if marked.spared is not None:
        flagged_df = flagged_df.unionByName(
            marked.spared.withColumn(_STALE, F.lit(False))
        )
    partition_flags = flagged_df.select(_STALE, *layout.columns).distinct().collect()
    losing = {tuple(partition) for is_stale, *partition in partition_flags if is_stale}
    return losing, losing - {
        tuple(partition) for is_stale, *partition in partition_flags if not is_stale
    }


def _rewrite_partitions(
    table: Table,
    marked: _MarkedRows,
    added_df: DataFrame | None = None,
    gaining: Set[Partition] = frozenset(),
    losing: Set[Partition] | None = None,
    before_write: Callable[[ChangedPartitions], None] | None = None,
) -> ChangedPartitions:
    """Write ``added_df`` to the ``gaining`` partitions and remove stale rows from ``losing``, computed if omitted."""
    layout, emptied_partitions = table.layout, None
    if losing is None:
        losing, emptied_partitions = _find_partitions_with_deletes(layout, marked)
    changed_partitions = ChangedPartitions(gaining, losing)
    if before_write:
        before_write(changed_partitions)
    if gaining or losing:
        partition_filter = layout.selects(gaining | losing)
        output_df = marked.rows.filter(partition_filter & ~F.col(_STALE)).drop(
            _STALE, *layout.hidden
        )
        if added_df is not None:
            output_df = output_df.unionByName(
                layout.regrouped(added_df) if marked.in_place else added_df
            )
        if not marked.in_place:
            output_df = layout.regrouped(output_df)
        if marked.spared is not None:
            output_df = (
                marked.spared.filter(partition_filter)
                .drop(*layout.hidden)
                .unionByName(output_df)
            )
        if not layout.columns:
            table.replace(materialize(output_df))
        elif emptied_partitions is None:
            table.replace_partitions(output_df, losing, regroup=False)
        else:
            table.rewrite_partitions(output_df, emptied_partitions - gaining)
    return changed_partitions
