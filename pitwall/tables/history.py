"""Keyed tables with version history and time travel.

Each write appends its inserts, updates and deletes to a change table under a new version, without
rewriting existing data. A snapshot is the latest change record per key up to a given version. A version
is committed once it is in the write log, so an interrupted write is invisible and the next overwrites it.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.predicates import as_expression, quoted
from pitwall.operators.dedupe import first_per_key
from pitwall.operators.joins import (
    fits_broadcast,
    lookup_join,
    disable_broadcast,
    estimate_row_bytes,
    filter_by_groups,
    split_match_candidates,
)
from pitwall.operators.merge import (
    CHANGE_TYPE_COLUMN,
    DELETE,
    INSERT,
    UNCHANGED,
    UPDATE,
    MergeRule,
    compute_merged_rows,
    require_unique_keys,
    diff_rows,
)
from pitwall.runtime.frames import as_schema, create_literal_df
from pitwall.runtime.measures import compute_metrics
from pitwall.runtime.scratch import materialize, scratch_scope
from pitwall.tables.catalog import Database
from pitwall.tables.changes import delete_groups
from pitwall.tables.layout import Blocks
from pitwall.tables.write_log import Commit, LogSummary, WriteLog, resolve_timestamp

VERSION = "version"
CHANGED_AT = "changed_at"
HISTORY_COLUMNS = (VERSION, CHANGED_AT, CHANGE_TYPE_COLUMN)

_COUNT_COLUMN_BY_CHANGE = {
    INSERT: "rows_inserted",
    UPDATE: "rows_updated",
    DELETE: "rows_deleted",
    UNCHANGED: "rows_unchanged",
}


class VersionUnavailableError(LookupError):
    """Raised when the requested version has been pruned or does not exist."""


class VersionedTable:
    """A table with unique ``keys`` that can be read as of any version.

    ``ignore_columns``, such as lineage columns, are stored but excluded from change detection.
    With ``track_ignored``, a replace records their new values even for otherwise unchanged rows.
    Partitioning by ``blocks`` of a key column lets an upsert skip the history of unrelated keys.
    Null and duplicate keys are rejected; ``check_keys=False`` skips that shuffle if the caller guarantees valid keys.
    Without a persistent metastore, ``schema`` is required to reopen a table that has no rows yet.
    Set ``from_table`` if replace and upsert inputs are read directly from a stored table with the same blocks.
    They are then not materialized to scratch storage, and the initial load skips the shuffle.

    Each write takes a commit timestamp ``at`` (default: now) and returns its version. A write whose
    ``label`` is already in the log is skipped, which makes loads idempotent.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        keys: Sequence[str],
        ignore_columns: Sequence[str] = (),
        blocks: Blocks | None = None,
        check_keys: bool = True,
        track_ignored: bool = False,
        schema: str | None = None,
        from_table: bool = False,
    ):
        self.keys = list(keys)
        self.log = WriteLog(database, name)
        self._spark = database.spark
        self._ignore = list(ignore_columns)
        self._check_keys = check_keys
        self._track_ignored = track_ignored
        self._from_table = from_table
        history_schema = (
            schema
            and f"{schema}, {CHANGE_TYPE_COLUMN} STRING, {CHANGED_AT} TIMESTAMP, {VERSION} BIGINT"
        )
        self._entries = database.table(
            f"{name}_history",
            history_schema,
            [VERSION, blocks] if blocks else [VERSION],
        )

    def exists(self) -> bool:
        return not self.log.is_empty()

    def create(
        self, schema: StructType | str, at: datetime | None = None
    ) -> "VersionedTable":
        """Initialize the table with an empty version 0, unless it already exists."""
        return self._start(
            lambda: create_literal_df(self._spark, as_schema(schema).toNullable()),
            "create",
            at,
        )

    def convert(self, df: DataFrame, at: datetime | None = None) -> "VersionedTable":
        """Initialize the table with a copy of ``df`` as version 0, unless it already exists."""
        return self._start(lambda: self._with_checked_keys(df), "convert", at)

    def convert_table(self, name: str, at: datetime | None = None) -> "VersionedTable":
        """Initialize from an unversioned catalog table. See :meth:`convert`."""
        return self.convert(self._spark.table(name), at)

    def convert_folder(self, path: str, at: datetime | None = None) -> "VersionedTable":
        """Initialize from a directory of Parquet files. See :meth:`convert`."""
        return self.convert(self._spark.read.parquet(path), at)

    def replace(
        self,
        df: DataFrame,
        at: datetime | None = None,
        label: str | None = None,
        among: DataFrame | None = None,
    ) -> int:
        """Replace the table contents with ``df``, writing change records only for keys whose rows differ.

        If changes are limited to known keys, pass them as ``among`` to skip comparing the rest.
        """

        def build_changes(summary: LogSummary) -> DataFrame:
            if summary.first_filled is None:
                return self._first_entries(df)
            if among is None:
                return self._differences(self._state(summary), self._incoming(df))
            return self._differences(
                self._state_of(among, summary),
                self._incoming(filter_by_groups(df, among, self.keys)),
            )

        return self._write("replace", build_changes, at, label)

    def upsert(
        self, df: DataFrame, at: datetime | None = None, label: str | None = None
    ) -> int:
        """Upsert rows by key. Unchanged rows also get a change record, to capture their new lineage."""

        def build_changes(summary: LogSummary) -> DataFrame:
            if summary.first_filled is None:
                return self._first_entries(df)
            incoming_df = self._incoming(df)
            return diff_rows(
                self._state_of(incoming_df, summary),
                incoming_df,
                self.keys,
                self._ignore,
                deletes=False,
            )

        return self._write("upsert", build_changes, at, label)

    def merge(
        self,
        source_df: DataFrame,
        rule: MergeRule,
        at: datetime | None = None,
        label: str | None = None,
    ) -> int:
        """Update, insert and delete rows according to ``rule``, which must match on the table's keys."""
        if list(rule.keys) != self.keys:
            raise ValueError(f"The rule must match on the table's keys {self.keys}.")

        def build_changes(summary: LogSummary) -> DataFrame:
            incoming_df = self._with_checked_keys(materialize(source_df))
            current_df = materialize(self._state_of(incoming_df, summary))
            return diff_rows(
                current_df,
                compute_merged_rows(current_df, incoming_df, rule),
                self.keys,
                self._ignore,
            )

        return self._write("merge", build_changes, at, label)

    def update_where(
        self,
        condition: Column | str,
        values: Mapping[str, Column | str],
        at: datetime | None = None,
        label: str | None = None,
    ) -> int:
        """Update non-key columns in the current rows matching ``condition``."""
        if set(values) & set(self.keys):
            raise ValueError(f"The keys {self.keys} cannot be updated.")

        def build_changes(summary: LogSummary) -> DataFrame:
            assignments = {name: as_expression(value) for name, value in values.items()}
            return (
                self._state(summary)
                .filter(condition)
                .withColumns({**assignments, CHANGE_TYPE_COLUMN: F.lit(UPDATE)})
            )

        return self._write("update", build_changes, at, label)

    def delete_where(
        self,
        condition: Column | str,
        at: datetime | None = None,
        label: str | None = None,
    ) -> int:
        """Delete the current rows matching ``condition``."""

        def build_changes(summary: LogSummary) -> DataFrame:
            return (
                self._state(summary)
                .filter(condition)
                .withColumn(CHANGE_TYPE_COLUMN, F.lit(DELETE))
            )

        return self._write("delete", build_changes, at, label)

    def restore_deleted(
        self, version: int, at: datetime | None = None, label: str | None = None
    ) -> int:
        """Reinsert rows from ``version`` whose keys are no longer present. Current rows are unchanged."""

        def build_changes(summary: LogSummary) -> DataFrame:
            latest_df = self._newest(
                self._entries.read(),
                _resolve_version(summary, version),
                summary.latest.version,
            )
            deleted_keys_df = materialize(
                latest_df.filter(F.col(CHANGE_TYPE_COLUMN) == DELETE).select(*self.keys)
            )
            return self._state_of(deleted_keys_df, summary, version).withColumn(
                CHANGE_TYPE_COLUMN, F.lit(INSERT)
            )

        return self._write("restore", build_changes, at, label)

    def roll_back(
        self,
        version: int,
        at: datetime | None = None,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Restore an earlier snapshot as a new version, reading only the keys written since ``version``.

        ``before_commit`` receives the rows with their ``change`` column, so it can apply them to a copy of the table.
        """

        def build_changes(summary: LogSummary) -> DataFrame:
            later_changes_df = self._entries.read().filter(
                F.col(VERSION).between(
                    _resolve_version(summary, version) + 1, summary.latest.version
                )
            )
            changed_keys_df = materialize(
                later_changes_df.select(*self.keys).distinct()
            )
            current_df = self._state_of(changed_keys_df, summary)
            target_df = self._state_of(changed_keys_df, summary, version)
            changes_df = materialize(self._differences(current_df, target_df))
            if before_commit:
                before_commit(changes_df)
            return changes_df

        return self._write("rollback", build_changes, at, None)

    @scratch_scope()
    def prune(self, retention: timedelta, now: datetime | None = None) -> int:
        """Purge change records that no snapshot in the retention period needs. Older versions become unreadable."""
        commit = self.last_write().followed_by("prune", now)
        cutoff_version = max(
            self._summary_at(commit.committed_at - retention).matches or 0,
            commit.oldest_readable,
        )
        # Commit first: if the purge is interrupted, reads must fail rather than return a partial snapshot.
        self.log.record(replace(commit, oldest_readable=cutoff_version))

        # Each key has at most one record per version, so window partitions stay small.
        is_superseded = F.col(VERSION) < F.max(VERSION).over(
            Window.partitionBy(*self.keys)
        )
        candidates_df = self._entries.read().filter(F.col(VERSION) <= cutoff_version)
        expired_df = candidates_df.withColumn(
            "_needless", is_superseded | (F.col(CHANGE_TYPE_COLUMN) == DELETE)
        ).filter("_needless")
        delete_groups(self._entries, expired_df.select(*self.keys, VERSION))
        return commit.version

    def last_write(self) -> Commit:
        return self._summary().latest

    def latest_version(self) -> int:
        return self.last_write().version

    def read(self, version: int | None = None) -> DataFrame:
        """Return the snapshot at ``version``, defaulting to the latest."""
        return self._state(self._summary(), version)

    def read_at(self, timestamp: datetime) -> DataFrame:
        """Return the snapshot as of ``timestamp`` (inclusive), or no rows if it precedes the first commit."""
        summary = self._summary_at(resolve_timestamp(timestamp))
        return (
            self._state(summary).limit(0)
            if summary.matches is None
            else self._state(summary, summary.matches)
        )

    def changes(self) -> DataFrame:
        """Return all retained change records: the table's columns plus ``version``, ``changed_at`` and ``change``."""
        return self._entries.read().filter(F.col(VERSION) <= self.latest_version())

    def _state(self, summary: LogSummary, version: int | None = None) -> DataFrame:
        """Build a snapshot. The initial load, usually most of the data, has unique keys and skips deduplication."""
        version = _resolve_version(summary, version)
        history_df = self._entries.read()
        base_version = min(summary.first_filled or 0, version)
        snapshot_df = history_df.filter(F.col(VERSION) == base_version)
        if version > base_version:
            changed_keys_df = history_df.filter(
                F.col(VERSION).between(base_version + 1, version)
            ).select(*self.keys)
            snapshot_df = self._without_keys(snapshot_df, changed_keys_df).unionByName(
                self._newest(history_df, base_version, version)
            )
        return snapshot_df.filter(F.col(CHANGE_TYPE_COLUMN) != DELETE).drop(
            *HISTORY_COLUMNS
        )

    def _without_keys(self, history_df: DataFrame, keys: DataFrame) -> DataFrame:
        id_columns = self._entries.layout.ids_among(self.keys)
        if id_columns and not fits_broadcast(
            self._spark,
            compute_metrics(keys, size=F.sum(estimate_row_bytes(keys)))["size"] or 0,
        ):
            candidates_df, unaffected_df = split_match_candidates(
                history_df, keys.select(*id_columns)
            )
            return unaffected_df.unionByName(
                lookup_join(
                    candidates_df, disable_broadcast(keys), self.keys, "left_anti"
                )
            )
        return lookup_join(history_df, keys, self.keys, "left_anti")

    def _with_keys(self, history_df: DataFrame, keys: DataFrame) -> DataFrame:
        """Semi-join to ``keys``. At most one record per key and version means no skew, so later steps can reuse the shuffle."""
        if id_columns := self._entries.layout.ids_among(self.keys):
            history_df, _ = split_match_candidates(history_df, keys.select(*id_columns))
            keys = disable_broadcast(keys)
        return history_df.join(keys, self.keys, "left_semi").select(
            *map(quoted, history_df.columns)
        )

    def _newest(
        self, history_df: DataFrame, after_version: int, end_version: int
    ) -> DataFrame:
        return first_per_key(
            history_df.filter(F.col(VERSION).between(after_version + 1, end_version)),
            self.keys,
            F.desc(VERSION),
        )

    def _state_of(
        self, df: DataFrame, summary: LogSummary, version: int | None = None
    ) -> DataFrame:
        """Return the snapshot restricted to the keys in ``df``."""
        candidates_df = self._entries.scan_near(df, self.keys).drop(
            *self._entries.layout.hidden
        )
        history_df = self._with_keys(candidates_df, df.select(*self.keys))
        return (
            self._newest(history_df, -1, _resolve_version(summary, version))
            .filter(F.col(CHANGE_TYPE_COLUMN) != DELETE)
            .drop(*HISTORY_COLUMNS)
        )

    def _differences(self, before_df: DataFrame, after_df: DataFrame) -> DataFrame:
        changes_df = diff_rows(before_df, after_df, self.keys, self._ignore)
        return (
            changes_df
            if self._track_ignored
            else changes_df.filter(F.col(CHANGE_TYPE_COLUMN) != UNCHANGED)
        )

    def _summary(self, condition: Column | None = None) -> LogSummary:
        if not self.exists():
            raise VersionUnavailableError(f"{self._entries.name} has not been created.")
        return self.log.summary(condition)

    def _summary_at(self, timestamp: datetime) -> LogSummary:
        return self._summary(F.col("committed_at") <= timestamp)

    def _with_checked_keys(self, df: DataFrame) -> DataFrame:
        if self._check_keys:
            require_unique_keys(df, self.keys)
        return df

    def _first_entries(self, df: DataFrame) -> DataFrame:
        return self._incoming(df, read_once=not self._check_keys).withColumn(
            CHANGE_TYPE_COLUMN, F.lit(INSERT)
        )

    def _incoming(self, df: DataFrame, *, read_once: bool = False) -> DataFrame:
        conformed_df = self._entries.conform(
            df.withColumns(dict.fromkeys(HISTORY_COLUMNS, F.lit(None)))
        )
        df = conformed_df.drop(*HISTORY_COLUMNS)
        return self._with_checked_keys(
            df if read_once or self._from_table else materialize(df)
        )

    def _start(
        self,
        build_initial_df: Callable[[], DataFrame],
        operation: str,
        at: datetime | None,
    ) -> "VersionedTable":
        if not self.exists():
            df = build_initial_df()
            if set(df.columns) & set(HISTORY_COLUMNS):
                raise ValueError(
                    f"A versioned table cannot have columns named {HISTORY_COLUMNS}."
                )
            self._store(
                Commit(0, resolve_timestamp(at), operation),
                df.withColumn(CHANGE_TYPE_COLUMN, F.lit(INSERT)),
            )
        return self

    @scratch_scope()
    def _write(
        self,
        operation: str,
        build_changes: Callable[[LogSummary], DataFrame],
        at: datetime | None,
        label: str | None,
    ) -> int:
        summary = self._summary(F.col("label") == label)
        if summary.matches is not None:
            return summary.matches
        is_prepartitioned = self._from_table and summary.first_filled is None
        return self._store(
            summary.latest.followed_by(operation, at, label),
            build_changes(summary),
            regroup=not is_prepartitioned,
        )

    def _store(
        self, commit: Commit, changes_df: DataFrame, *, regroup: bool = True
    ) -> int:
        commit_columns = {
            CHANGED_AT: F.lit(commit.committed_at),
            VERSION: F.lit(commit.version).cast("bigint"),
        }
        changes_df = changes_df.withColumns(commit_columns)
        self._entries.declare(changes_df.schema).put(
            {VERSION: commit.version}, changes_df, regroup=regroup
        )
        change_types_df = (
            self._entries.read()
            .filter(F.col(VERSION) == commit.version)
            .select(CHANGE_TYPE_COLUMN)
        )
        count_exprs = {
            name: F.count_if(F.col(CHANGE_TYPE_COLUMN) == change_type)
            for change_type, name in _COUNT_COLUMN_BY_CHANGE.items()
        }
        return self.log.record(commit, compute_metrics(change_types_df, **count_exprs))


def _resolve_version(summary: LogSummary, version: int | None) -> int:
    """Return ``version``, defaulting to the latest. Raise if it does not exist or has been pruned."""
    oldest = summary.latest.oldest_readable
    latest = summary.latest.version
    if version is not None and not oldest <= version <= latest:
        raise VersionUnavailableError(
            f"Version {version} cannot be read; versions {oldest} to {latest} can."
        )
    return latest if version is None else version
