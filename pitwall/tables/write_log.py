"""A table's commit log, stored as a regular table with one row per version."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.runtime.frames import create_literal_df
from pitwall.runtime.measures import compute_metrics
from pitwall.tables import changes
from pitwall.tables.catalog import Database
from pitwall.tables.layout import Blocks

COUNT_COLUMNS = ("rows_inserted", "rows_updated", "rows_deleted", "rows_unchanged")

LOG_SCHEMA = """
    version BIGINT, committed_at TIMESTAMP, operation STRING, label STRING, oldest_readable BIGINT, table_rows BIGINT,
    rows_inserted BIGINT, rows_updated BIGINT, rows_deleted BIGINT, rows_unchanged BIGINT
"""

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def resolve_timestamp(timestamp: datetime | None) -> datetime:
    """Return the given timestamp, which must be timezone-aware, or default to the current UTC time."""
    if timestamp is not None and timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} has no time zone.")
    return timestamp or datetime.now(timezone.utc)


@dataclass(frozen=True)
class Commit:
    """Metadata for one write. ``label`` is a caller-supplied name, such as a delivery date."""

    version: int
    committed_at: datetime
    operation: str
    label: str | None = None
    oldest_readable: int = 0
    table_rows: int = 0

    def followed_by(
        self,
        operation: str,
        timestamp: datetime | None = None,
        label: str | None = None,
    ) -> "Commit":
        """Create the next commit, carrying over the table's row count from before the write."""
        timestamp = (
            resolve_timestamp(timestamp)
            if timestamp
            else max(resolve_timestamp(None), self.committed_at)
        )
        if timestamp < self.committed_at:
            raise ValueError(
                f"A write at {timestamp} cannot follow version {self.version} of {self.committed_at}."
            )
        return Commit(
            self.version + 1,
            timestamp,
            operation,
            label,
            self.oldest_readable,
            self.table_rows,
        )


@dataclass(frozen=True)
class LogSummary:
    """The ``latest`` commit, the first non-empty version, and the last version that ``matches`` a condition."""

    latest: Commit
    first_filled: int | None
    matches: int | None


class WriteLog:
    """The commit log of table ``name``. Versions are numbered consecutively from 0."""

    def __init__(self, database: Database, name: str):
        self._table = database.table(f"{name}_versions", LOG_SCHEMA, ["version"])

    def read(self) -> DataFrame:
        """Return every version with its commit time, operation and changed row counts."""
        return self._table.read().select(
            "version",
            "committed_at",
            "operation",
            "label",
            *COUNT_COLUMNS,
            "table_rows",
        )

    def is_empty(self) -> bool:
        return self._table.is_new()

    def summary(self, condition: Column | None = None) -> LogSummary:
        """Summarize a non-empty log for readers and writers. Collects one row regardless of log size."""
        log_df = self._table.read().withColumn(
            "matches", F.lit(False) if condition is None else condition
        )
        metrics = compute_metrics(
            log_df.withColumn("committed_at", F.unix_micros("committed_at")),
            latest=F.max_by(
                F.struct(*(field.name for field in fields(Commit))), "version"
            ),
            first_filled=F.min(F.when(F.col("table_rows") > 0, F.col("version"))),
            matches=F.max(F.when(F.col("matches"), F.col("version"))),
        )
        version, micros, *rest = metrics.pop("latest")
        return LogSummary(
            Commit(version, _EPOCH + timedelta(microseconds=micros), *rest), **metrics
        )

    def record(self, commit: Commit, counts: Mapping[str, int] | None = None) -> int:
        """Log a completed write with its row counts and return its version."""
        counts = {**dict.fromkeys(COUNT_COLUMNS, 0), **(counts or {})}
        table_rows = (
            commit.table_rows + counts["rows_inserted"] - counts["rows_deleted"]
        )
        entry = (
            commit.version,
            commit.committed_at,
            commit.operation,
            commit.label,
            commit.oldest_readable,
        )
        row = (*entry, table_rows, *(counts[name] for name in COUNT_COLUMNS))
        self._table.put(
            {"version": commit.version},
            create_literal_df(self._table.spark, LOG_SCHEMA, [row]),
        )
        return commit.version


class LoggedTable:
    """A table with no primary key that allows duplicates and logs its appends and deletes.

    Row-level history requires a key, so only row counts are logged. They come from counting the
    stored table after each write, which only needs the Parquet footers.
    """

    def __init__(
        self, database: Database, name: str, partition_by: Sequence[str | Blocks] = ()
    ):
        self.table = database.table(name, partition_by=partition_by)
        self.log = WriteLog(database, name)

    def create(self, schema: StructType) -> "LoggedTable":
        """Register the table and commit version 0 if its log is empty."""
        self.table.declare(schema)
        if self.log.is_empty():
            self._record(Commit(0, resolve_timestamp(None), "create"))
        return self

    def append(self, df: DataFrame) -> int:
        commit = self.log.summary().latest.followed_by("append")
        self.table.append(df)
        return self._record(commit)

    def delete_where(self, condition: Column | str) -> int:
        commit = self.log.summary().latest.followed_by("delete")
        changes.delete_where(self.table, condition)
        return self._record(commit)

    def _record(self, commit: Commit) -> int:
        row_delta = self.table.count() - commit.table_rows
        return self.log.record(
            commit,
            {"rows_inserted": max(row_delta, 0), "rows_deleted": max(-row_delta, 0)},
        )
