"""Time travel and delivery rollback for the warehouse's twelve tables.

The tables themselves remain plain Parquet. Each has a companion :class:`VersionedTable`, where the
pipeline records a delivery's changes. Every table's version is checkpointed before a delivery is loaded.
"""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.merge import CHANGE_TYPE_COLUMN, DELETE
from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.frames import create_literal_df
from pitwall.sources.feeds import ENTRY_KEY, FEEDS, FILE_DATE, INCREMENTAL_FEEDS
from pitwall.tables.changes import replace_groups
from pitwall.tables.history import VERSION, VersionedTable, VersionUnavailableError
from pitwall.warehouse.layers import TABLES, Warehouse
from pitwall.warehouse.orphans import PendingResults
from pitwall.warehouse.progress import ProgressTracker
from pitwall.warehouse.publish import STANDINGS

LINEAGE_COLUMNS = (
    "data_source",
    FILE_DATE,
    "ingestion_date",
    "created_date",
    "updated_date",
)
ROLLBACK_SCHEMA = """
    table_name STRING, rows_before BIGINT, rows_removed BIGINT, rows_restored BIGINT, rows_reverted BIGINT,
    rows_after BIGINT
"""

# Standings are keyed by nullable name columns, so their history uses the JSON-encoded key instead.
_STANDING_KEY = "standing_key"
_KEYS_BY_TABLE = {
    **{feed.name: feed.merge_key or feed.identity for feed in FEEDS},
    **dict.fromkeys(("race_results", "calculated_race_results"), ENTRY_KEY),
    **dict.fromkeys(STANDINGS, (_STANDING_KEY,)),
}
_UPSERTED_WITH_DATE = ("race_results", *(feed.name for feed in INCREMENTAL_FEEDS))


class WarehouseHistory:
    """Version history maintained by ``Pipeline(..., keep_history=True)``. It can be enabled at any delivery."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        schema = "file_date DATE, table_name STRING, version BIGINT"
        self._marks = warehouse.processed.table(
            "versions_before_delivery", schema, [FILE_DATE]
        )

    def is_kept(self) -> bool:
        """Return whether history is enabled. Once it is, every change must be recorded."""
        return self.versions("results").exists()

    def versions(self, name: str) -> VersionedTable:
        """Return the version history of a warehouse table."""
        make_versioned_table = partial(
            VersionedTable,
            self._warehouse.layer_of(name),
            name,
            _KEYS_BY_TABLE[name],
            check_keys=False,
        )
        if name in STANDINGS:
            return make_versioned_table(
                schema=f"{TABLES[name]}, {_STANDING_KEY} STRING"
            )
        blocks = next(iter(self._warehouse.table(name).layout.blocks), None)
        return make_versioned_table(
            LINEAGE_COLUMNS,
            blocks,
            track_ignored=True,
            schema=TABLES[name],
            from_table=True,
        )

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """Read a table as of a version, even one that has been rolled back."""
        return self.versions(name).read(version).drop(_STANDING_KEY)

    def read_before(self, name: str, file_date: date) -> DataFrame:
        """Read a table as it was before a delivery was first loaded."""
        return self.read(name, self._versions_before(file_date)[name])

    def begin(self, file_date: date) -> None:
        """Checkpoint the table versions before a delivery, unless an earlier attempt already did."""

        def build_checkpoint(name: str) -> tuple[date, str, int]:
            return (
                file_date,
                name,
                self.versions(name).convert(self._keyed(name)).latest_version(),
            )

        if not self._marks.partitions({FILE_DATE: file_date}):
            checkpoints = run_concurrently(
                self._spark, (partial(build_checkpoint, name) for name in TABLES)
            )
            self._marks.put(
                {FILE_DATE: file_date},
                create_literal_df(self._spark, self._marks.read().schema, checkpoints),
            )

    def record(self, names: Collection[str], file_date: date | None = None) -> None:
        """Commit a version of each named table, diffing the rows a delivery may have changed or, by default, all rows."""
        run_concurrently(
            self._spark, (partial(self._record, name, file_date) for name in names)
        )

    def roll_back(self, file_date: date) -> DataFrame:
        """Roll back a delivery and all later ones so they can be reloaded, and return row counts per table.

        Rows are restored from the history and committed to it as a new version. Quarantined records
        remain until their delivery is reloaded. If the rollback is interrupted, run it again.
        """
        target_versions = self._versions_before(file_date)
        rollback_dates = sorted(
            (day for (day,) in self._marks.partitions() if day >= file_date),
            reverse=True,
        )
        progress = ProgressTracker(self._warehouse)
        if not progress.published().issuperset(rollback_dates):
            self.record(
                TABLES
            )  # A partially failed run has written rows that are not yet in the history.

        report = run_concurrently(
            self._spark,
            (partial(self._roll_back, name, target_versions[name]) for name in TABLES),
        )
        PendingResults(self._warehouse).forget_from(file_date)
        for day in rollback_dates:
            progress.forget(day)
            self._marks.clear({FILE_DATE: day})
        return create_literal_df(self._spark, ROLLBACK_SCHEMA, report)

    def _record(self, name: str, file_date: date | None) -> None:
        history = self.versions(name)
        df = self._keyed(name)
        in_delivery = F.col(FILE_DATE) == file_date
        if file_date and name in _UPSERTED_WITH_DATE:
            history.upsert(df.filter(in_delivery))
        elif file_date and name == "calculated_race_results":
            history.replace(
                df, among=self._warehouse.read("results").filter(in_delivery)
            )
        else:
            history.replace(df)

    def _roll_back(self, name: str, version: int) -> tuple:
        table = self._warehouse.table(name)
        history = self.versions(name)

        def apply_changes(changes_df: DataFrame) -> None:
            if name in STANDINGS:
                seasons = table.layout.partitions_of(changes_df)
                table.replace_partitions(
                    self.read(name, version).filter(table.layout.selects(seasons)),
                    seasons,
                )
            else:
                replace_groups(
                    table,
                    changes_df.filter(F.col(CHANGE_TYPE_COLUMN) != DELETE).drop(
                        CHANGE_TYPE_COLUMN
                    ),
                    _KEYS_BY_TABLE[name],
                    changes_df,
                )

        rows_before = table.count()
        is_rollback_version = F.col(VERSION) == history.roll_back(
            version, before_commit=apply_changes
        )
        counts = (
            history.log.read()
            .filter(is_rollback_version)
            .select("rows_deleted", "rows_inserted", "rows_updated")
            .first()
        )
        return name, rows_before, *counts, table.count()

    def _keyed(self, name: str) -> DataFrame:
        df = self._warehouse.read(name)
        if name in STANDINGS:
            return df.withColumn(
                _STANDING_KEY, F.to_json(F.struct("race_year", *STANDINGS[name]))
            )
        return df

    def _versions_before(self, file_date: date) -> Mapping[str, int]:
        versions = dict(
            self._marks.read()
            .filter(F.col(FILE_DATE) == file_date)
            .drop(FILE_DATE)
            .collect()
        )
        if not versions:
            raise VersionUnavailableError(
                f"No delivery of {file_date} has been loaded with history."
            )
        return versions
