"""Load an archive into versioned tables and run change history and time travel queries on them.

Version 0 is the empty table. Each delivery commits a new version, timestamped at midnight UTC on its file date.
"""

from datetime import datetime, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.times import midnight_utc
from pitwall.operators.joins import with_match_flag
from pitwall.operators.merge import CHANGE_TYPE_COLUMN
from pitwall.plans.workspace import race_blocks
from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.scratch import materialize, create_scratch_folder
from pitwall.sources.archive import Archive
from pitwall.sources.feeds import (
    DRIVERS,
    FILE_DATE,
    LAP_TIMES,
    PIT_STOPS,
    RESULTS,
    Feed,
)
from pitwall.tables.catalog import Database
from pitwall.tables.history import CHANGED_AT, VERSION, VersionedTable
from pitwall.tables.write_log import LoggedTable
from pitwall.warehouse.direct import DirectTables

DRIVER_DETAIL_COLUMNS = ("driver_ref", "number", "code", "name", "dob", "nationality")
AUDIT_TIMESTAMP = datetime(2021, 4, 1, 12, tzinfo=timezone.utc)


def driver_change_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the driver rows inserted, updated and deleted by each delivery."""
    history = _build_versioned_table(spark, archive_dir, DRIVERS).changes()
    return history.select(
        VERSION, "driver_id", CHANGED_AT, CHANGE_TYPE_COLUMN, *DRIVER_DETAIL_COLUMNS
    )


def results_history_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the commit time, change counts and resulting row count for each load of the results table."""
    commits = (
        _build_versioned_table(spark, archive_dir, RESULTS)
        .log.read()
        .filter(F.col(VERSION) > 0)
    )
    return commits.select(
        VERSION,
        "committed_at",
        "rows_inserted",
        "rows_updated",
        "rows_unchanged",
        "table_rows",
    )


def results_as_of_version(
    spark: SparkSession, archive_dir: str, version: int = 2
) -> DataFrame:
    """Return the results as of ``version``, capped at the latest version."""
    results = _build_versioned_table(spark, archive_dir, RESULTS)
    snapshot = results.read(min(version, results.latest_version()))
    return snapshot.select(
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "position",
        "points",
        FILE_DATE,
    )


def lap_times_as_of_timestamp(
    spark: SparkSession, archive_dir: str, moment: datetime = AUDIT_TIMESTAMP
) -> DataFrame:
    """Return the lap times as of the given timestamp."""
    laps = _build_versioned_table(spark, archive_dir, LAP_TIMES).read_at(moment)
    return laps.select(*LAP_TIMES.columns, FILE_DATE)


def restore_deleted_drivers(
    spark: SparkSession, archive_dir: str, version: int = 1
) -> DataFrame:
    """Restore drivers that existed at ``version`` and were later deleted, then return all drivers.

    Raises an error if the version does not exist, unless the archive has no drivers at all.
    """
    drivers = _build_versioned_table(spark, archive_dir, DRIVERS)
    last_commit = drivers.last_write()
    restore_version = (
        drivers.restore_deleted(version, at=last_commit.committed_at)
        if last_commit.version
        else None
    )
    restored_ids = (
        drivers.changes().filter(F.col(VERSION) == restore_version).select("driver_id")
    )
    return with_match_flag(
        drivers.read().select("driver_id", *DRIVER_DETAIL_COLUMNS),
        restored_ids,
        "restored",
    )


def prune_results_history(
    spark: SparkSession, archive_dir: str, retain_hours: tuple[int, ...] = (168, 0)
) -> DataFrame:
    """Prune results history for each retention period in turn, as of the last load; count entries kept per delivery."""
    results = _build_versioned_table(spark, archive_dir, RESULTS)

    def count_entries(alias: str) -> DataFrame:
        return materialize(
            results.changes().groupBy(FILE_DATE).agg(F.count("*").alias(alias))
        )

    written_counts = count_entries("entries_written")
    summaries = []
    for hours in retain_hours:
        results.prune(timedelta(hours=hours), now=results.last_write().committed_at)
        summary = written_counts.join(
            count_entries("entries_kept"), FILE_DATE, "left"
        ).fillna({"entries_kept": 0})
        summaries.append(summary.select(F.lit(hours).alias("retain_hours"), "*"))
    return reduce(DataFrame.unionByName, summaries)


def convert_to_versioned(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Convert a plain table and a Parquet folder of the current drivers to versioned tables; return both histories."""
    database = Database.scratch(spark)
    drivers = (
        DirectTables(spark, archive_dir)
        .processed(DRIVERS)
        .select("driver_id", *DRIVER_DETAIL_COLUMNS)
    )
    plain_table = database.table("drivers").create(drivers)
    folder = f"{create_scratch_folder(spark, 'export')}/drivers"
    plain_table.read().write.parquet(folder)

    conversions = {
        "table": partial(
            VersionedTable(database, "drivers", DRIVERS.identity).convert_table,
            plain_table.name,
        ),
        "folder": partial(
            VersionedTable(
                database, "exported_drivers", DRIVERS.identity
            ).convert_folder,
            folder,
        ),
    }
    histories = (
        table.changes().select(
            F.lit(source).alias("source"),
            *drivers.columns,
            VERSION,
            CHANGE_TYPE_COLUMN,
            CHANGED_AT,
        )
        for source, table in zip(
            conversions, run_concurrently(spark, conversions.values())
        )
    )
    return reduce(DataFrame.unionByName, histories)


def append_delete_log(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Append each delivery to a keyless pit stop table, delete untimed stops, run a full backfill; return the log."""
    archive = Archive(spark, archive_dir)
    stops = LoggedTable(Database.scratch(spark), "pit_stops", [FILE_DATE]).create(
        PIT_STOPS.record_schema
    )
    for file_date in archive.deliveries(PIT_STOPS):
        stops.append(archive.read(PIT_STOPS, file_date))
    stops.delete_where("milliseconds IS NULL")
    stops.append(archive.read(PIT_STOPS))
    count_exprs = (
        "rows_inserted AS rows_added",
        "rows_deleted AS rows_removed",
        "table_rows",
    )
    return stops.log.read().selectExpr(VERSION, "operation", *count_exprs)


def _build_versioned_table(
    spark: SparkSession, archive_dir: str, feed: Feed
) -> VersionedTable:
    """Build the feed's processed table with one version per delivery."""
    tables = DirectTables(spark, archive_dir)
    file_dates = tables.archive.deliveries(feed)
    blocks = race_blocks(tables.archive, feed) if feed.merge_key else None
    keys = feed.merge_key or feed.identity
    table = VersionedTable(
        Database.scratch(spark), feed.name, keys, [FILE_DATE], blocks, check_keys=False
    )
    table.create(
        tables.accepted(feed).schema,
        at=midnight_utc(file_dates[0]) if file_dates else None,
    )
    write_fn = table.upsert if feed.merge_key else table.replace
    for file_date in file_dates:
        write_fn(
            tables.accepted(feed, file_date),
            at=midnight_utc(file_date),
            label=str(file_date),
        )
    return table
