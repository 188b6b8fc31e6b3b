"""Replay archived deliveries through the loaders as landing files and return the stored data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics import checks
from pitwall.plans.workspace import (
    DATA_SOURCE,
    create_pipeline_from_archive,
    pipeline_from_files,
)
from pitwall.sources import feeds
from pitwall.sources.archive import Archive
from pitwall.sources.feeds import FILE_DATE, Feed
from pitwall.warehouse.ingest import LoadReport, load_delivery
from pitwall.warehouse.pipeline import Pipeline
from pitwall.warehouse.progress import ProgressTracker


def ingest_circuits(
    spark: SparkSession, archive_dir: str, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Load circuits from CSV; each delivery overwrites the table."""
    return _ingest(Archive(spark, archive_dir), feeds.CIRCUITS, data_source)


def ingest_races(
    spark: SparkSession, archive_dir: str, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Load the race calendar from CSV with start times in UTC; each delivery overwrites the table."""
    return _ingest(Archive(spark, archive_dir), feeds.RACES, data_source)


def ingest_constructors(
    spark: SparkSession, archive_dir: str, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Load constructors from JSON Lines; each delivery overwrites the table."""
    return _ingest(Archive(spark, archive_dir), feeds.CONSTRUCTORS, data_source)


def ingest_drivers(
    spark: SparkSession, archive_dir: str, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Load drivers from JSON Lines, flattening the nested name to a string; each delivery overwrites the table."""
    return _ingest(Archive(spark, archive_dir), feeds.DRIVERS, data_source)


def ingest_results(
    spark: SparkSession, archive_dir: str, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Upsert results from JSON Lines, deduplicating each delivery by race and driver."""
    return _ingest(Archive(spark, archive_dir), feeds.RESULTS, data_source)


def ingest_pit_stops(
    spark: SparkSession, archive_dir: str, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Upsert pit stops from JSON arrays, keyed on race, driver and stop."""
    return _ingest(Archive(spark, archive_dir), feeds.PIT_STOPS, data_source)


def ingest_lap_times(
    spark: SparkSession, archive_dir: str, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Upsert lap times from folders of headerless CSV files, keyed on race, driver and lap."""
    return _ingest(Archive(spark, archive_dir), feeds.LAP_TIMES, data_source)


def ingest_qualifying(
    spark: SparkSession, archive_dir: str, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Upsert qualifying times from folders of JSON arrays, keyed on qualifying ID and race."""
    return _ingest(Archive(spark, archive_dir), feeds.QUALIFYING, data_source)


def ingest_all_feeds(
    spark: SparkSession, archive_dir: str, data_source: str = DATA_SOURCE
) -> DataFrame:
    """Load all eight feeds one delivery at a time and return the read and stored row counts for each load."""
    with pipeline_from_files(
        Archive(spark, archive_dir), feeds.FEEDS, data_source=data_source
    ) as pipeline:
        for file_date in pipeline.deliveries():
            pipeline.load(file_date)
    return (
        ProgressTracker(pipeline.warehouse)
        .loads()
        .select("feed", FILE_DATE, "rows_read", "rows_stored")
    )


def reload_earlier_delivery(
    spark: SparkSession, archive_dir: str, file_date: date | None = None
) -> DataFrame:
    """Load all results, then reload one delivery (default: second to last). Its rows overwrite later corrections."""
    pipeline = create_pipeline_from_archive(
        Archive(spark, archive_dir), [feeds.RESULTS], tables=()
    )
    last_two_dates = [report.file_date for report in _load_all(pipeline)][-2:]
    if last_two_dates:
        load_delivery(
            pipeline.warehouse,
            pipeline.source,
            DATA_SOURCE,
            file_date or last_two_dates[0],
            pipeline.feeds,
        )
    results_df = pipeline.warehouse.read("results")
    return results_df.select(
        "result_id", "race_id", "driver_id", "position", "points", FILE_DATE
    )


def quarantine_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the incremental feeds and count quarantined records per feed, delivery and reason."""
    pipeline = create_pipeline_from_archive(
        Archive(spark, archive_dir), feeds.INCREMENTAL_FEEDS, tables=()
    )
    _load_all(pipeline)
    return checks.refusals(
        {feed: pipeline.warehouse.quarantine(feed).read() for feed in pipeline.feeds}
    )


def _ingest(archive: Archive, feed: Feed, data_source: str) -> DataFrame:
    with pipeline_from_files(archive, [feed], data_source=data_source) as pipeline:
        _load_all(pipeline)
    return pipeline.warehouse.read(feed.name)


def _load_all(pipeline: Pipeline) -> list[LoadReport]:
    reports = []
    for file_date, delivered_feeds in pipeline.deliveries().items():
        reports += load_delivery(
            pipeline.warehouse,
            pipeline.source,
            pipeline.data_source,
            file_date,
            delivered_feeds,
        )
    return reports
