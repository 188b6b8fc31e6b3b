"""Data quality checks on an archive."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics import checks
from pitwall.sources import feeds
from pitwall.sources.archive import Archive
from pitwall.warehouse.direct import DirectTables


def landing_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count raw result rows and distinct drivers per delivery and race, before loading."""
    return checks.profile_deliveries(Archive(spark, archive_dir).read(feeds.RESULTS))


def partition_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count race results per race and season to detect missing and oversized races."""
    return checks.race_profile(DirectTables(spark, archive_dir).race_results())


def duplicate_result_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find stored results with a duplicate (race, driver) key."""
    return checks.repeated_entries(
        DirectTables(spark, archive_dir).processed(feeds.RESULTS)
    )


def delivery_reconcile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile each delivery's result row counts by load outcome, alongside the stored table's row count."""
    return checks.reconcile_results(Archive(spark, archive_dir).read(feeds.RESULTS))


def orphan_results(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find results excluded from the race results because their delivery lacks a referenced dimension row."""
    input_feeds = (
        feeds.RESULTS,
        feeds.RACES,
        feeds.CIRCUITS,
        feeds.DRIVERS,
        feeds.CONSTRUCTORS,
    )
    return checks.find_orphan_results(
        *map(DirectTables(spark, archive_dir).accepted, input_feeds)
    )


def merge_key_violations(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find races with null, duplicate or conflicting merge keys in a lap time or pit stop delivery."""
    archive = Archive(spark, archive_dir)
    return checks.find_key_violations(
        {feed: archive.read(feed) for feed in (feeds.LAP_TIMES, feeds.PIT_STOPS)}
    )


def laps_against_results(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find race entries whose lap times do not reconcile with their result."""
    tables = DirectTables(spark, archive_dir)
    return checks.find_lap_result_mismatches(
        tables.processed(feeds.LAP_TIMES), tables.latest_results()
    )


def approx_feed_cardinality(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate distinct race, driver and entry counts for each incremental feed, per delivery and overall."""
    archive = Archive(spark, archive_dir)
    return checks.estimate_feed_cardinality(
        {feed: archive.read(feed) for feed in feeds.INCREMENTAL_FEEDS}
    )
