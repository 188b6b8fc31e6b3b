"""Data quality checks: delivery profiling, load reconciliation and cross-feed consistency."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.analytics.timing import lap_totals
from pitwall.functions.predicates import all_not_null
from pitwall.functions.scoring import is_first
from pitwall.operators.dedupe import (
    CONFLICTING_COLUMN,
    COPIES_COLUMN,
    deduplicate_with_stats,
)
from pitwall.operators.joins import lookup_join, disable_broadcast, with_match_flag
from pitwall.runtime.scratch import materialize
from pitwall.sources.feeds import ENTRY_KEY, FILE_DATE, Feed

# A sketch retains the 2**14 smallest hashes: exact below that cardinality, with about 0.8% error above it.
HLL_LG_CONFIG_K = 14
# Merge the per-partition sketches in two stages so that no single task has to merge them all.
SKETCH_MERGE_BUCKETS = 512


def profile_deliveries(results: DataFrame) -> DataFrame:
    """Count the raw rows and distinct drivers per delivery and race."""
    counts = results.groupBy(FILE_DATE, "race_id").agg(
        F.count("*").alias("row_count"), F.count_distinct("driver_id").alias("drivers")
    )
    return counts.orderBy(FILE_DATE, F.desc_nulls_last("race_id"))


def race_profile(race_results: DataFrame) -> DataFrame:
    """Return stored row counts per race with the season total, to help detect missing and oversized races."""
    per_race = materialize(
        race_results.groupBy("race_year", "race_id").agg(
            F.count("*").alias("row_count"), F.max(FILE_DATE).alias("last_file_date")
        )
    )
    per_season = per_race.groupBy("race_year").agg(
        F.sum("row_count").alias("season_rows")
    )
    return lookup_join(per_race, per_season, ["race_year"], match_nulls=True)


def season_profile(race_results: DataFrame) -> DataFrame:
    """Aggregate rows, races, wins and points per season and delivery."""
    return race_results.groupBy("race_year", FILE_DATE).agg(
        F.count("*").alias("result_rows"),
        F.count_distinct("race_id").alias("races"),
        F.count_if(is_first()).alias("wins"),
        F.sum("points").alias("total_points"),
    )


def repeated_entries(stored_results: DataFrame) -> DataFrame:
    """Return stored results with a duplicate (race, driver) key, with the key's row count in ``copies``.

    Each load deduplicates by race and driver, so a window partition has at most one row per delivery.
    """
    copies = F.count("*").over(Window.partitionBy(*ENTRY_KEY)).alias("copies")
    return stored_results.select(
        "result_id", *ENTRY_KEY, "position", "points", FILE_DATE, copies
    ).filter("copies > 1")


def reconcile_results(results: DataFrame) -> DataFrame:
    """Reconcile each delivery's row counts: read, rejected, duplicate, accepted and still current."""
    entries = results.groupBy(FILE_DATE, *ENTRY_KEY).agg(
        F.min("result_id").alias("result_id"), F.count("*").alias("rows")
    )
    latest_file_date = F.max(FILE_DATE).over(Window.partitionBy("result_id", "race_id"))
    is_accepted = F.isnotnull("race_id")
    deliveries = materialize(
        entries.withColumn("is_current", F.col(FILE_DATE) == latest_file_date)
        .groupBy(FILE_DATE)
        .agg(
            F.sum("rows").alias("rows_read"),
            _sum_where(~is_accepted, F.col("rows")).alias("rows_refused"),
            _sum_where(is_accepted, F.col("rows") - 1).alias("rows_duplicate"),
            F.count_if(is_accepted).alias("rows_accepted"),
            F.count_if(is_accepted & F.col("is_current")).alias("rows_current"),
        )
    )
    return deliveries.withColumn(
        "table_rows", deliveries.agg(F.sum("rows_current")).scalar()
    )


def find_orphan_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Return accepted results excluded from the race results, flagging the dimension rows their delivery lacks.

    ``missing_circuit`` is only set when the race exists, so each missing reference is reported once.
    """
    races = races.select(FILE_DATE, "race_id", "circuit_id")
    races = with_match_flag(
        races, circuits.select("circuit_id", FILE_DATE), "has_circuit"
    )
    joined = lookup_join(results, races, ["race_id", FILE_DATE], "left")
    joined = with_match_flag(
        joined, drivers.select("driver_id", FILE_DATE), "has_driver"
    )
    joined = with_match_flag(
        joined, constructors.select("constructor_id", FILE_DATE), "has_constructor"
    )
    flags = {
        "missing_race": "has_circuit IS NULL",
        "missing_circuit": "has_circuit IS FALSE",
        "missing_driver": "NOT has_driver",
        "missing_constructor": "NOT has_constructor",
    }
    flagged = joined.selectExpr(
        FILE_DATE,
        "result_id",
        *ENTRY_KEY,
        "constructor_id",
        *(f"{condition} AS {flag}" for flag, condition in flags.items()),
    )
    return flagged.filter(" OR ".join(flags))


def find_key_violations(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count null, duplicate and conflicting merge keys per feed, delivery and race. Omit races with no violations."""

    def count_violations(feed: Feed, records: DataFrame) -> DataFrame:
        has_keys = feed.has_keys()
        is_conflicting = F.col(CONFLICTING_COLUMN)
        return (
            deduplicate_with_stats(records, [*feed.merge_key, FILE_DATE])
            .groupBy(F.lit(feed.name).alias("feed"), FILE_DATE, "race_id")
            .agg(
                F.sum(COPIES_COLUMN).alias("rows_read"),
                _sum_where(~has_keys, F.col(COPIES_COLUMN)).alias("null_key_rows"),
                F.count_if(
                    has_keys & ~is_conflicting & (F.col(COPIES_COLUMN) > 1)
                ).alias("repeated_keys"),
                F.count_if(has_keys & is_conflicting).alias("conflicting_keys"),
            )
        )

    counts = reduce(
        DataFrame.unionByName,
        (count_violations(feed, records) for feed, records in records_by_feed.items()),
    )
    return counts.filter("null_key_rows + repeated_keys + conflicting_keys > 0")


def find_lap_result_mismatches(laps: DataFrame, latest_results: DataFrame) -> DataFrame:
    """Return entries whose lap data has no matching result or disagrees with its lap count or race time."""
    timing_totals = lap_totals(laps).selectExpr(
        *ENTRY_KEY, "laps AS timed_laps", "total_ms AS timed_ms"
    )
    result_totals = latest_results.selectExpr(
        *ENTRY_KEY, "result_id", "laps AS result_laps", "milliseconds AS result_ms"
    )
    mismatch_type = (
        F.when(F.isnull("result_id"), "no_result")
        .when(F.expr("result_laps != timed_laps"), "lap_count")
        .when(F.expr("result_ms != timed_ms"), "race_time")
    )
    compared = timing_totals.join(
        disable_broadcast(result_totals), list(ENTRY_KEY), "left"
    ).withColumn("finding", mismatch_type)
    return compared.filter("finding IS NOT NULL").drop("result_id")


def estimate_feed_cardinality(records_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Estimate distinct races, drivers and entries per feed and delivery. Rows with a null date are feed totals.

    Each feed is scanned once and only sketches are shuffled; totals are unions of the per-delivery
    sketches. A theta sketch depends only on the set of values, so order and duplicates do not affect it.
    """
    entry_hash = F.when(all_not_null(ENTRY_KEY), F.xxhash64(*ENTRY_KEY))
    sketch_inputs = {
        "approx_races": F.col("race_id"),
        "approx_drivers": F.col("driver_id"),
        "approx_entries": entry_hash,
    }
    feed_dfs = (
        records.select(F.lit(feed.name).alias("feed"), FILE_DATE, *ENTRY_KEY)
        for feed, records in records_by_feed.items()
    )
    sketches = (
        F.theta_sketch_agg(value, HLL_LG_CONFIG_K).alias(name)
        for name, value in sketch_inputs.items()
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, HLL_LG_CONFIG_K)).alias(name)
        for name in sketch_inputs
    )
    return (
        reduce(DataFrame.unionByName, feed_dfs)
        .withColumn("merger", F.spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("feed", FILE_DATE, "merger")
        .agg(F.count("*").alias("row_count"), *sketches)
        .groupingSets([["feed", FILE_DATE], ["feed"]], "feed", FILE_DATE)
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def refusals(quarantined: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the quarantined records per feed, delivery and reason."""
    feed_dfs = (
        records.select(F.lit(feed.name).alias("feed"), FILE_DATE, "reason")
        for feed, records in quarantined.items()
    )
    rejected = reduce(DataFrame.unionByName, feed_dfs)
    return rejected.groupBy("feed", FILE_DATE, "reason").agg(
        F.count("*").alias("rows_refused")
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(F.when(condition, value).otherwise(0))
