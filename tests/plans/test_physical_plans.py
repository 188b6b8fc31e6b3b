"""Check single-pass report plans for column pruning, predicate pushdown and operators that do not scale."""

import re

import pytest
from pyspark.sql import functions as F

from pitwall.plans import dominance, drivers, performance, quality, seasons, venues
from pitwall.sources.archive import Archive
from pitwall.sources.feeds import LAP_TIMES, RESULTS
from pitwall.warehouse.direct import DirectTables
from tests.support.archives import DAY_2, sample_archive
from tests.support.frames import get_physical_plan
from tests.support.sessions import CLUSTER_SCALE_SETTINGS, create_isolated_session

LAZY_JOBS = (
    dominance.dominant_drivers,
    seasons.season_summary,
    drivers.youngest_drivers,
    drivers.driver_list_preview,
    venues.season_calendar_coverage,
    performance.qualifying_to_finish,
    performance.fastest_laps_per_race,
    performance.approx_lap_time_percentiles,
    quality.orphan_results,
    quality.merge_key_violations,
    quality.laps_against_results,
    quality.approx_feed_cardinality,
)


@pytest.fixture(scope="module")
def cluster(spark):
    return create_isolated_session(
        spark, CLUSTER_SCALE_SETTINGS | {"spark.sql.maxMetadataStringLength": "1000"}
    )


def find_file_scan(plan, table):
    return next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    )


@pytest.mark.parametrize("job", LAZY_JOBS)
def test_plan_has_no_cartesian_product_python_udf_or_forced_broadcast(cluster, job):
    plan = get_physical_plan(job(cluster, sample_archive("sf0.001")))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Arrow", plan)


def test_dominant_teams_scans_results_once_with_column_pruning(cluster):
    plan = get_physical_plan(
        dominance.dominant_teams(cluster, sample_archive("sf0.001"))
    )
    columns = re.findall(
        r"(\w+):", find_file_scan(plan, "results").split("ReadSchema: ")[1]
    )
    assert columns == [
        "resultId",
        "raceId",
        "driverId",
        "constructorId",
        "position",
        "file_date",
    ]
    assert plan.count("/results.parquet") == 1


def test_file_date_filter_is_pushed_down(cluster):
    plan = get_physical_plan(
        Archive(cluster, sample_archive("sf0.001")).read(RESULTS, DAY_2)
    )
    assert f"EqualTo(file_date,{DAY_2})" in find_file_scan(plan, "results")


def test_fastest_laps_uses_partial_window_group_limit(cluster):
    plan = get_physical_plan(
        performance.fastest_laps_per_race(cluster, sample_archive("sf0.001"))
    )
    assert re.search(
        r"WindowGroupLimit \[race_id#\w+\].*rank\(milliseconds#\w+\), 3, Partial", plan
    )


@pytest.mark.parametrize(
    ("job", "table", "pushed"),
    [
        (
            venues.season_opening_races,
            "races",
            ["EqualTo(year,2019)", "LessThanOrEqual(round,5)"],
        ),
        (venues.circuits_with_season_races, "races", ["EqualTo(year,2019)"]),
        (venues.season_races_with_circuit, "races", ["EqualTo(year,2019)"]),
        (venues.season_calendar_coverage, "races", ["EqualTo(year,2019)"]),
        (venues.season_host_circuits, "races", ["EqualTo(year,2019)"]),
        (venues.season_idle_circuits, "races", ["EqualTo(year,2019)"]),
        (venues.race_circuit_pairs, "races", ["EqualTo(year,2019)"]),
        (
            drivers.drivers_by_nationality_and_birth,
            "drivers",
            ["EqualTo(nationality,British)", "(dob,1990-01-01)"],
        ),
        (drivers.youngest_drivers, "drivers", ["EqualTo(dob,"]),
        (dominance.dominant_drivers, "races", ["In(year, [2011,"]),
        (dominance.dominant_teams_era, "races", ["In(year, [2014,"]),
    ],
)
def test_filters_are_pushed_down(cluster, job, table, pushed):
    plan = get_physical_plan(job(cluster, sample_archive("sf0.001")))
    filters = re.findall(rf"/{table}\.parquet.*PushedFilters: (.*)", plan)
    assert any(
        all(condition in scan for condition in pushed) for scan in filters
    ), filters


def test_race_circuit_pairs_are_spread_across_partitions_without_broadcast(cluster):
    spark = create_isolated_session(
        cluster, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    pairs_df = venues.race_circuit_pairs(spark, sample_archive("sf0.1"))
    sizes = [
        row["count"]
        for row in pairs_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert len(sizes) >= 6 and max(sizes) < sum(sizes) / 3


def test_first_lap_times_delivery_is_shuffled_once(cluster):
    plan = get_physical_plan(
        DirectTables(cluster, sample_archive("sf0.001")).processed(LAP_TIMES)
    )
    above_first_scan = plan[: plan.index("FileScan")]
    assert (
        above_first_scan.count("Exchange hashpartitioning") == 1
        and "partial_max" in above_first_scan
    )
