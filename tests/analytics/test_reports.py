"""Report edge cases not covered by the sample archives."""

import random

import pytest
from pyspark.sql import functions as F

from pitwall.analytics import (
    checks,
    dominance,
    drivers,
    prediction,
    seasons,
    standings,
    teammates,
    venues,
)
from pitwall.sources.feeds import RESULTS
from tests.support.archives import DAY_1, DAY_2, DAY_3
from tests.support.compare import assert_same_rows, to_multiset
from tests.support.frames import create_df, get_physical_plan


def test_min_races_applies_before_ranking_and_null_names_are_ranked_but_excluded_from_trends(
    spark,
):
    scores_by_name = {
        None: [10, 10],
        "once": [10],
        "a": [9, 8],
        "b": [8, 9],
        "c": [1, 1],
    }
    rows = [
        (name, 2020 + index, score)
        for name, scores in scores_by_name.items()
        for index, score in enumerate(scores)
    ]
    scores = create_df(spark, "name STRING, race_year INT, calculated_points INT", rows)
    config = dominance.RankingConfig("name", "place", min_races=2, top=2)
    assert_same_rows(
        dominance.rank_all_time(scores, config).select("name", "place"),
        [(None, 1), ("a", 2), ("b", 2), ("c", 4)],
    )
    assert to_multiset(
        dominance.get_top_entrant_trends(scores, config).select("name")
    ) == {("a",): 2, ("b",): 2}


@pytest.mark.parametrize(
    ("how", "unpaired"),
    [
        ("inner", []),
        ("left", [("left", 2, None), (None, 3, None)]),
        ("right", [(None, None, 2)]),
        ("full", [("left", 2, None), (None, 3, None), (None, None, 2)]),
    ],
)
def test_join_season_standings_respects_join_type(spark, how, unpaired):
    rows = [
        (2018, "both", 1),
        (2018, "left", 2),
        (2018, None, 3),
        (2020, "both", 1),
        (2020, None, 2),
    ]
    rows.append((2019, "left", 1))
    joined = seasons.join_season_standings(
        create_df(spark, "race_year INT, team STRING, rank INT", rows),
        2018,
        2020,
        "team",
        how,
    )
    assert joined.columns == ["team", "rank_2018", "rank_2020"]
    assert_same_rows(joined, [("both", 1, 1), *unpaired])


def test_standings_changes_ignore_later_deliveries(spark):
    schema = "race_id INT, driver_id INT, race_year INT, team STRING, position INT, points FLOAT, file_date DATE"
    rows = [
        (1, 1, 2020, "a", 1, 25, DAY_1),
        (1, 1, 2020, "b", 1, 20, DAY_2),
        (1, 1, 2020, "c", 1, 9, DAY_3),
    ]
    changes = standings.compute_standings_changes(
        create_df(spark, schema, [*rows, (1, 2, 2020, "d", 2, 18, DAY_1)]),
        standings.TEAM_COLUMNS,
        DAY_2,
    )
    assert_same_rows(
        changes, [(2020, "a", 25, 1, None, None), (2020, "b", None, None, 20, 1)]
    )


def test_groups_over_100_are_flagged_as_large(spark):
    drivers_df = create_df(
        spark, "nationality STRING, number INT", [("x", None)] * 101 + [("x", 7)] * 100
    )
    assert_same_rows(
        drivers.count_by_nationality_and_number(drivers_df),
        [("x", 101, True), ("x", 100, False)],
    )


def test_race_circuit_cross_join_is_complete_with_or_without_broadcast(any_scale):
    circuit_rows = [{"circuit_id": circuit_id} for circuit_id in range(10)]
    circuits = create_df(
        any_scale,
        "circuit_id INT, name STRING, location STRING, country STRING",
        circuit_rows,
    )
    race_rows = [(1, 2019, 3, None, 1), (2, 2019, None, None, 2), (3, 2018, 3, None, 1)]
    races = create_df(
        any_scale,
        "race_id INT, race_year INT, circuit_id INT, name STRING, round INT",
        race_rows,
    )
    joined = venues.cross_join_races_and_circuits(races, circuits, 2019).select(
        "race_id", "circuit_id", "is_venue"
    )
    assert_same_rows(
        joined,
        [
            (race, circuit, (race, circuit) == (1, 3))
            for race in (1, 2)
            for circuit in range(10)
        ],
    )
    assert "Cartesian" not in get_physical_plan(
        joined
    ) and "NestedLoop" not in get_physical_plan(joined)


def test_drivers_with_null_constructor_have_no_teammates(spark):
    entries = [
        (1, 1, 5),
        (1, 1, 4),
        (2, 2, 4),
        (2, 2, 3),
        (2, None, 1),
        (2, None, 2),
        (3, 1, 6),
    ]
    components = teammates.find_teammate_components(
        create_df(spark, "race_id INT, constructor_id INT, driver_id BIGINT", entries)
    )
    assert_same_rows(
        components, [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 3, 3), (5, 3, 3), (6, 6, 1)]
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    entries = spark.range(150_000).selectExpr(
        "id DIV 3 AS race_id", "id % 1000 AS driver_id"
    )
    entries = entries.withColumn("file_date", F.lit(DAY_1))
    baseline = (
        checks.estimate_feed_cardinality({RESULTS: entries}).drop("row_count").collect()
    )
    with_duplicates = checks.estimate_feed_cardinality(
        {RESULTS: entries.union(entries).repartition(5)}
    ).drop("row_count")
    assert_same_rows(with_duplicates, baseline)
    assert baseline[0][2:] == pytest.approx((50_000, 1000, 150_000), rel=0.05)


def test_cardinality_estimates_are_zero_for_null_ids(spark):
    df = create_df(
        spark, "race_id BIGINT, driver_id BIGINT, file_date DATE", [(None, None, DAY_1)]
    )
    assert_same_rows(
        checks.estimate_feed_cardinality({RESULTS: df}),
        [("results", day, 1, 0, 0, 0) for day in (DAY_1, None)],
    )


def run_forecast(spark, position_fn):
    """Forecast 30 races in 2020 from 60 earlier races, with an empty qualifying feed."""
    year_by_race = {race: 2018 + race // 30 for race in range(90)}
    rows = []
    for race, year in year_by_race.items():
        grid = random.Random(race).sample(range(1, 21), 20)
        rows += [
            (race, driver, driver // 2, slot, position_fn(year, slot))
            for driver, slot in enumerate(grid)
        ]
    results = create_df(
        spark,
        "race_id INT, driver_id INT, constructor_id INT, grid INT, position INT",
        rows,
    )
    qualifying = create_df(spark, "race_id INT, driver_id INT, position INT", [])
    races = create_df(spark, "race_id INT, race_year INT", year_by_race.items())
    return (
        prediction.top_ten_forecast(results, qualifying, races, 2020)
        .orderBy("race_id", "driver_id")
        .collect()
    )


def test_forecast_learns_from_prior_seasons_without_target_leakage(spark):
    baseline = run_forecast(spark, lambda year, slot: slot)
    assert len(baseline) == 600 and all(
        (entry.probability > 0.5) == entry.top_ten for entry in baseline
    )
    flipped = run_forecast(
        spark, lambda year, slot: 21 - slot if year == 2020 else slot
    )
    assert [entry.probability for entry in flipped] == pytest.approx(
        [entry.probability for entry in baseline], abs=1e-6
    )


def test_forecast_handles_single_class_training_data(spark):
    assert all(
        0 < entry.probability < 0.01
        for entry in run_forecast(spark, lambda year, slot: None)
    )
