"""Test approximations against their error bounds, and graph and model jobs against pure Python references."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from pitwall.plans import performance, quality, quality_sql, tables_sql
from tests.support.compare import assert_same_rows, query_archive


def _rows(runs, sql):
    return query_archive(runs.archive_dir, sql).to_pylist()


def test_approx_cardinalities_are_within_five_percent(runs):
    exact = {
        (row["feed"], row["file_date"]): row
        for row in _rows(runs, quality_sql.EXACT_FEED_CARDINALITY)
    }
    estimates = runs[quality.approx_feed_cardinality].to_pylist()
    assert len(estimates) == len(exact)
    for estimate in estimates:
        expected = exact[estimate["feed"], estimate["file_date"]]
        assert estimate["row_count"] == expected["row_count"]
        for metric in ("races", "drivers", "entries"):
            assert estimate[f"approx_{metric}"] == pytest.approx(
                expected[metric], rel=0.05, abs=2
            )


def test_approx_percentiles_are_observed_lap_times_within_rank_tolerance(runs):
    lap_times = defaultdict(list)
    for lap in _rows(
        runs,
        f"FROM ({tables_sql.STORED_LAPS}) WHERE milliseconds IS NOT NULL ORDER BY milliseconds",
    ):
        lap_times[lap["race_id"]].append(lap["milliseconds"])
    races = runs[performance.approx_lap_time_percentiles].to_pylist()
    assert {race["race_id"]: race["laps"] for race in races} == {
        race: len(laps) for race, laps in lap_times.items()
    }
    for race in races:
        assert race["p50_ms"] <= race["p90_ms"] <= race["p99_ms"]
        for column, quantile in (("p50_ms", 0.5), ("p90_ms", 0.9), ("p99_ms", 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * race["laps"]), 1)
            max_rank = math.ceil((quantile + 0.005) * race["laps"])
            assert race[column] in lap_times[race["race_id"]][min_rank - 1 : max_rank]


def test_teammate_groups_match_connected_components(runs):
    results = _rows(runs, tables_sql.LATEST_RESULTS)
    component_by_driver = {
        result["driver_id"]: {result["driver_id"]} for result in results
    }
    lineups = defaultdict(list)
    for result in results:
        if result["constructor_id"] is not None:
            lineups[result["race_id"], result["constructor_id"]].append(
                result["driver_id"]
            )
    for lineup in lineups.values():
        merged = set().union(*(component_by_driver[driver] for driver in lineup))
        component_by_driver.update(dict.fromkeys(merged, merged))
    expected = [
        (driver, min(component), len(component))
        for driver, component in component_by_driver.items()
    ]
    assert_same_rows(runs[performance.teammate_groups], expected)


def test_ratings_match_row_level_reference_fit(runs):
    results = _rows(
        runs,
        f"FROM ({tables_sql.LATEST_RESULTS}) WHERE constructor_id + position IS NOT NULL",
    )
    scores = [max(11 - result["position"], 0) for result in results]
    mean = fmean(scores) if scores else 0

    def fit_effects(key_col, other_key_col, other_effects):
        residuals = defaultdict(list)
        for result, score in zip(results, scores):
            residuals[result[key_col]].append(
                score - mean - other_effects.get(result[other_key_col], 0)
            )
        return {
            key: sum(values) / (len(values) + 10) for key, values in residuals.items()
        }

    driver_effects = {}
    for _ in range(10):
        driver_effects = fit_effects(
            "driver_id",
            "constructor_id",
            fit_effects("constructor_id", "driver_id", driver_effects),
        )

    ratings = runs[performance.driver_team_strength].to_pylist()
    assert {row["driver_id"]: row["finishes"] for row in ratings} == Counter(
        result["driver_id"] for result in results
    )
    assert sum(row["avg_score"] * row["finishes"] for row in ratings) == pytest.approx(
        sum(scores)
    )
    assert {row["driver_id"]: row["rating"] - mean for row in ratings} == pytest.approx(
        driver_effects, abs=1e-9
    )


def test_predictions_cover_holdout_seasons_and_beat_base_rate(runs):
    entries = _rows(
        runs,
        f"""
        SELECT race_id, driver_id, coalesce(position <= 10, false) AS top_ten, race_year >= 2020 AS later
        FROM ({tables_sql.LATEST_RESULTS}) JOIN ({tables_sql.CURRENT_RACES}) USING (race_id)
        WHERE race_year IS NOT NULL
        """,
    )
    predictions = runs[performance.predict_top_ten]
    holdout = [
        (entry["race_id"], entry["driver_id"], entry["top_ten"])
        for entry in entries
        if entry["later"]
    ]
    assert_same_rows(predictions.drop_columns("probability"), holdout)
    assert all(
        0 <= probability <= 1 for probability in predictions["probability"].to_pylist()
    )

    if len(holdout) >= 1000:
        base_rate = fmean(entry["top_ten"] for entry in entries if not entry["later"])
        brier_score = fmean(
            (row["probability"] - row["top_ten"]) ** 2
            for row in predictions.to_pylist()
        )
        assert brier_score <= 0.85 * fmean(
            (base_rate - top_ten) ** 2 for *_, top_ten in holdout
        )
