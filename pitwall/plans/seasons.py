"""Season reports: single-season summaries, two-season comparisons and changes from the latest delivery."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from pitwall.analytics import seasons
from pitwall.analytics.standings import (
    DRIVER_COLUMNS,
    TEAM_COLUMNS,
    compute_standings_changes,
    compute_standings_by_round,
    get_affected_season_results,
    compute_standings,
)
from pitwall.runtime.scratch import materialize
from pitwall.sources.feeds import FILE_DATE, RACES, RESULTS
from pitwall.warehouse.direct import DirectTables


def season_summary(
    spark: SparkSession, archive_dir: str, season: int = 2020
) -> DataFrame:
    """Return a single row with a season's result, race and driver counts and total points."""
    return seasons.summary(
        DirectTables(spark, archive_dir).race_results([season]), season
    )


def driver_points_rank(
    spark: SparkSession, archive_dir: str, years: Sequence[int] = (2019, 2020)
) -> DataFrame:
    """Rank drivers by points alone within each given season, with a count of distinct race names per driver."""
    return seasons.rank_drivers_by_points(
        DirectTables(spark, archive_dir).race_results(years), years
    )


def championship_progression(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute each driver's cumulative points, wins and rank after every round of each season."""
    tables = DirectTables(spark, archive_dir)
    return compute_standings_by_round(tables.latest_results(), tables.processed(RACES))


def season_comparison(
    spark: SparkSession, archive_dir: str, first: int = 2018, second: int = 2020
) -> DataFrame:
    """Compare two seasons' driver standings using a full outer join on driver name."""
    standings_df = _compute_standings(
        spark, archive_dir, DRIVER_COLUMNS, first, second
    ).withColumnRenamed("driver_nationality", "nationality")
    return seasons.join_season_standings(standings_df, first, second, "driver_name")


def team_season_comparison(
    spark: SparkSession, archive_dir: str, first: int = 2018, second: int = 2020
) -> DataFrame:
    """Compare two seasons' standings for teams that raced in both."""
    return seasons.join_season_standings(
        _compute_standings(spark, archive_dir, TEAM_COLUMNS, first, second),
        first,
        second,
        "team",
        "inner",
    )


def returning_drivers(
    spark: SparkSession, archive_dir: str, first: int = 2018, second: int = 2020
) -> DataFrame:
    """Return the first season's standings for drivers who also appear in the second, matched by name."""
    return seasons.get_returning_entrants(
        _compute_standings(spark, archive_dir, DRIVER_COLUMNS, first, second),
        first,
        second,
        "driver_name",
    )


def departed_drivers(
    spark: SparkSession, archive_dir: str, first: int = 2018, second: int = 2020
) -> DataFrame:
    """Return the first season's standings for drivers who do not appear in the second, matched by name."""
    return seasons.get_departed_entrants(
        _compute_standings(spark, archive_dir, DRIVER_COLUMNS, first, second),
        first,
        second,
        "driver_name",
    )


def team_lineup_comparison(
    spark: SparkSession, archive_dir: str, first: int = 2018, second: int = 2020
) -> DataFrame:
    """For each team and driver in the first season, count that team's second-season drivers with more points."""
    return seasons.compare_lineups(
        DirectTables(spark, archive_dir).race_results([first, second]), first, second
    )


def touched_season_rows(
    spark: SparkSession, archive_dir: str, file_date: date | None = None
) -> DataFrame:
    """Return all race results needed to recompute standings for seasons affected by a delivery (default: latest)."""
    tables = DirectTables(spark, archive_dir)
    race_results_df = tables.race_results().select(
        "race_id", "driver_id", "race_year", "position", "points", FILE_DATE
    )
    return get_affected_season_results(
        materialize(race_results_df), _resolve_file_date(tables, file_date)
    )


def standings_movement(
    spark: SparkSession, archive_dir: str, file_date: date | None = None
) -> DataFrame:
    """Return the teams whose points or rank were changed by a delivery (default: latest)."""
    tables = DirectTables(spark, archive_dir)
    return compute_standings_changes(
        tables.delivered_race_results(),
        TEAM_COLUMNS,
        _resolve_file_date(tables, file_date),
    )


def _compute_standings(
    spark: SparkSession, archive_dir: str, entrant_columns: Sequence[str], *years: int
) -> DataFrame:
    return compute_standings(
        DirectTables(spark, archive_dir).race_results(years), entrant_columns
    )


def _resolve_file_date(tables: DirectTables, file_date: date | None) -> Column | date:
    return tables.latest_delivery(RESULTS) if file_date is None else file_date
