"""Dominance reports. Every season uses the same scoring, from ten points for a win to one for tenth place."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics.dominance import (
    DRIVER_RANKING,
    TEAM_RANKING,
    get_dominant_entrants,
    rank_all_time,
    get_top_entrant_trends,
)
from pitwall.tables.views import session_view
from pitwall.warehouse.direct import DirectTables


def dominant_drivers(
    spark: SparkSession, archive_dir: str, years: tuple[int, int] = (2011, 2020)
) -> DataFrame:
    """Return drivers with at least 50 top-ten finishes in the year range, highest average score first."""
    return get_dominant_entrants(
        DirectTables(spark, archive_dir).scores(_seasons(*years)), DRIVER_RANKING, years
    )


def dominant_teams(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return teams with at least 100 top-ten finishes across all seasons, highest average score first."""
    return get_dominant_entrants(
        DirectTables(spark, archive_dir).scores(), TEAM_RANKING
    )


def dominant_teams_era(
    spark: SparkSession, archive_dir: str, years: tuple[int, int] = (2014, 2020)
) -> DataFrame:
    """Return teams with at least 100 top-ten finishes in the year range, highest average score first."""
    return get_dominant_entrants(
        DirectTables(spark, archive_dir).scores(_seasons(*years)), TEAM_RANKING, years
    )


def driver_ranking(
    spark: SparkSession, archive_dir: str, view: str = "driver_ranking"
) -> DataFrame:
    """Return the all-time driver ranking by average score and register it as a view for later queries."""
    return session_view(
        rank_all_time(DirectTables(spark, archive_dir).scores(), DRIVER_RANKING), view
    )


def team_ranking(
    spark: SparkSession, archive_dir: str, view: str = "team_ranking"
) -> DataFrame:
    """Return the all-time team ranking by average score and register it as a view for later queries."""
    return session_view(
        rank_all_time(DirectTables(spark, archive_dir).scores(), TEAM_RANKING), view
    )


def top_driver_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return per-season scores for the all-time top ten drivers, best first."""
    return get_top_entrant_trends(
        DirectTables(spark, archive_dir).scores(), DRIVER_RANKING
    )


def top_team_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return per-season scores for the all-time top five teams, ordered by season."""
    return get_top_entrant_trends(
        DirectTables(spark, archive_dir).scores(), TEAM_RANKING, by_year=True
    )


def _seasons(first_year: int, last_year: int) -> range:
    return range(first_year, last_year + 1)
