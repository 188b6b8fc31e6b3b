"""Season summaries and season-to-season comparisons."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import lookup_join
from pitwall.operators.ranking import descending, with_rank, with_preceding_weight


def filter_by_season(df: DataFrame, *seasons: int) -> DataFrame:
    """Return the rows for the given seasons."""
    return df.filter(F.col("race_year").isin(*seasons))


def summary(race_results: DataFrame, season: int) -> DataFrame:
    """Return exactly one row of counts and points for a season, even if it has no results."""
    return filter_by_season(race_results, season).select(
        F.lit(season).alias("race_year"),
        F.count("*").alias("result_rows"),
        F.count("race_name").alias("named_rows"),
        F.count_distinct("race_name").alias("race_names"),
        F.count_distinct("race_id").alias("races"),
        F.count_distinct("driver_id").alias("drivers"),
        F.sum("points").alias("total_points"),
        F.avg("points").alias("avg_points"),
    )


def aggregate_driver_totals(
    race_results: DataFrame, seasons: Collection[int]
) -> DataFrame:
    """Sum points and count distinct race names per season and driver name."""
    return (
        filter_by_season(race_results, *seasons)
        .groupBy("race_year", "driver_name")
        .agg(
            F.sum("points").alias("total_points"),
            F.count_distinct("race_name").alias("number_of_races"),
        )
    )


def rank_drivers_by_points(
    race_results: DataFrame, seasons: Collection[int]
) -> DataFrame:
    """Rank the output of :func:`aggregate_driver_totals` within each season by points only."""
    return with_rank(
        aggregate_driver_totals(race_results, seasons),
        ["race_year"],
        [descending("total_points")],
    )


def join_season_standings(
    standings: DataFrame,
    first_season: int,
    second_season: int,
    join_key: str,
    how: str = "full",
) -> DataFrame:
    """Join two seasons' standings on a name column, suffixing every other column with its season's year.

    ``how`` is the join type: ``inner``, ``left``, ``right`` or ``full``. Null join keys never match.
    """

    def select_with_year_suffix(season: int) -> DataFrame:
        season_df = filter_by_season(standings, season).drop("race_year")
        return season_df.withColumnsRenamed(
            {name: f"{name}_{season}" for name in season_df.columns if name != join_key}
        )

    return select_with_year_suffix(first_season).join(
        select_with_year_suffix(second_season), join_key, how
    )


def get_returning_entrants(
    standings: DataFrame, first_season: int, second_season: int, join_key: str
) -> DataFrame:
    """Return the first season's standings whose join key also appears in the second season."""
    return _join_second_season_names(
        standings, first_season, second_season, join_key, "left_semi"
    )


def get_departed_entrants(
    standings: DataFrame, first_season: int, second_season: int, join_key: str
) -> DataFrame:
    """Return the first season's standings whose join key is null or absent from the second season."""
    return _join_second_season_names(
        standings, first_season, second_season, join_key, "left_anti"
    )


def compare_lineups(
    race_results: DataFrame, first_season: int, second_season: int
) -> DataFrame:
    """Compare each first-season driver with the same team's second-season drivers.

    Both line-ups are sorted together by points, and a running count gives the second-season drivers
    ahead of each first-season driver. This avoids the quadratic cost of a self-join on very large teams.
    """
    lineups = (
        filter_by_season(race_results, first_season, second_season)
        .filter("team IS NOT NULL")
        .groupBy("race_year", "team", "driver_name")
        .agg(F.sum("points").alias("total_points"))
    )
    is_second_season = F.col("race_year") == second_season
    running_counts = with_preceding_weight(
        lineups, ["team"], [descending("total_points")], is_second_season, "_ahead"
    )
    second_season_stats = running_counts.filter(is_second_season).groupBy("team")
    second_season_stats = second_season_stats.agg(
        F.count("*").alias("later_drivers"),
        F.max("total_points").alias("best_later_points"),
    )
    drivers_ahead = (
        F.when(F.isnull("total_points"), 0)
        .otherwise(F.col("_ahead"))
        .alias("later_drivers_ahead")
    )
    compared = lookup_join(
        filter_by_season(running_counts, first_season), second_season_stats, ["team"]
    )
    return compared.select(
        "team",
        "driver_name",
        "total_points",
        "later_drivers",
        drivers_ahead,
        "best_later_points",
    )


def _join_second_season_names(
    standings: DataFrame, first_season: int, second_season: int, join_key: str, how: str
) -> DataFrame:
    second_season_names = (
        filter_by_season(standings, second_season).select(join_key).distinct()
    )
    return lookup_join(
        filter_by_season(standings, first_season), second_season_names, [join_key], how
    ).drop("race_year")
