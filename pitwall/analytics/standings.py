"""Championship standings: points, wins and rank per season."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.scoring import is_first
from pitwall.operators.joins import lookup_join, filter_by_groups
from pitwall.operators.ranking import descending, with_rank
from pitwall.runtime.scratch import materialize
from pitwall.sources.feeds import ENTRY_KEY, FILE_DATE

# Entrant grouping keys. Names match exactly, so namesakes share a row; pass ("driver_id",) to separate them.
DRIVER_COLUMNS = ("driver_name", "driver_nationality")
TEAM_COLUMNS = ("team",)


def compute_standings(
    race_results: DataFrame,
    entrant_cols: Sequence[str],
    period_cols: Sequence[str] = ("race_year",),
) -> DataFrame:
    """Aggregate points and wins per entrant, and rank within each season by points and then wins.

    Results with a null year belong to no season and are excluded.
    """
    totals = (
        race_results.filter("race_year IS NOT NULL")
        .groupBy(*period_cols, *entrant_cols)
        .agg(
            F.sum("points").alias("total_points"), F.count_if(is_first()).alias("wins")
        )
    )
    return with_rank(
        totals, period_cols, [descending("total_points"), descending("wins")]
    )


def compute_standings_by_round(
    latest_results: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute each driver's cumulative points, wins and rank after every round, from their first of the season.

    Races with the same year and round count as one round; races missing either are excluded. Running
    totals are computed over the rounds a driver entered, then forward-filled over the rounds they missed.
    """
    calendar = races.select("race_id", "race_year", "round").dropna()
    round_totals = lookup_join(latest_results, calendar, ["race_id"]).groupBy(
        "race_year", "round", "driver_id"
    )
    round_totals = materialize(
        round_totals.agg(
            F.sum("points").alias("points"), F.count_if(is_first()).alias("wins")
        )
    )
    round_index = F.row_number().over(Window.partitionBy("race_year").orderBy("round"))
    round_count = F.count("*").over(Window.partitionBy("race_year")).cast("int")
    rounds = materialize(
        round_totals.select("race_year", "round")
        .distinct()
        .withColumns({"turn": round_index, "turns": round_count})
    )

    running_window = Window.partitionBy("race_year", "driver_id").orderBy("turn")
    running_totals = lookup_join(round_totals, rounds, ["race_year", "round"]).select(
        "race_year",
        "driver_id",
        F.sum("points").over(running_window).alias("total_points"),
        F.sum("wins").over(running_window).alias("wins"),
        F.sequence(
            "turn", F.coalesce(F.lead("turn").over(running_window) - 1, "turns")
        ).alias("standing_in"),
    )
    forward_filled = lookup_join(
        running_totals.withColumn("turn", F.explode("standing_in")),
        rounds,
        ["race_year", "turn"],
    )
    forward_filled = forward_filled.select(
        "race_year", "round", "driver_id", "total_points", "wins"
    )
    ranked = with_rank(
        forward_filled,
        ["race_year", "round"],
        [descending("total_points"), descending("wins")],
    )
    previous_rank = F.lag("rank").over(
        Window.partitionBy("race_year", "driver_id").orderBy("round")
    )
    return ranked.withColumn("places_gained", previous_rank - F.col("rank"))


def get_affected_season_results(
    race_results: DataFrame, file_date: Column | date
) -> DataFrame:
    """Return all race results for the seasons in which the delivery wrote at least one result."""
    return filter_by_groups(
        race_results, race_results.filter(F.col(FILE_DATE) == file_date), ["race_year"]
    )


def compute_standings_changes(
    result_history: DataFrame, entrant_cols: Sequence[str], file_date: Column | date
) -> DataFrame:
    """Return the entrants whose points or rank changed in a delivery, with their before and after values.

    ``result_history`` contains the race results written by every delivery, including superseded versions.
    Each row counts in every snapshot where it is the latest version, so both standings are computed in one pass.
    """
    versions = result_history.withColumn(
        "_is_new", F.col(FILE_DATE) == file_date
    ).filter(F.col(FILE_DATE) <= file_date)
    successor_is_new = F.lead("_is_new").over(
        Window.partitionBy(*ENTRY_KEY).orderBy(FILE_DATE)
    )
    snapshot_labels = F.array(
        F.when(F.expr("NOT _is_new AND coalesce(_successor_is_new, true)"), "before"),
        F.when(F.isnull("_successor_is_new"), "after"),
    )
    snapshots = versions.withColumn("_successor_is_new", successor_is_new).withColumn(
        "side", F.explode(snapshot_labels)
    )
    ranked = compute_standings(
        snapshots.filter("side IS NOT NULL"), entrant_cols, ["side", "race_year"]
    )
    pivoted = ranked.groupBy("race_year", *entrant_cols).agg(
        *(
            F.max(F.when(F.col("side") == snapshot, F.col(metric))).alias(
                f"{label}_{snapshot}"
            )
            for snapshot in ("before", "after")
            for metric, label in (("total_points", "points"), ("rank", "rank"))
        )
    )
    return pivoted.filter(
        "NOT (points_before <=> points_after AND rank_before <=> rank_after)"
    )
