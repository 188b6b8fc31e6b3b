"""Driver and team dominance rankings by average score over top-ten finishes.

``total_races`` counts scoring finishes, not starts. For teams, each car counts separately.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import lookup_join
from pitwall.operators.ranking import descending, top_with_ties, with_rank
from pitwall.runtime.scratch import materialize


@dataclass(frozen=True)
class RankingConfig:
    """Ranking settings: entrant name column, output rank column, minimum scoring finishes and top-N cutoff."""

    name: str
    rank: str
    min_races: int
    top: int


# Conventional thresholds. A team has two cars, so it needs twice as many finishes.
DRIVER_RANKING = RankingConfig("driver_name", "driver_rank", min_races=50, top=10)
TEAM_RANKING = RankingConfig("team_name", "team_rank", min_races=100, top=5)


def get_dominant_entrants(
    scores: DataFrame, config: RankingConfig, years: tuple[int, int] | None = None
) -> DataFrame:
    """Return eligible entrants by descending average points, optionally within an inclusive year range."""
    if years:
        scores = scores.filter(F.col("race_year").between(*years))
    return _filter_min_races(_aggregate_scores(scores, config.name), config).orderBy(
        F.desc("avg_points"), config.name
    )


def rank_all_time(scores: DataFrame, config: RankingConfig) -> DataFrame:
    """Rank entrants by all-time average points, first excluding those with too few finishes."""
    eligible = _filter_min_races(_aggregate_scores(scores, config.name), config)
    return with_rank(eligible, [], [descending("avg_points")], config.rank).orderBy(
        config.rank, config.name
    )


def get_top_entrant_trends(
    scores: DataFrame, config: RankingConfig, *, by_year: bool = False
) -> DataFrame:
    """Return yearly metrics for the all-time top N entrants, including ties.

    Rows are sorted by descending average points, either overall or within each year if ``by_year`` is set.
    An entrant with a null name can occupy a top-N slot but is omitted from the output.
    """
    yearly = materialize(_aggregate_scores(scores, "race_year", config.name))
    races = F.sum("total_races")
    points = F.sum("total_points")
    overall = yearly.groupBy(config.name).agg(
        races.alias("total_races"), (points / races).alias("avg_points")
    )
    top_entrants = top_with_ties(
        _filter_min_races(overall, config), "avg_points", config.top
    )
    sort_cols = (
        ["race_year", F.desc("avg_points")]
        if by_year
        else [F.desc("avg_points"), "race_year"]
    )
    return lookup_join(
        yearly, top_entrants.select(config.name), [config.name], "left_semi"
    ).orderBy(*sort_cols, config.name)


def _aggregate_scores(scores: DataFrame, *group_cols: str) -> DataFrame:
    return scores.groupBy(*group_cols).agg(
        F.count("*").alias("total_races"),
        F.sum("calculated_points").alias("total_points"),
        F.avg("calculated_points").alias("avg_points"),
    )


def _filter_min_races(metrics: DataFrame, config: RankingConfig) -> DataFrame:
    return metrics.filter(F.col("total_races") >= config.min_races)
