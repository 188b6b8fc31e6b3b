"""Registry of predefined warehouse reports, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics import checks, timing
from pitwall.analytics.dominance import (
    DRIVER_RANKING,
    TEAM_RANKING,
    get_dominant_entrants,
    rank_all_time,
    get_top_entrant_trends,
)
from pitwall.sources.feeds import FEEDS
from pitwall.warehouse.layers import Warehouse
from pitwall.warehouse.progress import ProgressTracker
from pitwall.warehouse.rules import get_latest_per_entry

# Each report takes the scores DataFrame, which the caller may first filter to a year range.
SCORE_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dominant-drivers": lambda scores: get_dominant_entrants(scores, DRIVER_RANKING),
    "dominant-teams": lambda scores: get_dominant_entrants(scores, TEAM_RANKING),
    "driver-ranking": lambda scores: rank_all_time(scores, DRIVER_RANKING),
    "team-ranking": lambda scores: rank_all_time(scores, TEAM_RANKING),
    "top-driver-trend": lambda scores: get_top_entrant_trends(scores, DRIVER_RANKING),
    "top-team-trend": lambda scores: get_top_entrant_trends(
        scores, TEAM_RANKING, by_year=True
    ),
}

WAREHOUSE_REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "table-sizes": Warehouse.table_sizes,
    "loads": lambda warehouse: ProgressTracker(warehouse)
    .loads()
    .orderBy(F.desc("file_date"), "feed"),
    "refusals": lambda warehouse: checks.refusals(
        {feed: warehouse.quarantine(feed).read() for feed in FEEDS}
    ),
    "race-profile": lambda warehouse: checks.race_profile(
        warehouse.read("race_results")
    ),
    "season-profile": lambda warehouse: checks.season_profile(
        warehouse.read("race_results")
    ),
    "repeated-entries": lambda warehouse: checks.repeated_entries(
        warehouse.read("results")
    ),
    "laps-against-results": lambda warehouse: checks.find_lap_result_mismatches(
        warehouse.read("lap_times"), _get_latest_results(warehouse)
    ),
    "fastest-laps": lambda warehouse: timing.fastest_laps(
        warehouse.read("lap_times"), warehouse.read("drivers")
    ),
    "pit-crews": lambda warehouse: timing.rank_pit_crews(
        warehouse.read("pit_stops"),
        _get_latest_results(warehouse),
        warehouse.read("races"),
    ),
}

REPORTS = (*SCORE_REPORTS, *WAREHOUSE_REPORTS)


def report(
    warehouse: Warehouse, name: str, years: tuple[int, int] | None = None
) -> DataFrame:
    """Run the named report. ``years`` is an inclusive range, supported only by score reports."""
    if name in SCORE_REPORTS:
        scores = warehouse.read("calculated_race_results")
        return SCORE_REPORTS[name](
            scores.filter(F.col("race_year").between(*years)) if years else scores
        )
    if years:
        raise ValueError(f"The report {name} cannot be narrowed to years.")
    return WAREHOUSE_REPORTS[name](warehouse)


def _get_latest_results(warehouse: Warehouse) -> DataFrame:
    return get_latest_per_entry(warehouse.read("results"), "result_id")
