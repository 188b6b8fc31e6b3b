"""Publish a loaded delivery to the presentation layer.

Each job is idempotent and reads only stored tables. It must run before the next delivery is
loaded, while the processed layer still holds this delivery's races, drivers and teams.
"""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.standings import DRIVER_COLUMNS, TEAM_COLUMNS, compute_standings
from pitwall.functions.predicates import holds, is_in_null_safe
from pitwall.functions.scoring import is_top_ten, truncate_points
from pitwall.functions.times import midnight_utc
from pitwall.operators.merge import MergeRule, source_assignments
from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.scratch import scratch_scope
from pitwall.runtime.tasks import scale_shuffle_partitions
from pitwall.sources.feeds import ENTRY_KEY, FILE_DATE
from pitwall.tables.catalog import Table
from pitwall.tables.changes import ChangedPartitions, merge, upsert
from pitwall.tables.layout import Partition
from pitwall.tables.views import session_view_of_sql
from pitwall.warehouse.layers import PRESENTATION_TABLES, Warehouse
from pitwall.warehouse.orphans import PendingResults
from pitwall.warehouse.progress import ProgressTracker
from pitwall.warehouse.rules import score_results, enrich_results

STANDINGS = {"driver_standings": DRIVER_COLUMNS, "constructor_standings": TEAM_COLUMNS}

STAGED_SCORES = """
    SELECT file_date, race_id, driver_id, race_year, driver.name AS driver_name, team.name AS team_name,
           position, points, 11 - position AS calculated_points
    FROM IDENTIFIER(:results)
    JOIN IDENTIFIER(:races) USING (race_id, file_date)
    JOIN IDENTIFIER(:drivers) AS driver USING (driver_id, file_date)
    JOIN IDENTIFIER(:constructors) AS team USING (constructor_id, file_date)
    WHERE file_date = :file_date AND position <= 10
"""


def publish_delivery(
    warehouse: Warehouse,
    file_date: date,
    tables: Collection[str] = PRESENTATION_TABLES,
    hold_orphans: bool = False,
) -> None:
    """Refresh the given presentation tables. Standings depend on ``race_results``, so they also refresh it.

    With ``hold_orphans``, results with missing dimensions stay in :class:`PendingResults` until a later delivery.
    """
    standings_tables = [name for name in STANDINGS if name in tables]
    pending = PendingResults(warehouse) if hold_orphans else None

    def refresh_results_and_standings() -> None:
        seasons = refresh_race_results(warehouse, file_date, pending)
        standings_jobs = [
            partial(refresh_standings, warehouse, name, seasons)
            for name in standings_tables
        ]
        run_concurrently(
            warehouse.spark,
            standings_jobs + ([partial(pending.settle, file_date)] if pending else []),
        )

    jobs = (
        [refresh_results_and_standings]
        if standings_tables or "race_results" in tables
        else []
    )
    if "calculated_race_results" in tables:
        jobs.append(partial(refresh_scores, warehouse, file_date))
    if jobs:
        # Size shuffles by the full results table, since even a small delivery can affect every season.
        with scale_shuffle_partitions(
            warehouse.spark, warehouse.table("results").count()
        ):
            run_concurrently(warehouse.spark, jobs)


def refresh_race_results(
    warehouse: Warehouse, file_date: date, pending: PendingResults | None = None
) -> set[int]:
    """Enrich the delivery's results, upsert them by race and driver, and return the affected seasons."""
    results, *dimensions = _read_delivery_rows(
        warehouse, file_date, "results", "races", "circuits", "drivers", "constructors"
    )
    if pending:
        results = results.unionByName(pending.to_retry(file_date))
    enriched = enrich_results(results, *dimensions).withColumn(
        "created_date", F.current_timestamp()
    )
    progress = ProgressTracker(warehouse)

    def record_vacated_seasons(changed: ChangedPartitions) -> None:
        # Record before writing: once a race has moved to another season, a retry cannot tell its previous season.
        progress.add_vacated_seasons(
            file_date, _seasons(changed.losing) - _seasons(changed.gaining)
        )

    changed = upsert(
        warehouse.table("race_results"),
        enriched,
        ENTRY_KEY,
        check_keys=False,
        before_write=record_vacated_seasons,
    )
    return _seasons(changed.gaining) | progress.vacated_seasons(file_date)


def refresh_standings(
    warehouse: Warehouse, name: str, seasons: Collection[int]
) -> None:
    """Fully recompute the given seasons of ``driver_standings`` or ``constructor_standings`` from race results."""
    store_standings(
        warehouse.table(name), warehouse.read("race_results"), STANDINGS[name], seasons
    )


@scratch_scope()
def store_standings(
    table: Table,
    race_results: DataFrame,
    entrant: Sequence[str],
    seasons: Collection[int],
) -> None:
    """Recompute and overwrite the given season partitions. Other partitions are not rewritten."""
    if seasons:
        recomputed = compute_standings(
            race_results.filter(is_in_null_safe("race_year", seasons)), entrant
        )
        # Ranking has already partitioned the rows by season.
        table.replace_partitions(
            recomputed, {(season,) for season in seasons}, regroup=False
        )


def refresh_scores(
    warehouse: Warehouse, file_date: date, clock: Column | None = None
) -> None:
    """Merge the delivery's top-ten finishes into ``calculated_race_results``.

    A correction updates position and points but preserves the originally inserted names. If it
    moves a finish out of the top ten, the row is deleted. Audit timestamps use ``clock``, which
    defaults to midnight UTC on the delivery date so that rebuilds are reproducible.
    """
    clock = F.lit(midnight_utc(file_date)) if clock is None else clock
    scored = score_results(
        *_read_delivery_rows(
            warehouse, file_date, "results", "races", "drivers", "constructors"
        )
    )
    assignments = {
        **source_assignments("position", "calculated_points"),
        "points": truncate_points("source.points"),
    }
    # A row inserted by an earlier attempt at the same delivery does not count as updated.
    updated_date = F.when(
        F.col("target.created_date") == clock, F.col("target.updated_date")
    ).otherwise(clock)
    rule = MergeRule(
        keys=ENTRY_KEY,
        update={**assignments, "updated_date": updated_date},
        insert={
            **assignments,
            **source_assignments("race_year", "driver_name", "team_name"),
            "created_date": clock,
        },
        remove=~holds(is_top_ten("source.position")),
    )
    merge(warehouse.table("calculated_race_results"), scored, rule, check_keys=False)


def stage_scores(
    warehouse: Warehouse, file_date: date | str, view_name: str = "staged_scores"
) -> DataFrame:
    """Create a session view of the most recently loaded delivery's top-ten finishes, before they are merged."""
    tables = {
        name: warehouse.table(name).declare().name
        for name in ("results", "races", "drivers", "constructors")
    }
    return session_view_of_sql(
        warehouse.spark, view_name, STAGED_SCORES, {**tables, FILE_DATE: file_date}
    )


def build_scores(
    table: Table,
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> Table:
    """Create a table of all stored top-ten finishes in one batch, using current driver and team names."""
    scored = score_results(
        results.filter(is_top_ten()), races, drivers, constructors, own_delivery=False
    )
    return table.create(scored.drop("driver_id", FILE_DATE))


def _seasons(partitions: Collection[Partition]) -> set[int]:
    return {season for season, *_ in partitions if season is not None}


def _read_delivery_rows(
    warehouse: Warehouse, file_date: date, *table_names: str
) -> list[DataFrame]:
    return [
        warehouse.read(name).filter(F.col(FILE_DATE) == file_date)
        for name in table_names
    ]
