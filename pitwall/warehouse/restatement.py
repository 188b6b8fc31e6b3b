"""Backfill later renames and calendar corrections into published race results.

Results are published with the dimension values from their own delivery, so a renamed driver or team
is split across standings rows until this job has run.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.dedupe import first_per_key
from pitwall.operators.joins import (
    lookup_join,
    disable_broadcast,
    split_match_candidates,
    with_possible_match_flag,
)
from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.scratch import materialize, materialize_with_metrics
from pitwall.sources.feeds import (
    CONSTRUCTORS,
    DRIVERS,
    ENTRY_KEY,
    FILE_DATE,
    RACES,
    RESULTS,
    Feed,
    Source,
)
from pitwall.tables.changes import upsert
from pitwall.warehouse import rules
from pitwall.warehouse.history import WarehouseHistory
from pitwall.warehouse.layers import Warehouse
from pitwall.warehouse.orphans import RECOVERED, PendingResults
from pitwall.warehouse.progress import ProgressTracker
from pitwall.warehouse.publish import STANDINGS, refresh_standings

# For each feed, maps source columns to the race_results columns they restate.
RESTATED_COLUMNS_BY_FEED = {
    RACES: {"race_year": "race_year"},
    DRIVERS: {"name": "driver_name", "nationality": "driver_nationality"},
    CONSTRUCTORS: {"name": "team"},
}
RESTATED_COLUMNS = [
    name for columns in RESTATED_COLUMNS_BY_FEED.values() for name in columns.values()
]


def restate_race_results(warehouse: Warehouse, source: Source) -> DataFrame:
    """Update year, names and nationality from the latest published record of each race, driver and team.

    Recomputes both standings tables for the old and new seasons of each changed row. Returns the
    changed rows with their previous values in ``old_`` columns. A rerun finds no changes, but
    completes the standings refresh if the previous run was interrupted.
    """
    progress = ProgressTracker(warehouse)
    latest_date = max(progress.published(), default=date.today())
    changed, seasons = materialize_with_metrics(
        _get_restated_rows(warehouse, source, latest_date),
        entered=F.collect_set("race_year"),
        left=F.collect_set("old_race_year"),
    )
    progress.add_vacated_seasons(latest_date, {*seasons["entered"], *seasons["left"]})

    table = warehouse.table("race_results")
    upsert(table, changed.select(*table.read().columns), ENTRY_KEY, check_keys=False)
    stale_seasons = progress.vacated_seasons(latest_date)
    run_concurrently(
        warehouse.spark,
        (
            partial(refresh_standings, warehouse, name, stale_seasons)
            for name in STANDINGS
        ),
    )
    if (history := WarehouseHistory(warehouse)).is_kept():
        history.record(["race_results", *STANDINGS])
    progress.clear_vacated_seasons(latest_date)
    return changed


def _get_restated_rows(
    warehouse: Warehouse, source: Source, latest_date: date
) -> DataFrame:
    def read_valid_rows(feed: Feed) -> DataFrame:
        return rules.get_valid_rows_from_source(
            source, feed, source.read(feed).filter(F.col(FILE_DATE) <= latest_date)
        )

    def join_latest_values(df: DataFrame, feed: Feed) -> DataFrame:
        columns = RESTATED_COLUMNS_BY_FEED[feed]
        latest_records = first_per_key(
            read_valid_rows(feed), feed.identity, F.desc(FILE_DATE)
        )
        return lookup_join(
            df,
            latest_records.select(*feed.identity, *columns).withColumnsRenamed(columns),
            feed.identity,
        )

    # race_results has no constructor_id, and the processed result may have been overwritten since publishing.
    recovered = (
        PendingResults(warehouse).table.read().filter(F.col("status") == RECOVERED)
    )
    key_columns = (*ENTRY_KEY, FILE_DATE, "constructor_id")
    team_lookup = (
        read_valid_rows(RESULTS)
        .select(*key_columns)
        .union(recovered.select(*ENTRY_KEY, "settled_date", "constructor_id"))
    )
    results = warehouse.read("race_results").withColumnsRenamed(
        {name: f"old_{name}" for name in RESTATED_COLUMNS}
    )

    # Find change candidates on a narrow projection, so only those rows are joined at full width.
    entries = lookup_join(
        results.select(*ENTRY_KEY, FILE_DATE, "old_team"),
        disable_broadcast(team_lookup),
        [*ENTRY_KEY, FILE_DATE],
    )
    entries = join_latest_values(entries, CONSTRUCTORS)
    is_candidate = _any_column_changed(["team"])
    for feed in (RACES, DRIVERS):
        column_names = RESTATED_COLUMNS_BY_FEED[feed].values()
        published = results.select(
            *feed.identity, *(f"old_{name}" for name in column_names)
        ).distinct()
        stale_keys = (
            join_latest_values(published, feed)
            .filter(_any_column_changed(column_names))
            .select(*feed.identity)
        )
        entries = with_possible_match_flag(entries, stale_keys, feed.name)
        is_candidate |= F.col(feed.name)
    candidates = materialize(entries.filter(is_candidate).select(*key_columns))

    results, _ = split_match_candidates(results, candidates.select(*ENTRY_KEY))
    results = lookup_join(
        results, disable_broadcast(candidates), [*ENTRY_KEY, FILE_DATE]
    )
    for feed in RESTATED_COLUMNS_BY_FEED:
        results = join_latest_values(results, feed)
    return results.filter(_any_column_changed(RESTATED_COLUMNS))


def _any_column_changed(column_names: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"NOT ({name} <=> old_{name})" for name in column_names))
