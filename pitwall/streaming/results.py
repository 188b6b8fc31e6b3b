"""Streaming sinks for race results."""

from functools import partial

from pyspark.sql import DataFrame

from pitwall.analytics.standings import TEAM_COLUMNS
from pitwall.functions.predicates import all_not_null, is_in_null_safe
from pitwall.operators.joins import lookup_join, filter_by_groups
from pitwall.runtime.concurrency import run_concurrently
from pitwall.sources.feeds import ENTRY_KEY, FILE_DATE
from pitwall.streaming.runner import BATCH_ID
from pitwall.tables.catalog import Database
from pitwall.tables.changes import fold_into
from pitwall.tables.layout import Blocks
from pitwall.warehouse.layers import DEFAULT_RACE_BLOCKS, PRESENTATION_TABLES
from pitwall.warehouse.publish import store_standings
from pitwall.warehouse.rules import get_latest_per_entry

LATEST_RESULTS_SCHEMA = """
    race_id BIGINT, driver_id BIGINT, result_id BIGINT, constructor_id BIGINT, grid INT, position INT, points FLOAT,
    file_date DATE
"""


class LatestResultsSink:
    """Upserts the latest result per race and driver. Late-arriving older deliveries never overwrite newer results."""

    def __init__(self, database: Database, race_blocks: Blocks = DEFAULT_RACE_BLOCKS):
        self.table = database.table(
            "latest_results", LATEST_RESULTS_SCHEMA, [FILE_DATE, race_blocks]
        )
        self.quarantine = database.table(
            "latest_results_quarantine", partition_by=[BATCH_ID]
        )

    def __call__(self, results: DataFrame, batch_id: int) -> None:
        valid_df = results.filter(all_not_null(ENTRY_KEY)).select(
            *self.table.read().columns
        )
        jobs = [
            partial(
                fold_into,
                self.table,
                valid_df,
                ENTRY_KEY,
                lambda df: get_latest_per_entry(df, "result_id"),
            ),
            partial(
                self.quarantine.put,
                {BATCH_ID: batch_id},
                results.filter(~all_not_null(ENTRY_KEY)).hint("rebalance"),
            ),
        ]
        run_concurrently(self.table.spark, jobs)


class ConstructorStandingsSink:
    """Maintains constructor standings, using the processed ``races`` and ``constructors`` tables as static lookups.

    Seasons affected by a batch are recomputed from the latest results, so points from superseded
    results need no explicit retraction.
    """

    def __init__(
        self,
        database: Database,
        races: DataFrame,
        constructors: DataFrame,
        race_blocks: Blocks = DEFAULT_RACE_BLOCKS,
    ):
        self.latest = LatestResultsSink(database, race_blocks)
        self.table = database.table(
            "live_standings",
            PRESENTATION_TABLES["constructor_standings"],
            ["race_year"],
        )
        self._races = races.filter("race_year IS NOT NULL").select(
            "race_id", "race_year"
        )
        self._teams = constructors.selectExpr("constructor_id", "name AS team")

    def __call__(self, results: DataFrame, batch_id: int) -> None:
        self.latest(results, batch_id)
        affected_partitions = self.table.layout.partitions_of(
            filter_by_groups(self._races, results, ["race_id"])
        )
        seasons = {season for (season,) in affected_partitions}
        races_df = self._races.filter(is_in_null_safe("race_year", seasons))
        latest_df = lookup_join(
            self.latest.table.scan_near(races_df, ["race_id"]), races_df, ["race_id"]
        )
        store_standings(
            self.table,
            lookup_join(latest_df, self._teams, ["constructor_id"]),
            TEAM_COLUMNS,
            seasons,
        )
