"""Streaming sink for lap times."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.timing import lap_totals
from pitwall.operators.dedupe import (
    CONFLICTING_COLUMN,
    COPIES_COLUMN,
    deduplicate_with_stats,
    first_per_key,
)
from pitwall.operators.joins import disable_broadcast
from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.scratch import materialize, scratch_scope
from pitwall.sources.feeds import ENTRY_KEY, FILE_DATE, LAP_TIMES
from pitwall.streaming.runner import BATCH_ID
from pitwall.tables.catalog import Database
from pitwall.tables.changes import fold_into, replace_groups
from pitwall.tables.layout import Blocks
from pitwall.warehouse.layers import DEFAULT_RACE_BLOCKS

DELIVERED_LAPS_SCHEMA = """
    race_id BIGINT, driver_id BIGINT, lap INT, file_date DATE, position INT, time STRING, milliseconds INT,
    conflicting BOOLEAN
"""
LAP_TOTALS_SCHEMA = """
    race_id BIGINT, driver_id BIGINT, laps BIGINT, last_lap INT, last_position INT, total_ms BIGINT, best_ms INT
"""

_DELIVERED_LAP_KEY = (*LAP_TIMES.merge_key, FILE_DATE)


class LapTotalsSink:
    """Maintains the lap count, total time and best lap for each race entry.

    Each lap uses the latest delivery in which its rows do not conflict. A late row can introduce a
    conflict, in which case the lap falls back to the previous delivery. Every delivery's version of
    a lap is therefore stored, and totals for the entries in a batch are recomputed from that history.
    """

    def __init__(self, database: Database, race_blocks: Blocks = DEFAULT_RACE_BLOCKS):
        self.table = database.table("lap_totals", LAP_TOTALS_SCHEMA, [race_blocks])
        self.delivered = database.table(
            "delivered_laps", DELIVERED_LAPS_SCHEMA, [FILE_DATE, race_blocks]
        )
        self.quarantine = database.table(
            "delivered_laps_quarantine", partition_by=[BATCH_ID]
        )

    def __call__(self, laps: DataFrame, batch_id: int) -> None:
        has_keys = LAP_TIMES.has_keys()
        jobs = [
            partial(self._update, laps.filter(has_keys)),
            partial(
                self.quarantine.put,
                {BATCH_ID: batch_id},
                laps.filter(~has_keys).hint("rebalance"),
            ),
        ]
        run_concurrently(self.table.spark, jobs)

    @scratch_scope()
    def _update(self, laps: DataFrame) -> None:
        incoming_df = laps.withColumn(CONFLICTING_COLUMN, F.lit(False))
        fold_into(self.delivered, incoming_df, _DELIVERED_LAP_KEY, _deduplicate_laps)

        entry_keys_df = materialize(laps.select(*ENTRY_KEY).distinct())
        non_conflicting_df = self.delivered.scan_near(entry_keys_df, ENTRY_KEY).filter(
            f"NOT {CONFLICTING_COLUMN}"
        )
        # Stored laps are deduplicated, so the entry key is not skewed. A single shuffle on that key
        # serves the join and the next two steps.
        affected_laps_df = non_conflicting_df.join(
            disable_broadcast(entry_keys_df), list(ENTRY_KEY), "left_semi"
        )
        latest_laps_df = first_per_key(
            affected_laps_df, LAP_TIMES.merge_key, F.desc(FILE_DATE)
        )
        replace_groups(self.table, lap_totals(latest_laps_df), ENTRY_KEY, entry_keys_df)


def _deduplicate_laps(laps: DataFrame) -> DataFrame:
    return deduplicate_with_stats(laps, _DELIVERED_LAP_KEY).drop(COPIES_COLUMN)
