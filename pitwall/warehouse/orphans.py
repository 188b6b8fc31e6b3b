"""Handle late-arriving dimensions by retaining results whose race, circuit, driver or team is missing.

A pending result is retried with each later delivery. It is ``superseded`` if that delivery contains
another result for the same race and driver, and otherwise ``recovered`` if it supplies all missing
dimension rows. A recovered result is published as part of the delivery that recovered it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.predicates import all_not_null
from pitwall.operators.joins import (
    lookup_join,
    disable_broadcast,
    split_match_candidates,
    with_match_flag,
)
from pitwall.runtime.scratch import materialize, scratch_scope
from pitwall.sources.feeds import ENTRY_KEY, FILE_DATE
from pitwall.tables import changes
from pitwall.warehouse.layers import PROCESSED_TABLES, Warehouse

WAITING = "waiting"
SUPERSEDED = "superseded"
RECOVERED = "recovered"

OUTCOME_COLUMNS = ("status", "settled_date", "race_year", "team")
_SCHEMA = f"{PROCESSED_TABLES['results']}, status STRING, settled_date DATE, race_year INT, team STRING"


class PendingResults:
    """Tracks every result that has ever been pending, along with its outcome."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.table = warehouse.processed.table(
            "held_results", _SCHEMA, ["status", FILE_DATE]
        )

    def to_retry(self, file_date: date) -> DataFrame:
        """Return the pending results not superseded by a loaded delivery, stamped with that delivery's date."""
        retry_df = lookup_join(
            self._waiting_for(file_date),
            self._delivered(file_date).select(*ENTRY_KEY),
            ENTRY_KEY,
            "left_anti",
        )
        return retry_df.withColumn(FILE_DATE, F.lit(file_date))

    @scratch_scope()
    def settle(self, file_date: date) -> None:
        """Record new orphans and resolve pending ones after the delivery's race results are written. Idempotent."""
        delivered_df = self._delivered(file_date)
        race_results_df = self._warehouse.read("race_results").filter(
            F.col(FILE_DATE) == file_date
        )
        published_df = race_results_df.select(
            *ENTRY_KEY, "race_year", "team", F.lit(True).alias("published")
        )
        # Shuffle only the keys to find the few orphans, then fetch their remaining columns.
        orphan_keys_df = materialize(
            lookup_join(
                delivered_df.select(*ENTRY_KEY),
                disable_broadcast(published_df),
                ENTRY_KEY,
                "left_anti",
            )
        )
        orphans_df = lookup_join(
            _prefilter_by_entries(delivered_df, orphan_keys_df),
            orphan_keys_df,
            ENTRY_KEY,
            "left_semi",
        ).withColumns(_pending_outcome_columns())

        pending_df = self._waiting_for(file_date)
        flagged_df = with_match_flag(
            pending_df,
            _prefilter_by_entries(delivered_df.select(*ENTRY_KEY), pending_df),
            SUPERSEDED,
        )
        status = F.when(F.col(SUPERSEDED), SUPERSEDED).when(
            F.col("published"), RECOVERED
        )
        recovered_columns = {
            name: F.when(status == RECOVERED, F.col(name))
            for name in ("race_year", "team")
        }
        outcomes_df = lookup_join(
            flagged_df,
            _prefilter_by_entries(published_df, pending_df),
            ENTRY_KEY,
            "left",
        ).filter(status.isNotNull())
        resolved_df = outcomes_df.withColumns(
            {"status": status, "settled_date": F.lit(file_date), **recovered_columns}
        )
        updates_df = orphans_df.unionByName(resolved_df.drop(SUPERSEDED, "published"))
        changes.upsert(
            self.table, updates_df, [FILE_DATE, "result_id"], check_keys=False
        )

    def forget_from(self, file_date: date) -> None:
        """Roll back the changes made by a delivery and all later ones."""
        if not self.table.is_new():
            changes.delete_where(self.table, F.col(FILE_DATE) >= file_date)
            changes.update_where(
                self.table,
                F.col("settled_date") >= file_date,
                _pending_outcome_columns(),
            )

    def _delivered(self, file_date: date) -> DataFrame:
        return self._warehouse.read("results").filter(
            (F.col(FILE_DATE) == file_date) & all_not_null(ENTRY_KEY)
        )

    def _waiting_for(self, file_date: date) -> DataFrame:
        """Return the results pending before this delivery, including any it resolved in an earlier attempt."""
        is_pending = (F.col("status") == WAITING) | (F.col("settled_date") == file_date)
        return (
            self.table.read()
            .filter(is_pending & (F.col(FILE_DATE) < file_date))
            .drop(*OUTCOME_COLUMNS)
        )


def _prefilter_by_entries(df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the rows that may match ``entries_df`` on race and driver."""
    candidates_df, _ = split_match_candidates(df, entries_df.select(*ENTRY_KEY))
    return candidates_df


def _pending_outcome_columns() -> dict[str, Column]:
    return dict.fromkeys(OUTCOME_COLUMNS, F.lit(None)) | {"status": F.lit(WAITING)}
