"""Load an incremental feed by replacing whole races, for suppliers that always resend a corrected race in full."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.joins import lookup_join, with_match_flag
from pitwall.runtime.scratch import materialize, scratch_scope
from pitwall.sources.feeds import FILE_DATE, Feed, Source
from pitwall.tables.catalog import Database
from pitwall.tables.changes import delete_groups
from pitwall.tables.layout import Blocks
from pitwall.warehouse.layers import DEFAULT_RACE_BLOCKS

_EFFECTS_SCHEMA = (
    "file_date DATE, race_id BIGINT, rows_dropped BIGINT, rows_appended BIGINT"
)


class RaceReplacement:
    """Delete-and-insert loader: deletes the stored rows for a delivery's races, then appends the delivery as is."""

    def __init__(
        self, database: Database, feed: Feed, race_blocks: Blocks = DEFAULT_RACE_BLOCKS
    ):
        self.table = database.table(
            feed.name, feed.record_schema, [FILE_DATE, race_blocks]
        )
        self._effects = database.table(
            f"{feed.name}_replacements", _EFFECTS_SCHEMA, [FILE_DATE]
        )
        self._feed = feed

    @scratch_scope()
    def load(self, source: Source, file_date: date) -> None:
        """Replace the races in one delivery. Rows with a null ``race_id`` are dropped; duplicates are kept."""
        incoming = source.read(self._feed, file_date).filter("race_id IS NOT NULL")
        race_ids = materialize(incoming.select("race_id").distinct())
        dropped_counts = materialize(self._stored_rows(race_ids, "rows_dropped"))
        delete_groups(self.table, dropped_counts.select("race_id"))
        self.table.append(incoming)
        row_counts = self._stored_rows(race_ids, "rows_appended").join(
            dropped_counts, "race_id", "left"
        )
        self._effects.put(
            {FILE_DATE: file_date}, row_counts.fillna({"rows_dropped": 0})
        )

    def effects(self) -> DataFrame:
        """Return dropped and appended row counts per delivery and race, and whether the appended rows are current."""
        current = self.table.read().select(FILE_DATE, "race_id").distinct()
        return with_match_flag(self._effects.read(), current, "is_current")

    def _stored_rows(self, race_ids: DataFrame, count_column: str) -> DataFrame:
        row_counts = (
            self.table.scan_near(race_ids, ["race_id"])
            .groupBy("race_id")
            .agg(F.count("*").alias(count_column))
        )
        return lookup_join(row_counts, race_ids, ["race_id"], "left_semi")
