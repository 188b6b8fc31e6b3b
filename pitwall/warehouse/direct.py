"""Compute warehouse tables directly from an archive, for reports that do not need them materialized.

A regular load replays deliveries sequentially. The same final state can be expressed as a single
query over all deliveries, which takes a few shuffles regardless of how many there are.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.predicates import holds
from pitwall.functions.scoring import is_top_ten
from pitwall.operators.dedupe import (
    CONFLICTING_COLUMN,
    COPIES_COLUMN,
    deduplicate_with_stats,
    first_per_key,
)
from pitwall.operators.joins import filter_by_groups
from pitwall.sources.archive import Archive
from pitwall.sources.feeds import (
    CIRCUITS,
    CONSTRUCTORS,
    DRIVERS,
    ENTRY_KEY,
    FILE_DATE,
    QUALIFYING,
    RACES,
    RESULTS,
    Feed,
)
from pitwall.warehouse import rules


class DirectTables:
    """Lazy DataFrames over the archive in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.archive = Archive(spark, root)

    def latest_delivery(self, feed: Feed) -> Column:
        """Return the feed's latest delivery date as a scalar subquery."""
        return self.archive.read(feed).agg(F.max(FILE_DATE)).scalar()

    def accepted(self, feed: Feed, file_date: date | None = None) -> DataFrame:
        """Return the valid rows that one delivery (by default, every delivery) writes to the processed table."""
        return rules.get_valid_rows_from_source(
            self.archive, feed, self.archive.read(feed, file_date)
        )

    def processed(self, feed: Feed) -> DataFrame:
        """Return the feed's processed table with all deliveries applied."""
        if self.archive.may_conflict(feed):
            return self._last_undisputed(feed)
        if feed.merge_key:
            return first_per_key(self.accepted(feed), feed.merge_key, F.desc(FILE_DATE))
        return self.current(feed)

    def listed(self, feed: Feed) -> DataFrame:
        """Return the records in the feed's latest delivery, including duplicates."""
        return self.archive.read(feed).filter(
            F.col(FILE_DATE) == self.latest_delivery(feed)
        )

    def current(self, feed: Feed, condition: Column | None = None) -> DataFrame:
        """Return the processed table of a full-snapshot feed, optionally filtered by ``condition``.

        Records with the same id are exact duplicates, so the filter can be pushed down before deduplication.
        """
        return rules.get_valid_rows(feed, self.listed(feed), condition)

    def latest_results(self) -> DataFrame:
        """Return the latest result per race and driver, even if the processed table has several with different ids."""
        return rules.get_latest_per_entry(self.archive.read(RESULTS), "result_id")

    def latest_qualifying(self) -> DataFrame:
        """Return the latest qualifying row per race and driver."""
        return rules.get_latest_per_entry(self.archive.read(QUALIFYING), "qualify_id")

    def delivered_race_results(
        self, seasons: Collection[int] | None = None
    ) -> DataFrame:
        """Return the rows each delivery writes to ``race_results``, for races ever assigned to ``seasons``."""
        dimension_dfs = map(self.accepted, (RACES, CIRCUITS, DRIVERS, CONSTRUCTORS))
        return rules.enrich_results(self._results(seasons), *dimension_dfs)

    def race_results(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Return the final state of ``race_results`` without ``created_date``, optionally filtered by season.

        A delivery can move a race to another season, so the year filter is applied after selecting the latest row.
        """
        latest_df = first_per_key(
            self.delivered_race_results(seasons), ENTRY_KEY, F.desc(FILE_DATE)
        )
        return (
            latest_df
            if seasons is None
            else latest_df.filter(F.col("race_year").isin(*seasons))
        )

    def scores(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Return the names, year and score in ``calculated_race_results``, for races ever assigned to ``seasons``.

        A finish outside the top ten deletes the entry, so only deliveries after the last such finish
        count: the earliest supplies the year and names, and the latest supplies the score. Each
        window partition holds at most one row per delivery.
        """
        scored_df = rules.score_results(
            self._results(seasons), *map(self.accepted, (RACES, DRIVERS, CONSTRUCTORS))
        )
        last_delete_date = F.max(F.when(~holds(is_top_ten()), F.col(FILE_DATE))).over(
            Window.partitionBy(*ENTRY_KEY)
        )
        active_df = scored_df.withColumn("_removed_on", last_delete_date).filter(
            ~holds(f"{FILE_DATE} <= _removed_on")
        )
        initial_values = (
            F.min_by(name, FILE_DATE).alias(name)
            for name in ("race_year", "driver_name", "team_name")
        )
        return active_df.groupBy(*ENTRY_KEY).agg(
            *initial_values,
            F.max_by("calculated_points", FILE_DATE).alias("calculated_points"),
        )

    def _results(self, seasons: Collection[int] | None) -> DataFrame:
        results_df = self.archive.read(RESULTS)
        if seasons is not None:
            results_df = filter_by_groups(
                results_df,
                self.archive.read(RACES).filter(F.col("year").isin(*seasons)),
                ["race_id"],
            )
        return rules.get_valid_rows(RESULTS, results_df)

    def _last_undisputed(self, feed: Feed) -> DataFrame:
        """Return the latest non-conflicting lap or pit stop for each key.

        The initial delivery holds most of the data and is shuffled once; only later ones are shuffled twice.
        It is grouped by the key alone, so the anti join that drops its corrected rows needs no extra shuffle.
        """
        keys = list(feed.merge_key)
        records_df = self.archive.read(feed).filter(feed.has_keys())
        is_initial = (
            F.col(FILE_DATE) == self.archive.read(feed).agg(F.min(FILE_DATE)).scalar()
        )
        initial_df = (
            deduplicate_with_stats(records_df.filter(is_initial), keys)
            .filter(~F.col(CONFLICTING_COLUMN))
            .drop(COPIES_COLUMN, CONFLICTING_COLUMN)
        )
        incremental_df = rules.get_valid_rows_from_source(
            self.archive, feed, records_df.filter(~is_initial)
        )
        unchanged_df = initial_df.join(incremental_df.select(*keys), keys, "left_anti")
        return unchanged_df.unionByName(
            first_per_key(incremental_df, keys, F.desc(FILE_DATE))
        )
