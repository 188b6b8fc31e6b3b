"""Load deliveries into the processed layer.

Exact duplicates are dropped. A record is rejected and written to the feed's quarantine table if a
key is null or the delivery has conflicting records for its key. Full-snapshot feeds overwrite their
table and incremental feeds are upserted, so reloading a delivery changes only ``ingestion_date``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.predicates import all_not_null
from pitwall.operators.dedupe import (
    CONFLICTING_COLUMN,
    COPIES_COLUMN,
    mark_as_unique,
    split_duplicate_candidates,
)
from pitwall.operators.joins import fits_broadcast, with_match_flag
from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.measures import compute_metrics, write_with_metrics
from pitwall.runtime.scratch import materialize, materialize_with_metrics, scratch_scope
from pitwall.runtime.tasks import scale_shuffle_partitions
from pitwall.sources.feeds import FEEDS, FILE_DATE, Feed, Source
from pitwall.sources.landing import SOURCE_FILE, SOURCE_LINE
from pitwall.tables.changes import upsert
from pitwall.warehouse import rules
from pitwall.warehouse.layers import Warehouse

NULL_KEY = "null_key"
CONFLICTING_KEY = "conflicting_key"

_KEY_BYTES = 16


@dataclass(frozen=True)
class LoadReport:
    """Counts of the records a load read and rejected, including duplicates, and the table's final row count."""

    feed: str
    file_date: date
    rows_read: int
    rows_refused: int
    rows_stored: int


def get_delivered_feeds(
    source: Source, file_date: date, candidate_feeds: Sequence[Feed] = FEEDS
) -> list[Feed]:
    """Return the feeds present in a delivery. Raise ``FileNotFoundError`` if there are none."""
    feeds = source.schedule(candidate_feeds).get(file_date)
    if not feeds:
        raise FileNotFoundError(f"Nothing was delivered on {file_date}.")
    return feeds


def load_delivery(
    warehouse: Warehouse,
    source: Source,
    data_source: str,
    file_date: date,
    feeds: Sequence[Feed] | None = None,
) -> list[LoadReport]:
    """Load a delivery's feeds concurrently, all by default. The caller must ensure any given ``feeds`` are present."""
    feeds = feeds or get_delivered_feeds(source, file_date)
    load_tasks = (
        _FeedLoader(warehouse, source, feed, data_source, file_date).run
        for feed in feeds
    )
    return run_concurrently(warehouse.spark, load_tasks)


def load_feed(
    warehouse: Warehouse, source: Source, feed: Feed, data_source: str, file_date: date
) -> LoadReport:
    """Load one feed of one delivery. The last write wins, regardless of delivery date."""
    if not feed.merge_key and file_date not in source.deliveries(feed):
        raise FileNotFoundError(
            f"No {feed.name} were delivered on {file_date}; loading would empty their table."
        )
    return _FeedLoader(warehouse, source, feed, data_source, file_date).run()


@dataclass
class _FeedLoader:
    """Loader for one feed of one delivery.

    Large feeds are materialized after parsing, with source metadata retained for null-key records.
    A large delivery is therefore parsed a second time only to fetch conflicting records.
    """

    warehouse: Warehouse
    source: Source
    feed: Feed
    data_source: str
    file_date: date
    rows_stored: int = 0

    @scratch_scope()
    def run(self) -> LoadReport:
        feed = self.feed
        records_df = self.source.read(self.feed, self.file_date, origin=True)
        if self.warehouse.table(feed.name).layout.columns:
            deduped_df, reject_candidates_df, counts = self._judge(records_df)
            if counts["read"]:
                self.warehouse.fit_blocks(feed, deduped_df)
            write_task = partial(
                self._store, deduped_df, keys_first=self._is_large(counts["read"])
            )
            with scale_shuffle_partitions(self.warehouse.spark, counts["read"]):
                run_concurrently(
                    self.warehouse.spark,
                    [
                        write_task,
                        partial(
                            self._set_aside, reject_candidates_df, deduped_df, counts
                        ),
                    ],
                )
        else:
            # An unpartitioned table needs no further shuffle, so deduplicate, count and write in a single pass.
            deduped_df = rules.deduplicate_records(feed, records_df)
            counts = write_with_metrics(self._store, deduped_df, _counts(feed))
            self._set_aside(records_df, deduped_df, counts)
        return LoadReport(
            feed.name,
            self.file_date,
            counts["read"],
            counts["refused"],
            self.rows_stored,
        )

    def _judge(self, records_df: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
        """Return the records (deduplicated if they may conflict), a superset of the rejected ones, and load counts."""
        feed = self.feed
        if not self.source.may_conflict(feed):
            return (
                records_df.select(*feed.columns, FILE_DATE),
                records_df,
                _compute_load_counts(feed, mark_as_unique(records_df)),
            )
        parsed_df, metrics = materialize_with_metrics(
            _keep_source_for_null_keys(feed, records_df), read=F.count("*")
        )
        with scale_shuffle_partitions(self.warehouse.spark, metrics["read"]):
            deduped_df, counts = self._verdicts(
                parsed_df.select(*feed.columns, FILE_DATE), metrics["read"]
            )
        return deduped_df, records_df if counts["disputed"] else parsed_df, counts

    def _verdicts(self, parsed_df: DataFrame, row_count: int) -> tuple[DataFrame, dict]:
        """Deduplicate and count records. For a large delivery, only duplicate candidates are shuffled and compared."""
        feed = self.feed
        if not self._is_large(row_count):
            return materialize_with_metrics(
                rules.deduplicate_records(feed, parsed_df), **_counts(feed)
            )
        candidates_df, unique_df = split_duplicate_candidates(parsed_df, feed.identity)
        deduped_df = materialize(
            rules.deduplicate_records(feed, candidates_df)
        ).unionByName(mark_as_unique(unique_df))
        return deduped_df, _compute_load_counts(feed, deduped_df)

    def _is_large(self, row_count: int) -> bool:
        """Return whether the row count justifies a key-only pass, which costs a few extra jobs."""
        return not fits_broadcast(self.warehouse.spark, row_count * _KEY_BYTES)

    def _store(self, deduped_df: DataFrame, *, keys_first: bool = False) -> None:
        table = self.warehouse.table(self.feed.name)
        valid_df = rules.with_lineage(
            rules.get_valid_rows(self.feed, deduped_df, keys_first=keys_first),
            self.data_source,
        )
        if self.feed.merge_key and not table.is_new():
            upsert(table, valid_df, self.feed.merge_key, check_keys=False)
            self.rows_stored = table.count()
        else:
            self.rows_stored = table.replace(valid_df).rows

    def _set_aside(
        self, records_df: DataFrame, deduped_df: DataFrame, counts: dict
    ) -> None:
        quarantine = self.warehouse.quarantine(self.feed)
        partition_spec = {FILE_DATE: self.file_date}
        if counts["refused"]:
            quarantine.put(
                partition_spec,
                _get_rejected_records(
                    self.feed, records_df, deduped_df if counts["disputed"] else None
                ),
            )
        else:
            quarantine.clear(partition_spec)


def _keep_source_for_null_keys(feed: Feed, records_df: DataFrame) -> DataFrame:
    """Keep the source file and raw line only for records with a null key.

    The raw line is larger than the parsed fields, and only the quarantine table needs it.
    """
    source_columns = [
        name for name in (SOURCE_FILE, SOURCE_LINE) if name in records_df.columns
    ]
    return records_df.withColumns(
        {name: F.when(~feed.has_keys(), F.col(name)) for name in source_columns}
    )


def _compute_load_counts(feed: Feed, deduped_df: DataFrame) -> dict:
    return compute_metrics(
        deduped_df.select(
            *{*feed.identity, *feed.merge_key}, COPIES_COLUMN, CONFLICTING_COLUMN
        ),
        **_counts(feed),
    )


def _counts(feed: Feed) -> dict[str, Column]:
    """Build aggregates over deduplicated rows that count the read, rejected and conflicting records."""
    is_conflicting = F.col(CONFLICTING_COLUMN) & all_not_null(feed.identity)
    conditions = {
        "read": F.lit(True),
        "refused": ~feed.has_keys() | is_conflicting,
        "disputed": is_conflicting,
    }
    return {
        name: F.zeroifnull(F.sum(F.when(condition, F.col(COPIES_COLUMN))))
        for name, condition in conditions.items()
    }


def _get_rejected_records(
    feed: Feed, records_df: DataFrame, deduped_df: DataFrame | None
) -> DataFrame:
    """Return the rejected records with their reasons. ``deduped_df`` is required only if there are conflicts."""
    reason = F.when(~feed.has_keys(), NULL_KEY)
    if deduped_df is not None:
        conflicting_keys_df = deduped_df.filter(
            F.col(CONFLICTING_COLUMN) & all_not_null(feed.identity)
        ).select(*feed.identity)
        records_df = with_match_flag(
            records_df, materialize(conflicting_keys_df), CONFLICTING_COLUMN
        )
        reason = reason.when(F.col(CONFLICTING_COLUMN), CONFLICTING_KEY)
    missing_source_columns = {
        name: F.lit(None)
        for name in (SOURCE_FILE, SOURCE_LINE)
        if name not in records_df.columns
    }
    return (
        records_df.withColumns({"reason": reason, **missing_source_columns})
        .filter("reason IS NOT NULL")
        .drop(CONFLICTING_COLUMN)
    )
