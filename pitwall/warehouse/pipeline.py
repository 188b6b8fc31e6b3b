"""Load deliveries into the processed layer and publish them to the presentation layer, in date order."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pitwall.runtime import files
from pitwall.sources.feeds import FEEDS, Feed, Source
from pitwall.warehouse.history import WarehouseHistory
from pitwall.warehouse.ingest import LoadReport, get_delivered_feeds, load_delivery
from pitwall.warehouse.layers import PRESENTATION_TABLES, Warehouse
from pitwall.warehouse.orphans import PendingResults
from pitwall.warehouse.progress import ProgressTracker
from pitwall.warehouse.publish import publish_delivery


class DeliveryOrderError(RuntimeError):
    """Raised when a run would apply deliveries out of date order."""


@dataclass(frozen=True)
class Pipeline:
    """Incrementally updates a warehouse from a source. ``data_source`` identifies the supplier in every loaded row.

    ``feeds`` and ``tables`` restrict the run to a subset of feeds and presentation tables. ``keep_history``
    enables :class:`WarehouseHistory` and ``hold_orphans`` enables :class:`PendingResults`. Once either
    contains data, every later run maintains it, since a gap would make it incorrect.
    """

    warehouse: Warehouse
    source: Source
    data_source: str
    feeds: Sequence[Feed] = FEEDS
    tables: Collection[str] = tuple(PRESENTATION_TABLES)
    keep_history: bool = False
    hold_orphans: bool = False

    def deliveries(self) -> dict[date, list[Feed]]:
        """Return the available feeds for each delivery date, oldest first."""
        return self.source.schedule(self.feeds)

    def run(self, before: date = date.max) -> list[LoadReport]:
        """Load and publish pending deliveries dated before ``before`` (all by default).

        Stages are idempotent and recorded on completion, so this handles both regular runs
        and recovery from an interrupted run. The latest delivery is reloaded if one of its
        feeds arrived late.
        """
        progress = ProgressTracker(self.warehouse)
        loaded = progress.loaded()
        published = progress.published()
        reports = []
        for file_date, feeds in self.deliveries().items():
            is_loaded = {feed.name for feed in feeds} <= loaded.get(file_date, set())
            if (is_loaded and file_date in published) or file_date >= before:
                continue
            if file_date < max(loaded, default=file_date):
                raise DeliveryOrderError(
                    f"{max(loaded)} is loaded but {file_date} is not finished; rebuild instead."
                )
            if not is_loaded:
                reports += self.load(file_date, feeds)
            self.publish(file_date)
        return reports

    def load(
        self, file_date: date, feeds: Sequence[Feed] | None = None
    ) -> list[LoadReport]:
        """Load one delivery into the processed layer, even if it has already been loaded.

        Pass ``feeds`` from :meth:`deliveries` to skip feed discovery.
        """
        feeds = feeds or get_delivered_feeds(self.source, file_date, self.feeds)
        progress = ProgressTracker(self.warehouse)
        history = WarehouseHistory(self.warehouse)
        if self.keep_history and not history.is_kept():
            # A history table inherits the block layout of its base table, so fit the blocks first.
            for feed in feeds:
                self.warehouse.fit_blocks(feed, self.source.read(feed, file_date))
        if self.keep_history or history.is_kept():
            history.begin(file_date)
        progress.mark_unfinished(file_date)
        reports = load_delivery(
            self.warehouse, self.source, self.data_source, file_date, feeds
        )
        if history.is_kept():
            history.record([feed.name for feed in feeds], file_date)
        progress.mark_loaded(reports)
        return reports

    def publish(self, file_date: date) -> None:
        """Refresh the presentation tables from the most recently loaded delivery."""
        hold_orphans = (
            self.hold_orphans or not PendingResults(self.warehouse).table.is_new()
        )
        publish_delivery(self.warehouse, file_date, self.tables, hold_orphans)
        if (history := WarehouseHistory(self.warehouse)).is_kept():
            history.record(PRESENTATION_TABLES, file_date)
        ProgressTracker(self.warehouse).mark_published(file_date)

    def rebuild(self) -> list[LoadReport]:
        """Drop and recreate both databases, then replay every delivery."""
        spark = self.warehouse.spark
        layers = (self.warehouse.processed, self.warehouse.presentation)
        if any(
            files.is_within(spark, self.source.root, layer.location) for layer in layers
        ):
            raise ValueError(
                f"The deliveries in {self.source.root} would be dropped with the warehouse."
            )
        if not self.deliveries():
            raise FileNotFoundError(
                f"There are no deliveries in {self.source.root} to rebuild from."
            )
        for layer in layers:
            layer.drop()
            layer.create()
        return self.run()
