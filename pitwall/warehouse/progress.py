"""Track pipeline run state for monitoring and for resuming interrupted runs."""

from collections import defaultdict
from collections.abc import Iterable, Set
from dataclasses import astuple
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.runtime.frames import create_literal_df
from pitwall.sources.feeds import FILE_DATE
from pitwall.tables.catalog import Table
from pitwall.warehouse.ingest import LoadReport
from pitwall.warehouse.layers import Warehouse

_LOADS_SCHEMA = """
    feed STRING, file_date DATE, rows_read BIGINT, rows_refused BIGINT, rows_stored BIGINT, loaded_at TIMESTAMP
"""


class ProgressTracker:
    """Stores run state in three small control tables in the processed layer, partitioned by delivery date."""

    def __init__(self, warehouse: Warehouse):
        layer = warehouse.processed
        self._loads = layer.table("load_log", _LOADS_SCHEMA, [FILE_DATE])
        self._publications = layer.table(
            "publish_log", "file_date DATE, published_at TIMESTAMP", [FILE_DATE]
        )
        self._seasons = layer.table(
            "vacated_seasons", "file_date DATE, race_year INT", [FILE_DATE]
        )

    def loads(self) -> DataFrame:
        """Return the latest load report for each feed and delivery."""
        return self._loads.read()

    def loaded(self) -> dict[date, set[str]]:
        """Map each fully loaded delivery to the names of the feeds present at load time."""
        if self._loads.is_new():
            return {}
        feeds_by_date = defaultdict(set)
        for file_date, feed in self.loads().select(FILE_DATE, "feed").collect():
            feeds_by_date[file_date].add(feed)
        return dict(feeds_by_date)

    def published(self) -> set[date]:
        """Return the dates of the deliveries published to the presentation layer."""
        return _get_partition_dates(self._publications)

    def vacated_seasons(self, file_date: date) -> set[int]:
        """Return the seasons from which the delivery removed race results without writing any."""
        if file_date not in _get_partition_dates(self._seasons):
            return set()
        return {
            row.race_year
            for row in self._seasons.read()
            .filter(F.col(FILE_DATE) == file_date)
            .collect()
        }

    def mark_unfinished(self, file_date: date) -> None:
        for table in (self._publications, self._loads):
            table.clear({FILE_DATE: file_date})

    def forget(self, file_date: date) -> None:
        """Clear all recorded state for the delivery."""
        self.mark_unfinished(file_date)
        self.clear_vacated_seasons(file_date)

    def clear_vacated_seasons(self, file_date: date) -> None:
        self._seasons.clear({FILE_DATE: file_date})

    def mark_loaded(self, reports: Iterable[LoadReport]) -> None:
        _store(
            self._loads,
            [(*astuple(report), datetime.now(timezone.utc)) for report in reports],
        )

    def mark_published(self, file_date: date) -> None:
        _store(self._publications, [(file_date, datetime.now(timezone.utc))])

    def add_vacated_seasons(self, file_date: date, seasons: Set[int]) -> None:
        existing_seasons = self.vacated_seasons(file_date)
        if not seasons <= existing_seasons:
            _store(
                self._seasons,
                [(file_date, season) for season in sorted(existing_seasons | seasons)],
            )


def _get_partition_dates(table: Table) -> set[date]:
    return (
        set() if table.is_new() else {file_date for (file_date,) in table.partitions()}
    )


def _store(table: Table, rows: list[tuple]) -> None:
    table.overwrite_partitions(
        create_literal_df(table.spark, table.read().schema, rows), regroup=False
    )
