"""An archive of deliveries: one Parquet table per feed, containing every raw row and its ``file_date``."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.runtime import files
from pitwall.sources.feeds import FILE_DATE, Feed, group_feeds_by_date

LANDING_FILES_SCHEMA = "file_id BIGINT, feed STRING, content STRING, file_date DATE"
BYTES_PER_BATCH = 1 << 35


@dataclass(frozen=True)
class Archive:
    """Reader for the ``<feed>.parquet`` tables under ``root``: files, or directories ideally partitioned by date.

    For feeds with their own ID column, records with the same ID and file date must be exact duplicates.
    """

    spark: SparkSession
    root: str

    def deliveries(self, feed: Feed) -> list[date]:
        """Return the feed's delivery dates, oldest first."""
        return list(self.schedule([feed]))

    def schedule(self, feeds: Sequence[Feed]) -> dict[date, list[Feed]]:
        """Group the given feeds by the dates on which they were delivered, oldest first."""
        date_dfs = (
            self.read(feed).select(FILE_DATE, F.lit(feed.name).alias("feed"))
            for feed in feeds
        )
        date_feed_pairs = (
            reduce(DataFrame.union, date_dfs)
            .filter(F.isnotnull(FILE_DATE))
            .distinct()
            .collect()
        )
        return group_feeds_by_date(
            {
                feed: {day for day, name in date_feed_pairs if name == feed.name}
                for feed in feeds
            }
        )

    def read(
        self, feed: Feed, file_date: date | None = None, *, origin: bool = False
    ) -> DataFrame:
        """Read one delivery, or all by default. ``origin`` is ignored because archives store no source metadata."""
        records = feed.to_columns(
            self.spark.read.schema(feed.dated_schema).parquet(self._path(feed.name))
        )
        return (
            records
            if file_date is None
            else records.filter(F.col(FILE_DATE) == file_date)
        )

    def may_conflict(self, feed: Feed) -> bool:
        """Return whether key conflicts are possible. Only laps and pit stops, which use composite keys, have them."""
        return len(feed.identity) > 1

    def landing_files(self) -> DataFrame:
        """Read the archived raw files: one row per file, with its full unparsed text."""
        return self.spark.read.schema(LANDING_FILES_SCHEMA).parquet(
            self._path("landing_files")
        )

    def stream(self, feed: Feed, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream the feed's records in size-limited micro-batches, reading each Parquet file once."""
        return feed.to_columns(
            self._stream(feed.name, feed.dated_schema, bytes_per_batch)
        )

    def stream_landing_files(self, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream the rows of :meth:`landing_files`, with the same batching as :meth:`stream`."""
        return self._stream("landing_files", LANDING_FILES_SCHEMA, bytes_per_batch)

    def _stream(
        self, table: str, schema: StructType | str, bytes_per_batch: int
    ) -> DataFrame:
        path = self._path(table)
        reader = self.spark.readStream.schema(schema).options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
        )
        # The file stream source requires a directory or a glob, so pass a single file as a glob that matches only it.
        return reader.parquet(
            path if files.is_folder(self.spark, path) else f"{path[:-1]}[{path[-1]}]"
        )

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"
