"""Read deliveries from the landing zone's dated directories.

Reads use the feed's declared schema and never fail on malformed input. An unparseable field becomes
null and its record is kept. A corrupt JSON line or file becomes a single all-null record.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DateType, StringType, StructField, StructType

from pitwall.functions.text import to_sql_literal
from pitwall.runtime import files
from pitwall.runtime.frames import create_literal_df
from pitwall.sources.feeds import FILE_DATE, Feed, Format, group_feeds_by_date
from pitwall.sources.parsers import Parser, build_parser

SOURCE_FILE = "source_file"
SOURCE_LINE = "source_line"

DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"


class DirectoryLayout(Enum):
    """Path template for a feed's delivered file or directory, relative to the landing zone root."""

    BY_DATE = "{file_date}/{feed.file_name}"
    BY_FEED = "feed={feed.name}/file_date={file_date}"


@dataclass(frozen=True)
class LandingZone:
    """The directory that receives raw feed deliveries.

    External files are parsed defensively: CSV records cannot span lines, so an unbalanced quote
    corrupts only one line. Set ``lossless`` for files written by
    :func:`pitwall.sources.export.land_records` to preserve every value exactly, including
    empty strings, embedded newlines and special numbers such as NaN.
    """

    spark: SparkSession
    root: str
    arrangement: DirectoryLayout = DirectoryLayout.BY_DATE
    lossless: bool = False

    def is_partitioned(self, file_date: date | None) -> bool:
        """Return whether Spark discovers ``file_date`` as a partition column under :meth:`path`."""
        return file_date is None and self.arrangement is DirectoryLayout.BY_FEED

    def path(self, feed: Feed, file_date: date | None = None) -> str:
        """Return the path of one delivery of the feed, or a path that matches all of them."""
        if self.is_partitioned(file_date):
            return f"{self.root}/feed={feed.name}"
        return f"{self.root}/{self._below_root(feed, file_date or DATE_GLOB)}"

    def parser(self, feed: Feed) -> Parser:
        """Return the parser for the feed's files."""
        return build_parser(feed.format, feed.schema, self.lossless)

    def delivery_sql(self, feed: Feed, file_date: date | None) -> str:
        """Return a SQL expression for the delivery date of a row read from :meth:`path`."""
        if file_date is not None:
            return f"DATE '{file_date.isoformat()}'"
        if self.is_partitioned(file_date):
            return FILE_DATE
        path_pattern = f".*/({DATE_GLOB})/{re.escape(feed.file_name)}"
        return f"CAST(regexp_extract(_metadata.file_path, {to_sql_literal(path_pattern)}, 1) AS DATE)"

    def deliveries(self, feed: Feed) -> list[date]:
        """Return the feed's delivery dates, oldest first."""
        paths = files.glob(
            self.spark, f"{self.root}/{self._below_root(feed, DATE_GLOB)}"
        )
        return sorted(
            date.fromisoformat(re.findall(DATE_GLOB, path)[-1]) for path in paths
        )

    def schedule(self, feeds: Sequence[Feed]) -> dict[date, list[Feed]]:
        """Group the given feeds by delivery date, oldest first."""
        return group_feeds_by_date({feed: self.deliveries(feed) for feed in feeds})

    def read(
        self, feed: Feed, file_date: date | None = None, *, origin: bool = False
    ) -> DataFrame:
        """Read one delivery or all deliveries, returning an empty DataFrame if there are no files.

        If ``origin`` is set, include ``source_file`` and, for line-based records, ``source_line``.
        """
        records_df = feed.to_columns(
            self._parsed(self.spark.read, feed, file_date, self.parser(feed))
        )
        return records_df if origin else records_df.drop(SOURCE_FILE, SOURCE_LINE)

    def may_conflict(self, feed: Feed) -> bool:
        """Return True, since raw files can always contain conflicting records."""
        return True

    def read_untyped(self, feed: Feed, file_date: date | None = None) -> DataFrame:
        """Read a CSV feed, including header rows, into string columns ``c0``, ``c1`` and so on."""
        schema = StructType(
            [
                StructField(f"c{index}", StringType())
                for index in range(len(feed.schema))
            ]
        )
        parser = build_parser(Format.CSV, schema, self.lossless)
        return self._parsed(self.spark.read, feed, file_date, parser).drop(
            SOURCE_FILE, SOURCE_LINE
        )

    def read_lines(self, feed: Feed, file_date: date | None = None) -> DataFrame:
        """Read the feed's non-blank lines as ``source_line``, with ``file_date`` and ``source_file``."""
        return self.read(feed, file_date, origin=True).select(
            SOURCE_LINE, FILE_DATE, SOURCE_FILE
        )

    def stream(
        self,
        feed: Feed,
        bytes_per_batch: int = 1 << 37,
        max_file_age_days: int = 36_500,
    ) -> DataFrame:
        """Read the feed as a stream that processes each file once.

        The stream tracks processed file names for ``max_file_age_days`` and skips files older than that,
        relative to the newest file. Lower it only if deliveries never arrive that late.
        """
        reader = self.spark.readStream.options(
            maxBytesPerTrigger=bytes_per_batch, maxFileAge=f"{max_file_age_days}d"
        )
        return feed.to_columns(
            self._parsed(reader, feed, None, self.parser(feed))
        ).drop(SOURCE_FILE, SOURCE_LINE)

    def _parsed(
        self,
        reader: DataFrameReader | DataStreamReader,
        feed: Feed,
        file_date: date | None,
        parser: Parser,
    ) -> DataFrame:
        """Return the parsed fields, followed by ``file_date``, ``source_file`` and ``source_line``."""
        path = self.path(feed, file_date)
        schema = parser.schema
        if isinstance(reader, DataFrameReader) and not files.glob(self.spark, path):
            raw_df = create_literal_df(self.spark, schema)
            file_date_sql = "DATE(NULL)"
            file_path_sql = "STRING(NULL)"
        else:
            if self.is_partitioned(file_date):
                schema = StructType([*schema, StructField(FILE_DATE, DateType())])
            raw_df = (
                reader.format(parser.provider)
                .schema(schema)
                .options(**parser.options)
                .load(path)
            )
            file_date_sql = self.delivery_sql(feed, file_date)
            file_path_sql = "_metadata.file_path"
        lineage_exprs = {
            FILE_DATE: file_date_sql,
            SOURCE_FILE: file_path_sql,
            SOURCE_LINE: f"STRING({parser.text})",
        }
        select_exprs = (
            f"{expr} AS {name}"
            for name, expr in {"record": parser.record, **lineage_exprs}.items()
        )
        return (
            raw_df.filter(parser.filled)
            .selectExpr(*select_exprs)
            .select("record.*", *lineage_exprs)
        )

    def _below_root(self, feed: Feed, file_date: date | str) -> str:
        return self.arrangement.value.format(feed=feed, file_date=file_date)
