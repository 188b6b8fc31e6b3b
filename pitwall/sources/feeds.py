"""Feed definitions: file name, format, schema and keys."""

import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pitwall.functions.predicates import all_not_null

FILE_DATE = "file_date"
"""The column that names the delivery in which a row arrived."""

ENTRY_KEY = ("race_id", "driver_id")
"""The columns that name one car in one race."""


class Format(Enum):
    CSV_WITH_HEADER = "CSV with a header line"
    CSV = "CSV without a header"
    JSON_LINES = "one JSON object per line"
    JSON_ARRAY = "one JSON array per file"

    @property
    def provider(self) -> str:
        """The Spark data source name for this format."""
        return "csv" if self in (Format.CSV, Format.CSV_WITH_HEADER) else "json"


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed definition. Field names are camelCase in the files and converted to snake_case on read.

    ``identity`` is the record key within a delivery. A feed with a ``merge_key`` is incremental:
    each delivery contains new and corrected rows. Other feeds deliver a full snapshot every time.
    """

    name: str
    file_name: str
    format: Format
    schema: StructType
    identity: tuple[str, ...]
    merge_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [re.sub(r"(?=[A-Z])", "_", name).lower() for name in self.schema.names]

    @property
    def dated_schema(self) -> StructType:
        """The source schema with ``file_date`` appended."""
        return StructType([*self.schema, StructField(FILE_DATE, DateType())])

    @property
    def record_schema(self) -> StructType:
        """The schema of the records that a source returns."""
        names = [*self.columns, FILE_DATE]
        return StructType(
            [
                StructField(name, field.dataType)
                for name, field in zip(names, self.dated_schema)
            ]
        )

    def has_keys(self) -> Column:
        """Return a predicate that is true when all ``identity`` and ``merge_key`` columns are non-null."""
        return all_not_null(dict.fromkeys([*self.identity, *self.merge_key]))

    def to_columns(self, df: DataFrame) -> DataFrame:
        """Rename source fields to their snake_case column names."""
        return df.withColumnsRenamed(dict(zip(self.schema.names, self.columns)))

    def to_fields(self, df: DataFrame) -> DataFrame:
        """Restore the source field names and order, with ``file_date`` last."""
        return df.select(*self.columns, FILE_DATE).toDF(*self.dated_schema.names)


class Source(Protocol):
    """Interface for reading dated feed deliveries stored under a root directory."""

    root: str

    def deliveries(self, feed: Feed) -> list[date]:
        """Return the feed's delivery dates, oldest first."""

    def schedule(self, feeds: Sequence[Feed]) -> dict[date, list[Feed]]:
        """Group the given feeds by delivery date, oldest first."""

    def read(
        self, feed: Feed, file_date: date | None = None, *, origin: bool = False
    ) -> DataFrame:
        """Read the raw records of one delivery, or of all deliveries, with a ``file_date`` column.

        If ``origin`` is set, the result may include lineage columns.
        """

    def may_conflict(self, feed: Feed) -> bool:
        """Return whether a delivery can contain conflicting records for an identity key, not just exact duplicates."""


def group_feeds_by_date(
    dates: Mapping[Feed, Collection[date]],
) -> dict[date, list[Feed]]:
    """Invert a feed-to-dates mapping into a date-to-feeds mapping, oldest first."""
    return {
        day: [feed for feed in dates if day in dates[feed]]
        for day in sorted(set().union(*dates.values()))
    }


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


ID = LongType()
INT = IntegerType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
DAY = DateType()

# Source file names and schemas. Field order matches the delivered files.
CIRCUITS = Feed(
    "circuits",
    "circuits.csv",
    Format.CSV_WITH_HEADER,
    _build_schema(
        circuitId=ID,
        circuitRef=TEXT,
        name=TEXT,
        location=TEXT,
        country=TEXT,
        lat=DOUBLE,
        lng=DOUBLE,
        alt=INT,
        url=TEXT,
    ),
    identity=("circuit_id",),
)
RACES = Feed(
    "races",
    "races.csv",
    Format.CSV_WITH_HEADER,
    _build_schema(
        raceId=ID,
        year=INT,
        round=INT,
        circuitId=ID,
        name=TEXT,
        date=DAY,
        time=TEXT,
        url=TEXT,
    ),
    identity=("race_id",),
)
CONSTRUCTORS = Feed(
    "constructors",
    "constructors.json",
    Format.JSON_LINES,
    _build_schema(
        constructorId=ID, constructorRef=TEXT, name=TEXT, nationality=TEXT, url=TEXT
    ),
    identity=("constructor_id",),
)
DRIVERS = Feed(
    "drivers",
    "drivers.json",
    Format.JSON_LINES,
    _build_schema(
        driverId=ID,
        driverRef=TEXT,
        number=INT,
        code=TEXT,
        name=_build_schema(forename=TEXT, surname=TEXT),
        dob=DAY,
        nationality=TEXT,
        url=TEXT,
    ),
    identity=("driver_id",),
)
RESULTS = Feed(
    "results",
    "results.json",
    Format.JSON_LINES,
    _build_schema(
        resultId=ID,
        raceId=ID,
        driverId=ID,
        constructorId=ID,
        number=INT,
        grid=INT,
        position=INT,
        positionText=TEXT,
        positionOrder=INT,
        points=FLOAT,
        laps=INT,
        time=TEXT,
        milliseconds=INT,
        fastestLap=INT,
        rank=INT,
        fastestLapTime=TEXT,
        fastestLapSpeed=FLOAT,
        statusId=TEXT,
    ),
    identity=("result_id",),
    merge_key=("result_id", "race_id"),
)
PIT_STOPS = Feed(
    "pit_stops",
    "pit_stops.json",
    Format.JSON_ARRAY,
    _build_schema(
        raceId=ID,
        driverId=ID,
        stop=TEXT,
        lap=INT,
        time=TEXT,
        duration=TEXT,
        milliseconds=INT,
    ),
    identity=("race_id", "driver_id", "stop"),
    merge_key=("race_id", "driver_id", "stop"),
)
LAP_TIMES = Feed(
    "lap_times",
    "lap_times",
    Format.CSV,
    _build_schema(
        raceId=ID, driverId=ID, lap=INT, position=INT, time=TEXT, milliseconds=INT
    ),
    identity=("race_id", "driver_id", "lap"),
    merge_key=("race_id", "driver_id", "lap"),
)
QUALIFYING = Feed(
    "qualifying",
    "qualifying",
    Format.JSON_ARRAY,
    _build_schema(
        qualifyId=ID,
        raceId=ID,
        driverId=ID,
        constructorId=ID,
        number=INT,
        position=INT,
        q1=TEXT,
        q2=TEXT,
        q3=TEXT,
    ),
    identity=("qualify_id",),
    merge_key=("qualify_id", "race_id"),
)

FULL_FEEDS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS)
INCREMENTAL_FEEDS = (RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
FEEDS = (*FULL_FEEDS, *INCREMENTAL_FEEDS)
