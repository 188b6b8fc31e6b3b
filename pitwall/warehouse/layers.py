"""The two layers of the warehouse and their tables.

The processed layer has one typed table per feed. The presentation layer has the four tables that
reports read. Incremental feeds are partitioned by the delivery that last wrote a row and by race
block: inserts never cause a rewrite, a correction rewrites one block, and each delivery can be
read independently. Presentation tables are partitioned by season.
"""

import json
import uuid
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitwall.runtime import files
from pitwall.runtime.scratch import register_cleanup, create_scratch_folder
from pitwall.sources.feeds import FILE_DATE, INCREMENTAL_FEEDS, Feed
from pitwall.sources.landing import SOURCE_FILE, SOURCE_LINE
from pitwall.tables.catalog import Database, Table
from pitwall.tables.layout import Blocks

_LINEAGE_SCHEMA = "data_source STRING, file_date DATE, ingestion_date TIMESTAMP"

# Schemas of the stored tables, with columns in read order.
PROCESSED_TABLES = {
    "circuits": f"""
        circuit_id BIGINT, circuit_ref STRING, name STRING, location STRING, country STRING,
        latitude DOUBLE, longitude DOUBLE, altitude INT, {_LINEAGE_SCHEMA}""",
    "races": f"""
        race_id BIGINT, race_year INT, round INT, circuit_id BIGINT, name STRING, race_timestamp TIMESTAMP,
        {_LINEAGE_SCHEMA}""",
    "constructors": f"""
        constructor_id BIGINT, constructor_ref STRING, name STRING, nationality STRING, {_LINEAGE_SCHEMA}""",
    "drivers": f"""
        driver_id BIGINT, driver_ref STRING, number INT, code STRING, name STRING, dob DATE, nationality STRING,
        {_LINEAGE_SCHEMA}""",
    "results": f"""
        result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, grid INT,
        position INT, position_text STRING, position_order INT, points FLOAT, laps INT, time STRING,
        milliseconds INT, fastest_lap INT, rank INT, fastest_lap_time STRING, fastest_lap_speed FLOAT, {_LINEAGE_SCHEMA}""",
    "pit_stops": f"""
        race_id BIGINT, driver_id BIGINT, stop STRING, lap INT, time STRING, duration STRING, milliseconds INT,
        {_LINEAGE_SCHEMA}""",
    "lap_times": f"""
        race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, milliseconds INT, {_LINEAGE_SCHEMA}""",
    "qualifying": f"""
        qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, number INT, position INT,
        q1 STRING, q2 STRING, q3 STRING, {_LINEAGE_SCHEMA}""",
}
PRESENTATION_TABLES = {
    "race_results": """
        race_id BIGINT, driver_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP,
        circuit_location STRING, driver_name STRING, driver_number INT, driver_nationality STRING, team STRING,
        grid INT, fastest_lap INT, race_time STRING, points FLOAT, position INT, file_date DATE,
        created_date TIMESTAMP""",
    "driver_standings": """
        race_year INT, driver_name STRING, driver_nationality STRING, total_points DOUBLE, wins BIGINT, rank INT""",
    "constructor_standings": """
        race_year INT, team STRING, total_points DOUBLE, wins BIGINT, rank INT""",
    "calculated_race_results": """
        race_year INT, team_name STRING, driver_id BIGINT, driver_name STRING, race_id BIGINT, position INT,
        points INT, calculated_points INT, created_date TIMESTAMP, updated_date TIMESTAMP""",
}
TABLES = {**PROCESSED_TABLES, **PRESENTATION_TABLES}

DEFAULT_RACE_BLOCKS = Blocks("race_id")

# Maps each table partitioned by race block to the feed used to size its blocks.
_BLOCK_FEED_BY_TABLE = {feed.name: feed.name for feed in INCREMENTAL_FEEDS}
_BLOCK_FEED_BY_TABLE |= dict.fromkeys(
    ("race_results", "calculated_race_results"), "results"
)


def fit_race_blocks(feed: Feed, records_df: DataFrame) -> Blocks:
    """Size race blocks for an incremental feed's records. Oversized blocks are split by another key column."""
    return Blocks.fitted_to(
        records_df, "race_id", next(key for key in feed.merge_key if key != "race_id")
    )


class Warehouse:
    """The ``<name>_processed`` and ``<name>_presentation`` databases, in directories of those names under ``root``.

    Instances are stateless, so a new one with the same root resumes where another left off.
    Each incremental table's blocks are sized from its first delivery and persisted alongside it.
    ``race_blocks`` overrides this for all tables and, once used, must be passed every time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "racing",
        race_blocks: Blocks | None = None,
    ):
        self.spark = spark
        self.root = root
        self.name = name
        self.race_blocks = race_blocks
        self.processed = Database(
            spark, f"{name}_processed", f"{root}/{name}_processed"
        ).create()
        self.presentation = Database(
            spark, f"{name}_presentation", f"{root}/{name}_presentation"
        ).create()

    @classmethod
    def scratch(
        cls, spark: SparkSession, race_blocks: Blocks | None = None
    ) -> "Warehouse":
        """Create an empty temporary warehouse in the shared scratch space."""
        warehouse = cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            f"pitwall_{uuid.uuid4().hex}",
            race_blocks,
        )
        register_cleanup(warehouse.processed.drop)
        register_cleanup(warehouse.presentation.drop)
        return warehouse

    def layer_of(self, name: str) -> Database:
        return self.processed if name in PROCESSED_TABLES else self.presentation

    def table(self, name: str) -> Table:
        """Return a warehouse table by name."""
        return self.layer_of(name).table(name, TABLES[name], self._partitioning(name))

    def fit_blocks(self, feed: Feed, records_df: DataFrame) -> None:
        """Size and persist a feed's blocks, unless its layout is already set or a table that uses it exists."""
        table_names = [
            name
            for name, feed_name in _BLOCK_FEED_BY_TABLE.items()
            if feed_name == feed.name
        ]
        if (
            not table_names
            or self.race_blocks
            or files.read_bytes(self.spark, self._blocks_file(feed.name))
        ):
            return
        if not any(
            table.exists() or not table.is_new()
            for table in map(self.table, table_names)
        ):
            blocks_json = json.dumps(asdict(fit_race_blocks(feed, records_df)))
            files.write_bytes(
                self.spark, self._blocks_file(feed.name), blocks_json.encode()
            )

    def read(self, name: str) -> DataFrame:
        """Read a warehouse table by name."""
        return self.table(name).read()

    def quarantine(self, feed: Feed) -> Table:
        """Return the table of a feed's rejected records, with reason and source metadata, partitioned by delivery."""
        metadata_fields = [
            StructField(name, StringType())
            for name in ("reason", SOURCE_FILE, SOURCE_LINE)
        ]
        return self.processed.table(
            f"{feed.name}_quarantine",
            StructType([*feed.record_schema, *metadata_fields]),
            [FILE_DATE],
        )

    def table_sizes(self) -> DataFrame:
        """Return the layer and row count of each of the twelve tables."""
        row_count = F.count("*").alias("row_count")
        count_dfs = (
            self.read(name).select(
                F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), row_count
            )
            for layer, names in (
                ("processed", PROCESSED_TABLES),
                ("presentation", PRESENTATION_TABLES),
            )
            for name in names
        )
        return reduce(DataFrame.unionByName, count_dfs)

    def _partitioning(self, name: str) -> list[str | Blocks]:
        if name in _BLOCK_FEED_BY_TABLE:
            return [
                FILE_DATE if name in PROCESSED_TABLES else "race_year",
                self.race_blocks or self._blocks(name),
            ]
        if name in ("races", "driver_standings", "constructor_standings"):
            return ["race_year"]
        return []

    def _blocks(self, name: str) -> Blocks:
        blocks_json = files.read_bytes(
            self.spark, self._blocks_file(_BLOCK_FEED_BY_TABLE[name])
        )
        blocks = (
            Blocks(**json.loads(blocks_json)) if blocks_json else DEFAULT_RACE_BLOCKS
        )
        return (
            blocks
            if name in PROCESSED_TABLES
            else replace(blocks, split_by="driver_id")
        )

    def _blocks_file(self, name: str) -> str:
        return f"{self.processed.location}/_{name}_blocks.json"
