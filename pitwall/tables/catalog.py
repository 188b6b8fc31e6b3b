"""Catalog databases and their Parquet tables.

Each table supports a single writer at a time. Spark stages a partition overwrite and commits it
only after every task has succeeded, so an executor failure leaves no partial output. The commit
is not atomic across partitions, so all jobs built on these tables are safe to rerun.
"""

import json
import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException, NumberFormatException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from pitwall.functions.predicates import quoted
from pitwall.runtime import files
from pitwall.runtime.frames import as_schema
from pitwall.runtime.measures import write_with_metrics
from pitwall.runtime.scratch import register_cleanup, create_scratch_folder
from pitwall.runtime.tasks import use_small_tasks
from pitwall.tables.layout import Blocks, Layout, Partition

OVERWRITE_MODE = "partitionOverwriteMode"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Corrections repeatedly rewrite the same partitions, so better compression pays off on every rewrite.
COMPRESSION = "zstd"

# Concurrent jobs can race to register the same table, and none may see it partially registered.
_DDL_LOCK = threading.Lock()


class TableLayoutError(ValueError):
    """Raised when a stored table does not match the declared layout."""


class WriteResult(NamedTuple):
    """The number of rows written and the partitions they were written to."""

    rows: int
    partitions: set[Partition]


class Database:
    """A database whose managed tables are stored under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = files.qualify_path(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Database":
        """Create a temporary database in shared scratch storage, for data that need not outlive the application."""
        database = cls(
            spark,
            f"pitwall_{uuid.uuid4().hex}",
            create_scratch_folder(spark, "database"),
        ).create()
        register_cleanup(database.drop)
        return database

    def exists(self) -> bool:
        """Return whether the database is in the catalog. Raise if it is registered at a different location."""
        if not self.spark.catalog.databaseExists(quoted(self.name)):
            return False
        registered_location = unquote(
            self.spark.catalog.getDatabase(quoted(self.name)).locationUri
        )
        if files.qualify_path(self.spark, registered_location) != self.location:
            raise ValueError(
                f"Database {self.name} lies at {registered_location}, not at {self.location}."
            )
        return True

    def create(self) -> "Database":
        """Create the database if it does not exist."""
        if not self.exists():
            self.spark.sql(
                f"CREATE DATABASE {quoted(self.name)} LOCATION :path",
                {"path": self.location},
            )
        return self

    def drop(self) -> None:
        """Drop the database, if it exists, with its tables and their data."""
        if self.exists():
            self.spark.sql(f"DROP DATABASE {quoted(self.name)} CASCADE")

    def qualify(self, name: str) -> str:
        """Return the fully qualified name of a table or view, quoted for use in SQL."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str | Blocks] = (),
        location: str | None = None,
    ) -> "Table":
        return Table(self, name, schema, partition_by, location)


class Table:
    """A Parquet table registered on first use, with ``schema`` or the schema of the first DataFrame written.

    Unless ``location`` is given, the table is managed and dropping it deletes its data. No
    persistent metastore is required: if the table is missing from the catalog, the files in its
    directory are registered again as an external table.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str | Blocks] = (),
        location: str | None = None,
    ):
        self.spark = database.spark
        self.name = database.qualify(name)
        self.layout = Layout(partition_by)
        self.location = (
            files.qualify_path(self.spark, location)
            if location
            else f"{database.location}/{name.lower()}"
        )
        self._external = location is not None
        self._schema = None if schema is None else as_schema(schema)

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def declare(self, fallback_schema: StructType | None = None) -> "Table":
        """Register the table and recover its existing partitions, unless it is already in the catalog."""
        with _DDL_LOCK:
            if not self.exists():
                self._attach(fallback_schema)
        return self

    def drop(self) -> None:
        """Drop the table from the catalog. Data is deleted for managed tables and kept for external tables."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def scan(self) -> DataFrame:
        """Read the table with all partition columns, including hidden ones."""
        return self.spark.table(self.declare().name)

    def read(self) -> DataFrame:
        """Read the table in its declared column order, since the catalog moves partition columns last."""
        if self._schema is None:
            return self.scan().drop(*self.layout.hidden)
        return self.scan().selectExpr(*map(quoted, self._schema.names))

    def scan_near(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Like :meth:`scan`, but prune partitions that cannot contain any key in ``df``."""
        key_layout = self.layout.fixed_by(keys)
        if not key_layout.columns:
            return self.scan()
        return self.scan().filter(key_layout.selects(key_layout.partitions_of(df)))

    def count(self) -> int:
        """Return the row count, which only requires reading Parquet footers."""
        return self.scan().count()

    def partitions(
        self, partition_spec: Mapping[str, object] | None = None
    ) -> set[Partition]:
        """List partitions from the catalog, optionally filtered by ``partition_spec``, without reading data."""
        schema = self.scan().schema
        non_null_spec = {
            column: value
            for column, value in (partition_spec or {}).items()
            if value is not None
        }
        clause, params = _build_partition_clauses(
            list(non_null_spec),
            [tuple(non_null_spec.values())] if non_null_spec else [],
        )
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.name} {clause}", params
        ).collect()
        partitions = {
            tuple(
                _parse_partition_value(segment, schema)
                for segment in row.partition.split("/")
            )
            for row in partition_rows
        }
        return {
            values
            for values in partitions
            if (partition_spec or {}).items()
            <= dict(zip(self.layout.columns, values)).items()
        }

    def is_new(self) -> bool:
        """Return whether the table has no stored data yet, so a write can skip matching existing rows."""
        prefix = f"{self.layout.columns[0]}=" if self.layout.columns else ""
        return not files.has_entries(self.spark, self._stored_location(), prefix)

    def conform(self, df: DataFrame) -> DataFrame:
        """Align ``df`` with the table schema by column name, reordering and casting as needed."""
        table_schema = self.spark.table(self.declare(df.schema).name).schema
        fields = [
            field for field in table_schema if field.name not in self.layout.hidden
        ]
        input_types = {
            field.name: field.dataType
            for field in df.schema
            if field.name not in self.layout.hidden
        }
        if set(input_types) != {field.name for field in fields}:
            raise ValueError(
                f"{self.name} has columns {[field.name for field in fields]}, not {list(input_types)}."
            )
        casts = {
            field.name: F.col(quoted(field.name)).cast(field.dataType)
            for field in fields
            if input_types[field.name] != field.dataType
        }
        return (df.withColumns(casts) if casts else df).selectExpr(
            *(quoted(field.name) for field in fields)
        )

    def create(self, df: DataFrame, *, keep_existing: bool = False) -> "Table":
        """Create the table from ``df``. Raise if it already exists, unless ``keep_existing`` is set."""
        if not self.exists() and not files.has_entries(self.spark, self.location):
            self.append(df)
        elif not keep_existing:
            raise FileExistsError(f"{self.name} already exists.")
        return self

    def append(self, df: DataFrame) -> None:
        """Append rows without deduplicating."""
        self._insert(df, overwrite=False)

    def replace(self, df: DataFrame) -> WriteResult:
        """Overwrite the entire table."""
        if self.layout.columns and not self.is_new():
            return self.replace_partitions(df, self.declare(df.schema).partitions())
        return self._insert(df, overwrite=True)

    def overwrite_partitions(
        self, df: DataFrame, *, regroup: bool = True
    ) -> WriteResult:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        Pass ``regroup=False`` to skip the shuffle if ``df`` is already clustered by partition.
        """
        return self._insert(df, overwrite=True, regroup=regroup)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition], *, regroup: bool = True
    ) -> WriteResult:
        """Like :meth:`overwrite_partitions`, but also drop any of ``partitions`` that receive no rows."""
        result = self.overwrite_partitions(df, regroup=regroup)
        self.drop_partitions(set(partitions) - result.partitions)
        return result

    def rewrite_partitions(
        self, df: DataFrame, emptied_partitions: Collection[Partition]
    ) -> None:
        """Overwrite partitions with rows already clustered by partition, then drop ``emptied_partitions``.

        Use this when the emptied partitions are known. :meth:`replace_partitions` observes every row to find them.
        """
        df = self._as_stored(df, overwrite=True, regroup=False)
        with use_small_tasks(self.spark):
            df.write.insertInto(self.name, overwrite=True)
        self.drop_partitions(emptied_partitions)

    def put(
        self,
        partition_spec: Mapping[str, object],
        df: DataFrame,
        *,
        regroup: bool = True,
    ) -> None:
        """Replace all partitions matching ``partition_spec``, a mapping of partition columns to values, with ``df``.

        This acts as an idempotent append: output from any earlier attempt is deleted first.
        See :meth:`overwrite_partitions` for ``regroup``.
        """
        df = df.withColumns(
            {name: F.lit(value) for name, value in partition_spec.items()}
        )
        self.declare(df.schema).clear(partition_spec)
        self._insert(
            df,
            overwrite=True,
            regroup=regroup and set(partition_spec) != set(self.layout.columns),
        )

    def clear(self, partition_spec: Mapping[str, object]) -> None:
        """Drop all partitions matching ``partition_spec``."""
        if not self.is_new():
            self.drop_partitions(self.partitions(partition_spec))

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop partitions and their data, ignoring any that do not exist."""
        if not partitions:
            return
        if self._describe()["type"] != "MANAGED":
            # Dropping an external partition leaves its files behind, where path-based reads would still see them.
            for partition in partitions:
                if self.partitions(dict(zip(self.layout.columns, partition))):
                    self._overwrite_with_nothing(partition)
        clauses, params = _build_partition_clauses(self.layout.columns, partitions)
        self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {clauses}", params)

    def _as_stored(self, df: DataFrame, *, overwrite: bool, regroup: bool) -> DataFrame:
        df = self.conform(df)
        if overwrite:
            self._require_safe_overwrite()
        df = self.layout.with_blocks(self.layout.regrouped(df) if regroup else df)
        return df.selectExpr(*map(quoted, self.spark.table(self.name).columns))

    def _insert(
        self, df: DataFrame, *, overwrite: bool, regroup: bool = True
    ) -> WriteResult:
        metrics = write_with_metrics(
            lambda observed_df: observed_df.write.insertInto(self.name, overwrite),
            self._as_stored(df, overwrite=overwrite, regroup=regroup),
            {"rows": F.count("*"), "partitions": self.layout.distinct_partitions()},
        )
        return WriteResult(metrics["rows"], set(map(tuple, metrics["partitions"])))

    def _overwrite_with_nothing(self, partition: Partition) -> None:
        clause, params = _build_partition_clauses(self.layout.columns, [partition])
        nulls = ", ".join(["NULL"] * (len(self.scan().columns) - len(partition)))
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {clause} SELECT {nulls} WHERE false",
                params,
            )
        except NumberFormatException:
            # Spark 4.1 truncates a numeric column's null partition, then fails to convert its value for the catalog.
            if None not in partition:
                raise

    def _attach(self, fallback_schema: StructType | None) -> None:
        has_files = files.has_entries(self.spark, self.location)
        inferred_schema = self._schema_of_files() if has_files else None
        schema = self._schema or inferred_schema or fallback_schema
        if schema is None:
            raise ValueError(f"{self.name} does not exist and has no declared schema.")
        visible_fields = [
            field
            for field in schema.toNullable()
            if field.name not in self.layout.hidden
        ]
        table_schema = StructType(
            visible_fields
            + [StructField(name, IntegerType()) for name in self.layout.hidden]
        )
        if inferred_schema and set(inferred_schema.names) != set(table_schema.names):
            raise TableLayoutError(
                f"The files in {self.location} have columns {inferred_schema.names}, not {table_schema.names}."
            )
        self._register(table_schema, external=self._external or has_files)
        if has_files and self.layout.columns:
            self.spark.catalog.recoverPartitions(self.name)

    def _register(self, schema: StructType, external: bool) -> None:
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING parquet"
        )
        options = f"compression '{COMPRESSION}'"
        if self.layout.columns:
            for name in self.layout.columns:
                if not isinstance(
                    schema[name].dataType, (IntegralType, DateType, StringType)
                ):
                    raise TableLayoutError(
                        f"Partition column {name} must hold whole numbers, dates or text."
                    )
            # Set the overwrite mode as a table option, since concurrent jobs share the session config.
            statement += f" OPTIONS ({options}, {OVERWRITE_MODE} 'dynamic')"
            statement += (
                f" PARTITIONED BY ({', '.join(map(quoted, self.layout.columns))})"
            )
        else:
            statement += f" OPTIONS ({options})"
        if external:
            files.make_folder(self.spark, self.location)
            self.spark.sql(f"{statement} LOCATION :path", {"path": self.location})
        else:
            self.spark.sql(statement)

    def _schema_of_files(self) -> StructType | None:
        try:
            return self.spark.read.parquet(self.location).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return None
            raise

    def _require_safe_overwrite(self) -> None:
        """Validate partitioning and overwrite mode, so an overwrite cannot silently delete other partitions."""
        metadata = self._describe()
        if metadata.get("partition_columns", []) != self.layout.columns:
            raise TableLayoutError(
                f"{self.name} is not partitioned by {self.layout.columns}."
            )
        session_mode = self.spark.conf.get(f"spark.sql.sources.{OVERWRITE_MODE}")
        mode = metadata.get("storage_properties", {}).get(OVERWRITE_MODE, session_mode)
        if self.layout.columns and mode.lower() != "dynamic":
            raise TableLayoutError(
                f"{self.name} needs the option {OVERWRITE_MODE} 'dynamic'."
            )

    def _describe(self) -> dict:
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.name} AS JSON"
        ).collect()
        return json.loads(description[0])

    def _stored_location(self) -> str:
        """Return the table location, preferring the catalog's since another caller may have registered it elsewhere."""
        return self._describe()["location"] if self.exists() else self.location


def _build_partition_clauses(
    columns: Sequence[str], partitions: Collection[Partition]
) -> tuple[str, dict]:
    """Build PARTITION clauses with named parameters, since Spark 4.1 misbinds five or more positional ones."""
    params = {}

    def bind_value(column: str, value: object) -> str:
        param_name = f"value{len(params)}"
        params[param_name] = None if value is None else str(value)
        return f"{quoted(column)} = :{param_name}"

    clauses = [
        f"PARTITION ({', '.join(map(bind_value, columns, partition))})"
        for partition in partitions
    ]
    return ", ".join(clauses), params


def _parse_partition_value(segment: str, schema: StructType) -> object:
    name, raw_value = map(unquote, segment.split("="))
    if raw_value == NULL_PARTITION:
        return None
    data_type = schema[name].dataType
    if isinstance(data_type, DateType):
        return date.fromisoformat(raw_value)
    return int(raw_value) if isinstance(data_type, IntegralType) else raw_value
