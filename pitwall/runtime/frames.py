"""Helpers for schemas, temporary column names and small DataFrames built without starting Python workers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def as_schema(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, schema: StructType | str, rows: Sequence[Sequence] = ()
) -> DataFrame:
    """Create a small, possibly empty DataFrame with the given schema from Python literals."""
    row_type = as_schema(schema)
    row_structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*row_structs).cast(ArrayType(row_type)))
    )
    return df if rows else df.limit(0)


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate
