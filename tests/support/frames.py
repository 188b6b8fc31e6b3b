"""Build small DataFrames from Python rows, and inspect data files and query plans."""

import contextlib
import io
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.runtime.frames import as_schema


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    schema = as_schema(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def local_path(location):
    return Path(urlparse(location).path)


def list_data_files(table, partition_path=""):
    """Return the Parquet files of a table or one of its partitions. Rewritten files get new names."""
    return set((local_path(table.location) / partition_path).rglob("*.parquet"))


def get_physical_plan(df):
    """Return the physical plan as text. Once the DataFrame has been collected, this is the final executed plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
