"""Streaming sink that ingests whole landing files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.json_lines import parse_object
from pitwall.functions.text import split_non_blank_lines
from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.scratch import materialize, scratch_scope
from pitwall.sources.feeds import FILE_DATE, RESULTS
from pitwall.streaming.runner import BATCH_ID
from pitwall.tables.catalog import Database

INVALID = "invalid"
KEYLESS = "keyless"
LOADED = "loaded"

RECEIPTS_SCHEMA = """
    file_id BIGINT, file_date DATE, lines BIGINT, invalid_lines BIGINT, keyless_lines BIGINT, loaded_lines BIGINT,
    batch_id BIGINT
"""


class ResultFilesSink:
    """Appends valid records from result files, quarantines the other lines and writes an audit row per file.

    Each batch overwrites its own partition in each table, so replaying a batch does not load a file twice.
    """

    def __init__(self, database: Database):
        self.records = database.table("landed_results", partition_by=[BATCH_ID])
        self.quarantine = database.table(
            "landed_results_quarantine", partition_by=[BATCH_ID]
        )
        self.receipts = database.table(
            "landed_result_files", RECEIPTS_SCHEMA, [BATCH_ID]
        )

    @scratch_scope()
    def __call__(self, landing_files: DataFrame, batch_id: int) -> None:
        lines_df = materialize(
            _classify_lines(landing_files.filter(F.col("feed") == RESULTS.name))
        )
        outcome = F.col("outcome")
        counts = (
            F.count_if(outcome == status).alias(f"{status}_lines")
            for status in (INVALID, KEYLESS, LOADED)
        )
        outputs = {
            self.records: lines_df.filter(outcome == LOADED).select(
                *RESULTS.columns, FILE_DATE, "file_id"
            ),
            self.quarantine: lines_df.filter(outcome != LOADED).select(
                "file_id", FILE_DATE, "outcome", "line"
            ),
            self.receipts: lines_df.groupBy("file_id", FILE_DATE).agg(
                F.count(outcome).alias("lines"), *counts
            ),
        }
        writes = (
            partial(table.put, {BATCH_ID: batch_id}, df)
            for table, df in outputs.items()
        )
        run_concurrently(lines_df.sparkSession, writes)


def _classify_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per line with its parsed fields and ``outcome``. An empty file yields one null-outcome row."""
    lines_df = files_df.select(
        "file_id",
        FILE_DATE,
        F.explode_outer(split_non_blank_lines("content")).alias("line"),
    )
    parsed_df = lines_df.withColumn("record", parse_object("line", RESULTS.schema))
    outcome = (
        F.when(F.isnull("line"), None)
        .when(F.isnull("record"), INVALID)
        .when(~RESULTS.has_keys(), KEYLESS)
        .otherwise(LOADED)
    )
    classified_df = (
        RESULTS.to_columns(parsed_df.select("*", "record.*"))
        .withColumn("outcome", outcome)
        .drop("record")
    )
    return classified_df.withColumn(
        "line", F.when(F.col("outcome") != LOADED, F.col("line"))
    )
