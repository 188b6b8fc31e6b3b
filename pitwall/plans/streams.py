"""Run the streaming sinks against an archive.

The archive's Parquet files are streamed in place, in size-limited micro-batches, until all are
processed. A caller that reuses the sink and the checkpoint directory can run the stream again
later to process only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.workspace import race_blocks
from pitwall.runtime.scratch import materialize, create_scratch_folder, scratch_scope
from pitwall.sources.archive import Archive
from pitwall.sources.feeds import CONSTRUCTORS, LAP_TIMES, RACES, RESULTS
from pitwall.streaming.files import ResultFilesSink
from pitwall.streaming.laps import LapTotalsSink
from pitwall.streaming.results import ConstructorStandingsSink, LatestResultsSink
from pitwall.streaming.runner import BATCH_ID, Sink, run_available_now
from pitwall.tables.catalog import Database
from pitwall.warehouse.direct import DirectTables


def stream_latest_results(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream the results feed and return the latest result for each race and driver."""
    archive = Archive(spark, archive_dir)
    sink = LatestResultsSink(Database.scratch(spark), race_blocks(archive, RESULTS))
    _run_stream(archive.stream(RESULTS), sink)
    return sink.table.read()


def stream_constructor_standings(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream the results feed and return constructor standings, using the current calendar and team names."""
    tables = DirectTables(spark, archive_dir)
    races = materialize(tables.processed(RACES).select("race_id", "race_year"))
    constructors = materialize(
        tables.processed(CONSTRUCTORS).select("constructor_id", "name")
    )
    sink = ConstructorStandingsSink(
        Database.scratch(spark),
        races,
        constructors,
        race_blocks(tables.archive, RESULTS),
    )
    _run_stream(tables.archive.stream(RESULTS), sink)
    return sink.table.read()


def stream_lap_totals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream the lap times feed and return the lap count, total time and best lap for each race and driver."""
    archive = Archive(spark, archive_dir)
    sink = LapTotalsSink(Database.scratch(spark), race_blocks(archive, LAP_TIMES))
    _run_stream(archive.stream(LAP_TIMES), sink)
    return sink.table.read()


def stream_landed_result_files(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest raw result files as a stream and return each file's line counts by load outcome."""
    sink = ResultFilesSink(Database.scratch(spark))
    _run_stream(
        Archive(spark, archive_dir)
        .stream_landing_files()
        .filter(F.col("feed") == RESULTS.name),
        sink,
    )
    return sink.receipts.read().drop(BATCH_ID)


@scratch_scope()
def _run_stream(stream: DataFrame, sink: Sink) -> None:
    run_available_now(
        stream,
        sink,
        create_scratch_folder(stream.sparkSession, "progress"),
        copy_batches=False,
    )
