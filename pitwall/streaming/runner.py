"""Run streaming queries that write each micro-batch to a sink."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitwall.runtime.scratch import materialize, scratch_scope
from pitwall.runtime.tasks import use_small_tasks
from pitwall.tables.views import application_view

BATCH_ID = "batch_id"

Sink = Callable[[DataFrame, int], None]


def start(
    stream: DataFrame,
    sink: Sink,
    checkpoint: str,
    every: str | None = None,
    *,
    copy_batches: bool = True,
) -> StreamingQuery:
    """Start a streaming query that writes to the sink.

    ``every`` is a trigger interval such as ``"5 minutes"``. If omitted, the query processes all
    available data and stops.

    The query resumes from ``checkpoint``. After a failure, Spark replays the incomplete batch with
    the same batch ID. Sinks read a batch several times, so it is materialized by default to avoid
    reparsing. Parquet streams do not need this and can set ``copy_batches=False``.
    """

    @scratch_scope()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = _rebind_to_session(batch_df, stream.sparkSession)
        sink(materialize(batch_df) if copy_batches else batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def run_available_now(
    stream: DataFrame, sink: Sink, checkpoint: str, *, copy_batches: bool = True
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    with use_small_tasks(stream.sparkSession):
        start(stream, sink, checkpoint, copy_batches=copy_batches).awaitTermination()


def _rebind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch from the streaming query's own session to ``spark``.

    Sinks need the batch in the same session as their tables to see their own writes.
    """
    view_name = f"batch_{uuid.uuid4().hex}"
    try:
        return application_view(batch_df, view_name, spark)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
