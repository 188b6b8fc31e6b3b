"""Collect stage metrics from Spark's status listener for jobs run inside a ``with`` block."""

import uuid
from collections import Counter
from contextlib import contextmanager


@contextmanager
def work_done(spark):
    """Yield a counter that is populated with ``rows_shuffled``, ``bytes_shuffled`` and ``rows_written`` on exit.

    ``write_memory`` is the peak execution memory (sorting and hashing) in bytes, summed over stages that wrote rows.
    ``tasks`` is the total number of completed tasks.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        sid
        for job_id in tracker.getJobIdsForGroup(job_group)
        for sid in tracker.getJobInfo(job_id).stageIds
    }:
        # Stage info may be missing because Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics["tasks"] += stage.numCompleteTasks()
            metrics["rows_shuffled"] += stage.shuffleWriteRecords()
            metrics["bytes_shuffled"] += stage.shuffleWriteBytes()
            metrics["rows_written"] += stage.outputRecords()
            metrics["write_memory"] += (
                stage.peakExecutionMemory() if stage.outputRecords() else 0
            )
