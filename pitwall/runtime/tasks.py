"""Keep write tasks small enough to sort in memory.

Spark sizes tasks by compressed bytes. A lap row takes five bytes in Parquet but over a hundred in a sort, so with
default settings, tasks grow with the table until they hold tens of millions of rows and spill to disk.

Only settings left at their session default are overridden, and only while at least one thread needs them.
"""

import math
import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}
# One open writer per output partition lets a task write without sorting. Spark only sorts beyond this limit.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}
ROWS_PER_SHUFFLE_PARTITION = 100_000
MAX_SHUFFLE_PARTITIONS = 32_768
# By default, a skewed partition is not split until it reaches 256 MB compressed, which takes gigabytes to sort.
SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}
# Spark's default open cost adds 4 MB per file, so each task would read only a few small files.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}

_SETTINGS_LOCK = threading.Lock()
_active_overrides: dict[tuple[SparkSession, str], list[int | str]] = {}


def use_small_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce partition sizes and enable concurrent output writers to avoid sorting on write."""
    return _override_defaults(spark, SMALL_TASK_SETTINGS | CONCURRENT_WRITER_SETTINGS)


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost so that one task can read hundreds of small files."""
    return _override_defaults(spark, SMALL_FILE_SETTINGS)


def scale_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count with ``row_count`` to keep tasks small.

    Adaptive query execution coalesces small partitions, but does not split uniformly large ones.
    Skewed join partitions are split as soon as they exceed the target task size.
    """
    num_partitions = min(
        math.ceil(row_count / ROWS_PER_SHUFFLE_PARTITION), MAX_SHUFFLE_PARTITIONS
    )
    settings = dict(SKEW_JOIN_SETTINGS)
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
    return _override_defaults(spark, settings)


@contextmanager
def _override_defaults(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily override settings left at their default. Overlapping overrides use the maximum requested value."""
    with _SETTINGS_LOCK:
        keys = [
            key
            for key in settings
            if (spark, key) in _active_overrides or spark.conf.get(key, None) is None
        ]
        for key in keys:
            _active_overrides.setdefault((spark, key), []).append(settings[key])
            spark.conf.set(key, max(_active_overrides[spark, key]))
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in keys:
                _active_overrides[spark, key].remove(settings[key])
                if _active_overrides[spark, key]:
                    spark.conf.set(key, max(_active_overrides[spark, key]))
                else:
                    del _active_overrides[spark, key]
                    spark.conf.unset(key)
