"""Python worker helpers: ship this package to the executors and process text in size-bounded slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import pitwall
from pitwall.llm.corpus import text_or_empty
from pitwall.runtime import files
from pitwall.runtime.scratch import create_scratch_folder

SLICE_BYTES = 8 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_UPLOAD_LOCK = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there.

    Also caps Arrow batches at SLICE_BYTES unless the session already sets a limit. Several copies
    of each batch are held off-heap, and Spark's default is eight times as large.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    with _PACKAGE_UPLOAD_LOCK:
        _upload_package_once(spark.sparkContext)


@cache
def _upload_package_once(context: SparkContext) -> None:
    package_dir = Path(pitwall.__file__).parent
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark has already distributed.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )

    spark = SparkSession.active()
    zip_path = f"{create_scratch_folder(spark, 'code', outlive_scope=True)}/pitwall-sources.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(files.qualify_path(spark, zip_path))


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.BinaryArray], pa.Array],
    result_type: str,
    column: str = "text",
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF. Each call receives a few megabytes of non-null UTF-8 texts."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in _iter_slices(texts.cast(pa.binary()))]
        )

    prepare_workers(spark)
    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and run it twice.
    return F.arrow_udf(apply_in_slices, result_type).asNondeterministic()(
        text_or_empty(column).cast("binary")
    )


def _iter_slices(texts: pa.BinaryArray) -> Iterator[pa.BinaryArray]:
    offsets, _ = buffers(texts)
    starts = [0, *(np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES)) + 1)]
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def buffers(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(offsets, data)``: the boundaries of the values and a zero-copy view of their concatenated bytes."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from offsets and data; the inverse of :func:`buffers`."""
    arrow_buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)
