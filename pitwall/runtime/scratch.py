"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate results are materialized there as Parquet. Unlike cached blocks, they survive executor
loss, support column pruning in later steps, and give Spark accurate size statistics for choosing
a join strategy. Only directories created by this module are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from pitwall.runtime import files
from pitwall.runtime.measures import write_with_metrics
from pitwall.runtime.tasks import use_small_tasks

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pitwall-"))
    return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, purpose: str, *, outlive_scope: bool = False
) -> str:
    """Create a directory that is deleted when the enclosing :func:`scratch_scope` exits, or else at shutdown."""
    folder = f"{get_scratch_root(spark)}/pitwall-{purpose}-{uuid.uuid4().hex}"
    file_system, path = files.resolve_path(spark, folder)
    file_system.mkdirs(path)
    if outlive_scope or not register_cleanup(lambda: file_system.delete(path, True)):
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories and databases created inside the block or decorated function.

    Intended for jobs that persist their output: a DataFrame built in the scope must not be used after it exits.
    """
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            yield
        finally:
            _scope.reset(token)


def register_cleanup(callback: Callable[[], object]) -> bool:
    """Register a callback to run when the enclosing scope exits. Return ``False`` if no scope is active."""
    scope = _scope.get()
    if scope is not None:
        scope.callback(callback)
    return scope is not None


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage."""
    return _read_materialized(
        rows.sparkSession, rows, create_scratch_folder(rows.sparkSession, "rows")
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the metrics observed during the write."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    metric_values = write_with_metrics(
        lambda df: df.write.parquet(folder, mode="append"), rows, metrics
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(folder), metric_values


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``build_fn``, materialize its result and delete its intermediate scratch data."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope():
        return _read_materialized(spark, build_fn(), folder)


def iterate(
    state: DataFrame, step_fn: Callable[[DataFrame], DataFrame | None]
) -> DataFrame:
    """Apply ``step_fn`` repeatedly to its own output until it returns ``None``, then return the final state.

    Scratch data from the previous iteration is deleted once the next state is materialized, so storage use
    does not grow with the number of iterations.
    """
    spark = state.sparkSession
    output_folder = create_scratch_folder(spark, "rows")
    with ExitStack() as previous_scope:
        while True:
            with scratch_scope():
                next_state = step_fn(state)
                if next_state is None:
                    return _read_materialized(spark, state, output_folder)
                state = materialize(next_state)
                previous_scope.close()
                previous_scope.enter_context(_scope.get().pop_all())


def _read_materialized(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    with use_small_tasks(spark):
        rows.write.parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)
