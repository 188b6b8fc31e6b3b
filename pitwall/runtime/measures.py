"""Collect small aggregate metrics with ``DataFrame.observe``, avoiding an extra scan or shuffle."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Observation

from pitwall.runtime.tasks import use_small_tasks


def write_with_metrics(
    write_fn: Callable[[DataFrame], object],
    rows: DataFrame,
    metrics: Mapping[str, Column],
) -> dict:
    """Write ``rows`` and return the metrics observed during the write, keyed by name.

    ``write_fn`` must not shuffle. Spark counts each task in a job's final stage exactly once, even if it is retried.
    """
    observation = Observation()
    with use_small_tasks(rows.sparkSession):
        write_fn(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
    return observation.get


def compute_metrics(rows: DataFrame, **metrics: Column) -> dict:
    """Compute metrics over all rows in a single stage. Every column is evaluated, so select only those needed."""
    return write_with_metrics(
        lambda df: df.write.format("noop").mode("append").save(), rows, metrics
    )
