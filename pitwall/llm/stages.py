"""Checkpointed pipeline stages, so that a long run can resume after the application restarts.

Each stage attempt writes to a new directory and is committed by a success marker once the write
completes. Partial output is therefore never read, and nothing needs to be overwritten or deleted.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.corpus import read_table, text_or_empty
from pitwall.runtime import files
from pitwall.runtime.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

INPUT_TABLE = "documents"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> dict[str, DataFrame]:
    """Run and checkpoint the stages under ``output_dir``. Return the input ``documents``, then each result, by name.

    A stage is skipped if it has already completed on the same input: the same corpus directory, or the
    same attempt of the upstream stage. Rerunning a stage therefore reruns all downstream stages. Changes
    to the corpus files or to a stage's code are not detected and require a new ``output_dir``.
    """
    docs = read_table(spark, corpus_dir, INPUT_TABLE)
    input_id = files.qualify_path(spark, corpus_dir)
    results = {INPUT_TABLE: docs}
    for name, stage in stages:
        stage_dir, marker = (
            f"{output_dir}/{name}",
            f"_FINISHED_ON_{uuid.uuid5(uuid.NAMESPACE_URL, input_id).hex}",
        )
        completed = (
            entry
            for entry in files.list_names(spark, stage_dir)
            if files.exists(spark, f"{stage_dir}/{entry}/{marker}")
        )
        attempt = min(completed, default=None)
        if attempt is None:
            attempt = f"attempt-{uuid.uuid4().hex}"
            with scratch_scope():
                stage(spark, docs, corpus_dir).write.parquet(f"{stage_dir}/{attempt}")
            files.write_bytes(spark, f"{stage_dir}/{attempt}/{marker}", b"")
        results[name] = docs = spark.read.parquet(f"{stage_dir}/{attempt}")
        input_id = attempt
    return results


def compute_stage_funnel(results: dict[str, DataFrame]) -> DataFrame:
    """Count the ``documents`` and ``chars`` remaining per ``source`` after each ``step`` and ``stage``.

    Stages without a ``text`` column are omitted. Null sources form their own group, and duplicate rows are counted.
    """
    aggregations = F.count("*").alias("documents"), F.sum(
        F.length(text_or_empty())
    ).alias("chars")
    stage_counts = (
        docs.groupBy("source")
        .agg(*aggregations)
        .select(F.lit(step).alias("step"), F.lit(name).alias("stage"), "*")
        for step, (name, docs) in enumerate(results.items())
        if "text" in docs.columns
    )
    return reduce(DataFrame.unionByName, stage_counts)
