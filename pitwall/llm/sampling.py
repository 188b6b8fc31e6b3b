"""Size-limited samples of labelled texts for training the classifiers."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import has_letter, text_hash, deterministic_uniform
from pitwall.operators.dedupe import first_per_key
from pitwall.operators.joins import lookup_join
from pitwall.runtime.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: at most ``documents`` untruncated texts, totalling at most ``text_bytes``."""

    documents: int
    text_bytes: int


@scratch_scope()
def labelled_sample(
    docs: DataFrame, labels: DataFrame | str, bound: SampleLimits
) -> tuple[list[bytes], list]:
    """Sample UTF-8 texts and their labels, stratified so that classes are as balanced as possible.

    ``labels`` is either a DataFrame of ``doc_id`` and label, or the name of a column in ``docs``. With
    a column name, each text keeps its own row's label even if IDs are duplicated. Only IDs are ranked
    and only the limited selection is broadcast, so the corpus is scanned once and never shuffled.
    Rows with a null ID or label are skipped, as are texts with no letters or larger than a tenth of
    ``bound.text_bytes``. Identical texts are deduplicated.
    """
    join_keys = ["doc_id"]
    if isinstance(labels, str):
        docs = docs.select("doc_id", "text", F.col(labels).alias("label"))
        join_keys = ["doc_id", "label"]
        labels = docs.select(*join_keys)
    labels = labels.toDF("doc_id", "label").dropna()
    with_counts = lookup_join(
        labels, materialize(labels.groupBy("label").count()), ["label"]
    )
    ranked = with_counts.select(
        "doc_id",
        "label",
        (deterministic_uniform(0, "doc_id") * F.col("count")).alias("turn"),
    )
    sampled_ids = (
        ranked.filter(F.col("turn") < bound.documents)
        .distinct()
        .orderBy("turn", "label")
        .limit(bound.documents)
    )

    texts = docs.select(*join_keys, "text").join(F.broadcast(sampled_ids), join_keys)
    texts = texts.select(
        "text",
        "label",
        "turn",
        text_hash().alias("copy"),
        F.octet_length("text").alias("size"),
    )
    valid_texts = texts.filter(has_letter() & (F.col("size") <= bound.text_bytes // 10))
    deduplicated = first_per_key(valid_texts, ["copy"], "turn", "label")
    sample = materialize(deduplicated.withColumn("turn", F.struct("turn", "copy")))

    sizes = [
        row["size"]
        for row in sample.select("turn", "size")
        .orderBy("turn")
        .limit(bound.documents)
        .collect()
    ]
    row_limit = int(np.searchsorted(np.cumsum(sizes), bound.text_bytes, side="right"))
    rows = (
        sample.orderBy("turn")
        .limit(row_limit)
        .select(F.col("text").cast("binary"), "label")
        .collect()
    )
    return [bytes(row["text"]) for row in rows], [row["label"] for row in rows]
