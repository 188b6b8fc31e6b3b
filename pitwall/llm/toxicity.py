"""Score toxicity with a convolutional classifier and flag documents using per-language thresholds.

The model (:mod:`pitwall.llm.text_cnn`) is trained on a bounded sample, has a fixed size of 32 MB
and scores documents without a shuffle. Its accuracy varies by language, so Spark then
calibrates each language's threshold on all labelled documents.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm import text_cnn
from pitwall.llm.sampling import SampleLimits, labelled_sample
from pitwall.llm.text_cnn import TextCnn
from pitwall.llm.workers import map_texts
from pitwall.operators.joins import lookup_join

TRAINING_SAMPLE_LIMITS = SampleLimits(documents=4000, text_bytes=16 << 20)
DEFAULT_THRESHOLD = 0.7
THRESHOLD_STEPS = 100


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = TRAINING_SAMPLE_LIMITS
) -> TextCnn:
    """Train the classifier on a sample of the labelled documents, bounded by ``limits``.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and a document
    with conflicting labels counts as toxic. Unless both classes are present, the model gives every
    text the same score.
    """
    matched_labels = _deduplicate_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return text_cnn.fit(*labelled_sample(docs, matched_labels, limits))


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a ``score`` from 0 to 1 based only on the full ``text``. Null or empty text scores as non-toxic."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.BinaryArray) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.score, texts.to_pylist()), pa.float64()
        )

    return docs.withColumn("score", map_texts(docs.sparkSession, score_batch, "DOUBLE"))


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    min_examples: int = 10,
) -> DataFrame:
    """Return the ``threshold`` with the best ``f1`` over all labelled documents of each ``lang``, including null.

    Thresholds are evaluated in steps of 0.01 on a histogram of the scores; ties go to the one
    closest to ``default``. Languages with fewer than ``min_examples`` of either class are omitted.
    """
    labelled = lookup_join(
        scored.select("doc_id", "lang", "score"),
        _deduplicate_labels(labels),
        ["doc_id"],
    )
    histogram = labelled.groupBy(
        "lang", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    ).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("documents"))

    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("step"))
    toxic_count = F.sum("toxic").over(lang_window)
    doc_count = F.sum("documents").over(lang_window)
    # Every threshold above the next lower step flags the same documents as this step does.
    min_step = F.lead("step", default=-1).over(desc_window) + 1
    threshold = (
        F.least("step", F.greatest(min_step, F.lit(round(default * THRESHOLD_STEPS))))
        / THRESHOLD_STEPS
    )
    candidates = histogram.select(
        "lang",
        threshold.alias("threshold"),
        (
            2
            * F.sum("toxic").over(desc_window)
            / (F.sum("documents").over(desc_window) + toxic_count)
        ).alias("f1"),
        F.least(toxic_count, doc_count - toxic_count).alias("examples"),
    )
    ranking_key = F.struct("f1", -F.abs(F.col("threshold") - default), "threshold")
    eligible = candidates.filter(F.col("examples") >= min_examples)
    return eligible.groupBy("lang").agg(
        F.max_by("threshold", ranking_key).alias("threshold"), F.max("f1").alias("f1")
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add the ``threshold`` for each document's ``lang`` (or ``default``) and set ``flagged`` if its score meets it."""
    thresholds = thresholds.select("lang", "threshold")
    joined = lookup_join(
        scored.drop("threshold"), thresholds, ["lang"], "left", match_nulls=True
    )
    threshold = F.coalesce("threshold", F.lit(default))
    return joined.withColumns(
        {"threshold": threshold, "flagged": F.col("score") >= threshold}
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
