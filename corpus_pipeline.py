"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. Results are written as Parquet to the shared checkpoint
directory and read back by the next stage, so losing an executor recomputes at most one stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import language, line_templates, mixing, packing, recipe, simhash
from pitwall.llm.corpus import DOCUMENT_COLUMNS, read_table
from pitwall.llm.stages import run_stages
from pitwall.llm.tokenizer import Tokenizer
from pitwall.runtime.scratch import materialize, materialize_result


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and set ``lang`` to the predicted language.

    Documents are dropped if their text is null, has no letters or matches no trained language. If no
    document is labelled, those containing letters are kept as ``und``.
    """
    identified = language.filter_by_language(docs, language.train_language_model(docs))
    return identified.withColumn("lang", F.col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines and recompute ``n_chars``. Drop a document only if the removal leaves it blank."""
    cleaned = line_templates.drop_recurring_lines(docs.select(*DOCUMENT_COLUMNS))
    filtered = cleaned.filter(
        (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to match the target token shares by source, language and topic.

    A null source or language is treated as its own category, and null text has zero tokens.
    """
    annotated = materialize(
        recipe.with_token_count_and_topic(docs.select(*DOCUMENT_COLUMNS))
    )
    mixture = mixing.fit_mixture(annotated, recipe.MARGINS, recipe.MIXTURE_SIZE)
    return mixture.sample(annotated).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids and sequence position. Null text is treated as empty."""
    chunks = packing.pack_documents(
        docs, Tokenizer(spark), recipe.END_ID, recipe.DOCUMENT_LIMITS
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Like :func:`run`, but checkpoint each stage under ``output_dir``. Reruns skip completed stages."""
    return run_stages(spark, STAGES, sf_dir, output_dir)
