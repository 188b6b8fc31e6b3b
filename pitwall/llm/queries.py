"""Queries that run each operator with its production settings on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    hash_forest,
    language,
    line_templates,
    packing,
    pii,
    recipe,
    simhash,
    toxicity,
)
from pitwall.llm.corpus import in_fold, extract_prompt_response_pairs, read_table
from pitwall.llm.mixing import fit_mixture
from pitwall.llm.token_counts import LengthHistogram
from pitwall.llm.tokenizer import Tokenizer
from pitwall.runtime.scratch import materialize


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone number counts, plus a digest of those spans.

    ``spans`` lists the matches of all PII types as ``kind:start:end``, and ``top_score`` is their highest score.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", formatted)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    core_spans = F.filter("spans", lambda span: span["kind"].isin(core_kinds))
    return pii.detect_pii(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *map(count_spans, core_kinds),
        F.sha2(format_spans(core_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def nearest_embeddings(
    spark: SparkSession, corpus_dir: str, every: int = 20, count: int = 20
) -> DataFrame:
    """Return the top ``count`` neighbours by inner product for each vector whose ID is a multiple of ``every``."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return hash_forest.find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % every == 0), vectors, count
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, corpus_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's stratum, token count, calibrated ``rate`` and ``copies`` (1 if sampled, otherwise 0)."""
    docs = recipe.with_token_count_and_topic(read_table(spark, corpus_dir, "documents"))
    doc_metadata = materialize(
        docs.select("doc_id", "source", "lang", "topic", "tokens")
    )
    return fit_mixture(doc_metadata, recipe.MARGINS, recipe.MIXTURE_SIZE).draw(
        doc_metadata
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the labels of the ``held_out`` third.

    ``predicted`` uses the default threshold, and ``flagged`` uses the one calibrated for the document's language.
    """
    held_out = in_fold(3, 1)
    docs = read_table(spark, corpus_dir, "documents")
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity_model(docs, labels)
    scored = materialize(
        toxicity.score_toxicity(docs, model).select("doc_id", "lang", "score")
    )
    flagged = toxicity.flag_toxic(
        scored, materialize(toxicity.calibrate_thresholds(scored, labels))
    )
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return flagged.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the ``held_out`` quarter."""
    held_out = in_fold(4, 2)
    docs = read_table(spark, corpus_dir, "documents")
    predictions = language.identify_language(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_boilerplate(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with recurring template lines removed, and the number of lines removed."""
    return line_templates.drop_recurring_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def token_length_histogram(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """For each length in tokens, return the document count, quantile and corpus size if truncated to that length."""
    return LengthHistogram.of_documents(
        read_table(spark, corpus_dir, "documents"), Tokenizer(spark)
    ).table


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum in place of its token IDs."""
    docs = read_table(spark, corpus_dir, "documents")
    chunks = packing.pack_documents(
        docs, Tokenizer(spark), recipe.END_ID, recipe.DOCUMENT_LIMITS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_instructions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack the prompt-response pairs in ``conversations`` into training sequences, with loss on responses only."""
    pairs = extract_prompt_response_pairs(
        read_table(spark, corpus_dir, "conversations")
    )
    chunks = packing.pack_instructions(
        pairs, Tokenizer(spark), recipe.END_ID, recipe.INSTRUCTION_LIMITS
    )
    return packing.assemble_sequences(chunks, recipe.PAD_ID, recipe.INSTRUCTION_LIMITS)
