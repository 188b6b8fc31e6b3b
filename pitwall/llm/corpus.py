"""Corpus table helpers, and expressions for hashing and splitting documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.predicates import all_not_null
from pitwall.operators.dedupe import first_per_key
from pitwall.operators.joins import lookup_join
from pitwall.runtime.frames import get_unused_column_name

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_TURNS_PER_CHUNK = 1024


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations`` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def extract_prompt_response_pairs(conversations_df: DataFrame) -> DataFrame:
    """Return each assistant turn as a ``response``, with a ``doc_id`` built from ``conv_id`` and ``turn``.

    The ``prompt`` concatenates all turns since the previous response, of any role, with newlines; it may be empty.
    Turns after a conversation's last response are dropped. Rows with a null ``conv_id`` or ``turn`` cannot
    be ordered: assistant rows get an empty prompt, and all others are dropped.

    Duplicates of a turn and role resolve to the text that sorts first. Whole conversations are not collected.
    """
    key_cols = ["conv_id", "turn"]
    has_key = all_not_null(key_cols)
    is_response = F.col("role").eqNullSafe("assistant")
    block = F.floor(F.col("turn") / _TURNS_PER_CHUNK).alias("block")
    turns_df = conversations_df.filter(has_key).select(*key_cols, "role", "text", block)
    min_response_turn = F.min(F.when(is_response, F.col("turn")))

    # Assign each turn to the next response in its block, falling back to the first response in a later block.
    blocks_df = turns_df.groupBy("conv_id", "block").agg(
        min_response_turn.alias("first")
    )
    later_blocks_window = (
        Window.partitionBy("conv_id")
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback_df = blocks_df.select(
        "conv_id", "block", F.min("first").over(later_blocks_window).alias("beyond")
    )
    next_response_in_block = min_response_turn.over(
        Window.partitionBy("conv_id", "block").orderBy(F.desc("turn"))
    )
    deduped_df = first_per_key(
        turns_df, [*key_cols, "role"], F.asc_nulls_last("text")
    ).withColumn("ahead", next_response_in_block)
    assigned_df = lookup_join(deduped_df, fallback_df, ["conv_id", "block"]).withColumn(
        "leads_to", F.coalesce("ahead", "beyond")
    )

    prompt_turns = F.sort_array(
        F.collect_list(F.when(~is_response, F.struct("turn", "role", "text")))
    )
    prompt = F.array_join(prompt_turns["text"], "\n")
    response = F.min(F.when(is_response, F.col("text")))
    pairs_df = (
        assigned_df.filter(F.isnotnull("leads_to"))
        .groupBy("conv_id", "leads_to")
        .agg(prompt, response)
    )
    null_key_df = (
        conversations_df.filter(~has_key & is_response)
        .select(*key_cols, F.lit(""), "text")
        .distinct()
    )
    examples_df = pairs_df.union(null_key_df).toDF(*key_cols, "prompt", "response")
    return examples_df.select(
        F.concat_ws("/", *key_cols).alias("doc_id"), "prompt", "response"
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the document text, replacing null with an empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def has_letter() -> Column:
    """Return true if the text contains any Unicode letter."""
    return text_or_empty().rlike(r"\p{L}")


def text_hash() -> Column:
    """Hash the text to distinguish documents with a duplicate or null ``doc_id``."""
    return F.xxhash64(text_or_empty())


def in_fold(num_folds: int, fold: int) -> Column:
    """Return true if ``doc_id`` hashes to the given deterministic fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a pseudorandom number in [0, 1), so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(1 << 53)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add each of its fields as a column."""
    temp_col = get_unused_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
