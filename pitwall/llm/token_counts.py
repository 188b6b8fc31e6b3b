"""Exact token statistics from a histogram of document lengths.

Texts are tokenized once and only the counts per length are shuffled. A corpus of T tokens has fewer
than sqrt(2T) + 1 distinct lengths, so the histogram is small at any scale, and all later queries
use its suffix sums without rescanning the texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.tokenizer import Tokenizer
from pitwall.operators.joins import lookup_join
from pitwall.runtime.scratch import materialize, materialize_result

LENGTHS_PER_BLOCK = 1 << 14


@dataclass(frozen=True)
class LengthHistogram:
    """Histogram of document lengths in tokens. ``table`` has one row per distinct ``length``, with:

    - ``documents``, the document count, and ``shorter``, the next shorter length (-1 for the shortest);
    - ``documents_at_least`` and ``tokens_at_least``, summed over documents of this length or longer;
    - ``total_documents`` and ``total_tokens``, the corpus totals;
    - ``quantile``, the fraction of documents of this length or shorter;
    - ``truncated_tokens``, the corpus token count if documents are truncated to this length.
    """

    table: DataFrame

    @classmethod
    def of_documents(cls, docs: DataFrame, tokenizer: Tokenizer) -> "LengthHistogram":
        """Build a histogram from all rows, including duplicates. Null or empty text has length 0.

        Other columns are ignored. For empty input, the histogram and all query results are empty.
        """
        return cls.of_lengths(docs.select(tokenizer.count()))

    @classmethod
    def of_lengths(cls, lengths: DataFrame) -> "LengthHistogram":
        """Build a histogram from a single column of precomputed lengths, treating null as 0."""
        length = F.zeroifnull("length").cast("bigint").alias("length")
        counts = (
            lengths.toDF("length").groupBy(length).agg(F.count("*").alias("documents"))
        )
        return cls(
            materialize_result(
                lengths.sparkSession, lambda: _with_suffix_sums(materialize(counts))
            )
        )

    def totals(self) -> DataFrame:
        """Return a single row with ``total_documents`` and ``total_tokens``."""
        return self.table.filter("shorter < 0").select(
            "total_documents", "total_tokens"
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """For each probability (``share``), return the smallest ``length`` that covers that fraction of documents."""
        decimal_probs = F.array(
            *(F.lit(Decimal(str(probability))) for probability in probabilities)
        )
        rank = F.greatest(F.ceil(F.col("share") * F.col("total_documents")), F.lit(1))
        shorter_doc_count = F.col("total_documents") - F.col("documents_at_least")
        exploded = self.table.withColumn("share", F.explode(decimal_probs))
        matched = exploded.filter(
            (rank - shorter_doc_count).between(1, F.col("documents"))
        )
        return matched.select(F.col("share").cast("double"), "length")

    def truncated(self, limits: Sequence[int]) -> DataFrame:
        """Return ``tokens_kept``, ``tokens_lost`` and ``documents_cut`` when truncating to each ``context_limit``."""
        limit = F.col("context_limit")
        length = F.col("length")
        is_longest = F.col("documents_at_least") == F.col("documents")
        exploded = self.table.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
        )
        tokens_kept = _capped_token_total(F.least(limit, length))
        truncated_doc_count = F.col("documents_at_least") - F.when(
            limit >= length, F.col("documents")
        ).otherwise(0)
        return exploded.filter(
            (limit > F.col("shorter")) & ((limit <= length) | is_longest)
        ).select(
            limit,
            tokens_kept.alias("tokens_kept"),
            (F.col("total_tokens") - tokens_kept).alias("tokens_lost"),
            truncated_doc_count.alias("documents_cut"),
        )


def _capped_token_total(limit: Column) -> Column:
    """Return the token total with documents truncated to ``limit``. Requires ``shorter < limit <= length``."""
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("documents_at_least")
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add suffix sums in parallel per length block. Only block totals (at most 2^31 / 2^14 rows) go to one partition."""
    block = F.floor(F.col("length") / LENGTHS_PER_BLOCK)
    tokens = F.col("length") * F.col("documents")
    counts = counts.withColumns({"block": block, "tokens": tokens})
    block_totals = counts.groupBy("block").agg(
        F.sum("documents").alias("documents"),
        F.sum("tokens").alias("tokens"),
        F.max("length").alias("longest"),
    )
    global_window = Window.orderBy(F.desc("block"))
    later_blocks_window = global_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks_window = global_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_offsets = block_totals.select(
        "block",
        F.lead("longest", default=-1).over(global_window).alias("longest_before"),
        *(
            F.coalesce(F.sum(name).over(later_blocks_window), F.lit(0)).alias(
                f"later_{name}"
            )
            for name in ("documents", "tokens")
        ),
        *(
            F.sum(name).over(all_blocks_window).alias(f"total_{name}")
            for name in ("documents", "tokens")
        ),
    )

    per_block_window = Window.partitionBy("block").orderBy(F.desc("length"))
    suffix_sums = lookup_join(counts, block_offsets, ["block"]).select(
        "length",
        "documents",
        F.coalesce(F.lead("length").over(per_block_window), "longest_before").alias(
            "shorter"
        ),
        *(
            (F.sum(name).over(per_block_window) + F.col(f"later_{name}")).alias(
                f"{name}_at_least"
            )
            for name in ("documents", "tokens")
        ),
        "total_documents",
        "total_tokens",
    )
    quantile = F.expr(
        "(total_documents - documents_at_least + documents) / total_documents"
    )
    return suffix_sums.withColumns(
        {"quantile": quantile, "truncated_tokens": _capped_token_total(F.col("length"))}
    )
