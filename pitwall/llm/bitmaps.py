"""A size-bounded Bloom filter that drops most unmatched rows before a join's shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.runtime.scratch import materialize

BITS_PER_HASH = 64
MAX_WORDS = 1 << 20


def build_bloom_filter(
    hashes_df: DataFrame, num_items: int
) -> Callable[[Column], Column]:
    """Return a membership predicate for ``num_items`` 64-bit hashes, with no false negatives and few false positives.

    The bitmap is capped at 8 MB, so the false positive rate rises beyond a million hashes.
    """
    num_words = min(num_items * BITS_PER_HASH // 64 + 1, MAX_WORDS)

    def get_word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(value, 6), F.lit(num_words)).cast("int")

    def get_bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
        )

    hash_col = F.col(hashes_df.columns[0])
    zero_words_df = hashes_df.sparkSession.range(num_words).select("id", F.lit(0))
    masks_df = (
        hashes_df.select(get_word_index(hash_col), get_bit_mask(hash_col))
        .union(zero_words_df)
        .toDF("word", "bits")
    )
    words_df = masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap_df = materialize(
        words_df.agg(
            F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
                "bitmap"
            )
        )
    )
    return (
        lambda value: F.get(bitmap_df.scalar(), get_word_index(value)).bitwiseAND(
            get_bit_mask(value)
        )
        != 0
    )
