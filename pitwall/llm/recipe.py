"""Production settings for data mixing and sequence packing, shared by the standalone jobs and the full pipeline."""

from pyspark.sql import DataFrame

from pitwall.llm.mixing import Margin
from pitwall.llm.packing import SequenceLimits
from pitwall.llm.tokenizer import Tokenizer
from pitwall.llm.topics import classify_topic_by_keywords

# Sources are rebalanced most and topics least. Sampling half the tokens allows this without oversampling.
MARGINS = (
    Margin("topic", exponent=0.85),
    Margin("lang", exponent=0.7),
    Margin("source", exponent=0.5),
)
MIXTURE_SIZE = 0.5

PAD_ID, END_ID = 0, 1
DOCUMENT_LIMITS = SequenceLimits(tokens=2048, segments=128, max_padding=16)
INSTRUCTION_LIMITS = SequenceLimits(tokens=2048, segments=16, loss_tokens=1792)


def with_token_count_and_topic(docs: DataFrame) -> DataFrame:
    """Add the ``tokens`` and ``topic`` columns required for mixing, in a single pass over the texts."""
    spark = docs.sparkSession
    return docs.withColumns(
        {"tokens": Tokenizer(spark).count(), "topic": classify_topic_by_keywords(spark)}
    )
