"""Pack examples into training sequences using vector bin packing.

A sequence has three capacities: tokens, segments, and loss tokens (those that contribute to the loss).
It is filled using the dot-product heuristic (Panigrahy et al., 2011): among the examples that still fit,
pick the one whose demand has the largest weighted dot product with the remaining capacity. A sequence
with little loss capacity left therefore favors examples with long prompts, and vice versa.

Examples are hash-partitioned into shards of a few million tokens, which are packed independently
after a single shuffle. The result depends only on the data, not on partitioning or task retries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import text_or_empty
from pitwall.llm.tokenizer import ID_TYPE, Tokenizer, serialize_token_ids
from pitwall.llm.workers import prepare_workers
from pitwall.runtime.scratch import materialize

SEQUENCES_PER_SHARD = 1024
EXAMPLES_PER_SHARD = 8192
SHARDS_PER_TASK = 32
BYTES_PER_TOKEN = 3

_BYTES_PER_ID = ID_TYPE.itemsize
_PIECE_INT_COLUMNS = (
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a sequence. By default, all of its tokens may be loss tokens.

    An example is split only if it does not fit in an empty sequence, unless ``max_padding`` is set: any
    larger gap that cannot hold a whole example is then filled with the prefix of one.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int | None = None
    max_padding: int | None = None

    def __post_init__(self):
        if min(self.capacity) < 1:
            raise ValueError(
                "A sequence needs room for at least one token, segment and loss-bearing token."
            )

    @property
    def capacity(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.segments,
            self.tokens if self.loss_tokens is None else self.loss_tokens,
        )


class Placement(NamedTuple):
    """A slice of ``length`` tokens, starting at index ``skipped`` of an example, placed at ``offset`` in a sequence."""

    example: int
    skipped: int
    length: int
    loss_tokens: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and call :func:`pack_examples`. Null or empty text yields only ``eos_id``."""
    corpus_stats = docs.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length(text_or_empty())))
    ).first()
    ids = F.concat(tokenizer.ids(), F.lit(serialize_token_ids(eos_id)))
    examples = docs.select("doc_id", ids.alias("ids"), F.lit(0).alias("prompt_tokens"))
    return pack_examples(
        examples,
        limits,
        _shard_count(corpus_stats[0], corpus_stats[1] / BYTES_PER_TOKEN, limits),
    )


def pack_instructions(
    pairs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Pack each ``prompt`` with its ``response`` and ``eos_id``. Prompts are excluded from the loss; nulls count as empty."""
    encoded = pairs.select(
        "doc_id",
        *(tokenizer.ids(column).alias(column) for column in ("prompt", "response"))
    )
    ids = F.concat("prompt", "response", F.lit(serialize_token_ids(eos_id)))
    return pack_examples(
        encoded.select(
            "doc_id", ids.alias("ids"), _count_tokens("prompt").alias("prompt_tokens")
        ),
        limits,
    )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    num_shards: int | None = None,
) -> DataFrame:
    """Pack examples (``doc_id`` of any type, ``ids``, and the number of leading ``prompt_tokens`` excluded from the loss).

    Returns one row per piece: ``doc_id``, its ``start`` within the example's ``doc_tokens``, its
    ``length``, ``ids`` and number of trailing ``loss_tokens``, and its ``offset`` in the sequence
    ``sequence_id``. Every token belongs to exactly one piece, and sequences have no gaps. Sequence ids
    are unique but not consecutive.

    All rows are packed, including duplicates and those with a null ``doc_id``. Rows without token ids produce
    no pieces, and null ``prompt_tokens`` count as 0. Ties go to the lower ``doc_id``. Other columns are
    ignored. If ``num_shards`` is omitted, the examples are first materialized and counted to derive it.
    """
    examples = examples.select(
        "doc_id", "ids", "prompt_tokens", _count_tokens("ids").alias("doc_tokens")
    )
    if num_shards is None:
        examples = materialize(examples)
        num_shards = _shard_count(
            *examples.agg(F.count("*"), F.zeroifnull(F.sum("doc_tokens"))).first(),
            limits
        )

    # Split long examples before the shuffle so that a single example cannot skew a shard.
    start = F.col("start")
    starts = F.when(
        F.col("doc_tokens") > 0,
        F.sequence(F.lit(0), F.col("doc_tokens") - 1, F.lit(limits.tokens)),
    )
    chunks = examples.withColumn("start", F.explode(starts)).select(
        "doc_id",
        "start",
        "doc_tokens",
        F.substring(
            "ids",
            (start * _BYTES_PER_ID + 1).cast("int"),
            F.lit(limits.tokens * _BYTES_PER_ID),
        ).alias("ids"),
        F.greatest(F.col("prompt_tokens") - start, F.lit(0)).alias("prompt_tokens"),
    )
    sharded = chunks.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(num_shards))
    )
    shuffle_partitions = int(
        examples.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_tasks = min(
        num_shards, max(shuffle_partitions, math.ceil(num_shards / SHARDS_PER_TASK))
    )
    ordered = sharded.repartitionById(
        num_tasks, F.col("shard").cast("int")
    ).sortWithinPartitions("shard", *chunks.columns)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            _split_by_shard(batches), key=lambda batch: batch["shard"][0].as_py()
        ):
            next_sequence_id = shard << 32
            for window in _iter_packing_windows(
                shard_batches, 2 * SEQUENCES_PER_SHARD * limits.tokens
            ):
                pieces = _pack_into_pieces(window, limits, next_sequence_id)
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield from pieces.to_batches()

    prepare_workers(examples.sparkSession)
    int_cols = (F.lit(None).cast("bigint").alias(name) for name in _PIECE_INT_COLUMNS)
    return ordered.mapInArrow(
        pack_shards, chunks.select("doc_id", *int_cols, "ids").schema
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Concatenate each sequence's pieces into ``ids``, with per-segment ``lengths`` and ``loss_tokens`` for masking.

    A sequence is padded to the token limit, unless its length is a power of two.
    """
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        segments.alias("segments"), F.sum("length").alias("tokens")
    )
    tokens = F.col("tokens")
    padding_length = (
        F.when(F.bit_count(tokens) == 1, 0)
        .otherwise(limits.tokens - tokens)
        .cast("int")
    )
    content_ids = F.aggregate(
        "segments.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding_ids = F.substring(
        F.lit(serialize_token_ids(pad_id) * limits.tokens),
        F.lit(1),
        padding_length * _BYTES_PER_ID,
    )
    return sequences.select(
        "sequence_id",
        F.concat(content_ids, padding_ids).alias("ids"),
        F.col("segments.length").alias("lengths"),
        F.col("segments.loss_tokens").alias("loss_tokens"),
        padding_length.alias("padding"),
    )


def _count_tokens(ids_col: str) -> Column:
    return (F.octet_length(ids_col) / _BYTES_PER_ID).cast("bigint")


def _shard_count(num_examples: int, num_tokens: float, limits: SequenceLimits) -> int:
    return max(
        1,
        math.ceil(num_examples / EXAMPLES_PER_SHARD),
        math.ceil(num_tokens / limits.tokens / SEQUENCES_PER_SHARD),
    )


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, sizes = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def _iter_packing_windows(
    batches: Iterator[pa.RecordBatch], max_tokens: int
) -> Iterator[pa.Table]:
    """Yield a shard in bounded windows. A shard normally fits in one, unless it is skewed by heavily duplicated rows."""
    buffer, num_tokens, num_rows = [], 0, 0
    for batch in batches:
        start = 0
        for end, length in enumerate(_token_lengths(batch).tolist(), 1):
            num_tokens = num_tokens + length
            num_rows = num_rows + 1
            if num_tokens >= max_tokens or num_rows >= 2 * EXAMPLES_PER_SHARD:
                yield pa.Table.from_batches([*buffer, batch[start:end]])
                buffer = []
                num_tokens = 0
                num_rows = 0
                start = end
        buffer.append(batch[start:])
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _token_lengths(chunks: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.asarray(pc.binary_length(chunks["ids"]), np.int64) // _BYTES_PER_ID


def _pack_into_pieces(
    chunks: pa.Table, limits: SequenceLimits, first_sequence_id: int
) -> pa.Table:
    placements = list(
        place(_token_lengths(chunks), chunks["prompt_tokens"].to_numpy(), limits)
    )
    placement_arrays = Placement(*np.array(placements, np.int64).T)
    ids = chunks["ids"].to_pylist()
    return pa.table(
        {
            "doc_id": chunks["doc_id"].take(placement_arrays.example),
            "start": chunks["start"].to_numpy()[placement_arrays.example]
            + placement_arrays.skipped,
            "length": placement_arrays.length,
            "loss_tokens": placement_arrays.loss_tokens,
            "doc_tokens": chunks["doc_tokens"].take(placement_arrays.example),
            "sequence_id": first_sequence_id + placement_arrays.sequence,
            "offset": placement_arrays.offset,
            "ids": [
                ids[p.example][
                    p.skipped * _BYTES_PER_ID : (p.skipped + p.length) * _BYTES_PER_ID
                ]
                for p in placements
            ],
        }
    )


def place(
    lengths: np.ndarray, prompt_lengths: np.ndarray, limits: SequenceLimits
) -> Iterator[Placement]:
    """Yield placements for examples of the given lengths and prompt lengths, greedily filling one sequence at a time."""
    capacity = np.array(limits.capacity, float)
    demand = np.array(
        [lengths, np.ones(len(lengths)), np.maximum(lengths - prompt_lengths, 0)], float
    )
    tokens, _, loss_tokens = demand
    # Normalize demand and remaining capacity by the sequence capacity, and give scarcer dimensions more weight.
    weights = demand.mean(axis=1) / capacity**3
    pending = np.ones(len(lengths), bool)

    sequence, remaining = 0, capacity.copy()
    while pending.any():
        fits = pending & (tokens <= remaining[0]) & (loss_tokens <= remaining[2])
        must_fill = remaining[0] == limits.tokens or (
            limits.max_padding is not None and remaining[0] > limits.max_padding
        )
        eligible = fits if fits.any() or not must_fill else pending
        score_weights = weights * remaining
        best = np.where(
            eligible,
            tokens * score_weights[0]
            + score_weights[1]
            + loss_tokens * score_weights[2],
            -1,
        ).argmax()

        prompt_length = tokens[best] - loss_tokens[best]
        length = (
            min(tokens[best], remaining[0], prompt_length + remaining[2])
            if eligible[best] and remaining[1]
            else 0
        )
        if not length:
            sequence = sequence + 1
            remaining = capacity.copy()
            continue
        consumed = np.array([length, 1, max(length - prompt_length, 0)])
        skipped = lengths[best] - tokens[best]
        offset = limits.tokens - remaining[0]
        yield Placement(
            *map(int, (best, skipped, length, consumed[2], sequence, offset))
        )
        remaining -= consumed
        tokens[best] -= length
        loss_tokens[best] -= consumed[2]
        pending[best] = tokens[best] > 0
