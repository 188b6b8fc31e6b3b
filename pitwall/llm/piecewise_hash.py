"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, DFRWS 2006).

A rolling hash over the last seven bytes of the text triggers a chunk boundary wherever it falls in the
lowest 1 / block size of its range. Each chunk becomes one character of a signature. Boundaries
depend only on local content, so an edit changes only the characters of the affected chunks.

The fingerprint format is ``block size:signature:signature at twice the block size``. The block size is
the smallest power of two that yields about ``PIECES`` chunks or fewer. Repetitive text triggers
boundaries everywhere or nowhere, so chunk length is clamped between a quarter of a block and four blocks;
this bounds the signature length without truncation. Two fingerprints are compared by edit
distance at a common block size.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.words import mix64
from pitwall.llm.workers import map_texts, prepare_workers

WINDOW_SIZE = 7
PIECES = 96
MIN_BLOCK_SIZE = 2
MIN_COMMON_SUBSTRING_LENGTH = 4

# The Base64 alphabet.
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

_BYTES_AT_ONCE = 1 << 20


def with_fingerprint(
    docs: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of each full text. Identical texts get the same fingerprint; null and empty texts get ``2::``."""

    def fingerprint_batch(texts: pa.BinaryArray) -> pa.Array:
        return pa.array(map(fingerprint, texts.to_pylist()), pa.string())

    return docs.withColumn(
        name, map_texts(docs.sparkSession, fingerprint_batch, "STRING", text)
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Apply :func:`compare_fingerprints` to two fingerprint columns. The result is null if either input is null."""

    def compare_batch(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [None if None in pair else compare_fingerprints(*pair) for pair in pairs],
            pa.float64(),
        )

    prepare_workers(SparkSession.active())
    return F.arrow_udf(compare_batch, "DOUBLE")(left, right)


def fingerprint(text: bytes) -> str:
    """Compute the fingerprint of a single text."""
    block = max(MIN_BLOCK_SIZE, 1 << (len(text) // PIECES).bit_length())
    fine_triggers, coarse_triggers = [], []
    for start, hashes in _iter_rolling_hashes(text):
        fine_triggers.append(np.flatnonzero(hashes < (1 << 64) // block) + start + 1)
        coarse_triggers.append(np.flatnonzero(hashes < (1 << 63) // block) + start + 1)
    return f"{block}:{_compute_signature(text, fine_triggers, block)}:{_compute_signature(text, coarse_triggers, 2 * block)}"


def _iter_rolling_hashes(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the rolling hash at each byte, in batches of ``(start offset, hashes)``.

    A strided view reads eight bytes at every position, which emulates a shift register over the text.
    """
    registers = np.ndarray(len(text), "<u8", bytes(7) + text, strides=1)
    for start in range(0, len(text), _BYTES_AT_ONCE):
        yield start, mix64(
            registers[start : start + _BYTES_AT_ONCE] >> np.uint64(64 - 8 * WINDOW_SIZE)
        )


def _compute_signature(text: bytes, triggers: list[np.ndarray], block: int) -> str:
    boundaries = memoryview(np.concatenate([*triggers, [len(text) + block]]))
    symbols, start = [], 0
    while start < len(text):
        end = min(
            boundaries[bisect_right(boundaries, start + block // 4)], start + 4 * block
        )
        symbols.append(ALPHABET[crc32(text[start:end]) >> 26])
        start = end
    return "".join(symbols)


def compare_fingerprints(left: str, right: str) -> float:
    """Return a similarity from 0 to 1: one minus the signatures' edit distance, normalized by their combined length.

    Identical fingerprints score 1. Fingerprints without a common block size score 0, as do signatures
    without a common four-character substring, since any similarity would be coincidental.
    """
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    return max(
        (
            _signature_similarity(left_sigs[size], right_sigs[size])
            for size in left_sigs.keys() & right_sigs.keys()
        ),
        default=0.0,
    )


def _parse_fingerprint(fingerprint: str) -> dict[int, str]:
    block_size, fine_signature, coarse_signature = fingerprint.split(":")
    return {int(block_size): fine_signature, 2 * int(block_size): coarse_signature}


def _signature_similarity(left: str, right: str) -> float:
    if not any(
        left[start : start + MIN_COMMON_SUBSTRING_LENGTH] in right
        for start in range(len(left) - MIN_COMMON_SUBSTRING_LENGTH + 1)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance using bit-parallel dynamic programming (Hyyrö, 2004)."""
    position_masks: dict[str, int] = {}
    for position, symbol in enumerate(left):
        position_masks[symbol] = position_masks.get(symbol, 0) | 1 << position
    row = full_mask = (1 << len(left)) - 1
    for symbol in right:
        matched = row & position_masks.get(symbol, 0)
        row = (row + matched | row - matched) & full_mask
    return len(right) - len(left) + 2 * row.bit_count()
