"""Convert text to arrays of letter code points and word hashes, the input features of the classifiers."""

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

WHOLE_WORD = sys.maxsize // 2

# The odd number closest to 2^64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every output bit depends on every input bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


_POSITION_WEIGHTS = mix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


@cache
def _build_letter_mask() -> np.ndarray:
    """Build a letter mask indexed by code point. Includes combining marks, which many scripts use for vowels."""
    mask = np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    mask[
        [
            code
            for code in range(0x300, 0x10000)
            if unicodedata.category(chr(code)) in ("Mn", "Mc")
        ]
    ] = True
    return mask


def to_letter_codes(text: bytes) -> np.ndarray:
    """Return the lowercase code points of the words in ``text``, with a single zero before, between and after them."""
    codes = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), "<u4"
    )
    is_letter = _build_letter_mask().take(codes)
    keep_mask = np.ones(len(codes), bool)
    np.logical_or(is_letter[1:], is_letter[:-1], out=keep_mask[1:])
    return (codes * is_letter)[keep_mask]


def hash_word_prefixes(
    codes: np.ndarray, lengths: Sequence[int] = (WHOLE_WORD,)
) -> np.ndarray:
    """Return a 64-bit hash for each word from :func:`to_letter_codes` and each maximum prefix length in ``lengths``."""
    separators = np.flatnonzero(codes == 0)
    positions = np.arange(len(codes) - 1) - np.repeat(
        separators[:-1], np.diff(separators)
    )
    prefix_sums = np.cumsum(codes[:-1] * _POSITION_WEIGHTS.take(positions & 63))
    ends = np.minimum(
        separators[:-1, None] + np.array(lengths), separators[1:, None] - 1
    )
    return mix64(
        prefix_sums[ends]
        - prefix_sums[separators[:-1], None]
        + np.arange(len(lengths), dtype=np.uint64)
    )
