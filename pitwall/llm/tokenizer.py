"""Byte-level BPE tokenization using a JSON tokenizer file from the ``tokenizers`` library.

Produces the same IDs as that library without added special tokens, at a tenth of the cost. No token
spans a non-whitespace character and the following space, so each batch of texts is split at those
boundaries, each distinct word is encoded once (by ``tiktoken``, using the file's vocabulary), and Arrow
gathers the IDs. IDs are serialized as little-endian unsigned 32-bit integers.
"""

import json
import os
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession

from pitwall.llm.workers import buffers, from_buffers, map_texts

DEFAULT_FILE = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# The standard byte-level BPE pre-tokenization pattern, with a fast path for trailing whitespace.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# Huge non-trailing whitespace runs overflow SPLIT_PATTERN's stack, so pre-split where it would: before the last space.
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_END_PATTERN = re.compile(
    rf"(?={_WHITESPACE_PATTERN}(?!{_WHITESPACE_PATTERN}|\Z))(?<={_WHITESPACE_PATTERN}{{1000}})"
)
_LONG_RUN = 100_000

_WHITESPACE_END_BYTE_MASK = np.zeros(256, bool)
_WHITESPACE_END_BYTE_MASK[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True


class Tokenizer:
    """A tokenizer that is loaded once on the driver and broadcast to the executors.

    If ``path`` is omitted, the default file in ``$TOKENIZER_DIR`` is used. As in ``tokenizers``,
    special token strings in the text are encoded as special tokens, unless
    ``special_tokens_as_text`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        *,
        special_tokens_as_text: bool = False,
    ):
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE),
            encoding="utf-8",
        ) as file:
            vocabulary = Vocabulary(json.load(file), special_tokens_as_text)
        self._spark = spark
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def ids(self, column: str = "text") -> Column:
        """Return each text's token IDs without truncation. Null or empty text yields no IDs."""
        vocabulary = self._vocabulary
        return map_texts(
            self._spark, lambda texts: vocabulary.value.encode(texts), "BINARY", column
        )

    def count(self, column: str = "text") -> Column:
        """Return each text's token count without transferring the IDs out of the worker."""
        vocabulary = self._vocabulary

        def count_tokens(texts: pa.BinaryArray) -> pa.Array:
            return pc.divide(
                pc.binary_length(vocabulary.value.encode(texts)).cast(pa.int64()),
                ID_TYPE.itemsize,
            )

        return map_texts(self._spark, count_tokens, "BIGINT", column)


def serialize_token_ids(*ids: int) -> bytes:
    """Serialize token IDs to their binary storage format."""
    return np.array(ids, ID_TYPE).tobytes()


class Vocabulary:
    """The vocabulary of a tokenizer config. Configs whose encoding cannot be reproduced exactly are rejected."""

    def __init__(self, config: dict, special_tokens_as_text: bool = False):
        _require_plain_byte_level(config)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = _byte_alphabet()
        self.special = {} if special_tokens_as_text else added_tokens
        self.ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        tokens = self.ranks | {
            token.encode(): rank for token, rank in self.special.items()
        }
        sizes = np.zeros(max(tokens.values()) + 1, np.int32)
        sizes[list(tokens.values())] = list(map(len, tokens))
        return sizes

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each text to token IDs. Invalid UTF-8 bytes are treated as replacement characters."""
        text_offsets, data = buffers(_ensure_valid_utf8(texts))
        boundary_mask = _word_start_mask(data)
        boundary_mask[text_offsets] = True
        word_offsets = np.flatnonzero(boundary_mask)
        words = from_buffers(word_offsets, data).dictionary_encode()
        id_offsets, ids = buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return from_buffers(
            id_offsets[np.searchsorted(word_offsets, text_offsets)], ids
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode adjacent words in one call where no token can span them, then split the IDs by byte length."""
        offsets, data = buffers(words)
        runs = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[~_word_start_mask(data)[offsets]])
        )
        parts = (
            part
            for run in runs
            for part in (
                _LONG_WHITESPACE_END_PATTERN.split(run)
                if len(run) > _LONG_RUN
                else [run]
            )
        )
        encoded = (
            self._encoding.encode_to_numpy(part, allowed_special="all")
            for part in parts
        )
        ids = np.concatenate([np.empty(0, ID_TYPE), *encoded], dtype=ID_TYPE)
        token_offsets = np.searchsorted(
            np.cumsum(self._token_sizes[ids]), offsets, side="right"
        )
        return from_buffers(token_offsets * ID_TYPE.itemsize, ids)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets (end included) marking spaces that are guaranteed not to follow whitespace."""
    mask = np.zeros(len(data) + 1, bool)
    before_spaces = np.flatnonzero(data[1:] == ord(" "))
    mask[before_spaces + 1] = ~_WHITESPACE_END_BYTE_MASK[data[before_spaces]]
    return mask


def _ensure_valid_utf8(texts: pa.BinaryArray) -> pa.BinaryArray:
    try:
        texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace").encode() for text in texts.to_pylist()],
            pa.binary(),
        )
    return texts


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up to the space and non-printable bytes they encode. Other bytes encode as themselves."""
    remapped_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    )
    return dict(enumerate(remapped_bytes, 256))


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
    if is_supported:
        merged_ids = [
            model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
        ]
        is_supported = merged_ids == sorted(merged_ids)
    if not is_supported:
        raise ValueError(
            "Only plain byte-level BPE tokenizers with ids in the order of their merges are supported."
        )
