import json
import os
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.tokenizer import ID_TYPE, Tokenizer, Vocabulary

FRAGMENTS = [
    *" \n\t\x85\xa0\u2003\u3000\x1c'.1aéè😀",
    "  ",
    "'s",
    " 'll",
    "<|endoftext|>",
    "word",
    " word",
]


@pytest.fixture(scope="module")
def definition(tokenizer_path):
    return json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def vocabulary(definition):
    return Vocabulary(definition)


def encode_texts(vocabulary, texts):
    sliced_array = pa.array([b"skipped", *texts], pa.binary())[1:]
    return [
        np.frombuffer(token_ids, ID_TYPE).tolist()
        for token_ids in vocabulary.encode(sliced_array).to_pylist()
    ]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6))
def test_token_ids_match_tokenizers_library(vocabulary, encode, texts):
    assert encode_texts(vocabulary, texts) == list(map(encode, texts))


def test_pretokenization_matches_reference_across_unicode(vocabulary, encode):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isprintable() or code_point < 0x3001
    ]
    snippets = [f"a{char}'s {char}1" for char in chars]
    texts = [
        "".join(snippets[start : start + 100]) for start in range(0, len(snippets), 100)
    ]
    assert encode_texts(vocabulary, texts) == list(map(encode, texts))


@pytest.mark.parametrize("unit", [" ", "\n", "a", "漢"])
def test_encodes_long_single_character_runs(vocabulary, encode, unit):
    texts = [f"x{unit * 1_100_001}y z", unit * 110_000]
    assert encode_texts(vocabulary, texts) == list(map(encode, texts))


def test_invalid_utf8_is_encoded_as_replacement_character(vocabulary, encode):
    # The input is deliberately invalid UTF-8.
    assert encode_texts(vocabulary, [b"ab \xff c"]) == [encode("ab \ufffd c")]


def test_special_tokens_can_be_encoded_as_plain_text(definition):
    (token_ids,) = encode_texts(
        Vocabulary(definition, special_tokens_as_text=True), ["<|endoftext|>"]
    )
    assert len(token_ids) > 1 and max(token_ids) < 50_256


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
