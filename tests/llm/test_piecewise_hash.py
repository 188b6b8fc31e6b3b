import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm import piecewise_hash
from pitwall.llm.piecewise_hash import (
    compare_fingerprints,
    edit_distance,
    fingerprint,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpora import (
    documents,
    collect_rows,
    generate_texts,
    with_colliding_columns,
)


def compute_similarity(left, right):
    return compare_fingerprints(fingerprint(left.encode()), fingerprint(right.encode()))


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=90), st.text("abcd", max_size=90))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        previous_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                previous_row[index]
                if left_char == right_char
                else 1 + min(row[-1], previous_row[index + 1])
            )
    assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("words", [40, 700, 30_000])
def test_similarity_decreases_with_edit_size(words):
    text, other_text = generate_texts(2, words)
    midpoint = len(text) // 2
    assert (
        compute_similarity(text, text) == 1
        and compute_similarity(text, other_text) < 0.35
    )
    assert compute_similarity(text, f"New: {text[:midpoint]}!{text[midpoint:]}") > 0.85
    assert (
        0.4
        < compute_similarity(text, text[:midpoint] + other_text[midpoint:])
        == compute_similarity(text[:midpoint] + other_text[midpoint:], text)
        < 0.8
    )
    assert 0.5 < compute_similarity(text, other_text[: len(text) - 1] + text) < 0.8


def test_similarity_is_zero_for_incompatible_block_sizes():
    (text,) = generate_texts(1, 4000)
    assert compute_similarity(text, text[: len(text) // 8]) == 0


@pytest.mark.parametrize("unit", ["a", "\0", "buy now ", "ab"])
def test_repetitive_text_has_bounded_comparable_signature(unit):
    text = unit * 100_000
    assert (
        10 < len(fingerprint(text.encode()).split(":")[1]) <= 4 * piecewise_hash.PIECES
    )
    assert compute_similarity(text, text + "the end") > 0.85


def test_fingerprint_is_independent_of_chunk_size(monkeypatch):
    text = generate_texts(1, 3000)[0].encode()
    expected = fingerprint(text)
    monkeypatch.setattr(piecewise_hash, "_BYTES_AT_ONCE", 13)
    assert fingerprint(text) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "é😀"),
        (3, "é😀"),
        (3, "é😀"),
        (4, generate_texts(1, 400_000)[0]),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    fingerprinted_df = with_fingerprint(docs_df)
    similarity_df = fingerprinted_df.select(
        "fingerprint",
        fingerprint_similarity("fingerprint", "fingerprint"),
        fingerprint_similarity("fingerprint", "lang"),
    )
    expected = [(fingerprint((text or "").encode()), 1.0, None) for _, text in rows]
    assert [
        tuple(row.values()) for row in collect_rows(similarity_df)
    ] == expected and expected[0][0] == "2::"
    assert (
        fingerprinted_df.columns == docs_df.columns
        and with_fingerprint(docs_df.limit(0)).isEmpty()
    )
