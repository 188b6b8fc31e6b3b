import random
import zlib

import numpy as np
import pytest

from pitwall.llm import language, queries
from pitwall.llm.sampling import SampleLimits, labelled_sample
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    collect_rows,
    read_sample_rows,
    with_colliding_columns,
    write_corpus,
)
from tests.support.archives import sample_archive
from tests.support.compare import assert_same_rows


def is_held_out(doc):
    return zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 30)
    ]
    rows += [(900, None, "xx"), (901, "ka")]
    return language.train_language_model(with_colliding_columns(documents(spark, rows)))


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        return {
            text[start : start + size]
            for size in range(1, 5)
            for start in range(len(text) - size + 1)
        }

    left, right = map(
        language.ngram_hashes, ["Grüße, 12 Welten!".encode(), b"die welt welt"]
    )
    assert len(left) == len(extract_ngrams(" grüße welten "))
    assert len(np.intersect1d(left, right)) == len(
        extract_ngrams(" grüße welten ") & extract_ngrams(" die welt welt ")
    )


def test_identifies_long_texts_in_large_alphabets_and_scores_unknown_languages_near_zero():
    rng = random.Random(4)

    # The languages are synthetic: each samples at random from its own set of 2000 ideographs.
    def generate_ideograph_text(alphabet, length):
        chars = [chr(0x4E00 + 2000 * alphabet + rank) for rank in range(2000)]
        return "".join(
            rng.choices(chars, [1 / rank for rank in range(1, 2001)], k=length)
        ).encode()

    trained_model = language.LanguageModel.fit(
        [generate_ideograph_text(n % 2, 3000) for n in range(60)],
        ["aa", "bb"] * 30,
        384,
        0.1,
    )
    long_texts = [generate_ideograph_text(alphabet, 300_000) for alphabet in range(3)]
    predictions, scores = trained_model.predict(long_texts)
    assert (
        list(predictions[:2]) == ["aa", "bb"]
        and min(scores[:2]) >= language.MIN_SCORE
        and scores[2] < 0.01
    )

    padded = f" {long_texts[0].decode()} "
    distinct_ngrams = {
        padded[start : start + size]
        for size in range(1, 5)
        for start in range(len(padded))
    }
    assert len(language.ngram_hashes(long_texts[0])) == len(distinct_ngrams)


def test_held_out_documents_are_classified_but_excluded_from_training(spark, tmp_path):
    docs = read_sample_rows("sf0.01", "documents")
    result = collect_rows(queries.document_languages(spark, sample_archive("sf0.01")))
    rows_by_id = {row["doc_id"]: row for row in result}
    assert all(
        rows_by_id[doc["doc_id"]]["held_out"] == is_held_out(doc) for doc in docs
    )
    assert (
        np.mean(
            [
                rows_by_id[doc["doc_id"]]["lang_pred"] == doc["lang"]
                for doc in docs
                if is_held_out(doc)
            ]
        )
        > 0.98
    )
    assert all(language.MIN_SCORE <= row["score"] <= 1 for row in result)

    mislabelled = [
        {**doc, "lang": "xx"} if is_held_out(doc) else {**doc, "source": None}
        for doc in docs[::-1]
    ]
    assert_same_rows(
        queries.document_languages(
            spark, write_corpus(tmp_path, documents=mislabelled)
        ),
        result,
    )


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    short_text = generate_text(rng, 5, "cc")
    digit_prefixed_text = "12 " * 400_000 + generate_text(rng, 100_000, "bb")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀 \u0301"),
        (None, short_text, "aa"),
        (5, short_text),
        (5, short_text),
    ]
    rows += [(6, digit_prefixed_text), (7, "Привет")]
    docs_df = with_colliding_columns(documents(spark, rows))
    predictions = [
        (row["lang_pred"], row["score"])
        for row in collect_rows(language.identify_language(docs_df, model))
    ]
    assert (
        predictions[:3] == [("und", 0.0)] * 3
        and predictions[3] == predictions[4] == predictions[5]
    )
    assert [predictions[3][0], predictions[6][0]] == ["cc", "bb"] and predictions[7][
        0
    ] in SYLLABLES

    assert_same_rows(
        language.filter_by_language(docs_df, model).select("doc_id"),
        [(None,), (5,), (5,), (6,)],
    )
    assert_same_rows(
        language.filter_by_language(docs_df, model, ["bb"]).select("doc_id", "record"),
        [(6, "the caller's")],
    )
    assert language.identify_language(docs_df.limit(0), model).isEmpty()


def test_texts_are_undetermined_but_retained_without_training_examples(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "123")])
    filtered_df = language.filter_by_language(
        docs_df, language.train_language_model(docs_df)
    )
    assert_same_rows(filtered_df.select("lang_pred", "score"), [("und", 0.0)])


def test_sample_respects_row_and_byte_limits_and_favours_rare_labels(cluster):
    rng = random.Random(3)
    docs_df = documents(
        cluster,
        [
            (n, generate_text(rng, 20), "rare" if n % 100 == 0 else "common")
            for n in range(2000)
        ],
    )
    _, labels = labelled_sample(
        docs_df, docs_df.select("doc_id", "lang"), SampleLimits(60, 10**6)
    )
    assert len(labels) == 60 and labels.count("rare") == 20
    texts, _ = labelled_sample(
        docs_df, docs_df.select("doc_id", "lang"), SampleLimits(60, 2000)
    )
    assert 1800 < sum(map(len, texts)) <= 2000


def test_texts_with_duplicate_ids_keep_their_own_labels(spark):
    docs_df = documents(
        spark, [(1, "ka lo", "aa"), (1, "sch ür", "bb"), (1, "eau oi", None)]
    )
    texts, labels = labelled_sample(
        with_colliding_columns(docs_df), "lang", language.TRAINING_SAMPLE_LIMITS
    )
    assert sorted(zip(labels, map(bytes.decode, texts))) == [
        ("aa", "ka lo"),
        ("bb", "sch ür"),
    ]
