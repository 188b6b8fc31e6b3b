"""All addresses, cards, accounts and identity numbers here are synthetic test data."""

import hashlib
import random
import re

from pitwall.llm import pii, queries
from tests.llm.corpora import (
    documents,
    collect_rows,
    read_sample_rows,
    with_colliding_columns,
)
from tests.support.archives import sample_archive
from tests.support.frames import get_physical_plan


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(text):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19 and is_luhn_valid(match),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def plain_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, **options):
    rows = collect_rows(
        pii.detect_pii(documents(spark, enumerate(texts)), **options).orderBy("doc_id")
    )
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


def test_spans_match_reference_regexes_on_random_fragments(spark):
    rng = random.Random(3)
    fragments = [
        "a@b.c",
        "x",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "0000",
        "1.2.3.4",
        "😀",
        "é",
        "(",
        "\n",
        "%_",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "30569309025904",
        " version ",
        " example ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    base_spans = [
        [span[:3] for span in spans if span[0] in REFERENCE_RULES]
        for spans in collect_spans(spark, texts)
    ]
    assert base_spans == list(map(plain_spans, texts))


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "to DE89 3704 0044 0532 0130 00 today": ["iban"],
        "to DE88 3704 0044 0532 0130 00 today": [],
        "GB82WEST12345698765432": ["iban"],
        "my SSN is 219-09-9999": ["ssn"],
        "part 219-09-9999": [],
        "my SSN is 666-09-9999": [],
        "DNI 12345678Z": ["dni"],
        "DNI 12345678A": [],
        "Téléphone : 01 99 00 12 34": ["local_phone"],
        "scores 01 99 00 12 34": [],
        "call +1 (555) 010-0199": ["phone"],
        "+1 (555) 010-0199 4111111111111111": ["adjoining_phone", "adjoining_card"],
        "4111 1111 1111 1111 10.0.0.1": ["adjoining_card", "ip"],
        "order 7 4111111111111111": [],
    }
    assert [
        [span[0] for span in spans] for spans in collect_spans(spark, cases)
    ] == list(cases.values())


def test_context_words_adjust_score(spark):
    texts = [
        "10.0.0.1",
        "Host: 10.0.0.1",
        "version 10.0.0.1",
        "ghost 10.0.0.1",
        "host" + " x" * 40 + " 10.0.0.1",
    ]
    assert [spans[0][3] for spans in collect_spans(spark, texts)] == [
        0.7,
        1.0,
        0.5,
        0.7,
        0.7,
    ]
    assert list(map(len, collect_spans(spark, texts, min_score=0.9))) == [0, 1, 0, 0, 0]


def test_handles_long_character_runs_and_many_spans(spark):
    prefixes = [
        "7" * 500_000,
        "a" * 500_000 + "@",
        "1 " * 250_000,
        "a@b" + ".c" * 200_000 + " ",
        "+1" + "(" * 500_000,
    ]
    repeated_emails = "é a@b.cd" * 20_000
    *prefixed_text_spans, email_spans = collect_spans(
        spark, [f"{prefix}; x@y.z" for prefix in prefixes] + [repeated_emails]
    )
    assert [spans[-1][:3] for spans in prefixed_text_spans] == [
        ("email", len(prefix) + 2, len(prefix) + 7) for prefix in prefixes
    ]
    assert [span[:3] for span in email_spans] == plain_spans(repeated_emails)


def test_redaction_merges_overlaps_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "😀 a@b.cd or 1.2.3.4@e.fg."),
        (2, None),
        (3, ""),
        (None, "9.9.9.9"),
        (4, "clean"),
        (4, "clean"),
    ]
    docs_df = with_colliding_columns(documents(spark, rows))
    redacted_df = pii.redact(pii.detect_pii(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert [row["text"] for row in collect_rows(redacted_df)] == [
        "😀 <EMAIL> or <EMAIL>.",
        None,
        "",
        "<IP>",
        "clean",
        "clean",
    ]
    assert pii.redact(pii.detect_pii(docs_df.limit(0))).isEmpty()


def test_job_computes_counts_and_digests_without_python_udfs_or_shuffle(spark):
    report_df = queries.personal_data(spark, sample_archive("sf0.01"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
    rows_by_id = {row["doc_id"]: row for row in collect_rows(report_df)}
    for doc in read_sample_rows("sf0.01", "documents"):
        spans, row = plain_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert (
            ",".join(
                span
                for span in row["spans"].split(",")
                if not span.startswith("adjoining_")
            )
            == serialized_spans
        )
        assert all(
            row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_RULES
        )
