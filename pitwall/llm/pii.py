"""PII detection and redaction using built-in Spark functions, with no shuffle.

For each PII type, a regex finds leftmost, non-overlapping candidate spans. A validator (Luhn,
mod-97, check letter or range check) filters the candidates, and nearby context words raise or lower
their scores. Types prone to false positives start below the threshold and require a context word.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.arrays import bind_once, prefix_scan
from pitwall.llm.corpus import text_or_empty

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT, score: DOUBLE>>"
MIN_SCORE = 0.5

CHARS_BEFORE, CHARS_AFTER = 48, 24
SUPPORT, DOUBT = 0.3, 0.2
# Context words suggesting that a number or address is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "example sample dummy version release build order invoice serial isbn tracking"
)

# Check letters for a Spanish national ID (DNI), indexed by the number modulo 23.
DNI_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    ``pattern`` must not match an empty string, and every match must contain a character from the
    character class ``needs``. ``context`` is a space-separated list of lowercase words that boost the score.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    needs: str = "0-9"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: F.length(_extract_digits(match)).between(
        min_digits, max_digits
    )


def passes_luhn(number: Column) -> Column:
    """Validate the Luhn checksum: after doubling every second digit from the right, the digit sum must be 0 mod 10."""

    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(number)), ""), luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Validate an IBAN: with the first four characters moved to the end and A-Z as 10-35, it must equal 1 mod 97."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    compact = F.replace(account, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    return F.length(compact).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def _is_card(match: Column) -> Column:
    return F.when(_digit_count_validator(14, 19)(match), passes_luhn(match)).otherwise(
        False
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_issuable_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def _has_dni_letter(match: Column) -> Column:
    return match.endswith(
        F.substr(
            F.lit(DNI_LETTERS), _extract_digits(match).cast("int") % 23 + 1, F.lit(1)
        )
    )


# The possessive quantifiers and lookbehinds do not affect what matches. They keep matching linear
# and avoid stack overflows on very long runs (e.g. a million letters or digits).
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda match: F.lit(True),
    0.85,
    "email mail contact courriel correo",
    needs="@",
)
IP = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    _is_ip_address,
    0.7,
    "ip host server client address",
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    _is_card,
    0.8,
    "card visa mastercard amex karte carte tarjeta",
)
PHONE_CONTEXT_WORDS = "phone tel telephone call mobile fax telefon téléphone teléfono"
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    _digit_count_validator(10, 15),
    0.75,
    PHONE_CONTEXT_WORDS,
    needs="+",
)
IBAN = Recognizer(
    "iban",
    r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    passes_mod97,
    0.85,
    "iban account bank konto compte cuenta",
)
SSN = Recognizer(
    "ssn",
    r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    _is_issuable_ssn,
    0.35,
    "ssn social",
)
DNI = Recognizer(
    "dni", r"\b[0-9]{8}-?[A-Z]\b", _has_dni_letter, 0.45, "dni nif documento"
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?=[(0-9])(?<![\w+(.-])(?<![0-9)] )\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,8}){1,4}(?![0-9])",
    _digit_count_validator(9, 11),
    0.25,
    PHONE_CONTEXT_WORDS,
)

# The card and phone patterns greedily consume trailing digits, so the whole match then fails validation.
# These recognizers catch a standard-format number that is directly adjacent to another number.
_STANDARD_CARD_PATTERN = r"(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])"
ADJOINING_CARD = replace(
    CARD,
    kind="adjoining_card",
    pattern=rf"(?=[2-6])(?<![0-9])(?:(?<=[0-9][ -]){_STANDARD_CARD_PATTERN}|{_STANDARD_CARD_PATTERN}(?=[ -][0-9]))",
    score=0.55,
)
ADJOINING_PHONE = replace(
    PHONE,
    kind="adjoining_phone",
    pattern=r"\+[0-9]{1,3}[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?=[ ().-]{1,4}[0-9])",
    score=0.55,
)

# Validated spans of these types always reach MIN_SCORE, regardless of context.
CORE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    IBAN,
    SSN,
    DNI,
    LOCAL_PHONE,
    ADJOINING_CARD,
    ADJOINING_PHONE,
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of each PII match in ``text``.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by
    recognizer order, and spans of different types may overlap. Null or empty text yields no spans.
    Rows are processed independently, so duplicate rows and nulls in other columns have no effect.
    """
    text = text_or_empty()
    candidates = F.concat(
        *(
            _find_spans(text, recognizer, order)
            for order, recognizer in enumerate(recognizers)
        )
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    spans = F.transform(
        accepted,
        lambda span: F.struct(
            *(span[name] for name in ("kind", "start", "end", "score"))
        ),
    )
    may_contain_pii = text.rlike(
        "[" + "".join(sorted({recognizer.needs for recognizer in recognizers})) + "]"
    )
    return docs.withColumn(
        "spans", F.when(may_contain_pii, spans.cast(SPANS_TYPE)).otherwise(F.array())
    )


def _find_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Find one recognizer's spans. Spark returns no match offsets, so they are derived from match and gap lengths."""

    def build_spans(segments: Column) -> Column:
        matches = segments["matches"]
        gaps = segments["gaps"]

        def build_span(end: Column, index: Column) -> Column:
            before = F.right(gaps[index], F.lit(CHARS_BEFORE))
            after = F.left(gaps[index + 1], F.lit(CHARS_AFTER))
            fields = {
                "start": end - F.length(matches[index]),
                "order": F.lit(order),
                "kind": F.lit(recognizer.kind),
                "end": end,
                "score": _score_with_context(
                    recognizer, F.concat_ws(" ", before, after)
                ),
            }
            return F.when(
                recognizer.confirms(matches[index]),
                F.struct(*(v.alias(k) for k, v in fields.items())),
            )

        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(F.transform(prefix_scan(offset_deltas, add), build_span))

    def matches_to_spans(matches: Column) -> Column:
        segments = F.struct(
            matches.alias("matches"), F.split(text, recognizer.pattern).alias("gaps")
        )
        return F.when(F.size(matches) > 0, bind_once(segments, build_spans)).otherwise(
            F.array()
        )

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return bind_once(
        F.when(text.rlike(f"[{recognizer.needs}]"), candidates).otherwise(F.array()),
        matches_to_spans,
    )


def _score_with_context(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(
            rf"(?iu)(?<!\p{{L}})({'|'.join(words.split())})(?!\p{{L}})"
        ).cast("int")

    adjusted = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.context)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(adjusted, F.lit(1.0)), 2)


def redact(docs: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with a placeholder for its type, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder with the first span's type. Text with no
    spans, including null text, is unchanged.
    """
    spans = F.col("spans")

    def build_redacted_text(state: Column) -> Column:
        chars, max_ends = state["chars"], state["covered"]

        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(chars, start + 1, end - start), "")

        def redact_segment(span: Column, index: Column) -> Column:
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            start, prev_end = span["start"], max_ends[index]
            return F.when(
                start >= prev_end, F.concat(slice_text(prev_end, start), placeholder)
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_segment),
            slice_text(F.element_at(max_ends, -1), F.size(chars)),
        )

    max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    state = F.struct(F.split("text", "").alias("chars"), max_ends.alias("covered"))
    return docs.withColumn(
        "text",
        F.when(F.size(spans) > 0, bind_once(state, build_redacted_text)).otherwise(
            F.col("text")
        ),
    )
