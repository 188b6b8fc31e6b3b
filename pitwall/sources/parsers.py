"""Feed file parsers, shared by batch loads, streams and raw tables so that they parse consistently.

Lines end at LF or CRLF. Spark's built-in sources also split on a lone CR and ignore trailing text
after a JSON value, so they are only used to read the raw text, which SQL expressions then parse.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql.types import StringType, StructType

from pitwall.functions.json_lines import (
    STRICT_JSON_OPTIONS,
    parse_array_sql,
    parse_object_sql,
)
from pitwall.functions.predicates import quoted
from pitwall.functions.text import (
    WHITESPACE_CHARS,
    BYTE_ORDER_MARK,
    to_sql_map,
    to_sql_literal,
)
from pitwall.sources.feeds import Format

_CSV_OPTIONS = {
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
    "lineSep": "\n",
}
_TEXT_SCHEMA = StructType().add("value", StringType())
_LINE_SQL = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
_NULL_SENTINEL = "\uffffnull\uffff"


class Parser(NamedTuple):
    """A file source configuration and the SQL expressions that parse its rows.

    ``filled`` matches non-blank rows, ``record`` gives the parsed record and ``text`` gives the raw line.
    """

    provider: str
    schema: StructType
    options: Mapping[str, str]
    filled: str
    record: str
    text: str


def build_parser(file_format: Format, schema: StructType, lossless: bool) -> Parser:
    """Build a parser for a format and schema. See :class:`pitwall.sources.landing.LandingZone` for ``lossless``."""
    header_option = {"header": str(file_format is Format.CSV_WITH_HEADER)}
    json_options = STRICT_JSON_OPTIONS | {"allowNonNumericNumbers": str(lossless)}
    if file_format is Format.JSON_ARRAY:
        content_sql = f"TRIM(LEADING {to_sql_literal(BYTE_ORDER_MARK)} FROM value)"
        explode_sql = f"explode(coalesce({parse_array_sql(content_sql, schema, json_options)}, array(NULL)))"
        return Parser(
            "text",
            _TEXT_SCHEMA,
            {"wholetext": "true"},
            _non_blank_sql(content_sql),
            explode_sql,
            "NULL",
        )
    if file_format is Format.JSON_LINES:
        record_sql = parse_object_sql("value", schema, json_options)
        return Parser(
            "text",
            _TEXT_SCHEMA,
            {"lineSep": "\n"},
            _non_blank_sql("value"),
            record_sql,
            _LINE_SQL,
        )
    if lossless:
        # A quoted empty field is only read as an empty string if nullValue is set to something else.
        options = (
            _CSV_OPTIONS
            | header_option
            | {"multiLine": "true", "nullValue": _NULL_SENTINEL}
        )
        return Parser(
            "csv",
            schema,
            options,
            "true",
            f"struct({', '.join(map(quoted, schema.names))})",
            "NULL",
        )

    record_sql = f"from_csv({_LINE_SQL}, {to_sql_literal(schema.toDDL())}, {to_sql_map(_CSV_OPTIONS)})"
    if file_format is Format.CSV:
        return Parser(
            "text",
            _TEXT_SCHEMA,
            {"lineSep": "\n"},
            _non_blank_sql("value"),
            record_sql,
            _LINE_SQL,
        )
    # Only the CSV source can skip each file's header. Disable quoting and splitting so it returns whole lines.
    whole_line_options = header_option | {
        "lineSep": "\n",
        "quote": "",
        "sep": _NULL_SENTINEL,
    }
    return Parser(
        "csv",
        _TEXT_SCHEMA,
        whole_line_options,
        _non_blank_sql("value"),
        record_sql,
        _LINE_SQL,
    )


def _non_blank_sql(expr: str) -> str:
    return f"{expr} RLIKE {to_sql_literal(f'[^{WHITESPACE_CHARS}]')}"
