"""String expressions and SQL literal helpers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n"
BYTE_ORDER_MARK = "\ufeff"


def concat_or_null(first: Column | str, separator: str, second: Column | str) -> Column:
    """Concatenate two strings with a separator. Return null if either is null, to avoid partial names."""
    return F.concat(first, F.lit(separator), second)


def word(text: Column | str, index: int) -> Column:
    """Split on single spaces and return the token at a zero-based index, or null if it is out of range."""
    return F.get(F.split(text, " "), index)


def is_blank(line: Column | str) -> Column:
    """Return true if the line is empty or contains only spaces, tabs and line endings."""
    return F.btrim(line, F.lit(WHITESPACE_CHARS)) == ""


def split_non_blank_lines(content: Column | str) -> Column:
    """Split file content on LF or CRLF and drop blank lines."""
    return F.filter(F.split(content, r"\r?\n"), lambda line: ~is_blank(line))


def to_sql_literal(text: str) -> str:
    """Escape a string as a SQL literal for table and view DDL, which cannot be parameterised."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def to_sql_map(options: Mapping[str, str]) -> str:
    """Render options as a SQL map expression."""
    return f"map({', '.join(to_sql_literal(text) for option in options.items() for text in option)})"
