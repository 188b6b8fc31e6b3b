"""Parse JSON, distinguishing malformed input from records with a type mismatch.

Spark's corrupt-record column flags both cases, and its reader accepts trailing content after the
first value of a line or file. The two cases need different handling: a field of the wrong type
becomes null and the record is loaded, whereas malformed JSON is quarantined.

The parsers take and return SQL expression strings, so they work in both views and loads.
"""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pitwall.functions.predicates import quoted
from pitwall.functions.text import to_sql_map, to_sql_literal

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": "false",
}

JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'

_SENTINEL_FIELD = "_pitwall_seal"
_TYPE_PATTERNS = {
    "string": "^s",
    "boolean": "^[tf]",
    "struct": r"^\{",
    "array": r"^\[",
    "bigint": "^-?[0-9]+$",
    "double": "^",
}


def parse_object(column: str, schema: StructType) -> Column:
    """Apply :func:`parse_object_sql` to the named column."""
    return F.expr(parse_object_sql(quoted(column), schema))


def parse_object_sql(
    json_expr: str, schema: StructType, options: Mapping[str, str] = STRICT_JSON_OPTIONS
) -> str:
    """Build SQL that parses exactly one valid JSON object into a ``schema`` struct, or else yields null."""
    record_expr = (
        f"IF(parsed[0] IS NULL, NULL, {_drop_sentinel_field('parsed[0]', schema)})"
    )
    return _parse_with_sentinel(
        _quote_numbers_in_string_fields(json_expr, schema),
        _schema_ddl_with_sentinel(schema),
        options,
        record_expr,
    )


def parse_array_sql(
    json_expr: str, schema: StructType, options: Mapping[str, str] = STRICT_JSON_OPTIONS
) -> str:
    """Build SQL that parses exactly one valid JSON array of objects into ``schema`` structs, or else yields null."""
    records_expr = (
        f"transform(parsed[0], element -> {_drop_sentinel_field('element', schema)})"
    )
    return _parse_with_sentinel(
        _quote_numbers_in_string_fields(json_expr, schema),
        _schema_ddl_with_sentinel(schema),
        options,
        records_expr,
        array=True,
    )


def field_kinds(column: str) -> Column:
    """Return each top-level ``field`` with its inferred type (``kind``), or null unless the JSON is a valid object.

    The types are bigint, double, boolean, struct, array and string, or null for a null value. Values are
    parsed as text, so every JSON string is first prefixed with a marker to distinguish "1" from 1.
    """
    prefixed_expr = f"""regexp_replace({quoted(column)}, {to_sql_literal(JSON_STRING_PATTERN)}, '"s$1"')"""

    def infer_field_type(entry: Column) -> Column:
        field_type = F.coalesce(
            *(
                F.when(entry["value"].rlike(pattern), type_name)
                for type_name, pattern in _TYPE_PATTERNS.items()
            )
        )
        return F.struct(
            F.substr(entry["key"], F.lit(2)).alias("field"), field_type.alias("kind")
        )

    entries_expr = _parse_with_sentinel(
        prefixed_expr,
        "MAP<STRING, STRING>",
        STRICT_JSON_OPTIONS,
        "map_entries(parsed[0])",
    )
    return F.transform(F.expr(entries_expr), infer_field_type)


def _parse_with_sentinel(
    json_expr: str,
    type_ddl: str,
    options: Mapping[str, str],
    result_expr: str,
    *,
    array: bool = False,
) -> str:
    """Build SQL that parses the JSON as the first element of an array, ``parsed``, followed by a sentinel.

    The sentinel is parsed as the second element only if the input is not truncated and has no trailing content.
    """
    sentinel_json = f'{{"{_SENTINEL_FIELD}":"intact"}}'
    sentinel_expr = "get(parsed, 1)"
    if array:
        sentinel_json = f"[{sentinel_json}]"
        sentinel_expr = f"get({sentinel_expr}, 0)"
        type_ddl = f"ARRAY<{type_ddl}>"
    parsed_expr = f"from_json(concat('[', {json_expr}, ',{sentinel_json}]'), {to_sql_literal(f'ARRAY<{type_ddl}>')}, {to_sql_map(options)})"
    is_valid_expr = (
        f"size(parsed) = 2 AND {sentinel_expr}['{_SENTINEL_FIELD}'] = 'intact'"
    )
    # Bind the parsed value to a lambda variable so it can be reused without parsing again.
    return f"transform(array({parsed_expr}), parsed -> IF({is_valid_expr}, {result_expr}, NULL))[0]"


def _schema_ddl_with_sentinel(schema: StructType) -> str:
    return f"STRUCT<{StructType([*schema, StructField(_SENTINEL_FIELD, StringType())]).toDDL()}>"


def _drop_sentinel_field(record_expr: str, schema: StructType) -> str:
    return f"named_struct({', '.join(f'{to_sql_literal(name)}, {record_expr}.{quoted(name)}' for name in schema.names)})"


def _quote_numbers_in_string_fields(json_expr: str, schema: StructType) -> str:
    """Quote numbers in string fields to preserve their formatting: ``from_json`` would turn 8.110 into 8.11."""
    names_pattern = "|".join(map(re.escape, _iter_string_fields(schema)))
    unquoted_number_pattern = rf'("(?:{names_pattern})"\s*:\s*)({JSON_NUMBER_PATTERN})'
    return (
        f"""regexp_replace({json_expr}, {to_sql_literal(unquoted_number_pattern)}, '$1"$2"')"""
        if names_pattern
        else json_expr
    )


def _iter_string_fields(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_fields(field.dataType)
        elif isinstance(field.dataType, StringType):
            yield field.name
