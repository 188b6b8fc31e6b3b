from datetime import date, datetime

from pyspark.sql import functions as F

from pitwall.functions.json_lines import field_kinds, parse_object
from pitwall.functions.predicates import any_of, holds, is_in_null_safe, quoted
from pitwall.functions.scoring import finish_score, is_top_ten, truncate_points
from pitwall.functions.text import concat_or_null, split_non_blank_lines, word
from pitwall.functions.times import to_timestamp_utc
from pitwall.runtime.frames import as_schema
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df


def assert_evaluates_to(spark, data_type, expression, expected):
    """Assert that ``expression`` maps each key of ``expected``, passed in the ``value`` column, to its value."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert_same_rows(df.withColumn("outcome", expression), expected.items())


def test_concat_or_null_propagates_null(spark):
    assert_evaluates_to(
        spark,
        "STRING",
        concat_or_null("value", " ", F.lit("Lee")),
        {" Ann": " Ann Lee", "": " Lee", None: None},
    )


def test_word_keeps_empty_tokens_and_returns_null_when_out_of_range(spark):
    assert_evaluates_to(
        spark,
        "STRING",
        word("value", 1),
        {"Ann van Lee": "van", "Ann  Lee": "", "Ann": None, None: None},
    )


def test_split_lines_strips_line_endings_and_drops_blank_lines(spark):
    lines = F.array_join(split_non_blank_lines("value"), "|")
    assert_evaluates_to(
        spark, "STRING", lines, {"a\r\n\r\n \t\n b\n": "a| b", "": "", "a": "a"}
    )


def test_to_timestamp_utc_parses_strictly_in_utc(any_scale):
    day = date(2021, 3, 14)
    invalid = dict.fromkeys(
        [
            "24:00:00",
            "12:00:60",
            "14:00",
            "9:00:00",
            " 14:00:00",
            "14:00:00\n",
            "\\N",
            "",
            None,
        ]
    )
    valid = {
        "02:30:00": datetime(2021, 3, 14, 2, 30),
        "23:59:59": datetime(2021, 3, 14, 23, 59, 59),
    }
    assert_evaluates_to(
        any_scale, "STRING", to_timestamp_utc(F.lit(day), "value"), invalid | valid
    )
    assert_evaluates_to(
        any_scale,
        "STRING",
        to_timestamp_utc(F.lit(None).cast("date"), "value"),
        {"14:00:00": None},
    )


def test_top_ten_scores_range_from_ten_to_one(spark):
    score = F.when(is_top_ten("value"), finish_score("value"))
    assert_evaluates_to(
        spark, "INT", score, {1: 10, 10: 1, 11: None, None: None, -(2**31): None}
    )


def test_points_are_truncated_toward_zero(spark):
    expected = {
        12.5: 12,
        -1.5: -1,
        2.0**31: None,
        -(2.0**31): -(2**31),
        float("nan"): None,
        None: None,
    }
    assert_evaluates_to(spark, "FLOAT", truncate_points("value"), expected)


def test_predicates_handle_nulls_and_empty_lists(spark):
    assert_evaluates_to(
        spark, "INT", holds("value > 1"), {2: True, 1: False, None: False}
    )
    assert_evaluates_to(
        spark,
        "INT",
        holds(is_in_null_safe("value", [1, None])),
        {1: True, 2: False, None: True},
    )
    assert_evaluates_to(
        spark, "INT", holds(is_in_null_safe("value", [])), {1: False, None: False}
    )
    assert_evaluates_to(spark, "INT", any_of([]), {1: False})


def test_any_of_handles_many_conditions_without_stack_overflow(spark):
    assert_evaluates_to(
        spark,
        "INT",
        any_of([F.expr(f"value = {number}") for number in range(1500)]),
        {1499: True, 1500: False},
    )


def test_quoted_handles_backticks_and_dots(spark):
    assert spark.sql(f"SELECT 1 AS {quoted('a`b.c')}").columns == ["a`b.c"]


def test_type_mismatch_yields_null_field_and_malformed_json_yields_null_record(spark):
    schema = as_schema("id BIGINT, gap STRING, name STRUCT<last: STRING>")
    # These malformed lines are synthetic.
    malformed = [
        '{"id":1',
        '{"id":1,"gap":"8',
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1}}',
        '[{"id":1}]',
        "[]",
        "null",
    ]
    malformed += [
        "{'id':1}",
        '{"id":NaN}',
        '{"id":1,}',
        '{"gap":01}',
        '{"id":1},"more":2',
        '{"gap":"\\N"}',
        None,
    ]
    valid = {
        '{"id":"1","gap":8.110,"name":{"last":1e3}}': (None, "8.110", ("1e3",)),
        ' { "id" : 2, "ID": 3, "gap" : "say \\"gap\\": 1.0", "name": "text" } ': (
            2,
            'say "gap": 1.0',
            None,
        ),
        '{"id":1.0,"other":[{"gap":1}]}': (None, None, None),
        '{"id":9223372036854775808,"gap":"\\u00df"}': (None, "ß", None),
    }
    assert_evaluates_to(
        spark, "STRING", parse_object("value", schema), dict.fromkeys(malformed) | valid
    )


def test_field_types_are_inferred_from_json_literals(spark):
    expected_types = {
        "1": "bigint",
        "-" + "9" * 50: "bigint",
        "1.0": "double",
        "1e3": "double",
        "1e999": "double",
        '"1"': "string",
        '"true"': "string",
        '""': "string",
        '"' + '\\"\\\\' * 50_000 + '"': "string",
        "false": "boolean",
        '{"a":"b"}': "struct",
        "[]": "array",
        "null": None,
    }
    lines = {
        f'{{"s\\u00df": {value}, "s\\u00df": {value}}}': ("sß", data_type)
        for value, data_type in expected_types.items()
    }
    first_field = field_kinds("value")[0].cast("STRUCT<field: STRING, kind: STRING>")
    assert_evaluates_to(
        spark, "STRING", first_field, lines | {'{"cut":"off': None, '"text"': None}
    )
