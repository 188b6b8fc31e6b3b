"""Test schema inference and drift detection. All records and their defects are synthetic."""

import pytest

from pitwall.sources.archive import LANDING_FILES_SCHEMA
from pitwall.sources.feeds import RESULTS
from pitwall.sources.inference import detect_schema_drift, read_with_inferred_schema
from pitwall.sources.landing import LandingZone
from tests.support.archives import DAY_1
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df

DRIVER_JSON = '{"driverId":1,"driverRef":"a","number":7,"code":"A","name":{},"dob":"1990-02-01","nationality":"x","url":"u"}'

CASES = {
    "unchanged": ("", "", []),
    "always null": ('"number":7', '"number":null', []),
    "missing": (',"url":"u"', "", [("url", "string", "missing", 2)]),
    "missing key": (
        '"driverId":1,',
        "",
        [("driverId", "bigint", "missing", 2), ("driverId", "bigint", "refused", 2)],
    ),
    "renamed": (
        '"code"',
        '"Code"',
        [("code", "string", "missing", 2), ("Code", None, "ignored", 2)],
    ),
    "overflowing": (
        '"number":7',
        '"number":99999999999',
        [("number", "int", "read as null", 2)],
    ),
    "bad date": ("1990-02-01", "01/02/1990", [("dob", "date", "read as null", 2)]),
    "number as text": (
        '"code":"A"',
        '"code":44',
        [("code", "string", "kept as text", 2)],
    ),
    "quoted key": (
        ":1,",
        ':"1",',
        [
            ("driverId", "bigint", "read as null", 2),
            ("driverId", "bigint", "refused", 2),
        ],
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_detects_schema_drift(spark, case):
    old, new, expected = CASES[case]
    line = DRIVER_JSON.replace(old, new)
    files_df = create_df(
        spark,
        LANDING_FILES_SCHEMA,
        [(1, "drivers", f"{line}\n{line}\n{line[:20]}", DAY_1)],
    )
    assert_same_rows(
        detect_schema_drift(files_df), [("drivers", DAY_1, *row) for row in expected]
    )


def test_renames_source_fields_that_collide_with_metadata_columns(spark, tmp_path):
    (tmp_path / str(DAY_1)).mkdir()
    line = '{"file_date":"theirs","_file_date":1,"damaged_line":2,"a.b":3}'
    (tmp_path / str(DAY_1) / RESULTS.file_name).write_text(f"{line}\n")
    (row,) = read_with_inferred_schema(
        LandingZone(spark, str(tmp_path)), RESULTS, DAY_1
    ).collect()
    source_fields = {
        "__file_date": "theirs",
        "_file_date": 1,
        "_damaged_line": 2,
        "a.b": 3,
    }
    assert row.asDict() == {**source_fields, "damaged_line": None, "file_date": DAY_1}
