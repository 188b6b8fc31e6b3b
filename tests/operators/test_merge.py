import pytest
from pyspark.sql import functions as F

from pitwall.operators.merge import (
    MergeKeyError,
    MergeRule,
    compute_merged_rows,
    require_unique_keys,
    diff_rows,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df


@pytest.mark.parametrize("rows", [[(1, 1), (1, 1)], [(1, None)]])
def test_rejects_duplicate_and_null_keys(spark, rows):
    with pytest.raises(MergeKeyError):
        require_unique_keys(
            create_df(spark, "race INT, driver INT", rows), ["race", "driver"]
        )


def test_merge_rule_updates_inserts_and_deletes(spark):
    target = create_df(
        spark,
        "id INT, points INT, note STRING",
        [(1, 10, "kept"), (2, 20, "gone"), (5, 50, "untouched")],
    )
    source = create_df(
        spark, "id INT, points FLOAT", [(1, 2.5), (2, -1.0), (3, None), (4, -1.0)]
    )
    rule = MergeRule(
        keys=["id"],
        update={"points": "target.points + source.points"},
        insert={"points": F.col("source.points")},
        remove="source.points < 0",
    )
    merged_df = compute_merged_rows(target, source, rule)
    assert merged_df.dtypes == target.dtypes
    assert_same_rows(merged_df, [(1, 12, "kept"), (3, None, None)])


def test_merge_rule_with_unknown_column_raises(spark):
    df = create_df(spark, "id INT, points INT", [])
    with pytest.raises(ValueError, match="pionts"):
        compute_merged_rows(
            df, df, MergeRule(["id"], update={"pionts": "1"}, insert={})
        )


def test_diff_is_null_safe_and_skips_ignored_columns(spark):
    schema = "id INT, name STRING, day INT"
    before = create_df(spark, schema, [(1, None, 1), (2, None, 1), (3, "c", 1)])
    after = create_df(spark, schema, [(1, None, 2), (2, "b", 2), (4, None, 2)])
    upserted = [
        (1, None, 2, "unchanged"),
        (2, "b", 2, "update"),
        (4, None, 2, "insert"),
    ]
    assert_same_rows(
        diff_rows(before, after, ["id"], ["day"]), [*upserted, (3, "c", 1, "delete")]
    )
    assert_same_rows(diff_rows(before, after, ["id"], ["day"], deletes=False), upserted)
