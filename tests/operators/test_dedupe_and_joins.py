import pytest
from pyspark.sql import functions as F

from pitwall.operators.dedupe import deduplicate_with_stats, first_per_key
from pitwall.operators.joins import (
    fits_broadcast,
    lookup_join,
    estimate_row_bytes,
    filter_by_groups,
    with_match_flag,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df, get_physical_plan
from tests.support.sessions import create_isolated_session

AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_first_per_key_treats_null_as_a_key(spark):
    df = create_df(
        spark, "key INT, id INT", [(1, 5), (1, 2), (1, 2), (None, 9), (None, 8)]
    )
    assert_same_rows(first_per_key(df, ["key"], "id"), [(1, 2), (None, 8)])


def test_hot_key_is_reduced_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).select("id", (F.col("id") % 2).alias("key"))
    _, map_side_plan = get_physical_plan(first_per_key(df, ["key"], "id")).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in map_side_plan
    _, map_side_plan = get_physical_plan(deduplicate_with_stats(df, ["key"])).split(
        "Exchange"
    )
    assert "partial_min" in map_side_plan


def test_null_and_non_null_values_conflict_but_exact_duplicates_do_not(spark):
    nan = float("nan")
    rows = [
        (1, "a", None),
        (1, "a", None),
        (2, "a", None),
        (2, "a", 1.0),
        (3, None, nan),
        (3, None, nan),
    ]
    rows.append((4, "b", 0.0))
    deduplicated_df = deduplicate_with_stats(
        create_df(spark, "key INT, text STRING, speed DOUBLE", rows), ["key"]
    )
    expected = [(1, 2, False), (2, 2, True), (3, 2, False), (4, 1, False)]
    assert_same_rows(deduplicated_df.select("key", "copies", "conflicting"), expected)


def test_deduplication_preserves_existing_conflict_flag(spark):
    df = create_df(
        spark,
        "key INT, text STRING, conflicting BOOLEAN",
        [(1, "a", True), (1, "a", False), (2, "a", False)],
    )
    assert_same_rows(
        deduplicate_with_stats(df, ["key"]).select("key", "conflicting"),
        [(1, True), (2, False)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(any_scale, how):
    facts_df = create_df(
        any_scale, "key INT, fact INT", [(1, 1), (1, 2), (2, 3), (None, 4)]
    )
    dimension_df = create_df(
        any_scale, "key INT, name STRING", [(1, "one"), (3, "three"), (None, "none")]
    )
    assert_same_rows(
        lookup_join(facts_df, dimension_df, ["key"], how),
        facts_df.join(dimension_df, "key", how),
    )


def test_null_keys_match_only_when_enabled(spark):
    df = create_df(spark, "key INT", [(1,), (None,)])
    assert_same_rows(lookup_join(df, df, ["key"], match_nulls=True), [(1,), (None,)])
    assert_same_rows(lookup_join(df, df.dropna(), ["key"], match_nulls=True), [(1,)])
    assert_same_rows(with_match_flag(df, df, "found"), [(1, True), (None, False)])
    assert_same_rows(filter_by_groups(df, df.union(df), ["key"]), [(1,)])


def test_skew_join_splits_hot_key_between_aggregations_on_same_key(spark):
    ids_df = create_isolated_session(spark, AGGRESSIVE_SKEW_JOIN_SETTINGS).range(
        60_000, numPartitions=16
    )
    facts_df = ids_df.select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    counts_df = facts_df.groupBy("key").count()

    def get_executed_plan(joined_df):
        summary_df = (
            joined_df.groupBy("key")
            .agg(F.max(F.col("id") + F.col("count")).alias("top"))
            .agg(F.sum("top"))
        )
        summary_df.collect()
        return get_physical_plan(summary_df)

    assert "skew=true" in get_executed_plan(lookup_join(facts_df, counts_df, ["key"]))
    assert "skew=true" not in get_executed_plan(facts_df.join(counts_df, "key"))


def test_fact_table_is_not_broadcast_even_when_estimated_small(spark):
    plan = get_physical_plan(
        lookup_join(
            spark.range(10),
            spark.range(10**10).withColumn("name", F.col("id") + 1),
            ["id"],
        )
    )
    assert "Broadcast" not in plan


def test_row_size_estimate_includes_string_bytes(spark):
    df = create_df(spark, "id BIGINT, stop STRING", [(1, "ß" * 500), (2, None)])
    assert_same_rows(df.select(estimate_row_bytes(df)), [(1024,), (24,)])


@pytest.mark.parametrize(
    ("limit", "most"),
    [("-1", -1), ("1000", 1000), ("1000b", 1000), ("2MB", 2 * 1024**2)],
)
def test_fits_broadcast_respects_session_threshold(spark, limit, most):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": limit}
    )
    assert fits_broadcast(session, most) and not fits_broadcast(session, most + 1)
