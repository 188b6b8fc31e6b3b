import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitwall.operators.merge import MergeKeyError, MergeRule, source_assignments
from pitwall.runtime.scratch import get_scratch_root
from pitwall.tables import changes
from pitwall.tables.catalog import Database
from pitwall.tables.layout import BLOCK_ROWS_SETTING, Blocks
from tests.support.compare import assert_same_rows
from tests.support.frames import list_data_files, create_df, local_path
from tests.support.sessions import create_isolated_session

SCHEMA = "race INT, driver INT, season INT, points INT"
KEY = ["race", "driver"]
ROWS = [(1, 1, 2019, 25), (1, 2, 2019, None), (12, 1, 2020, 18), (23, 1, None, 0)]
BLOCKS = Blocks("race", count=4, width=10)
LAYOUTS = {"unpartitioned": [], "by season and block": ["season", BLOCKS]}


def create_results_table(spark, layout):
    return (
        Database.scratch(spark)
        .table("results", SCHEMA, layout)
        .create(create_df(spark, SCHEMA, ROWS))
    )


@pytest.fixture(params=LAYOUTS)
def table(request, spark):
    return create_results_table(spark, LAYOUTS[request.param])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_upsert_updates_inserts_and_moves_rows_idempotently(any_scale, layout):
    table = create_results_table(any_scale, LAYOUTS[layout])
    incoming = [(1, 1, 2019, None), (23, 1, 2021, 1), (31, 1, 2021, 2)]
    for _ in range(2):
        changes.upsert(table, create_df(any_scale, SCHEMA, incoming), KEY)
        assert_same_rows(table.read(), [*ROWS[1:3], *incoming])


def test_upsert_does_not_read_or_write_pruned_partitions(spark):
    table = create_results_table(spark, ["season", BLOCKS])
    (unaffected_file,) = list_data_files(table, "season=2020")
    unaffected_file.write_text(
        "deliberately corrupted for the test: reading this file would fail"
    )
    changed_partitions = changes.upsert(
        table, create_df(spark, SCHEMA, [(1, 1, 2018, 1)]), KEY
    )
    assert changed_partitions == changes.ChangedPartitions(
        gaining={(2018, 0)}, losing={(2019, 0)}
    )
    assert list_data_files(table, "season=2020") == {unaffected_file}


@pytest.mark.parametrize(
    "incoming", [[(1, 1, 2019, 1), (1, 1, 2019, 2)], [(1, None, 2019, 1)]]
)
def test_upsert_rejects_duplicate_or_null_keys_without_writing(spark, table, incoming):
    files_before = list_data_files(table)
    with pytest.raises(MergeKeyError):
        changes.upsert(table, create_df(spark, SCHEMA, incoming), KEY)
    assert list_data_files(table) == files_before


def test_noop_changes_rewrite_nothing_and_leave_no_scratch_files(spark, table):
    files_before = list_data_files(table)
    scratch_before = set(local_path(get_scratch_root(spark)).iterdir())
    changes.upsert(table, create_df(spark, SCHEMA, []), KEY)
    changes.update_where(table, "points > 99", {"points": "0"})
    changes.delete_where(table, "points > 99")
    changes.delete_groups(table, create_df(spark, "race INT", [(99,)]))
    assert list_data_files(table) == files_before
    assert set(local_path(get_scratch_root(spark)).iterdir()) == scratch_before


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="failed on purpose"):
        changes.update_where(
            table, "race = 1", {"points": F.raise_error("failed on purpose")}
        )
    assert_same_rows(table.read(), ROWS)


def test_merge_applies_rule_to_target_table(spark, table):
    source_df = create_df(
        spark, SCHEMA, [(1, 1, 1999, 5), (12, 1, 1999, -1), (2, 2, 2019, 7)]
    )
    rule = MergeRule(
        KEY,
        {"points": "target.points + source.points"},
        source_assignments("season"),
        "source.points < 0",
    )
    changes.merge(table, source_df, rule)
    assert_same_rows(
        table.read(), [(1, 1, 2019, 30), ROWS[1], (2, 2, 2019, None), ROWS[3]]
    )


def test_insert_missing_preserves_existing_rows_and_files(spark, table):
    files_before = list_data_files(table)
    for _ in range(2):
        changes.insert_missing(
            table, create_df(spark, SCHEMA, [(1, 1, 2019, 0), (1, 3, 2019, 0)]), KEY
        )
    assert_same_rows(table.read(), [*ROWS, (1, 3, 2019, 0)])
    assert files_before < list_data_files(table)


def test_update_evaluates_assignments_against_original_row(table):
    changes.update_where(
        table, F.col("points") > 0, {"points": "season", "season": "points"}
    )
    assert_same_rows(
        table.read(), [(1, 1, 25, 2019), ROWS[1], (12, 1, 18, 2020), ROWS[3]]
    )


def test_delete_keeps_rows_with_null_predicate_and_can_empty_table(table):
    changes.delete_where(table, "points >= 0")
    assert_same_rows(table.read(), [ROWS[1]])
    changes.delete_where(table, "true")
    assert table.read().isEmpty()


def test_replace_groups_overwrites_or_deletes_entire_groups(spark, table):
    new_rows = [(1, 9, 2019, 1)] * 2
    changes.replace_groups(
        table,
        create_df(spark, SCHEMA, new_rows),
        ["race"],
        create_df(spark, "race INT", [(1,), (12,)]),
    )
    assert_same_rows(table.read(), [*new_rows, ROWS[3]])


def test_fold_into_aggregates_incoming_and_existing_rows_by_key(spark, table):
    def aggregate_max_points(df):
        return df.groupBy(*KEY, "season").agg(F.max("points").alias("points"))

    changes.fold_into(
        table,
        create_df(spark, SCHEMA, [(1, 1, 2019, 3), (1, 2, 2019, 3), (1, 2, 2019, 4)]),
        KEY,
        aggregate_max_points,
    )
    assert_same_rows(table.read(), [ROWS[0], (1, 2, 2019, 4), *ROWS[2:]])


@pytest.mark.parametrize("size", [6_000, 60_000])
def test_single_row_upsert_rewrites_about_one_block_regardless_of_size_or_skew(
    spark, size
):
    spark = create_isolated_session(spark, {BLOCK_ROWS_SETTING: "1000"})
    df = spark.range(size).selectExpr(
        "IF(id % 3 = 0, 5, id DIV 30) AS race", "id AS driver", "0 AS points"
    )
    table = (
        Database.scratch(spark)
        .table("laps", partition_by=[Blocks.fitted_to(df, "race", "driver")])
        .create(df)
    )
    for driver_id in (3000, 3001):
        rows_per_file = {
            file: pq.read_metadata(file).num_rows for file in list_data_files(table)
        }
        changes.upsert(
            table,
            df.filter(F.col("driver") == driver_id).withColumn("points", F.lit(1)),
            KEY,
        )
        assert (
            0
            < sum(
                rows_per_file[file]
                for file in rows_per_file.keys() - list_data_files(table)
            )
            <= 1500
        )
    assert tuple(table.read().agg(F.count("*"), F.sum("points")).first()) == (size, 2)

    changes.delete_groups(table, create_df(spark, "race BIGINT", [(5,)]))
    assert table.count() == df.filter("race != 5").count()
