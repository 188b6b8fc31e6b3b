import pytest
from pyspark.sql import functions as F

from pitwall.tables import changes
from pitwall.tables.catalog import Database
from pitwall.tables.layout import Blocks
from tests.support.compare import assert_same_rows
from tests.support.work import work_done


@pytest.mark.parametrize("whole_races", [False, True])
def test_updates_across_all_blocks_shuffle_only_affected_races(
    cluster, laps, whole_races
):
    table = (
        Database.scratch(cluster)
        .table("laps", partition_by=[Blocks("race", 4, 50)])
        .create(laps)
    )
    update_condition = "race % 50 = 0 AND lap = 1"
    updates_df = laps.filter(update_condition).withColumn("seconds", F.lit(80))
    with work_done(cluster) as metrics:
        if whole_races:
            changes.replace_groups(table, updates_df, ["race"])
        else:
            changes.upsert(table, updates_df, ["race", "lap"])
    unchanged_df = laps.filter(
        "race % 50 != 0" if whole_races else f"NOT ({update_condition})"
    )
    assert_same_rows(table.read(), unchanged_df.union(updates_df))
    assert 0 < metrics["rows_shuffled"] < 4000


def test_bitmap_collisions_do_not_delete_unmatched_races(cluster, laps, monkeypatch):
    monkeypatch.setattr("pitwall.operators.joins.BITMAP_WORDS", 1)
    laps = laps.withColumn("race", F.nullif("race", F.lit(3)))
    table = (
        Database.scratch(cluster)
        .table("laps", partition_by=[Blocks("race", 4, 50)])
        .create(laps)
    )
    changes.delete_groups(table, cluster.range(0, 200, 5).selectExpr("INT(id) AS race"))
    assert_same_rows(table.read(), laps.filter("race % 5 != 0 OR race IS NULL"))
