from pitwall.tables import changes
from pitwall.tables.catalog import Database
from pitwall.tables.layout import Blocks
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df
from tests.support.work import work_done


def test_already_partitioned_rows_are_rewritten_without_sorting(cluster, laps):
    table = (
        Database.scratch(cluster)
        .table("laps", partition_by=[Blocks("race", 4, 50)])
        .create(laps)
    )
    with work_done(cluster) as metrics:
        table.overwrite_partitions(table.read().filter("lap > 0"), regroup=False)
    assert_same_rows(table.read(), laps.filter("lap > 0"))
    assert (metrics["rows_written"], metrics["write_memory"]) == (19_800, 0)


def test_replace_groups_drops_only_emptied_partitions(any_scale):
    schema = "race BIGINT, lap INT, day INT"
    table = Database.scratch(any_scale).table(
        "laps", schema, ["day", Blocks("race", 4, 2)]
    )
    unchanged_rows = [(3, 1, 1), (None, 1, 1)]
    table.create(
        create_df(any_scale, schema, [(0, 1, 1), (2, 1, 1), (4, 1, 1), *unchanged_rows])
    )
    incoming_rows = [(0, 2, 2), (2, 2, 2), (4, 2, 1)]
    changes.replace_groups(table, create_df(any_scale, schema, incoming_rows), ["race"])
    assert_same_rows(table.read(), unchanged_rows + incoming_rows)
    assert table.partitions() == {(1, 1), (1, 2), (1, None), (2, 0), (2, 1)}
