from pyspark.sql import functions as F

from pitwall.tables.catalog import Database
from pitwall.tables.history import VersionedTable
from pitwall.tables.layout import Blocks
from tests.support.compare import assert_same_rows
from tests.support.work import work_done

KEY = ["race", "lap"]
BLOCKS = Blocks("race", 4, 50)


def test_initial_load_is_written_once_and_not_reshuffled(cluster, laps):
    history = VersionedTable(
        Database.scratch(cluster), "laps", KEY, blocks=BLOCKS, check_keys=False
    )
    history.create(laps.schema)
    with work_done(cluster) as metrics:
        history.upsert(laps)
    assert 20_000 <= metrics["rows_written"] < 21_000

    updated_df = laps.withColumn(
        "seconds", F.expr("IF(race % 50 = 0 AND lap = 1, 80, seconds)")
    )
    with work_done(cluster) as metrics:
        history.upsert(updated_df.filter("seconds = 80"))
        assert_same_rows(history.read(), updated_df)
    assert 0 < metrics["rows_shuffled"] < 4000


def test_versioning_existing_table_does_not_shuffle(cluster, laps):
    database = Database.scratch(cluster)
    table = database.table("laps", partition_by=[BLOCKS]).create(laps)
    history = VersionedTable(
        database, "laps", KEY, blocks=BLOCKS, check_keys=False, from_table=True
    )
    history.create(laps.schema)
    with work_done(cluster) as metrics:
        history.replace(table.read())
    assert_same_rows(history.read(), laps)
    assert metrics["rows_shuffled"] == 0
