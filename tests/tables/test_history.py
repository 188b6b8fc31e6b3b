from datetime import datetime, timedelta, timezone

import pytest

from pitwall.operators.merge import MergeKeyError, MergeRule, source_assignments
from pitwall.plans.versions import restore_deleted_drivers
from pitwall.tables.catalog import Database
from pitwall.tables.history import VersionedTable, VersionUnavailableError
from pitwall.tables.layout import Blocks
from pitwall.tables.write_log import LoggedTable, WriteLog
from tests.support.archives import DAY_1, make_full_feeds, write_archive
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df, get_physical_plan

SCHEMA = "id INT, name STRING"
BLOCKS = Blocks("id", 2, 2)
EXPECTED_SNAPSHOTS = [
    [],
    [(1, "a"), (2, "b")],
    [(1, "a"), (2, "B"), (3, None)],
    [(2, "B"), (3, None)],
]


def day(day_of_month):
    return datetime(2021, 3, day_of_month, tzinfo=timezone.utc)


def create_versioned_table(database):
    table = VersionedTable(database, "drivers", ["id"], blocks=BLOCKS).create(
        SCHEMA, day(1)
    )
    table.replace(
        create_df(database.spark, SCHEMA, EXPECTED_SNAPSHOTS[1]), day(1), "first"
    )
    table.upsert(create_df(database.spark, SCHEMA, EXPECTED_SNAPSHOTS[2]), day(2))
    table.delete_where("name = 'a'", day(3))
    return table


@pytest.fixture(scope="module")
def unchanging(spark):
    return create_versioned_table(Database.scratch(spark))


@pytest.fixture
def table(database):
    return create_versioned_table(database)


@pytest.mark.parametrize("version", range(len(EXPECTED_SNAPSHOTS)))
def test_read_returns_snapshot_for_each_version(unchanging, version):
    assert_same_rows(unchanging.read(version), EXPECTED_SNAPSHOTS[version])


def test_read_at_is_inclusive_of_commit_timestamp(unchanging):
    assert_same_rows(unchanging.read_at(day(2)), EXPECTED_SNAPSHOTS[2])
    assert_same_rows(
        unchanging.read_at(day(2) - timedelta(microseconds=1)), EXPECTED_SNAPSHOTS[1]
    )
    assert unchanging.read_at(day(1) - timedelta(days=1)).isEmpty()


def test_write_log_records_operation_and_row_counts_per_version(unchanging):
    expected = [
        (0, "create", 0, 0, 0, 0, 0),
        (1, "replace", 2, 0, 0, 0, 2),
        (2, "upsert", 1, 1, 0, 1, 3),
        (3, "delete", 0, 0, 1, 0, 2),
    ]
    assert_same_rows(unchanging.log.read().drop("committed_at", "label"), expected)


def test_replayed_and_rejected_writes_do_not_create_versions(spark, unchanging):
    assert (
        unchanging.replace(
            create_df(spark, SCHEMA, EXPECTED_SNAPSHOTS[1]), day(1), "first"
        )
        == 1
    )
    with pytest.raises(MergeKeyError):
        unchanging.upsert(create_df(spark, SCHEMA, [(7, "x"), (7, "y")]))
    with pytest.raises(ValueError, match="cannot follow"):
        unchanging.delete_where("true", day(2))
    with pytest.raises(ValueError, match="time zone"):
        unchanging.delete_where("true", datetime(2022, 1, 1))
    with pytest.raises(VersionUnavailableError):
        unchanging.read(4)
    assert unchanging.create(SCHEMA).latest_version() == 3


def test_merge_and_update_create_versions(spark, table):
    rule = MergeRule(
        ["id"],
        {"name": "target.name || source.name"},
        source_assignments("name"),
        "source.name IS NULL",
    )
    merge_version = table.merge(
        create_df(spark, SCHEMA, [(1, "back"), (2, "!"), (3, None)]), rule
    )
    update_version = table.update_where("id = 1", {"name": "upper(name)"})
    assert_same_rows(table.read(merge_version), [(1, "back"), (2, "B!")])
    assert_same_rows(table.read(update_version), [(1, "BACK"), (2, "B!")])
    changes_df = (
        table.changes().filter(f"version >= {merge_version}").select("id", "change")
    )
    assert_same_rows(
        changes_df, [(1, "insert"), (2, "update"), (3, "delete"), (1, "update")]
    )
    with pytest.raises(ValueError, match="cannot be updated"):
        table.update_where("true", {"id": "1"})


def test_restore_reinserts_only_deleted_rows_and_is_idempotent(table):
    table.restore_deleted(1)
    rerun_version = table.restore_deleted(1)
    assert_same_rows(table.read(), EXPECTED_SNAPSHOTS[2])
    assert table.changes().filter(f"version = {rerun_version}").isEmpty()


def test_restore_from_unknown_version_fails(spark, tmp_path):
    with pytest.raises(VersionUnavailableError):
        restore_deleted_drivers(
            spark, write_archive(tmp_path, **make_full_feeds(DAY_1, {})), version=99
        )


def test_rollback_commits_earlier_snapshot_as_new_version(table):
    assert table.roll_back(1) == 4
    assert_same_rows(table.read(), EXPECTED_SNAPSHOTS[1])
    assert_same_rows(table.read(3), EXPECTED_SNAPSHOTS[3])


def test_reads_do_not_shuffle_the_first_version(unchanging):
    assert "Exchange" not in get_physical_plan(unchanging.read(1))
    plan = get_physical_plan(unchanging.read())
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Exchange" not in plan[: plan.index("FileScan")]
    )


def test_prune_keeps_retained_versions_and_rejects_expired_reads(table):
    table.prune(timedelta(days=1), now=day(3))
    assert_same_rows(table.read(2), EXPECTED_SNAPSHOTS[2])
    with pytest.raises(VersionUnavailableError):
        table.read(1)
    with pytest.raises(VersionUnavailableError):
        table.read_at(day(1))

    table.prune(timedelta(0), now=day(3))
    assert_same_rows(table.read(), EXPECTED_SNAPSHOTS[3])
    assert table.changes().count() == len(EXPECTED_SNAPSHOTS[3])
    table.prune(timedelta(days=30), now=day(3))
    with pytest.raises(VersionUnavailableError):
        table.read(2)


def test_uncommitted_write_is_invisible_and_overwritten(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(WriteLog, "record", lambda *_: 1 / 0)
        table.upsert(create_df(spark, SCHEMA, [(8, "lost")]))
    assert_same_rows(table.read(), EXPECTED_SNAPSHOTS[3])
    table.upsert(create_df(spark, SCHEMA, [(10, "kept")]))
    assert_same_rows(table.read(), [*EXPECTED_SNAPSHOTS[3], (10, "kept")])


def test_table_reopened_from_storage_continues_version_history(spark, database, table):
    other_database = Database(
        spark, f"{database.name}_again", database.location
    ).create()
    reopened = VersionedTable(other_database, "drivers", ["id"], blocks=BLOCKS)
    assert reopened.upsert(create_df(spark, SCHEMA, [(2, "new")])) == 4
    assert_same_rows(reopened.read(), [(2, "new"), (3, None)])


def test_unversioned_table_or_folder_is_converted_only_once(spark, database):
    unversioned = database.table("plain").create(
        create_df(spark, SCHEMA, EXPECTED_SNAPSHOTS[1])
    )
    converted = (
        VersionedTable(database, "plain", ["id"])
        .convert_table(unversioned.name)
        .convert_folder(unversioned.location)
    )
    assert_same_rows(
        converted.changes().drop("changed_at"),
        [(1, "a", "insert", 0), (2, "b", "insert", 0)],
    )
    assert_same_rows(unversioned.read(), EXPECTED_SNAPSHOTS[1])


def test_keyless_table_log_counts_duplicate_rows(spark, database):
    df = create_df(spark, SCHEMA, [(1, None), (1, None), (2, "b")])
    table = LoggedTable(database, "stops").create(df.schema)
    table.append(df)
    table.delete_where("name IS NULL")
    table.delete_where("name IS NULL")
    log_df = table.log.read().select(
        "version", "rows_inserted", "rows_deleted", "table_rows"
    )
    assert_same_rows(log_df, [(0, 0, 0, 0), (1, 3, 0, 3), (2, 0, 2, 1), (3, 0, 0, 1)])
