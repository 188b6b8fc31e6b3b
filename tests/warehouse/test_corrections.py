"""Tests for warehouse corrections: rollback, orphan recovery and restatement."""

import pytest

from pitwall.sources.archive import Archive
from pitwall.tables.history import VersionUnavailableError
from pitwall.warehouse import publish
from pitwall.warehouse.history import WarehouseHistory
from pitwall.warehouse.layers import TABLES, Warehouse
from pitwall.warehouse.orphans import PendingResults
from pitwall.warehouse.pipeline import Pipeline
from tests.support.archives import (
    DAY_1,
    DAY_2,
    DAY_3,
    combine_deliveries,
    make_full_feeds,
    results,
    write_archive,
)
from tests.support.compare import assert_same_rows, to_multiset

# Drivers 3 and 4 arrive late; driver 9 never arrives. The second delivery also changes a race's season and drops a team.
LATE_ARRIVING_DELIVERIES = combine_deliveries(
    make_full_feeds(DAY_1, {1: 2019, 2: 2018}, drivers=2, teams=3),
    results(DAY_1, (1, 1, 1, 1, 2, 18), (2, 2, 2, 1, 1, 25)),
    results(DAY_1, (3, 2, 3, 2, 2, 18), (4, 2, 4, 2, 3, 15), (5, 2, 9, 2, 4, 1)),
    make_full_feeds(DAY_2, {1: 2020, 2: 2018}, drivers=4),
    results(DAY_2, (1, 1, 1, 1, 11, 0), (6, 2, 4, 2, 5, 10)),
)


def make_pipeline(spark, archive_dir, deliveries, **options):
    archive = Archive(spark, write_archive(archive_dir, **deliveries))
    return Pipeline(Warehouse.scratch(spark), archive, "supplier", **options)


def snapshot_tables(read_table, *excluded_columns):
    return {
        name: to_multiset(read_table(name).drop(*excluded_columns)) for name in TABLES
    }


def read_held_result_statuses(warehouse):
    return (
        PendingResults(warehouse)
        .table.read()
        .select("result_id", "status", "settled_date", "team")
    )


def test_bad_delivery_can_be_rolled_back_and_reloaded(spark, tmp_path):
    pipeline = make_pipeline(
        spark, tmp_path, LATE_ARRIVING_DELIVERIES, keep_history=True, hold_orphans=True
    )
    warehouse = pipeline.warehouse
    history = WarehouseHistory(pipeline.warehouse)
    pipeline.run(before=DAY_2)
    good_snapshot = snapshot_tables(warehouse.read)
    pipeline.run()
    bad_snapshot = snapshot_tables(warehouse.read, "ingestion_date", "created_date")
    bad_version = history.versions("results").latest_version()
    assert (
        snapshot_tables(lambda name: history.read_before(name, DAY_2)) == good_snapshot
    )

    report = {
        name: tuple(counts) for name, *counts in history.roll_back(DAY_2).collect()
    }
    assert (
        snapshot_tables(warehouse.read)
        == good_snapshot
        == snapshot_tables(history.read)
    )
    assert (report["results"], report["constructors"]) == (
        (6, 1, 0, 1, 5),
        (2, 0, 1, 0, 3),
    )
    assert (
        to_multiset(history.read("results", bad_version).drop("ingestion_date"))
        == bad_snapshot["results"]
    )
    assert_same_rows(
        read_held_result_statuses(warehouse),
        [(result, "waiting", None, None) for result in (3, 4, 5)],
    )
    with pytest.raises(VersionUnavailableError):
        history.roll_back(DAY_3)

    Pipeline(
        Warehouse(spark, warehouse.root, warehouse.name), pipeline.source, "supplier"
    ).run()
    assert (
        snapshot_tables(warehouse.read, "ingestion_date", "created_date")
        == bad_snapshot
    )
    assert snapshot_tables(history.read) == snapshot_tables(warehouse.read)


def test_history_enabled_after_first_load_can_roll_back_failed_run(
    spark, tmp_path, monkeypatch
):
    unversioned = make_pipeline(spark, tmp_path, LATE_ARRIVING_DELIVERIES)
    unversioned.run(before=DAY_2)
    good_snapshot = snapshot_tables(unversioned.warehouse.read)
    monkeypatch.setattr(publish, "refresh_standings", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        Pipeline(
            unversioned.warehouse, unversioned.source, "supplier", keep_history=True
        ).run()
    WarehouseHistory(unversioned.warehouse).roll_back(DAY_2)
    assert snapshot_tables(unversioned.warehouse.read) == good_snapshot


def test_stage_scores_is_session_scoped_and_parameterizes_date(spark, tmp_path):
    pipeline = make_pipeline(spark.newSession(), tmp_path, LATE_ARRIVING_DELIVERIES)
    pipeline.load(DAY_1)
    assert publish.stage_scores(pipeline.warehouse, DAY_1).count() == 2
    assert not spark.catalog.tableExists("staged_scores")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        publish.stage_scores(pipeline.warehouse, "x' OR '1'='1").collect()
