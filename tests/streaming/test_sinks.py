"""Test that sinks reach the same final state regardless of row order, batching and replays."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from pitwall.plans import streams_sql
from pitwall.sources.archive import LANDING_FILES_SCHEMA, Archive
from pitwall.sources.feeds import CONSTRUCTORS, LAP_TIMES, RACES, RESULTS
from pitwall.sources.landing import LandingZone
from pitwall.streaming.files import ResultFilesSink
from pitwall.streaming.laps import LapTotalsSink
from pitwall.streaming.results import ConstructorStandingsSink, LatestResultsSink
from pitwall.streaming.runner import run_available_now, start
from pitwall.tables.layout import Blocks
from pitwall.warehouse.direct import DirectTables
from tests.support.archives import DAY_1, DAY_2, DAY_3, write_edge_case_archive
from tests.support.compare import assert_same_rows, query_archive
from tests.support.frames import create_df

BLOCKS = Blocks("race_id", 2, 3)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return DirectTables(
        spark, write_edge_case_archive(tmp_path_factory.mktemp("archive"))
    )


def write_random_batches(sink, tables, feed):
    """Write the feed's rows to the sink in three random micro-batches, replaying the second."""
    rows = tables.archive.read(feed).toArrow().to_pylist()
    random.Random(5).shuffle(rows)
    for batch_id in (0, 1, 1, 2):
        sink(
            create_df(tables.archive.spark, feed.record_schema, rows[batch_id::3]),
            batch_id,
        )


def test_results_and_standings_are_independent_of_arrival_order(database, tables):
    sink = ConstructorStandingsSink(
        database, tables.processed(RACES), tables.processed(CONSTRUCTORS), BLOCKS
    )
    write_random_batches(sink, tables, RESULTS)
    assert_same_rows(
        sink.latest.table.read(),
        query_archive(tables.archive.root, streams_sql.LATEST_RESULTS),
    )
    assert_same_rows(
        sink.table.read(),
        query_archive(tables.archive.root, streams_sql.LIVE_CONSTRUCTOR_STANDINGS),
    )
    null_key_rows = query_archive(
        tables.archive.root, "FROM results WHERE raceId IS NULL OR driverId IS NULL"
    )
    assert_same_rows(sink.latest.quarantine.read().drop("batch_id"), null_key_rows)


def test_lap_totals_are_independent_of_arrival_order(database, tables):
    sink = LapTotalsSink(database, BLOCKS)
    write_random_batches(sink, tables, LAP_TIMES)
    assert_same_rows(
        sink.table.read(), query_archive(tables.archive.root, streams_sql.LAP_TOTALS)
    )


def test_late_conflicting_lap_restores_previous_value_or_removes_driver(
    spark, database
):
    def make_batch(*laps):
        rows = [
            (1, driver_id, 1, None, None, milliseconds, file_date)
            for driver_id, milliseconds, file_date in laps
        ]
        return create_df(spark, LAP_TIMES.record_schema, rows)

    sink = LapTotalsSink(database, BLOCKS)
    sink(make_batch((1, 90, DAY_1), (1, 80, DAY_2), (2, 70, DAY_2)), 0)
    assert_same_rows(
        sink.table.read().select("driver_id", "total_ms"), [(1, 80), (2, 70)]
    )
    sink(make_batch((1, 81, DAY_2), (2, 71, DAY_2)), 1)
    assert_same_rows(sink.table.read().select("driver_id", "total_ms"), [(1, 90)])


def test_result_files_load_idempotently_and_quarantine_raw_invalid_lines(
    spark, database
):
    # The malformed lines are synthetic.
    valid = '{"resultId":1,"raceId":2,"grid":"3"}'
    null_key = '{"resultId":"1","raceId":2}'
    truncated = '{"resultId":1,"ra'
    contents = {
        "results": "\r\n".join([valid, "", valid, null_key, truncated]),
        "drivers": valid,
    }
    files = [(7, feed, content, DAY_1) for feed, content in contents.items()] + [
        (8, "results", "", DAY_1)
    ]
    sink = ResultFilesSink(database)
    for _ in range(2):
        sink(create_df(spark, LANDING_FILES_SCHEMA, files), 0)
    assert_same_rows(
        sink.receipts.read(), [(7, DAY_1, 4, 1, 1, 2, 0), (8, DAY_1, 0, 0, 0, 0, 0)]
    )
    assert_same_rows(
        sink.records.read().select("result_id", "grid", "file_date"),
        [(1, None, DAY_1)] * 2,
    )
    assert_same_rows(
        sink.quarantine.read().select("outcome", "line"),
        [("keyless", null_key), ("invalid", truncated)],
    )


def test_stream_resumes_after_failure_and_ingests_backdated_files(
    spark, database, tmp_path
):
    zone = LandingZone(spark, str(tmp_path / "landing"))
    sink = LatestResultsSink(database, BLOCKS)
    batch_ids = []
    checkpoint = str(tmp_path / "progress")

    def write_results_file(file_date, *driver_ids):
        file = tmp_path / "landing" / str(file_date) / "results.json"
        file.parent.mkdir(parents=True)
        file.write_text(
            "\n".join(
                f'{{"resultId":1,"raceId":1,"driverId":{driver_id}}}'
                for driver_id in driver_ids
            )
        )
        return file

    def write_and_fail_once(batch_df, batch_id):
        sink(batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise RuntimeError(
                "stopped on purpose after the write and before the progress was saved"
            )

    write_results_file(DAY_2, 1, 2)
    run_available_now(zone.stream(RESULTS), write_and_fail_once, checkpoint)
    write_results_file(DAY_3, 2, "null")
    with pytest.raises(StreamingQueryException):
        run_available_now(zone.stream(RESULTS), write_and_fail_once, checkpoint)
    os.utime(write_results_file(DAY_1, 1, 3), (1e9, 1e9))
    query = start(
        zone.stream(RESULTS), write_and_fail_once, checkpoint, every="1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()

    assert batch_ids == [0, 1, 1, 2]
    assert_same_rows(
        sink.table.read().select("driver_id", "file_date"),
        [(1, DAY_2), (2, DAY_3), (3, DAY_1)],
    )
    assert sink.quarantine.read().count() == 1


def test_archive_stream_limits_batch_size_and_resumes_from_checkpoint(
    spark, database, tmp_path
):
    def write_delivery(file_date, points):
        common_fields = {"raceId": 1, "points": points, "file_date": file_date}
        rows = [
            {"resultId": driver_id, "driverId": driver_id, **common_fields}
            for driver_id in (1, points)
        ]
        writer = (
            create_df(spark, RESULTS.dated_schema, rows)
            .coalesce(1)
            .write.partitionBy("file_date")
        )
        writer.parquet(str(tmp_path / "results.parquet"), mode="append")

    sink = LatestResultsSink(database, BLOCKS)
    batch_sizes = []

    def count_and_write(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        sink(batch_df, batch_id)

    for deliveries in ([(DAY_2, 2), (DAY_2, 2)], [(DAY_1, 3)]):
        for delivery in deliveries:
            write_delivery(*delivery)
        stream_df = Archive(spark, str(tmp_path)).stream(RESULTS, bytes_per_batch=1)
        run_available_now(
            stream_df, count_and_write, str(tmp_path / "progress"), copy_batches=False
        )
    assert batch_sizes == [2, 2, 2]
    assert_same_rows(
        sink.table.read().select("driver_id", "points"), [(1, 2), (2, 2), (3, 3)]
    )
