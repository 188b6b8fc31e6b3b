import pytest

from pitwall.sources.archive import Archive
from pitwall.sources.feeds import DRIVERS, LAP_TIMES, PIT_STOPS, RACES, RESULTS
from pitwall.sources.landing import LandingZone
from pitwall.tables.layout import BLOCK_ROWS_SETTING, Blocks
from pitwall.warehouse.driver_register import DriverRegister
from pitwall.warehouse.ingest import LoadReport, load_delivery, load_feed
from pitwall.warehouse.layers import Warehouse
from tests.support.archives import (
    DAY_1,
    DAY_2,
    combine_deliveries,
    make_full_feeds,
    sample_archive,
    write_archive,
)
from tests.support.compare import assert_same_rows, to_multiset
from tests.support.frames import list_data_files, create_df
from tests.support.sessions import create_isolated_session


def laps(file_date, *rows):
    return [
        {
            **dict(zip(("raceId", "driverId", "lap", "milliseconds"), row)),
            "file_date": file_date,
        }
        for row in rows
    ]


def test_rejected_laps_are_quarantined_without_overwriting_stored_laps(
    spark, warehouse, tmp_path
):
    day_1_laps = laps(DAY_1, (1, 1, 1, 90), (1, 1, 2, 91), (2, 1, 1, 92))
    day_2_laps = laps(
        DAY_2, (1, 1, 1, 80), (1, 1, 1, None), (1, 1, 2, None), (1, 1, 2, None)
    )
    day_2_laps += laps(DAY_2, (1, None, 1, 1), (2, 1, 2, 93))
    archive = Archive(spark, write_archive(tmp_path, lap_times=day_1_laps + day_2_laps))
    load_feed(warehouse, archive, LAP_TIMES, "supplier", DAY_1)
    unchanged_files = list_data_files(
        warehouse.table("lap_times"),
        f"file_date={DAY_1}/{warehouse.race_blocks.name}=1",
    )

    for _ in range(2):
        assert load_feed(
            warehouse, archive, LAP_TIMES, "supplier", DAY_2
        ) == LoadReport("lap_times", DAY_2, 6, 3, 4)
        stored_df = warehouse.read("lap_times").select(
            "race_id", "lap", "milliseconds", "file_date"
        )
        assert_same_rows(
            stored_df,
            [
                (1, 1, 90, DAY_1),
                (1, 2, None, DAY_2),
                (2, 1, 92, DAY_1),
                (2, 2, 93, DAY_2),
            ],
        )
        rejected_df = (
            warehouse.quarantine(LAP_TIMES).read().select("milliseconds", "reason")
        )
        assert_same_rows(
            rejected_df,
            [(80, "conflicting_key"), (None, "conflicting_key"), (1, "null_key")],
        )
    assert unchanged_files and unchanged_files < list_data_files(
        warehouse.table("lap_times")
    )


def test_full_feed_overwrites_all_season_partitions(spark, warehouse, tmp_path):
    tables = combine_deliveries(
        make_full_feeds(DAY_1, {1: 2019, 2: 2020, 3: None}),
        make_full_feeds(DAY_2, {2: 2021}),
    )
    archive = Archive(spark, write_archive(tmp_path, **tables))
    for file_date in (DAY_1, DAY_2):
        load_feed(warehouse, archive, RACES, "supplier", file_date)
    assert_same_rows(
        warehouse.read("races").select("race_id", "race_year", "data_source"),
        [(2, 2021, "supplier")],
    )


def test_block_size_is_derived_from_first_delivery_and_persisted_per_table(spark):
    warehouse = Warehouse.scratch(
        create_isolated_session(spark, {BLOCK_ROWS_SETTING: "4000"})
    )
    archive = Archive(warehouse.spark, sample_archive("sf0.01"))
    load_delivery(warehouse, archive, "supplier", DAY_1, [RESULTS, LAP_TIMES])
    reopened = Warehouse(spark, warehouse.root, warehouse.name)
    for table in map(reopened.table, ("results", "lap_times")):
        partition_sizes = [
            row["count"]
            for row in table.scan().groupBy(*table.layout.columns).count().collect()
        ]
        assert max(partition_sizes) < 6500 and sum(partition_sizes) > 2000 * len(
            partition_sizes
        )


def test_json_array_file_with_trailing_content_is_quarantined(
    spark, warehouse, tmp_path
):
    file = tmp_path / str(DAY_1) / "pit_stops.json"
    file.parent.mkdir()
    # The second array is synthetic test data.
    file.write_text(
        '[{"raceId":1,"driverId":1,"stop":1}]\n[{"raceId":1,"driverId":1,"stop":2}]'
    )
    report = load_feed(
        warehouse, LandingZone(spark, str(tmp_path)), PIT_STOPS, "supplier", DAY_1
    )
    assert (report.rows_refused, report.rows_stored) == (1, 0)
    assert (
        warehouse.quarantine(PIT_STOPS)
        .read()
        .first()
        .source_file.endswith("pit_stops.json")
    )


@pytest.mark.parametrize("conflict", [False, True])
def test_null_key_lines_are_quarantined_without_deduplication(
    spark, warehouse, tmp_path, conflict
):
    # These lines, including the truncated one, are synthetic test data.
    null_key_lines = (
        ['{"resultId":2,"grid":4}'] * 3
        + ['{"resultId":3,"ra'] * 2
        + ['{"raceId":1,"driverId":9}']
    )
    conflict_lines = ['{"resultId":2,"raceId":1,"driverId":2}'] * conflict
    lines = (
        ['{"resultId":1,"raceId":1,"driverId":1}'] * 2 + null_key_lines + conflict_lines
    )
    file = tmp_path / str(DAY_1) / "results.json"
    file.parent.mkdir()
    file.write_text("\n".join(lines))

    report = load_feed(
        warehouse, LandingZone(spark, str(tmp_path)), RESULTS, "supplier", DAY_1
    )
    assert report == LoadReport("results", DAY_1, len(lines), len(lines) - 2, 1)
    expected = [(line, "null_key") for line in null_key_lines] + [
        (line, "conflicting_key") for line in conflict_lines
    ]
    assert_same_rows(
        warehouse.quarantine(RESULTS).read().select("source_line", "reason"), expected
    )


def test_reloading_repaired_file_clears_quarantined_rows(spark, warehouse, tmp_path):
    file = tmp_path / str(DAY_1) / "results.json"
    file.parent.mkdir()
    landing_zone = LandingZone(spark, str(tmp_path))

    # The truncated line is synthetic test data.
    file.write_text('{"resultId":1,"raceId":1')
    load_delivery(warehouse, landing_zone, "supplier", DAY_1)
    assert to_multiset(warehouse.quarantine(RESULTS).read().select("source_line")) == {
        ('{"resultId":1,"raceId":1',): 1
    }

    file.write_text('{"resultId":1,"raceId":1}')
    load_delivery(warehouse, landing_zone, "supplier", DAY_1)
    assert warehouse.quarantine(RESULTS).read().isEmpty()
    assert warehouse.read("results").count() == 1


def test_missing_delivery_raises_without_truncating_tables(spark, warehouse, tmp_path):
    archive = Archive(
        spark, write_archive(tmp_path, **make_full_feeds(DAY_1, {1: 2020}))
    )
    load_feed(warehouse, archive, RACES, "supplier", DAY_1)
    with pytest.raises(FileNotFoundError):
        load_delivery(warehouse, archive, "supplier", DAY_2)
    with pytest.raises(FileNotFoundError):
        load_feed(warehouse, archive, RACES, "supplier", DAY_2)
    assert warehouse.read("races").count() == 1


def test_driver_register_upsert_retains_absent_drivers_and_sets_update_date(
    spark, database
):
    def make_drivers_df(*drivers):
        rows = [
            {"driver_id": driver_id, "name": surname and {"surname": surname}}
            for driver_id, surname in drivers
        ]
        return create_df(spark, DRIVERS.record_schema, rows)

    register = DriverRegister(database, Blocks("driver_id", 2, 1))
    register.merge_delivery(make_drivers_df((1, "Lee"), (2, "Roe"), (2, "Roe")), DAY_1)
    register.merge_delivery(make_drivers_df((2, None), (3, "Poe")), DAY_2)
    expected = [
        (1, "Lee", DAY_1, None),
        (2, None, DAY_1, DAY_2),
        (3, "Poe", DAY_2, None),
    ]
    assert_same_rows(register.table.read().drop("dob", "forename"), expected)
