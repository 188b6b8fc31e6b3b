"""Tests for the landing zone. All files and malformed records are synthetic."""

import pytest

from pitwall.sources import export
from pitwall.sources.archive import LANDING_FILES_SCHEMA, Archive
from pitwall.sources.feeds import FEEDS, LAP_TIMES, PIT_STOPS, RACES, RESULTS
from pitwall.sources.landing import DirectoryLayout, LandingZone
from tests.support.archives import DAY_1, DAY_2, DAY_3, write_edge_case_archive
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return Archive(spark, write_edge_case_archive(tmp_path_factory.mktemp("archive")))


@pytest.fixture
def zone(spark, tmp_path):
    """Create a landing zone with supplier-style dated folders under a root path containing a date and a space."""
    files = {
        "2021-03-21/races.csv": '\r\nid,season\r\n1,2020,1,1,"Cup, Final",2020-02-30,\\N\r\n2,"open\r\n3,n/a',
        "2021-03-21/lap_times/a_2020-01-01.csv": "1,1,1\n",
        "2021-03-21/lap_times/b.csv": "1,1,2\n",
        "2021-03-28/lap_times/a.csv": "1,1,3\n",
        "2021-03-28/results.json": '{"resultId":1}\n{"resultId":2\n[{"resultId":3},{"resultId":4}]\n{"resultId":5} x\n',
        "notes/lap_times/a.csv": "9,9,9\n",
    }
    root = tmp_path / "since 1999-01-01"
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return LandingZone(spark, str(root))


def test_deliveries_lists_dated_folders_containing_feed(zone):
    assert [zone.deliveries(feed) for feed in (LAP_TIMES, RACES, PIT_STOPS)] == [
        [DAY_1, DAY_2],
        [DAY_1],
        [],
    ]


def test_reads_one_or_all_deliveries(zone):
    assert_same_rows(
        zone.read(LAP_TIMES).select("lap", "file_date"),
        [(1, DAY_1), (2, DAY_1), (3, DAY_2)],
    )
    assert_same_rows(
        zone.read(LAP_TIMES, DAY_2).select("lap", "file_date"), [(3, DAY_2)]
    )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_missing_delivery_returns_empty_df_with_feed_schema(zone, feed):
    empty_df = zone.read(feed, DAY_3)
    assert empty_df.schema.simpleString() == feed.record_schema.simpleString()
    assert empty_df.isEmpty()


def test_unclosed_quote_affects_only_one_line(zone):
    races_df = zone.read(RACES).select("race_id", "year", "name", "date", "time")
    assert_same_rows(
        races_df,
        [(1, 2020, "Cup, Final", None, "\\N"), (2, *[None] * 4), (3, *[None] * 4)],
    )


def test_malformed_records_include_source_file_and_line(zone):
    malformed_records = (
        zone.read(RESULTS, DAY_2, origin=True).filter("result_id IS NULL").collect()
    )
    assert len(malformed_records) == 3 and '{"resultId":2' in [
        record.source_line for record in malformed_records
    ]
    assert all(
        record.source_file.endswith("2021-03-28/results.json")
        for record in malformed_records
    )


def test_json_array_file_parses_fully_or_as_one_malformed_record(spark, tmp_path):
    contents = [
        '\ufeff[{"raceId":1,"duration":21.500},{"raceId":"2","lap":3}]\r\n',
        "[ ]",
        " \n",
        '{"raceId":4}',
    ]
    contents += [
        '[{"raceId":5},{"raceId":6}] junk',
        '[{"raceId":7}]\n[{"raceId":8},{"raceId":9}]',
    ]
    folder = tmp_path / str(DAY_1) / PIT_STOPS.file_name
    folder.mkdir(parents=True)
    for index, content in enumerate(contents):
        (folder / f"{index}.json").write_bytes(content.encode())
    pit_stops_df = (
        LandingZone(spark, str(tmp_path))
        .read(PIT_STOPS)
        .select("race_id", "duration", "lap")
    )
    assert_same_rows(
        pit_stops_df, [(1, "21.500", None), (None, None, 3), *[(None, None, None)] * 3]
    )


def test_bare_carriage_return_is_not_a_line_separator(spark, tmp_path):
    (tmp_path / str(DAY_1)).mkdir()
    (tmp_path / str(DAY_1) / RACES.file_name).write_bytes(
        b"id\r\n1,2020,1,1,Cup\rFinal,2020-01-01\r\n2,2021\r\n"
    )
    (tmp_path / str(DAY_1) / RESULTS.file_name).write_bytes(
        b'{"resultId":1,\r"raceId":2}\r\n'
    )
    zone = LandingZone(spark, str(tmp_path))
    assert_same_rows(
        zone.read(RACES).select("year", "name"), [(2020, "Cup\rFinal"), (2021, None)]
    )
    assert_same_rows(zone.read(RESULTS).select("result_id", "race_id"), [(1, 2)])


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_landed_records_round_trip_losslessly(spark, archive, tmp_path, feed):
    zone = LandingZone(spark, str(tmp_path), DirectoryLayout.BY_FEED, lossless=True)
    export.land_records(zone, feed, archive.read(feed))
    assert zone.deliveries(feed) == archive.deliveries(feed)
    assert_same_rows(zone.read(feed), archive.read(feed))


def test_duplicate_records_respect_array_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(export, "RECORDS_PER_ARRAY", 10)
    zone = LandingZone(spark, str(tmp_path), DirectoryLayout.BY_FEED, lossless=True)
    duplicates_df = create_df(
        spark, PIT_STOPS.record_schema, [{"race_id": 1, "file_date": DAY_1}] * 95
    )
    export.land_records(zone, PIT_STOPS, duplicates_df)
    rows_per_file = [
        count
        for _, count in zone.read(PIT_STOPS, origin=True)
        .groupBy("source_file")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 95 and max(rows_per_file) <= 10


def test_concatenated_files_preserve_first_and_last_lines(spark, tmp_path):
    contents = ["\ufeff1,1,1", "", "\ufeff2,1,1\r\n", "3,1,1"]
    rows = [
        (file_id, "lap_times", content, DAY_1)
        for file_id, content in enumerate(contents)
    ]
    zone = LandingZone(spark, str(tmp_path), DirectoryLayout.BY_FEED)
    export.write_landing_files(
        zone, create_df(spark, LANDING_FILES_SCHEMA, rows).coalesce(1)
    )
    assert_same_rows(
        zone.read(LAP_TIMES).select("race_id", "lap"), [(1, 1), (2, 1), (3, 1)]
    )
