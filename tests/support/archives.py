"""Builders for test archives. All names and values are synthetic."""

import os
import random
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pitwall.sources.feeds import FEEDS
from tests.support.damaged_files import generate_malformed_files

DAY_1 = date(2021, 3, 21)
DAY_2 = date(2021, 3, 28)
DAY_3 = date(2021, 4, 11)
DAY_4 = date(2021, 4, 18)
DAYS = (DAY_1, DAY_2, DAY_3, DAY_4)
TABLE_NAMES = (*(feed.name for feed in FEEDS), "landing_files")

_LANDING_FILES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "feed": pa.string(),
        "content": pa.string(),
        "file_date": pa.date32(),
    }
)

# Strings that CSV and JSON readers and writers often mishandle.
EDGE_CASE_STRINGS = (
    "",
    " ",
    " pad ",
    "\\N",
    "a,b",
    'say "hi"',
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
)
EDGE_CASE_STRINGS += (
    "Straße",
    "😀",
    "ｚ",
    "\r",
    "\t",
    "nul\0",
    '"',
    "\ufeff",
    "\uffff",
    "\u2028",
)
# A DST transition, a date before the Unix epoch and a date in the Julian-Gregorian cutover gap.
EDGE_CASE_DATES = (date(2021, 3, 14), date(1969, 12, 31), date(1582, 10, 10))
EDGE_CASE_TIMES = (
    "14:00:00",
    "00:00:00",
    "23:59:59",
    "02:30:00",
    "24:00:00",
    "12:00:60",
    "14:00",
    "9:00:00",
    "14:00:00\n",
)


def sample_archive(scale):
    """Return the path of the generated sample archive for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_archive(folder, **tables):
    """Write an archive from lists of dictionaries. Missing fields are null and missing tables are empty."""
    folder.mkdir(exist_ok=True)
    schemas = {feed.name: to_arrow_schema(feed.dated_schema) for feed in FEEDS} | {
        "landing_files": _LANDING_FILES_SCHEMA
    }
    for name, schema in schemas.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_full_feeds(file_date, year_by_race, drivers=4, teams=2):
    """Build the four full-snapshot feeds for one delivery. ``year_by_race`` maps each race ID to its season."""
    names = (
        {"forename": "Driver", "surname": str(driver_id)}
        for driver_id in range(1, drivers + 1)
    )
    feeds = {
        "circuits": [{"circuitId": 1, "location": "Town"}],
        "races": [
            {"raceId": race_id, "year": year, "circuitId": 1}
            for race_id, year in year_by_race.items()
        ],
        "constructors": [
            {"constructorId": team_id, "name": f"Team {team_id}"}
            for team_id in range(1, teams + 1)
        ],
        "drivers": [
            {"driverId": driver_id, "name": name}
            for driver_id, name in enumerate(names, 1)
        ],
    }
    return {
        name: [{**row, "file_date": file_date} for row in rows]
        for name, rows in feeds.items()
    }


def results(file_date, *rows):
    """Build one delivery's results feed from (result ID, race ID, driver ID, constructor ID, position, points) rows."""
    fields = ("resultId", "raceId", "driverId", "constructorId", "position", "points")
    return {
        "results": [{**dict(zip(fields, row)), "file_date": file_date} for row in rows]
    }


def combine_deliveries(*deliveries):
    """Concatenate the rows of several deliveries by table."""
    return {
        name: [row for delivery in deliveries for row in delivery.get(name, [])]
        for name in TABLE_NAMES
    }


def write_edge_case_archive(folder, seed=7):
    """Write a randomized archive with a high rate of edge cases and data quality issues.

    Keys are duplicated and redelivered with corrections, any optional field can be null, races change season,
    names are not unique, entities are missing from some deliveries, and the third delivery has no circuits.
    """
    rng = random.Random(seed)
    race_ids = [-3, 2**62, *range(1, 170)]
    driver_ids = [2**40, *range(1, 14)]
    team_ids = range(1, 10)

    def pick_or_null(*values):
        return None if rng.random() < 0.06 else rng.choice(values)

    def pick_text(*common_values):
        return pick_or_null(*EDGE_CASE_STRINGS, *common_values * 12)

    def make_race_driver_key(candidate_race_ids=race_ids):
        return {
            "raceId": pick_or_null(*candidate_race_ids),
            "driverId": pick_or_null(*driver_ids),
        }

    def make_circuit(circuit_id):
        coords = {
            "lat": pick_or_null(0.1 + 0.2, -44.4192, 1e-7),
            "lng": pick_or_null(12.0, float("inf"), float("nan")),
        }
        text_fields = {
            field: pick_text()
            for field in ("circuitRef", "name", "location", "country", "url")
        }
        return {
            "circuitId": circuit_id,
            "alt": pick_or_null(-6, 0),
            **coords,
            **text_fields,
        }

    def make_race(race_id):
        seasons = (2010, 2011, 2014, 2018, 2019, 2020, 2021)
        year = (
            seasons[race_id % 7]
            if rng.random() < 0.85
            else pick_or_null(1999 - race_id % 5, *seasons)
        )
        start = {
            "date": pick_or_null(*EDGE_CASE_DATES),
            "time": pick_or_null(*EDGE_CASE_TIMES, "\\N", ""),
        }
        return {
            "raceId": race_id,
            "year": year,
            "round": pick_or_null(1, 5, 6),
            "circuitId": pick_or_null(*range(1, 9)),
            **start,
        } | {"name": pick_text("Cup")}

    def make_constructor(team_id):
        name = f"Team {team_id % 8}" if rng.random() < 0.8 else pick_text()
        return {
            "constructorId": team_id,
            "constructorRef": pick_text(),
            "name": name,
            "nationality": pick_text(),
        }

    def make_driver(driver_id):
        default_name = {"forename": "Ana", "surname": f"van Weiß{driver_id % 12}"}
        name = (
            default_name
            if rng.random() < 0.8
            else pick_or_null({"forename": pick_text(), "surname": pick_text()}, None)
        )
        details = {
            "dob": pick_or_null(
                date(1989, 12, 31), date(1990, 1, 1), date(2000, 2, 29)
            ),
            "number": pick_or_null(7, 7, 44),
        }
        text_fields = {
            "driverRef": pick_text("ana"),
            "code": pick_text("ANA"),
            "nationality": pick_text("British", "Indian", "british"),
        }
        return {"driverId": driver_id, "name": name, **details, **text_fields}

    def make_result(result_id):
        default_key = {
            "raceId": race_ids[result_id % len(race_ids)],
            "driverId": driver_ids[result_id // len(race_ids) % len(driver_ids)],
        }
        outcome = {
            "position": pick_or_null(*range(14)),
            "points": pick_or_null(0.0, 0.5, 1.0, 12.5, 25.0, -1.5, 2.0**31),
        }
        timing = {
            "laps": pick_or_null(2, 3),
            "milliseconds": pick_or_null(1, 2, 3, 4),
            "fastestLapSpeed": pick_or_null(171.3, float("nan")),
        }
        details = {
            "constructorId": pick_or_null(*team_ids),
            "grid": pick_or_null(*range(14)),
            "time": pick_text(),
            "statusId": pick_text("1"),
        }
        return {
            "resultId": result_id,
            **(default_key if rng.random() < 0.85 else make_race_driver_key()),
            **outcome,
            **timing,
            **details,
        }

    def make_qualifying(qualify_id):
        return {
            "qualifyId": qualify_id,
            **make_race_driver_key(race_ids[:12]),
            "position": pick_or_null(1, 2, 3),
            "q1": pick_text(),
            "q3": pick_text(),
        }

    def make_timing_record(**fields):
        return {
            "raceId": rng.choice(race_ids[:8]),
            "driverId": pick_or_null(*driver_ids),
            "milliseconds": pick_or_null(1, 1, 2),
            **fields,
        }

    def sample_ids(ids, fraction):
        return [record_id for record_id in ids if rng.random() < fraction]

    def make_delivery(file_date):
        fraction = 0.9 if file_date == DAY_1 else 0.3
        feeds = {
            "circuits": (
                []
                if file_date == DAY_3
                else map(make_circuit, sample_ids(range(1, 25), 0.9))
            ),
            "races": map(make_race, sample_ids(race_ids, 0.95)),
            "constructors": map(make_constructor, sample_ids(team_ids, 0.95)),
            "drivers": map(make_driver, sample_ids(driver_ids, 0.85)),
            "results": map(make_result, sample_ids(range(2600), fraction)),
            "qualifying": map(make_qualifying, sample_ids(range(200), fraction)),
            "lap_times": [
                make_timing_record(
                    lap=pick_or_null(1, 2, 3),
                    position=pick_or_null(1, 2),
                    time=pick_text("1:01"),
                )
                for _ in range(300)
            ],
            "pit_stops": [
                make_timing_record(
                    stop=pick_or_null("1", "01", " 1", ""), duration=pick_text("8.110")
                )
                for _ in range(300)
            ],
        }
        repeat_counts = (1,) * 8 + (2, 3)
        return {
            name: [
                {**row, "file_date": file_date}
                for row in rows
                for _ in range(rng.choice(repeat_counts))
            ]
            for name, rows in feeds.items()
        }

    return write_archive(
        folder,
        **combine_deliveries(
            *map(make_delivery, DAYS),
            {"landing_files": generate_malformed_files(rng, DAYS[:3])},
        ),
    )
