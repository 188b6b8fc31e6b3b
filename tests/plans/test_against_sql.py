"""Test that job outputs match their reference SQL queries."""

import inspect
import pkgutil
from importlib import import_module

import numpy as np
import pytest

from pitwall import plans
from pitwall.plans import dominance, drivers, quality, versions
from pitwall.sources.feeds import FEEDS
from tests.plans.jobs import (
    ALL_JOBS,
    JOBS_WITH_SQL,
    JOBS_WITH_SQL_AND_TIMESTAMP,
    JOBS_WITH_SQL_AND_TOLERANCE,
)
from tests.support.compare import query_archive

SORT_KEYS_BY_JOB = {
    dominance.dominant_drivers: ["-avg_points"],
    dominance.dominant_teams: ["-avg_points"],
    dominance.dominant_teams_era: ["-avg_points"],
    dominance.top_driver_trend: ["-avg_points"],
    dominance.top_team_trend: ["race_year", "-avg_points"],
    drivers.drivers_by_nationality_and_birth: ["date_of_birth"],
    drivers.driver_age_rank: ["nationality", "age_rank"],
    drivers.sorted_driver_list: ["list_position"],
    drivers.nationality_number_counts: ["nationality"],
    quality.landing_profile: ["file_date", "-race_id"],
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, job):
    runs.assert_matches(job, JOBS_WITH_SQL[job])


@pytest.mark.parametrize("job", JOBS_WITH_SQL_AND_TIMESTAMP)
def test_timestamped_job_matches_reference_sql(runs, job):
    runs.assert_matches(job, *JOBS_WITH_SQL_AND_TIMESTAMP[job])


@pytest.mark.parametrize("job", JOBS_WITH_SQL_AND_TOLERANCE)
def test_job_matches_reference_sql_within_tolerance(runs, job):
    actual = runs[job]
    expected = query_archive(runs.archive_dir, JOBS_WITH_SQL_AND_TOLERANCE[job])
    order = [(name, "ascending") for name in expected.column_names]
    assert actual.column_names == expected.column_names
    for actual_col, expected_col in zip(
        actual.sort_by(order).columns, expected.sort_by(order).columns
    ):
        assert actual_col.is_null() == expected_col.is_null()
        is_close = actual_col.type == "double" and np.allclose(
            actual_col.drop_null(), expected_col.drop_null(), 1e-9, 1e-6
        )
        assert is_close or actual_col == expected_col


@pytest.mark.parametrize("job", SORT_KEYS_BY_JOB)
def test_report_is_sorted_with_nulls_lowest(runs, job):
    rows = expected = (
        runs[job].select([key.lstrip("-") for key in SORT_KEYS_BY_JOB[job]]).to_pylist()
    )
    for key in reversed(SORT_KEYS_BY_JOB[job]):
        column = key.lstrip("-")
        expected = sorted(
            expected,
            key=lambda row: (row[column] is not None, row[column]),
            reverse=key != column,
        )
    assert rows == expected


def test_convert_to_versioned_uses_one_timestamp_per_source(runs):
    timestamps = {
        (row["source"], row["changed_at"])
        for row in runs[versions.convert_to_versioned].to_pylist()
    }
    assert len(timestamps) == len({source for source, _ in timestamps})


def test_every_job_is_tested():
    modules = [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    jobs = {
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "archive_dir" in inspect.signature(function).parameters
    }
    assert jobs == set(ALL_JOBS)
