"""Compare results as multisets of rows, and run jobs and their reference SQL against an archive."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import duckdb

from tests.support.archives import TABLE_NAMES
from tests.support.sessions import create_isolated_session

MAX_CONCURRENT_JOBS = 6


def to_multiset(rows):
    """Count occurrences of each normalized row in a DataFrame, an Arrow table or a list of tuples or dictionaries."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if hasattr(rows, "to_pylist"):
        rows = rows.to_pylist()
    return Counter(
        tuple(map(_normalize_value, row.values() if isinstance(row, dict) else row))
        for row in rows
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} too many: {extra[:5]}; {len(missing)} missing: {missing[:5]}"


def query_archive(archive_dir, sql, before=date.max):
    """Run DuckDB SQL against views of the archive's tables, filtered to ``file_date < before``."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            connection.read_parquet(f"{archive_dir}/{name}.parquet").filter(
                f"file_date < '{before}'"
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


class JobRuns:
    """Results of jobs run against one archive. Jobs run concurrently because they are mostly idle on small inputs."""

    def __init__(self, spark, settings, archive_dir, jobs):
        self.archive_dir = archive_dir

        def run_job(job):
            return job(create_isolated_session(spark, settings), archive_dir).toArrow()

        with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
            self._runs = {job: pool.submit(run_job, job) for job in jobs}

    def __getitem__(self, job):
        return self._runs[job].result()

    def assert_matches(self, job, sql, timestamp_column=None):
        """Assert that the job's columns and rows match the SQL result. ``timestamp_column`` need only be non-null."""
        actual = self[job]
        expected = query_archive(self.archive_dir, sql)
        if timestamp_column:
            assert actual[timestamp_column].null_count == 0
            actual = actual.drop_columns(timestamp_column)
        assert actual.column_names == expected.column_names
        assert_same_rows(actual, expected)


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.14g}")
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value
