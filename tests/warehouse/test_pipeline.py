import pytest

from pitwall.analytics.dominance import RankingConfig
from pitwall.sources.archive import Archive
from pitwall.sources.export import land_records
from pitwall.sources.feeds import RESULTS
from pitwall.tables.layout import Blocks
from pitwall.warehouse import publish
from pitwall.warehouse.layers import TABLES, Warehouse
from pitwall.warehouse.pipeline import Pipeline
from pitwall.warehouse.reports import REPORTS, report
from tests.support.archives import (
    DAY_1,
    DAY_2,
    combine_deliveries,
    make_full_feeds,
    results,
    write_archive,
)
from tests.support.frames import list_data_files

SEASON_BY_RACE = {1: 2020, 2: 2020, 3: 2021, 4: 2021}

# Day 1: a tied season, a driver entered twice, half points and an unknown driver. Day 2: a correction and a new race.
CHAMPIONSHIP_DELIVERIES = combine_deliveries(
    make_full_feeds(DAY_1, SEASON_BY_RACE),
    results(
        DAY_1,
        (1, 1, 1, 1, 1, 25),
        (2, 1, 2, 1, 2, 18),
        (3, 1, 3, 2, 11, 0),
        (4, 1, 4, 2, None, 0),
    ),
    results(DAY_1, (5, 2, 2, 1, 1, 25), (6, 2, 1, 1, 2, 18), (7, 2, 1, 1, 9, 2)),
    results(DAY_1, (8, 3, 3, 2, 1, 12.5), (9, 3, 1, 1, 10, 0.5), (10, 3, 99, 1, 2, 9)),
    make_full_feeds(DAY_2, SEASON_BY_RACE),
    results(DAY_2, (9, 3, 1, 1, 3, 7.5), (11, 4, 1, 1, 2, 18), (12, 4, 3, 2, 1, 25)),
)

# Day 2 moves the only race to another season, its winner to another team, and its tenth-place finisher to eleventh.
SEASON_CHANGE_DELIVERIES = combine_deliveries(
    make_full_feeds(DAY_1, {1: 2019}),
    results(DAY_1, (1, 1, 1, 1, 1, 25), (2, 1, 2, 1, 10, 1)),
    make_full_feeds(DAY_2, {1: 2020}),
    results(DAY_2, (1, 1, 1, 2, 2, 18), (2, 1, 2, 1, 11, 0)),
)
STANDINGS_AFTER_SEASON_CHANGE = [(2020, "Team 2", 18, 0, 1), (2020, "Team 1", 0, 0, 2)]


def make_pipeline(warehouse, archive_dir, tables):
    return Pipeline(
        warehouse,
        Archive(warehouse.spark, write_archive(archive_dir, **tables)),
        "supplier",
    )


def list_warehouse_files(warehouse):
    return {file for name in TABLES for file in list_data_files(warehouse.table(name))}


@pytest.fixture(scope="module")
def championship(spark, tmp_path_factory):
    """Load both deliveries and return the pipeline along with the data files present after the first load."""
    warehouse = Warehouse.scratch(spark, Blocks("race_id", 4, 1))
    pipeline = make_pipeline(
        warehouse, tmp_path_factory.mktemp("championship"), CHAMPIONSHIP_DELIVERIES
    )
    pipeline.run(before=DAY_2)
    initial_files = list_warehouse_files(warehouse)
    pipeline.run()
    return pipeline, initial_files


def test_unchanged_season_partitions_are_not_rewritten(championship):
    pipeline, initial_files = championship
    files_2020 = {
        file
        for file in initial_files
        if "_presentation" in str(file) and "race_year=2020" in str(file)
    }
    assert len(files_2020) >= 4 and files_2020 < list_warehouse_files(
        pipeline.warehouse
    )


def test_rerunning_completed_pipeline_is_noop(championship):
    pipeline, _ = championship
    files_before = list_warehouse_files(pipeline.warehouse)
    assert pipeline.run() == []
    assert list_warehouse_files(pipeline.warehouse) == files_before


@pytest.mark.parametrize("name", REPORTS)
def test_reports_return_expected_row_counts(championship, name):
    expected_counts = {
        "table-sizes": 12,
        "loads": 10,
        "race-profile": 4,
        "season-profile": 3,
    }
    assert report(championship[0].warehouse, name).count() == expected_counts.get(
        name, 0
    )


def test_rebuild_raises_if_data_would_be_lost(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="would be dropped"):
        Pipeline(
            warehouse,
            Archive(spark, f"{warehouse.processed.location}/landing"),
            "supplier",
        ).rebuild()
    with pytest.raises(FileNotFoundError):
        make_pipeline(warehouse, tmp_path, {}).rebuild()
