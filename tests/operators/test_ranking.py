import random
from statistics import median

import pytest

from pitwall.operators.ranking import (
    ascending,
    descending,
    median_per_group,
    top_with_ties,
    with_rank,
    with_row_number,
)
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df, get_physical_plan
from tests.support.sessions import CLUSTER_SCALE_SETTINGS, create_isolated_session

SCHEMA = "id INT, season INT, points INT, wins INT"


@pytest.fixture(scope="module")
def entries():
    """Return rows skewed towards one season, with many ties."""
    rng = random.Random(3)
    seasons = [2020] * 6 + [2019, 2021, None]
    points = [0] * 20 + [None, *range(-5, 60)]
    rows = [
        (id, rng.choice(seasons), rng.choice(points), rng.randrange(3))
        for id in range(400)
    ]
    return [
        *rows,
        (400, 1950, 7, 0),
        (401, 1951, None, 0),
        (402, 1952, 2**31 - 1, 0),
        (403, 1952, 2**31 - 2, 0),
    ]


def ranking_key(row):
    return row[2] is not None, row[2] or 0, row[3]


@pytest.mark.parametrize("group", [["season"], []])
def test_rank_is_one_plus_count_of_higher_ranked_rows(any_scale, entries, group):
    ranked_df = with_rank(
        create_df(any_scale, SCHEMA, entries),
        group,
        [descending("points"), descending("wins")],
    )
    expected = [
        (
            *row,
            1
            + sum(
                ranking_key(other) > ranking_key(row)
                for other in entries
                if not group or other[1] == row[1]
            ),
        )
        for row in entries
    ]
    assert_same_rows(ranked_df, expected)


def test_row_number_supports_mixed_sort_directions(any_scale, entries):
    order = [ascending("season"), descending("points"), ascending("id")]
    sorted_rows = sorted(
        entries, key=lambda row: (row[1] or 0, row[2] is None, -(row[2] or 0), row[0])
    )
    expected = [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)]
    assert_same_rows(
        with_row_number(create_df(any_scale, SCHEMA, entries), order, "place"), expected
    )


def test_rank_handles_special_float_values(any_scale):
    values = [float("nan"), float("nan"), float("inf"), 0.0, -0.0, None]
    ranked_df = with_rank(
        create_df(any_scale, "points DOUBLE", zip(values)), [], [descending("points")]
    )
    assert_same_rows(ranked_df, list(zip(values, [1, 1, 3, 4, 4, 6])))


def test_rank_handles_empty_input(any_scale):
    assert with_rank(
        create_df(any_scale, SCHEMA, []), ["season"], [descending("points")]
    ).isEmpty()


def test_rank_windows_are_partitioned_by_range_at_scale(spark, entries):
    ranked_df = with_rank(
        create_df(
            create_isolated_session(spark, CLUSTER_SCALE_SETTINGS), SCHEMA, entries
        ),
        ["season"],
        [descending("points")],
    )
    windows = [
        line for line in get_physical_plan(ranked_df).splitlines() if "Window [" in line
    ]
    assert windows and all("_range" in window for window in windows)


@pytest.mark.parametrize(
    ("count", "expected"), [(1, [9]), (2, [9, 7, 7]), (3, [9, 7, 7]), (9, [9, 7, 7, 1])]
)
def test_top_n_includes_ties(spark, count, expected):
    df = create_df(spark, "points INT", zip([7, 1, None, 9, 7]))
    assert_same_rows(top_with_ties(df, "points", count), list(zip(expected)))


def test_median_is_exact(any_scale, entries):
    seasons = {row[1] for row in entries}
    points = {
        season: [row[2] for row in entries if row[1] == season and row[2] is not None]
        for season in seasons
    }
    expected = [
        (season, len(values), min(values), median(values))
        for season, values in points.items()
        if values
    ]
    assert_same_rows(
        median_per_group(create_df(any_scale, SCHEMA, entries), ["season"], "points"),
        expected,
    )
