from pitwall.tables.layout import Layout
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df


def test_partition_predicate_is_exact_and_compact(spark):
    partitions = [
        (day, block, part)
        for day in (1, 2, None)
        for block in (None, *range(60))
        for part in (0, 1)
    ]
    selected = [
        (day, block, part)
        for day, block, part in partitions
        if day != 2 and (part == 0 or block == 7)
    ]
    condition = Layout(["day", "block", "part"]).selects(selected)
    assert_same_rows(
        create_df(spark, "day INT, block INT, part INT", partitions).filter(condition),
        selected,
    )
    assert str(condition).count("part") == 2
