from pitwall.sources.feeds import LAP_TIMES
from pitwall.streaming.laps import LapTotalsSink
from pitwall.tables.catalog import Database
from pitwall.tables.layout import Blocks
from tests.support.archives import DAY_1, DAY_2
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df
from tests.support.work import work_done


def test_recomputing_totals_shuffles_stored_laps_once(cluster):
    def create_batch(file_date, lap_count, milliseconds):
        rows = [
            (race, 1, lap, 1, None, milliseconds, file_date)
            for race in range(20)
            for lap in range(lap_count)
        ]
        return create_df(cluster, LAP_TIMES.record_schema, rows)

    sink = LapTotalsSink(Database.scratch(cluster), Blocks("race_id", 2, 10))
    sink(create_batch(DAY_1, 100, 90), 0)
    with work_done(cluster) as metrics:
        sink(create_batch(DAY_2, 1, 80), 1)
    assert_same_rows(
        sink.table.read(), [(race, 1, 100, 99, 1, 8990, 80) for race in range(20)]
    )
    assert 0 < metrics["rows_shuffled"] < 3000
