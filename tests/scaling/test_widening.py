import re

from pitwall.runtime.scratch import materialize
from pitwall.warehouse.layers import TABLES
from pitwall.warehouse.rules import enrich_results
from tests.support.archives import DAY_1
from tests.support.frames import create_df, get_physical_plan


def test_enrich_results_joins_race_details_last(cluster):
    table_names = ("results", "races", "circuits", "drivers", "constructors")
    tables = (
        materialize(create_df(cluster, TABLES[name], [{"file_date": DAY_1}]))
        for name in table_names
    )
    reversed_join_keys = re.findall(
        r"SortMergeJoin \[coalesce\((\w+)#", get_physical_plan(enrich_results(*tables))
    )
    assert reversed_join_keys[:3] == ["race_id", "driver_id", "constructor_id"]
