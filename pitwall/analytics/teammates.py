"""Connected components of the teammate graph. Drivers are only comparable within a component."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.components import connected_components
from pitwall.operators.joins import lookup_join
from pitwall.runtime.scratch import materialize

_RACE_TEAM_KEYS = ("race_id", "constructor_id")


def find_teammate_components(latest_results: DataFrame) -> DataFrame:
    """Label each driver with their component's id (its minimum driver id) and size.

    Within each race and team, every driver gets an edge to the driver with the lowest id. This gives
    the same components as connecting all pairs, with only one edge per result.
    """
    entries = materialize(latest_results.select(*_RACE_TEAM_KEYS, "driver_id"))
    min_driver_ids = entries.groupBy(*_RACE_TEAM_KEYS).agg(
        F.min("driver_id").alias("first_driver_id")
    )
    edges = lookup_join(entries, min_driver_ids, _RACE_TEAM_KEYS).select(
        "driver_id", "first_driver_id"
    )
    components = connected_components(entries.select("driver_id").distinct(), edges)
    return components.selectExpr(
        "node AS driver_id", "component AS group_id", "size AS group_size"
    )
