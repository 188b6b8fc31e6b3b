from pyspark.sql import functions as F

from pitwall.operators.joins import lookup_join
from pitwall.runtime import tasks
from pitwall.warehouse import publish
from tests.scaling.published import RACES
from tests.support.frames import get_physical_plan
from tests.support.sessions import create_isolated_session

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_skewed_join_partition_is_split_when_it_exceeds_task_size(cluster):
    # Use a synthetic payload that does not compress: about 50 MB for the skewed team key.
    payload = F.concat(
        *(F.sha2(F.expr(f"STRING(id * 8 + {part})"), 512) for part in range(8))
    )
    results_df = cluster.range(60_000, numPartitions=8).select(
        F.expr("IF(id % 6 = 0, id, 0) AS team"), payload.alias("text")
    )
    teams_df = cluster.range(60_000).selectExpr("id AS team")
    with tasks.use_small_tasks(cluster), tasks.scale_shuffle_partitions(
        cluster, 60_000
    ):
        summary_df = lookup_join(results_df, teams_df, ["team"]).agg(
            F.sum(F.length("text"))
        )
        assert summary_df.collect()[0][0] == 60_000 * 1024
    assert "skew=true" in get_physical_plan(summary_df)


def test_shuffle_partitions_use_largest_active_request_unless_configured(cluster):
    with tasks.scale_shuffle_partitions(cluster, 1_000_000):
        with tasks.scale_shuffle_partitions(
            cluster, 5_000_000
        ), tasks.scale_shuffle_partitions(cluster, 900_000):
            assert cluster.conf.get(INITIAL_PARTITIONS_KEY) == "50"
        assert cluster.conf.get(INITIAL_PARTITIONS_KEY) == "10"
    assert cluster.conf.get(INITIAL_PARTITIONS_KEY, None) is None

    configured_session = create_isolated_session(cluster, {INITIAL_PARTITIONS_KEY: "7"})
    with tasks.scale_shuffle_partitions(configured_session, 5_000_000):
        assert configured_session.conf.get(INITIAL_PARTITIONS_KEY) == "7"
