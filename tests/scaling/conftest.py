import pytest

from tests.support.sessions import CLUSTER_SCALE_SETTINGS, create_isolated_session


@pytest.fixture
def cluster(spark):
    return create_isolated_session(spark, CLUSTER_SCALE_SETTINGS)


@pytest.fixture
def laps(cluster):
    """Return a DataFrame of 200 races with 100 laps each."""
    return cluster.range(20_000).selectExpr(
        "id DIV 100 AS race", "id % 100 AS lap", "90 AS seconds"
    )
