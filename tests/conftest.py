import pytest

from pitwall.tables.catalog import Database
from pitwall.tables.layout import Blocks
from pitwall.warehouse.layers import Warehouse
from tests.support.sessions import (
    CLUSTER_SCALE_SETTINGS,
    create_isolated_session,
    start_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(params=["small", "cluster-scale"])
def any_scale(request, spark):
    """A Spark session, parametrized to run with and without small-data optimizations."""
    return (
        spark
        if request.param == "small"
        else create_isolated_session(spark, CLUSTER_SCALE_SETTINGS)
    )


@pytest.fixture
def database(spark):
    return Database.scratch(spark)


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, Blocks("race_id", count=4, width=2))
