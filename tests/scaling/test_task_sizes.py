import pytest
from pyspark.sql import functions as F

from pitwall.runtime.measures import compute_metrics, write_with_metrics
from tests.support.frames import list_data_files
from tests.support.sessions import create_isolated_session

SCAN = "spark.sql.files.maxPartitionBytes"
SHUFFLE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_write_lowers_only_default_partition_sizes_and_restores_them_on_failure(spark):
    session = create_isolated_session(spark, {SHUFFLE: "256m"})
    observed_sizes = []

    def failing_write(_):
        compute_metrics(session.range(1), total=F.count("*"))
        observed_sizes.extend(map(session.conf.get, (SCAN, SHUFFLE)))
        raise OSError("failed on purpose")

    with pytest.raises(OSError, match="failed on purpose"):
        write_with_metrics(failing_write, session.range(1), {"rows": F.count("*")})
    assert observed_sizes == ["16m", "256m"]
    assert [session.conf.get(key, None) for key in (SCAN, SHUFFLE)] == [None, "256m"]


@pytest.mark.parametrize("partition_by", [[], ["season"]])
def test_tables_use_zstd_compression(spark, database, partition_by):
    table = database.table("laps", partition_by=partition_by).create(
        spark.range(3).selectExpr("id", "1 AS season")
    )
    assert {file.suffixes[-2] for file in list_data_files(table)} == {".zstd"}
