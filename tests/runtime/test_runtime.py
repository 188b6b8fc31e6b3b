from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pitwall.runtime import files
from pitwall.runtime.concurrency import run_concurrently
from pitwall.runtime.frames import create_literal_df
from pitwall.runtime.scratch import (
    iterate,
    materialize,
    create_scratch_folder,
    get_scratch_root,
    scratch_scope,
)
from pitwall.tables.catalog import Database
from pitwall.warehouse.layers import Warehouse
from tests.support.compare import assert_same_rows
from tests.support.frames import local_path


def make_cluster_session_stub(settings):
    """Return a SparkSession stub with the given settings and a fake cluster master."""
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_root_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(
            make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session_stub({}))


def test_materialize_computes_once_and_writes_under_scratch_root(spark):
    materialized_df = materialize(
        spark.range(5).select(F.expr("uuid()").alias("token"))
    )
    assert_same_rows(materialized_df, materialized_df.collect())
    assert all(
        files.is_within(spark, path, get_scratch_root(spark))
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_folders_on_failure(spark):
    outer = local_path(create_scratch_folder(spark, "outer"))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        inner = local_path(create_scratch_folder(spark, "inner"))
        raise ZeroDivisionError
    assert outer.exists() and not inner.exists()


def test_scratch_scope_drops_databases_created_by_concurrent_jobs(spark):
    with scratch_scope():
        databases = run_concurrently(
            spark,
            [
                lambda: Database.scratch(spark),
                lambda: Warehouse.scratch(spark).processed,
            ],
        )
    assert not any(
        database.exists() or local_path(database.location).exists()
        for database in databases
    )


def test_iterate_cleans_up_intermediate_states(spark):
    def count_folders():
        return len(files.list_names(spark, get_scratch_root(spark)))

    def double_ids(state_df):
        folder_counts.append(count_folders() - initial_count)
        return state_df.selectExpr("id * 2 AS id") if len(folder_counts) < 4 else None

    folder_counts, initial_count = [], count_folders()
    assert_same_rows(iterate(spark.range(1, 3), double_ids), [(8,), (16,)])
    assert folder_counts == [1, 2, 2, 2] and count_folders() == initial_count + 1


def test_is_within_excludes_sibling_with_same_prefix(spark):
    assert files.is_within(spark, "/data/layer/table", "file:///data/layer/")
    assert not files.is_within(spark, "/data/layer_old", "/data/layer")


def test_literal_df_applies_schema_with_and_without_rows(spark):
    rows = [(1, None, date(2021, 3, 21)), (None, "x", None)]
    schema = "id BIGINT, name STRING, day DATE"
    assert_same_rows(create_literal_df(spark, schema, rows), rows)
    assert create_literal_df(spark, schema).dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("day", "date"),
    ]
    assert create_literal_df(spark, schema).isEmpty()


def test_concurrent_jobs_inherit_scheduler_pool_and_finish_before_error_is_raised(
    spark,
):
    sc, observed_pools = spark.sparkContext, []

    def record_pool():
        observed_pools.append(sc.getLocalProperty("spark.scheduler.pool"))

    sc.setLocalProperty("spark.scheduler.pool", "loads")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, [lambda: 1 / 0, record_pool])
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert observed_pools == ["loads"]
