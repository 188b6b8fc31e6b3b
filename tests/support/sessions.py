"""Spark sessions for the tests."""

from pitwall.runtime.session import build_session

# Exercise large-input code paths on small data by disabling auto-broadcast joins and single-task ranking.
# The time zone is chosen so that midnight UTC falls on a different local date.
CLUSTER_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.pitwall.maxWindowRows": "-1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def start_session(base_dir):
    settings = {
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, so startup overhead outweighs execution time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def create_isolated_session(spark, settings):
    """Create a new session with config overrides, leaving the shared session unchanged."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session
