"""Storage and write patterns other than the warehouse's upserts. Each job returns rows read back from storage."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.analytics.seasons import filter_by_season
from pitwall.functions.scoring import finish_score, is_top_ten
from pitwall.plans.workspace import race_blocks
from pitwall.runtime.scratch import materialize, create_scratch_folder
from pitwall.sources.archive import Archive
from pitwall.sources.feeds import ENTRY_KEY, FILE_DATE, LAP_TIMES, QUALIFYING, RESULTS
from pitwall.tables import changes, views
from pitwall.tables.catalog import Database, Table
from pitwall.tables.layout import Blocks
from pitwall.warehouse.direct import DirectTables
from pitwall.warehouse.race_replacement import RaceReplacement

SEASON_SHEET_COLUMNS = (
    *ENTRY_KEY,
    "race_name",
    "circuit_location",
    "driver_name",
    "team",
    "grid",
    "points",
    "position",
)
EXTRACT_SCHEMA = """
    race_year INT, race_name STRING, driver_name STRING, team STRING, grid INT, points FLOAT, position INT
"""


def overwrite_race_partitions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load lap times, overwriting all rows for the races in each delivery and leaving other races unchanged."""
    archive = Archive(spark, archive_dir)
    partition_by = [FILE_DATE, race_blocks(archive, LAP_TIMES)]
    table = Database.scratch(spark).table(
        "lap_times", LAP_TIMES.record_schema, partition_by
    )
    for file_date in archive.deliveries(LAP_TIMES):
        changes.replace_groups(table, archive.read(LAP_TIMES, file_date), ["race_id"])
    return table.read()


def drop_and_append_races(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load results by dropping each delivered race and appending the delivery; return affected row counts per race."""
    archive = Archive(spark, archive_dir)
    loader = RaceReplacement(
        Database.scratch(spark), RESULTS, race_blocks(archive, RESULTS)
    )
    for file_date in archive.deliveries(RESULTS):
        loader.load(archive, file_date)
    return loader.effects()


def insert_missing_qualifying(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load qualifying with an insert-only merge: late-arriving rows are inserted and corrections are ignored."""
    archive = Archive(spark, archive_dir)
    partition_by = [race_blocks(archive, QUALIFYING)]
    table = Database.scratch(spark).table(
        "qualifying", QUALIFYING.record_schema, partition_by
    )
    for file_date in archive.deliveries(QUALIFYING):
        delivery_df = (
            archive.read(QUALIFYING, file_date).filter(QUALIFYING.has_keys()).distinct()
        )
        changes.insert_missing(table, delivery_df, QUALIFYING.merge_key)
    return table.read()


def partition_results_by_constructor(
    spark: SparkSession, archive_dir: str
) -> DataFrame:
    """Write all delivered results with each constructor's rows in one partition and return totals per constructor."""
    results_df = Archive(spark, archive_dir).read(RESULTS)
    table = Database.scratch(spark).table(
        "results", partition_by=[Blocks.fitted_to(results_df, "constructor_id")]
    )
    table.replace(results_df)
    by_constructor = table.read().groupBy("constructor_id")
    return by_constructor.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("race_id").alias("races"),
        F.sum("points").alias("total_points"),
    )


def external_results_table(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Publish results as an external table and count rows by table name, then by path after dropping the table."""
    results_df = Archive(spark, archive_dir).read(RESULTS)
    output_path = f"{create_scratch_folder(spark, 'export')}/results"
    results_df.write.partitionBy(FILE_DATE).parquet(output_path)

    def count_by_delivery_and_status(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(FILE_DATE, "status_id").agg(F.count("*").alias(count_column))

    table = Database.scratch(spark).table(
        "results", results_df.schema, [FILE_DATE], output_path
    )
    table_counts_df = materialize(
        count_by_delivery_and_status(table.read(), "rows_by_name")
    )
    table.drop()
    path_counts_df = count_by_delivery_and_status(
        spark.read.schema(results_df.schema).parquet(output_path), "rows_by_path"
    )

    grouped_counts = table_counts_df.unionByName(
        path_counts_df, allowMissingColumns=True
    ).groupBy(FILE_DATE, "status_id")
    return grouped_counts.agg(
        *(
            F.zeroifnull(F.max(name)).alias(name)
            for name in ("rows_by_name", "rows_by_path")
        )
    )


def managed_season_table(
    spark: SparkSession, archive_dir: str, season: int = 2020
) -> DataFrame:
    """Create a single-season table from a managed staging table of race results, then drop the staging table."""
    database = Database.scratch(spark)
    race_results_df = (
        DirectTables(spark, archive_dir)
        .race_results()
        .select("race_year", *SEASON_SHEET_COLUMNS)
    )
    staging_table = database.table("race_results").create(race_results_df)
    season_df = filter_by_season(staging_table.read(), season).select(
        *SEASON_SHEET_COLUMNS
    )
    season_table = database.table(f"race_results_{season}").create(
        season_df, keep_existing=True
    )
    staging_table.drop()
    return season_table.read()


def append_to_typed_table(
    spark: SparkSession, archive_dir: str, season: int = 2020
) -> DataFrame:
    """Append one season, then all race results, to an external table with an explicit schema. Duplicates are kept."""
    table = Database.scratch(spark).table(
        "extract", EXTRACT_SCHEMA, location=create_scratch_folder(spark, "export")
    )
    race_results_df = materialize(
        DirectTables(spark, archive_dir).race_results().select(*table.read().columns)
    )
    table.append(filter_by_season(race_results_df, season))
    table.append(race_results_df)
    return table.read()


def rescore_top_ten(
    spark: SparkSession, archive_dir: str, winner_points: tuple[int, ...] = (20, 10)
) -> DataFrame:
    """Update stored top-ten results with each points scale in turn, where a scale is defined by the winner's points."""
    table = _create_results_table(spark, archive_dir)
    for points in winner_points:
        changes.update_where(
            table, is_top_ten(), {"points": finish_score(winner=points)}
        )
    return table.read()


def delete_unscored_results(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Delete stored results outside the top ten, then those with zero points."""
    table = _create_results_table(spark, archive_dir)
    changes.delete_where(table, ~is_top_ten())
    changes.delete_where(table, "points = 0")
    return table.read()


def season_views(
    spark: SparkSession, archive_dir: str, season: int = 2020
) -> DataFrame:
    """Query 2018, 2019 and 2014 via temp, global temp and permanent views, and ``season`` via a bound parameter."""
    database = Database.scratch(spark)
    columns = (
        "race_year",
        "race_id",
        "driver_id",
        "driver_name",
        "team",
        "points",
        "position",
    )
    table = database.table("race_results").create(
        DirectTables(spark, archive_dir).race_results().select(*columns)
    )
    query_prefix = f"SELECT * FROM {table.name} WHERE race_year ="
    dfs_by_source = {
        "session_view": views.session_view_of_sql(
            spark, "race_results_2018", f"{query_prefix} :year", {"year": 2018}
        ),
        "global_view": views.application_view(
            filter_by_season(table.read(), 2019), "race_results_2019"
        ),
        "permanent_view": views.catalog_view(
            database, "race_results_2014", f"{query_prefix} 2014"
        ),
        "parameter": views.rows_with_value(table, "race_year", season),
    }
    labelled_dfs = (
        df.select(F.lit(source).alias("source"), *columns)
        for source, df in dfs_by_source.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def _create_results_table(spark: SparkSession, archive_dir: str) -> Table:
    tables = DirectTables(spark, archive_dir)
    columns = (
        "result_id",
        "race_id",
        "driver_id",
        "constructor_id",
        "position",
        "points",
        FILE_DATE,
    )
    table = Database.scratch(spark).table(
        "results", partition_by=[race_blocks(tables.archive, RESULTS)]
    )
    return table.create(tables.processed(RESULTS).select(*columns))
