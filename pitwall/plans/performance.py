"""Reports and models for on-track driver and team performance."""

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics import prediction, strength, teammates, timing
from pitwall.sources.feeds import DRIVERS, LAP_TIMES, PIT_STOPS, RACES
from pitwall.warehouse.direct import DirectTables


def qualifying_to_finish(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute wins from pole and places gained per driver and season."""
    tables = DirectTables(spark, archive_dir)
    return timing.compute_qualifying_conversion(
        tables.latest_qualifying(), tables.latest_results(), tables.processed(RACES)
    )


def pit_stop_team_ranking(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank teams by median pit stop duration within each season."""
    tables = DirectTables(spark, archive_dir)
    return timing.rank_pit_crews(
        tables.processed(PIT_STOPS), tables.latest_results(), tables.processed(RACES)
    )


def fastest_laps_per_race(
    spark: SparkSession, archive_dir: str, places: int = 3
) -> DataFrame:
    """Return each race's fastest laps, including ties, with driver names."""
    tables = DirectTables(spark, archive_dir)
    return timing.fastest_laps(
        tables.processed(LAP_TIMES), tables.processed(DRIVERS), places
    )


def stint_pace(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the average lap time and lap time trend for each driver's stints between pit stops."""
    tables = DirectTables(spark, archive_dir)
    return timing.compute_stints(
        tables.processed(LAP_TIMES), tables.processed(PIT_STOPS)
    )


def approx_lap_time_percentiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile lap times for each race."""
    return timing.estimate_lap_time_quantiles(
        DirectTables(spark, archive_dir).processed(LAP_TIMES)
    )


def teammate_groups(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph."""
    return teammates.find_teammate_components(
        DirectTables(spark, archive_dir).latest_results()
    )


def driver_team_strength(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Fit a rating for each driver, controlling for team strength."""
    return strength.fit_driver_ratings(
        DirectTables(spark, archive_dir).latest_results()
    )


def predict_top_ten(
    spark: SparkSession, archive_dir: str, first_season: int = 2020
) -> DataFrame:
    """Predict each entry's top-ten finish probability from ``first_season`` onward, training on earlier seasons."""
    tables = DirectTables(spark, archive_dir)
    results_df = tables.latest_results()
    qualifying_df = tables.latest_qualifying()
    races_df = tables.processed(RACES)
    return prediction.top_ten_forecast(
        results_df, qualifying_df, races_df, first_season
    )
