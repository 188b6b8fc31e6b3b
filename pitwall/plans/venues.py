"""Season calendar reports, built from the latest deliveries of races and circuits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.analytics import venues
from pitwall.sources.feeds import CIRCUITS, RACES
from pitwall.warehouse.direct import DirectTables


def season_opening_races(
    spark: SparkSession, archive_dir: str, season: int = 2019, last_round: int = 5
) -> DataFrame:
    """Return each series' opening races of the season, up to and including ``last_round``."""
    races = DirectTables(spark, archive_dir).current(
        RACES, venues.is_opening_race(season, last_round)
    )
    return venues.get_opening_races(races, season, last_round)


def circuits_with_season_races(
    spark: SparkSession, archive_dir: str, season: int = 2019
) -> DataFrame:
    """Return every circuit with its races in the season, including circuits that host none."""
    return venues.get_circuits_with_races(
        *_read_races_and_circuits(spark, archive_dir, season), season
    )


def season_races_with_circuit(
    spark: SparkSession, archive_dir: str, season: int = 2019
) -> DataFrame:
    """Return every race in the season with its circuit, including races with no matching circuit."""
    return venues.get_races_with_circuit(
        *_read_races_and_circuits(spark, archive_dir, season), season
    )


def season_calendar_coverage(
    spark: SparkSession, archive_dir: str, season: int = 2019
) -> DataFrame:
    """Return the full outer join of the season's races and all circuits, showing unmatched rows on both sides."""
    return venues.build_full_calendar(
        *_read_races_and_circuits(spark, archive_dir, season), season
    )


def season_host_circuits(
    spark: SparkSession, archive_dir: str, season: int = 2019
) -> DataFrame:
    """Return the distinct circuits that host a race in the season."""
    return venues.get_host_circuits(
        *_read_races_and_circuits(spark, archive_dir, season), season
    )


def season_idle_circuits(
    spark: SparkSession, archive_dir: str, season: int = 2019
) -> DataFrame:
    """Return the circuits that host no race in the season."""
    return venues.get_unused_circuits(
        *_read_races_and_circuits(spark, archive_dir, season), season
    )


def race_circuit_pairs(
    spark: SparkSession, archive_dir: str, season: int = 2019
) -> DataFrame:
    """Cross join the season's races with all circuits as candidate venues."""
    return venues.cross_join_races_and_circuits(
        *_read_races_and_circuits(spark, archive_dir, season), season
    )


def _read_races_and_circuits(
    spark: SparkSession, archive_dir: str, season: int
) -> tuple[DataFrame, DataFrame]:
    tables = DirectTables(spark, archive_dir)
    return tables.current(RACES, F.col("race_year") == season), tables.current(CIRCUITS)
