"""Queries on season calendars and circuits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.analytics.seasons import filter_by_season
from pitwall.operators.joins import fits_broadcast, lookup_join, estimate_row_bytes
from pitwall.runtime.scratch import materialize_with_metrics

_CIRCUIT_DETAIL_COLUMNS = ("circuit_name", "location", "country")


def is_opening_race(season: int, last_round: int) -> Column:
    """Build a predicate matching the season's races up to and including ``last_round``."""
    return (F.col("race_year") == season) & (F.col("round") <= last_round)


def get_opening_races(races: DataFrame, season: int, last_round: int) -> DataFrame:
    """Return the season's races up to and including ``last_round``."""
    opening_races = races.filter(is_opening_race(season, last_round))
    return opening_races.select(
        "race_id", "race_year", "round", "circuit_id", "name", "race_timestamp"
    )


def get_races_with_circuit(
    races: DataFrame, circuits: DataFrame, season: int
) -> DataFrame:
    """Left join the season's races to their circuits. Circuit details are null for unmatched races."""
    circuit_details = _select_circuit_details(circuits).withColumn(
        "circuit_known", F.lit(True)
    )
    joined = lookup_join(_races(races, season), circuit_details, ["circuit_id"], "left")
    circuit_known = F.isnotnull("circuit_known").alias("circuit_known")
    return joined.select(
        "race_id",
        "circuit_id",
        circuit_known,
        *_CIRCUIT_DETAIL_COLUMNS,
        "race_name",
        "round"
    )


def get_host_circuits(races: DataFrame, circuits: DataFrame, season: int) -> DataFrame:
    """Return the circuits that host at least one race in the season."""
    return lookup_join(
        _select_circuit_details(circuits),
        _get_host_circuit_ids(races, season),
        ["circuit_id"],
        "left_semi",
    )


def get_unused_circuits(
    races: DataFrame, circuits: DataFrame, season: int
) -> DataFrame:
    """Return the circuits that host no races in the season."""
    return lookup_join(
        _select_circuit_details(circuits),
        _get_host_circuit_ids(races, season),
        ["circuit_id"],
        "left_anti",
    )


def build_full_calendar(
    races: DataFrame, circuits: DataFrame, season: int
) -> DataFrame:
    """Return the full outer join of the season's races and all circuits.

    Spark cannot split a skewed key in a full outer join, so this is implemented as a left join
    unioned with the unused circuits.
    """
    unused_circuits = get_unused_circuits(races, circuits, season).withColumn(
        "circuit_known", F.lit(True)
    )
    return get_races_with_circuit(races, circuits, season).unionByName(
        unused_circuits, allowMissingColumns=True
    )


def get_circuits_with_races(
    races: DataFrame, circuits: DataFrame, season: int
) -> DataFrame:
    """Return every circuit with its races in the season. Unused circuits appear once with null race columns."""
    known_circuits = build_full_calendar(races, circuits, season).filter(
        "circuit_known"
    )
    return known_circuits.select(
        "circuit_id", "race_id", *_CIRCUIT_DETAIL_COLUMNS, "race_name", "round"
    )


def cross_join_races_and_circuits(
    races: DataFrame, circuits: DataFrame, season: int
) -> DataFrame:
    """Cross join the season's races with all circuits and flag each race's actual venue.

    The output grows linearly with the race count only because there are few circuits in practice.
    Circuits are broadcast if their estimated size fits. Otherwise a salted join spreads the races over
    the configured number of shuffle partitions and replicates the circuits for each salt.
    """
    spark = races.sparkSession
    circuit_details = _select_circuit_details(circuits).drop("location")
    circuit_details, metrics = materialize_with_metrics(
        circuit_details, size=F.sum(estimate_row_bytes(circuit_details))
    )
    can_broadcast = fits_broadcast(spark, metrics["size"] or 0)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_salts = 1 if can_broadcast else 4 * num_partitions
    circuit_details = circuit_details.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    season_races = _races(races, season).withColumnRenamed("circuit_id", "_venue")
    season_races = season_races.withColumn(
        "_salt", F.pmod(F.hash("race_id"), F.lit(num_salts))
    )
    if can_broadcast:
        joined = season_races.join(F.broadcast(circuit_details), "_salt")
    else:
        joined = season_races.repartition(num_partitions, "_salt").join(
            circuit_details, "_salt"
        )
    return joined.selectExpr(
        "race_id",
        "circuit_id",
        "race_name",
        "circuit_name",
        "country",
        "_venue <=> circuit_id AS is_venue",
    )


def _races(races: DataFrame, season: int) -> DataFrame:
    return filter_by_season(races, season).selectExpr(
        "race_id", "circuit_id", "name AS race_name", "round"
    )


def _get_host_circuit_ids(races: DataFrame, season: int) -> DataFrame:
    return filter_by_season(races, season).select("circuit_id").distinct()


def _select_circuit_details(circuits: DataFrame) -> DataFrame:
    return circuits.selectExpr(
        "circuit_id", "name AS circuit_name", "location", "country"
    )
