"""Analytics on the timing feeds: laps, pit stops and qualifying."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.scoring import is_first
from pitwall.operators.joins import lookup_join, disable_broadcast
from pitwall.operators.ranking import ascending, median_per_group, with_rank
from pitwall.sources.feeds import ENTRY_KEY

# The rank error of an approximate quantile is at most 1/accuracy of the race's lap count.
QUANTILE_ACCURACY = 2000
LAP_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def with_season(df: DataFrame, races: DataFrame) -> DataFrame:
    """Add ``race_year``, dropping rows with no matching race or a null year."""
    return lookup_join(
        df,
        races.filter("race_year IS NOT NULL").select("race_id", "race_year"),
        ["race_id"],
    )


def lap_totals(laps: DataFrame) -> DataFrame:
    """Aggregate the lap count, last lap, final position, total time and best lap time per entry."""
    return laps.groupBy(*ENTRY_KEY).agg(
        F.count("*").alias("laps"),
        F.max("lap").alias("last_lap"),
        F.max_by("position", "lap").alias("last_position"),
        F.sum("milliseconds").alias("total_ms"),
        F.min("milliseconds").alias("best_ms"),
    )


def fastest_laps(laps: DataFrame, drivers: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` fastest laps per race, including ties, with the driver's name if available.

    Spark also applies the rank limit before the shuffle, so each task shuffles only its local
    fastest laps regardless of race size.
    """
    lap_rank = (
        F.rank()
        .over(Window.partitionBy("race_id").orderBy("milliseconds"))
        .alias("lap_rank")
    )
    ranked = laps.filter("milliseconds IS NOT NULL").select(
        *ENTRY_KEY, "lap", "milliseconds", lap_rank
    )
    driver_names = drivers.selectExpr("driver_id", "name AS driver_name")
    return lookup_join(
        ranked.filter(F.col("lap_rank") <= top_n), driver_names, ["driver_id"], "left"
    )


def estimate_lap_time_quantiles(laps: DataFrame) -> DataFrame:
    """Estimate the median and tail lap-time quantiles per race using mergeable, bounded-size sketches."""
    quantiles = F.percentile_approx(
        "milliseconds", list(LAP_QUANTILES.values()), QUANTILE_ACCURACY
    )
    per_race = laps.filter("milliseconds IS NOT NULL").groupBy("race_id")
    return per_race.agg(
        F.count("*").alias("laps"),
        *(quantiles[index].alias(name) for index, name in enumerate(LAP_QUANTILES))
    )


def compute_stints(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Split each entry's laps into stints, starting a new one after each pit lap, and compute their pace.

    Pace uses only clean laps: timed laps other than lap 1 and pit laps. The trend is their least-squares
    fit evaluated at the stint's first and last lap, and requires at least two clean laps.
    Each entry's pit laps are joined as a small array, which avoids sorting the laps by entry.
    """
    pit_laps_by_entry = stops.groupBy(*ENTRY_KEY).agg(
        F.collect_set("lap").alias("pit_laps")
    )
    joined = lookup_join(
        laps.select(*ENTRY_KEY, "lap", "milliseconds"),
        pit_laps_by_entry,
        ENTRY_KEY,
        "left",
    )
    pit_laps = F.coalesce("pit_laps", F.array())
    lap = F.col("lap")
    stint = (F.size(F.filter(pit_laps, lambda pit_lap: pit_lap < lap)) + 1).alias(
        "stint"
    )
    clean_ms = F.when(
        (lap != 1) & ~F.array_contains(pit_laps, lap), F.col("milliseconds")
    ).alias("clean_ms")
    avg_ms = F.avg("clean_ms")
    slope = F.regr_slope("clean_ms", lap)
    avg_lap = F.regr_avgx("clean_ms", lap)
    return (
        joined.select(*ENTRY_KEY, stint, lap, clean_ms)
        .groupBy(*ENTRY_KEY, "stint")
        .agg(
            F.count("*").alias("laps"),
            F.min(lap).alias("first_lap"),
            F.max(lap).alias("last_lap"),
            F.count("clean_ms").alias("clean_laps"),
            avg_ms.alias("avg_ms"),
            (avg_ms + slope * (F.min(lap) - avg_lap)).alias("trend_start_ms"),
            (avg_ms + slope * (F.max(lap) - avg_lap)).alias("trend_end_ms"),
        )
    )


def rank_pit_crews(
    stops: DataFrame, latest_results: DataFrame, races: DataFrame
) -> DataFrame:
    """Rank teams per season by exact median pit stop duration, which is robust to outliers such as long repairs."""
    teams = latest_results.filter("constructor_id IS NOT NULL").select(
        *ENTRY_KEY, "constructor_id"
    )
    team_stops = with_season(
        lookup_join(
            stops.select(*ENTRY_KEY, "milliseconds"),
            disable_broadcast(teams),
            ENTRY_KEY,
        ),
        races,
    )
    crew_stats = median_per_group(
        team_stops, ["race_year", "constructor_id"], "milliseconds"
    )
    crew_stats = crew_stats.withColumnsRenamed(
        {"count": "stops", "least": "best_ms", "median": "median_ms"}
    )
    return with_rank(crew_stats, ["race_year"], [ascending("median_ms")])


def compute_qualifying_conversion(
    latest_qualifying: DataFrame, latest_results: DataFrame, races: DataFrame
) -> DataFrame:
    """Compute poles, wins from pole and average places gained from qualifying to finish, per season and driver."""
    qualifying_positions = latest_qualifying.filter("position IS NOT NULL").selectExpr(
        *ENTRY_KEY, "position AS qualified"
    )
    finish_positions = latest_results.selectExpr(*ENTRY_KEY, "position AS finished")
    entries = with_season(
        qualifying_positions.join(disable_broadcast(finish_positions), list(ENTRY_KEY)),
        races,
    )
    return entries.groupBy("race_year", "driver_id").agg(
        F.count("*").alias("entries"),
        F.count_if(is_first("qualified")).alias("poles"),
        F.count_if(is_first("qualified") & is_first("finished")).alias(
            "wins_from_pole"
        ),
        F.count("finished").alias("classified"),
        F.avg(F.col("qualified").cast("bigint") - F.col("finished")).alias(
            "avg_places_gained"
        ),
    )
