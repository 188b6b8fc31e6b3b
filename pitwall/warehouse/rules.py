"""Business rules that convert source records to table rows, as plain DataFrame transforms.

They work on one delivery or on many at once, since ``file_date`` is part of every key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.predicates import all_not_null
from pitwall.functions.scoring import finish_score, is_top_ten
from pitwall.functions.text import concat_or_null
from pitwall.functions.times import to_timestamp_utc
from pitwall.operators.dedupe import (
    CONFLICTING_COLUMN,
    deduplicate_with_stats,
    first_per_key,
    split_duplicate_candidates,
)
from pitwall.operators.joins import lookup_join
from pitwall.sources.feeds import (
    CIRCUITS,
    DRIVERS,
    ENTRY_KEY,
    FILE_DATE,
    RACES,
    RESULTS,
    Feed,
    Source,
)


def deduplicate_records(feed: Feed, records: DataFrame) -> DataFrame:
    """Deduplicate by feed key and delivery, adding a ``copies`` count and a ``conflicting`` flag."""
    return deduplicate_with_stats(
        records.select(*feed.columns, FILE_DATE), [*feed.identity, FILE_DATE]
    )


def get_valid_rows_from_source(
    source: Source, feed: Feed, records: DataFrame
) -> DataFrame:
    """Apply :func:`get_valid_rows` to raw source records, deduplicating first if they may conflict."""
    return get_valid_rows(
        feed,
        deduplicate_records(feed, records) if source.may_conflict(feed) else records,
    )


def get_valid_rows(
    feed: Feed,
    records: DataFrame,
    condition: Column | None = None,
    *,
    keys_first: bool = False
) -> DataFrame:
    """Return the rows each delivery writes to the feed's processed table, without lineage columns.

    ``records`` is the output of :func:`deduplicate_records`, or the raw records if they cannot conflict.
    If a delivery has several results for one race and driver, the one with the lowest id is kept.
    ``condition`` refers to the table's columns and is applied first to allow predicate pushdown.
    ``keys_first`` eagerly runs a job over the keys, so that results with a unique key avoid the shuffle.
    """
    is_deduplicated = CONFLICTING_COLUMN in records.columns
    if is_deduplicated:
        records = records.filter(~F.col(CONFLICTING_COLUMN)).select(
            *feed.columns, FILE_DATE
        )
    df = _to_processed_schema(feed, records.filter(feed.has_keys()))
    if condition is not None:
        df = df.filter(condition)
    if feed is RESULTS:
        key_columns = [*ENTRY_KEY, FILE_DATE]
        if not keys_first:
            return first_per_key(df, key_columns, "result_id")
        duplicate_candidates, unique_rows = split_duplicate_candidates(df, key_columns)
        return first_per_key(
            duplicate_candidates, key_columns, "result_id"
        ).unionByName(unique_rows)
    return df if is_deduplicated else df.dropDuplicates([*feed.identity, FILE_DATE])


def get_latest_per_entry(records: DataFrame, id_column: str) -> DataFrame:
    """Return the latest record for each race and driver by delivery date, breaking ties by lowest id."""
    return first_per_key(
        records.filter(all_not_null(ENTRY_KEY)), ENTRY_KEY, F.desc(FILE_DATE), id_column
    )


def with_lineage(df: DataFrame, data_source: str) -> DataFrame:
    """Add lineage columns for the data source and ingestion time."""
    return df.withColumns(
        {"data_source": F.lit(data_source), "ingestion_date": F.current_timestamp()}
    )


def enrich_results(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
) -> DataFrame:
    """Join each result to the race, circuit, driver and team from the same delivery.

    A result is dropped if any of the four dimensions has no match.
    """
    circuit_locations = circuits.selectExpr(
        FILE_DATE, "circuit_id", "location AS circuit_location"
    )
    races = lookup_join(races, circuit_locations, ["circuit_id", FILE_DATE])
    race_columns = [
        "name AS race_name",
        "race_timestamp AS race_date",
        "circuit_location",
    ]
    races = races.selectExpr(FILE_DATE, "race_id", "race_year", *race_columns)
    return _join_names(results, races, drivers, constructors, [FILE_DATE]).selectExpr(
        *ENTRY_KEY,
        *("race_year", "race_name", "race_date", "circuit_location"),
        *("driver_name", "driver_number", "driver_nationality", "team_name AS team"),
        *("grid", "fastest_lap", "time AS race_time", "points", "position", FILE_DATE),
    )


def score_results(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    *,
    own_delivery: bool = True
) -> DataFrame:
    """Add driver and team names and ``calculated_points`` (null outside the top ten) to each result.

    Results without a matching race, driver and team are dropped. Matches must come from the same
    delivery unless ``own_delivery=False``. A matching circuit is not required.
    """
    extra_keys = [FILE_DATE] if own_delivery else []
    enriched = _join_names(
        results,
        races.select(*extra_keys, "race_id", "race_year"),
        drivers,
        constructors,
        extra_keys,
    )
    score = F.when(is_top_ten(), finish_score()).alias("calculated_points")
    return enriched.select(
        "result_id",
        *ENTRY_KEY,
        "race_year",
        "driver_name",
        "team_name",
        "position",
        "points",
        score,
        FILE_DATE,
    )


def _to_processed_schema(feed: Feed, records: DataFrame) -> DataFrame:
    if feed is CIRCUITS:
        records = records.withColumnsRenamed(
            {"lat": "latitude", "lng": "longitude", "alt": "altitude"}
        )
    elif feed is RACES:
        records = records.withColumn("race_timestamp", to_timestamp_utc("date", "time"))
        records = records.withColumnRenamed("year", "race_year").drop("date", "time")
    elif feed is DRIVERS:
        records = records.withColumn(
            "name", concat_or_null("name.forename", " ", "name.surname")
        )
    return records.drop("url", "status_id")


def _join_names(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    extra_keys: list[str],
) -> DataFrame:
    driver_columns = [
        "name AS driver_name",
        "number AS driver_number",
        "nationality AS driver_nationality",
    ]
    # Join the narrowest dimension first, since the columns each join adds go through all later shuffles.
    dimensions = {
        "constructor_id": constructors.selectExpr(
            *extra_keys, "constructor_id", "name AS team_name"
        ),
        "driver_id": drivers.selectExpr(*extra_keys, "driver_id", *driver_columns),
        "race_id": races,
    }
    for join_key, dimension in dimensions.items():
        results = lookup_join(results, dimension, [join_key, *extra_keys])
    return results
