"""Queries on the drivers table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.predicates import any_of
from pitwall.functions.text import concat_or_null, word
from pitwall.operators.ranking import ascending, descending, with_rank, with_row_number

LARGE_GROUP_THRESHOLD = 100
DRIVER_SORT_ORDER = (
    ascending("nationality"),
    descending("dob"),
    ascending("driver_id"),
)


def matches_nationality_and_dob(
    min_dob_by_nationality: Mapping[str, date | None],
) -> Column:
    """Build a predicate matching the given nationalities, each with a minimum date of birth (``None`` for any)."""
    conditions = []
    for nationality, min_dob in min_dob_by_nationality.items():
        matches_nationality = F.col("nationality") == nationality
        conditions.append(
            matches_nationality
            if min_dob is None
            else matches_nationality & (F.col("dob") >= min_dob)
        )
    return any_of(conditions)


def filter_by_nationality_and_dob(
    drivers: DataFrame, min_dob_by_nationality: Mapping[str, date | None]
) -> DataFrame:
    """Return the drivers that satisfy :func:`matches_nationality_and_dob`, oldest first."""
    matched = drivers.filter(
        matches_nationality_and_dob(min_dob_by_nationality)
    ).selectExpr("driver_id", "name", "nationality", "dob AS date_of_birth")
    return matched.orderBy(F.asc_nulls_first("date_of_birth"), "driver_id")


def format_display_fields(drivers: DataFrame) -> DataFrame:
    """Derive a combined driver reference, the name's first two words, the formatted birth date and the day after it."""
    return drivers.select(
        "driver_id",
        concat_or_null("driver_ref", "-", "code").alias("new_driver_ref"),
        "name",
        word("name", 0).alias("forename"),
        word("name", 1).alias("surname"),
        F.date_format("dob", "dd-MM-yyyy").alias("dob_text"),
        F.date_add("dob", 1).alias("day_after_dob"),
    )


def is_youngest(drivers: DataFrame) -> Column:
    """Build a predicate matching the latest date of birth in ``drivers``, which may contain duplicates."""
    return F.col("dob") == drivers.agg(F.max("dob")).scalar()


def age_rank(drivers: DataFrame) -> DataFrame:
    """Rank drivers from youngest to oldest within each nationality. Null dates of birth tie for last."""
    driver_details = drivers.select("driver_id", "nationality", "name", "dob")
    ranked = with_rank(driver_details, ["nationality"], [descending("dob")], "age_rank")
    return ranked.orderBy("nationality", "age_rank", "driver_id")


def number_drivers(drivers: DataFrame) -> DataFrame:
    """Assign 1-based row numbers to all drivers, ordered by nationality and then youngest first."""
    numbered = with_row_number(
        drivers.select("driver_id", "name", "nationality", "dob"),
        DRIVER_SORT_ORDER,
        "list_position",
    )
    return numbered.select(
        "driver_id", "list_position", "name", "nationality", "dob"
    ).orderBy("list_position")


def preview_drivers(drivers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first rows of :func:`number_drivers`, unnumbered. A per-partition top-N avoids a global sort."""
    head = drivers.orderBy(*(key.column() for key in DRIVER_SORT_ORDER)).limit(limit)
    return head.select("driver_id", "name", "nationality", "dob")


def count_by_nationality_and_number(
    drivers: DataFrame, large_group_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Count drivers per nationality and driver number. The number is omitted from the output."""
    groups = drivers.groupBy("nationality", "number").agg(
        F.count("*").alias("driver_count")
    )
    is_large = (F.col("driver_count") > large_group_threshold).alias("is_large")
    return groups.orderBy("nationality", "number").select(
        "nationality", "driver_count", is_large
    )
