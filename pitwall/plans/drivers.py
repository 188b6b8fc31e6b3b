"""Reports on the drivers in the latest delivery."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pitwall.analytics import drivers
from pitwall.sources.feeds import DRIVERS
from pitwall.tables.views import session_view
from pitwall.warehouse.direct import DirectTables

SCOUTING_DOB_CUTOFFS = {"British": date(1990, 1, 1), "Indian": None}


def drivers_by_nationality_and_birth(
    spark: SparkSession,
    archive_dir: str,
    born_from: Mapping[str, date | None] = SCOUTING_DOB_CUTOFFS,
) -> DataFrame:
    """Filter drivers by nationality and an optional earliest date of birth per nationality, sorted oldest first."""
    matching_df = DirectTables(spark, archive_dir).current(
        DRIVERS, drivers.matches_nationality_and_dob(born_from)
    )
    return drivers.filter_by_nationality_and_dob(matching_df, born_from)


def driver_derived_fields(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Derive display fields for each driver: a combined reference and code, name parts and formatted dates."""
    return drivers.format_display_fields(_read_current_drivers(spark, archive_dir))


def youngest_drivers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return all drivers with the latest date of birth."""
    tables = DirectTables(spark, archive_dir)
    youngest_df = tables.current(DRIVERS, drivers.is_youngest(tables.listed(DRIVERS)))
    return youngest_df.select("driver_id", "name", "nationality", "dob")


def driver_age_rank(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank drivers from youngest to oldest within each nationality."""
    return drivers.age_rank(_read_current_drivers(spark, archive_dir))


def sorted_driver_list(
    spark: SparkSession, archive_dir: str, preview_view: str = "driver_list_preview"
) -> DataFrame:
    """Number all drivers by nationality, then youngest first, and register the first ten as a temporary view."""
    numbered_df = drivers.number_drivers(_read_current_drivers(spark, archive_dir))
    session_view(drivers.preview_drivers(numbered_df), preview_view)
    return numbered_df


def driver_list_preview(
    spark: SparkSession, archive_dir: str, rows: int = 10
) -> DataFrame:
    """Return the first rows of the sorted driver list without a full sort."""
    return drivers.preview_drivers(_read_current_drivers(spark, archive_dir), rows)


def nationality_number_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count drivers per nationality and driver number, flagging groups of more than 100 as large."""
    return drivers.count_by_nationality_and_number(
        _read_current_drivers(spark, archive_dir)
    )


def _read_current_drivers(spark: SparkSession, archive_dir: str) -> DataFrame:
    return DirectTables(spark, archive_dir).processed(DRIVERS)
