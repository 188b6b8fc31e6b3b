"""A register of every driver ever delivered. Unlike in the processed table, rows are never deleted."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.merge import MergeRule, source_assignments
from pitwall.tables.catalog import Database
from pitwall.tables.changes import merge
from pitwall.tables.layout import Blocks

REGISTER_SCHEMA = "driver_id BIGINT, dob DATE, forename STRING, surname STRING, created_date DATE, updated_date DATE"
DEFAULT_DRIVER_BLOCKS = Blocks("driver_id")


class DriverRegister:
    """Each driver's name and date of birth, with the dates the row was created and last redelivered."""

    def __init__(
        self, database: Database, driver_blocks: Blocks = DEFAULT_DRIVER_BLOCKS
    ):
        self.table = database.table(
            "driver_register", REGISTER_SCHEMA, [driver_blocks]
        ).declare()

    def merge_delivery(self, drivers_df: DataFrame, load_date: date) -> None:
        """Upsert one delivery of the drivers feed after dropping exact duplicates."""
        assignments = source_assignments("dob", "forename", "surname")
        rule = MergeRule(
            keys=["driver_id"],
            update={**assignments, "updated_date": F.lit(load_date)},
            insert={**assignments, "created_date": F.lit(load_date)},
        )
        merge(
            self.table,
            drivers_df.select(
                "driver_id", "dob", "name.forename", "name.surname"
            ).distinct(),
            rule,
        )
