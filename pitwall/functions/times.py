"""UTC timestamp helpers that are independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Matches strict HH:mm:ss, from 00:00:00 to 23:59:59.
TIME_OF_DAY_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def midnight_utc(day: date) -> datetime:
    """Return the start of the given day in UTC."""
    return datetime.combine(day, time.min, timezone.utc)


def to_timestamp_utc(date_col: Column | str, time_col: str) -> Column:
    """Combine a date and an HH:mm:ss time into a UTC timestamp; null if either is null or the time is invalid."""
    hours, minutes, seconds = (
        F.substring(time_col, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    midnight_epoch = F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY
    timestamp = F.timestamp_seconds(
        midnight_epoch + hours * 3600 + minutes * 60 + seconds
    )
    return F.when(F.col(time_col).rlike(TIME_OF_DAY_PATTERN), timestamp)
