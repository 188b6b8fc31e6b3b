"""Normalised scoring across seasons: ten points for a win, down to one for tenth place.

Championship points cannot be compared across eras because the points system changes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_SCORING_POSITION = 10


def is_top_ten(position_col: str = "position") -> Column:
    """Return true for a top-ten finish, or null if the car was not classified."""
    return F.col(position_col) <= LAST_SCORING_POSITION


def is_first(position_col: str = "position") -> Column:
    """Return true for a race win, or for pole position in qualifying."""
    return F.col(position_col) == 1


def finish_score(
    position_col: str = "position", winner: int = LAST_SCORING_POSITION
) -> Column:
    """Award ``winner`` points for first place and one point less for each subsequent position."""
    return F.try_subtract(F.lit(winner + 1), position_col)


def truncate_points(points_col: str = "points") -> Column:
    """Truncate points toward zero, returning null if the value does not fit in an integer."""
    return F.col(points_col).cast("double").try_cast("int")
