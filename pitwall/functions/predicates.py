"""Helpers for building predicates."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_expression(expr: Column | str) -> Column:
    """Convert a SQL expression string to a Column, or return a Column unchanged."""
    return F.expr(expr) if isinstance(expr, str) else expr


def holds(condition: Column | str) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(as_expression(condition), F.lit(False))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all of the columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR in a balanced expression tree, which stays shallow even with thousands of them."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def is_in_null_safe(column: str, values: Iterable) -> Column:
    """Build a null-safe IN predicate, where ``None`` in ``values`` matches null."""
    values = set(values)
    in_values = F.col(column).isin(sorted(values - {None}))
    return in_values | F.isnull(column) if None in values else in_values
