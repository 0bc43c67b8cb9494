"""Column expression helpers shared across operators."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum ``column``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def explode_literals(values: Iterable) -> Column:
    """Explode a small collection of literals into one row per value."""
    return F.explode(F.array(*map(F.lit, values)))


def prevent_filter_pushdown(column: Column) -> Column:
    """Wrap ``column`` in a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, which would parse the same
    text once per predicate. Filters on a generator's output are not pushed down, and this one yields exactly one row.
    """
    return F.explode(F.array(column))
