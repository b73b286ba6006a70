"""General helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, passing existing Columns through."""
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row.

    Spark inlines an ordinary expression into every downstream filter that references it, but does
    not inline through a generator. Like any generator, the result must be a top-level column.
    """
    return F.explode(F.array(expression))


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def zero_if_null(column: ColumnLike) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>``, sent to the JVM in one call regardless of length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def floor_divide(number: Column, divisor: int) -> Column:
    """Divide and round down. Unlike ``/``, this stays exact beyond 2**53."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def ceil_divide(number: Column, divisor: int) -> Column:
    """Divide and round up using exact integer arithmetic."""
    return -floor_divide(-number, divisor)
