"""Helpers shared by the column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column, treating a string as a column name like Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def with_pushdown_barrier(*columns: ColumnOrName) -> Column:
    """Select columns through a generator to block predicate pushdown, so later filters do not recompute them."""
    return F.inline_outer(F.array(F.struct(*columns)))
