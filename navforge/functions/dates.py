"""Calendar quarter functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from navforge.functions.columns import ColumnOrName, as_column


def quarter_number(day: ColumnOrName) -> Column:
    """Return a sequential index for the date's quarter, so that consecutive quarters differ by 1."""
    return F.year(day) * 4 + F.quarter(day) - 1


def quarter_end(quarter_index: ColumnOrName) -> Column:
    """Return the last day of the quarter with the given ``quarter_number`` index."""
    quarter_index = as_column(quarter_index)
    return F.last_day(
        F.make_date(
            F.floor(quarter_index / 4), F.pmod(quarter_index, 4) * 3 + 3, F.lit(1)
        )
    )


def is_quarter_end(day: ColumnOrName) -> Column:
    """Check whether the date is the last day of a quarter."""
    return (F.month(day) % 3 == 0) & (F.last_day(day) == as_column(day))
