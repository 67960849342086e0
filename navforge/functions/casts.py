"""Safe casts that return null for values they cannot represent, instead of raising or coercing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DoubleType, LongType, StringType

from navforge.functions.columns import ColumnOrName, as_column
from navforge.functions.money import MONEY

# Required string format for each type. Spark's casts alone would also accept "NaN", " 7" or a bare year.
TYPE_PATTERNS = {
    LongType(): r"[+-]?[0-9]+",
    DoubleType(): r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def fits_long(number: ColumnOrName) -> Column:
    """Check whether a double is within the 64-bit integer range. False for NaN and infinities."""
    number = as_column(number)
    return (number >= -(2.0**63)) & (number < 2.0**63)


def round_to_long(number: ColumnOrName) -> Column:
    """Round a double to the nearest long, with ties rounded away from zero."""
    number = as_column(number)
    rounded = F.when(number == F.rint(number), number).otherwise(F.round(number))
    return F.when(fits_long(number), rounded.try_cast("long"))


def ceil_to_long(number: ColumnOrName) -> Column:
    """Round a double up to a long."""
    return F.when(fits_long(number), F.ceil(number))


def to_money(number: ColumnOrName) -> Column:
    """Convert a double to its shortest round-trip decimal representation, rounded to 9 places."""
    number = as_column(number)

    def round_trips(fmt: str) -> Column:
        return F.format_string(fmt, number).try_cast("double") == number

    # From 2^53 upwards, Java before version 19 prints more digits than needed: 2e23 as 1.9999999999999998E23.
    shortest_format = (
        F.when(round_trips("%.14e"), "%.14e")
        .when(round_trips("%.15e"), "%.15e")
        .otherwise("%.16e")
    )
    reformatted = F.printf(shortest_format, number).try_cast(MONEY)
    return F.when(F.abs(number) < 2.0**53, number.cast(MONEY)).otherwise(reformatted)


def parse_strict(text: ColumnOrName, data_type: DataType) -> Column:
    """Strictly parse a string as a long, double or date. For ``StringType``, return the input unchanged."""
    text = as_column(text)
    if data_type == StringType():
        return text
    return F.when(
        text.rlike(rf"\A{TYPE_PATTERNS[data_type]}\z"),
        text.try_cast(data_type.simpleString()),
    )
