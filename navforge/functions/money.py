"""Exact arithmetic on ``decimal(38,9)``. Results are rounded once (ties away from zero) and are null on overflow.

Spark's operators reduce the scale at this precision: ``+`` keeps 8 decimal places, ``*`` and ``/`` keep 6.
Each function first tries operand types for which Spark's result has a scale of exactly 9. Amounts too large for
those types are computed in thousandths, where Spark's minimum scale of 6 equals 9 places in the original unit.
"""

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from navforge.functions.columns import ColumnOrName, as_column

MONEY = "decimal(38,9)"


def zero() -> Column:
    """Return a literal 0 of type ``MONEY``."""
    return F.lit(0).cast(MONEY)


def or_zero(amount: ColumnOrName) -> Column:
    """Return the amount, or 0 if it is null."""
    return F.coalesce(amount, zero())


def exact_sum(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Return the exact sum over a group or window frame, treating nulls as 0."""
    total = F.try_sum(or_zero(amount))
    return total if window is None else total.over(window)


def add(*amounts: ColumnOrName) -> Column:
    """Add a small number of amounts. Returns null if any of them is null."""
    return _fold(F.try_add, amounts)


def subtract(amount: ColumnOrName, *deductions: ColumnOrName) -> Column:
    """Subtract each deduction from the amount. Returns null if any operand is null."""
    return _fold(F.try_subtract, (amount, *deductions))


def negate(amount: ColumnOrName) -> Column:
    """Negate the amount exactly. Spark's unary minus rounds to 34 digits."""
    return subtract(zero(), amount)


def absolute(amount: ColumnOrName) -> Column:
    """Return the exact absolute value. Spark's ``abs`` rounds to 34 digits."""
    amount = as_column(amount)
    return F.when(amount < zero(), negate(amount)).otherwise(amount)


def multiply(amount: ColumnOrName, factor: ColumnOrName) -> Column:
    """Return the product, rounded to 9 decimal places."""
    amount = as_column(amount)
    factor = as_column(factor)
    fast_path = amount.try_cast("decimal(27,9)") * factor.try_cast("decimal(19,9)")
    return F.coalesce(
        fast_path.cast(MONEY),
        _from_thousandths(F.try_multiply(to_thousandths(amount), factor)),
    )


def divide(amount: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient, rounded to 9 decimal places, or null if the divisor is 0."""
    amount = as_column(amount)
    divisor = as_column(divisor).cast(MONEY)
    fast_path = F.try_divide(amount.try_cast("decimal(29,9)"), divisor)
    return F.coalesce(
        fast_path.cast(MONEY),
        _from_thousandths(F.try_divide(to_thousandths(amount), divisor)),
    )


def to_cents(amount: ColumnOrName) -> Column:
    """Convert the amount to whole cents, as a long."""
    return (as_column(amount).cast("decimal(32,2)") * 100).try_cast("long")


def to_thousandths(amount: ColumnOrName) -> Column:
    """Multiply the amount by 1000, giving a ``decimal(38,6)`` whose scale Spark's operators do not reduce further."""
    return as_column(amount).cast(MONEY) * F.lit(Decimal(1000))


def _fold(
    operation: Callable[[Column, Column], Column], amounts: tuple[ColumnOrName, ...]
) -> Column:
    terms = [as_column(amount) for amount in amounts]
    operand_type = f"decimal({39 - len(terms)},9)"
    fast_path = reduce(operation, [term.try_cast(operand_type) for term in terms])
    return F.coalesce(
        fast_path, _from_thousandths(reduce(operation, map(to_thousandths, terms)))
    )


def _from_thousandths(value: Column) -> Column:
    # No arithmetic operator can shift a 38-digit decimal's point left without loss, so parse it with an exponent.
    return F.concat(value.cast("string"), F.lit("E-3")).try_cast(MONEY)
