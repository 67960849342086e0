"""Pro rata allocation of integer units that preserves the total despite rounding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.operators.ranking import number_rows


def allocate_largest_remainder(
    df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    units_col: str,
    weight_col: str,
    total_col: str,
) -> DataFrame:
    """Allocate each group's units to its members in proportion to their weights, returning a ``share`` column.

    Each member first gets its exact share rounded down. Leftover units go one each to the largest remainders, with
    ties broken by ``member_col`` ascending. Weights may be negative, and ``total_col`` must be their sum.
    """
    prorated_df = prorate(df, units_col, weight_col, total_col).select(
        *keys, member_col, units_col, "floor", "remainder"
    )
    allocated_units = F.sum(F.col("floor").cast("decimal(20,0)"))
    ranked_df = number_rows(
        prorated_df, keys, [F.desc("remainder"), member_col], handed_out=allocated_units
    )
    gets_extra_unit = F.col("position") <= F.col(units_col) - F.col("handed_out")
    return ranked_df.select(
        *keys,
        member_col,
        units_col,
        F.try_add("floor", gets_extra_unit.cast("long")).alias("share"),
    )


def prorate(
    df: DataFrame, units_col: str, weight_col: str, total_col: str
) -> DataFrame:
    """Add the exact ``floor`` of ``units * weight / total``, and a ``remainder`` that sorts like its fractional part.

    Falls back to digit-by-digit long division when the product overflows the decimal type.
    """
    sign = (F.signum(total_col) * F.signum(units_col)).cast("int")
    signed_weight = F.col("_step")
    abs_units = F.col("_times")
    divisor = F.col("_divisor")

    def divide(dividend: Column) -> Column:
        return F.try_divide(dividend, divisor).try_cast("long")

    def build_state(dividend: Column, quotient: Column, carry: Column) -> Column:
        remainder = F.try_subtract(dividend, F.try_multiply(divisor, quotient))
        return F.struct(
            F.try_add(carry, quotient).alias("goes"), remainder.alias("rest")
        )

    def process_digit(state: Column, digit: Column) -> Column:
        dividend = F.try_add(
            F.try_multiply(state["rest"], F.lit(10)),
            F.try_multiply(signed_weight, digit.cast("int")),
        )
        return build_state(
            dividend, divide(dividend), F.try_multiply(state["goes"], F.lit(10))
        )

    zero = F.lit(0).cast("long")
    product = F.col("_product")
    initial_state = build_state(money.to_thousandths(zero), zero, zero)
    long_division = F.aggregate(
        F.split(abs_units.cast("string"), ""), initial_state, process_digit
    )
    division = F.when(
        product.isNotNull(), build_state(product, F.col("_goes"), zero)
    ).otherwise(long_division)
    # Spark rounds the quotient, so it can be too large by one, which leaves a negative remainder.
    is_rounded_up = F.col("rest") < 0
    return (
        df.withColumns(
            {
                "_step": money.to_thousandths(weight_col) * sign,
                "_times": F.abs(F.col(units_col).cast("decimal(19,0)")),
                "_divisor": money.to_thousandths(money.absolute(total_col)),
            }
        )
        .withColumn("_product", F.try_multiply(signed_weight, abs_units))
        .withColumn("_goes", divide(product))
        .select("*", F.inline_outer(F.array(division)))
        .select(
            *df.columns,
            F.try_subtract("goes", is_rounded_up.cast("long")).alias("floor"),
            F.when(is_rounded_up, F.try_add("rest", divisor))
            .otherwise(F.col("rest"))
            .alias("remainder"),
        )
    )
