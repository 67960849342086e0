"""Conversion of NAV from USD to reporting currencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.operators.dedup import first_per_key
from navforge.operators.joins import union_by_name
from navforge.operators.temporal import interval_join, to_intervals

RATE_KEY = ("currency", "effective_date")
# Rates change daily, so the interval join needs short periods and enough buckets for eleven years without collisions.
RATE_PERIOD_DAYS, RATE_LANES = 2, 2048


def is_valid_rate() -> Column:
    """Return whether a row has a currency, a date and a finite, positive rate. The result is never null."""
    rate = F.col("units_per_usd")
    has_key = F.col("currency").isNotNull() & F.col("effective_date").isNotNull()
    return has_key & rate.isNotNull() & (rate > 0) & (rate < float("inf"))


def find_rate_issues(fx_rates: DataFrame) -> DataFrame:
    """Return the currencies and dates with invalid rates (``unusable``) or differing valid rates (``conflicting``)."""
    issue = F.when(is_valid_rate(), "conflicting").otherwise("unusable")
    rate_stats = fx_rates.groupBy(*RATE_KEY, issue.alias("issue")).agg(
        F.count("*").alias("row_count"),
        F.min("units_per_usd").alias("lowest_rate"),
        F.max("units_per_usd").alias("highest_rate"),
    )
    return rate_stats.filter(
        (F.col("issue") == "unusable") | (F.col("lowest_rate") != F.col("highest_rate"))
    )


def convert_nav(fund_nav: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert each NAV to every currency, using the last rate published for the latest date on or before the NAV's."""
    latest_first = [F.desc_nulls_last("published_at"), F.desc("units_per_usd")]
    valid_rates = fx_rates.filter(is_valid_rate()).withColumn(
        "rate_date", F.col("effective_date")
    )
    rates = first_per_key(valid_rates, RATE_KEY, latest_first)
    # Prepend a null-rate interval so that each currency covers all dates and matches every NAV exactly once.
    min_date = F.expr("DATE '0001-01-01'")
    leading_gaps = rates.groupBy("currency").agg(
        min_date.alias("valid_from"), F.min("rate_date").alias("valid_to")
    )
    rate_intervals = union_by_name(
        [to_intervals(rates, ["currency"], "effective_date"), leading_gaps]
    )
    return interval_join(
        rate_intervals, fund_nav, [], "date", RATE_PERIOD_DAYS, RATE_LANES
    ).select(
        "fund_name",
        "date",
        "currency",
        "nav",
        "rate_date",
        "units_per_usd",
        (F.col("nav").cast("double") * F.col("units_per_usd")).alias("nav_local"),
    )
