"""Data quality checks for company valuations that pass row-level validation but are still suspicious."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.functions import dates, money
from navforge.functions.columns import with_pushdown_barrier
from navforge.models.star import HOLDING_KEY
from navforge.operators.dedup import first_per_key
from navforge.operators.joins import lookup_join
from navforge.operators.ranking import lower_median
from navforge.operators.temporal import ordered_window
from navforge.policy import STALE_AFTER_DAYS
from navforge.sources.scratch import materialize


def compute_valuation_changes(valuations: DataFrame) -> DataFrame:
    """Pair each dated, positive valuation with the holding's previous one and compute the ``growth`` ratio."""
    holding_window = ordered_window(HOLDING_KEY, "valuation_date")
    return (
        valuations.filter(
            F.col("valuation_date").isNotNull() & (F.col("valuation_amount") > 0)
        )
        .select(
            "fund_name",
            "company_id",
            "valuation_date",
            "valuation_amount",
            F.lag("valuation_date").over(holding_window).alias("previous_date"),
            F.lag("valuation_amount").over(holding_window).alias("previous_amount"),
        )
        .filter(F.col("previous_amount").isNotNull())
        .withColumn("growth", money.divide("valuation_amount", "previous_amount"))
    )


def detect_anomalies(
    valuations: DataFrame, min_peers: int = 20, mad_threshold: int = 10
) -> DataFrame:
    """Return valuation changes more than ``mad_threshold`` median absolute deviations (MAD) from their date's median.

    Medians are used because a single amount in the wrong unit would skew a mean enough to mask the outlier.
    """
    date_key = ["valuation_date"]
    changes = materialize(
        compute_valuation_changes(valuations).drop("previous_date")
    ).filter(F.col("growth").isNotNull())
    eligible_dates = lower_median(changes, date_key, "growth").filter(
        F.col("group_size") >= min_peers
    )
    peer_medians = materialize(
        eligible_dates.select(*date_key, F.col("median").alias("peer_median"))
    )
    abs_deviation = money.absolute(money.subtract("growth", "peer_median"))
    deviations = lookup_join(changes, peer_medians, date_key).select(
        with_pushdown_barrier(*date_key, "peer_median", abs_deviation.alias("distance"))
    )
    thresholds = lower_median(
        deviations, [*date_key, "peer_median"], "distance"
    ).select(
        *date_key,
        "peer_median",
        F.col("median").alias("peer_deviation"),
        money.multiply("median", F.lit(mad_threshold)).alias("_limit"),
    )
    return (
        lookup_join(changes, materialize(thresholds), date_key)
        .filter(abs_deviation > F.col("_limit"))
        .drop("_limit")
    )


def find_cross_fund_mark_gaps(
    valuations: DataFrame, tolerance: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return companies whose quarterly growth differs by more than ``tolerance`` across the funds that hold them."""
    changes = compute_valuation_changes(
        valuations.filter(dates.is_quarter_end("valuation_date"))
    )
    quarterly_changes = changes.filter(
        dates.quarter_number("valuation_date") - dates.quarter_number("previous_date")
        == 1
    )
    growth_ranges = quarterly_changes.groupBy(
        "company_id", F.col("valuation_date").alias("quarter_end")
    ).agg(
        F.count("*").alias("funds"),
        F.min("growth").alias("min_growth"),
        F.max("growth").alias("max_growth"),
        F.min(F.struct("growth", "fund_name"))["fund_name"].alias("lowest_fund"),
        F.min(F.struct(money.negate("growth"), "fund_name"))["fund_name"].alias(
            "highest_fund"
        ),
    )
    return growth_ranges.filter(money.subtract("max_growth", "min_growth") > tolerance)


def find_stale_holdings(
    valuations: DataFrame, report_date: date, max_age_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return holdings whose latest valuation is stale, with the number of later dates on which their fund reported.

    Missed dates suggest that the company was sold. A count of zero means that the whole fund has stopped reporting.
    """
    reported = valuations.filter(F.col("valuation_date") <= report_date).select(
        "fund_name",
        "company_id",
        F.col("valuation_date").alias("last_date"),
        F.col("valuation_amount").alias("last_amount"),
    )
    stale_holdings = (
        first_per_key(reported, HOLDING_KEY, [F.desc("last_date")])
        .withColumn("age_days", F.datediff(F.lit(report_date), "last_date"))
        .filter(F.col("age_days") > max_age_days)
    )
    later_date_count = (
        F.row_number()
        .over(ordered_window(["fund_name"], F.desc("last_date")))
        .cast("long")
        - 1
    )
    reporting_dates = (
        reported.select("fund_name", "last_date")
        .distinct()
        .withColumn("missed_dates", later_date_count)
    )
    return lookup_join(stale_holdings, reporting_dates, ["fund_name", "last_date"])
