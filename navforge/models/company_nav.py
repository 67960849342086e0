"""Company NAV: the investor's share of each portfolio company, by ownership percentage or scaled to fund NAV."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.models.fund_nav import amount_for_types
from navforge.models.star import HOLDING_KEY
from navforge.operators.allocation import allocate_largest_remainder
from navforge.operators.dedup import first_per_key
from navforge.operators.joins import lookup_join, union_by_name
from navforge.operators.temporal import (
    asof_join,
    ordered_window,
    interval_join,
    sum_overlapping_intervals,
    cumulative_window,
    to_intervals,
)
from navforge.policy import COMMITMENT, STALE_AFTER_DAYS

FUND_DATE_KEY = ("fund_name", "nav_date")
# Number of salt buckets for company ids that share a name within a fund, used before taking the overall maximum.
BUCKETS_PER_NAME = 64


def commitments_to_date(events: DataFrame, valuations: DataFrame) -> DataFrame:
    """Compute each known fund's cumulative commitments on its reporting dates (event and company valuation dates)."""
    asof_date = F.col("asof_date")
    event_dates_df = events.withColumns(
        {"asof_date": F.col("transaction_date"), "_is_known": F.lit(True)}
    )
    valuation_dates_df = valuations.select(
        "fund_name", F.col("valuation_date").alias("asof_date")
    ).distinct()
    unbounded_window = ordered_window(["fund_name"], asof_date).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        union_by_name([event_dates_df, valuation_dates_df])
        .groupBy("fund_name", asof_date)
        .agg(
            F.try_sum(
                F.when(asof_date.isNotNull(), amount_for_types(COMMITMENT))
            ).alias("_new"),
            F.max("_is_known").alias("_is_known"),
        )
        .withColumns(
            {
                "commitments_to_date": money.exact_sum(
                    "_new", cumulative_window(["fund_name"], asof_date)
                ),
                "_is_known": F.max("_is_known").over(unbounded_window),
            }
        )
        .filter(F.col("_is_known") & asof_date.isNotNull())
        .select("fund_name", asof_date, "commitments_to_date")
    )


def share_of_fund(amount_col: str) -> Column:
    """Divide an amount by the fund size. The result may exceed 1, and is 0 if the size is null or not positive."""
    return F.when(
        F.col("fund_size") > 0, money.divide(amount_col, "fund_size")
    ).otherwise(money.zero())


def fund_ownership(commitments: DataFrame, dim_fund: DataFrame) -> DataFrame:
    """Compute the investor's ownership share, with one row per fund, reporting date and reported fund size."""
    ownership_pct = share_of_fund("commitments_to_date")
    return lookup_join(commitments, dim_fund, ["fund_name"]).select(
        "fund_name",
        "fund_size",
        "asof_date",
        "commitments_to_date",
        ownership_pct.alias("ownership_pct"),
    )


def compute_ownership_nav(valuations: DataFrame, ownership: DataFrame) -> DataFrame:
    """Multiply each company's latest valuation, forward-filled indefinitely, by the investor's share of the fund.

    Companies are identified by name. If several ids share a name and date, the largest amount is used.
    No shuffle is keyed on date, which keeps a holding's valuations together so their repeated names compress well.
    """
    name_key = ["company_name", "fund_name"]
    date_col = "valuation_date"
    order_by = [F.desc_nulls_last("company_valuation")]
    per_name_df = valuations.filter(F.col(date_col).isNotNull()).select(
        *name_key,
        date_col,
        F.col("valuation_amount").alias("company_valuation"),
        F.pmod(F.xxhash64("company_id"), F.lit(BUCKETS_PER_NAME)).alias("_part"),
    )
    for partition_cols in ([*name_key, "_part"], name_key):
        per_name_df = first_per_key(
            per_name_df.repartition(*partition_cols),
            [*partition_cols, date_col],
            order_by,
        ).drop("_part")
    intervals_df = to_intervals(per_name_df, name_key, date_col)
    shares_df = ownership.select(
        "fund_name", F.col("asof_date").alias("nav_date"), "ownership_pct"
    )
    return interval_join(
        intervals_df, shares_df, ["fund_name"], "nav_date", lanes=1
    ).select(
        "fund_name",
        "company_name",
        "nav_date",
        "company_valuation",
        "ownership_pct",
        money.multiply("company_valuation", "ownership_pct").alias("company_nav"),
    )


def compute_scaled_nav(valuations: DataFrame, fund_nav: DataFrame) -> DataFrame:
    """Allocate fund NAV across the companies valued on the same date, pro rata by valuation.

    The scale factor is rounded to 9 decimal places first, so the total can differ from fund NAV by a few cents.
    """
    companies_df = valuations.filter(F.col("valuation_date").isNotNull()).select(
        "fund_name",
        "company_id",
        "company_name",
        F.col("valuation_date").alias("nav_date"),
        F.col("valuation_amount").alias("company_valuation"),
    )
    nav_df = fund_nav.select(
        "fund_name", F.col("date").alias("nav_date"), F.col("nav").alias("fund_nav")
    )
    totals_df = companies_df.groupBy(*FUND_DATE_KEY).agg(
        F.try_sum("company_valuation").alias("total_company_valuation")
    )
    scale_factors_df = nav_df.join(
        totals_df.filter(F.col("total_company_valuation") != 0), list(FUND_DATE_KEY)
    ).withColumn("scale_pct", money.divide("fund_nav", "total_company_valuation"))
    return lookup_join(companies_df, scale_factors_df, FUND_DATE_KEY).withColumn(
        "company_nav", money.multiply("company_valuation", "scale_pct")
    )


def compute_forward_filled_scaled_nav(
    valuations: DataFrame, fund_nav: DataFrame, max_age_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Allocate fund NAV on every NAV date across companies whose latest valuation is at most ``max_age_days`` old.

    Totals are computed from the boundaries of the validity intervals, so the large result is never shuffled.
    """
    dated_df = valuations.filter(F.col("valuation_date").isNotNull()).select(
        *HOLDING_KEY,
        "valuation_date",
        F.col("valuation_amount").alias("company_valuation"),
    )
    intervals_df = (
        to_intervals(dated_df, HOLDING_KEY, "valuation_date")
        .withColumn(
            "valid_to", F.least("valid_to", F.date_add("valid_from", max_age_days + 1))
        )
        .filter(F.col("company_valuation").isNotNull())
    )
    totals_df = sum_overlapping_intervals(
        intervals_df, ["fund_name"], "company_valuation"
    ).select("fund_name", "day", "total")
    scale_factors_df = (
        asof_join(fund_nav, totals_df, ["fund_name"], on="date", since="day")
        .filter(F.col("total") != 0)
        .select(
            "fund_name",
            F.col("date").alias("nav_date"),
            money.divide("nav", "total").alias("scale_pct"),
        )
    )
    return interval_join(
        intervals_df, scale_factors_df, ["fund_name"], "nav_date"
    ).select(
        "fund_name",
        "company_id",
        "nav_date",
        F.col("valid_from").alias("valuation_date"),
        "company_valuation",
        "scale_pct",
        money.multiply("company_valuation", "scale_pct").alias("company_nav"),
    )


def allocate_nav_cents(scaled_nav: DataFrame) -> DataFrame:
    """Allocate fund NAV in whole cents that sum exactly to the total, using the largest remainder method."""
    valued_df = scaled_nav.dropna(subset="company_valuation").withColumn(
        "fund_nav_cents", money.to_cents("fund_nav")
    )
    allocated_df = allocate_largest_remainder(
        valued_df,
        FUND_DATE_KEY,
        "company_id",
        "fund_nav_cents",
        "company_valuation",
        "total_company_valuation",
    )
    company_nav_cents = F.col("share").alias("company_nav_cents")
    return allocated_df.select(
        "fund_name", "company_id", "nav_date", "fund_nav_cents", company_nav_cents
    )
