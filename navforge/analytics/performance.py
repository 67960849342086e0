"""Fund performance: value multiples, peer quartiles, time-weighted return and internal rate of return (IRR)."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.functions.dates import quarter_end, quarter_number
from navforge.models.fund_nav import latest_nav
from navforge.operators.joins import lookup_join
from navforge.operators.ranking import rank_descending
from navforge.operators.temporal import ordered_window, cumulative_window

FUND_KEY = ["fund_name"]
LOWEST_RATE, HIGHEST_RATE = -0.95, 10.0
# Enough iterations to bring the absolute error of the rate below 1e-8.
BISECTION_ITERATIONS = 30


def compute_multiples(nav_trail: DataFrame, report_date: date) -> DataFrame:
    """Compute each fund's paid-in capital, distributions and NAV in USD, and its DPI, RVPI and TVPI multiples."""
    totals = (
        nav_trail.filter(F.col("date") <= report_date)
        .groupBy("fund_name")
        .agg(
            F.year(F.min("date")).alias("vintage"),
            money.exact_sum("commitments").alias("committed"),
            money.exact_sum("calls").alias("paid_in"),
            money.negate(money.exact_sum("distributions")).alias("distributed"),
            money.subtract(
                money.exact_sum("commitments"), money.exact_sum("calls")
            ).alias("unfunded"),
            latest_nav()["nav"].alias("nav"),
        )
    )
    numerators = {
        "dpi": F.col("distributed"),
        "rvpi": F.col("nav"),
        "tvpi": money.add("distributed", "nav"),
    }
    return totals.withColumns(
        {
            name: F.when(F.col("paid_in") > 0, money.divide(value, "paid_in"))
            for name, value in numerators.items()
        }
    )


def compute_quartiles(fund_multiples: DataFrame, fund_sectors: DataFrame) -> DataFrame:
    """Compute each fund's TVPI rank and quartile within its vintage and sector; 1 is best."""
    peer_key = ["vintage", "sector"]
    funds = fund_multiples.filter(F.col("tvpi").isNotNull()).join(
        fund_sectors, "fund_name"
    )
    ranked = rank_descending(
        funds.select("fund_name", *peer_key, "tvpi"), peer_key, "tvpi", FUND_KEY
    )
    medians = ranked.filter("position = group_size div 2 + 1").select(
        *peer_key, F.col("tvpi").alias("peer_median")
    )
    return lookup_join(ranked, medians, peer_key).select(
        "fund_name",
        *peer_key,
        "tvpi",
        F.col("group_size").alias("peers"),
        F.col("rank").alias("peer_rank"),
        F.expr("1 + 4 * (rank - 1) div group_size").cast("int").alias("quartile"),
        "peer_median",
    )


def compute_time_weighted_return(nav_trail: DataFrame) -> DataFrame:
    """Compute modified Dietz growth factors between consecutive valuations and chain them into an index."""
    valuation_date = F.when(F.col("valuation").isNotNull(), F.col("date"))
    fund_window = ordered_window(FUND_KEY, "end_date")
    period_days = F.datediff("end_date", "start_date")
    # Dollar-days keep the arithmetic exact until the final division, so zero capital and a total loss are both exact.
    dollar_days = money.add(money.multiply("_opening", period_days), "_flow_days")
    growth = money.add("_dollar_days", money.multiply("gain", period_days)).cast(
        "double"
    ) / F.col("_dollar_days")
    return (
        nav_trail.withColumn(
            "end_date",
            F.min(valuation_date).over(cumulative_window(FUND_KEY, F.desc("date"))),
        )
        .filter(F.col("end_date").isNotNull())
        .withColumn("_flow", _net_cash_flow())
        .groupBy("fund_name", "end_date")
        .agg(
            F.max("valuation").alias("_closing"),
            money.exact_sum("_flow").alias("_flows"),
            money.exact_sum(
                money.multiply("_flow", F.datediff("end_date", "date"))
            ).alias("_flow_days"),
        )
        .withColumns(
            {
                "start_date": F.lag("end_date").over(fund_window),
                "_opening": F.lag("_closing").over(fund_window),
            }
        )
        .filter(F.col("start_date").isNotNull())
        .withColumns(
            {
                "gain": money.subtract("_closing", "_opening", "_flows"),
                "_dollar_days": dollar_days,
            }
        )
        .withColumn("growth", F.when(F.col("_dollar_days") > 0, growth))
        .select("fund_name", "start_date", "end_date", "gain", "growth")
        .withColumn(
            "growth_index",
            F.coalesce(
                F.product("growth").over(cumulative_window(FUND_KEY, "end_date")),
                F.lit(1.0),
            ),
        )
    )


def build_investor_cash_flows(nav_trail: DataFrame, report_date: date) -> DataFrame:
    """Return the investor's net cash flow (``amount``) per fund and ``date``, with closing NAV as a terminal inflow.

    Funds without a NAV are excluded. ``flows`` is the row's transaction count; ``vintage`` is the fund's vintage year.
    """
    fund_window = Window.partitionBy(FUND_KEY)
    flow_count = F.col("calls").isNotNull().cast("int") + F.col(
        "distributions"
    ).isNotNull().cast("int")
    cash_flow = F.struct(
        F.col("date"),
        flow_count.alias("flows"),
        money.negate(_net_cash_flow()).alias("amount"),
    )
    terminal_flow = F.struct(
        F.lit(report_date).alias("date"),
        F.lit(1).alias("flows"),
        F.col("_latest.nav").alias("amount"),
    )
    entries = F.array(
        cash_flow, F.when(F.col("date") == F.col("_latest.date"), terminal_flow)
    )
    return (
        nav_trail.filter(F.col("date") <= report_date)
        .withColumns(
            {
                "vintage": F.year(F.min("date").over(fund_window)),
                "_latest": latest_nav().over(fund_window),
            }
        )
        .filter(F.col("_latest.nav").isNotNull())
        .select("fund_name", "vintage", F.inline(entries))
        .filter(F.col("flows") > 0)
    )


def compute_irr(cash_flows: DataFrame, by: str) -> DataFrame:
    """Compute the IRR of each fund or pool of funds: the annual rate at which its net present value (NPV) is zero.

    Flows are netted per day first, which bounds each collected array by the number of days. The root is found by
    bisection, which unlike Newton's method cannot diverge on flows with many sign changes.
    """
    daily_flows = cash_flows.groupBy(by, "date").agg(
        F.sum("flows").alias("flows"), F.try_sum("amount").alias("amount")
    )
    flow = F.struct(
        (F.unix_date("date") / 365).alias("time"),
        F.col("amount").cast("double").alias("amount"),
    )
    bracketed = (
        daily_flows.groupBy(by)
        .agg(
            F.min("date").alias("first_date"),
            F.sum("flows").alias("flows"),
            F.sort_array(F.collect_list(F.when(F.col("amount") != 0, flow))).alias(
                "_cash"
            ),
        )
        .withColumn("_sign_below", _npv_sign(F.lit(LOWEST_RATE)))
        .withColumn(
            "has_root", F.col("_sign_below") * _npv_sign(F.lit(HIGHEST_RATE)) < 0
        )
    )

    def update_lower_bound(rate: Column, step: Column) -> Column:
        return F.when(
            _npv_sign(rate + step) == F.col("_sign_below"), rate + step
        ).otherwise(rate)

    steps = [
        (HIGHEST_RATE - LOWEST_RATE) / 2**iteration
        for iteration in range(1, BISECTION_ITERATIONS + 1)
    ]
    root = (
        F.aggregate(F.lit(steps), F.lit(LOWEST_RATE), update_lower_bound)
        + steps[-1] / 2
    )
    return bracketed.select(
        by,
        "first_date",
        "flows",
        "has_root",
        F.when(F.col("has_root"), root).alias("irr"),
    )


def compute_j_curve(nav_trail: DataFrame, report_date: date) -> DataFrame:
    """Compute cumulative paid-in capital and distributions, and remaining NAV, per vintage and quarter with events.

    Each fund's NAV is carried forward to the report date by summing its deltas, so inactive quarters need no rows.
    """
    quarterly_totals = (
        nav_trail.filter(F.col("date") <= report_date)
        .groupBy("fund_name", quarter_end(quarter_number("date")).alias("quarter_end"))
        .agg(
            money.exact_sum("calls").alias("paid_in"),
            money.negate(money.exact_sum("distributions")).alias("distributed"),
            latest_nav()["nav"].alias("nav"),
        )
    )
    preceding_window = ordered_window(FUND_KEY, "quarter_end").rowsBetween(
        Window.unboundedPreceding, -1
    )
    deltas = quarterly_totals.withColumns(
        {
            "vintage": F.year(
                F.first("quarter_end").over(cumulative_window(FUND_KEY, "quarter_end"))
            ),
            "nav": money.subtract(
                "nav",
                money.or_zero(F.last("nav", ignorenulls=True).over(preceding_window)),
            ),
        }
    )
    measures = ("paid_in", "distributed", "nav")
    return (
        deltas.groupBy("vintage", "quarter_end")
        .agg(*[money.exact_sum(name).alias(name) for name in measures])
        .withColumns(
            {
                name: money.exact_sum(
                    name, cumulative_window(["vintage"], "quarter_end")
                )
                for name in measures
            }
        )
        .withColumn("net_cash", money.subtract("distributed", "paid_in"))
        .withColumn("net_value", money.add("net_cash", "nav"))
    )


def _net_cash_flow() -> Column:
    return money.add(money.or_zero("calls"), money.or_zero("distributions"))


def _npv_sign(rate: Column) -> Column:
    """Return the sign of the NPV at ``rate``, valued at the first or last flow so no factor exceeds 1 and overflows."""
    cash_flows = F.col("_cash")
    reference_time = F.try_element_at(cash_flows, F.when(rate < 0, -1).otherwise(1))[
        "time"
    ]

    def add_discounted(acc: Column, flow: Column) -> Column:
        return acc + flow["amount"] * F.pow(1 + rate, reference_time - flow["time"])

    return F.signum(F.aggregate(cash_flows, F.lit(0.0), add_discounted))
