"""Fund NAV time series: daily, quarterly and point-in-time as of each accounting close."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.functions.dates import quarter_end, quarter_number
from navforge.models.fund_nav import latest_nav, nav_trail
from navforge.models.star import EVENT_COLUMNS, EVENT_KEY, event_precedence
from navforge.operators.dedup import first_per_key
from navforge.operators.joins import union_by_name
from navforge.operators.temporal import (
    ordered_window,
    sum_overlapping_intervals,
    cumulative_window,
    explode_to_days,
    to_intervals,
)
from navforge.policy import VALUATION

FUND_KEY = ["fund_name"]
CLOSE_AFTER_DAYS = 45


def forward_fill_daily_nav(fund_nav: DataFrame) -> DataFrame:
    """Forward-fill NAV to every day between a fund's first and last NAV date."""
    return explode_to_days(to_intervals(fund_nav, FUND_KEY, "date"), "date").select(
        "fund_name", "date", "nav"
    )


def compute_portfolio_daily_nav(
    fund_nav: DataFrame, fund_sectors: DataFrame
) -> DataFrame:
    """Compute total daily NAV by sector. Only the sector totals are exploded to days, never the per-fund rows."""
    nav_intervals = to_intervals(fund_nav, FUND_KEY, "date").withColumn(
        "valid_to", F.coalesce("valid_to", F.date_add("valid_from", 1))
    )
    totals = sum_overlapping_intervals(
        nav_intervals.join(fund_sectors, "fund_name"), ["sector"], "nav"
    )
    sector_intervals = to_intervals(totals, ["sector"], "day").filter(
        F.col("in_force") > 0
    )
    return explode_to_days(sector_intervals, "date").select(
        "sector",
        "date",
        F.col("in_force").alias("funds"),
        F.col("total").alias("total_nav"),
        F.when(F.col("date") == F.col("valid_from"), F.col("started"))
        .otherwise(0)
        .alias("funds_with_event"),
    )


def compute_nav_rollforward(trail: DataFrame) -> DataFrame:
    """Compute the capital account per fund and quarter: opening NAV, cash flows, change in value and closing NAV.

    Gaps between quarters with events are filled with rows that open and close at the previous closing NAV.
    """
    active_quarter = F.col("_active")
    quarter = F.col("_quarter")
    has_nav = F.col("_latest").isNotNull()
    fund_window = ordered_window(FUND_KEY, active_quarter)
    quarterly_totals = trail.groupBy(
        "fund_name", quarter_number("date").alias("_active")
    ).agg(
        money.exact_sum("calls").alias("calls"),
        money.exact_sum("distributions").alias("distributions"),
        latest_nav().alias("_latest"),
    )
    quarters_in_nav_range = (
        quarterly_totals.withColumn(
            "_final",
            F.max(F.when(has_nav, active_quarter)).over(Window.partitionBy(FUND_KEY)),
        )
        .withColumn(
            "_latest",
            F.last("_latest", ignorenulls=True).over(
                cumulative_window(FUND_KEY, active_quarter)
            ),
        )
        .filter(has_nav & (active_quarter <= F.col("_final")))
    )
    filled_quarters = (
        quarters_in_nav_range.withColumn(
            "_opening", F.lag("_latest.nav").over(fund_window)
        )
        .withColumn(
            "_quiet_until",
            F.coalesce(F.lead(active_quarter).over(fund_window) - 1, active_quarter),
        )
        .withColumn("_quarter", F.explode(F.sequence(active_quarter, "_quiet_until")))
    )

    def fill_inactive(col_name: str, fill_value: Column) -> Column:
        return F.when(quarter == active_quarter, F.col(col_name)).otherwise(fill_value)

    balances = filled_quarters.select(
        "fund_name",
        quarter_end(quarter).alias("quarter_end"),
        fill_inactive("_opening", F.col("_latest.nav")).alias("opening_nav"),
        fill_inactive("calls", money.zero()).alias("calls"),
        fill_inactive("distributions", money.zero()).alias("distributions"),
        F.col("_latest.nav").alias("closing_nav"),
    )
    value_change = money.subtract(
        "closing_nav", "opening_nav", "calls", "distributions"
    )
    return balances.select(
        *balances.columns[:-1], value_change.alias("value_change"), "closing_nav"
    )


def compute_point_in_time_nav(
    fund_rows: DataFrame,
    fund_nav: DataFrame,
    start_date: date,
    end_date: date,
    close_after_days: int = CLOSE_AFTER_DAYS,
) -> DataFrame:
    """Compute each quarter-end NAV from the rows that had landed by the close, alongside its currently known value.

    Covers the quarters of ``start_date`` through ``end_date``, inclusive. ``fund_rows`` must include ``landed_at``.
    """
    start_quarter = quarter_number(F.lit(start_date))
    end_quarter = quarter_number(F.lit(end_date))
    known_nav = _compute_nav_at_closes(
        fund_rows, start_quarter, end_quarter, close_after_days
    )
    nav_intervals = to_intervals(fund_nav, FUND_KEY, "date").withColumns(
        {
            "_from": F.greatest(start_quarter, quarter_number("valid_from")),
            "_to": quarter_number("valid_to"),
        }
    )
    final_nav = _explode_quarters(nav_intervals, end_quarter).select(
        "fund_name", "_quarter", "nav"
    )
    return (
        union_by_name([known_nav, final_nav])
        .groupBy("fund_name", quarter_end("_quarter").alias("quarter_end"))
        .agg(
            F.max("_known.date").alias("known_date"),
            F.max("_known.nav").alias("known_nav"),
            F.max("nav").alias("final_nav"),
        )
        .withColumn("revision", money.subtract("final_nav", "known_nav"))
    )


def _compute_nav_at_closes(
    fund_rows: DataFrame,
    start_quarter: Column,
    end_quarter: Column,
    close_after_days: int,
) -> DataFrame:
    """Build a snapshot of the event versions visible at each close, and return its latest NAV as ``_known``."""
    first_close_quarter = quarter_number(
        F.date_sub(F.to_date("landed_at"), close_after_days)
    )
    versions = fund_rows.filter(F.col("transaction_date").isNotNull()).select(
        *EVENT_COLUMNS,
        F.greatest(
            start_quarter, first_close_quarter, quarter_number("transaction_date")
        ).alias("_from")
    )
    # Deduplicating per event and close bounds a fund's row count by the date range, so it fits in one partition.
    versions = first_per_key(
        versions, [*EVENT_KEY, "_from"], event_precedence()
    ).repartition("fund_name")
    visible_versions = _explode_quarters(_add_superseded_quarter(versions), end_quarter)
    snapshots = first_per_key(
        visible_versions, [*EVENT_KEY, "_quarter"], event_precedence()
    )
    snapshot_key = ["fund_name", "_quarter"]
    return (
        nav_trail(snapshots, snapshot_key)
        .groupBy(snapshot_key)
        .agg(latest_nav().alias("_known"))
        .dropna()
    )


def _add_superseded_quarter(versions: DataFrame) -> DataFrame:
    """Add ``_to``: the first quarter whose close includes a later valuation that is never retracted.

    From then on a version cannot affect the latest NAV, so most versions explode to one quarter instead of all.
    """
    never_retracted = F.bool_and(F.col("transaction_amount").isNotNull()).over(
        Window.partitionBy(*EVENT_KEY)
    )
    superseding_quarter = F.when(
        (F.col("transaction_type") == VALUATION) & never_retracted, F.col("_from")
    )
    later_dates_window = ordered_window(
        FUND_KEY, F.unix_date("transaction_date").desc()
    ).rangeBetween(Window.unboundedPreceding, -1)
    return versions.withColumn("_firm_from", superseding_quarter).withColumn(
        "_to", F.min("_firm_from").over(later_dates_window)
    )


def _explode_quarters(df: DataFrame, end_quarter: Column) -> DataFrame:
    """Explode to one row per ``_quarter`` from ``_from`` to ``_to`` (exclusive), capped at ``end_quarter``."""
    last_quarter = F.least(F.col("_to") - 1, end_quarter)
    return df.filter(F.col("_from") <= last_quarter).withColumn(
        "_quarter", F.explode(F.sequence("_from", last_quarter))
    )
