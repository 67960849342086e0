"""Fund NAV: the latest valuation plus subsequent cash flows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.operators.temporal import cumulative_window
from navforge.policy import CALL, CASH_FLOW_TYPES, COMMITMENT, DISTRIBUTION, VALUATION

FLOW_COLUMNS = {CALL: "calls", DISTRIBUTION: "distributions", COMMITMENT: "commitments"}


def amount_for_types(*transaction_types: str) -> Column:
    """Return the event's amount if it has one of the given transaction types, otherwise null."""
    return F.when(
        F.col("transaction_type").isin(*transaction_types), F.col("transaction_amount")
    )


def nav_trail(
    events: DataFrame, partition_cols: Sequence[str] = ("fund_name",)
) -> DataFrame:
    """Build the NAV audit trail: one row per fund and event date, with every input to its NAV.

    * ``valuation``, ``calls``, ``distributions``, ``commitments``: daily totals, null if there are none.
    * ``anchor_date``, ``anchor_amount``: the latest valuation to date. A valuation withdrawn with a null amount
      remains the anchor, so the fund has no NAV until the next valuation.
    * ``calls_since`` etc.: cumulative flows after the anchor date. Same-day flows are already in the valuation.
    * ``nav``: the anchor amount plus subsequent calls and distributions.

    ``events`` has one row per fund, date and type, so a fund's row count is bounded by its date range. A single
    shuffle by fund therefore covers the daily totals, both windows and any downstream per-fund operations.
    """
    daily_df = (
        events.filter(F.col("transaction_date").isNotNull())
        .repartition(*partition_cols)
        .groupBy(*partition_cols, F.col("transaction_date").alias("date"))
        .agg(
            F.bool_or(F.col("transaction_type") == VALUATION).alias("_is_valued"),
            F.try_sum(amount_for_types(VALUATION)).alias("valuation"),
            *[
                F.try_sum(amount_for_types(flow_type)).alias(name)
                for flow_type, name in FLOW_COLUMNS.items()
            ],
        )
    )
    valuation_date = F.when(F.col("_is_valued"), F.col("date"))
    anchored_df = daily_df.withColumn(
        "anchor_date",
        F.max(valuation_date).over(cumulative_window(partition_cols, "date")),
    )
    anchor_window = cumulative_window([*partition_cols, "anchor_date"], "date")
    is_after_anchor = F.col("date") > F.col("anchor_date")
    cumulative_flows = {
        f"{name}_since": money.exact_sum(
            F.when(is_after_anchor, F.col(name)), anchor_window
        )
        for name in FLOW_COLUMNS.values()
    }
    trail = anchored_df.withColumns(
        {"anchor_amount": F.first("valuation").over(anchor_window), **cumulative_flows}
    )
    return trail.withColumn("nav", nav_for_flow_types(CASH_FLOW_TYPES)).drop(
        "_is_valued"
    )


def nav_for_flow_types(flow_types: Sequence[str]) -> Column:
    """Return the NAV expression for an audit trail row, treating the given transaction types as flows."""
    return money.add(
        "anchor_amount",
        *[f"{FLOW_COLUMNS[flow_type]}_since" for flow_type in flow_types],
    )


def filter_rows_with_nav(trail: DataFrame) -> DataFrame:
    """Return the audit trail rows that have a NAV."""
    return trail.filter(F.col("anchor_amount").isNotNull())


def fund_nav(trail: DataFrame) -> DataFrame:
    """Build the fund NAV mart."""
    return filter_rows_with_nav(trail).select("fund_name", "date", "nav")


def compute_fund_nav_with_flows(
    trail: DataFrame, flow_types: Sequence[str], effect: str
) -> DataFrame:
    """Recompute fund NAV using ``flow_types``. ``effect`` names the column for the difference from the default NAV."""
    comparison_df = (
        filter_rows_with_nav(trail)
        .withColumnRenamed("nav", "_usual")
        .withColumn("nav", nav_for_flow_types(flow_types))
    )
    return comparison_df.select(
        "fund_name", "date", "nav", money.subtract("nav", "_usual").alias(effect)
    )


def explain_fund_nav(trail: DataFrame) -> DataFrame:
    """Return the audit trail for every event date, with a ``status`` column that explains any missing NAV."""
    status = (
        F.when(F.col("anchor_date").isNull(), "no_valuation")
        .when(F.col("anchor_amount").isNull(), "null_valuation")
        .otherwise("ok")
    )
    return trail.withColumn("status", status).select(
        "fund_name",
        "date",
        "anchor_date",
        "anchor_amount",
        "calls_since",
        "distributions_since",
        "status",
        "nav",
    )


def latest_nav() -> Column:
    """Return an aggregate that selects the latest audit trail row with a NAV, as a struct of date, NAV and anchor."""
    nav_struct = F.struct("date", "nav", "anchor_date", "anchor_amount")
    return F.max(F.when(F.col("anchor_amount").isNotNull(), nav_struct))
