"""Intermediate steps in computing fund NAV and ownership from fund events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.models import star
from navforge.models.book import Book
from navforge.models.company_nav import share_of_fund
from navforge.models.fund_nav import FLOW_COLUMNS, amount_for_types
from navforge.operators.dedup import first_per_key
from navforge.operators.joins import lookup_join
from navforge.operators.temporal import asof_join
from navforge.policy import (
    CASH_FLOW_TYPES,
    COMMITMENT,
    FIRST_BUSINESS_DATE,
    REPORT_DATE,
    VALUATION,
)

EVENT_COLUMNS = (
    "fund_name",
    "transaction_date",
    "transaction_type",
    "transaction_amount",
)


def journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged fund rows, including superseded versions, with journal entry column names."""
    column_mapping = {
        "transaction_date": "entry_date",
        "transaction_type": "entry_type",
        "transaction_index": "version",
        "transaction_amount": "amount",
    }
    return (
        Book.open(spark, data_dir)
        .fund_rows.select("fund_name", *column_mapping)
        .withColumnsRenamed(column_mapping)
    )


def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each fund event, with its index and alphabetically first source file."""
    versions = Book.open(spark, data_dir).fund_rows.select(
        *star.EVENT_COLUMNS, "source_filename"
    )
    return first_per_key(
        versions, star.EVENT_KEY, [*star.event_precedence(), "source_filename"]
    )


def event_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each fund event by whether it sets NAV, adjusts NAV, adds to ownership or only adds a date."""
    transaction_type = F.col("transaction_type")
    role = (
        F.when(transaction_type == VALUATION, "sets_nav")
        .when(transaction_type.isin(*CASH_FLOW_TYPES), "moves_nav")
        .when(transaction_type == COMMITMENT, "adds_ownership")
        .otherwise("adds_date")
    )
    return _load_fund_events(spark, data_dir).withColumn("role", role)


def fund_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valuation events that anchor fund NAV."""
    return _load_fund_events(spark, data_dir).filter(
        F.col("transaction_type") == VALUATION
    )


def cash_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calls and distributions that adjust fund NAV between valuations."""
    return _load_fund_events(spark, data_dir).filter(
        F.col("transaction_type").isin(*CASH_FLOW_TYPES)
    )


def events_out_of_period(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return fund events before the first business date or after the report date. The marts still include them."""
    return _load_fund_events(spark, data_dir).filter(
        ~F.col("transaction_date").between(FIRST_BUSINESS_DATE, report_date)
    )


def events_with_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fund events to the fund dimension, producing one row per event and fund size."""
    book = Book.open(spark, data_dir)
    return lookup_join(
        book.fct_fund_event.select(*EVENT_COLUMNS), book.dim_fund, ["fund_name"]
    )


def event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's distinct event dates, which are its candidate NAV dates."""
    return (
        Book.open(spark, data_dir)
        .fund_rows.select("fund_name", "transaction_date")
        .dropna()
        .distinct()
    )


def daily_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot event amounts by type for each fund and date. Deduplication leaves at most one event of each type."""
    columns_by_type = {VALUATION: "valuation", **FLOW_COLUMNS}
    amounts = [
        F.any_value(amount_for_types(txn_type), ignoreNulls=True).alias(name)
        for txn_type, name in columns_by_type.items()
    ]
    return (
        _load_fund_events(spark, data_dir)
        .groupBy("fund_name", "transaction_date")
        .agg(*amounts)
    )


def last_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event date per fund and transaction type."""
    by_type = Book.open(spark, data_dir).fund_rows.groupBy(
        "fund_name", "transaction_type"
    )
    return by_type.agg(F.max("transaction_date").alias("last_date"))


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each fund's calls, distributions and commitments over all dates, defaulting to 0."""
    totals = [
        money.exact_sum(amount_for_types(txn_type)).alias(name)
        for txn_type, name in FLOW_COLUMNS.items()
    ]
    return _load_fund_events(spark, data_dir).groupBy("fund_name").agg(*totals)


def anchor_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valuation as of each event date, or null before the fund's first valuation."""
    valuations = (
        fund_valuations(spark, data_dir)
        .dropna(subset="transaction_date")
        .drop("transaction_type")
    )
    anchors = valuations.toDF("fund_name", "anchor_date", "anchor_amount")
    return asof_join(
        event_dates(spark, data_dir),
        anchors,
        ["fund_name"],
        on="transaction_date",
        since="anchor_date",
    )


def flows_since_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net cash flow after the anchor valuation, up to and including each event date."""
    anchored_df = Book.open(spark, data_dir).nav_trail.filter(
        F.col("anchor_date").isNotNull()
    )
    net_flow = money.add("calls_since", "distributions_since")
    return anchored_df.select(
        "fund_name", "date", "anchor_date", net_flow.alias("net_flow")
    )


def nav_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund NAV sorted by fund and date."""
    return Book.open(spark, data_dir).fund_nav.orderBy("fund_name", "date")


def reporting_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's date spine for ownership: the union of its event dates and company valuation dates."""
    return Book.open(spark, data_dir).commitments_to_date.select(
        "fund_name", "asof_date"
    )


def cumulative_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investor's cumulative commitments to each fund as of each reporting date."""
    return Book.open(spark, data_dir).commitments_to_date


def nav_with_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fund NAV to the cumulative commitments as of its date."""
    book = Book.open(spark, data_dir)
    return book.fund_nav.join(
        book.commitments_to_date.withColumnRenamed("asof_date", "date"),
        ["fund_name", "date"],
    )


def commitment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged commitment as a share of that row's fund size, or 0 if the size is null or non-positive."""
    commitments = Book.open(spark, data_dir).fund_rows.filter(
        F.col("transaction_type") == COMMITMENT
    )
    return commitments.select(
        *EVENT_COLUMNS, "fund_size", share_of_fund("transaction_amount").alias("share")
    )


def _load_fund_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return Book.open(spark, data_dir).fct_fund_event.select(*EVENT_COLUMNS)
