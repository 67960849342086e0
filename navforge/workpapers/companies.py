"""Intermediate steps in computing company NAV from company rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.models import star
from navforge.models.book import Book
from navforge.operators.joins import lookup_join
from navforge.operators.temporal import interval_join, to_intervals
from navforge.session import with_low_resource_settings
from navforge.sources.scratch import materialize

PORTFOLIO_KEYS = ["fund_name", "valuation_date"]
VALUATION_COLUMNS = ("fund_name", "company_id", "valuation_date", "valuation_amount")


def rows_with_required_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged company rows that have all keys required by the star schema."""
    valid_df = star.filter_identified_companies(Book.open(spark, data_dir).company_rows)
    return valid_df.select(
        "fund_name", "company_id", "company_name", "transaction_date", "source_filename"
    )


def company_ids_with_multiple_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company IDs with multiple names. The ownership method treats each name as a separate company."""
    by_id = (
        Book.open(spark, data_dir)
        .company_rows.dropna(subset="company_id")
        .groupBy("company_id")
    )
    return by_id.agg(F.count_distinct("company_name").alias("names")).filter(
        F.col("names") > 1
    )


def latest_company_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and amount of each holding's latest valuation, even if the amount is null."""
    return (
        _get_company_valuations(Book.open(spark, data_dir))
        .groupBy("fund_name", "company_id")
        .agg(
            F.max("valuation_date").alias("last_date"),
            F.max_by("valuation_amount", "valuation_date").alias("amount"),
        )
    )


@with_low_resource_settings
def forward_filled_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each holding's valuations onto its fund's NAV dates."""
    book = Book.open(spark, data_dir)
    intervals_df = to_intervals(
        _get_company_valuations(book), star.HOLDING_KEY, "valuation_date"
    )
    filled_df = interval_join(
        intervals_df, book.fund_nav, ["fund_name"], "date", lanes=1
    ).select(
        "fund_name",
        "company_id",
        "date",
        F.col("valid_from").alias("valuation_date"),
        "valuation_amount",
    )
    return materialize(filled_df)


def valuations_with_fund_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join company valuations to the fund NAV on the same date, dropping unmatched valuations."""
    book = Book.open(spark, data_dir)
    return lookup_join(
        _get_company_valuations(book), _get_fund_navs(book), PORTFOLIO_KEYS
    )


def portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum company valuations per fund and date."""
    return _compute_portfolio_totals(Book.open(spark, data_dir))


def nonzero_portfolio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null, nonzero portfolio totals, which are valid divisors for fund NAV."""
    return portfolio_totals(spark, data_dir).filter(F.col("total") != 0)


def portfolio_totals_with_fund_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join portfolio totals to the fund NAV on the same date. Unmatched totals are excluded from scaled NAV."""
    book = Book.open(spark, data_dir)
    return _compute_portfolio_totals(book).join(
        _get_fund_navs(book), PORTFOLIO_KEYS, "left"
    )


def rounding_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of each fund NAV that the scaled method leaves unallocated by rounding the scale factor."""
    scaled_navs = Book.open(spark, data_dir).company_nav_scaled
    factors = scaled_navs.select(
        "fund_name", "nav_date", "fund_nav", "total_company_valuation", "scale_pct"
    ).distinct()
    return factors.withColumn(
        "allocated", money.multiply("total_company_valuation", "scale_pct")
    ).withColumn("residual", money.subtract("fund_nav", "allocated"))


def _get_company_valuations(book: Book) -> DataFrame:
    return book.fct_company_valuation.select(*VALUATION_COLUMNS).filter(
        F.col("valuation_date").isNotNull()
    )


def _get_fund_navs(book: Book) -> DataFrame:
    return book.fund_nav.withColumnRenamed("date", "valuation_date")


def _compute_portfolio_totals(book: Book) -> DataFrame:
    return (
        _get_company_valuations(book)
        .groupBy(*PORTFOLIO_KEYS)
        .agg(F.try_sum("valuation_amount").alias("total"))
    )
