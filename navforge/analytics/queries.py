"""Job entry points that build each report from an input folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navforge.analytics import currency, estimates, exposure, performance, series
from navforge.models.book import Book
from navforge.policy import FIRST_BUSINESS_DATE, REPORT_DATE
from navforge.session import with_low_resource_settings
from navforge.sources.extracts import read_table
from navforge.sources.scratch import materialize
from navforge.sources.warehouse import Warehouse


def fund_nav_daily(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish fund NAV forward-filled to every calendar day."""
    daily_nav = series.forward_fill_daily_nav(Book.open(spark, data_dir).fund_nav)
    return Warehouse(spark, output).publish("marts", "fund_nav_daily", daily_nav)


def portfolio_nav_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total NAV of all funds by fund sector and calendar day."""
    book = Book.open(spark, data_dir)
    return series.compute_portfolio_daily_nav(book.fund_nav, book.fund_sectors)


def fund_nav_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's quarterly capital account roll-forward, from opening to closing NAV."""
    return series.compute_nav_rollforward(Book.open(spark, data_dir).nav_trail)


@with_low_resource_settings
def fund_nav_as_known(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each quarter-end NAV as known at the accounting close 45 days later, and its subsequent revision."""
    book = Book.open(spark, data_dir)
    return materialize(
        series.compute_point_in_time_nav(
            book.fund_rows, book.fund_nav, FIRST_BUSINESS_DATE, report_date
        )
    )


def fund_nav_fx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return fund NAV in every reporting currency, and publish invalid and conflicting rates for review."""
    rates = read_table(spark, data_dir, "fx_rates")
    Warehouse(spark, output).publish(
        "quality", "fx_rate_issues", currency.find_rate_issues(rates)
    )
    return currency.convert_nav(Book.open(spark, data_dir).fund_nav, rates)


@with_low_resource_settings
def exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return look-through NAV by date, company sector and geography, with subtotals."""
    book = Book.open(spark, data_dir)
    return materialize(
        exposure.build_exposure_cube(book.company_nav_scaled, book.stg_company)
    )


@with_low_resource_settings
def company_lookthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposure to each company across all funds that hold it, ranked within each date."""
    return exposure.compute_lookthrough_exposure(
        Book.open(spark, data_dir).company_nav_scaled
    )


@with_low_resource_settings
def fund_top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's ten largest holdings and its portfolio concentration per valuation date."""
    return materialize(
        exposure.rank_top_holdings(Book.open(spark, data_dir).fct_company_valuation)
    )


def fund_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of funds with companies in common, and the Jaccard similarity of their portfolios."""
    book = Book.open(spark, data_dir)
    return exposure.compute_fund_overlap(
        exposure.exclude_catch_all_holdings(book.holdings, book.dim_company)
    )


def coinvestment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of funds connected through shared portfolio companies."""
    book = Book.open(spark, data_dir)
    return exposure.find_coinvestment_groups(
        exposure.exclude_catch_all_holdings(book.holdings, book.dim_company),
        book.fund_rows,
    )


def fund_multiples(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each fund's commitments, paid-in capital, distributions, unfunded balance and value multiples."""
    return performance.compute_multiples(
        Book.open(spark, data_dir).nav_trail, report_date
    )


def vintage_quartiles(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Rank each fund against its peers of the same vintage year and sector."""
    book = Book.open(spark, data_dir)
    return performance.compute_quartiles(
        performance.compute_multiples(book.nav_trail, report_date), book.fund_sectors
    )


def fund_time_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's growth between valuations net of cash flows, chained into an index."""
    return performance.compute_time_weighted_return(
        Book.open(spark, data_dir).nav_trail
    )


def fund_irr(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each fund's IRR as of the report date."""
    cash_flows = performance.build_investor_cash_flows(
        Book.open(spark, data_dir).nav_trail, report_date
    )
    return performance.compute_irr(cash_flows, by="fund_name")


def vintage_pooled_irr(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each vintage year's IRR, computed from the pooled cash flows of its funds."""
    cash_flows = performance.build_investor_cash_flows(
        Book.open(spark, data_dir).nav_trail, report_date
    )
    return performance.compute_irr(cash_flows, by="vintage")


def vintage_j_curve(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each vintage's J-curve: cumulative net cash flow and net value by quarter."""
    return performance.compute_j_curve(
        Book.open(spark, data_dir).nav_trail, report_date
    )


def approx_valuation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of company valuations by sector and year."""
    book = Book.open(spark, data_dir)
    return estimates.estimate_valuation_quantiles(
        book.fct_company_valuation, book.company_sectors
    )


def approx_coverage_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a company sketch per country and quarter, and merge them to estimate coverage over longer periods."""
    sketches = estimates.coverage_summaries(Book.open(spark, data_dir).stg_company)
    return estimates.estimate_coverage_counts(
        Warehouse(spark, output).publish("marts", "coverage_summaries", sketches)
    )
