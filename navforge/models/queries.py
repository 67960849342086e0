"""Standalone jobs that each build one model from an input directory.

Jobs for stored models take an ``output`` directory and return the written table. By default they write to scratch.
"""

from pyspark.sql import DataFrame, SparkSession

from navforge.models import company_nav, history, staging
from navforge.models import fund_nav as nav_rules
from navforge.models.book import Book
from navforge.policy import CASH_FLOW_TYPES, COMMITMENT
from navforge.session import with_low_resource_settings
from navforge.sources.extracts import read_country_csv
from navforge.sources.warehouse import Warehouse, publish_view


def load_country_seed(
    spark: SparkSession, country_csv: str, output: str | None = None
) -> DataFrame:
    """Load the country name mapping from a CSV file, and write it along with the derived lookup table."""
    warehouse = Warehouse(spark, output)
    country_map = warehouse.publish(
        "refdata", "country_map", read_country_csv(spark, country_csv)
    )
    return warehouse.publish(
        "refdata", "country_lookup", staging.country_lookup(country_map)
    )


def stg_fund(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the fund extract with cleaned strings, exact numeric types, standardized countries and lineage."""
    return Warehouse(spark, output).publish(
        "staging", "stg_fund", Book.open(spark, data_dir).stg_fund
    )


def stg_company(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the company extract with cleaned strings, decimal amounts, standardized countries and lineage."""
    return Warehouse(spark, output).publish(
        "staging", "stg_company", Book.open(spark, data_dir).stg_company
    )


def dim_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fund dimension view, with a stable surrogate key and one row per fund and reported size."""
    return publish_view("intermediate", "dim_fund", Book.open(spark, data_dir).dim_fund)


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dimension view of company ids and names, shared across all funds."""
    return publish_view(
        "intermediate", "dim_company", Book.open(spark, data_dir).dim_company
    )


def bridge_fund_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bridge view that links funds to the companies they report."""
    return publish_view(
        "intermediate",
        "bridge_fund_company",
        Book.open(spark, data_dir).bridge_fund_company,
    )


def fct_fund_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fund event fact view, deduplicated to the latest version of each event."""
    return publish_view(
        "intermediate", "fct_fund_event", Book.open(spark, data_dir).fct_fund_event
    )


def fct_company_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the company valuation fact view for known funds, deduplicated to the latest version of each valuation."""
    return publish_view(
        "intermediate",
        "fct_company_valuation",
        Book.open(spark, data_dir).fct_company_valuation,
    )


@with_low_resource_settings
def company_valuation_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the version history of each company valuation, with the period during which each version was current."""
    book = Book.open(spark, data_dir)
    history_df = history.build_valuation_history(book.company_rows, book.fund_rows)
    return Warehouse(spark, output).publish("history", "company_valuation", history_df)


def fund_nav(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each fund's NAV on every event date: its latest valuation plus subsequent calls and distributions."""
    return Warehouse(spark, output).publish(
        "marts", "fund_nav", Book.open(spark, data_dir).fund_nav
    )


def fund_nav_with_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund NAV with commitments included as flows, and the difference from the default NAV."""
    trail = Book.open(spark, data_dir).nav_trail
    return nav_rules.compute_fund_nav_with_flows(
        trail, (*CASH_FLOW_TYPES, COMMITMENT), effect="commitment_effect"
    )


def fund_nav_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valuation and flows that make up each NAV, and the reason for any event date without a NAV."""
    return nav_rules.explain_fund_nav(Book.open(spark, data_dir).nav_trail)


def fund_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the investor's ownership share of each fund on every reporting date."""
    return Book.open(spark, data_dir).fund_ownership


@with_low_resource_settings
def company_nav_ownership(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write company NAV, computed as the latest valuation times the investor's share of the fund."""
    mart_df = Book.open(spark, data_dir).company_nav_ownership
    return Warehouse(spark, output).publish("marts", "company_nav_ownership", mart_df)


def company_nav_scaled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write company NAV, computed as each company's pro rata share of fund NAV."""
    mart_df = Book.open(spark, data_dir).company_nav_scaled
    return Warehouse(spark, output).publish("marts", "company_nav_scaled", mart_df)


def company_nav_scaled_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled company NAV on every NAV date, forward-filling valuations for up to 180 days."""
    book = Book.open(spark, data_dir)
    return company_nav.compute_forward_filled_scaled_nav(
        book.latest_valuations, book.fund_nav
    )


def company_nav_cent_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scaled company NAV in whole cents that sum exactly to fund NAV."""
    return company_nav.allocate_nav_cents(Book.open(spark, data_dir).company_nav_scaled)


def dim_fund_current(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per fund, with its latest size and attributes."""
    dimension_df = Book.open(spark, data_dir).dim_fund_current
    return Warehouse(spark, output).publish(
        "intermediate", "dim_fund_current", dimension_df
    )


@with_low_resource_settings
def dim_company_current(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per company, with the latest name and attributes reported by any fund."""
    dimension_df = Book.open(spark, data_dir).dim_company_current
    return Warehouse(spark, output).publish(
        "intermediate", "dim_company_current", dimension_df
    )


def fund_size_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the effective-dated history of each fund's size."""
    history_df = Book.open(spark, data_dir).fund_size_history
    return Warehouse(spark, output).publish(
        "intermediate", "fund_size_history", history_df
    )
