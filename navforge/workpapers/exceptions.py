"""Data quality failures by check type, for investigating one rule at a time."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.models.book import Book
from navforge.models.lineage import FACT_MODELS, LAYERS
from navforge.operators.joins import union_by_name
from navforge.policy import RUN_DATE
from navforge.quality import checks, suites
from navforge.session import with_low_resource_settings
from navforge.sources.scratch import materialize


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows that fail a not-null check, with one row per missing value."""
    return _get_check_failures(Book.open(spark, data_dir), {"not_null"}, RUN_DATE)


def values_out_of_range(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return staged rows with a non-positive number or an out-of-range date."""
    return _get_check_failures(
        Book.open(spark, data_dir), {"positive", "min_date", "max_date"}, run_date
    )


def invalid_amount_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged fund rows whose amount has the wrong sign for their transaction type."""
    invalid_df = checks.find_failing_rows(
        Book.open(spark, data_dir).fund_rows, suites.has_expected_sign()
    )
    return invalid_df.select("fund_name", *suites.TRANSACTION_FIELDS, "source_filename")


def duplicate_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate names in the company dimension. The ownership method merges companies that share a name."""
    return checks.find_duplicate_keys(
        Book.open(spark, data_dir).dim_company, ["company_name"]
    )


def ambiguous_valued_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company IDs with multiple names, and names with multiple IDs, in the valuation fact table."""
    return checks.find_one_to_one_violations(
        Book.open(spark, data_dir).fct_company_valuation, "company_id", "company_name"
    )


def duplicate_fund_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sizes shared by multiple funds, as strings. They fail the one-to-one check but are mostly coincidental."""
    violations = checks.find_one_to_one_violations(
        Book.open(spark, data_dir).fund_rows, "fund_name", "fund_size"
    )
    return (
        violations.filter(F.col("issue") == checks.MANY_TO_ONE)
        .drop("issue")
        .toDF("fund_size", "funds")
    )


@with_low_resource_settings
def all_check_results(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the results of all 62 checks without publishing anything, as a dry run of the full refresh."""
    book = Book.open(spark, data_dir).without_countries().with_computed(FACT_MODELS)
    return materialize(
        union_by_name(suites.run_suite(book, layer, run_date) for layer in LAYERS)
    )


def _get_check_failures(
    book: Book, check_names: Collection[str], run_date: date
) -> DataFrame:
    failures = suites.find_staging_failures(
        book.without_countries(), run_date, check_names
    )
    return failures.select(*suites.FAILURE_COLUMNS)
