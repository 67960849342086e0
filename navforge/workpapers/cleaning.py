"""Profiles of the cleaning rules. Each lists the distinct raw values with their cleaned value and row count."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from navforge.functions import casts, text
from navforge.models import staging
from navforge.models.book import Book
from navforge.sources.extracts import read_table
from navforge.sources.landing import split_records
from navforge.sources.schemas import COMPANY_DATA, FUND_DATA


def trimmed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company names with leading and trailing whitespace trimmed."""
    return _profile_cleaning_rule(
        read_table(spark, data_dir, COMPANY_DATA), "company_name", text.trim
    )


def normalized_fund_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund names in company rows, normalized for case- and whitespace-insensitive comparison."""
    return _profile_cleaning_rule(
        read_table(spark, data_dir, COMPANY_DATA), "fund_name", text.name_key
    )


def sector_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company sectors in title case."""
    return _profile_cleaning_rule(
        read_table(spark, data_dir, COMPANY_DATA), "sector", text.normalize_label
    )


def fund_name_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund names normalized to the match keys used for entity resolution."""
    return _profile_cleaning_rule(
        read_table(spark, data_dir, FUND_DATA), "fund_name", text.normalize_words
    )


def nullified_blank_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund transaction types with blank values converted to null."""
    return _profile_cleaning_rule(
        read_table(spark, data_dir, FUND_DATA), "transaction_type", text.null_if_blank
    )


def nullified_na_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company regions with ``n/a`` converted to null."""
    return _profile_cleaning_rule(
        read_table(spark, data_dir, COMPANY_DATA), "region", text.null_if_not_available
    )


def country_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company countries normalized to the join key of the country lookup."""
    return _profile_cleaning_rule(
        read_table(spark, data_dir, COMPANY_DATA), "country", text.country_key
    )


def standardized_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company countries with their standard name from the lookup table, if any."""
    book = Book.open(spark, data_dir)
    profile_df = _profile_cleaning_rule(
        book.company_data, "country", text.null_if_not_available
    )
    return staging.standardise_country(
        profile_df.withColumnRenamed("cleaned", "country"), book.country_lookup
    )


def fund_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null raw fund names with their surrogate keys."""
    non_null_df = read_table(spark, data_dir, FUND_DATA).dropna(subset="fund_name")
    return _profile_cleaning_rule(
        non_null_df, "fund_name", lambda name: text.surrogate_key(text.trim(name))
    )


def rounded_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund sizes rounded to the nearest integer."""
    return _profile_cleaning_rule(
        read_table(spark, data_dir, FUND_DATA), "fund_size", casts.round_to_long
    )


def rounded_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund transaction indexes rounded up to integers."""
    return _profile_cleaning_rule(
        read_table(spark, data_dir, FUND_DATA), "transaction_index", casts.ceil_to_long
    )


def decimal_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund transaction amounts cast to exact decimals."""
    return _profile_cleaning_rule(
        read_table(spark, data_dir, FUND_DATA), "transaction_amount", casts.to_money
    )


def parsed_landing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction dates parsed from company landing files; invalid dates become null."""
    fields_df = split_records(
        read_table(spark, data_dir, "landing_lines"), COMPANY_DATA
    ).filter(F.col("problem").isNull())
    return _profile_cleaning_rule(
        fields_df,
        "transaction_date",
        lambda value: casts.parse_strict(value, DateType()),
    )


def _profile_cleaning_rule(
    df: DataFrame, column: str, rule: Callable[[Column], Column]
) -> DataFrame:
    value_counts = df.groupBy(F.col(column).alias("raw_value")).agg(
        F.count("*").alias("row_count")
    )
    return value_counts.select(
        "raw_value", rule(F.col("raw_value")).alias("cleaned"), "row_count"
    )
