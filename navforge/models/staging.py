"""Staging models: the two extracts with normalized text, exact numeric types and standardized countries.

Staging does not validate. Invalid and duplicate rows pass through and are reported by the data quality checks.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.functions import casts, text
from navforge.operators.joins import lookup_join
from navforge.policy import FUND_EVENT_TYPES, FUND_SECTORS


def country_lookup(country_map: DataFrame) -> DataFrame:
    """Deduplicate the country mapping to one row per normalized key, so that joins to it never fan out."""
    country_standard = F.col("country_standard")
    return (
        country_map.groupBy(text.country_key("raw_value").alias("key_norm"))
        .agg(
            F.min(country_standard).alias("country_standard"),
            F.count("*").alias("map_rows"),
            (~F.min(country_standard).eqNullSafe(F.max(country_standard))).alias(
                "is_ambiguous"
            ),
        )
        .filter(F.col("key_norm") != "")
    )


def transaction_type() -> Column:
    """Return the normalized ``transaction_type`` column for either raw extract."""
    return text.normalize_label("transaction_type", usual=FUND_EVENT_TYPES).alias(
        "transaction_type"
    )


def clean_fund(fund_data: DataFrame) -> DataFrame:
    """Drop rows with a null fund name and clean the rest. ``country`` and any extra columns are left unchanged."""
    return fund_data.filter(F.col("fund_name").isNotNull()).withColumns(
        fund_cleaning_exprs()
    )


def fund_cleaning_exprs() -> dict[str, Column]:
    """Return the cleaning expressions for the fund extract, keyed by column name.

    Spreadsheets supply the transaction index as a double. It is rounded up, so 1.0000003 ties with 2 and outranks 1.
    """
    return {
        "fund_name": text.trim_name("fund_name"),
        "fund_size": casts.round_to_long("fund_size"),
        "transaction_type": transaction_type(),
        "transaction_index": casts.ceil_to_long("transaction_index"),
        "transaction_amount": casts.to_money("transaction_amount"),
        "sector": text.normalize_label("sector", usual=FUND_SECTORS),
        "region": text.normalize_label("region"),
    }


def clean_company(company_data: DataFrame) -> DataFrame:
    """Clean all company rows. ``country`` is not standardized yet, and extra columns pass through."""
    return company_data.withColumns(company_cleaning_exprs())


def company_cleaning_exprs() -> dict[str, Column]:
    """Return the cleaning expressions for the company extract. Only this extract uses ``n/a`` for missing values."""
    return {
        "fund_name": text.trim_name("fund_name"),
        "company_name": text.trim_name("company_name"),
        "transaction_type": transaction_type(),
        "transaction_amount": casts.to_money("transaction_amount"),
        "sector": F.nullif(text.normalize_label("sector"), F.lit(text.NOT_AVAILABLE)),
        "country": text.null_if_not_available("country"),
        "region": F.nullif(text.normalize_label("region"), F.lit(text.NOT_AVAILABLE)),
    }


def standardise_country(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Replace the raw ``country`` with its standard name, or with null if the lookup has no match."""
    keyed_df = df.withColumn("key_norm", text.country_key("country"))
    joined_df = lookup_join(
        keyed_df, lookup_df.select("key_norm", "country_standard"), ["key_norm"], "left"
    )
    return joined_df.withColumn("country", F.col("country_standard")).select(
        *df.columns
    )


def finalize_staging(
    cleaned_df: DataFrame, lookup_df: DataFrame, ingested_at: Column | None = None
) -> DataFrame:
    """Standardize the country and add the ingestion timestamp to either cleaned extract."""
    if ingested_at is None:
        ingested_at = F.lit(datetime.now(UTC))
    return standardise_country(cleaned_df.drop("landed_at"), lookup_df).withColumn(
        "ingested_at", ingested_at
    )
