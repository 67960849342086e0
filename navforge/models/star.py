"""Star schema: two dimensions, a bridge table, and two fact tables with the latest version of each transaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.functions.text import surrogate_key
from navforge.operators.dedup import first_per_key
from navforge.operators.joins import semi_join
from navforge.policy import VALUATION

EVENT_KEY = ("transaction_date", "fund_name", "transaction_type")
EVENT_COLUMNS = (
    "fund_name",
    "transaction_date",
    "transaction_type",
    "transaction_index",
    "transaction_amount",
)
VALUATION_KEY = ("company_id", "valuation_date", "fund_name")
VALUATION_VALUES = (
    "company_name",
    "valuation_date",
    "transaction_index",
    "valuation_amount",
)
HOLDING_KEY = ("company_id", "fund_name")


def fund_sk() -> Column:
    """Return the fund surrogate key. It is derived from the fund name alone, so no dimension lookup is needed."""
    return surrogate_key("fund_name").alias("fund_sk")


def event_precedence() -> list[Column]:
    """Return the sort order for deduplicating fund events: highest index, then largest amount."""
    return [
        F.desc_nulls_last("transaction_index"),
        F.desc_nulls_last("transaction_amount"),
    ]


def valuation_precedence() -> list[Column]:
    """Return the sort order for deduplicating valuations: highest index, largest amount, then name ascending."""
    return [
        F.desc_nulls_last("transaction_index"),
        F.desc_nulls_last("valuation_amount"),
        F.asc("company_name"),
    ]


def valuation_precedence_key(*leading_cols: Column) -> Column:
    """Encode the valuation precedence and values in a struct, for use with ``min`` where a sort is not possible."""
    index = F.col("transaction_index")
    amount = F.col("valuation_amount")
    precedence = [
        index.isNull(),
        F.bitwise_not(index),
        amount.isNull(),
        money.negate(amount),
    ]
    return F.struct(*leading_cols, *precedence, *VALUATION_VALUES)


def dim_fund(fund_df: DataFrame) -> DataFrame:
    """Build the fund dimension, with one row per distinct fund name and size."""
    return fund_df.select("fund_name", "fund_size").distinct().select(fund_sk(), "*")


def dim_company(company_df: DataFrame) -> DataFrame:
    """Build the company dimension, with one row per distinct non-null company ID and name."""
    return company_df.select("company_id", "company_name").distinct().dropna()


def holdings(company_df: DataFrame, fund_df: DataFrame) -> DataFrame:
    """Return the distinct fund-company pairs for known funds, across all transaction types."""
    return semi_join(
        filter_identified_companies(company_df)
        .select("fund_name", "company_id")
        .distinct(),
        fund_df,
        ["fund_name"],
    )


def bridge_fund_company(holdings_df: DataFrame) -> DataFrame:
    """Build the bridge table by mapping holdings to the fund and company dimension keys."""
    return holdings_df.select(fund_sk(), "company_id")


def deduplicate_events(fund_df: DataFrame) -> DataFrame:
    """Keep the latest version per fund, date and type. This includes cash flows: same-day calls are not summed."""
    return first_per_key(fund_df.select(*EVENT_COLUMNS), EVENT_KEY, event_precedence())


def fct_fund_event(fund_df: DataFrame) -> DataFrame:
    """Build the fund event fact table."""
    return deduplicate_events(fund_df).select(fund_sk(), "*").drop("transaction_index")


def valuation_versions(company_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return all valuation versions with non-null fund and company identifiers, including any ``extra_cols``."""
    return filter_identified_companies(
        company_df.filter(F.col("transaction_type") == VALUATION)
    ).select(
        "fund_name",
        "company_id",
        "company_name",
        F.col("transaction_date").alias("valuation_date"),
        "transaction_index",
        F.col("transaction_amount").alias("valuation_amount"),
        *extra_cols,
    )


def latest_valuations(versions_df: DataFrame) -> DataFrame:
    """Keep the latest version per fund, company and date, including those of unknown funds."""
    return first_per_key(versions_df, VALUATION_KEY, valuation_precedence())


def fct_company_valuation(valuations_df: DataFrame, fund_df: DataFrame) -> DataFrame:
    """Build the company valuation fact table from the latest valuations of known funds."""
    return (
        semi_join(valuations_df, fund_df, ["fund_name"])
        .select(fund_sk(), "*")
        .drop("transaction_index")
    )


def filter_identified_companies(company_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null fund name, company ID and company name, as the star schema requires."""
    return company_df.filter(
        "fund_name IS NOT NULL AND company_id IS NOT NULL AND company_name IS NOT NULL"
    )
