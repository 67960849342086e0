"""Audits that report the keys, spellings and rows causing check failures, so they can be fixed."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.functions import casts, money, text
from navforge.operators.dedup import most_frequent
from navforge.operators.joins import lookup_join, anti_join, union_by_name
from navforge.operators.temporal import cumulative_window
from navforge.policy import COMMITMENT, VALUATION
from navforge.quality.checks import find_orphan_rows


def find_duplicate_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys reported more than once. ``is_tied`` flags conflicting amounts at the highest index."""
    amount = F.col("transaction_amount")
    index = F.col("transaction_index")
    per_amount_df = df.groupBy(*keys, amount).agg(
        F.count("*").alias("_rows"), F.max(index).alias("transaction_index")
    )
    # The largest and smallest amounts at the highest index that has a non-null amount.
    largest = F.max(F.when(amount.isNotNull(), F.struct(index, amount.alias("amount"))))
    smallest = F.max(
        F.when(
            amount.isNotNull(),
            F.struct(index, money.negate(amount), amount.alias("amount")),
        )
    )
    is_tied = largest["transaction_index"].eqNullSafe(F.max(index)) & ~largest[
        "amount"
    ].eqNullSafe(smallest["amount"])
    per_key_df = per_amount_df.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        F.count(amount).alias("distinct_amounts"),
        F.max(index).alias("top_index"),
        is_tied.alias("is_tied"),
    )
    return per_key_df.filter(F.col("row_count") > 1)


def find_unknown_funds(company_df: DataFrame, fund_df: DataFrame) -> DataFrame:
    """Return the fund names found only in company data, summarising their rows, which the star schema excludes."""
    return (
        find_orphan_rows(company_df, "fund_name", fund_df)
        .groupBy("fund_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("company_id").alias("companies"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def find_unmapped_countries(extract_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the country keys in a raw extract that the lookup cannot standardise, with their spelling counts."""
    spelling = text.null_if_blank(text.null_if_not_available("country"))
    counts_df = (
        extract_df.groupBy("country")
        .count()
        .select(spelling.alias("spelling"), "count")
    )
    per_key_df = _count_spellings_per_key(
        counts_df, text.country_key("spelling").alias("key_norm")
    )
    return anti_join(
        per_key_df.filter(F.col("spellings") > 0),
        lookup_df.dropna(subset="country_standard"),
        ["key_norm"],
    )


def count_lookup_usage(
    extracts: Iterable[DataFrame], lookup_df: DataFrame
) -> DataFrame:
    """Count the raw rows that match each country lookup key, to identify unused entries."""
    counts_df = union_by_name(extracts).groupBy("country").count()
    join_key = text.country_key(text.null_if_not_available("country")).alias("key_norm")
    usage_df = counts_df.groupBy(join_key).agg(F.sum("count").alias("used_by_rows"))
    return lookup_df.join(usage_df, "key_norm", "left").fillna(0, "used_by_rows")


def find_name_variants(df: DataFrame, name_col: str) -> DataFrame:
    """Return the names with multiple spellings that differ only in case or whitespace."""
    counts_df = df.groupBy(F.col(name_col).alias("spelling")).count()
    per_key_df = _count_spellings_per_key(
        counts_df, text.name_key("spelling").alias("name_key")
    )
    # Names are trimmed, so the empty key has only one spelling and this filter also drops empty and null keys.
    return per_key_df.filter(F.col("spellings") > 1)


def find_invalid_fund_sizes(dim_fund: DataFrame, events_df: DataFrame) -> DataFrame:
    """Return the null, zero or negative fund sizes, which force ownership to 0, with the affected commitments."""
    size = F.col("fund_size")
    reason = (
        F.when(size.isNull(), "missing")
        .when(size == 0, "zero")
        .when(size < 0, "negative")
    )
    per_fund_df = (
        union_by_name(
            [dim_fund, events_df.filter(F.col("transaction_type") == COMMITMENT)]
        )
        .groupBy("fund_name")
        .agg(
            money.exact_sum("transaction_amount").alias("committed"),
            (F.count_if(size > 0) > 0).alias("has_usable_size"),
        )
    )
    invalid_df = dim_fund.select("fund_name", size, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )
    return lookup_join(invalid_df, per_fund_df, ["fund_name"])


def find_overcalled_funds(daily_activity_df: DataFrame) -> DataFrame:
    """Return the funds whose cumulative calls ever exceeded their cumulative commitments.

    This indicates a missing commitment or an amount in the wrong unit.
    """
    excess = F.col("_excess")
    calls_less_commitments = money.subtract(
        money.or_zero("calls"), money.or_zero("commitments")
    )
    return (
        daily_activity_df.withColumn(
            "_excess",
            money.exact_sum(
                calls_less_commitments, cumulative_window(["fund_name"], "date")
            ),
        )
        .groupBy("fund_name")
        .agg(
            F.min(F.when(excess > 0, F.col("date"))).alias("first_date"),
            F.max(excess).alias("peak_excess"),
            F.max_by(excess, "date").alias("final_excess"),
        )
        .filter(F.col("peak_excess") > 0)
    )


def find_missing_company_reports(
    events_df: DataFrame, valuations_df: DataFrame
) -> DataFrame:
    """Return the fund valuations omitted from scaled company NAV because that day's company report is missing or 0."""
    valuation_date = F.col("transaction_date").alias("valuation_date")
    fund_valuations_df = events_df.filter(
        F.col("transaction_type") == VALUATION
    ).select("fund_name", valuation_date, "transaction_amount")
    issue = F.when(F.count("company_id") == 0, "missing").when(
        money.exact_sum("valuation_amount") == 0, "empty"
    )
    grouped = union_by_name([fund_valuations_df.dropna(), valuations_df]).groupBy(
        "fund_name", "valuation_date"
    )
    return grouped.agg(
        F.try_sum("transaction_amount").alias("unallocated_nav"), issue.alias("report")
    ).dropna()


def find_invalid_indexes(extract_df: DataFrame) -> DataFrame:
    """Return the raw rows whose non-null index is not a valid positive integer, with its value after staging."""
    index = F.col("transaction_index")
    staged_index = (
        index
        if dict(extract_df.dtypes)["transaction_index"] == "bigint"
        else casts.ceil_to_long(index)
    )
    issue = (
        F.when(staged_index.isNull(), "unusable")
        .when(index <= 0, "not_positive")
        .when(index != staged_index, "fractional")
    )
    return extract_df.filter(index.isNotNull() & issue.isNotNull()).select(
        "fund_name",
        "transaction_date",
        "source_filename",
        issue.alias("issue"),
        F.when(staged_index.isNotNull(), index.cast("double")).alias("raw_index"),
        staged_index.alias("staged_index"),
    )


def _count_spellings_per_key(counts_df: DataFrame, key: Column) -> DataFrame:
    per_spelling_df = counts_df.groupBy("spelling").agg(F.sum("count").alias("count"))
    return per_spelling_df.groupBy(key).agg(
        F.count("spelling").alias("spellings"),
        F.sum("count").alias("row_count"),
        most_frequent("spelling", "count").alias("commonest_spelling"),
    )
