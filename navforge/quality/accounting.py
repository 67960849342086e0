"""Row-level reconciliation: whether each source row reached a fact table and, if not, why it was dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.models import staging, star
from navforge.models.book import Book
from navforge.operators.joins import lookup_join, find_missing_keys, union_with_label
from navforge.operators.temporal import ordered_window
from navforge.policy import VALUATION
from navforge.sources.schemas import COMPANY_DATA, FUND_DATA

DELIVERY_COLUMNS = ("landed_at", "source_filename")


def summarize_row_outcomes(book: Book) -> DataFrame:
    """Return the row count and total amount by source, file and outcome (the ``fate`` column)."""
    missing_name_reason = F.when(F.col("fund_name").isNull(), "no_fund_name")
    events_df = book.fund_data.withColumns(staging.fund_cleaning_exprs()).withColumn(
        "fate", missing_name_reason
    )
    unknown_funds_df = find_missing_keys(
        book.company_rows, book.fund_rows, ["fund_name"]
    ).withColumn("is_unknown", F.lit(True))
    exclusion_reason = (
        missing_name_reason.when(F.col("is_unknown"), "unknown_fund")
        .when(
            F.col("company_id").isNull() | F.col("company_name").isNull(), "no_company"
        )
        .when(~F.col("transaction_type").eqNullSafe(VALUATION), "not_valuation")
    )
    valuations_df = (
        lookup_join(book.company_rows, unknown_funds_df, ["fund_name"], "left")
        .withColumn("fate", exclusion_reason)
        .withColumnsRenamed(
            {
                "transaction_date": "valuation_date",
                "transaction_amount": "valuation_amount",
            }
        )
    )
    outcomes_by_source = {
        FUND_DATA: _count_by_outcome(
            events_df, star.EVENT_KEY, star.event_precedence(), "transaction_amount"
        ),
        COMPANY_DATA: _count_by_outcome(
            valuations_df,
            star.VALUATION_KEY,
            star.valuation_precedence(),
            "valuation_amount",
            "company_name",
        ),
    }
    return union_with_label("source_name", outcomes_by_source)


def _count_by_outcome(
    df: DataFrame,
    keys: Sequence[str],
    precedence: list[Column],
    amount_col: str,
    *tie_breakers: str
) -> DataFrame:
    """Count rows and sum amounts by file and ``fate``, ranking rows with a null ``fate`` by key to assign one.

    Exact duplicates are pre-aggregated before the shuffle, so each window has one row per version and delivery.
    """
    is_candidate = F.col("fate").isNull()
    row_count = F.col("count")
    versions_df = df.groupBy(
        *keys, "transaction_index", amount_col, *tie_breakers, *DELIVERY_COLUMNS, "fate"
    ).count()
    # Excluded rows may have null keys. Salt them with a row hash to avoid skewing a single window partition.
    versions_df = versions_df.withColumn(
        "contest", F.when(~is_candidate, F.xxhash64(*versions_df.columns))
    )
    partition_cols = [*keys, "contest"]
    is_top_ranked = F.rank().over(ordered_window(partition_cols, *precedence)) == 1
    is_first = (
        F.row_number().over(
            ordered_window(partition_cols, *precedence, *DELIVERY_COLUMNS)
        )
        == 1
    )
    classified_df = versions_df.withColumn(
        "kept", (is_candidate & is_first).cast("long")
    ).withColumn(
        "fate",
        F.coalesce("fate", F.when(is_top_ranked, "repeat").otherwise("superseded")),
    )
    # One row of the top-ranked version counts as "kept", and its duplicates count as "repeat".
    outcome_counts = F.array(
        F.struct(F.lit("kept").alias("fate"), F.col("kept").alias("rows")),
        F.struct("fate", (row_count - F.col("kept")).alias("rows")),
    )
    outcomes_df = (
        classified_df.select("source_filename", amount_col, F.inline(outcome_counts))
        .filter(F.col("rows") > 0)
        .withColumn("amount", money.multiply(amount_col, "rows"))
    )
    agg_exprs = [
        F.sum("rows").alias("row_count"),
        money.exact_sum("amount").alias("amount_total"),
    ]
    return outcomes_df.groupBy("source_filename", "fate").agg(*agg_exprs)
