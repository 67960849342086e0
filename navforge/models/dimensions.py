"""Current-state fund and company dimensions, and fund size history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.models.star import fund_sk
from navforge.operators.dedup import first_per_key
from navforge.operators.temporal import ordered_window, to_intervals

DESCRIPTIVE_COLUMNS = ("sector", "country", "region")


def get_latest_attributes(
    df: DataFrame, key: str, attributes: Sequence[str], variants: str | None = None
) -> DataFrame:
    """Return one row per non-null key with the latest non-null value of each attribute.

    Values are ranked by latest transaction date, then highest index, then largest value. If ``variants`` is set,
    a column with that name holds the distinct count of the first attribute.
    """
    # Build the structs inside the aggregate so the preceding sort holds each row's date and index only once.
    agg_exprs = {
        name: F.max(
            F.when(
                F.col(name).isNotNull(),
                F.struct("transaction_date", "transaction_index", name),
            )
        )
        for name in attributes
    }
    keyed_df = df.filter(F.col(key).isNotNull())
    if variants is None:
        return keyed_df.groupBy(key).agg(
            *[expr[name].alias(name) for name, expr in agg_exprs.items()]
        )
    per_variant_df = keyed_df.groupBy(key, F.col(attributes[0]).alias("_variant")).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )
    latest_cols = [F.max(name)[name].alias(name) for name in attributes]
    return per_variant_df.groupBy(key).agg(
        *latest_cols, F.count("_variant").alias(variants)
    )


def get_latest_company_attributes(
    stg_company: DataFrame, attributes: Sequence[str], variants: str | None = None
) -> DataFrame:
    """Apply ``get_latest_attributes`` per company, treating empty strings as null."""
    normalized_df = stg_company.withColumns(
        {name: F.nullif(name, F.lit("")) for name in attributes}
    )
    return get_latest_attributes(normalized_df, "company_id", attributes, variants)


def dim_fund_current(stg_fund: DataFrame) -> DataFrame:
    """Return exactly one row per fund, with its latest size and attributes."""
    latest_df = get_latest_attributes(
        stg_fund, "fund_name", ["fund_size", *DESCRIPTIVE_COLUMNS], variants="sizes"
    )
    return latest_df.select(fund_sk(), "*")


def dim_company_current(stg_company: DataFrame) -> DataFrame:
    """Return exactly one row per company id, with the latest attributes reported across all funds."""
    return get_latest_company_attributes(
        stg_company, ["company_name", *DESCRIPTIVE_COLUMNS], variants="names"
    )


def fund_size_history(fund_rows: DataFrame) -> DataFrame:
    """Build the effective-dated (SCD Type 2) history of each fund's size from the sizes on its transactions."""
    valid_df = fund_rows.filter(
        F.col("transaction_date").isNotNull() & (F.col("fund_size") > 0)
    )
    daily_df = first_per_key(
        valid_df,
        ["transaction_date", "fund_name"],
        [F.desc_nulls_last("transaction_index"), F.desc("fund_size")],
    )
    date_window = ordered_window(["fund_name"], "transaction_date")
    changes_df = (
        daily_df.withColumn("_previous", F.lag("fund_size").over(date_window))
        .filter(~F.col("fund_size").eqNullSafe(F.col("_previous")))
        .select(
            "fund_name",
            F.row_number().over(date_window).alias("version"),
            "fund_size",
            "transaction_date",
        )
    )
    return to_intervals(changes_df, ["fund_name"], "transaction_date")
