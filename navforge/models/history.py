"""Bitemporal history of company valuations: each version and the period during which it was current."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.models import star
from navforge.operators.dedup import first_per_key
from navforge.operators.joins import lookup_join, find_missing_keys
from navforge.operators.temporal import ordered_window, cumulative_window


def build_valuation_history(company_rows: DataFrame, funds: DataFrame) -> DataFrame:
    """Return one row per valuation and contiguous period with the same current name and amount, for known funds.

    Only the highest-precedence version per ``landed_at`` is shuffled, so a valuation's window has at most one row
    per batch.
    """
    key = star.VALUATION_KEY
    versions_df = star.valuation_versions(company_rows, "landed_at")
    matched_df = lookup_join(
        versions_df,
        find_missing_keys(company_rows, funds, ["fund_name"]),
        ["fund_name"],
        "left_anti",
    )
    deduplicated_df = first_per_key(
        matched_df, [*key, "landed_at"], star.valuation_precedence()
    )
    current_version = F.min(star.valuation_precedence_key()).over(
        cumulative_window(key, "landed_at")
    )
    history_window = ordered_window(key, "landed_at")
    states_df = deduplicated_df.withColumn("winner", current_version).withColumn(
        "state", F.struct("winner.company_name", "winner.valuation_amount")
    )
    changes_df = states_df.withColumn(
        "is_new", ~F.col("state").eqNullSafe(F.lag("state").over(history_window))
    ).filter("is_new")
    return changes_df.select(
        "fund_name",
        "company_id",
        "valuation_date",
        F.row_number().over(history_window).alias("version"),
        "state.*",
        F.col("landed_at").alias("known_from"),
        F.lead("landed_at").over(history_window).alias("known_to"),
    )
