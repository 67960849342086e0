"""Fuzzy matching for orphan fund names, which appear in company rows but not in any fund row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.functions.text import name_key
from navforge.operators.joins import lookup_join, anti_join
from navforge.operators.similarity import find_similar_pairs
from navforge.sources.scratch import materialize


def find_nearest_funds(company_rows: DataFrame, fund_rows: DataFrame) -> DataFrame:
    """Match each orphan name to the nearest staged name within edit distance 2, and count ``candidates`` in that range.

    Matching ignores case and whitespace. Ties go to the name with the most fund rows.
    """
    fund_row_counts = materialize(fund_rows.groupBy("fund_name").count())
    unmatched_names = anti_join(
        company_rows.select("fund_name").distinct().dropna(),
        fund_row_counts,
        ["fund_name"],
    )
    orphans = materialize(
        unmatched_names.select(
            F.col("fund_name").alias("orphan_name"),
            name_key("fund_name").alias("probe"),
        )
    )
    fund_keys = fund_row_counts.groupBy(name_key("fund_name").alias("key")).agg(
        F.min(F.struct(-F.col("count"), "fund_name")).alias("busiest"),
        F.count("*").alias("names"),
    )
    similar_pairs = find_similar_pairs(
        orphans.filter(F.col("probe") != ""),
        "probe",
        fund_keys.filter(F.col("key") != ""),
        "key",
    )
    best_matches = (
        lookup_join(similar_pairs, fund_keys.hint("merge"), ["key"])
        .groupBy("probe")
        .agg(
            F.min(F.struct("distance", "busiest")).alias("best"),
            F.sum("names").alias("names"),
        )
    )
    return lookup_join(orphans, best_matches, ["probe"], "left").select(
        "orphan_name",
        F.col("best.busiest.fund_name").alias("matched_name"),
        "best.distance",
        F.coalesce("names", F.lit(0)).alias("candidates"),
    )
