"""Approximate benchmarks from mergeable sketches, whose size is independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.functions import casts
from navforge.functions.sketches import distinct_sketch
from navforge.operators.joins import lookup_join

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def estimate_valuation_quantiles(
    valuations: DataFrame,
    company_sectors: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate company valuation percentiles by sector and year. Each is a reported amount, never interpolated."""
    valid_valuations = valuations.select(
        "company_id", "valuation_date", "valuation_amount"
    ).dropna()
    fractions = [percentile / 100 for percentile in percentiles]
    amounts = F.percentile_approx(
        F.col("valuation_amount").cast("double"), fractions, PERCENTILE_ACCURACY
    )
    return (
        lookup_join(valid_valuations, company_sectors, ["company_id"], "left")
        .groupBy("sector", F.year("valuation_date").alias("valuation_year"))
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.count("*").alias("valuations"),
            amounts.alias("amount"),
        )
        .select(
            "sector",
            "valuation_year",
            "valuations",
            F.inline(F.arrays_zip("percentile", "amount")),
        )
        .select(
            "sector",
            "valuation_year",
            "percentile",
            "valuations",
            casts.to_money("amount").alias("amount"),
        )
    )


def coverage_summaries(stg_company: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of company ids for each country and quarter."""
    return (
        stg_company.filter(
            F.col("company_id").isNotNull() & F.col("transaction_date").isNotNull()
        )
        .groupBy(
            "country", F.trunc("transaction_date", "quarter").alias("quarter_start")
        )
        .agg(
            F.count("*").alias("row_count"),
            distinct_sketch("company_id").alias("companies"),
        )
    )


def estimate_coverage_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct companies per country by quarter, by year and overall by merging the quarterly sketches.

    For a custom range of quarters, filter the sketches first and read the ``all`` grain.
    """
    quarter = F.col("quarter_start")
    starts = {
        "quarter": quarter,
        "year": F.trunc(quarter, "year"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("country", "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("companies")).alias(
                "companies_estimate"
            ),
        )
    )
