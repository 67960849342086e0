"""Anomaly detection for capital calls, distributions and valuations.

The log10 amount of an event is modelled as the sum of two terms: a cohort baseline (by transaction type, fund age
and fund size) and a per-fund offset for the size of the investor's stake. Both are medians, so the model is robust
to the outliers it is meant to detect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navforge.learning.cohorts import compute_cohort_medians, lookup_cohort_median
from navforge.models.dimensions import get_latest_attributes
from navforge.models.star import EVENT_KEY
from navforge.operators.joins import union_with_label
from navforge.operators.ranking import number_slices, sort_into_slices
from navforge.policy import CASH_FLOW_TYPES, FIRST_BUSINESS_DATE, VALUATION
from navforge.quality.suites import has_expected_sign
from navforge.sources.scratch import materialize

COHORT_COLUMNS = ("transaction_type", "age_years", "size_band")
MATURE_AFTER_YEARS = 10
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE_FACTOR = 1.4826
# In log10 units. Prevents a cohort of near-identical amounts, such as fees, from flagging all other amounts.
MIN_SPREAD = 0.2
# Also the penalty for a wrong sign, so that alone flags an event for review.
MIN_REVIEW_SCORE = 4.0


def build_examples(events: DataFrame, fund_rows: DataFrame) -> DataFrame:
    """Return dated calls, distributions and valuations with their cohort columns and log10 ``magnitude``."""
    fund_sizes = get_latest_attributes(
        fund_rows.filter(F.col("fund_size") > 0), "fund_name", ["fund_size"]
    )
    log_size = F.coalesce(F.log10("fund_size"), F.lit(0.0))
    event_date = F.col("transaction_date")
    inception_date = F.min(F.when(event_date >= FIRST_BUSINESS_DATE, event_date)).over(
        Window.partitionBy("fund_name")
    )
    age = F.least(
        F.greatest(
            F.floor(F.months_between(event_date, inception_date) / 12), F.lit(0)
        ),
        F.lit(MATURE_AFTER_YEARS),
    )
    abs_amount = F.greatest(
        F.abs(F.col("transaction_amount").cast("double")), F.lit(1.0)
    )
    eligible_events = events.filter(
        F.col("transaction_type").isin(VALUATION, *CASH_FLOW_TYPES)
    ).dropna()
    return eligible_events.join(fund_sizes, "fund_name", "left").select(
        "fund_name",
        event_date,
        "transaction_type",
        "transaction_amount",
        age.cast("int").alias("age_years"),
        F.floor(log_size).cast("int").alias("size_band"),
        F.log10(abs_amount).alias("magnitude"),
    )


def fit(examples: DataFrame) -> DataFrame:
    """Compute each cohort's median ``magnitude`` and median absolute ``deviation`` from the expected magnitude."""
    median_magnitudes = materialize(
        compute_cohort_medians(examples, COHORT_COLUMNS, "magnitude")
    )
    median_deviations = compute_cohort_medians(
        _with_deviation(examples, median_magnitudes), COHORT_COLUMNS, "deviation"
    )
    return union_with_label(
        "measure", {"magnitude": median_magnitudes, "deviation": median_deviations}
    )


def score(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each event with its expected amount, anomaly ``score`` in standard deviations, and main ``reason``."""
    median_deviation = lookup_cohort_median(
        model.filter(F.col("measure") == "deviation"), COHORT_COLUMNS
    )
    z_score = F.col("deviation") / F.greatest(
        median_deviation * MAD_SCALE_FACTOR, F.lit(MIN_SPREAD)
    )
    reason = (
        F.when(F.col("transaction_amount") == 0, "zero")
        .when(~has_expected_sign(), "wrong_sign")
        .when(F.col("magnitude") > F.col("expected"), "too_large")
        .otherwise("too_small")
    )
    return _with_deviation(
        examples, model.filter(F.col("measure") == "magnitude")
    ).select(
        "fund_name",
        "transaction_date",
        "transaction_type",
        "transaction_amount",
        "age_years",
        "size_band",
        F.round(F.pow(10.0, "expected"), 2).alias("expected_size"),
        F.round(
            z_score + F.when(has_expected_sign(), 0.0).otherwise(MIN_REVIEW_SCORE), 3
        ).alias("score"),
        reason.alias("reason"),
    )


def rank_anomalies(scored: DataFrame) -> DataFrame:
    """Return events at or above the review threshold, with ``review_rank`` 1 for the highest score."""
    anomalies = materialize(scored.filter(F.col("score") >= MIN_REVIEW_SCORE))
    ranked = number_slices(
        sort_into_slices(anomalies, [F.desc("score"), *EVENT_KEY]), []
    )
    return ranked.select(F.col("position").alias("review_rank"), *scored.columns)


def _with_deviation(examples: DataFrame, median_magnitudes: DataFrame) -> DataFrame:
    fund_offset = F.median(F.col("magnitude") - F.col("_usual")).over(
        Window.partitionBy("fund_name")
    )
    return (
        examples.withColumn(
            "_usual", lookup_cohort_median(median_magnitudes, COHORT_COLUMNS)
        )
        .withColumn("expected", F.col("_usual") + fund_offset)
        .withColumn("deviation", F.abs(F.col("magnitude") - F.col("expected")))
    )
