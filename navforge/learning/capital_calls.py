"""Forecast next year's capital calls using a pacing curve fitted across funds.

The share of its unfunded commitment that a fund calls depends mostly on its lifecycle stage (Takahashi and Alexander,
"Illiquid Alternative Asset Fund Modeling", 2002). The curve is the median of that share, which minimizes absolute
error and is robust to amounts reported in the wrong unit.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.learning.cohorts import compute_cohort_medians, lookup_cohort_median
from navforge.operators.temporal import cumulative_window

COHORT_COLUMNS = ("is_reporting", "is_investing", "age_years", "unfunded_fifths")
MATURE_AFTER_YEARS = 4
# A fund that calls no more than this share of its commitment in half a year is only collecting fees.
FEES_PER_HALF_YEAR = 0.03
INACTIVE_AFTER_DAYS = 90


def build_fund_positions(
    fund_activity: DataFrame, cutoff_date: date, historical: bool = False
) -> DataFrame:
    """Return the position of each fund with a commitment as of the cutoff, and its calls over the following year.

    If ``historical`` is set, return quarterly snapshots from its first commitment to a year before the cutoff instead.
    """
    event_date = F.col("date")
    as_of_date = F.col("cut_off")
    calls = F.col("calls")
    drawn = F.col("_drawn")
    is_past = event_date <= as_of_date

    def sum_in_period(amount: Column, start_months: int, end_months: int) -> Column:
        is_in_period = (event_date > F.add_months(as_of_date, start_months)) & (
            event_date <= F.add_months(as_of_date, end_months)
        )
        return money.exact_sum(F.when(is_in_period, amount))

    # A call that is negative or exceeds cumulative commitments is a data error and must not affect the unfunded amount.
    is_valid_call = (calls > 0) & (
        calls
        <= money.exact_sum("commitments", cumulative_window(["fund_name"], event_date))
    )
    first_commitment_date = F.min(F.when(F.col("commitments").isNotNull(), event_date))
    max_months_back = F.ceil(F.months_between(F.lit(cutoff_date), "_opened")).cast(
        "int"
    )
    months_back = (
        F.when(max_months_back >= 12, F.sequence(F.lit(12), max_months_back, F.lit(3)))
        if historical
        else F.lit([0])
    )
    balances = (
        fund_activity.withColumn("_drawn", F.when(is_valid_call, calls))
        .withColumn(
            "_opened", first_commitment_date.over(Window.partitionBy("fund_name"))
        )
        .withColumn("_months_back", F.explode(months_back))
        .withColumn("cut_off", F.add_months(F.lit(cutoff_date), -F.col("_months_back")))
        .filter(event_date <= F.add_months(as_of_date, 12))
        .groupBy("fund_name", as_of_date)
        .agg(
            money.exact_sum(F.when(is_past, F.col("commitments"))).alias("committed"),
            sum_in_period(calls, -12, 0).alias("previous_calls"),
            sum_in_period(calls, 0, 12).alias("actual_calls"),
            sum_in_period(drawn, -6, 0).alias("drawn_lately"),
            money.exact_sum(F.when(is_past, drawn)).alias("drawn"),
            F.datediff(as_of_date, F.max(F.when(is_past, event_date))).alias(
                "silent_days"
            ),
            F.months_between(as_of_date, first_commitment_date).alias("age_months"),
        )
    )
    committed = F.col("committed").cast("double")
    age_months = F.col("age_months")
    unfunded = F.greatest(committed - F.col("drawn"), F.lit(0.0))
    return balances.filter(committed > 0).withColumns(
        {
            "unfunded": unfunded,
            "is_reporting": F.col("silent_days") <= INACTIVE_AFTER_DAYS,
            "is_investing": (F.col("drawn_lately") > committed * FEES_PER_HALF_YEAR)
            | (age_months < 6),
            "age_years": F.least(F.floor(age_months / 12), F.lit(MATURE_AFTER_YEARS)),
            "unfunded_fifths": F.ceil(5 * unfunded / committed),
        }
    )


def fit(fund_activity: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit the pacing curve on the quarterly snapshots whose following year is fully observed by the cutoff."""
    training_df = build_fund_positions(
        fund_activity.filter(F.col("date") <= cutoff_date), cutoff_date, historical=True
    ).filter(F.col("unfunded") > 0)
    call_rate = F.greatest(
        F.lit(0.0), F.least(F.col("actual_calls") / F.col("unfunded"), F.lit(1.0))
    )
    return compute_cohort_medians(
        training_df.withColumn("pace", call_rate), COHORT_COLUMNS, "pace"
    )


def predict(model: DataFrame, fund_activity: DataFrame, cutoff_date: date) -> DataFrame:
    """Predict each fund's calls for the year after the cutoff, alongside actuals for that year and the previous one."""
    predicted_calls = F.coalesce(
        lookup_cohort_median(model, COHORT_COLUMNS), F.lit(0.0)
    ) * F.col("unfunded")
    return build_fund_positions(fund_activity, cutoff_date).select(
        "fund_name",
        "committed",
        "previous_calls",
        "actual_calls",
        predicted_calls.alias("predicted_calls"),
    )


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Compute mean absolute error as a share of commitment for the model and the zero and prior-year baselines."""
    predictions = {
        "error": F.col("predicted_calls"),
        "zero_error": F.lit(0.0),
        "repeat_error": F.col("previous_calls"),
    }

    def normalized_error(prediction: Column) -> Column:
        return F.least(
            F.abs(prediction.cast("double") - F.col("actual_calls"))
            / F.col("committed"),
            F.lit(1.0),
        )

    metrics = [
        F.avg(normalized_error(prediction)).alias(name)
        for name, prediction in predictions.items()
    ]
    return forecasts.agg(F.count("*").alias("funds"), *metrics)
