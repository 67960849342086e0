"""Next-quarter valuation forecasts for holdings, using linear regression on lagged log returns.

Private valuations are smoothed, so returns are autocorrelated. Unit errors would dominate a least-squares fit, so
outlier returns are excluded and an amount far from both preceding valuations is replaced with the previous one.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.functions.dates import is_quarter_end, quarter_number
from navforge.models.star import HOLDING_KEY
from navforge.operators.temporal import ordered_window, cumulative_window

# Absolute log-return thresholds: a change beyond about 2x is an outlier, and beyond about 50x a unit error.
MAX_NORMAL_LOG_RETURN = 0.7
MIN_UNIT_ERROR_LOG_RETURN = 4.0
FEATURES = (
    "last_move",
    "move_before",
    "third_last_move",
    "mean_move",
    "is_unchanged",
    "move_before_unchanged",
)


def examples(valuations: DataFrame) -> DataFrame:
    """Return one row per positive quarter-end valuation, with lag features and the next quarter's amount."""
    holding_window = ordered_window(HOLDING_KEY, "base_date")
    log_amount = F.log(F.col("base_amount").cast("double"))
    quarter = quarter_number("base_date")
    log_return = F.col("_move")

    def null_if_outlier(change: Column) -> Column:
        return F.when(F.abs(change) <= MAX_NORMAL_LOG_RETURN, change)

    def lag_return(offset: int) -> Column:
        return F.coalesce(F.lag(log_return, offset).over(holding_window), F.lit(0.0))

    log_lag1 = F.lag(log_amount).over(holding_window)
    log_lag2 = F.lag(log_amount, 2).over(holding_window)
    is_unit_error = (F.abs(log_amount - log_lag1) > MIN_UNIT_ERROR_LOG_RETURN) & (
        F.abs(log_amount - log_lag2) > MIN_UNIT_ERROR_LOG_RETURN
    )
    has_next_quarter = F.lead(quarter).over(holding_window) == quarter + 1
    is_unchanged = log_return.eqNullSafe(0.0).cast("double")
    return (
        valuations.filter(
            is_quarter_end("valuation_date") & (F.col("valuation_amount") > 0)
        )
        .select("fund_name", "company_id", "valuation_date", "valuation_amount")
        .toDF("fund_name", "company_id", "base_date", "base_amount")
        .withColumns(
            {
                "actual_amount": F.when(
                    has_next_quarter, F.lead("base_amount").over(holding_window)
                ),
                "level": F.when(is_unit_error, log_lag1).otherwise(log_amount),
                "_move": null_if_outlier(log_amount - log_lag1)
                / (quarter - F.lag(quarter).over(holding_window)),
            }
        )
        .withColumns(
            {
                "last_move": lag_return(0),
                "move_before": lag_return(1),
                "third_last_move": lag_return(2),
                "mean_move": F.coalesce(
                    F.avg(log_return).over(cumulative_window(HOLDING_KEY, "base_date")),
                    F.lit(0.0),
                ),
                "is_unchanged": is_unchanged,
                "move_before_unchanged": is_unchanged * lag_return(1),
                "next_move": null_if_outlier(
                    F.log(F.col("actual_amount").cast("double")) - F.col("level")
                ),
            }
        )
        .drop("_move")
    )


def fit(training_df: DataFrame) -> DataFrame:
    """Fit a one-row model: an ``intercept`` and a coefficient per feature. With no examples it predicts no change."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = assembler.transform(training_df.dropna(subset="next_move"))
    coefficients = dict.fromkeys(("intercept", *FEATURES), 0.0)
    if not labelled.isEmpty():
        lr_model = LinearRegression(
            labelCol="next_move", solver="normal", regParam=1e-4
        ).fit(labelled)
        coefficients = dict(
            zip(coefficients, (lr_model.intercept, *lr_model.coefficients), strict=True)
        )
    columns = [F.lit(float(value)).alias(name) for name, value in coefficients.items()]
    return training_df.sparkSession.range(1, numPartitions=1).select(*columns)


def predict(model: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Return the forecast for each example, with the actual amount where known."""
    coefficients = model.first()
    log_return = sum(
        (F.col(name) * coefficients[name] for name in FEATURES),
        F.lit(coefficients.intercept),
    )
    clipped_return = F.greatest(
        F.lit(-MAX_NORMAL_LOG_RETURN), F.least(log_return, F.lit(MAX_NORMAL_LOG_RETURN))
    )
    predicted = F.exp(F.col("level") + clipped_return).alias("predicted_amount")
    return examples_df.select(
        "fund_name",
        "company_id",
        "base_date",
        "base_amount",
        "actual_amount",
        predicted,
    )


def evaluate(forecasts: DataFrame) -> DataFrame:
    """Compute the median absolute log error for the model and a no-change baseline."""

    def median_log_error(prediction_col: str) -> Column:
        return F.percentile_approx(
            F.abs(F.log(prediction_col) - F.log("actual_amount")), 0.5
        )

    return forecasts.agg(
        F.count("actual_amount").alias("actuals"),
        median_log_error("predicted_amount").alias("error"),
        median_log_error("base_amount").alias("no_change_error"),
    )
