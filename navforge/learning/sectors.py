"""Naive Bayes classification of company sectors from name tokens and the funds that hold each company.

The model is a table with one row per feature (the ``clue`` column) and sector. It grows with the number of names
and funds, so it is joined rather than held in memory, which also makes feature hashing unnecessary.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navforge.operators.joins import lookup_join, semi_join, union_by_name

# Pseudo-count of companies added to each feature, distributed across sectors according to the priors.
SMOOTHING = 5.0
HOLDOUT_MODULUS = 5
# Present for every company. It holds the sector priors, which decide the prediction when no other feature matches.
BIAS_FEATURE = "company:any"


def extract_features(company_rows: DataFrame) -> DataFrame:
    """Return one row per company and feature (``clue``). The reported sector is never used as a feature."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("company_name", F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    # Name tokens never contain a colon, so they cannot collide with prefixed features.
    prefixed_features = F.array(
        F.lit(BIAS_FEATURE), F.concat(F.lit("fund:"), "fund_name")
    )
    distinct_rows = company_rows.select(
        "company_id", "company_name", "fund_name"
    ).distinct()
    return (
        distinct_rows.select(
            "company_id", F.explode(F.concat(tokens, prefixed_features)).alias("clue")
        )
        .dropna()
        .distinct()
    )


def is_held_out() -> Column:
    """Return whether a company is in the holdout set, which is excluded from training to measure accuracy."""
    return F.col("company_id") % HOLDOUT_MODULUS == 0


def fit(company_features: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the ``weight`` that each feature adds to a sector's log-odds."""
    counts = (
        lookup_join(company_features, labels, ["company_id"])
        .groupBy("clue", "sector")
        .count()
    )
    is_prior = F.col("clue") == BIAS_FEATURE
    priors = counts.filter(is_prior).select(
        "sector",
        (F.col("count") / F.sum("count").over(Window.partitionBy("clue"))).alias(
            "prior"
        ),
    )
    weight = F.when(is_prior, F.log("prior")).otherwise(
        F.log1p(F.col("count") / (SMOOTHING * F.col("prior")))
    )
    return lookup_join(counts, priors, ["sector"]).select(
        "clue", "sector", weight.cast("decimal(8,5)").alias("weight")
    )


def predict(
    model: DataFrame, company_features: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add the most likely sector and its probability to each company. Both are null only if the model is empty.

    Features can only increase a score, so the best sector either matches one of the company's features or is the
    majority class. Only those candidates are scored; the rest enter the normaliser through their summed priors.
    """
    priors = _get_priors(model)
    majority_sector, total_prior = priors.agg(
        _majority_sector(), F.sum(F.exp("prior"))
    ).first()
    input_features = semi_join(
        company_features.filter(F.col("clue") != BIAS_FEATURE),
        companies,
        ["company_id"],
    )
    fallback = companies.select(
        "company_id",
        F.lit(majority_sector).cast("string").alias("sector"),
        F.lit(0).alias("weight"),
    )
    candidates = union_by_name(
        [lookup_join(input_features, model, ["clue"]), fallback]
    ).groupBy("company_id", "sector")
    scores = lookup_join(
        candidates.agg(F.sum("weight").alias("weight")), priors, ["sector"]
    )
    score = F.col("prior") + F.col("weight")
    max_score = F.col("top")
    unscored_mass = F.greatest(
        F.lit(total_prior) - F.sum(F.exp("prior")), F.lit(0.0)
    ) * F.exp(-F.max(max_score))
    predictions = (
        scores.withColumn("top", F.max(score).over(Window.partitionBy("company_id")))
        .groupBy("company_id")
        .agg(
            F.min(F.struct(max_score - score, "sector"))["sector"].alias(
                "predicted_sector"
            ),
            (1 / (F.sum(F.exp(score - max_score)) + unscored_mass)).alias("confidence"),
        )
    )
    return companies.join(predictions, "company_id", "left")


def evaluate(model: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute accuracy on companies with a ``known_sector``, for the model and a majority-class baseline."""
    majority_sector = _get_priors(model).agg(_majority_sector()).first()[0]
    predictions_by_metric = {
        "accuracy": F.col("predicted_sector"),
        "baseline_accuracy": F.lit(majority_sector),
    }
    return predictions.agg(
        F.count("known_sector").alias("held_out"),
        *[
            F.avg((predicted == F.col("known_sector")).cast("int")).alias(name)
            for name, predicted in predictions_by_metric.items()
        ],
    )


def _get_priors(model: DataFrame) -> DataFrame:
    return model.filter(F.col("clue") == BIAS_FEATURE).select(
        "sector", F.col("weight").alias("prior")
    )


def _majority_sector() -> Column:
    return F.min(F.struct(-F.col("prior"), "sector"))["sector"]
