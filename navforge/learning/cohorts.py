"""Hierarchical cohort medians, where a cohort with too few samples falls back to its parent cohort.

Cohorts must be defined by a few non-null, low-cardinality columns, such as a capped age in years. This bounds the
number of cohorts regardless of data volume, so the model is small enough to apply as a literal, without a join.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_COHORT_SIZE = 20
MAX_COHORTS = 10_000
GLOBAL_COHORT = "all"
DECIMAL_PLACES = 3


def compute_cohort_medians(
    df: DataFrame, cohort_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``median`` per ``cohort`` at each rollup level: global, by the first column, the first two, and so on.

    ``value_col`` must have a limited range, like a ratio or a logarithm. Rounding then bounds its cardinality, which
    limits memory use because Spark tracks only distinct values when computing a median.
    """
    medians = (
        df.groupBy(*cohort_cols, F.round(value_col, DECIMAL_PLACES).alias("value"))
        .agg(F.count(value_col).alias("examples"))
        .withColumn("cohort", F.explode(F.array(*_cohort_keys(cohort_cols))))
        .groupBy("cohort")
        .agg(
            F.sum("examples").alias("examples"),
            F.percentile("value", 0.5, F.col("examples")).alias("median"),
        )
    )
    return medians.filter(
        (F.col("examples") >= MIN_COHORT_SIZE) | (F.col("cohort") == GLOBAL_COHORT)
    )


def lookup_cohort_median(medians: DataFrame, cohort_cols: Sequence[str]) -> Column:
    """Look up the median of each row's most specific cohort in ``medians``, or null if none matches."""
    median_by_cohort = dict(medians.select("cohort", "median").take(MAX_COHORTS + 1))
    if len(median_by_cohort) > MAX_COHORTS:
        raise ValueError(
            f"The bands {cohort_cols} make more than {MAX_COHORTS} cohorts"
        )
    lookup_map = F.from_json(F.lit(json.dumps(median_by_cohort)), "map<string, double>")
    return F.coalesce(
        *[
            F.try_element_at(lookup_map, cohort_key)
            for cohort_key in _cohort_keys(cohort_cols)
        ]
    )


def _cohort_keys(cohort_cols: Sequence[str]) -> list[Column]:
    """Return a row's cohort keys, from most to least specific."""
    return [
        F.concat_ws("/", F.lit(GLOBAL_COHORT), *cohort_cols[:depth])
        for depth in range(len(cohort_cols), -1, -1)
    ]
