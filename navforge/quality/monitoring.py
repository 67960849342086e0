"""Ingestion monitoring: freshness, volume drift, delivery lag, column profiles and header drift."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from navforge.functions import text
from navforge.functions.columns import with_pushdown_barrier
from navforge.functions.sketches import distinct_sketch
from navforge.models import staging
from navforge.operators.joins import union_by_name, union_with_label
from navforge.operators.temporal import ordered_window, cumulative_window
from navforge.policy import LATE_AFTER_DAYS
from navforge.quality.checks import DataQualityError
from navforge.sources.landing import parse_records
from navforge.sources.schemas import RECORD_SCHEMAS

MAX_SOURCE_AGE_DAYS = 7


def compute_freshness(
    extract: DataFrame,
    run_date: date,
    max_source_age: int = MAX_SOURCE_AGE_DAYS,
    max_fund_age: int = LATE_AFTER_DAYS,
) -> DataFrame:
    """Return the latest landing time and staleness of a raw extract and each fund in it. An empty extract is stale."""
    last_landed_at = F.max("landed_at").alias("last_landed_at")
    fund_df = extract.groupBy(text.trim_name("fund_name").alias("fund_name")).agg(
        last_landed_at
    )
    source_df = fund_df.agg(F.max("last_landed_at").alias("last_landed_at"))
    age = F.datediff(F.lit(run_date), F.to_date("last_landed_at"))
    max_age = F.when(F.col("scope") == "source", max_source_age).otherwise(max_fund_age)
    return union_with_label(
        "scope",
        {
            "fund": fund_df.select(with_pushdown_barrier("*")).dropna(),
            "source": source_df,
        },
    ).withColumns({"age_days": age, "is_stale": F.coalesce(age > max_age, F.lit(True))})


def raise_if_stale(report: DataFrame) -> None:
    """Raise ``DataQualityError`` if the freshness report has a stale source. Stale funds alone do not raise."""
    stale_sources = (
        report.filter((F.col("scope") == "source") & F.col("is_stale"))
        .orderBy("source_name")
        .collect()
    )
    if stale_sources:
        lines = [
            f"{row.source_name}: last delivery {row.last_landed_at or 'never'}"
            for row in stale_sources
        ]
        raise DataQualityError("\n  ".join(["Stale sources", *lines]))


def compute_volume_drift(deliveries: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Count rows and files per ``source_name`` and landing month, including months with no data.

    A month is flagged when its row count changes by more than ``tolerance``, as a fraction of the previous month's.
    """
    monthly_counts = deliveries.groupBy(
        "source_name", F.trunc(F.to_date("landed_at"), "month").alias("_month")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_filename").alias("files"),
    )
    fill_end_month = F.add_months(
        F.lead("_month").over(ordered_window(["source_name"], "_month")), -1
    )
    months = monthly_counts.withColumn(
        "_until", F.coalesce(fill_end_month, "_month")
    ).withColumn(
        "month_start",
        F.explode(F.sequence("_month", "_until", F.expr("INTERVAL 1 MONTH"))),
    )
    has_deliveries = F.col("month_start") == F.col("_month")
    volume_columns = [
        F.when(has_deliveries, F.col(name)).otherwise(0).alias(name)
        for name in ("row_count", "files")
    ]
    abs_change = F.abs(F.col("row_count") - F.col("previous_count"))
    return (
        months.select("source_name", "month_start", *volume_columns)
        .withColumn(
            "previous_count",
            F.lag("row_count").over(ordered_window(["source_name"], "month_start")),
        )
        .withColumn(
            "is_flagged",
            F.coalesce(abs_change > F.col("previous_count") * tolerance, F.lit(False)),
        )
    )


def compute_delivery_lag(
    extract: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize the lag from transaction date to landing date. Percentiles are exact, from a whole-day histogram."""
    group_keys = ["transaction_type", "landed_year"]
    lag, count = F.col("lag"), F.col("count")
    histogram = (
        extract.filter(F.col("transaction_date").isNotNull())
        .groupBy(
            staging.transaction_type(),
            F.year("landed_at").alias("landed_year"),
            F.datediff(F.to_date("landed_at"), "transaction_date").alias("lag"),
        )
        .count()
        .withColumn("_through", F.sum(count).over(cumulative_window(group_keys, lag)))
        .withColumn("_all", F.sum(count).over(Window.partitionBy(*group_keys)))
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("_through") * 100 >= F.col("_all") * percent, lag))

    return histogram.groupBy(*group_keys).agg(
        F.sum(count).alias("row_count"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max(lag).alias("max_days"),
        F.sum(F.when(lag > late_after_days, count).otherwise(0)).alias("late_rows"),
    )


def profile_columns(extract: DataFrame, schema: StructType) -> DataFrame:
    """Compute null, blank and approximate distinct counts per raw column and landing year in a single pass."""
    profiles = []
    for field in schema:
        value = F.col(field.name)
        is_blank = (
            text.trim(value) == "" if field.dataType == StringType() else F.lit(False)
        )
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(value.isNull()).alias("null_count"),
                F.count_if(is_blank).alias("blank_count"),
                F.hll_sketch_estimate(distinct_sketch(value)).alias(
                    "distinct_estimate"
                ),
            )
        )
    yearly_df = extract.groupBy(F.year("landed_at").alias("landed_year")).agg(
        F.array(*profiles).alias("profiles")
    )
    return yearly_df.select("landed_year", F.inline("profiles"))


def audit_files(lines: DataFrame, source_name: str) -> DataFrame:
    """Compare each landed file's header with the source schema, and count its total and malformed records.

    Fields are parsed by position, so a reordered header is the only sign that values load into the wrong columns.
    """
    headers = lines.filter(F.col("source_name") == source_name).select(
        "source_filename",
        F.when(F.col("line_no") == 1, F.col("line_text")).alias("header"),
    )
    records = parse_records(lines, source_name).parsed.select(
        "source_filename", "line_no", "problem"
    )
    file_stats = (
        union_by_name([headers, records])
        .groupBy("source_filename")
        .agg(
            F.max("header").alias("header"),
            F.count("line_no").alias("records"),
            F.count("problem").alias("malformed"),
        )
    )
    expected = F.lit(RECORD_SCHEMAS[source_name].names)
    actual = F.coalesce(F.split("header", ","), F.array())
    normalized = F.transform(
        actual,
        lambda name: F.btrim(
            F.regexp_replace(F.lower(name), "[^a-z0-9]+", "_"), F.lit("_")
        ),
    )
    status = (
        F.when(actual == expected, "exact")
        .when(normalized == expected, "untidy")
        .when(F.sort_array(normalized) == F.sort_array(expected), "reordered")
        .otherwise("changed")
    )
    return file_stats.select(
        "source_filename",
        F.lit(source_name).alias("source_name"),
        status.alias("header_status"),
        F.array_join(F.sort_array(F.array_except(expected, normalized)), ",").alias(
            "missing_columns"
        ),
        F.array_join(
            F.sort_array(F.array_except(F.array_remove(normalized, ""), expected)), ","
        ).alias("extra_columns"),
        "records",
        "malformed",
    )
