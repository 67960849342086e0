"""Streaming aggregations over the source extracts.

Spark keeps one state row per key, partially aggregates each micro-batch on the map side, and emits only updated keys.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navforge.models import staging, star
from navforge.operators.joins import union_with_label
from navforge.policy import LATE_AFTER_DAYS
from navforge.quality.checks import not_null, passes_all
from navforge.quality.suites import TRANSACTION_FIELDS, has_expected_sign
from navforge.sources.schemas import COMPANY_DATA, FUND_DATA
from navforge.sources.warehouse import Warehouse
from navforge.streaming.runner import start


class AggregateSink:
    """Keeps ``table`` in sync with a streaming aggregate by upserting the keys updated in each micro-batch."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        aggregate: DataFrame,
        key: Sequence[str],
        **partitioning: str,
    ):
        self.warehouse = warehouse
        self.name = name
        self.aggregate = aggregate
        self.table = warehouse.keyed_table(
            "streamed", name, key, aggregate.schema.simpleString(), **partitioning
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the streaming query in update mode."""
        writer = self.aggregate.writeStream.outputMode("update").foreachBatch(
            self.apply
        )
        return start(writer, self.warehouse, self.name, every)

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. A replayed batch must still be evaluated, or Spark's state store would miss it."""
        if batch_id in self.table.batches():
            updates_df.write.format("noop").mode("append").save()
        else:
            self.table.merge(updates_df, batch_id)


def latest_valuation(company_data: DataFrame, run_date: date) -> DataFrame:
    """Return each holding's latest valuation as of the run date, deduplicated by version precedence.

    Accepts a batch or streaming DataFrame.
    """
    versions = star.valuation_versions(staging.clean_company(company_data)).filter(
        F.col("valuation_date") <= run_date
    )
    # Streaming DataFrames do not support ranking window functions, so take the minimum of a sort key instead.
    recency = -F.unix_date("valuation_date")
    return (
        versions.withColumn("winner", star.valuation_precedence_key(recency))
        .groupBy(*star.HOLDING_KEY)
        .agg(F.min("winner").alias("winner"))
        .select(
            "fund_name",
            "company_id",
            *[f"winner.{name}" for name in star.VALUATION_VALUES],
        )
    )


def arrival_quality(fund_data: DataFrame, company_data: DataFrame) -> DataFrame:
    """Count total, incomplete, wrong-sign, late and future-dated rows per source and landing date."""
    combined_df = union_with_label(
        "source_name",
        {
            FUND_DATA: fund_data.withColumns(staging.fund_cleaning_exprs()).withColumn(
                "_signed", has_expected_sign()
            ),
            COMPANY_DATA: staging.clean_company(company_data).withColumn(
                "_signed", F.col("transaction_amount") > 0
            ),
        },
    )
    lag_days = F.datediff(F.to_date("landed_at"), "transaction_date")
    return combined_df.groupBy(
        "source_name", F.to_date("landed_at").alias("landed_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(~passes_all(not_null("fund_name", *TRANSACTION_FIELDS))).alias(
            "incomplete_rows"
        ),
        F.count_if(~F.col("_signed")).alias("wrong_sign_rows"),
        F.count_if(lag_days > LATE_AFTER_DAYS).alias("late_rows"),
        F.count_if(lag_days < 0).alias("future_rows"),
    )
