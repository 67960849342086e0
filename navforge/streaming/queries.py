"""Entry points that run each streaming job over an input directory.

Each job processes the files that have arrived since its last run with the same ``output`` and returns its target
table. If a trigger interval ``every`` is given, it keeps polling until stopped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from navforge.models.book import Book
from navforge.models.star import HOLDING_KEY
from navforge.policy import RUN_DATE
from navforge.session import with_low_resource_settings
from navforge.sources.extracts import stream_table
from navforge.sources.schemas import COMPANY_DATA, FUND_DATA
from navforge.sources.warehouse import Warehouse
from navforge.streaming.aggregates import (
    AggregateSink,
    arrival_quality,
    latest_valuation,
)
from navforge.streaming.landing import CompanyStagingSink
from navforge.streaming.nav import CurrentFundNavSink, ScaledCompanyNavSink


def stream_landing_to_staging(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse, clean and stage company CSV lines as they land, quarantining the malformed ones."""
    sink = CompanyStagingSink(
        Warehouse(spark, output), Book.open(spark, data_dir).country_lookup
    )
    sink.start(stream_table(spark, data_dir, "landing_lines"), every).awaitTermination()
    return sink.staged.read()


def stream_fund_nav(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Incrementally update each fund's current NAV as valuations, cash flows and corrections arrive."""
    sink = CurrentFundNavSink(Warehouse(spark, output), run_date)
    sink.start(stream_table(spark, data_dir, FUND_DATA), every).awaitTermination()
    return sink.current.read()


@with_low_resource_settings
def stream_company_nav_scaled(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update scaled company NAV from the fund and company extracts."""
    sink = ScaledCompanyNavSink(Warehouse(spark, output))
    sink.start(*_read_source_streams(spark, data_dir), every).awaitTermination()
    return sink.mart.read()


def stream_latest_valuation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Incrementally update each holding's latest valuation, handling out-of-order company rows."""
    latest = latest_valuation(stream_table(spark, data_dir, COMPANY_DATA), run_date)
    sink = AggregateSink(
        Warehouse(spark, output),
        "latest_valuation",
        latest,
        HOLDING_KEY,
        bucket_by="fund_name",
    )
    sink.start(every).awaitTermination()
    return sink.table.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update row counts and data quality metrics per source and landing date."""
    metrics = arrival_quality(*_read_source_streams(spark, data_dir))
    sink = AggregateSink(
        Warehouse(spark, output),
        "arrival_quality",
        metrics,
        ["source_name", "landed_date"],
    )
    sink.start(every).awaitTermination()
    return sink.table.read()


def _read_source_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return stream_table(spark, data_dir, FUND_DATA), stream_table(
        spark, data_dir, COMPANY_DATA
    )
