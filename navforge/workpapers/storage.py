"""Materialize, publish and read back individual models, to deliver part of the book without a full refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.models.book import Book
from navforge.operators.joins import union_with_label
from navforge.plans.export import REPORT_ORDER
from navforge.sources.csv_reports import read_report, write_report
from navforge.sources.warehouse import Warehouse, publish_view


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per staging model and source file, with the ingestion timestamp."""
    book = Book.open(spark, data_dir)
    staged_df = union_with_label(
        "model", {"stg_fund": book.stg_fund, "stg_company": book.stg_company}
    )
    return staged_df.groupBy("model", "source_filename", "ingested_at").agg(
        F.count("*").alias("row_count")
    )


def materialized_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the fund event fact, which is normally a view, as a table."""
    return Warehouse(spark, output).publish(
        "frozen", "fct_fund_event", Book.open(spark, data_dir).fct_fund_event
    )


def nav_from_materialized_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute fund NAV from the event snapshot under ``output``, ignoring newer data. Create the snapshot if missing."""
    warehouse = Warehouse(spark, output)
    if not warehouse.current_folder("frozen", "fct_fund_event"):
        materialized_events(spark, data_dir, warehouse.root)
    return Book(fct_fund_event=warehouse.read("frozen", "fct_fund_event")).fund_nav


def portfolio_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the holdings by fund name as a view, and query it in SQL to count companies per fund."""
    publish_view("intermediate", "holdings", Book.open(spark, data_dir).holdings)
    return spark.sql(
        "SELECT fund_name, count(*) AS companies FROM intermediate_holdings GROUP BY fund_name"
    )


def exported_fund_nav(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export fund NAV as CSV and read it back as a downstream consumer would."""
    fund_nav_df = Book.open(spark, data_dir).fund_nav
    report_dir = write_report(
        fund_nav_df, REPORT_ORDER["fund_nav"], Warehouse(spark, output), "fund_nav"
    )
    return read_report(spark, report_dir, fund_nav_df.schema)
