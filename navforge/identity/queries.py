"""Entity resolution jobs that run on an input directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from navforge.identity import companies, funds, orphans
from navforge.models.book import Book
from navforge.session import with_low_resource_settings, run_concurrently
from navforge.sources.scratch import materialize
from navforge.sources.warehouse import Warehouse


def company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one master id to all company ids that share a name, directly or transitively."""
    return companies.build_identity_clusters(Book.open(spark, data_dir).dim_company)


@with_low_resource_settings
def orphan_fund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely match for each unknown fund name in the company extract."""
    book = Book.open(spark, data_dir)
    return materialize(orphans.find_nearest_funds(book.company_rows, book.fund_rows))


@with_low_resource_settings
def fund_master_resolution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a stable id for every fund name and both fact tables rebuilt on those ids. Returns the name-to-id mapping.

    Record versions are deduplicated across all aliases of a fund, so a correction under a misspelled name takes
    effect. Valuations that the star schema drops because of an unknown fund name are recovered.
    """
    book = Book.open(spark, data_dir)
    warehouse = Warehouse(spark, output)
    existing_ids = warehouse.read("master", "fund_ids", schema="fund_id string")
    fund_ids = warehouse.publish(
        "master",
        "fund_ids",
        funds.resolve_funds(book.fund_rows, book.company_rows, existing_ids),
    )
    rekeyed_book = Book(
        fund_rows=funds.rekey_by_fund_id(book.fund_rows, fund_ids),
        company_rows=funds.rekey_by_fund_id(book.company_rows, fund_ids),
    )

    def publish_fact(table_name: str) -> DataFrame:
        fact_df = (
            rekeyed_book.model(table_name)
            .drop("fund_sk")
            .withColumnRenamed("fund_name", "fund_id")
        )
        return warehouse.publish("master", table_name, fact_df)

    run_concurrently(
        spark,
        partial(publish_fact, "fct_fund_event"),
        partial(publish_fact, "fct_company_valuation"),
    )
    return fund_ids
