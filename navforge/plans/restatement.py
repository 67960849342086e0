"""Restate the stored fund NAV from late-arriving data, recording each change in a change log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.models.book import Book
from navforge.operators.joins import diff_by_key, semi_join
from navforge.plans.deliveries import DeliveryLog
from navforge.plans.incremental import get_nav_table
from navforge.sources.schemas import FUND_DATA
from navforge.sources.tables import DELETED, KeyedTable, Table
from navforge.sources.warehouse import Warehouse

LAYER = "restated"
DEFAULT_CUTOFF_DATE = date(2025, 7, 1)
CHANGE_SCHEMA = "fund_name string, date date, change string, old_nav decimal(38,9), new_nav decimal(38,9)"


def compute_nav_changes(
    mart: KeyedTable, fund_df: DataFrame, affected_funds_df: DataFrame
) -> DataFrame:
    """Recompute NAV for the affected funds from their full history, and return the differences from the mart."""
    recomputed_df = Book(
        fund_rows=semi_join(fund_df, affected_funds_df, ["fund_name"])
    ).fund_nav
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("restated")
    )
    return diff_by_key(
        mart.read(among=affected_funds_df), recomputed_df, mart.key
    ).select(
        "fund_name",
        "date",
        change_type.alias("change"),
        F.col("old.nav").alias("old_nav"),
        F.col("new.nav").alias("new_nav"),
    )


def apply_change_log(mart: KeyedTable, change_log: Table) -> None:
    """Merge the latest change log batch into the mart, unless it has already been applied.

    The mart is only ever updated from the log, which keeps the two consistent.
    """
    if change_log.next_batch() > mart.next_batch():
        new_nav = F.col("new_nav").alias("nav")
        is_removed = (F.col("change") == "removed").alias(DELETED)
        mart.merge(
            change_log.last_written().select("fund_name", "date", new_nav, is_removed),
            change_log.next_batch() - 1,
        )


def fund_nav_restatement(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: date = DEFAULT_CUTOFF_DATE,
) -> DataFrame:
    """Refresh the stored fund NAV from new input files, and return every change to a published value.

    If the mart does not exist yet, it is first built from the rows that landed before ``cut_off``. If there are no
    new files, nothing is written and the changes from the previous refresh are returned.
    """
    warehouse = Warehouse(spark, output)
    mart = get_nav_table(warehouse, LAYER)
    change_log = warehouse.table(LAYER, "fund_nav_changes", schema=CHANGE_SCHEMA)
    for intake_id, book in DeliveryLog(warehouse, "fund_nav").intakes(
        data_dir, [FUND_DATA]
    ):
        new_df = book.fund_rows
        if intake_id == 0:
            is_before_cutoff = F.col("landed_at") < F.lit(cut_off).cast("timestamp_ntz")
            mart.replace(Book(fund_rows=new_df.filter(is_before_cutoff)).fund_nav, 0)
            new_df = new_df.filter(~is_before_cutoff)
        # The table's files are listed after the intake's, so this read includes every file in the intake.
        fund_df = Book.open(spark, data_dir).fund_rows
        change_log.append(
            compute_nav_changes(mart, fund_df, new_df.select("fund_name")),
            intake_id + 1,
        )
        apply_change_log(mart, change_log)
    return change_log.last_written()
