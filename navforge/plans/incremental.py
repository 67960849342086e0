"""Idempotent steps that apply one batch to a persisted table, shared by the batch and streaming jobs.

Each step reads its table as of before the batch and writes at most once per batch. A batch interrupted between
steps can therefore be retried: completed steps return their stored results, and the remaining steps run normally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.models import star
from navforge.operators.dedup import first_per_key, filter_superseding_rows
from navforge.operators.joins import diff_by_key
from navforge.sources.tables import DELETED, KeyedTable
from navforge.sources.warehouse import Warehouse

VALUATION_VERSION_SCHEMA = (
    "fund_name string, company_id bigint, company_name string, valuation_date date, transaction_index bigint, "
    "valuation_amount decimal(38,9)"
)


def fund_year_partitioning(date_col: str) -> dict[str, str]:
    """Return partitioning options that let a batch read only the funds and years it affects."""
    return {"bucket_by": "fund_name", "year_of": date_col}


def get_event_table(warehouse: Warehouse, layer: str) -> KeyedTable:
    """Return the fund event fact table. It retains ``transaction_index`` for comparison with later versions."""
    schema = (
        "fund_name string, transaction_date date, transaction_type string, transaction_index bigint, "
        "transaction_amount decimal(38,9), inserted_batch int, updated_batch int"
    )
    return warehouse.keyed_table(
        layer,
        "fct_fund_event",
        star.EVENT_KEY,
        schema,
        **fund_year_partitioning("transaction_date"),
    )


def get_valuation_table(warehouse: Warehouse, layer: str) -> KeyedTable:
    """Return the company valuation fact table. Each row records its ``last_change`` and the change in dollars."""
    schema = (
        f"{VALUATION_VERSION_SCHEMA}, last_change string, amount_change decimal(38,9)"
    )
    return warehouse.keyed_table(
        layer,
        "fct_company_valuation",
        star.VALUATION_KEY,
        schema,
        **fund_year_partitioning("valuation_date"),
    )


def get_nav_table(warehouse: Warehouse, layer: str) -> KeyedTable:
    """Return the fund NAV mart table."""
    schema = "fund_name string, date date, nav decimal(38,9)"
    return warehouse.keyed_table(
        layer,
        "fund_nav",
        ("date", "fund_name"),
        schema,
        **fund_year_partitioning("date"),
    )


def merge_events(
    table: KeyedTable, fund_df: DataFrame, batch_id: int, label: int | None = None
) -> DataFrame:
    """Upsert cleaned fund rows into a table from ``get_event_table``, and return the inserted or updated rows.

    The batch audit columns record ``label`` if given, otherwise ``batch_id``.
    """
    batch_label = F.lit(batch_id if label is None else label).cast("int")
    upserts_df = _select_upsert_rows(
        table, fund_df.select(*star.EVENT_COLUMNS), star.event_precedence(), batch_id
    )
    changes_df = upserts_df.select(
        *star.EVENT_COLUMNS,
        F.coalesce("previous.inserted_batch", batch_label).alias("inserted_batch"),
        batch_label.alias("updated_batch"),
    )
    return table.merge(changes_df, batch_id)


def merge_valuations(
    table: KeyedTable, versions_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert valuation versions into a table from ``get_valuation_table``, and return the inserted or updated rows.

    A version with a higher index but the same name and amount as the existing row is marked ``confirmed``.
    """
    upserts_df = _select_upsert_rows(
        table, versions_df, star.valuation_precedence(), batch_id
    )
    is_unchanged = F.expr(
        "company_name <=> previous.company_name AND valuation_amount <=> previous.valuation_amount"
    )
    change_type = (
        F.when(F.col("previous").isNull(), "inserted")
        .when(is_unchanged, "confirmed")
        .otherwise("updated")
    )
    amount_change = money.subtract(
        money.or_zero("valuation_amount"), money.or_zero("previous.valuation_amount")
    )
    return table.merge(
        upserts_df.withColumns(
            {"last_change": change_type, "amount_change": amount_change}
        ).drop("previous"),
        batch_id,
    )


def replace_groups(
    table: KeyedTable, groups_df: DataFrame, new_df: DataFrame, batch_id: int
) -> DataFrame:
    """Overwrite the table's rows in the given groups with ``new_df``, and return the resulting changes."""
    existing_df = table.read(before=batch_id, among=groups_df)
    changes_df = diff_by_key(existing_df, new_df, table.key).select(
        *table.key, "new.*", F.col("new").isNull().alias(DELETED)
    )
    return table.merge(changes_df.select(*new_df.columns, DELETED), batch_id)


def _select_upsert_rows(
    table: KeyedTable, versions_df: DataFrame, precedence: list[Column], batch_id: int
) -> DataFrame:
    """Deduplicate the batch and keep new or superseding rows. Duplicates of existing rows tie and are dropped."""
    deduplicated_df = first_per_key(versions_df, table.key, precedence)
    return filter_superseding_rows(
        deduplicated_df,
        table.read(before=batch_id, among=versions_df.select(table.key)),
        table.key,
        precedence,
    )
