"""Incrementally upsert batches into the fact tables instead of rebuilding them.

Each run reads all unprocessed input files, regardless of how old their transaction dates are, and splits the rows
into one batch per calendar year of arrival. Batches are numbered by intake and year, so an interrupted job resumes
where it stopped.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.models.star import EVENT_COLUMNS, valuation_versions
from navforge.operators.joins import lookup_join, find_missing_keys, union_by_name
from navforge.plans.deliveries import DeliveryLog
from navforge.plans.incremental import (
    VALUATION_VERSION_SCHEMA,
    get_event_table,
    merge_events,
    merge_valuations,
    get_valuation_table,
)
from navforge.session import with_low_resource_settings, run_concurrently
from navforge.sources.schemas import COMPANY_DATA, FUND_DATA
from navforge.sources.scratch import materialize
from navforge.sources.tables import Table
from navforge.sources.warehouse import Warehouse

LAYER = "upserted"
# Exceeds the number of possible calendar years, so batch numbers never overlap between intakes.
BATCHES_PER_INTAKE = 1_000_000


class Batch(NamedTuple):
    """Identifies the rows of one intake that landed in a given ``year``."""

    year: int
    number: int


class ValuationLoader:
    """Upserts batches into the company valuation fact table, deferring rows whose fund has not arrived yet."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.facts = get_valuation_table(warehouse, LAYER)
        self.funds = warehouse.table(LAYER, "known_funds", schema="fund_name string")
        self.waiting = warehouse.table(
            LAYER, "waiting_valuations", schema=VALUATION_VERSION_SCHEMA
        )
        self.log = warehouse.table(
            LAYER,
            "valuation_batches",
            schema="batch long, batch_year int, inserted long, updated long, waiting long, row_count long, "
            "amount_total decimal(38,9)",
        )

    def apply(self, fund_df: DataFrame, versions_df: DataFrame, batch: Batch) -> None:
        """Apply one batch of fund rows and valuation versions. The log entry is written last, as the commit marker."""
        batch_id = batch.number
        batch_funds_df = fund_df.select("fund_name").distinct()
        self.funds.append(
            batch_funds_df.join(
                self.funds.read(before=batch_id), "fund_name", "left_anti"
            ),
            batch_id,
        )
        pending_df = union_by_name([self.waiting.read(before=batch_id), versions_df])
        unknown_funds_df = find_missing_keys(
            pending_df, self.funds.read(), ["fund_name"]
        )
        changes_df, deferred_df = run_concurrently(
            self.spark,
            lambda: merge_valuations(
                self.facts,
                lookup_join(pending_df, unknown_funds_df, ["fund_name"], "left_anti"),
                batch_id,
            ),
            lambda: self.waiting.replace(
                lookup_join(pending_df, unknown_funds_df, ["fund_name"], "left_semi"),
                batch_id,
            ),
        )
        self.log.append(self._log_line(changes_df, deferred_df, batch), batch_id)

    def _log_line(
        self, changes_df: DataFrame, deferred_df: DataFrame, batch: Batch
    ) -> DataFrame:
        """Build the batch's log entry. Totals come from the previous entry plus the changes, avoiding a table scan."""
        previous_entry_df = self.log.read().filter(
            F.col("batch") == self.log.next_batch() - 1
        )
        previous_totals_df = previous_entry_df.select(
            "row_count", F.col("amount_total").alias("amount_change")
        )
        change_type = F.col("last_change")
        return union_by_name(
            [
                changes_df,
                deferred_df.select(F.lit("waiting").alias("last_change")),
                previous_totals_df,
            ]
        ).agg(
            F.lit(batch.number).cast("long").alias("batch"),
            F.lit(batch.year).alias("batch_year"),
            *[
                F.count_if(change_type == status).alias(status)
                for status in ("inserted", "updated", "waiting")
            ],
            (
                F.coalesce(F.max("row_count"), F.lit(0))
                + F.count_if(change_type == "inserted")
            ).alias("row_count"),
            money.or_zero(F.try_sum("amount_change")).alias("amount_total"),
        )


def fund_event_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new fund extract files into the event fact table, and return the table's contents."""
    warehouse = Warehouse(spark, output)
    table = get_event_table(warehouse, LAYER)
    for intake_id, book in DeliveryLog(warehouse, "fund_events").intakes(
        data_dir, [FUND_DATA]
    ):
        batches, events_df = run_concurrently(
            spark,
            partial(_get_pending_batches, [book.fund_data], intake_id, table),
            partial(_partition_by_year, book.fund_rows, EVENT_COLUMNS),
        )
        for batch in batches:
            merge_events(
                table,
                events_df.filter(F.col("year") == batch.year),
                batch.number,
                label=batch.year,
            )
    return table.read()


@with_low_resource_settings
def company_valuation_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new files from both extracts into the valuation fact table, and return the log of all batches."""
    warehouse = Warehouse(spark, output)
    loader = ValuationLoader(warehouse)
    for intake_id, book in DeliveryLog(warehouse, "company_valuations").intakes(
        data_dir, [FUND_DATA, COMPANY_DATA]
    ):
        batches, fund_df, company_df = run_concurrently(
            spark,
            partial(
                _get_pending_batches, book.extracts.values(), intake_id, loader.log
            ),
            partial(_partition_by_year, book.fund_rows, ["fund_name"]),
            partial(
                _partition_by_year,
                book.company_rows,
                [*EVENT_COLUMNS, "company_id", "company_name"],
            ),
        )
        for batch in batches:
            is_in_batch = F.col("year") == batch.year
            loader.apply(
                fund_df.filter(is_in_batch),
                valuation_versions(company_df.filter(is_in_batch)),
                batch,
            )
    return loader.log.read().drop("batch")


def _get_pending_batches(
    extracts: Iterable[DataFrame], intake_id: int, table: Table
) -> list[Batch]:
    years = (
        union_by_name(df.select(F.year("landed_at").alias("year")) for df in extracts)
        .distinct()
        .collect()
    )
    batches = [
        Batch(row.year, intake_id * BATCHES_PER_INTAKE + offset)
        for offset, row in enumerate(sorted(years))
    ]
    next_batch_id = table.next_batch()
    return [batch for batch in batches if batch.number >= next_batch_id]


def _partition_by_year(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize the rows partitioned by arrival ``year`` in one pass, so each batch reads only its own partition."""
    return materialize(
        rows.select(*columns, F.year("landed_at").alias("year")), partition_by=["year"]
    )
