"""Streaming ingestion of raw company lines from the landing zone into staging."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from navforge.models import staging
from navforge.session import run_concurrently
from navforge.sources.landing import ParsedRecords, parse_records
from navforge.sources.schemas import COMPANY_DATA
from navforge.sources.warehouse import Warehouse
from navforge.streaming.runner import start

LAYER = "streamed_landing"


class CompanyStagingSink:
    """Appends each well-formed company record to ``staged`` and each malformed line to ``quarantine``, exactly once."""

    def __init__(self, warehouse: Warehouse, country_lookup: DataFrame):
        self.warehouse = warehouse
        self.country_lookup = country_lookup
        self.staged = warehouse.table(
            LAYER,
            "stg_company",
            schema="fund_name string, company_id bigint, company_name string, transaction_type string, "
            "transaction_index bigint, transaction_date date, transaction_amount decimal(38,9), sector string, "
            "country string, region string, source_filename string, ingested_at timestamp",
        )
        self.quarantine = warehouse.table(
            LAYER,
            "malformed_lines",
            schema="source_filename string, line_no bigint, line_text string, problem string",
        )

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over raw landing lines."""
        parsed_df = parse_records(lines_df, COMPANY_DATA).parsed
        return start(
            parsed_df.writeStream.foreachBatch(self.apply), self.warehouse, LAYER, every
        )

    def apply(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Load one micro-batch of parsed lines idempotently."""
        records = ParsedRecords(COMPANY_DATA, parsed_df)
        staged_df = staging.finalize_staging(
            staging.clean_company(records.well_formed), self.country_lookup
        )
        run_concurrently(
            self.warehouse.spark,
            lambda: self.staged.append(staged_df, batch_id),
            lambda: self.quarantine.append(records.malformed, batch_id),
        )
