"""Jobs that ingest CSV files from the landing zone."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.models.book import Book
from navforge.operators.joins import diff_by_key, semi_join, union_by_name
from navforge.plans.refresh import publish_models
from navforge.session import run_concurrently
from navforge.sources.extracts import read_country_csv, read_table
from navforge.sources.landing import LandingFolder, ParsedRecords, parse_records
from navforge.sources.schemas import COMPANY_DATA, FUND_DATA
from navforge.sources.warehouse import Warehouse


def ingest(
    lines: DataFrame, source_name: str, warehouse: Warehouse, strict: bool = False
) -> ParsedRecords:
    """Parse one extract's lines and write the records, with malformed ones in the ``status=malformed`` partition.

    In ``strict`` mode, any malformed record raises ``MalformedRecordError`` and the table is left unchanged.
    """
    records = parse_records(lines, source_name)
    if strict:
        records.require_well_formed()
    is_valid = F.col("problem").isNull()
    with_status_df = records.parsed.withColumns(
        {
            "line_text": F.when(~is_valid, F.col("line_text")),
            "status": F.when(is_valid, "loaded").otherwise("malformed"),
        }
    )
    return ParsedRecords(
        source_name,
        warehouse.publish("raw", source_name, with_status_df, partition_by=["status"]),
    )


def ingest_fund_csv(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the landed fund files using their nine-column schema, tagging each row with its source file."""
    return ingest(
        read_table(spark, data_dir, "landing_lines"),
        FUND_DATA,
        Warehouse(spark, output),
        strict,
    ).well_formed


def ingest_company_csv(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the landed company files using their ten-column schema, tagging each row with its source file."""
    lines = read_table(spark, data_dir, "landing_lines")
    return ingest(lines, COMPANY_DATA, Warehouse(spark, output), strict).well_formed


def ingest_folder(
    folder: LandingFolder,
    source_names: Sequence[str],
    warehouse: Warehouse,
    strict: bool = False,
) -> tuple[list[ParsedRecords], DataFrame]:
    """Load the given extracts, write a file manifest, and return the parsed records and the manifest.

    The manifest lists every file of those extracts with its row counts, plus every file not assigned to any extract.
    In ``strict`` mode, an unassigned file or a malformed record fails the load before anything is written.
    """
    lines = folder.lines()
    if strict:
        folder.require_assigned()
        for name in source_names:
            parse_records(lines, name).require_well_formed()
    extracts = run_concurrently(
        folder.spark,
        *[partial(ingest, lines, name, warehouse) for name in source_names],
    )

    is_valid = F.col("problem").isNull()
    is_assigned = F.col("source_name").isNotNull()
    records_df = union_by_name(
        extract.parsed.select("source_filename", "transaction_date", "problem")
        for extract in extracts
    )
    file_stats_df = records_df.groupBy("source_filename").agg(
        F.count_if(is_valid).alias("row_count"),
        F.max(F.when(is_valid, F.col("transaction_date"))).alias("last_date"),
        F.count_if(~is_valid).alias("malformed"),
    )
    files_df = folder.files().filter(
        ~is_assigned | F.col("source_name").isin(*source_names)
    )
    manifest_df = files_df.join(file_stats_df, "source_filename", "left").select(
        F.col("source_filename").alias("path"),
        "source_name",
        F.when(is_assigned, "loaded").otherwise("unassigned").alias("status"),
        F.coalesce("row_count", F.when(is_assigned, 0)).alias("row_count"),
        "last_date",
        F.coalesce("malformed", F.when(is_assigned, 0)).alias("malformed"),
    )
    return extracts, warehouse.publish("raw", "manifest", manifest_df)


def ingest_csv_folder(
    spark: SparkSession,
    landing_folder: str,
    source_name: str,
    output: str | None = None,
    strict: bool = False,
    location: str | None = None,
) -> DataFrame:
    """Load one extract (fund_data or company_data) from a folder of CSV files."""
    folder = LandingFolder(spark, landing_folder, {source_name: location})
    (records,), _ = ingest_folder(
        folder, [source_name], Warehouse(spark, output), strict
    )
    return records.well_formed


def load_declared_sources(
    spark: SparkSession,
    landing_folder: str,
    fund_location: str,
    company_location: str,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load each extract from its location in the landing folder, and return a manifest of every file found."""
    folder = LandingFolder(
        spark,
        landing_folder,
        {FUND_DATA: fund_location, COMPANY_DATA: company_location},
    )
    return ingest_folder(
        folder, [FUND_DATA, COMPANY_DATA], Warehouse(spark, output), strict
    )[1]


def landing_to_nav(
    spark: SparkSession,
    landing_folder: str,
    country_csv: str,
    output: str | None = None,
    strict: bool = False,
    fund_location: str | None = None,
    company_location: str | None = None,
) -> DataFrame:
    """Ingest a folder of CSV extracts, publish the staging tables and marts, and return scaled company NAV.

    All files of an extract are processed together, so file order and duplicate deliveries do not affect the result.
    The ``raw/manifest`` table records the load status of each file.
    """
    warehouse = Warehouse(spark, output)
    folder = LandingFolder(
        spark,
        landing_folder,
        {FUND_DATA: fund_location, COMPANY_DATA: company_location},
    )
    (funds, companies), _ = ingest_folder(
        folder, [FUND_DATA, COMPANY_DATA], warehouse, strict
    )
    country_map_df = read_country_csv(spark, country_csv)
    book = Book(
        fund_data=funds.well_formed,
        company_data=companies.well_formed,
        country_map=country_map_df,
    )
    return publish_models(book, warehouse).company_nav_scaled


def extract_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund events that loading the landed fund files would add, remove or change."""
    incoming_df = parse_records(
        read_table(spark, data_dir, "landing_lines"), FUND_DATA
    ).well_formed
    return diff_events(
        Book.open(spark, data_dir).fct_fund_event,
        Book(fund_data=incoming_df).fct_fund_event,
    )


def diff_events(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the events that differ between two versions of the fact table, for the funds in ``incoming_df``."""
    keys = ["fund_name", "transaction_date", "transaction_type"]
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "missing")
        .otherwise("changed")
    )
    return diff_by_key(
        semi_join(existing_df, incoming_df, ["fund_name"]),
        incoming_df.select(*keys, "transaction_amount"),
        keys,
    ).select(
        *keys,
        change_type.alias("change"),
        F.col("old.transaction_amount").alias("loaded_amount"),
        F.col("new.transaction_amount").alias("fresh_amount"),
    )
