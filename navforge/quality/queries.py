"""Job entry points that run data quality checks, audits and monitors on an input directory."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.functions.columns import with_pushdown_barrier
from navforge.models.book import Book
from navforge.models.lineage import FACT_MODELS, LAYERS
from navforge.models.star import EVENT_COLUMNS
from navforge.operators.joins import union_by_name, union_with_label
from navforge.policy import REPORT_DATE, RUN_DATE
from navforge.quality import accounting, audits, checks, monitoring, suites, valuations
from navforge.session import with_low_resource_settings, run_concurrently
from navforge.sources.extracts import read_table
from navforge.sources.schemas import RECORD_SCHEMAS
from navforge.sources.scratch import materialize
from navforge.sources.warehouse import Warehouse


def check_suite_staging(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run the 29 checks on the two staging models and publish the results."""
    results = suites.run_suite(
        Book.open(spark, data_dir).without_countries(), "staging", run_date
    )
    return Warehouse(spark, output).publish("quality", "staging_checks", results)


def check_suite_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the 14 checks on the dimension, bridge and fact tables and publish the results."""
    results = suites.run_suite(
        Book.open(spark, data_dir).with_computed(FACT_MODELS), "intermediate", RUN_DATE
    )
    return Warehouse(spark, output).publish("quality", "intermediate_checks", results)


@with_low_resource_settings
def check_suite_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the 19 checks on the three NAV marts and publish the results."""
    results = suites.run_suite(Book.open(spark, data_dir), "marts", RUN_DATE)
    return Warehouse(spark, output).publish("quality", "marts_checks", results)


@with_low_resource_settings
def check_published_models(
    spark: SparkSession, output: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run all 62 checks on the models under ``output``, and diff each mart against a rebuild from published staging."""
    warehouse = Warehouse(spark, output)
    published_book = Book.published(warehouse).with_computed(FACT_MODELS)
    results = [
        *[suites.run_suite(published_book, layer, run_date) for layer in LAYERS],
        suites.check_mart_drift(published_book),
    ]
    return warehouse.publish("quality", "published_checks", union_by_name(results))


@with_low_resource_settings
def source_to_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per source file: rows loaded into a fact table, and rows dropped by reason."""
    return materialize(accounting.summarize_row_outcomes(Book.open(spark, data_dir)))


def store_failures(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish and return the staged rows that fail a check, partitioned by model and check name."""
    failures = suites.find_staging_failures(Book.open(spark, data_dir), run_date)
    published_df = Warehouse(spark, output).publish(
        "quality", "failures", failures, partition_by=["model", "check_name"]
    )
    return published_df.select(*suites.FAILURE_COLUMNS)


def fund_nav_quarantined(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Quarantine invalid fund rows, publish the NAV of the valid rows, and compare it with the unchecked NAV.

    Invalid rows are filtered out before deduplication, so an earlier valid version can replace an invalid later one.
    """
    book = Book.open(spark, data_dir)
    warehouse = Warehouse(spark, output)
    row_checks = suites.get_fund_transaction_checks(run_date)
    invalid_df = checks.find_invalid_rows(book.stg_fund, row_checks)
    validated_nav = Book(
        fund_rows=book.fund_rows.select(with_pushdown_barrier(*EVENT_COLUMNS)).filter(
            checks.passes_all(row_checks)
        )
    ).fund_nav
    _, published_nav = run_concurrently(
        spark,
        lambda: warehouse.publish("quality", "fund_quarantine", invalid_df),
        lambda: warehouse.publish("marts", "fund_nav_validated", validated_nav),
    )
    joined_df = published_nav.join(
        book.fund_nav.withColumnRenamed("nav", "unchecked_nav"),
        ["fund_name", "date"],
        "left",
    )
    return joined_df.withColumn(
        "differs", F.coalesce(F.col("nav") != F.col("unchecked_nav"), F.lit(True))
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the dimension tables."""
    book = Book.open(spark, data_dir)
    return union_by_name(
        checks.find_duplicate_keys(book.model(model), [column]).select(
            *_model_column_labels(model, column),
            F.col(column).cast("string").alias("key_value"),
            "row_count"
        )
        for model, column in (
            ("dim_fund", "fund_sk"),
            ("dim_fund", "fund_name"),
            ("dim_company", "company_id"),
        )
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate staged transactions and flag those whose highest index is tied between different amounts."""
    book = Book.open(spark, data_dir)
    staged_df = union_with_label(
        "model", {"stg_fund": book.fund_rows, "stg_company": book.company_rows}
    )
    return audits.find_duplicate_versions(
        staged_df,
        ["model", "fund_name", "company_id", "transaction_date", "transaction_type"],
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction types and fund sectors that are not among the accepted values."""
    book = Book.open(spark, data_dir).without_countries()
    return union_by_name(
        checks.find_unaccepted_values(book.model(model), column, accepted).select(
            *_model_column_labels(model, column), "*"
        )
        for (model, column), accepted in suites.ACCEPTED_VALUES.items()
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund names in company rows that match no staged fund. These orphan rows never reach the star schema."""
    book = Book.open(spark, data_dir)
    return audits.find_unknown_funds(book.company_rows, book.fund_rows)


def check_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the one-to-one mappings between company ID and name, and between fund name and size."""
    book = Book.open(spark, data_dir)
    violations = {
        "stg_company": checks.find_one_to_one_violations(
            book.company_rows, "company_id", "company_name"
        ),
        "stg_fund": checks.find_one_to_one_violations(
            book.fund_rows, "fund_name", "fund_size"
        ),
    }
    return union_with_label("model", violations)


def check_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw country values that have no mapping in the country lookup table."""
    lookup = Book.open(spark, data_dir).country_lookup
    unmapped_df = _report_per_extract(
        spark, data_dir, lambda extract: audits.find_unmapped_countries(extract, lookup)
    )
    return unmapped_df.select(
        "source_name", "key_norm", "row_count", "spellings", "commonest_spelling"
    )


def country_list_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that match each entry in the country lookup table."""
    book = Book.open(spark, data_dir)
    return audits.count_lookup_usage(book.extracts.values(), book.country_lookup)


def check_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the latest landing time of each source and each fund in it, and flag the stale ones."""
    return _report_per_extract(
        spark, data_dir, lambda extract: monitoring.compute_freshness(extract, run_date)
    )


def check_fund_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds whose ownership is forced to 0 by a missing, zero or negative fund size."""
    book = Book.open(spark, data_dir)
    return audits.find_invalid_fund_sizes(book.dim_fund, book.fct_fund_event)


def check_overcalled_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds whose capital calls ever exceeded the investor's commitments, with the first date and the excess."""
    return audits.find_overcalled_funds(Book.open(spark, data_dir).nav_trail)


def check_company_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund valuations that have no usable company report and are therefore missing from look-through figures."""
    book = Book.open(spark, data_dir)
    return audits.find_missing_company_reports(
        book.fct_fund_event, book.latest_valuations
    )


def check_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund and company names that differ only in case or whitespace but remain distinct in staging."""
    book = Book.open(spark, data_dir)
    variants = {
        "fund": audits.find_name_variants(
            union_by_name([book.fund_rows, book.company_rows]), "fund_name"
        ),
        "company": audits.find_name_variants(book.company_rows, "company_name"),
    }
    return union_with_label("entity", variants)


def check_index_dust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw rows whose transaction index is not an exact positive integer."""
    return _report_per_extract(spark, data_dir, audits.find_invalid_indexes)


def volume_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly delivery volumes per source and flag large month-over-month changes."""
    return monitoring.compute_volume_drift(
        union_with_label("source_name", Book.open(spark, data_dir).extracts)
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lag by source and transaction type, which shows how long accounting periods must stay open."""
    return _report_per_extract(spark, data_dir, monitoring.compute_delivery_lag)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and approximate distinct counts for every business column by landing year."""
    extracts = Book.open(spark, data_dir).extracts
    profiles = {
        name: monitoring.profile_columns(extract, RECORD_SCHEMAS[name])
        for name, extract in extracts.items()
    }
    return union_with_label("source_name", profiles)


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header changes and malformed record counts for each landed file."""
    lines = read_table(spark, data_dir, "landing_lines")
    return union_by_name(
        monitoring.audit_files(lines, source_name) for source_name in RECORD_SCHEMAS
    )


def valuation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company valuations whose growth is an outlier among those on the same date, such as unit errors."""
    return valuations.detect_anomalies(Book.open(spark, data_dir).fct_company_valuation)


def cross_fund_mark_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose valuation growth over the same quarter differs widely across funds."""
    return valuations.find_cross_fund_mark_gaps(
        Book.open(spark, data_dir).fct_company_valuation
    )


@with_low_resource_settings
def stale_valuations(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Find holdings whose latest valuation is more than 180 days old."""
    return materialize(
        valuations.find_stale_holdings(
            Book.open(spark, data_dir).fct_company_valuation, report_date
        )
    )


def _report_per_extract(
    spark: SparkSession, data_dir: str, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    extracts = Book.open(spark, data_dir).extracts
    return union_with_label(
        "source_name",
        {name: build_report(extract) for name, extract in extracts.items()},
    )


def _model_column_labels(model: str, column: str) -> list[Column]:
    return [F.lit(model).alias("model"), F.lit(column).alias("column_name")]
