"""Data quality suites: the 62 checks defined for the ten published models."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.models.book import Book
from navforge.models.lineage import LAYERS, SERIES_KEYS
from navforge.operators.joins import union_by_name, union_with_label, diff_row_counts
from navforge.policy import (
    DISTRIBUTION,
    FIRST_BUSINESS_DATE,
    FUND_EVENT_TYPES,
    FUND_SECTORS,
    VALUATION,
)
from navforge.quality.checks import (
    Check,
    RelationshipCheck,
    RowCheck,
    accepted_values,
    non_negative,
    not_null,
    one_to_one,
    positive,
    explode_row_failures,
    run_checks,
    unique,
)
from navforge.sources.scratch import materialize

# Accepted values, keyed by (model, column).
ACCEPTED_VALUES = {
    ("stg_fund", "transaction_type"): FUND_EVENT_TYPES,
    ("stg_fund", "sector"): FUND_SECTORS,
    ("stg_company", "transaction_type"): (VALUATION,),
    ("fct_fund_event", "transaction_type"): FUND_EVENT_TYPES,
}
TRANSACTION_FIELDS = (
    "transaction_type",
    "transaction_index",
    "transaction_date",
    "transaction_amount",
)
# Columns that identify a failing row in a failure report.
FAILURE_COLUMNS = (
    "model",
    "check_name",
    "column_name",
    "fund_name",
    "company_id",
    *TRANSACTION_FIELDS,
    "source_filename",
)


def has_expected_sign() -> Column:
    """Return whether a fund row's amount is negative for a distribution and positive for any other type."""
    amount = F.col("transaction_amount")
    return F.when(F.col("transaction_type") == DISTRIBUTION, amount < 0).otherwise(
        amount > 0
    )


def get_transaction_checks(run_date: date) -> list[RowCheck]:
    """Return the row-level checks shared by fund and company transactions."""
    return [
        *not_null(*TRANSACTION_FIELDS),
        *positive("transaction_index"),
        RowCheck(
            "min_date",
            "transaction_date",
            F.col("transaction_date") >= FIRST_BUSINESS_DATE,
        ),
        RowCheck("max_date", "transaction_date", F.col("transaction_date") <= run_date),
    ]


def get_fund_transaction_checks(run_date: date) -> list[RowCheck]:
    """Return the row-level checks a fund transaction must pass to be included in the validated NAV."""
    return [
        *get_transaction_checks(run_date),
        _accepted_values_check("stg_fund", "transaction_type"),
        RowCheck("sign_rule", "transaction_amount", has_expected_sign()),
    ]


def get_model_checks(book: Book, model: str, run_date: date) -> list[Check]:
    """Return the checks defined for ``model``."""
    match model:
        case "stg_fund":
            return [
                *get_fund_transaction_checks(run_date),
                *not_null("fund_name", "fund_size", "sector"),
                *positive("fund_size"),
                _accepted_values_check(model, "sector"),
                one_to_one("fund_name", "fund_size"),
            ]
        case "stg_company":
            return [
                *get_transaction_checks(run_date),
                *not_null("fund_name", "company_id", "company_name"),
                *positive("transaction_amount"),
                _accepted_values_check(model, "transaction_type"),
                RelationshipCheck("fund_name", book.fund_rows),
                one_to_one("company_id", "company_name"),
            ]
        case "dim_fund":
            return [
                *not_null("fund_sk", "fund_name"),
                unique("fund_sk"),
                unique("fund_name"),
            ]
        case "dim_company":
            return [*not_null("company_id", "company_name"), unique("company_id")]
        case "bridge_fund_company":
            return [
                unique("fund_sk", "company_id"),
                RelationshipCheck("fund_sk", book.dim_fund),
                RelationshipCheck("company_id", book.dim_company),
            ]
        case "fct_fund_event":
            return [
                RelationshipCheck("fund_sk", book.dim_fund),
                _accepted_values_check(model, "transaction_type"),
            ]
        case "fct_company_valuation":
            return [
                RelationshipCheck("fund_name", book.dim_fund),
                RelationshipCheck("company_id", book.dim_company),
            ]
        case "fund_nav":
            return not_null("fund_name", "date", "nav")
        case "company_nav_ownership":
            return [
                *not_null("fund_name", "nav_date", "company_nav"),
                *non_negative("company_nav"),
            ]
        case "company_nav_scaled":
            not_null_checks = not_null(*book.company_nav_scaled.columns)
            return [
                *not_null_checks,
                *non_negative("company_valuation", "scale_pct", "company_nav"),
            ]
    raise ValueError(f"No checks are declared for {model}")


def run_suite(book: Book, layer: str, run_date: date) -> DataFrame:
    """Run the checks on a layer's models and return one row per check, including those that pass."""
    return union_by_name(
        run_checks(name, book.model(name), get_model_checks(book, name, run_date))
        for name in LAYERS[layer]
    )


def check_mart_drift(published_book: Book) -> DataFrame:
    """Diff each published mart against a rebuild and return two check results per mart: missing and unexpected rows."""
    rebuilt_book = Book(
        **{
            name: df
            for name, df in published_book.given.items()
            if name not in LAYERS["marts"]
        }
    )
    check_names = ("missing_rows", "unexpected_rows")
    totals = [
        F.coalesce(F.sum(check_name), F.lit(0)).alias(check_name)
        for check_name in check_names
    ]

    def compute_drift(name: str) -> DataFrame:
        """Materialize a mart's diff counts eagerly so that only one mart is shuffled at a time."""
        return materialize(
            diff_row_counts(
                rebuilt_book.model(name),
                published_book.model(name),
                *check_names,
                SERIES_KEYS[name],
            ).agg(*totals)
        )

    drift_by_mart = {name: compute_drift(name) for name in LAYERS["marts"]}
    counts = union_with_label("model", drift_by_mart).unpivot(
        "model", check_names, "check_name", "failures"
    )
    return counts.select(
        "model",
        "check_name",
        F.lit("*").alias("column_name"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def find_staging_failures(
    book: Book, run_date: date, check_names: Collection[str] | None = None
) -> DataFrame:
    """Return each full staged row once per row-level check it fails, optionally limited to ``check_names``."""
    failures = {}
    for model in LAYERS["staging"]:
        selected_checks = [
            check
            for check in get_model_checks(book, model, run_date)
            if check_names is None or check.name in check_names
        ]
        failures[model] = explode_row_failures(book.model(model), selected_checks)
    return union_with_label("model", failures)


def _accepted_values_check(model: str, column: str) -> RowCheck:
    return accepted_values(column, ACCEPTED_VALUES[model, column])
