"""Test each type of data quality check on valid and invalid rows."""

import pytest
from pyspark.sql import functions as F

from navforge.quality import checks
from tests.builders import to_multiset, make_dataframe

ROW_SCHEMA = "fund string, company int, kind string, amount int"
VALID_ROWS = [("A", 1, "Call", 5), ("B", 2, "Call", 1)]
INVALID_ROWS = [
    ("A", 3, "Fee", 0),
    ("A", 3, "Fee", -1),
    ("Z", 2, "Call", 1),
    (None, None, None, None),
]


@pytest.fixture
def declared(spark) -> list[checks.Check]:
    return [
        *checks.not_null("fund"),
        *checks.positive("amount"),
        *checks.non_negative("amount"),
        checks.accepted_values("kind", ["Call"]),
        checks.unique("company"),
        checks.unique("fund", "company"),
        checks.one_to_one("fund", "company"),
        checks.RelationshipCheck(
            "fund",
            make_dataframe(spark, [("A",), ("A",), ("B",), ("C",)], "fund string"),
        ),
    ]


@pytest.mark.parametrize("rows", [VALID_ROWS, []])
def test_valid_rows_pass_all_checks(spark, declared, rows):
    results_df = checks.run_checks(
        "model", make_dataframe(spark, rows, ROW_SCHEMA), declared
    )
    assert to_multiset(results_df.select("failures", "passed")) == {
        (0, True): len(declared)
    }
    checks.raise_if_checks_failed(results_df)


def test_counts_failures_per_check_and_nulls_fail_only_not_null(spark, declared):
    results_df = checks.run_checks(
        "model", make_dataframe(spark, VALID_ROWS + INVALID_ROWS, ROW_SCHEMA), declared
    )
    assert dict(results_df.select("check_name", "failures").collect()) == {
        "not_null": 1,
        "positive": 2,
        "non_negative": 1,
        "accepted_values": 1,
        "unique": 2,
        "unique_combination": 1,
        "one_to_one": 2,
        "relationships": 1,
    }
    with pytest.raises(checks.DataQualityError, match="8 data checks failed"):
        checks.raise_if_checks_failed(results_df)


def test_explode_row_failures_returns_one_row_per_failed_check(spark, declared):
    failures_df = checks.explode_row_failures(
        make_dataframe(spark, VALID_ROWS + INVALID_ROWS, ROW_SCHEMA), declared
    )
    assert dict(
        failures_df.groupBy("amount")
        .agg(F.sort_array(F.collect_list("check_name")))
        .collect()
    ) == {
        0: ["accepted_values", "positive"],
        -1: ["accepted_values", "non_negative", "positive"],
        1: ["relationships"],
        None: ["not_null"],
    }
