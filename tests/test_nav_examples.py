"""Tests of the NAV models against hand-calculated values."""

from decimal import Decimal

import pytest
from navforge.models.book import Book
from tests.builders import (
    to_multiset,
    make_company_row,
    day,
    make_fund_row,
    write_inputs,
)

MILLION = 1_000_000
IRONBROOK = "Ironbrook Capital Partners"
PALISADE = "Palisade Ridge Capital"
SUMMITVALE = "Summitvale Equity Group"

# A small, clean dataset of three fictional funds. Amounts are in millions, and each series is aligned with DATES.
DATES = [
    "2020-06-30",
    "2020-12-31",
    "2021-03-31",
    "2021-06-30",
    "2021-09-30",
    "2021-12-31",
]
FUND_SIZES = {IRONBROOK: 50, PALISADE: 1000, SUMMITVALE: 200}
FUND_VALUATIONS = {
    IRONBROOK: [None, 50, None, 70, None, 71],
    PALISADE: [None, 8.5, 9, 9.8, 11, 12],
    SUMMITVALE: [None, 10, 11, 12, 12, 13],
}
OTHER_EVENTS = [
    (IRONBROOK, "Commitment", "2020-12-31", 50),
    (PALISADE, "Commitment", "2020-06-01", 10),
    (PALISADE, "Valuation", "2021-06-30", 9.7),
    (PALISADE, "Call", "2021-07-15", 1),
    (PALISADE, "Distribution", "2021-08-11", -0.3),
    (SUMMITVALE, "Commitment", "2020-09-01", 10),
    (SUMMITVALE, "Distribution", "2021-07-01", -1),
]
COMPANY_VALUATIONS = {
    (IRONBROOK, 1): [4, 5, None, None, None, 4],
    (IRONBROOK, 2915): [66, 45, None, None, None, 67],
    (PALISADE, 1): [None, 20, 20, 35, 105, 105],
    (PALISADE, 435): [None, 60, 65, 65, 80, 120],
    (PALISADE, 716): [None, 70, 80, 110, 110, 110],
    (PALISADE, 916): [None, 200, 200, 210, 220, 220],
    (PALISADE, 1198): [None, 300, 320, 320, 320, 380],
    (PALISADE, 2563): [None, 50, 60, 70, 90, 90],
    (PALISADE, 4925): [None, 150, 155, 170, 175, 175],
    (SUMMITVALE, 1): [None, 5, 5, 5, 5, 5],
    (SUMMITVALE, 916): [None, 155, 180, 185, 190, 200],
    (SUMMITVALE, 1234): [None, 15, 19, 20, 20, 25],
    (SUMMITVALE, 4584): [None, 17, 20, 30, 25, 30],
}


def to_dated_amounts(series: list) -> list[tuple[str, int]]:
    return [
        (date_str, round(millions * MILLION))
        for date_str, millions in zip(DATES, series, strict=True)
        if millions
    ]


@pytest.fixture(scope="module")
def clean_dir(tmp_path_factory) -> str:
    events = [
        (fund, event_type, date_str, round(millions * MILLION), 1)
        for fund, event_type, date_str, millions in OTHER_EVENTS
    ]
    events += [
        (fund, "Valuation", *entry, 2)
        for fund, series in FUND_VALUATIONS.items()
        for entry in to_dated_amounts(series)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("clean"),
        fund_data=[
            make_fund_row(
                fund,
                event_type,
                date_str,
                amount,
                transaction_index=index,
                fund_size=FUND_SIZES[fund] * MILLION,
            )
            for fund, event_type, date_str, amount, index in events
        ],
        company_data=[
            make_company_row(*holding, *entry)
            for holding, series in COMPANY_VALUATIONS.items()
            for entry in to_dated_amounts(series)
        ],
        country_map=[{"raw_value": "sweden", "country_standard": "Sweden"}],
    )


def test_fund_nav_is_latest_valuation_plus_subsequent_cash_flows(spark, clean_dir):
    expected = [
        (fund, *entry)
        for fund, series in FUND_VALUATIONS.items()
        for entry in to_dated_amounts(series)
    ]
    expected += [
        (PALISADE, "2021-07-15", 10_800_000),
        (PALISADE, "2021-08-11", 10_500_000),
    ]
    expected += [(SUMMITVALE, "2021-07-01", 11_000_000)]
    assert to_multiset(Book.open(spark, clean_dir).fund_nav) == to_multiset(
        [(fund, day(date_str), nav) for fund, date_str, nav in expected]
    )


def test_ownership_nav_forward_fills_valuations_to_every_reporting_date(
    spark, clean_dir
):
    rows_by_key = {
        row[:3]: row[3:]
        for row in Book.open(spark, clean_dir).company_nav_ownership.collect()
    }
    assert len(rows_by_key) == 81
    assert rows_by_key[IRONBROOK, "Company 2915", day("2020-06-30")] == (
        66_000_000,
        0,
        0,
    )
    assert rows_by_key[IRONBROOK, "Company 2915", day("2021-06-30")] == (
        45_000_000,
        1,
        45_000_000,
    )
    assert rows_by_key[PALISADE, "Company 4925", day("2021-07-15")] == (
        170_000_000,
        Decimal("0.01"),
        1_700_000,
    )
    assert rows_by_key[SUMMITVALE, "Company 916", day("2021-07-01")] == (
        185_000_000,
        Decimal("0.05"),
        9_250_000,
    )


def test_scaled_nav_rounds_the_factor_before_applying_it(spark, clean_dir):
    rows = Book.open(spark, clean_dir).company_nav_scaled.collect()
    assert len(rows) == 59
    rows_by_company = {
        row.company_id: row
        for row in rows
        if (row.fund_name, row.nav_date) == (SUMMITVALE, day("2020-12-31"))
    }
    assert rows_by_company[1][4:] == (
        5_000_000,
        10_000_000,
        192_000_000,
        Decimal("0.052083333"),
        Decimal("260416.665"),
    )
    assert sum(row.company_nav for row in rows_by_company.values()) == Decimal(
        "9999999.936"
    )


def test_fund_nav_handles_corrections_same_day_flows_and_retracted_valuations(
    spark, tmp_path
):
    ledger = [
        ("Call", "05", 1, 10),
        ("Valuation", "10", 1, 110),
        ("Valuation", "10", 1.00000021, 100),
        ("Call", "10", 1, 7),
        ("Call", "12", 1, 5),
        ("Call", "12", 2, 20),
        ("Distribution", "12", 1, -3),
        ("Commitment", "14", 1, 100),
        ("Valuation", "16", 1, None),
        ("Call", "18", 1, 4),
        ("Valuation", "20", 1, 200),
    ]
    rows = [
        make_fund_row(
            "F", event_type, f"2021-01-{day_of_month}", amount, transaction_index=index
        )
        for event_type, day_of_month, index, amount in ledger
    ]
    navs = Book.open(spark, write_inputs(tmp_path, fund_data=rows)).fund_nav.collect()
    assert {row.date.day: row.nav for row in navs} == {
        10: 100,
        12: 117,
        14: 117,
        20: 200,
    }


def test_decimal_overflow_yields_null_and_other_rows_stay_exact(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        fund_data=[make_fund_row("F", "Commitment", "2021-01-01", 1e12, fund_size=3.0)],
        company_data=[
            make_company_row("F", 1, "2021-01-01", 9e28),
            make_company_row("F", 2, "2021-01-01", 1e17),
        ],
    )
    nav_df = Book.open(spark, data_dir).company_nav_ownership.select(
        "company_name", "company_nav"
    )
    assert dict(nav_df.collect()) == {
        "Company 1": None,
        "Company 2": Decimal("33333333333333333333300000000"),
    }
