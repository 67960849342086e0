"""Report tests on a single synthetic fund, with hand-calculated expected values."""

from datetime import datetime
from decimal import Decimal

import pytest

from navforge.analytics import queries
from navforge.models.queries import (
    company_nav_cent_allocation,
    company_nav_scaled_carried,
)
from tests.builders import make_company_row, day, make_fund_row, write_inputs


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    transactions = [
        ("Commitment", "2021-01-01", 500, 1, "2021-01-10"),
        ("Call", "2021-02-01", 100, 2, "2021-02-10"),
        ("Valuation", "2021-03-31", 90, 3, "2021-05-15 23:59"),
        ("Valuation", "2021-03-31", 100, 4, "2021-05-16 00:00"),
        ("Call", "2021-11-06", 50, 5, "2021-11-10"),
        ("Distribution", "2021-12-31", -30, 6, "2022-01-10"),
        ("Valuation", "2021-12-31", 142, 7, "2022-01-10"),
    ]
    return write_inputs(
        tmp_path_factory.mktemp("one_fund"),
        fund_data=[
            make_fund_row(
                "F",
                txn_type,
                txn_date,
                amount,
                transaction_index=index,
                landed_at=datetime.fromisoformat(landed_at),
            )
            for txn_type, txn_date, amount, index, landed_at in transactions
        ],
        company_data=[
            *[make_company_row("F", n, "2021-03-31", 7) for n in (1, 2, 3)],
            make_company_row("F", 2, "2021-05-10", 5),
        ],
        fx_rates=[
            {
                "currency": "QQQ",
                "effective_date": day("2021-11-06"),
                "units_per_usd": 2.0,
            }
        ],
    )


def test_rollforward_keeps_nav_unchanged_in_quarters_without_activity(spark, data_dir):
    assert [
        row[2:]
        for row in sorted(queries.fund_nav_rollforward(spark, data_dir).collect())
    ] == [
        (None, 100, 0, None, 100),
        (100, 0, 0, 0, 100),
        (100, 0, 0, 0, 100),
        (100, 50, -30, 22, 142),
    ]


def test_known_nav_excludes_correction_landed_on_day_46(spark, data_dir):
    quarters = sorted(
        queries.fund_nav_as_known(
            spark, data_dir, report_date=day("2021-06-30")
        ).collect()
    )
    assert [(row.known_nav, row.final_nav, row.revision) for row in quarters] == [
        (90, 100, 10),
        (100, 100, 0),
    ]


def test_time_weighted_return_weights_capital_call_by_days_invested(spark, data_dir):
    # The call of 50 is invested for 55 of 275 days, so the gain of 22 is earned on average capital of 110.
    (period,) = queries.fund_time_weighted_return(spark, data_dir).collect()
    assert (period.gain, period.growth, period.growth_index) == (22, 1.2, 1.2)


def test_multiples_are_relative_to_paid_in_capital(spark, data_dir):
    (fund,) = queries.fund_multiples(spark, data_dir).collect()
    assert fund[1:] == (
        2021,
        500,
        150,
        30,
        350,
        142,
        Decimal("0.2"),
        Decimal("0.946666667"),
        Decimal("1.146666667"),
    )


def test_missing_fx_rate_is_not_backfilled_from_later_rate(spark, data_dir):
    assert [
        row.nav_local for row in sorted(queries.fund_nav_fx(spark, data_dir).collect())
    ] == [None, 300, 284]


def test_remainder_cent_is_allocated_to_lowest_company_id(spark, data_dir):
    allocation_df = company_nav_cent_allocation(spark, data_dir).select(
        "company_id", "company_nav_cents"
    )
    assert dict(allocation_df.collect()) == {1: 3334, 2: 3333, 3: 3333}


def test_valuation_is_carried_forward_through_day_180(spark, data_dir):
    carried_df = company_nav_scaled_carried(spark, data_dir).filter(
        "nav_date > '2021-03-31'"
    )
    assert carried_df.select("company_id", "nav_date", "company_nav").collect() == [
        (2, day("2021-11-06"), 150)
    ]
