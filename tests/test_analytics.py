"""Test the reports that have no SQL spec: IRR, connected components and approximate aggregates."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from navforge.analytics import queries, specs
from navforge.models import specs as models
from navforge.quality.queries import approx_column_profile
from navforge.sources.schemas import RECORD_SCHEMAS
from navforge.sqlspec import trim
from tests.brute_force import find_connected_components
from tests.builders import to_multiset, make_fund_row, write_inputs
from tests.compare import fetch_rows

REPORT_DATE = date(2025, 12, 31)


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def net_present_value(cash_flows: list[tuple[date, float]], rate: float) -> float:
    first_date = min(cash_flows)[0]
    return sum(
        amount / (1 + rate) ** ((flow_date - first_date).days / 365)
        for flow_date, amount in cash_flows
    )


@pytest.mark.parametrize(
    ("job", "pool"),
    [(queries.fund_irr, "fund_name"), (queries.vintage_pooled_irr, "vintage")],
)
def test_npv_changes_sign_at_irr(spark, awkward_dir, job, pool):
    pool_by_fund = {}
    flows_by_pool = defaultdict(list)
    for fund, pool_key, nav in fetch_rows(
        awkward_dir, f"SELECT fund_name, {pool}, nav FROM ({specs.FUND_MULTIPLES})"
    ):
        if nav is not None:
            pool_by_fund[fund] = pool_key
            flows_by_pool[pool_key].append((REPORT_DATE, float(nav)))
    for _, fund, event_date, event_type, amount in fetch_rows(
        awkward_dir, models.FCT_FUND_EVENT
    ):
        if (
            fund in pool_by_fund
            and event_type in ("Call", "Distribution")
            and amount is not None
            and event_date
            and event_date <= REPORT_DATE
        ):
            flows_by_pool[pool_by_fund[fund]].append((event_date, -float(amount)))

    rows = job(spark, awkward_dir).collect()
    assert sorted(row[pool] for row in rows) == sorted(flows_by_pool)
    assert any(row.has_root for row in rows)
    for row in rows:
        cash_flows = flows_by_pool[row[pool]]
        assert (row.first_date, row.flows) == (min(cash_flows)[0], len(cash_flows))
        assert (
            row.has_root
            == (
                net_present_value(cash_flows, -0.95) * net_present_value(cash_flows, 10)
                < 0
            )
            == (row.irr is not None)
        )
        if row.has_root:
            assert (
                net_present_value(cash_flows, row.irr - 1e-7)
                * net_present_value(cash_flows, row.irr + 1e-7)
                <= 0
            )


def test_irr_is_null_without_capital_calls(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, fund_data=[make_fund_row("F", "Valuation", "2021-03-31", 200)]
    )
    assert queries.fund_irr(spark, data_dir).collect() == [
        ("F", REPORT_DATE, 1, False, None)
    ]


def test_irr_over_centuries_does_not_overflow(spark, tmp_path):
    rows = [
        make_fund_row("F", "Call", "1700-01-01", 100),
        make_fund_row("F", "Valuation", "2025-12-31", 200),
    ]
    years = (REPORT_DATE - date(1700, 1, 1)).days / 365
    result = queries.fund_irr(spark, write_inputs(tmp_path, fund_data=rows)).first()
    assert result.irr == pytest.approx(2 ** (1 / years) - 1, abs=1e-7)


def test_coinvestment_groups_match_connected_components_of_fund_overlap(
    spark, sample_dir
):
    funds = {row[1] for row in fetch_rows(sample_dir, models.DIM_FUND)}
    group_by_fund = find_connected_components(
        funds, [row[:2] for row in fetch_rows(sample_dir, specs.FUND_OVERLAP)]
    )
    group_sizes = Counter(group_by_fund.values())
    companies_by_group = defaultdict(set)
    for fund, company in fetch_rows(sample_dir, specs.IDENTIFIED_HOLDINGS):
        companies_by_group[group_by_fund[fund]].add(company)
    expected = [
        (fund, group, group_sizes[group], len(companies_by_group[group]))
        for fund, group in group_by_fund.items()
    ]
    assert to_multiset(queries.coinvestment_groups(spark, sample_dir)) == to_multiset(
        expected
    )


def test_column_profile_has_exact_counts_and_distinct_estimates_within_tolerance(
    spark, awkward_dir
):
    exact_counts = {}
    for source, schema in RECORD_SCHEMAS.items():
        for column in schema.names:
            count_exprs = f"count(*), count(*) - count({column}), count(*) FILTER ({trim(column + '::VARCHAR')} = '')"
            sql = f"SELECT year(landed_at), {count_exprs}, count(DISTINCT {column}) FROM {source} GROUP BY 1"
            exact_counts |= {
                (source, row[0], column): row[1:]
                for row in fetch_rows(awkward_dir, sql)
            }
    rows = approx_column_profile(spark, awkward_dir).collect()
    assert to_multiset([row[:6] for row in rows]) == to_multiset(
        [(*key, *counts[:3]) for key, counts in exact_counts.items()]
    )
    assert all(
        is_close_count(row.distinct_estimate, exact_counts[row[:3]][3]) for row in rows
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, sample_dir):
    sql = f"""
        SELECT sector, year(valuation_date), list(valuation_amount)
        FROM ({models.FCT_COMPANY_VALUATION}) JOIN ({models.DIM_COMPANY_CURRENT}) USING (company_id)
        WHERE valuation_date IS NOT NULL AND valuation_amount IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {row[:2]: row[2] for row in fetch_rows(sample_dir, sql)}
    rows = queries.approx_valuation_quantiles(spark, sample_dir).collect()
    assert to_multiset([row[:4] for row in rows]) == to_multiset(
        [
            (*key, percentile, len(amounts))
            for key, amounts in amounts_by_group.items()
            for percentile in (5, 25, 50, 75, 95)
        ]
    )
    for row in rows:
        amounts = amounts_by_group[row[:2]]
        assert row.amount in amounts
        assert (
            sum(amount < row.amount for amount in amounts)
            <= (row.percentile + 1) / 100 * len(amounts) + 1
        )
        assert (
            sum(amount <= row.amount for amount in amounts)
            >= (row.percentile - 1) / 100 * len(amounts) - 1
        )


def test_coverage_counts_distinct_companies_per_period(spark, sample_dir):
    sql = f"""
        SELECT country, grain, if(grain = 'all', NULL, date_trunc(nullif(grain, 'all'), transaction_date)::DATE),
               count(*), count(DISTINCT company_id)
        FROM (SELECT *, unnest(['quarter', 'year', 'all']) AS grain FROM ({models.STG_COMPANY}))
        WHERE company_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL
    """
    exact_counts = {row[:4]: row[4] for row in fetch_rows(sample_dir, sql)}
    rows = queries.approx_coverage_counts(spark, sample_dir).collect()
    assert to_multiset([row[:4] for row in rows]) == to_multiset(list(exact_counts))
    assert all(
        is_close_count(row.companies_estimate, exact_counts[row[:4]]) for row in rows
    )
