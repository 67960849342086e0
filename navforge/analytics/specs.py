"""SQL specifications for the reports with deterministic, exact results."""

from navforge.models import specs as models
from navforge.sqlspec import (
    MONEY,
    divide,
    multiply,
    with_ctes,
    sum_or_zero,
    trim,
    to_billionths,
)

FUND_NAV_DAILY = with_ctes(
    """
    SELECT d.fund_name, d.date, nav FROM days d ASOF JOIN navs n ON n.fund_name = d.fund_name AND d.date >= n.date
    """,
    navs=models.FUND_NAV,
    days="""
        SELECT fund_name, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM navs GROUP BY fund_name
    """,
)

PORTFOLIO_NAV_DAILY = with_ctes(
    """
    SELECT sector, date, count(*) AS funds, sum(daily.nav) AS total_nav, count(reported.nav) AS funds_with_event
    FROM daily JOIN funds USING (fund_name) LEFT JOIN reported USING (fund_name, date) GROUP BY ALL
    """,
    daily=FUND_NAV_DAILY,
    funds=models.DIM_FUND_CURRENT,
    reported=models.FUND_NAV,
)

FUND_NAV_ROLLFORWARD = with_ctes(
    """
    SELECT fund_name, quarter_end, lag(nav) OVER (PARTITION BY fund_name ORDER BY quarter_end) AS opening_nav,
           calls, distributions, nav - opening_nav - calls - distributions AS value_change, nav AS closing_nav
    FROM closed
    """,
    navs=models.FUND_NAV,
    ledger=models.FCT_FUND_EVENT,
    quarters="""
        SELECT fund_name, unnest(generate_series(date_trunc('quarter', min(date)), max(date), INTERVAL 3 MONTH)) AS day
        FROM navs GROUP BY fund_name
    """,
    moved=f"""
        SELECT q.fund_name, last_day(day + INTERVAL 2 MONTH) AS quarter_end,
               {sum_or_zero("transaction_amount", "transaction_type = 'Call'")} AS calls,
               {sum_or_zero("transaction_amount", "transaction_type = 'Distribution'")} AS distributions
        FROM quarters q
        LEFT JOIN ledger e ON e.fund_name = q.fund_name AND date_trunc('quarter', transaction_date) = day
        GROUP BY 1, 2
    """,
    closed="SELECT m.*, nav FROM moved m ASOF JOIN navs n ON n.fund_name = m.fund_name AND quarter_end >= date",
)

# Prefix each fund name with the quarter end, so the NAV model treats every quarterly snapshot as a separate fund.
FUND_NAV_AS_KNOWN = with_ctes(
    """
    SELECT fund_name, quarter_end, known_date, known_nav, final_nav, final_nav - known_nav AS revision
    FROM known FULL JOIN today USING (fund_name, quarter_end)
    """,
    quarters="SELECT last_day(DATE '2020-03-01' + to_months(3 * n::INT)) AS quarter_end FROM range(24) r(n)",
    today=f"""
        SELECT fund_name, quarter_end, first(nav ORDER BY date DESC) AS final_nav
        FROM ({models.FUND_NAV}) JOIN quarters ON date <= quarter_end GROUP BY ALL
    """,
    closes=f"""
        SELECT f.* REPLACE (quarter_end || {trim("fund_name")} AS fund_name)
        FROM fund_data f JOIN quarters ON landed_at::DATE <= quarter_end + 45 AND transaction_date <= quarter_end
    """,
    known=with_ctes(
        f"""
        SELECT n.fund_name[11:] AS fund_name, n.fund_name[:10]::DATE AS quarter_end, max(date) AS known_date,
               first(nav ORDER BY date DESC) AS known_nav
        FROM ({models.FUND_NAV}) n GROUP BY n.fund_name
        """,
        fund_data="FROM closes",
    ),
)

FUND_NAV_FX = with_ctes(
    """
    SELECT fund_name, date, w.currency, nav, effective_date AS rate_date, units_per_usd,
           nav::DOUBLE * units_per_usd AS nav_local
    FROM wanted w ASOF LEFT JOIN rates r ON r.currency = w.currency AND date >= effective_date
    """,
    rates="""
        SELECT DISTINCT ON (currency, effective_date) * FROM fx_rates
        WHERE currency NOTNULL AND effective_date NOTNULL AND isfinite(units_per_usd) AND units_per_usd > 0
        ORDER BY published_at DESC NULLS LAST, units_per_usd DESC
    """,
    navs=models.FUND_NAV,
    wanted="SELECT *, unnest((SELECT list(DISTINCT currency) FROM rates)) AS currency FROM navs",
)


def _fund_totals_sql(mart_sql: str) -> str:
    return with_ctes(
        f"""
        SELECT fund_name, nav_date, count(*) AS n, {sum_or_zero("company_nav")} AS total,
               {sum_or_zero("company_valuation")} AS valued
        FROM mart GROUP BY 1, 2
        """,
        mart=mart_sql,
    )


_TOTALS_BY_METHOD = {
    "ownership": _fund_totals_sql(models.COMPANY_NAV_OWNERSHIP),
    "scaled": _fund_totals_sql(models.COMPANY_NAV_SCALED),
}

NAV_METHOD_DIFF = with_ctes(
    """
    SELECT fund_name, nav_date, o.total AS ownership_total, s.total AS scaled_total, o.total - s.total AS gap,
           o.n AS ownership_rows, s.n AS scaled_rows
    FROM ownership o JOIN scaled s USING (fund_name, nav_date) WHERE gap <> 0
    """,
    **_TOTALS_BY_METHOD,
)

NAV_RECONCILIATION = with_ctes(
    f"""
    SELECT method, t.fund_name, nav_date, nav AS fund_nav, n AS company_rows, total AS company_total,
           total - nav AS gap, 2000000000 * abs({to_billionths("gap")}) <= {to_billionths("abs(valued) + n")} AS is_reconciled
    FROM (SELECT 'ownership' AS method, * FROM ownership UNION ALL SELECT 'scaled', * FROM scaled) t
    JOIN navs ON navs.fund_name = t.fund_name AND date = nav_date
    """,
    **_TOTALS_BY_METHOD,
    navs=models.FUND_NAV,
)

OWNERSHIP_SIZE_DRIFT = with_ctes(
    f"""
    SELECT DISTINCT o.fund_name, asof_date, commitments_to_date, h.fund_size AS size_then, l.fund_size AS size_latest,
           {divide("commitments_to_date", "size_then")} AS ownership_then,
           {divide("commitments_to_date", "size_latest")} AS ownership_latest,
           ownership_latest - ownership_then AS drift
    FROM fund_ownership o
    JOIN history h ON h.fund_name = o.fund_name AND asof_date >= h.valid_from AND coalesce(asof_date < h.valid_to, true)
    JOIN history l ON l.fund_name = o.fund_name AND l.valid_to IS NULL
    WHERE h.fund_size <> l.fund_size
    """,
    fund_ownership=models.FUND_OWNERSHIP,
    history=models.FUND_SIZE_HISTORY,
)

_FROM_VALUED_HOLDINGS = (
    f"FROM ({models.COMPANY_NAV_SCALED}) WHERE company_nav IS NOT NULL"
)

COMPANY_NAV_ATTRIBUTION = with_ctes(
    f"""
    SELECT h.fund_name, h.company_id, h.nav_date, p.nav_date AS previous_date,
           h.company_nav - p.company_nav AS nav_change,
           {multiply("h.company_valuation - p.company_valuation", "p.scale_pct")} AS valuation_effect,
           nav_change - valuation_effect AS scale_effect
    FROM held h
    ASOF JOIN held p ON h.fund_name = p.fund_name AND h.company_id = p.company_id AND h.nav_date > p.nav_date
    """,
    held=_FROM_VALUED_HOLDINGS,
)

EXPOSURE_CUBE = with_ctes(
    """
    SELECT nav_date,
           CASE grouping(sector, region, country) WHEN 7 THEN 'total' WHEN 5 THEN 'region' WHEN 4 THEN 'region_country'
                WHEN 3 THEN 'sector' WHEN 1 THEN 'sector_region' ELSE 'sector_region_country' END AS grain,
           sector, region, country, sum(company_nav) AS nav, count(DISTINCT fund_name) AS funds,
           count(DISTINCT company_id) AS companies
    FROM held JOIN companies USING (company_id) GROUP BY nav_date, ROLLUP (sector), ROLLUP (region, country)
    """,
    held=_FROM_VALUED_HOLDINGS,
    companies=models.DIM_COMPANY_CURRENT,
)

COMPANY_LOOKTHROUGH = with_ctes(
    """
    SELECT company_id, nav_date, count(*) AS funds, sum(company_nav) AS total_nav,
           first(fund_name ORDER BY company_nav DESC, fund_name) AS largest_fund,
           rank() OVER (PARTITION BY nav_date ORDER BY total_nav DESC) AS exposure_rank
    FROM held GROUP BY company_id, nav_date
    """,
    held=_FROM_VALUED_HOLDINGS,
)

FUND_TOP_HOLDINGS = with_ctes(
    """
    SELECT *, sum(weight) OVER (portfolio ORDER BY holding_rank) AS cumulative_weight,
           count(*) OVER portfolio AS holdings, sum(weight * weight) OVER portfolio AS concentration
    FROM weighted WINDOW portfolio AS (PARTITION BY fund_name, valuation_date) QUALIFY holding_rank <= 10
    """,
    valuations=models.FCT_COMPANY_VALUATION,
    weighted="""
        SELECT fund_name, valuation_date,
               (row_number() OVER (portfolio ORDER BY valuation_amount DESC, company_id))::INT AS holding_rank,
               company_id, valuation_amount, valuation_amount / sum(valuation_amount) OVER portfolio AS weight
        FROM valuations WHERE valuation_date IS NOT NULL AND valuation_amount > 0
        WINDOW portfolio AS (PARTITION BY fund_name, valuation_date)
    """,
)

IDENTIFIED_HOLDINGS = with_ctes(
    """
    SELECT DISTINCT fund_name, company_id FROM known
    WHERE company_id NOT IN (SELECT company_id FROM dim_company WHERE company_name = 'Residual Net Assets')
    """,
    known=models.KNOWN_COMPANY_ROWS,
    dim_company=models.DIM_COMPANY,
)

FUND_OVERLAP = with_ctes(
    """
    SELECT a.fund_name AS fund_a, b.fund_name AS fund_b, count(*) AS shared, a.n AS companies_a, b.n AS companies_b,
           shared / (a.n + b.n - shared) AS similarity
    FROM held a JOIN held b ON a.company_id = b.company_id AND a.fund_name < b.fund_name
    GROUP BY a.fund_name, b.fund_name, a.n, b.n
    """,
    held=f"SELECT *, count(*) OVER (PARTITION BY fund_name) AS n FROM ({IDENTIFIED_HOLDINGS})",
)

FUND_MULTIPLES = with_ctes(
    f"""
    SELECT t.* EXCLUDE (report_date), committed - paid_in AS unfunded, nav,
           if(paid_in > 0, {divide("distributed", "paid_in")}, NULL) AS dpi,
           if(paid_in > 0, {divide("nav", "paid_in")}, NULL) AS rvpi,
           if(paid_in > 0, {divide("distributed + nav", "paid_in")}, NULL) AS tvpi
    FROM totals t ASOF LEFT JOIN navs n ON n.fund_name = t.fund_name AND report_date >= date
    """,
    navs=models.FUND_NAV,
    ledger=models.FCT_FUND_EVENT,
    totals=f"""
        SELECT fund_name, DATE '2025-12-31' AS report_date, year(min(transaction_date))::INT AS vintage,
               {sum_or_zero("transaction_amount", "transaction_type = 'Commitment'")} AS committed,
               {sum_or_zero("transaction_amount", "transaction_type = 'Call'")} AS paid_in,
               {sum_or_zero("-transaction_amount", "transaction_type = 'Distribution'")} AS distributed
        FROM ledger WHERE transaction_date <= report_date GROUP BY fund_name
    """,
)

VINTAGE_QUARTILES = with_ctes(
    """
    SELECT fund_name, vintage, sector, tvpi, count(*) OVER cohort AS peers,
           rank() OVER (cohort ORDER BY tvpi DESC) AS peer_rank, (1 + 4 * (peer_rank - 1) // peers)::INT AS quartile,
           quantile_disc(tvpi, 0.5) OVER cohort AS peer_median
    FROM multiples JOIN funds USING (fund_name) WHERE tvpi IS NOT NULL WINDOW cohort AS (PARTITION BY vintage, sector)
    """,
    multiples=FUND_MULTIPLES,
    funds=models.DIM_FUND_CURRENT,
)

FUND_TIME_WEIGHTED_RETURN = with_ctes(
    """
    SELECT *, coalesce(product(growth) OVER (PARTITION BY fund_name ORDER BY end_date), 1) AS growth_index
    FROM (SELECT * EXCLUDE (at_work), if(at_work > 0, (at_work + gain * (end_date - start_date)) / at_work, NULL)
          AS growth FROM gains)
    """,
    ledger=f"FROM ({models.FCT_FUND_EVENT}) WHERE transaction_date IS NOT NULL AND transaction_amount IS NOT NULL",
    periods="""
        SELECT fund_name, lag(transaction_date) OVER history AS start_date, transaction_date AS end_date,
               lag(transaction_amount) OVER history AS opening, transaction_amount AS closing
        FROM ledger WHERE transaction_type = 'Valuation'
        WINDOW history AS (PARTITION BY fund_name ORDER BY transaction_date) QUALIFY start_date IS NOT NULL
    """,
    gains=f"""
        SELECT p.fund_name, start_date, end_date, (closing - opening - {sum_or_zero("transaction_amount")})::{MONEY} AS gain,
               opening * (end_date - start_date) + {sum_or_zero("transaction_amount * (end_date - transaction_date)")}
                   AS at_work
        FROM periods p LEFT JOIN (FROM ledger WHERE transaction_type IN ('Call', 'Distribution')) e
            ON e.fund_name = p.fund_name AND transaction_date > start_date AND transaction_date <= end_date
        GROUP BY p.fund_name, start_date, end_date, opening, closing
    """,
)

VINTAGE_J_CURVE = with_ctes(
    f"""
    SELECT vintage, quarter_end, paid_in, distributed, {sum_or_zero("h.nav")} AS nav, distributed - paid_in AS net_cash,
           distributed - paid_in + {sum_or_zero("h.nav")} AS net_value
    FROM moved LEFT JOIN held h USING (vintage, quarter_end) GROUP BY 1, 2, 3, 4
    """,
    ledger=f"""
        SELECT *, year(min(transaction_date) OVER (PARTITION BY fund_name))::INT AS vintage
        FROM ({models.FCT_FUND_EVENT}) WHERE transaction_date <= DATE '2025-12-31'
    """,
    quarters="""
        SELECT DISTINCT vintage, last_day(date_trunc('quarter', transaction_date) + INTERVAL 2 MONTH) AS quarter_end
        FROM ledger
    """,
    moved=f"""
        SELECT vintage, quarter_end, {sum_or_zero("transaction_amount", "transaction_type = 'Call'")} AS paid_in,
               {sum_or_zero("-transaction_amount", "transaction_type = 'Distribution'")} AS distributed
        FROM quarters JOIN ledger USING (vintage) WHERE transaction_date <= quarter_end GROUP BY 1, 2
    """,
    navs=models.FUND_NAV,
    held="""
        SELECT vintage, quarter_end, nav
        FROM quarters JOIN (SELECT DISTINCT vintage, fund_name FROM ledger) f USING (vintage)
        ASOF JOIN navs n ON n.fund_name = f.fund_name AND quarter_end >= date
    """,
)
