"""SQL specifications of the models."""

from navforge.sqlspec import (
    MONEY,
    country_key,
    divide,
    clean_label,
    multiply,
    with_ctes,
    to_money,
    sum_or_zero,
    trim,
    to_billionths,
)

COUNTRY_LOOKUP = with_ctes(f"""
    SELECT {country_key("raw_value")} AS key_norm, min(country_standard) AS country_standard,
           count(*) AS map_rows, count(DISTINCT country_standard) > 1 AS is_ambiguous
    FROM country_map WHERE key_norm <> '' GROUP BY key_norm
""")

# Both staging specs omit ingested_at because it is the run timestamp.
STG_FUND = with_ctes(
    f"""
    SELECT {trim("fund_name")} AS fund_name, TRY_CAST(round(fund_size) AS BIGINT) AS fund_size,
           {clean_label("transaction_type")} AS transaction_type,
           TRY_CAST(ceil(transaction_index) AS BIGINT) AS transaction_index, transaction_date,
           {to_money("transaction_amount")} AS transaction_amount, {clean_label("sector")} AS sector,
           country_standard AS country, {clean_label("region")} AS region, source_filename
    FROM fund_data LEFT JOIN country_lookup ON key_norm = {country_key("fund_data.country")}
    WHERE fund_data.fund_name IS NOT NULL
    """,
    country_lookup=COUNTRY_LOOKUP,
)

STG_COMPANY = with_ctes(
    f"""
    SELECT {trim("fund_name")} AS fund_name, company_id, {trim("company_name")} AS company_name,
           {clean_label("transaction_type")} AS transaction_type, transaction_index, transaction_date,
           {to_money("transaction_amount")} AS transaction_amount, nullif({clean_label("sector")}, 'N/A') AS sector,
           CASE WHEN lower({trim("company_data.country")}) <> 'n/a' THEN country_standard END AS country,
           nullif({clean_label("region")}, 'N/A') AS region, source_filename
    FROM company_data LEFT JOIN country_lookup ON key_norm = {country_key("company_data.country")}
    """,
    country_lookup=COUNTRY_LOOKUP,
)

DIM_FUND = with_ctes(
    "SELECT DISTINCT md5(fund_name) AS fund_sk, fund_name, fund_size FROM stg_fund",
    stg_fund=STG_FUND,
)

DIM_COMPANY = with_ctes(
    """
    SELECT company_id, company_name FROM stg_company
    GROUP BY ALL HAVING count(company_id) > 0 AND count(company_name) > 0
    """,
    stg_company=STG_COMPANY,
)

KNOWN_COMPANY_ROWS = with_ctes(
    """
    SELECT md5(fund_name) AS fund_sk, * FROM stg_company
    WHERE company_id IS NOT NULL AND company_name IS NOT NULL AND fund_name IN (SELECT fund_name FROM stg_fund)
    """,
    stg_fund=STG_FUND,
    stg_company=STG_COMPANY,
)

BRIDGE_FUND_COMPANY = with_ctes(
    "SELECT DISTINCT fund_sk, company_id FROM known", known=KNOWN_COMPANY_ROWS
)


def fund_events_sql(stg_fund: str) -> str:
    """Return the SQL that builds the fund event fact table from the given staging query."""
    return with_ctes(
        """
        SELECT DISTINCT ON (fund_name, transaction_date, transaction_type)
               md5(fund_name) AS fund_sk, fund_name, transaction_date, transaction_type, transaction_amount
        FROM versions ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST
        """,
        versions=stg_fund,
    )


FCT_FUND_EVENT = fund_events_sql(STG_FUND)

FCT_COMPANY_VALUATION = with_ctes(
    """
    SELECT DISTINCT ON (fund_name, company_id, transaction_date) fund_sk, fund_name, company_id, company_name,
           transaction_date AS valuation_date, transaction_amount AS valuation_amount
    FROM known WHERE transaction_type = 'Valuation'
    ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST, company_name
    """,
    known=KNOWN_COMPANY_ROWS,
)


def nav_trail_sql(events_sql: str) -> str:
    """Return the SQL for the NAV audit trail: each event date with its anchor valuation and subsequent flows by type."""
    return with_ctes(
        f"""
        SELECT d.fund_name, d.date, v.transaction_date AS anchor_date, v.transaction_amount AS anchor_amount,
               {sum_or_zero("e.transaction_amount", "e.transaction_type = 'Call'")} AS calls_since,
               {sum_or_zero("e.transaction_amount", "e.transaction_type = 'Distribution'")} AS distributions_since,
               {sum_or_zero("e.transaction_amount", "e.transaction_type = 'Commitment'")} AS commitments_since
        FROM (SELECT DISTINCT fund_name, transaction_date AS date FROM ledger WHERE transaction_date IS NOT NULL) d
        ASOF LEFT JOIN (FROM ledger WHERE transaction_type = 'Valuation' AND transaction_date IS NOT NULL) v
            ON d.fund_name = v.fund_name AND d.date >= v.transaction_date
        LEFT JOIN ledger e ON e.fund_name = d.fund_name AND e.transaction_date BETWEEN v.transaction_date + 1 AND d.date
        GROUP BY 1, 2, 3, 4
        """,
        ledger=events_sql,
    )


def fund_nav_sql(stg_fund: str) -> str:
    """Return the SQL that computes fund NAV from the given staging query."""
    return with_ctes(
        "SELECT fund_name, date, anchor_amount + calls_since + distributions_since AS nav FROM trail WHERE nav NOTNULL",
        trail=nav_trail_sql(fund_events_sql(stg_fund)),
    )


NAV_TRAIL = nav_trail_sql(FCT_FUND_EVENT)

FUND_NAV = fund_nav_sql(STG_FUND)

FUND_NAV_WITH_COMMITMENTS = with_ctes(
    """
    SELECT fund_name, date, anchor_amount + calls_since + distributions_since + commitments_since AS nav,
           commitments_since AS commitment_effect
    FROM trail WHERE anchor_amount IS NOT NULL
    """,
    trail=NAV_TRAIL,
)

FUND_NAV_EXPLAINED = with_ctes(
    """
    SELECT * EXCLUDE (commitments_since),
           CASE WHEN anchor_date IS NULL THEN 'no_valuation' WHEN anchor_amount IS NULL THEN 'null_valuation'
                ELSE 'ok' END AS status,
           anchor_amount + calls_since + distributions_since AS nav
    FROM trail
    """,
    trail=NAV_TRAIL,
)

FUND_OWNERSHIP = with_ctes(
    f"""
    SELECT fund_name, fund_size, asof_date, commitments_to_date,
           if(fund_size > 0, {divide("commitments_to_date", "fund_size")}, 0)::{MONEY} AS ownership_pct
    FROM committed JOIN dim_fund USING (fund_name)
    """,
    dim_fund=DIM_FUND,
    ledger=FCT_FUND_EVENT,
    valuations=FCT_COMPANY_VALUATION,
    committed=f"""
        SELECT fund_name, asof_date, (
            SELECT {sum_or_zero("transaction_amount", "transaction_type = 'Commitment'")} FROM ledger
            WHERE ledger.fund_name = calendar.fund_name AND transaction_date <= asof_date) AS commitments_to_date
        FROM (SELECT fund_name, transaction_date AS asof_date FROM ledger
              UNION SELECT fund_name, valuation_date FROM valuations) calendar
        WHERE asof_date IS NOT NULL
    """,
)

COMPANY_NAV_OWNERSHIP = with_ctes(
    f"""
    SELECT o.fund_name, n.company_name, asof_date AS nav_date, amount AS company_valuation, ownership_pct,
           {multiply("amount", "ownership_pct")} AS company_nav
    FROM fund_ownership o JOIN (SELECT DISTINCT fund_name, company_name FROM marks) n ON n.fund_name = o.fund_name
    ASOF JOIN marks m ON m.fund_name = o.fund_name AND m.company_name = n.company_name AND asof_date >= valuation_date
    """,
    fund_ownership=FUND_OWNERSHIP,
    valuations=FCT_COMPANY_VALUATION,
    marks="""
        SELECT fund_name, company_name, valuation_date, max(valuation_amount) AS amount
        FROM valuations WHERE valuation_date IS NOT NULL GROUP BY ALL
    """,
)

COMPANY_NAV_SCALED = with_ctes(
    f"""
    SELECT *, {divide("fund_nav", "total_company_valuation")} AS scale_pct,
           {multiply("company_valuation", "scale_pct")} AS company_nav
    FROM totalled WHERE total_company_valuation <> 0
    """,
    navs=FUND_NAV,
    valuations=FCT_COMPANY_VALUATION,
    totalled="""
        SELECT v.fund_name, company_id, company_name, date AS nav_date, valuation_amount AS company_valuation,
               nav AS fund_nav, sum(valuation_amount) OVER (PARTITION BY v.fund_name, date) AS total_company_valuation
        FROM valuations v JOIN navs n ON n.fund_name = v.fund_name AND date = valuation_date
    """,
)

COMPANY_NAV_SCALED_CARRIED = with_ctes(
    f"""
    SELECT * EXCLUDE (nav, total), {divide("nav", "total")} AS scale_pct,
           {multiply("company_valuation", "scale_pct")} AS company_nav
    FROM counting WHERE total <> 0
    """,
    navs=FUND_NAV,
    valuations=FCT_COMPANY_VALUATION,
    counting="""
        SELECT n.fund_name, h.company_id, date AS nav_date, valuation_date, valuation_amount AS company_valuation,
               nav, sum(valuation_amount) OVER (PARTITION BY n.fund_name, date) AS total
        FROM navs n JOIN (SELECT DISTINCT fund_name, company_id FROM valuations) h ON h.fund_name = n.fund_name
        ASOF JOIN valuations v ON v.fund_name = n.fund_name AND v.company_id = h.company_id AND date >= valuation_date
        WHERE date - valuation_date <= 180 AND valuation_amount IS NOT NULL
    """,
)

COMPANY_NAV_CENT_ALLOCATION = with_ctes(
    """
    SELECT fund_name, company_id, nav_date, fund_nav_cents,
           (cents + (row_number() OVER (fund_date ORDER BY remainder DESC, company_id)
                     <= fund_nav_cents - sum(cents) OVER fund_date)::INT)::BIGINT AS company_nav_cents
    FROM shares WINDOW fund_date AS (PARTITION BY fund_name, nav_date)
    """,
    scaled=COMPANY_NAV_SCALED,
    shares=f"""
        SELECT fund_name, company_id, nav_date, round(fund_nav * 100)::BIGINT AS fund_nav_cents,
               fund_nav_cents * {to_billionths("company_valuation")} * sign(total_company_valuation) AS top,
               abs({to_billionths("total_company_valuation")}) AS bottom,
               (top % bottom + bottom) % bottom AS remainder, (top - remainder) // bottom AS cents
        FROM scaled WHERE company_valuation IS NOT NULL
    """,
)


def _latest(columns: str, predicate: str) -> str:
    order_by = "transaction_date DESC NULLS LAST, transaction_index DESC NULLS LAST"
    return ", ".join(
        f"first(s.{column} ORDER BY {order_by}, s.{column} DESC) FILTER (s.{column} {predicate}) AS {column}"
        for column in columns.split()
    )


DIM_FUND_CURRENT = with_ctes(
    f"""
    SELECT md5(fund_name) AS fund_sk, fund_name, {_latest("fund_size sector country region", "IS NOT NULL")},
           count(DISTINCT s.fund_size) AS sizes
    FROM stg_fund s GROUP BY fund_name
    """,
    stg_fund=STG_FUND,
)

DIM_COMPANY_CURRENT = with_ctes(
    f"""
    SELECT company_id, {_latest("company_name sector country region", "<> ''")},
           count(DISTINCT nullif(s.company_name, '')) AS names
    FROM stg_company s WHERE company_id IS NOT NULL GROUP BY company_id
    """,
    stg_company=STG_COMPANY,
)

FUND_SIZE_HISTORY = with_ctes(
    """
    SELECT fund_name, (row_number() OVER history)::INT AS version, fund_size, transaction_date AS valid_from,
           lead(transaction_date) OVER history AS valid_to
    FROM changes WINDOW history AS (PARTITION BY fund_name ORDER BY transaction_date)
    """,
    stg_fund=STG_FUND,
    daily="""
        SELECT DISTINCT ON (fund_name, transaction_date) fund_name, transaction_date, fund_size FROM stg_fund
        WHERE transaction_date IS NOT NULL AND fund_size > 0 ORDER BY transaction_index DESC NULLS LAST, fund_size DESC
    """,
    changes="""
        FROM daily QUALIFY
        fund_size IS DISTINCT FROM lag(fund_size) OVER (PARTITION BY fund_name ORDER BY transaction_date)
    """,
)

COMPANY_VALUATION_HISTORY = with_ctes(
    """
    SELECT fund_name, company_id, valuation_date, (row_number() OVER timeline)::INT AS version, state.company_name,
           state.valuation_amount, landed_at AS known_from, lead(landed_at) OVER timeline AS known_to
    FROM changes WINDOW timeline AS (PARTITION BY fund_name, company_id, valuation_date ORDER BY landed_at)
    """,
    dim_fund=DIM_FUND,
    versions=f"""
        SELECT {trim("c.fund_name")} AS fund_name, company_id, transaction_date AS valuation_date, transaction_index,
               {trim("company_name")} AS company_name, {to_money("transaction_amount")} AS valuation_amount, landed_at
        FROM company_data c
        WHERE {clean_label("transaction_type")} = 'Valuation' AND company_id IS NOT NULL AND c.company_name IS NOT NULL
          AND {trim("c.fund_name")} IN (SELECT fund_name FROM dim_fund)
    """,
    states="""
        SELECT DISTINCT ON (a.fund_name, a.company_id, a.valuation_date, a.landed_at)
               a.fund_name, a.company_id, a.valuation_date, a.landed_at,
               {company_name: v.company_name, valuation_amount: v.valuation_amount} AS state
        FROM versions a JOIN versions v ON a.fund_name = v.fund_name AND a.company_id = v.company_id
            AND a.valuation_date IS NOT DISTINCT FROM v.valuation_date AND v.landed_at <= a.landed_at
        ORDER BY v.transaction_index DESC NULLS LAST, v.valuation_amount DESC NULLS LAST, v.company_name
    """,
    changes="""
        FROM states QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY fund_name, company_id, valuation_date ORDER BY landed_at)
    """,
)
