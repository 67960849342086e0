"""SQL specifications of the checks, audits and monitors."""

from navforge.models import specs as models
from navforge.sources.schemas import RECORD_SCHEMAS
from navforge.sources.specs import typed_records_sql
from navforge.sqlspec import (
    country_key,
    divide,
    clean_label,
    name_key,
    with_ctes,
    to_money,
    sum_or_zero,
    trim,
)

_STAGING_RELATIONS = {"stg_fund": models.STG_FUND, "stg_company": models.STG_COMPANY}
_EVENT_TYPES = "('Valuation', 'Commitment', 'Distribution', 'Call')"

DELIVERIES = with_ctes("""
    SELECT 'fund_data' AS source_name, * FROM fund_data
    UNION ALL BY NAME SELECT 'company_data' AS source_name, * FROM company_data
""")


def _build_row_rules(
    model: str,
    required_columns: str,
    positive_column: str,
    *extra_rules: tuple[str, str, str],
) -> list[tuple[str, ...]]:
    """Return a staging model's row-level rules as (model, check, column, failure condition) tuples."""
    required_columns += " fund_name transaction_type transaction_index transaction_date transaction_amount"
    rules = [
        *[
            ("not_null", column, f"{column} IS NULL")
            for column in required_columns.split()
        ],
        *[
            ("positive", column, f"{column} <= 0")
            for column in (positive_column, "transaction_index")
        ],
        ("min_date", "transaction_date", "transaction_date < DATE '2020-01-01'"),
        ("max_date", "transaction_date", "transaction_date > DATE '2026-04-01'"),
        *extra_rules,
    ]
    return [(model, *rule) for rule in rules]


_STAGING_RULES = [
    *_build_row_rules(
        "stg_fund",
        "fund_size sector",
        "fund_size",
        (
            "accepted_values",
            "transaction_type",
            f"transaction_type NOT IN {_EVENT_TYPES}",
        ),
        (
            "accepted_values",
            "sector",
            "sector NOT IN ('Venture Capital', 'Private Equity')",
        ),
        (
            "sign_rule",
            "transaction_amount",
            "sign(transaction_amount) <> if(transaction_type = 'Distribution', -1, 1)",
        ),
    ),
    *_build_row_rules(
        "stg_company",
        "company_id company_name",
        "transaction_amount",
        ("accepted_values", "transaction_type", "transaction_type <> 'Valuation'"),
        (
            "relationships",
            "fund_name",
            "fund_name NOTNULL AND fund_name NOT IN (SELECT fund_name FROM stg_fund)",
        ),
    ),
]


def _failure_count_sql(
    model: str, check: str, column: str, fail_condition: str, source: str | None = None
) -> str:
    count_expr = f"DISTINCT {column}" if check == "accepted_values" else "*"
    return (
        f"SELECT '{model}' AS model, '{check}' AS check_name, '{column}' AS column_name, "
        f"count({count_expr}) AS failures, failures = 0 AS passed FROM {source or model} WHERE {fail_condition}"
    )


def _not_null_checks_sql(model: str, columns: str) -> list[str]:
    return [
        _failure_count_sql(model, "not_null", column, f"{column} IS NULL")
        for column in columns.split()
    ]


def _unique_check_sql(model: str, check: str, columns: str) -> str:
    return _failure_count_sql(
        model,
        check,
        columns,
        "n > 1",
        f"(SELECT count(*) AS n FROM {model} GROUP BY {columns})",
    )


def _relationship_check_sql(model: str, column: str, parent: str) -> str:
    return _failure_count_sql(
        model,
        "relationships",
        column,
        f"{column} NOT IN (SELECT {column} FROM {parent})",
    )


def _union_all(statements: list[str]) -> str:
    return "\nUNION ALL ".join(statements)


CHECK_ONE_TO_ONE = with_ctes(
    _union_all(
        [
            f"SELECT '{model}' AS model, '{issue}' AS issue, {key}::VARCHAR AS key_value, "
            f"count(DISTINCT {other}) AS distinct_other FROM {model} WHERE {key} NOTNULL "
            f"GROUP BY {key} HAVING distinct_other > 1"
            for model, a, b in (
                ("stg_company", "company_id", "company_name"),
                ("stg_fund", "fund_name", "fund_size"),
            )
            for issue, key, other in (
                ("A maps to many B", a, b),
                ("B maps to many A", b, a),
            )
        ]
    ),
    **_STAGING_RELATIONS,
)

CHECK_SUITE_STAGING = with_ctes(
    _union_all(
        [
            *[_failure_count_sql(*rule) for rule in _STAGING_RULES],
            _failure_count_sql(
                "stg_fund",
                "one_to_one",
                "fund_name",
                "pairs.model = 'stg_fund'",
                "pairs",
            ),
            _failure_count_sql(
                "stg_company",
                "one_to_one",
                "company_id",
                "pairs.model = 'stg_company'",
                "pairs",
            ),
        ]
    ),
    **_STAGING_RELATIONS,
    pairs=CHECK_ONE_TO_ONE,
)

CHECK_SUITE_STAR = with_ctes(
    _union_all(
        [
            *_not_null_checks_sql("dim_fund", "fund_sk fund_name"),
            *_not_null_checks_sql("dim_company", "company_id company_name"),
            _unique_check_sql("dim_fund", "unique", "fund_sk"),
            _unique_check_sql("dim_fund", "unique", "fund_name"),
            _unique_check_sql("dim_company", "unique", "company_id"),
            _unique_check_sql(
                "bridge_fund_company", "unique_combination", "fund_sk,company_id"
            ),
            _relationship_check_sql("bridge_fund_company", "fund_sk", "dim_fund"),
            _relationship_check_sql("bridge_fund_company", "company_id", "dim_company"),
            _relationship_check_sql("fct_fund_event", "fund_sk", "dim_fund"),
            _failure_count_sql(
                "fct_fund_event",
                "accepted_values",
                "transaction_type",
                f"transaction_type NOT IN {_EVENT_TYPES}",
            ),
            _relationship_check_sql("fct_company_valuation", "fund_name", "dim_fund"),
            _relationship_check_sql(
                "fct_company_valuation", "company_id", "dim_company"
            ),
        ]
    ),
    dim_fund=models.DIM_FUND,
    dim_company=models.DIM_COMPANY,
    bridge_fund_company=models.BRIDGE_FUND_COMPANY,
    fct_fund_event=models.FCT_FUND_EVENT,
    fct_company_valuation=models.FCT_COMPANY_VALUATION,
)

MART_CHECKS = _union_all(
    [
        *_not_null_checks_sql("fund_nav", "fund_name date nav"),
        *_not_null_checks_sql(
            "company_nav_ownership", "fund_name nav_date company_nav"
        ),
        _failure_count_sql(
            "company_nav_ownership", "non_negative", "company_nav", "company_nav < 0"
        ),
        *_not_null_checks_sql(
            "company_nav_scaled",
            "fund_name company_id company_name nav_date company_valuation fund_nav",
        ),
        *_not_null_checks_sql(
            "company_nav_scaled", "total_company_valuation scale_pct company_nav"
        ),
        *[
            _failure_count_sql(
                "company_nav_scaled", "non_negative", column, f"{column} < 0"
            )
            for column in ("company_valuation", "scale_pct", "company_nav")
        ],
    ]
)

CHECK_SUITE_MARTS = with_ctes(
    MART_CHECKS,
    fund_nav=models.FUND_NAV,
    company_nav_ownership=models.COMPANY_NAV_OWNERSHIP,
    company_nav_scaled=models.COMPANY_NAV_SCALED,
)

STORE_FAILURES = with_ctes(
    _union_all(
        [
            f"SELECT '{model}' AS model, '{check}' AS check_name, '{column}' AS column_name, fund_name, "
            f"{'company_id' if model == 'stg_company' else 'NULL::BIGINT'} AS company_id, transaction_type, "
            f"transaction_index, transaction_date, transaction_amount, source_filename FROM {model} WHERE {fail_condition}"
            for model, check, column, fail_condition in _STAGING_RULES
        ]
    ),
    **_STAGING_RELATIONS,
)

FUND_NAV_QUARANTINED = with_ctes(
    """
    SELECT fund_name, date, checked.nav, unchecked.nav AS unchecked_nav,
           checked.nav IS DISTINCT FROM unchecked.nav AS differs
    FROM checked LEFT JOIN unchecked USING (fund_name, date)
    """,
    stg_fund=models.STG_FUND,
    unchecked=models.FUND_NAV,
    checked=models.fund_nav_sql(f"""
        FROM stg_fund WHERE transaction_type IN {_EVENT_TYPES} AND transaction_index > 0
        AND transaction_date BETWEEN DATE '2020-01-01' AND DATE '2026-04-01'
        AND sign(transaction_amount) = if(transaction_type = 'Distribution', -1, 1)
    """),
)

CHECK_UNIQUE_KEYS = with_ctes(
    _union_all(
        [
            f"SELECT '{model}' AS model, '{key}' AS column_name, {key}::VARCHAR AS key_value, count(*) AS row_count "
            f"FROM {model} GROUP BY {key} HAVING row_count > 1"
            for model, key in (
                ("dim_fund", "fund_sk"),
                ("dim_fund", "fund_name"),
                ("dim_company", "company_id"),
            )
        ]
    ),
    dim_fund=models.DIM_FUND,
    dim_company=models.DIM_COMPANY,
)

CHECK_UNIQUE_COMBINATION = with_ctes(
    """
    SELECT model, fund_name, company_id, transaction_date, transaction_type, count(*) AS row_count,
           count(DISTINCT transaction_amount) AS distinct_amounts, max(transaction_index) AS top_index,
           count(DISTINCT transaction_amount) FILTER (place = 1) > 1 AS is_tied
    FROM ranked GROUP BY ALL HAVING row_count > 1
    """,
    **_STAGING_RELATIONS,
    ranked="""
        SELECT *, rank() OVER (PARTITION BY model, fund_name, company_id, transaction_date, transaction_type
                               ORDER BY transaction_index DESC NULLS LAST) AS place
        FROM (SELECT 'stg_fund' AS model, * FROM stg_fund
              UNION ALL BY NAME SELECT 'stg_company' AS model, * FROM stg_company)
    """,
)

CHECK_ACCEPTED_VALUES = with_ctes(
    _union_all(
        [
            f"SELECT '{model}' AS model, '{column}' AS column_name, {column} AS bad_value, count(*) AS row_count "
            f"FROM {model} WHERE {fail_condition} GROUP BY {column}"
            for model, check, column, fail_condition in (
                *_STAGING_RULES,
                (
                    "fct_fund_event",
                    "accepted_values",
                    "transaction_type",
                    f"transaction_type NOT IN {_EVENT_TYPES}",
                ),
            )
            if check == "accepted_values"
        ]
    ),
    **_STAGING_RELATIONS,
    fct_fund_event=models.FCT_FUND_EVENT,
)

CHECK_RELATIONSHIPS = with_ctes(
    """
    SELECT fund_name, count(*) AS row_count, count(DISTINCT company_id) AS companies,
           min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM stg_company ANTI JOIN stg_fund USING (fund_name) WHERE fund_name IS NOT NULL GROUP BY fund_name
    """,
    **_STAGING_RELATIONS,
)

CHECK_LOOKUP_COVERAGE = with_ctes(
    f"""
    SELECT source_name, {country_key("spelling")} AS key_norm, sum(n)::BIGINT AS row_count, count(*) AS spellings,
           first(spelling ORDER BY n DESC, spelling) AS commonest_spelling
    FROM counted WHERE lower(spelling) NOT IN ('', 'n/a')
    AND {country_key("spelling")} NOT IN (SELECT l.key_norm FROM country_lookup l WHERE country_standard NOTNULL)
    GROUP BY ALL
    """,
    country_lookup=models.COUNTRY_LOOKUP,
    counted=f"SELECT source_name, {trim('country')} AS spelling, count(*) AS n FROM ({DELIVERIES}) GROUP BY ALL",
)

COUNTRY_LIST_USAGE = with_ctes(
    "SELECT *, (SELECT count(*) FROM used WHERE key = key_norm) AS used_by_rows FROM country_lookup",
    country_lookup=models.COUNTRY_LOOKUP,
    used=f"SELECT {country_key('country')} AS key FROM ({DELIVERIES}) WHERE {trim('country')} NOT ILIKE 'n/a'",
)

CHECK_FRESHNESS = with_ctes(
    """
    SELECT *, (DATE '2026-04-01' - last_landed_at::DATE)::INT AS age_days,
           coalesce(age_days > if(scope = 'source', 7, 120), true) AS is_stale
    FROM latest
    """,
    deliveries=DELIVERIES,
    latest=f"""
        SELECT source_name, 'fund' AS scope, {trim("d.fund_name")} AS fund_name, max(landed_at) AS last_landed_at
        FROM deliveries d WHERE d.fund_name IS NOT NULL GROUP BY 1, 3
        UNION ALL SELECT 'fund_data', 'source', NULL, max(landed_at) FROM fund_data
        UNION ALL SELECT 'company_data', 'source', NULL, max(landed_at) FROM company_data
    """,
)

CHECK_FUND_SIZE = with_ctes(
    f"""
    SELECT fund_name, fund_size, if(fund_size IS NULL, 'missing', if(fund_size = 0, 'zero', 'negative')) AS reason,
           (SELECT {sum_or_zero("transaction_amount", "transaction_type = 'Commitment'")}
            FROM ledger WHERE ledger.fund_name = d.fund_name) AS committed,
           fund_name IN (SELECT fund_name FROM dim_fund WHERE fund_size > 0) AS has_usable_size
    FROM dim_fund d WHERE coalesce(fund_size, 0) <= 0
    """,
    dim_fund=models.DIM_FUND,
    ledger=models.FCT_FUND_EVENT,
)

CHECK_OVERCALLED_FUNDS = with_ctes(
    """
    SELECT fund_name, min(transaction_date) FILTER (excess > 0) AS first_date, max(excess) AS peak_excess,
           last(excess ORDER BY transaction_date) AS final_excess
    FROM balances GROUP BY fund_name HAVING peak_excess > 0
    """,
    ledger=f"FROM ({models.FCT_FUND_EVENT}) WHERE transaction_date NOTNULL AND transaction_amount NOTNULL",
    balances="""
        SELECT *, sum(if(transaction_type = 'Call', transaction_amount, -transaction_amount))
                  OVER (PARTITION BY fund_name ORDER BY transaction_date) AS excess
        FROM ledger WHERE transaction_type IN ('Call', 'Commitment')
    """,
)

CHECK_COMPANY_REPORTS = with_ctes(
    """
    SELECT fund_name, transaction_date AS valuation_date, transaction_amount AS unallocated_nav,
           if(EXISTS (FROM valuations v WHERE v.fund_name = e.fund_name AND v.valuation_date = transaction_date),
              'empty', 'missing') AS report
    FROM ledger e ANTI JOIN scaled s ON s.fund_name = e.fund_name AND nav_date = transaction_date
    WHERE transaction_type = 'Valuation' AND transaction_date IS NOT NULL AND transaction_amount IS NOT NULL
    """,
    ledger=models.FCT_FUND_EVENT,
    valuations=models.FCT_COMPANY_VALUATION,
    scaled=models.COMPANY_NAV_SCALED,
)

CHECK_NAME_VARIANTS = with_ctes(
    f"""
    SELECT entity, {name_key("spelling")} AS name_key, count(*) AS spellings, sum(n)::BIGINT AS row_count,
           first(spelling ORDER BY n DESC, spelling) AS commonest_spelling
    FROM (SELECT entity, spelling, count(*) AS n FROM spelt GROUP BY ALL)
    WHERE name_key <> '' GROUP BY ALL HAVING spellings > 1
    """,
    **_STAGING_RELATIONS,
    spelt="""
        SELECT 'fund' AS entity, fund_name AS spelling FROM stg_fund
        UNION ALL SELECT 'fund', fund_name FROM stg_company UNION ALL SELECT 'company', company_name FROM stg_company
    """,
)

CHECK_INDEX_DUST = _union_all(
    [
        with_ctes(f"""
        SELECT '{source}' AS source_name, fund_name, transaction_date, source_filename,
               CASE WHEN staged IS NULL THEN 'unusable' WHEN transaction_index <= 0 THEN 'not_positive'
                    WHEN transaction_index % 1 <> 0 THEN 'fractional' END AS issue,
               if(staged IS NULL, NULL, transaction_index::DOUBLE) AS raw_index, staged AS staged_index
        FROM (SELECT *, {index_expr} AS staged FROM {source} WHERE transaction_index IS NOT NULL) WHERE issue IS NOT NULL
        """)
        for source, index_expr in (
            ("fund_data", "TRY_CAST(ceil(transaction_index) AS BIGINT)"),
            ("company_data", "transaction_index"),
        )
    ]
)

VOLUME_DRIFT = with_ctes(
    """
    SELECT *, lag(row_count) OVER (PARTITION BY source_name ORDER BY month_start) AS previous_count,
           coalesce(2 * abs(row_count - previous_count) > previous_count, false) AS is_flagged
    FROM volumes
    """,
    deliveries=f"SELECT *, date_trunc('month', landed_at) AS month FROM ({DELIVERIES})",
    months="""
        SELECT source_name, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM deliveries GROUP BY source_name
    """,
    volumes="""
        SELECT source_name, month::DATE AS month_start, count(landed_at) AS row_count,
               count(DISTINCT source_filename) AS files
        FROM months LEFT JOIN deliveries USING (source_name, month) GROUP BY ALL
    """,
)

DELIVERY_LAG = with_ctes(
    """
    SELECT source_name, transaction_type, landed_year, count(*) AS row_count,
           list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_days,
           list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_days,
           max(days) AS max_days, count(*) FILTER (days > 120) AS late_rows
    FROM lags GROUP BY ALL
    """,
    deliveries=DELIVERIES,
    lags=f"""
        SELECT source_name, {clean_label("transaction_type")} AS transaction_type, year(landed_at)::INT AS landed_year,
               (landed_at::DATE - transaction_date)::INT AS days
        FROM deliveries WHERE transaction_date IS NOT NULL
    """,
)


def _file_audit_sql(source_name: str) -> str:
    expected = RECORD_SCHEMAS[source_name].names
    return with_ctes(
        f"""
        SELECT source_filename, source_name,
               CASE WHEN cells = {expected} THEN 'exact' WHEN tidied = {expected} THEN 'untidy'
                    WHEN list_sort(tidied) = {sorted(expected)} THEN 'reordered' ELSE 'changed' END AS header_status,
               coalesce(array_to_string([c FOR c IN {sorted(expected)} IF c NOT IN tidied], ','), '')
                   AS missing_columns,
               coalesce(array_to_string(list_sort(list_distinct([c FOR c IN tidied IF c NOT IN {["", *expected]}])),
                                        ','), '') AS extra_columns,
               (SELECT count(*) FROM parsed p WHERE p.source_filename = f.source_filename) AS records,
               (SELECT count(*) FROM parsed p WHERE p.source_filename = f.source_filename AND NOT is_sound) AS malformed
        FROM headers f
        """,
        parsed=typed_records_sql(source_name),
        headers=f"""
            SELECT *, [trim(regexp_replace(lower(c), '[^a-z0-9]+', '_', 'g'), '_') FOR c IN cells] AS tidied
            FROM (SELECT source_filename, source_name,
                         coalesce(string_split(max(line_text) FILTER (line_no = 1), ','), []) AS cells
                  FROM landing_lines WHERE source_name = '{source_name}' GROUP BY ALL)
        """,
    )


LANDING_FILE_AUDIT = _union_all(
    [f"({_file_audit_sql(source_name)})" for source_name in RECORD_SCHEMAS]
)

VALUATION_ANOMALIES = with_ctes(
    """
    SELECT *, quantile_disc(abs(growth - peer_median), 0.5) OVER (PARTITION BY valuation_date) AS peer_deviation
    FROM centred
    QUALIFY count(*) OVER (PARTITION BY valuation_date) >= 20 AND abs(growth - peer_median) > 10 * peer_deviation
    """,
    marks=f"FROM ({models.FCT_COMPANY_VALUATION}) WHERE valuation_date IS NOT NULL AND valuation_amount > 0",
    moves=f"""
        SELECT v.fund_name, v.company_id, v.valuation_date, v.valuation_amount, p.valuation_amount AS previous_amount,
               {divide("v.valuation_amount", "p.valuation_amount")} AS growth
        FROM marks v ASOF JOIN marks p
        ON v.fund_name = p.fund_name AND v.company_id = p.company_id AND v.valuation_date > p.valuation_date
    """,
    centred="SELECT *, quantile_disc(growth, 0.5) OVER (PARTITION BY valuation_date) AS peer_median FROM moves",
)

CROSS_FUND_MARK_GAPS = with_ctes(
    """
    SELECT company_id, quarter_end, count(*) AS funds, min(growth) AS min_growth, max(growth) AS max_growth,
           first(fund_name ORDER BY growth, fund_name) AS lowest_fund,
           first(fund_name ORDER BY growth DESC, fund_name) AS highest_fund
    FROM growths GROUP BY ALL HAVING max_growth - min_growth > 0.1
    """,
    marks=f"FROM ({models.FCT_COMPANY_VALUATION}) WHERE valuation_amount > 0",
    growths=f"""
        SELECT fund_name, company_id, v.valuation_date AS quarter_end,
               {divide("v.valuation_amount", "p.valuation_amount")} AS growth
        FROM marks v JOIN marks p USING (fund_name, company_id)
        WHERE p.valuation_date + 1 = date_trunc('quarter', v.valuation_date)
        AND quarter(v.valuation_date + 1) <> quarter(v.valuation_date)
    """,
)

STALE_VALUATIONS = with_ctes(
    """
    SELECT fund_name, company_id, valuation_date AS last_date, valuation_amount AS last_amount,
           (DATE '2025-12-31' - valuation_date)::INT AS age_days,
           (SELECT count(DISTINCT m.valuation_date) FROM marks m
            WHERE m.fund_name = latest.fund_name AND m.valuation_date > latest.valuation_date) AS missed_dates
    FROM latest WHERE age_days > 180
    """,
    marks=f"FROM ({models.FCT_COMPANY_VALUATION}) WHERE valuation_date <= DATE '2025-12-31'",
    latest="SELECT DISTINCT ON (fund_name, company_id) * FROM marks ORDER BY valuation_date DESC",
)


def _row_outcomes_sql(source_name: str, rows_sql: str, dedup_key: str) -> str:
    order_by = "transaction_index DESC NULLS LAST, amount DESC NULLS LAST, company_name"
    return with_ctes(
        f"""
        SELECT '{source_name}' AS source_name, source_filename,
               coalesce(excluded, if(place = 1, 'kept', if(standing = 1, 'repeat', 'superseded'))) AS fate,
               count(*) AS row_count, {sum_or_zero("amount")} AS amount_total
        FROM ranked GROUP BY ALL
        """,
        ranked=f"""
            SELECT *, rank() OVER (rivals ORDER BY {order_by}) AS standing,
                   row_number() OVER (rivals ORDER BY {order_by}, landed_at, source_filename) AS place
            FROM ({rows_sql}) WINDOW rivals AS (PARTITION BY excluded, {dedup_key})
        """,
    )


_DELIVERED_COLUMNS = f"""
    {trim("fund_name")} AS fund, {clean_label("transaction_type")} AS kind, {to_money("transaction_amount")} AS amount,
    transaction_date, landed_at, source_filename
"""

SOURCE_TO_FACT_RECONCILIATION = with_ctes(
    "FROM fund_fates UNION ALL FROM company_fates",
    dim_fund=models.DIM_FUND,
    fund_fates=_row_outcomes_sql(
        "fund_data",
        f"""
        SELECT {_DELIVERED_COLUMNS}, TRY_CAST(ceil(transaction_index) AS BIGINT) AS transaction_index, '' AS company_name,
               CASE WHEN fund_name IS NULL THEN 'no_fund_name' END AS excluded
        FROM fund_data
        """,
        "fund, transaction_date, kind",
    ),
    company_fates=_row_outcomes_sql(
        "company_data",
        f"""
        SELECT *, CASE WHEN fund IS NULL THEN 'no_fund_name'
                       WHEN fund NOT IN (SELECT fund_name FROM dim_fund) THEN 'unknown_fund'
                       WHEN company_id IS NULL OR company_name IS NULL THEN 'no_company'
                       WHEN kind IS DISTINCT FROM 'Valuation' THEN 'not_valuation' END AS excluded
        FROM (SELECT {_DELIVERED_COLUMNS}, transaction_index, company_id, {trim("company_name")} AS company_name
              FROM company_data)
        """,
        "fund, transaction_date, company_id",
    ),
)
