"""SQL specifications of the workpaper queries."""

from collections.abc import Callable
from functools import partial

from navforge.models import specs as models
from navforge.quality import specs as quality
from navforge.sources.schemas import COMPANY_DATA, FUND_DATA
from navforge.sources.specs import record_cells_sql
from navforge.sqlspec import (
    MONEY,
    country_key,
    divide,
    clean_label,
    multiply,
    name_key,
    with_ctes,
    to_money,
    sum_or_zero,
    trim,
)


def _build_cleaning_profile_sql(source: str, column: str, rule: str) -> str:
    value_counts_sql = (
        f"SELECT {column} AS raw_value, count(*) AS row_count FROM {source} GROUP BY 1"
    )
    return f"SELECT raw_value, {rule} AS cleaned, row_count FROM ({value_counts_sql})"


def _build_type_pivot_sql(aggregate: Callable[[str], str], **columns: str) -> str:
    return ", ".join(
        f"""{aggregate(f"transaction_type = '{txn_type}'")} AS {name}"""
        for name, txn_type in columns.items()
    )


_FLOW_TYPES_BY_COLUMN = {
    "calls": "Call",
    "distributions": "Distribution",
    "commitments": "Commitment",
}
_EVENTS = f"(SELECT * EXCLUDE (fund_sk) FROM ({models.FCT_FUND_EVENT}))"
_COMPANY_VALUATIONS = f"""(
    SELECT * EXCLUDE (fund_sk, company_name) FROM ({models.FCT_COMPANY_VALUATION}) WHERE valuation_date IS NOT NULL
)"""
_FUND_NAVS = f"(SELECT fund_name, date AS valuation_date, nav FROM ({models.FUND_NAV}))"

TRIMMED_NAMES = _build_cleaning_profile_sql(
    COMPANY_DATA, "company_name", trim("raw_value")
)

NORMALIZED_FUND_NAMES = _build_cleaning_profile_sql(
    COMPANY_DATA, "fund_name", name_key("raw_value")
)

SECTOR_LABELS = _build_cleaning_profile_sql(
    COMPANY_DATA, "sector", clean_label("raw_value")
)

FUND_NAME_MATCH_KEYS = _build_cleaning_profile_sql(
    FUND_DATA,
    "fund_name",
    r"trim(regexp_replace(lower(replace(raw_value, '.', '')), '[^\pL\pN]+', ' ', 'g'))",
)

NULLIFIED_BLANK_TYPES = _build_cleaning_profile_sql(
    FUND_DATA, "transaction_type", f"nullif({trim('raw_value')}, '')"
)

NULLIFIED_NA_REGIONS = _build_cleaning_profile_sql(
    COMPANY_DATA, "region", f"if({trim('raw_value')} ILIKE 'n/a', NULL, raw_value)"
)

COUNTRY_KEYS = _build_cleaning_profile_sql(
    COMPANY_DATA, "country", country_key("raw_value")
)

STANDARDIZED_COUNTRIES = with_ctes(
    f"""
    SELECT raw_value, if({trim("raw_value")} ILIKE 'n/a', NULL, country_standard) AS country, row_count
    FROM spellings LEFT JOIN country_lookup ON cleaned = key_norm
    """,
    spellings=COUNTRY_KEYS,
    country_lookup=models.COUNTRY_LOOKUP,
)

FUND_KEYS = _build_cleaning_profile_sql(
    "fund_data WHERE fund_name IS NOT NULL", "fund_name", f"md5({trim('raw_value')})"
)

ROUNDED_SIZES = _build_cleaning_profile_sql(
    FUND_DATA, "fund_size", "TRY_CAST(round(raw_value) AS BIGINT)"
)

ROUNDED_INDEXES = _build_cleaning_profile_sql(
    FUND_DATA, "transaction_index", "TRY_CAST(ceil(raw_value) AS BIGINT)"
)

DECIMAL_AMOUNTS = _build_cleaning_profile_sql(
    FUND_DATA, "transaction_amount", to_money("raw_value")
)

PARSED_LANDING_DATES = _build_cleaning_profile_sql(
    f"({record_cells_sql(COMPANY_DATA)}) WHERE fits",
    "transaction_date",
    "if(raw_value LIKE '____-__-__', try_strptime(raw_value, '%Y-%m-%d')::DATE, NULL)",
)

JOURNAL = with_ctes(
    """
    SELECT fund_name, transaction_date AS entry_date, transaction_type AS entry_type, transaction_index AS version,
           transaction_amount AS amount
    FROM stg_fund
    """,
    stg_fund=models.STG_FUND,
)

LATEST_EVENT_VERSIONS = with_ctes(
    """
    SELECT DISTINCT ON (fund_name, transaction_date, transaction_type)
           fund_name, transaction_date, transaction_type, transaction_index, transaction_amount, source_filename
    FROM stg_fund ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST, source_filename
    """,
    stg_fund=models.STG_FUND,
)

EVENT_ROLES = f"""
    SELECT *, CASE transaction_type WHEN 'Valuation' THEN 'sets_nav' WHEN 'Commitment' THEN 'adds_ownership'
                   WHEN 'Call' THEN 'moves_nav' WHEN 'Distribution' THEN 'moves_nav' ELSE 'adds_date' END AS role
    FROM {_EVENTS}
"""

FUND_VALUATIONS = f"SELECT * FROM {_EVENTS} WHERE transaction_type = 'Valuation'"

CASH_FLOWS = (
    f"SELECT * FROM {_EVENTS} WHERE transaction_type IN ('Call', 'Distribution')"
)

EVENTS_OUT_OF_PERIOD = (
    f"SELECT * FROM {_EVENTS} WHERE year(transaction_date) NOT BETWEEN 2020 AND 2025"
)

EVENTS_WITH_SIZES = (
    f"SELECT * FROM {_EVENTS} JOIN ({models.DIM_FUND}) USING (fund_name)"
)

EVENT_DATES = f"SELECT DISTINCT fund_name, transaction_date FROM {_EVENTS} WHERE transaction_date IS NOT NULL"

DAILY_AMOUNTS = f"""
    SELECT fund_name, transaction_date,
           {_build_type_pivot_sql(lambda predicate: f"max(transaction_amount) FILTER ({predicate})", valuation="Valuation", **_FLOW_TYPES_BY_COLUMN)}
    FROM {_EVENTS} GROUP BY 1, 2
"""

LAST_EVENT_DATES = f"SELECT fund_name, transaction_type, max(transaction_date) AS last_date FROM {_EVENTS} GROUP BY ALL"

FLOW_TOTALS = f"SELECT fund_name, {_build_type_pivot_sql(partial(sum_or_zero, 'transaction_amount'), **_FLOW_TYPES_BY_COLUMN)} FROM {_EVENTS} GROUP BY 1"

ANCHOR_VALUATIONS = f"SELECT fund_name, date AS transaction_date, anchor_date, anchor_amount FROM ({models.NAV_TRAIL})"

FLOWS_SINCE_ANCHOR = with_ctes(
    """
    SELECT fund_name, date, anchor_date, calls_since + distributions_since AS net_flow
    FROM trail WHERE anchor_date IS NOT NULL
    """,
    trail=models.NAV_TRAIL,
)

NAV_STATEMENT = f"SELECT * FROM ({models.FUND_NAV}) ORDER BY fund_name, date"

REPORTING_DATES = f"SELECT DISTINCT fund_name, asof_date FROM ({models.FUND_OWNERSHIP})"

CUMULATIVE_COMMITMENTS = f"SELECT DISTINCT fund_name, asof_date, commitments_to_date FROM ({models.FUND_OWNERSHIP})"

NAV_WITH_COMMITMENTS = with_ctes(
    "SELECT n.*, commitments_to_date FROM navs n JOIN promised p ON p.fund_name = n.fund_name AND asof_date = date",
    navs=models.FUND_NAV,
    promised=CUMULATIVE_COMMITMENTS,
)

COMMITMENT_SHARES = with_ctes(
    f"""
    SELECT fund_name, transaction_date, transaction_type, transaction_amount, fund_size,
           if(fund_size > 0, {divide("transaction_amount", "fund_size")}, 0)::{MONEY} AS share
    FROM stg_fund WHERE transaction_type = 'Commitment'
    """,
    stg_fund=models.STG_FUND,
)

ROWS_WITH_REQUIRED_KEYS = with_ctes(
    """
    SELECT fund_name, company_id, company_name, transaction_date, source_filename
    FROM stg_company WHERE fund_name || company_id || company_name IS NOT NULL
    """,
    stg_company=models.STG_COMPANY,
)

COMPANY_IDS_WITH_MULTIPLE_NAMES = f"SELECT company_id, count(*) AS names FROM ({models.DIM_COMPANY}) GROUP BY 1 HAVING count(*) > 1"

LATEST_COMPANY_VALUATIONS = f"""
    SELECT DISTINCT ON (1, 2) fund_name, company_id, valuation_date AS last_date, valuation_amount AS amount
    FROM {_COMPANY_VALUATIONS} ORDER BY valuation_date DESC
"""

FORWARD_FILLED_VALUATIONS = with_ctes(
    """
    SELECT n.fund_name, h.company_id, date, valuation_date, valuation_amount
    FROM navs n JOIN (SELECT DISTINCT fund_name, company_id FROM marks) h ON h.fund_name = n.fund_name
    ASOF JOIN marks m ON m.fund_name = n.fund_name AND m.company_id = h.company_id AND date >= valuation_date
    """,
    navs=models.FUND_NAV,
    marks=_COMPANY_VALUATIONS,
)

VALUATIONS_WITH_FUND_NAV = f"SELECT * FROM {_COMPANY_VALUATIONS} JOIN {_FUND_NAVS} USING (fund_name, valuation_date)"

PORTFOLIO_TOTALS = f"SELECT fund_name, valuation_date, sum(valuation_amount) AS total FROM {_COMPANY_VALUATIONS} GROUP BY ALL"

NONZERO_PORTFOLIO_TOTALS = f"SELECT * FROM ({PORTFOLIO_TOTALS}) WHERE total <> 0"

PORTFOLIO_TOTALS_WITH_FUND_NAV = f"SELECT * FROM ({PORTFOLIO_TOTALS}) LEFT JOIN {_FUND_NAVS} USING (fund_name, valuation_date)"

ROUNDING_RESIDUALS = with_ctes(
    f"""
    SELECT DISTINCT fund_name, nav_date, fund_nav, total_company_valuation, scale_pct,
           {multiply("total_company_valuation", "scale_pct")} AS allocated, fund_nav - allocated AS residual
    FROM scaled
    """,
    scaled=models.COMPANY_NAV_SCALED,
)

MISSING_VALUES = (
    f"SELECT * FROM ({quality.STORE_FAILURES}) WHERE check_name = 'not_null'"
)

VALUES_OUT_OF_RANGE = f"FROM ({quality.STORE_FAILURES}) WHERE check_name IN ('positive', 'min_date', 'max_date')"

INVALID_AMOUNT_SIGNS = with_ctes(
    "SELECT * EXCLUDE (model, check_name, column_name, company_id) FROM failures WHERE check_name = 'sign_rule'",
    failures=quality.STORE_FAILURES,
)

DUPLICATE_COMPANY_NAMES = with_ctes(
    "SELECT company_name, count(*) AS row_count FROM dim_company GROUP BY 1 HAVING row_count > 1",
    dim_company=models.DIM_COMPANY,
)

AMBIGUOUS_VALUED_COMPANIES = with_ctes(
    """
    SELECT if(grouping(company_id) = 0, 'A maps to many B', 'B maps to many A') AS issue,
           coalesce(company_id::VARCHAR, company_name) AS key_value, count(*) AS distinct_other
    FROM pairs GROUP BY GROUPING SETS (company_id, company_name) HAVING distinct_other > 1
    """,
    pairs=f"SELECT DISTINCT company_id, company_name FROM ({models.FCT_COMPANY_VALUATION})",
)

DUPLICATE_FUND_SIZES = with_ctes(
    """
    SELECT d.fund_size::VARCHAR AS fund_size, count(*) AS funds
    FROM dim_fund d WHERE d.fund_size IS NOT NULL GROUP BY 1 HAVING funds > 1
    """,
    dim_fund=models.DIM_FUND,
)

ALL_CHECK_RESULTS = with_ctes(
    "FROM staging UNION ALL FROM star UNION ALL FROM marts",
    staging=quality.CHECK_SUITE_STAGING,
    star=quality.CHECK_SUITE_STAR,
    marts=quality.CHECK_SUITE_MARTS,
)

LOAD_MANIFEST = with_ctes(
    """
    SELECT 'stg_fund' AS model, source_filename, count(*) AS row_count FROM stg_fund GROUP BY source_filename
    UNION ALL SELECT 'stg_company', source_filename, count(*) FROM stg_company GROUP BY source_filename
    """,
    stg_fund=models.STG_FUND,
    stg_company=models.STG_COMPANY,
)

MATERIALIZED_EVENTS = models.FCT_FUND_EVENT

NAV_FROM_MATERIALIZED_EVENTS = models.FUND_NAV

PORTFOLIO_SIZES = with_ctes(
    "SELECT fund_name, count(DISTINCT company_id) AS companies FROM known GROUP BY 1",
    known=models.KNOWN_COMPANY_ROWS,
)

EXPORTED_FUND_NAV = models.FUND_NAV
