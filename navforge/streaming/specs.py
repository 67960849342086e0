"""SQL specifications of each streaming job's expected output once all input is processed."""

from navforge.models import specs as models
from navforge.sources.specs import WELL_FORMED_COMPANY_RECORDS
from navforge.sqlspec import clean_label, with_ctes, to_money

STREAM_LANDING_TO_STAGING = with_ctes(
    f"FROM ({models.STG_COMPANY})", company_data=WELL_FORMED_COMPANY_RECORDS
)

STREAM_FUND_NAV = with_ctes(
    """
    SELECT DISTINCT ON (fund_name) fund_name, date AS nav_date, nav, anchor_date, anchor_amount
    FROM explained WHERE status = 'ok' AND date <= DATE '2026-04-01' ORDER BY date DESC
    """,
    explained=models.FUND_NAV_EXPLAINED,
)

STREAM_COMPANY_NAV_SCALED = models.COMPANY_NAV_SCALED

STREAM_LATEST_VALUATION = with_ctes(
    """
    SELECT DISTINCT ON (fund_name, company_id) fund_name, company_id, company_name, transaction_date AS valuation_date,
           transaction_index, transaction_amount AS valuation_amount
    FROM stg_company
    WHERE transaction_type = 'Valuation' AND transaction_date <= DATE '2026-04-01'
    AND fund_name IS NOT NULL AND company_id IS NOT NULL AND company_name IS NOT NULL
    ORDER BY transaction_date DESC, transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST, company_name
    """,
    stg_company=models.STG_COMPANY,
)

STREAM_QUALITY_MONITOR = with_ctes(
    """
    SELECT source_name, landed_date, count(*) AS row_count,
           count(*) FILTER (fund_name ISNULL OR kind ISNULL OR version ISNULL OR transaction_date ISNULL
                            OR amount ISNULL) AS incomplete_rows,
           count(*) FILTER (if(source_name = 'fund_data' AND kind = 'Distribution', amount >= 0, amount <= 0))
               AS wrong_sign_rows,
           count(*) FILTER (transaction_date < landed_date - 120) AS late_rows,
           count(*) FILTER (transaction_date > landed_date) AS future_rows
    FROM cleaned GROUP BY ALL
    """,
    deliveries="""
        SELECT 'fund_data' AS source_name, TRY_CAST(ceil(transaction_index) AS BIGINT) AS version, * FROM fund_data
        UNION ALL BY NAME SELECT 'company_data' AS source_name, transaction_index AS version, * FROM company_data
    """,
    cleaned=f"""
        SELECT *, landed_at::DATE AS landed_date, {clean_label("transaction_type")} AS kind,
               {to_money("transaction_amount")} AS amount
        FROM deliveries
    """,
)
