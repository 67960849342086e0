"""SQL specifications for the parts of the ML job outputs that do not depend on a trained model."""

from navforge.models import specs as models
from navforge.sqlspec import with_ctes, sum_or_zero

FORECAST_VALUATIONS = with_ctes(
    """
    SELECT b.fund_name, b.company_id, b.valuation_date AS base_date, b.valuation_amount AS base_amount,
           n.valuation_amount AS actual_amount
    FROM marks b LEFT JOIN marks n ON n.fund_name = b.fund_name AND n.company_id = b.company_id
        AND date_trunc('quarter', n.valuation_date) = b.valuation_date + 1
    WHERE base_date BETWEEN DATE '2024-12-31' AND DATE '2025-12-31'
    """,
    valuations=models.FCT_COMPANY_VALUATION,
    marks="FROM valuations WHERE valuation_amount > 0 AND quarter(valuation_date + 1) <> quarter(valuation_date)",
)

COMMITTED_FUNDS = with_ctes(
    f"""
    SELECT fund_name, {sum_or_zero("transaction_amount", "transaction_type = 'Commitment' AND year <= 2024")} AS committed,
           {sum_or_zero("transaction_amount", "transaction_type = 'Call' AND year = 2024")} AS previous_calls,
           {sum_or_zero("transaction_amount", "transaction_type = 'Call' AND year = 2025")} AS actual_calls
    FROM ledger GROUP BY fund_name HAVING committed > 0
    """,
    ledger=f"SELECT *, year(transaction_date) AS year FROM ({models.FCT_FUND_EVENT})",
)

SECTOR_AMOUNTS = with_ctes(
    """
    SELECT fund_name, sector, sum(valuation_amount) AS amount FROM valuations JOIN companies USING (company_id)
    WHERE valuation_amount > 0 AND sector IS NOT NULL GROUP BY ALL
    """,
    valuations=models.FCT_COMPANY_VALUATION,
    companies=models.DIM_COMPANY_CURRENT,
)
