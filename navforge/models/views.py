"""Spark SQL views of the star schema, for sessions that read the published staging tables without this library."""

_KNOWN_COMPANY_ROWS = """
    SELECT * FROM {stg_company}
    WHERE company_id IS NOT NULL AND company_name IS NOT NULL AND fund_name IN (SELECT fund_name FROM {stg_fund})"""

VIEW_QUERIES = {
    "dim_fund": "SELECT DISTINCT md5(fund_name) AS fund_sk, fund_name, fund_size FROM {stg_fund}",
    "dim_company": """
        SELECT DISTINCT company_id, company_name FROM {stg_company}
        WHERE company_id IS NOT NULL AND company_name IS NOT NULL""",
    "bridge_fund_company": f"SELECT DISTINCT md5(fund_name) AS fund_sk, company_id FROM ({_KNOWN_COMPANY_ROWS})",
    "fct_fund_event": """
        SELECT md5(fund_name) AS fund_sk, fund_name, transaction_date, transaction_type, transaction_amount
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY transaction_date, fund_name, transaction_type
                ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST) AS place
            FROM {stg_fund})
        WHERE place = 1""",
    "fct_company_valuation": f"""
        SELECT md5(fund_name) AS fund_sk, fund_name, company_id, company_name,
               transaction_date AS valuation_date, transaction_amount AS valuation_amount
        FROM (
            SELECT *, row_number() OVER (
                PARTITION BY company_id, transaction_date, fund_name
                ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST, company_name) AS place
            FROM ({_KNOWN_COMPANY_ROWS}) WHERE transaction_type = 'Valuation')
        WHERE place = 1""",
}
