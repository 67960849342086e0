"""SQL specifications for the expected output of the multi-step jobs."""

from navforge.models import specs as models
from navforge.models.lineage import LAYERS
from navforge.plans.refresh import AMOUNT_COLUMNS
from navforge.quality import specs as quality
from navforge.sources.specs import WELL_FORMED_COMPANY_RECORDS, WELL_FORMED_FUND_RECORDS
from navforge.sqlspec import MONEY, with_ctes, sum_or_zero

INGEST_FUND_CSV = WELL_FORMED_FUND_RECORDS

INGEST_COMPANY_CSV = WELL_FORMED_COMPANY_RECORDS

LANDING_TO_NAV = with_ctes(
    f"FROM ({models.COMPANY_NAV_SCALED})",
    fund_data=WELL_FORMED_FUND_RECORDS,
    company_data=WELL_FORMED_COMPANY_RECORDS,
)

NAV_FULL_REFRESH = with_ctes(
    """
    SELECT totals.*, count(*) AS checks, count(*) FILTER (NOT passed) AS failed_checks
    FROM totals JOIN (FROM staging UNION ALL FROM star UNION ALL FROM marts) USING (model) GROUP BY ALL
    """,
    staging=quality.CHECK_SUITE_STAGING,
    star=quality.CHECK_SUITE_STAR,
    marts=quality.CHECK_SUITE_MARTS,
    totals="\nUNION ALL ".join(
        f"SELECT '{name}' AS model, '{layer}' AS layer, count(*) AS row_count, "
        f"sum({AMOUNT_COLUMNS.get(name, 'NULL')})::{MONEY} AS amount_total FROM ({getattr(models, name.upper())})"
        for layer, names in LAYERS.items()
        for name in names
    ),
)

EXTRACT_SNAPSHOT_DIFF = with_ctes(
    """
    SELECT coalesce(l.fund_name, f.fund_name) AS fund_name,
           coalesce(l.transaction_date, f.transaction_date) AS transaction_date,
           coalesce(l.transaction_type, f.transaction_type) AS transaction_type,
           if(l.fund_name IS NULL, 'added', if(f.fund_name IS NULL, 'missing', 'changed')) AS change,
           l.transaction_amount AS loaded_amount, f.transaction_amount AS fresh_amount
    FROM loaded l FULL JOIN fresh f ON l.fund_name = f.fund_name
        AND l.transaction_date IS NOT DISTINCT FROM f.transaction_date
        AND l.transaction_type IS NOT DISTINCT FROM f.transaction_type
    WHERE change <> 'changed' OR loaded_amount IS DISTINCT FROM fresh_amount
    """,
    fresh=with_ctes(
        f"FROM ({models.FCT_FUND_EVENT})", fund_data=WELL_FORMED_FUND_RECORDS
    ),
    loaded=f"FROM ({models.FCT_FUND_EVENT}) WHERE fund_name IN (SELECT fund_name FROM fresh)",
)


def _text(column: str) -> str:
    quoted = f"""'"' || replace({column}, '"', '""') || '"'"""
    return f"""if(regexp_matches({column}, '^$|[,"\\r\\n]'), {quoted}, {column})"""


def _format_numbers_sql(columns: str) -> list[str]:
    return [
        rf"coalesce(regexp_replace({column}::VARCHAR, '\.?0*$', ''), '')"
        for column in columns.split()
    ]


def _report_sql(mart: str, order_by: str, *field_exprs: str) -> str:
    return (
        f"SELECT '{mart}' AS mart, row_number() OVER (ORDER BY {order_by}, record_text) AS record_no, record_text "
        f"FROM (SELECT *, concat_ws(',', {', '.join(field_exprs)}) AS record_text FROM {mart})"
    )


EXPORT_MARTS_CSV = with_ctes(
    "FROM navs UNION ALL FROM owned UNION ALL FROM scaled",
    fund_nav=models.FUND_NAV,
    company_nav_ownership=models.COMPANY_NAV_OWNERSHIP,
    company_nav_scaled=models.COMPANY_NAV_SCALED,
    navs=_report_sql(
        "fund_nav",
        "fund_name, date",
        _text("fund_name"),
        "date",
        *_format_numbers_sql("nav"),
    ),
    owned=_report_sql(
        "company_nav_ownership",
        "fund_name, nav_date, company_name",
        *[_text("fund_name"), _text("company_name"), "nav_date"],
        *_format_numbers_sql("company_valuation ownership_pct company_nav"),
    ),
    scaled=_report_sql(
        "company_nav_scaled",
        "fund_name, nav_date, company_id",
        *[_text("fund_name"), "company_id", _text("company_name"), "nav_date"],
        *_format_numbers_sql(
            "company_valuation fund_nav total_company_valuation scale_pct company_nav"
        ),
    ),
)


def _with_arrival_year(staging_sql: str, source_name: str) -> str:
    """Add ``landed_year`` to a staging query by passing it through the ``source_filename`` column."""
    tagged_sql = (
        f"SELECT * REPLACE (year(landed_at)::INT AS source_filename) FROM {source_name}"
    )
    renamed_sql = with_ctes(
        f"SELECT * RENAME (source_filename AS landed_year) FROM ({staging_sql})",
        **{source_name: "FROM tagged"},
    )
    return with_ctes(f"FROM ({renamed_sql})", tagged=tagged_sql)


FUND_EVENT_UPSERT = with_ctes(
    """
    SELECT fund_name, transaction_date, transaction_type, transaction_index, transaction_amount,
           min(landed_year) OVER event AS inserted_batch, landed_year AS updated_batch
    FROM staged WINDOW event AS (PARTITION BY fund_name, transaction_date, transaction_type)
    QUALIFY 1 = row_number() OVER (
        event ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST, landed_year)
    """,
    staged=_with_arrival_year(models.STG_FUND, "fund_data"),
)

COMPANY_VALUATION_UPSERT = with_ctes(
    f"""
    SELECT batch_year, count(state) FILTER (before IS NULL) AS inserted,
           count(before) FILTER (before IS DISTINCT FROM state) AS updated,
           (SELECT count(*) FROM landed l WHERE l.batch_year = years.batch_year AND NOT is_known) AS waiting,
           count(state) AS row_count, {sum_or_zero("state.amount")} AS amount_total
    FROM years LEFT JOIN compared USING (batch_year) GROUP BY batch_year
    """,
    years=f"SELECT DISTINCT year(landed_at)::INT AS batch_year FROM ({quality.DELIVERIES})",
    funds=f"SELECT fund_name, min(landed_year) AS since FROM ({_with_arrival_year(models.STG_FUND, 'fund_data')}) GROUP BY 1",
    staged=_with_arrival_year(models.STG_COMPANY, "company_data"),
    landed="""
        SELECT *, coalesce(since <= batch_year, false) AS is_known
        FROM staged JOIN years ON landed_year <= batch_year LEFT JOIN funds USING (fund_name)
        WHERE transaction_type = 'Valuation' AND fund_name NOTNULL AND company_id NOTNULL AND company_name NOTNULL
    """,
    states="""
        SELECT DISTINCT ON (batch_year, fund_name, company_id, transaction_date)
               *, {'name': company_name, 'amount': transaction_amount} AS state
        FROM landed WHERE is_known
        ORDER BY transaction_index DESC NULLS LAST, transaction_amount DESC NULLS LAST, company_name
    """,
    compared="""
        SELECT *, lag(state) OVER (PARTITION BY fund_name, company_id, transaction_date ORDER BY batch_year) AS before
        FROM states
    """,
)

FUND_NAV_RESTATEMENT = with_ctes(
    """
    SELECT fund_name, date, if(o.nav IS NULL, 'added', if(n.nav IS NULL, 'removed', 'restated')) AS change,
           o.nav AS old_nav, n.nav AS new_nav
    FROM published o FULL JOIN refreshed n USING (fund_name, date) WHERE o.nav IS DISTINCT FROM n.nav
    """,
    early="FROM fund_data WHERE landed_at < TIMESTAMP '2025-07-01'",
    published=with_ctes(f"FROM ({models.FUND_NAV})", fund_data="FROM early"),
    refreshed=models.FUND_NAV,
)
