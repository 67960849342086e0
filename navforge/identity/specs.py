"""SQL specification for the company identity clusters."""

from navforge.models import specs as models
from navforge.sqlspec import name_key, with_ctes

COMPANY_IDENTITY_CLUSTERS = with_ctes(
    """
    SELECT DISTINCT company_id, master_id, count(DISTINCT company_id) OVER (PARTITION BY master_id) AS cluster_ids,
           count(DISTINCT key) OVER (PARTITION BY master_id) AS cluster_names
    FROM masters JOIN keyed USING (company_id)
    """,
    keyed=f"SELECT company_id, nullif({name_key('company_name')}, '') AS key FROM ({models.DIM_COMPANY})",
    links="SELECT DISTINCT a.company_id AS a, b.company_id AS b FROM keyed a JOIN keyed b USING (key)",
    masters="""
        WITH RECURSIVE reached(company_id, other) AS (
            SELECT company_id, company_id FROM keyed UNION SELECT company_id, b FROM reached JOIN links ON other = a)
        SELECT company_id, min(other) AS master_id FROM reached GROUP BY company_id
    """,
)
