"""Lineage of the published models: their layers and declared dependencies."""

from collections.abc import Collection

LAYERS = {
    "staging": ("stg_fund", "stg_company"),
    "intermediate": (
        "dim_fund",
        "dim_company",
        "bridge_fund_company",
        "fct_fund_event",
        "fct_company_valuation",
    ),
    "marts": ("fund_nav", "company_nav_ownership", "company_nav_scaled"),
}
MODEL_TO_LAYER = {name: layer for layer, names in LAYERS.items() for name in names}
STORED_MODELS = (*LAYERS["staging"], *LAYERS["marts"])
FACT_MODELS = ("fct_fund_event", "fct_company_valuation")
# Key columns that identify a time series in each mart.
SERIES_KEYS = {
    "fund_nav": ("fund_name",),
    "company_nav_ownership": ("fund_name", "company_name"),
    "company_nav_scaled": ("fund_name", "company_id"),
}

# Listed in topological order: every model comes after its parents.
MODEL_PARENTS = {
    "stg_fund": ("country_map", "fund_data"),
    "stg_company": ("company_data", "country_map"),
    "dim_fund": ("stg_fund",),
    "dim_company": ("stg_company",),
    "bridge_fund_company": ("dim_company", "dim_fund", "stg_company"),
    "fct_fund_event": ("dim_fund", "stg_fund"),
    "fct_company_valuation": ("dim_company", "dim_fund", "stg_company"),
    "fund_nav": ("fct_fund_event",),
    "company_nav_ownership": ("dim_fund", "fct_company_valuation", "fct_fund_event"),
    "company_nav_scaled": ("fct_company_valuation", "fund_nav"),
}


def expand_downstream(selection: Collection[str]) -> set[str]:
    """Return the selected models and all of their direct and transitive dependents."""
    if unknown := set(selection) - set(MODEL_PARENTS):
        raise ValueError(f"There is no model named {', '.join(sorted(unknown))}")
    expanded = set(selection)
    for name, parents in MODEL_PARENTS.items():
        if not expanded.isdisjoint(parents):
            expanded.add(name)
    return expanded


def get_stored_inputs(name: str) -> set[str]:
    """Return the stored models that a model depends on, resolving intermediate views recursively."""
    stored_parents = {
        parent for parent in MODEL_PARENTS[name] if parent in STORED_MODELS
    }
    return stored_parents.union(
        *[
            get_stored_inputs(parent)
            for parent in MODEL_PARENTS[name]
            if parent in LAYERS["intermediate"]
        ]
    )
