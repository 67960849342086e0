"""Look-through analysis of the investor's exposure to the funds' underlying companies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.models.dimensions import get_latest_company_attributes
from navforge.operators.dedup import top_n_per_key
from navforge.operators.graph import (
    count_shared_values,
    build_star_edges,
    with_connected_components,
)
from navforge.operators.joins import lookup_join, anti_join, union_by_name
from navforge.operators.ranking import rank_descending
from navforge.operators.temporal import cumulative_window
from navforge.policy import CATCH_ALL_NAME
from navforge.sources.scratch import materialize

ATTRIBUTES = ("sector", "region", "country")
GRAINS = (
    "total",
    "region",
    "region_country",
    "sector",
    "sector_region",
    "sector_region_country",
)


def build_exposure_cube(scaled_nav: DataFrame, stg_company: DataFrame) -> DataFrame:
    """Aggregate NAV per date by the companies' current sector and geography, with subtotals and exact counts.

    A company belongs to one cell per grain, so company counts are additive. Fund counts are not, so rows are
    repartitioned by date and fund and deduplicated at each grain before funds are counted.
    """
    holdings = scaled_nav.filter(F.col("company_nav").isNotNull()).select(
        "nav_date", "fund_name", "company_id", "company_nav"
    )
    companies = get_latest_company_attributes(stg_company, ATTRIBUTES)
    enriched = materialize(lookup_join(holdings, companies, ["company_id"], "left"))
    finest_grain = ["nav_date", *ATTRIBUTES]
    exploded_grains = F.inline(F.array(*map(_grain_key, GRAINS)))
    amounts = (
        enriched.groupBy(*finest_grain)
        .agg(
            F.try_sum("company_nav").alias("nav"),
            F.count_distinct("company_id").alias("companies"),
        )
        .select("nav_date", exploded_grains, "nav", "companies")
    )
    cell_key = ["nav_date", "grain", *ATTRIBUTES]
    fund_counts = (
        enriched.select(*finest_grain, "fund_name")
        .distinct()
        .repartition("nav_date", "fund_name")
        .select("nav_date", exploded_grains, "fund_name")
        .distinct()
        .groupBy(*cell_key)
        .agg(F.count("*").alias("funds"))
    )
    totals = [F.try_sum(name).alias(name) for name in ("nav", "funds", "companies")]
    return union_by_name([amounts, fund_counts]).groupBy(*cell_key).agg(*totals)


def compute_lookthrough_exposure(scaled_nav: DataFrame) -> DataFrame:
    """Compute the total exposure to each company across funds, ranked within each date."""
    totals = (
        scaled_nav.filter(F.col("company_nav").isNotNull())
        .groupBy("company_id", "nav_date")
        .agg(
            F.count("*").alias("funds"),
            F.try_sum("company_nav").alias("total_nav"),
            F.min(F.struct(money.negate("company_nav"), "fund_name"))[
                "fund_name"
            ].alias("largest_fund"),
        )
    )
    ranked = rank_descending(totals, ["nav_date"], "total_nav", ["company_id"])
    return ranked.select(*totals.columns, F.col("rank").alias("exposure_rank"))


def rank_top_holdings(valuations: DataFrame, count: int = 10) -> DataFrame:
    """Return the top holdings per fund and date, with their weights and the portfolio's Herfindahl concentration."""
    portfolio_key = ["fund_name", "valuation_date"]
    amount = F.col("valuation_amount")
    portfolio_total = F.col("_whole")
    holdings = valuations.filter(F.col("valuation_date").isNotNull() & (amount > 0))
    totals = holdings.groupBy(*portfolio_key).agg(
        F.try_sum(amount).cast("double").alias("_whole"),
        F.count("*").alias("holdings"),
        F.sum(F.pow(amount, 2)).alias("_squares"),
    )
    top_holdings = top_n_per_key(
        holdings, portfolio_key, [amount.desc(), "company_id"], count, "holding_rank"
    ).withColumn(
        "_through",
        money.exact_sum(amount, cumulative_window(portfolio_key, "holding_rank")),
    )
    return top_holdings.join(totals, portfolio_key).select(
        *portfolio_key,
        "holding_rank",
        "company_id",
        amount,
        (amount / portfolio_total).alias("weight"),
        (F.col("_through") / portfolio_total).alias("cumulative_weight"),
        "holdings",
        (F.col("_squares") / (portfolio_total * portfolio_total)).alias(
            "concentration"
        ),
    )


def exclude_catch_all_holdings(
    holdings: DataFrame, dim_company: DataFrame
) -> DataFrame:
    """Drop catch-all holdings, which would otherwise link unrelated funds."""
    return anti_join(
        holdings,
        dim_company.filter(F.col("company_name") == CATCH_ALL_NAME),
        ["company_id"],
    )


def compute_fund_overlap(holdings: DataFrame) -> DataFrame:
    """Return each pair of funds with a company in common, and the Jaccard similarity of their holdings."""
    holdings = materialize(holdings)
    pairs = count_shared_values(holdings, "fund_name", "company_id").toDF(
        "fund_a", "fund_b", "shared"
    )
    company_counts = holdings.groupBy("fund_name").count()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            company_counts.toDF(f"fund_{side}", f"companies_{side}"),
            [f"fund_{side}"],
        )
    return pairs.withColumn(
        "similarity", F.expr("shared / (companies_a + companies_b - shared)")
    )


def find_coinvestment_groups(holdings: DataFrame, funds: DataFrame) -> DataFrame:
    """Assign each fund to its connected component in the graph of funds linked by shared companies."""
    holdings = materialize(holdings)
    edges = build_star_edges(holdings, "fund_name", "company_id")
    components = with_connected_components(
        funds.select("fund_name").distinct(), "fund_name", edges, "group_name"
    )
    # All funds holding a company are in the same component, so count it once, under the smallest fund name.
    company_counts = (
        holdings.groupBy("company_id")
        .agg(F.min("fund_name").alias("fund_name"))
        .groupBy("fund_name")
        .count()
    )
    count_exprs = [
        F.count("*").alias("group_funds"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("group_companies"),
    ]
    group_sizes = (
        components.join(company_counts, "fund_name", "left")
        .groupBy("group_name")
        .agg(*count_exprs)
    )
    return lookup_join(components, group_sizes, ["group_name"])


def _grain_key(grain: str) -> Column:
    """Return a struct of the grain name and all attributes, with those outside the grain set to null."""
    attribute_cols = [
        F.when(F.lit(name in grain.split("_")), F.col(name)).alias(name)
        for name in ATTRIBUTES
    ]
    return F.struct(F.lit(grain).alias("grain"), *attribute_cols)
