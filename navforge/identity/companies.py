"""Assign master ids to companies whose records were split by renames or id changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.functions.text import name_key
from navforge.operators.graph import build_star_edges, with_connected_components
from navforge.operators.joins import lookup_join
from navforge.sources.scratch import materialize


def build_identity_clusters(dim_company: DataFrame) -> DataFrame:
    """Map each company id to the smallest id transitively linked to it by shared names, with the cluster's size."""
    name_keys = materialize(
        dim_company.select(
            "company_id", F.nullif(name_key("company_name"), F.lit("")).alias("key")
        )
    )
    edges = build_star_edges(name_keys.dropna(), "company_id", "key")
    clustered = with_connected_components(name_keys, "company_id", edges, "master_id")
    cluster_sizes = clustered.groupBy("master_id").agg(
        F.count_distinct("company_id").alias("cluster_ids"),
        F.count_distinct("key").alias("cluster_names"),
    )
    return lookup_join(
        clustered.select("company_id", "master_id").distinct(),
        cluster_sizes,
        ["master_id"],
    )
