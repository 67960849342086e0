"""Graph construction from shared attribute values, and connected components.

Components are computed by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The edge count never grows, and in practice the number of iterations is logarithmic
in the longest path. Each step is an aggregation and a join, so no task has to hold all the neighbors of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.operators.joins import lookup_join
from navforge.sources.scratch import ScratchSpace


def build_star_edges(df: DataFrame, node_col: str, link_col: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes sharing a value of ``link_col``.

    Each node is linked to the smallest node in its group, so the edge count is linear rather than quadratic.
    """
    hubs_df = df.groupBy(link_col).agg(
        F.min(node_col).alias("b"), F.count("*").alias("_members")
    )
    shared_hubs_df = hubs_df.filter(F.col("_members") > 1).select(link_col, "b")
    return lookup_join(df, shared_hubs_df, [link_col]).select(
        F.col(node_col).alias("a"), "b"
    )


def count_shared_values(
    df: DataFrame, node_col: str, link_col: str, tile_size: int = 500
) -> DataFrame:
    """Count the ``link_col`` values ``shared`` by each node pair ``a`` < ``b`` that has at least one in common.

    Use this only when the pairs themselves are the required output. Each value's nodes are hashed into blocks and
    joined block by block, so even a heavily skewed value is processed in tiles of limited size.
    """
    counts_df = df.groupBy(link_col).count().filter(F.col("count") > 1)
    num_blocks = F.ceil(F.col("count") / tile_size)
    tiled_df = lookup_join(df, counts_df, [link_col]).select(
        link_col,
        node_col,
        F.pmod(F.xxhash64(node_col), num_blocks).alias("_own"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("_other"),
    )
    # Tiles are small but produce many pairs. An explicit partition count stops AQE from coalescing them by size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_df = tiled_df.toDF(link_col, "a", "_row", "_column").repartition(
        num_partitions, link_col, "_row", "_column"
    )
    right_df = tiled_df.toDF(link_col, "b", "_column", "_row")
    pairs_df = left_df.join(right_df, [link_col, "_row", "_column"]).filter(
        F.col("a") < F.col("b")
    )
    return pairs_df.groupBy("a", "b").agg(F.count("*").alias("shared"))


def with_connected_components(
    df: DataFrame, node_col: str, edges_df: DataFrame, component_col: str
) -> DataFrame:
    """Add ``component_col``: the smallest node reachable from ``node_col`` through the edges ``(a, b)``."""
    roots_df = _find_component_roots(edges_df).select(
        F.col("child").alias(node_col), F.col("parent").alias(component_col)
    )
    return lookup_join(df, roots_df, [node_col], "left").withColumn(
        component_col, F.coalesce(component_col, node_col)
    )


def _find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Return one row per non-root node, with the root (the smallest node in its component) as its parent."""
    links_df = edges_df.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    scratch = ScratchSpace(edges_df.sparkSession)
    links_df = scratch.store(links_df.distinct())
    while True:
        previous_scratch = scratch
        scratch = ScratchSpace(edges_df.sparkSession)
        updated_df = _small_star(_large_star(links_df))
        updated_df = scratch.store(
            updated_df.groupBy("child", "parent").agg(F.bool_or("moved").alias("moved"))
        )
        previous_scratch.release()
        links_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return links_df


def _get_min_parents(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Relink each child to the smallest parent of its parent, if there is one."""
    grandparents_df = _get_min_parents(links_df).withColumnRenamed("child", "parent")
    return lookup_join(links_df, grandparents_df, ["parent"], "left").select(
        "child",
        F.coalesce("lowest", "parent").alias("parent"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(links_df: DataFrame) -> DataFrame:
    """Link each child, and all of its other parents, to the child's smallest parent."""
    is_non_min_parent = F.col("parent") != F.col("lowest")
    return lookup_join(links_df, _get_min_parents(links_df), ["child"], "left").select(
        F.when(is_non_min_parent, F.col("parent"))
        .otherwise(F.col("child"))
        .alias("child"),
        F.col("lowest").alias("parent"),
        (F.col("moved") | is_non_min_parent).alias("moved"),
    )
