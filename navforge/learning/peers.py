"""Fund peer groups from k-means clustering on the sector allocation of their holdings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from navforge.functions import money
from navforge.operators.joins import lookup_join
from navforge.operators.ranking import number_slices, sort_into_slices
from navforge.sources.scratch import materialize, create_scratch_folder

NUM_PEER_GROUPS = 8
SEED = 17


def compute_sector_shares(
    valuations: DataFrame, company_sectors: DataFrame
) -> DataFrame:
    """Return one row per fund and sector, with the ``amount`` summed over all dates and its ``share`` of the fund."""
    holdings = valuations.filter(F.col("valuation_amount") > 0).select(
        "fund_name", "company_id", "valuation_amount"
    )
    classified = lookup_join(holdings, company_sectors.dropna(), ["company_id"])
    amounts = materialize(
        classified.groupBy("fund_name", "sector").agg(
            F.try_sum("valuation_amount").alias("amount")
        )
    )
    totals = amounts.groupBy("fund_name").agg(
        F.try_sum("amount").cast("double").alias("_whole")
    )
    return (
        lookup_join(amounts, totals, ["fund_name"])
        .withColumn("share", F.expr("amount / _whole"))
        .drop("_whole")
    )


def assign_peer_groups(
    shares: DataFrame, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Return each fund's main sector, peer group, and Euclidean distance to the group centroid over all sectors."""
    assignments = materialize(_cluster_funds(shares, num_groups))
    clustered_shares = lookup_join(shares, assignments, ["fund_name"])
    share_sums = clustered_shares.groupBy("peer_group", "sector").agg(
        F.sum("share").alias("_sum")
    )
    centroids = materialize(
        lookup_join(
            share_sums, assignments.groupBy("peer_group").count(), ["peer_group"]
        ).select("peer_group", "sector", F.expr("_sum / count").alias("mean"))
    )
    centroid_stats = centroids.groupBy("peer_group").agg(
        F.sum(F.pow("mean", 2)).alias("_all"), F.count("*").alias("_sectors")
    )
    fund_stats = (
        lookup_join(clustered_shares, centroids, ["peer_group", "sector"])
        .groupBy("fund_name", "peer_group")
        .agg(
            F.min(F.struct(money.negate("amount"), "sector", "share")).alias("main"),
            F.sum(F.pow(F.col("share") - F.col("mean"), 2)).alias("_gaps"),
            F.sum(F.pow("mean", 2)).alias("_covered"),
            F.count("*").alias("_held"),
        )
    )
    # A sector that the fund does not hold has share 0, so it contributes the squared centroid value.
    unheld_sq_distance = F.when(
        F.col("_held") < F.col("_sectors"), F.abs(F.col("_all") - F.col("_covered"))
    ).otherwise(0.0)
    return lookup_join(fund_stats, centroid_stats, ["peer_group"]).select(
        "fund_name",
        F.col("main.sector").alias("main_sector"),
        F.col("main.share").alias("main_share"),
        "peer_group",
        F.sqrt(F.col("_gaps") + unheld_sq_distance).alias("distance"),
    )


def _cluster_funds(shares: DataFrame, num_groups: int) -> DataFrame:
    sector_index = number_slices(
        sort_into_slices(shares.select("sector").distinct(), ["sector"]), []
    )
    num_sectors = sector_index.count()
    if not num_sectors:
        return shares.select("fund_name", F.lit(0).alias("peer_group"))
    # Round so that equal allocations produce identical vectors regardless of fund size.
    entry = F.struct(
        (F.col("position") - 1).cast("int").alias("axis"),
        F.round("share", 9).alias("share"),
    )
    entries = F.sort_array(F.collect_list(entry))
    sparse_vector = F.struct(
        F.lit(0).cast("byte").alias("type"),
        F.lit(num_sectors).alias("size"),
        entries["axis"].alias("indices"),
        entries["share"].alias("values"),
    )
    # No SQL function builds a sparse vector, so write its Parquet representation and read it back as VectorUDT.
    spark = shares.sparkSession
    path = f"{create_scratch_folder(spark)}/profiles"
    indexed_shares = lookup_join(shares.fillna(0, "share"), sector_index, ["sector"])
    indexed_shares.groupBy("fund_name").agg(
        sparse_vector.alias("features")
    ).write.parquet(path)
    profiles = spark.read.schema(
        StructType().add("fund_name", "string").add("features", VectorUDT())
    ).parquet(path)
    model = KMeans(
        k=num_groups, seed=SEED, maxIter=30, tol=2e-3, predictionCol="peer_group"
    ).fit(profiles)
    return model.transform(profiles).select("fund_name", "peer_group")
