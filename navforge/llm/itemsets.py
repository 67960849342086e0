"""Mine frequent itemsets of bounded size from token baskets of any width, without Python UDFs.

FP-growth has no limit on itemset size: it enumerates every subset of a basket that repeats often enough. It is
therefore used only for narrow baskets (normally all of them), while wide baskets are mined level-wise. No itemset is
missed, because a globally frequent itemset must reach its share of the support count in one of the two partitions
(Savasere et al., "An Efficient Algorithm for Mining Association Rules in Large Databases", 1995).
"""

from collections.abc import Iterator

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.operators.joins import lookup_join, semi_join, anti_join, union_by_name
from navforge.sources.scratch import ScratchSpace


def mine_candidate_itemsets(
    baskets: DataFrame,
    min_count: int,
    max_size: int,
    max_tree_depth: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return all itemsets of up to ``max_size`` sorted ``tokens`` found in the ``basket`` of at least ``min_count`` rows.

    If any basket has more than ``max_tree_depth`` tokens, itemsets with only half that support may also be returned.
    """
    baskets = scratch.store(baskets)
    is_wide = F.size("basket") > max_tree_depth
    narrow_count, wide_count = baskets.agg(
        F.count_if(~is_wide), F.count_if(is_wide)
    ).first()
    # An itemset below both of these thresholds occurs in fewer than min_count rows overall.
    min_count_wide = min(wide_count, min_count // 2) + 1
    min_count_narrow = min_count + 1 - min_count_wide

    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Subtract half a row so that rounding cannot push the threshold above the required count.
    min_support = min(1.0, (min_count_narrow - 0.5) / max(narrow_count, 1))
    model = FPGrowth(
        itemsCol="basket", minSupport=min_support, numPartitions=num_partitions
    ).fit(baskets.filter(~is_wide))
    narrow_itemsets = model.freqItemsets.filter(F.size("items") <= max_size).select(
        F.sort_array("items").alias("tokens")
    )
    if wide_count < min_count_wide:
        return narrow_itemsets
    return union_by_name(
        [
            narrow_itemsets,
            *_mine_levelwise(
                baskets.filter(is_wide), min_count_wide, max_size, scratch
            ),
        ]
    ).distinct()


def join_contained_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each row to every itemset whose ``tokens`` are a subset of its ``basket``.

    The itemsets act as an inverted index: each is keyed by one of its tokens, the ``anchor``, and is compared only
    with rows that contain that token.
    """
    probes = baskets.withColumn("anchor", F.explode("basket"))
    return lookup_join(probes, itemsets, ["anchor"]).filter(
        F.size(F.array_except("tokens", "basket")) == 0
    )


def filter_minimal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the rows whose sorted ``tokens`` are not a proper superset of another row's."""
    size = F.size("tokens")
    subset_masks = itemsets.filter(size > 1).withColumn(
        "mask", F.explode(F.sequence(F.lit(1), (2**size - 2).cast("int")))
    )
    subsets = subset_masks.withColumn(
        "part", F.filter("tokens", lambda _, i: F.bit_get("mask", i) == 1)
    )
    redundant = semi_join(
        subsets, itemsets.select(F.col("tokens").alias("part")), ["part"]
    )
    return anti_join(itemsets, redundant, ["tokens"])


def _mine_levelwise(
    baskets: DataFrame, min_count: int, max_size: int, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each size, extending the previous level's itemsets with a token that sorts later."""
    basket_counts = scratch.store(
        baskets.groupBy(F.sort_array("basket").alias("basket")).count()
    )
    candidates = basket_counts.withColumn("token", F.explode("basket")).withColumn(
        "tokens", F.array("token")
    )
    next_token = F.explode(F.filter("basket", lambda token: token > F.col("anchor")))
    for _ in range(max_size):
        support_counts = candidates.groupBy("tokens").agg(F.sum("count").alias("count"))
        frequent = scratch.store(
            support_counts.filter(F.col("count") >= min_count).select("tokens")
        )
        yield frequent
        matches = join_contained_itemsets(
            basket_counts, frequent.withColumn("anchor", F.element_at("tokens", -1))
        )
        candidates = matches.withColumn("token", next_token).withColumn(
            "tokens", F.array_append("tokens", F.col("token"))
        )
