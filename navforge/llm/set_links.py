"""Exact Jaccard similarity join between the resident and visitor documents of each group, at any group size.

Both sides are hash-partitioned into parts of bounded size, and each task compares one pair of parts (a tile). It
emits only enough edges to preserve the connected components, rather than all similar pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.llm.batches import lengths_to_offsets
from navforge.operators.joins import lookup_join

TILE_KEY = ("host", "resident_part", "visitor_part")
# Added to each document's shingle count to limit how many tiny documents fit in one part.
DOCUMENT_OVERHEAD = 100


def find_verified_edges(
    memberships: DataFrame,
    shingle_sets: DataFrame,
    threshold_pct: int,
    shingles_per_part: int,
) -> DataFrame:
    """Return ``(visitor, resident)`` edges that connect each visitor to all similar residents of the same host.

    ``memberships`` has columns ``(host, doc_id, is_resident)`` and ``shingle_sets`` has ``(doc_id, size, shingles)``.
    """
    with_sizes = lookup_join(
        memberships, shingle_sets.select("doc_id", "size"), ["doc_id"]
    )
    is_resident = F.col("is_resident")
    weight = (F.col("size") + DOCUMENT_OVERHEAD) / shingles_per_part
    part_counts = with_sizes.groupBy("host").agg(
        F.least(
            F.ceil(F.sum(F.when(is_resident, weight))), F.count_if(is_resident)
        ).alias("resident_parts"),
        F.least(
            F.ceil(F.sum(F.when(~is_resident, weight))), F.count_if(~is_resident)
        ).alias("visitor_parts"),
    )
    part_counts = part_counts.filter(
        (F.col("resident_parts") > 0) & (F.col("visitor_parts") > 0)
    )
    part_id = F.pmod(
        F.xxhash64("doc_id"),
        F.when(is_resident, F.col("resident_parts")).otherwise(F.col("visitor_parts")),
    )
    num_other_parts = F.when(is_resident, F.col("visitor_parts")).otherwise(
        F.col("resident_parts")
    )
    tile_assignments = (
        lookup_join(memberships, part_counts, ["host"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_other_parts - 1)))
        .select(
            "host",
            F.when(is_resident, part_id)
            .otherwise(F.col("other"))
            .alias("resident_part"),
            F.when(is_resident, F.col("other"))
            .otherwise(part_id)
            .alias("visitor_part"),
            "doc_id",
            "is_resident",
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sides = tile.filter(pc.invert(tile["is_resident"])), tile.filter(
            tile["is_resident"]
        )
        edges = np.array(
            list(_iter_spanning_edges(*sides, threshold_pct)), np.int64
        ).reshape(-1, 2)
        return pa.table({"visitor": edges[:, 0], "resident": edges[:, 1]})

    # Tiles are small but CPU-intensive. An explicit partition count stops AQE from coalescing them by size.
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tiled_docs = lookup_join(
        tile_assignments, shingle_sets.select("doc_id", "shingles"), ["doc_id"]
    ).repartition(num_partitions, *TILE_KEY)
    return tiled_docs.groupBy(*TILE_KEY).applyInArrow(
        find_tile_edges, "visitor long, resident long"
    )


def _iter_spanning_edges(
    visitors: pa.Table, residents: pa.Table, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """For each visitor, yield one edge to every cluster containing a similar resident, then merge those clusters."""
    if not visitors.num_rows or not residents.num_rows:
        return
    resident_ids = residents["doc_id"].to_numpy()
    resident_sets = residents["shingles"].combine_chunks()
    sizes = resident_sets.value_lengths().to_numpy().astype(np.int64)
    starts = lengths_to_offsets(sizes)[:-1]
    unique_shingles, shingle_codes = np.unique(
        resident_sets.flatten().to_numpy(), return_inverse=True
    )
    cluster_ids = np.arange(len(sizes))
    for visitor_id, visitor_set in zip(
        visitors["doc_id"].to_pylist(), visitors["shingles"].to_numpy()
    ):
        positions = np.minimum(
            np.searchsorted(unique_shingles, visitor_set), len(unique_shingles) - 1
        )
        visitor_mask = np.zeros(len(unique_shingles), np.uint8)
        visitor_mask[positions[unique_shingles[positions] == visitor_set]] = 1
        intersection_sizes = np.add.reduceat(
            visitor_mask[shingle_codes], starts, dtype=np.int64
        )
        is_similar = 100 * intersection_sizes >= threshold_pct * (
            sizes + len(visitor_set) - intersection_sizes
        )
        match_indices = np.flatnonzero(is_similar & (resident_ids != visitor_id))
        if match_indices.size:
            matched_clusters, first_indices = np.unique(
                cluster_ids[match_indices], return_index=True
            )
            yield from (
                (visitor_id, resident_id)
                for resident_id in resident_ids[match_indices[first_indices]].tolist()
            )
            if len(matched_clusters) > 1:
                cluster_ids[np.isin(cluster_ids, matched_clusters)] = matched_clusters[
                    0
                ]
