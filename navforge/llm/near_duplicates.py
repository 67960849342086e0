"""Near-duplicate detection: min-max hash LSH generates candidates, which are verified on full shingle sets.

1. Compute a sketch of every document in one scan. Documents with identical shingle sets are linked to the one with
   the lowest id, and only that representative is processed further.
2. Documents that share an LSH bucket are candidates. Shingle sets are stored for candidates only.
3. Compare each candidate with its leader, the most central document in its buckets. A leader and its verified
   followers are already connected, so a large cluster of near duplicates costs one comparison per member.
4. Compare the remaining pairs that share a bucket, in tiles of bounded size. Bucket sizes are not capped.
5. Compute distributed connected components over the edges, then release the stored sketches and shingle sets.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.llm.batches import batch_udf
from navforge.llm.id_bitmap import id_bitmap, filter_in_bitmap, filter_not_in_bitmap
from navforge.llm.min_max_hash import (
    SimilarityConfig,
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from navforge.llm.set_links import find_verified_edges
from navforge.llm.storage import eager_shuffle_cleanup
from navforge.operators.graph import with_connected_components
from navforge.operators.joins import lookup_join, union_by_name
from navforge.sources.scratch import ScratchSpace, materialize

SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"
SHINGLES_PER_PARTITION = 250_000


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    shingles_per_partition: int = SHINGLES_PER_PARTITION,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each input row with an integer ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in a connected component of similar texts, and that document is kept. Texts
    are shingled without truncation, and the similarity threshold is inclusive. Null texts and texts without words
    match nothing. Rows with a null id also match nothing; they are kept and have a null component. Rows that share an
    id are treated as one document, which can match on any of their texts. Other columns are ignored, and empty input
    gives empty output. ``shingles_per_partition`` controls task size and does not affect the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    with eager_shuffle_cleanup(docs.sparkSession), ScratchSpace(
        docs.sparkSession
    ) as scratch:
        sketches = scratch.store(_compute_sketches(docs, similarity))
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        representatives = valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first")
        )
        exact_edges = lookup_join(
            valid_sketches, representatives, ["fingerprint"]
        ).select("doc_id", "first")
        bucket_members = scratch.store(_find_shared_buckets(valid_sketches))
        edge_dfs = [
            exact_edges,
            *_find_near_duplicate_edges(
                docs, bucket_members, similarity, shingles_per_partition, scratch
            ),
        ]
        edges = union_by_name(edge_df.toDF("a", "b") for edge_df in edge_dfs)
        components = with_connected_components(
            sketches.select("doc_id", "n_shingles"), "doc_id", edges, "component_id"
        )
        return materialize(
            components.withColumn(
                "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns."""
    duplicates = find_near_duplicate_groups(docs, similarity).filter(~F.col("kept"))
    return filter_not_in_bitmap(docs, materialize(id_bitmap(duplicates)))


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
        buckets = compute_band_keys(
            compute_signatures(shingle_sets, similarity.permutations),
            similarity.band_size,
        )
        columns = (
            pa.array(map(len, shingle_sets)),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets)),
            _to_list_array(list(buckets)),
        )
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "buckets"]
        )

    return docs.select(
        "doc_id", batch_udf(sketch_batch, SKETCH_SCHEMA)(F.col("text")).alias("sketch")
    ).select("doc_id", "sketch.*")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, crowd)`` for buckets with two or more distinct sets; ``crowd`` is the bucket size."""
    distinct_sketches = sketches.groupBy("fingerprint", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    bucket_members = distinct_sketches.select(
        F.explode("buckets").alias("bucket"), "doc_id"
    )
    bucket_sizes = (
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    return lookup_join(bucket_members, bucket_sizes, ["bucket"])


def _find_near_duplicate_edges(
    docs: DataFrame,
    bucket_members: DataFrame,
    similarity: SimilarityConfig,
    shingles_per_partition: int,
    scratch: ScratchSpace,
) -> list[DataFrame]:
    """Return the verified leader-follower edges and the verified edges among other documents that share a bucket."""
    shingle_udf = batch_udf(
        lambda texts: _to_list_array(
            compute_shingle_sets(texts, similarity.shingle_words)
        ),
        "array<long>",
    )
    candidates = scratch.store(_assign_leaders(bucket_members))
    candidate_docs = filter_in_bitmap(docs, scratch.store(id_bitmap(candidates)))
    shingle_sets = candidate_docs.select(
        "doc_id", shingle_udf(F.col("text")).alias("shingles")
    )
    shingle_sets = scratch.store(shingle_sets.withColumn("size", F.size("shingles")))

    def verify_candidates(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
        sides = (
            df.toDF("host", "doc_id").distinct() for df in (build_side, probe_side)
        )
        assignments = union_by_name(
            df.withColumn("is_resident", F.lit(is_build))
            for df, is_build in zip(sides, (True, False))
        )
        return scratch.store(
            find_verified_edges(
                scratch.store(assignments),
                shingle_sets,
                similarity.percent,
                shingles_per_partition,
            )
        )

    followers = candidates.filter(F.col("doc_id") != F.col("leader"))
    leader_edges = verify_candidates(
        followers.select("leader", "leader"), followers.select("leader", "doc_id")
    )

    # A leader and its verified followers form one group ("circle"). Unmatched followers are grouped by largest bucket.
    is_unmatched = F.col("resident").isNull() & (F.col("doc_id") != F.col("leader"))
    group_id = F.when(is_unmatched, F.col("home")).otherwise(F.col("leader"))
    group_key = F.struct(is_unmatched.alias("is_loose"), group_id.alias("id")).alias(
        "circle"
    )
    doc_groups = candidates.join(
        leader_edges, F.col("doc_id") == F.col("visitor"), "left"
    ).select("doc_id", group_key)
    grouped_members = bucket_members.join(doc_groups, "doc_id")
    bucket_groups = grouped_members.select(
        "bucket", F.col("circle").alias("host")
    ).distinct()
    # Groups that share a bucket need comparing in one direction only. An unmatched group is also compared with itself.
    needs_comparison = (F.col("host") < F.col("circle")) | (
        (F.col("host") == F.col("circle")) & F.col("circle.is_loose")
    )
    probes = lookup_join(grouped_members, bucket_groups, ["bucket"]).filter(
        needs_comparison
    )
    return [
        leader_edges,
        verify_candidates(
            doc_groups.select("circle", "doc_id"), probes.select("host", "doc_id")
        ),
    ]


def _assign_leaders(bucket_members: DataFrame) -> DataFrame:
    """Return ``(doc_id, home, leader)``: each document's largest bucket and the most central document in its buckets."""
    centrality = bucket_members.groupBy("doc_id").agg(
        F.sum("crowd").alias("centrality")
    )
    most_central = F.max(F.struct("centrality", "doc_id")).alias("top")
    bucket_leaders = (
        bucket_members.join(centrality, "doc_id").groupBy("bucket").agg(most_central)
    )
    return (
        lookup_join(bucket_members, bucket_leaders, ["bucket"])
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("crowd", "bucket"))["bucket"].alias("home"),
            F.max("top")["doc_id"].alias("leader"),
        )
    )


def _to_list_array(hashes: list[np.ndarray]) -> pa.Array:
    return pa.array([row.view(np.int64) for row in hashes], pa.list_(pa.int64()))
