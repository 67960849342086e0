"""Exact top-k maximum inner product search over sharded vectors, using a ball tree per shard.

Vectors are hash-partitioned by ID into shards, and queries into blocks, so heavily duplicated vectors do not cause
skew. Each task searches one shard for one block of queries (a tile). Shards are processed in waves of increasing
size, and each query's current k-th best score is carried into the next wave as a threshold, which allows pruning from
the root node. Only the final wave's result is retained on disk.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from navforge.llm.ball_tree import NO_SCORE, TopKSearch, build_tree
from navforge.llm.storage import eager_shuffle_cleanup
from navforge.sources.scratch import ScratchSpace, materialize

MATCH_SCHEMA = "query_id long, vec_id long, score long"
WAVE_GROWTH_FACTOR = 8


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        double_value = value.cast("double")
        return F.when(F.abs(double_value) < float("inf"), F.floor(double_value * scale))

    return F.transform(vector, quantize_component)


def top_k_inner_product_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    leaf_size: int = 64,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` vectors, or all if there are fewer.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are ignored. A query never
    matches the vector with its own ID, and ties are broken by ascending ID. Rows with a null ID, vector or component
    are dropped. Rows are deduplicated by ID, keeping the lexicographically smallest vector. Short and empty vectors
    are zero-padded. The result is empty if either input is empty. Scores must fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    search_fn = _make_tile_searcher(k, leaf_size)
    with eager_shuffle_cleanup(vectors.sparkSession), ScratchSpace(
        vectors.sparkSession
    ) as scratch:
        vectors, num_shards = _assign_partitions(
            scratch.store(_clean_vectors(vectors)), shard_rows
        )
        queries, num_blocks = _assign_partitions(
            scratch.store(_clean_vectors(queries)), block_rows
        )
        vectors, queries = vectors.toDF("vec_id", "vector", "shard"), queries.toDF(
            "query_id", "query", "block"
        )
        top_k = None
        for wave in _iter_shard_waves(num_shards):
            wave_vectors = vectors.filter(
                F.col("shard").between(wave[0], wave[-1])
            ).withColumn("block", _explode_range(range(num_blocks)))
            wave_queries = _with_score_thresholds(queries, top_k, k).withColumn(
                "shard", _explode_range(wave)
            )
            matches = (
                _group_by_tile(wave_vectors)
                .cogroup(_group_by_tile(wave_queries))
                .applyInArrow(search_fn, MATCH_SCHEMA)
            )
            materialize_fn = materialize if wave.stop == num_shards else scratch.store
            top_k = materialize_fn(
                _top_k_matches(
                    matches.unionByName(top_k.drop("rank")) if top_k else matches, k
                )
            )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: value.isNotNull())
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _assign_partitions(df: DataFrame, rows_per_partition: int) -> tuple[DataFrame, int]:
    """Add a hash partition ID column ``part``, and return the DataFrame along with the partition count."""
    num_partitions = max(1, ceil(df.count() / rows_per_partition))
    return (
        df.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions))),
        num_partitions,
    )


def _iter_shard_waves(num_shards: int) -> Iterator[range]:
    wave = range(1)
    while wave:
        yield wave
        wave = range(wave.stop, min(num_shards, wave.stop * WAVE_GROWTH_FACTOR))


def _with_score_thresholds(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add each query's current k-th best score as ``floor``, which is null until the query has k matches."""
    if top_k is None:
        return queries.withColumn("floor", F.lit(None).cast("long"))
    thresholds = top_k.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    return queries.join(thresholds, "query_id", "left")


def _group_by_tile(df: DataFrame) -> GroupedData:
    # Tiles are small but CPU-intensive. An explicit partition count stops AQE from coalescing them by size.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _explode_range(values: range) -> Column:
    return F.explode(
        F.sequence(F.lit(values[0]).cast("long"), F.lit(values[-1]).cast("long"))
    )


def _make_tile_searcher(
    k: int, leaf_size: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.table(
                {
                    name: pa.array([], pa.int64())
                    for name in ("query_id", "vec_id", "score")
                }
            )
        vectors, queries = _to_matrices(
            shard["vector"].combine_chunks(), block["query"].combine_chunks()
        )
        query_ids = block["query_id"].to_numpy()
        thresholds = block["floor"].fill_null(NO_SCORE).to_numpy()
        search = TopKSearch(
            shard["vec_id"].to_numpy(), vectors, query_ids, queries, thresholds, k
        )
        search.run(build_tree(vectors, np.arange(len(vectors)), leaf_size))
        match_indices = np.nonzero(search.scores != NO_SCORE)
        return pa.table(
            {
                "query_id": query_ids[match_indices[0]],
                "vec_id": search.neighbours[match_indices],
                "score": search.scores[match_indices],
            }
        )

    return search_tile


def _to_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert integer list columns to matrices, zero-padded to the same width."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    positions = np.arange(max(length.max() for length in lengths))
    matrices = [np.zeros((len(column), len(positions)), np.int64) for column in columns]
    for matrix, column, length in zip(matrices, columns, lengths):
        matrix[positions < length[:, None]] = column.flatten().to_numpy()
    return matrices
