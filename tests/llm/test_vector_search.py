"""Test ball-tree search against brute-force pairwise scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from navforge.llm import queries, specs
from navforge.llm.ball_tree import NO_SCORE, TopKSearch, build_tree
from navforge.llm.vector_search import quantize, top_k_inner_product_search
from tests.compare import assert_matches_spec

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    vectors: dict[int, list[int]], query_ids: list[int], k: int
) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        top_ids = sorted(
            (vec_id for vec_id in vectors if vec_id != query_id),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return sorted(rows)


def test_sharded_search_matches_brute_force_with_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(6)
    vectors = dict(enumerate(rng.integers(-2, 3, (300, 4)).tolist(), -20))
    vectors |= {vec_id: [2, 2, 1, 0] for vec_id in range(300, 450)}
    vectors |= {450: [], 455: [0, 0, 0, 0], 460: [3], 465: [1] * 5_000}
    vectors |= {470: [0, 0, 0, 2**30 + 1], 475: [0, 0, 0, 2**30 + 3]}
    invalid_rows = [
        (500, None),
        (505, [1, None, 1, 1]),
        (None, [9, 9, 9, 9]),
        (300, [2, 2, 1, 0]),
        (460, [4]),
    ]
    vectors_df = spark.createDataFrame(
        [*vectors.items(), *invalid_rows], VECTORS_SCHEMA
    ).selectExpr("*", "0 AS shard", "0 AS score")

    result_df = top_k_inner_product_search(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        k=4,
        shard_rows=45,
        block_rows=40,
        leaf_size=4,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 5 == 0], 4
    )


def test_fewer_candidates_than_k_and_empty_tables(spark):
    vectors_df = spark.createDataFrame([(1, [1]), (2, [-5])], VECTORS_SCHEMA)
    assert sorted(
        map(tuple, top_k_inner_product_search(vectors_df, vectors_df, k=5).collect())
    ) == [(1, 1, 2, -5), (2, 1, 1, -5)]
    assert (
        top_k_inner_product_search(vectors_df.limit(0), vectors_df, k=5).collect() == []
    )
    assert (
        top_k_inner_product_search(vectors_df, vectors_df.limit(0), k=5).collect() == []
    )


def test_intermediate_outputs_are_removed_from_scratch_dir(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "navforge.sources.scratch.shared_folder", lambda session: str(tmp_path)
    )
    vectors = {vec_id: [vec_id, 1] for vec_id in range(12)}
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)

    result_df = top_k_inner_product_search(vectors_df, vectors_df, k=2, shard_rows=4)
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        vectors, list(vectors), 2
    )


def test_bounds_prune_clustered_vectors_and_score_threshold_prunes_more():
    rng = np.random.default_rng(7)
    vectors = np.repeat(rng.integers(-200, 200, (32, 16)), 128, axis=0) + rng.integers(
        -5, 5, (4096, 16)
    )
    ids = np.arange(4096)
    tree = build_tree(vectors, np.arange(4096), 32)
    baseline_search, thresholded_search = (
        TopKSearch(ids, vectors, ids[::50], vectors[::50], np.full(82, min_score), 5)
        for min_score in (NO_SCORE, 300_000)
    )
    baseline_search.run(tree)
    thresholded_search.run(tree)
    assert (
        thresholded_search.pairs_scored < baseline_search.pairs_scored < 0.4 * 82 * 4096
    )


def test_raises_when_scores_overflow_int64():
    large_vectors = np.full((2, 2), 2**40)
    ids = np.arange(2)
    with pytest.raises(OverflowError):
        TopKSearch(ids, large_vectors, ids, large_vectors, np.full(2, NO_SCORE), 1)


def test_quantize_floors_values_and_nulls_non_finite_components(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, float("nan"), float("-inf"), None],)], "x array<float>"
    )
    assert df.select(quantize(F.col("x"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]


def test_sample_embeddings_match_sql(spark, sample_dir):
    assert_matches_spec(
        queries.nearest_embeddings(spark, sample_dir),
        specs.NEAREST_EMBEDDINGS,
        sample_dir,
    )
