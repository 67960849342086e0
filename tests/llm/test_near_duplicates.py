"""Test near-duplicate groups against brute-force pairwise comparison, and check min-max signature statistics."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from navforge.llm import queries, specs
from navforge.llm.min_max_hash import (
    SimilarityConfig,
    compute_band_keys,
    compute_signatures,
)
from navforge.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import assert_matches_spec
from tests.llm.prose import generate_words

DOCS_SCHEMA = "doc_id long, text string"


def brute_force_clusters(texts: list[str | None], shingle_size: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            min_id, max_id = sorted((components[a], components[b]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in enumerate(components)
    ]


def generate_corpus(shingle_size: int) -> list[str | None]:
    """Generate near-threshold variants, a transitive chain, exact duplicates, texts sharing a passage, and edge cases."""
    rng = Random(15)

    def replace_random_words(words: list[str], num_edits: int) -> list[str]:
        positions = rng.sample(range(len(words)), num_edits)
        return [
            f"x{rng.random()}" if pos in positions else word
            for pos, word in enumerate(words)
        ]

    base = generate_words(rng, 30 * shingle_size)
    chain = [generate_words(rng, 30 * shingle_size)]
    passage = generate_words(rng, 60)
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2))
    word_lists = (
        [replace_random_words(base, rng.randint(1, 4)) for _ in range(150)]
        + chain
        + [generate_words(rng, 20)] * 100
    )
    word_lists += [passage + generate_words(rng, rng.randint(3, 25)) for _ in range(60)]
    word_lists += [
        [f"w{pos}" for pos in range(num_shingles + shingle_size - 1)]
        for num_shingles in (4, 5, 79, 100)
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        None,
        None,
        "",
        " \t",
        "One",
        "\vONE\r\n",
        "É",
        "é",
        "a\u00a0b",
        "a b",
        "a\x1cb",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("size", "part_shingles"), [(2, 2_000), (5, 250_000)])
def test_groups_match_brute_force(spark, size, part_shingles):
    texts = generate_corpus(size)
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)
    groups_df = find_near_duplicate_groups(
        docs_df, SimilarityConfig(shingle_words=size), part_shingles
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_clusters(texts, size)


@pytest.mark.parametrize("max_broadcast_words", [0, 100])
def test_deduplicates_edge_case_rows(spark, monkeypatch, max_broadcast_words):
    monkeypatch.setattr(
        "navforge.llm.id_bitmap.MAX_BROADCAST_WORDS", max_broadcast_words
    )
    long_text = " ".join(f"w{pos}" for pos in range(300_000))
    same_prefix_text = " ".join(
        f"{'wv'[pos // 150_000]}{pos}" for pos in range(300_000)
    )
    expected_rows = [(1, long_text), (3, same_prefix_text), (6, None), (7, None)] + [
        (4, "same"),
        (None, "same"),
    ] * 2
    docs_df = spark.createDataFrame(
        [*expected_rows, (2, f"{long_text} more"), (5, "SAME"), (5, "SAME")],
        DOCS_SCHEMA,
    )
    result_df = drop_near_duplicates(
        docs_df.selectExpr("*", "false AS kept", "0 AS bucket")
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, False, 0) for row in expected_rows
    )


def test_empty_table(spark):
    assert (
        find_near_duplicate_groups(spark.createDataFrame([], DOCS_SCHEMA)).collect()
        == []
    )


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    config, num_trials = SimilarityConfig(), 4_000
    shingle_hashes = np.random.default_rng(16).integers(
        2**64, size=(num_trials, 5), dtype=np.uint64
    )
    full_sigs, subset_sigs = (
        compute_signatures(list(shingle_hashes[:, :size]), config.permutations)
        for size in (5, 4)
    )
    jaccard_estimates = (full_sigs == subset_sigs).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert jaccard_estimates.var() < 0.9 * 0.8 * 0.2 / full_sigs.shape[1]

    band_matches = compute_band_keys(full_sigs, config.band_size) == compute_band_keys(
        subset_sigs, config.band_size
    )
    assert (
        band_matches.mean() == pytest.approx(0.8**config.band_size, abs=0.005)
        and band_matches.any(axis=1).all()
    )


def test_sample_documents_match_sql(spark, sample_dir):
    assert_matches_spec(
        queries.duplicate_groups(spark, sample_dir), specs.DUPLICATE_GROUPS, sample_dir
    )
