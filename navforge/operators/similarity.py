"""An exact edit-distance similarity join that avoids a cross join.

Each string is split into segments. Two edits affect at most two segments, so a match contains all the others
unchanged, shifted by at most two positions. Each candidate is indexed under one signature per pair of omitted
segments, and each probe looks up the signatures its matches would have. A signature covers most of the string, so
a common word such as "Fund" does not group unrelated names together. When many strings do share a signature, they
can differ only in the omitted segments, so the search is repeated on those segments. There are no false negatives.

This extends the partition filter of Li et al., "Pass-Join" (2011), from one intact segment to all but two.
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.operators.joins import lookup_join, semi_join, anti_join, union_by_name
from navforge.sources.scratch import materialize

MAX_DISTANCE = 2
SEGMENTS = 10
# Above this many candidates per signature, another search pass is cheaper than comparing a probe with each one.
CROWDED_ABOVE = 500

_LEFT_OUT = list(combinations(range(SEGMENTS), 2))
_CHANGES = range(-MAX_DISTANCE, MAX_DISTANCE + 1)
# Length changes, in characters, that the edits can cause in the first and second omitted segments.
_GROWTHS = [
    (first, second)
    for first in _CHANGES
    for second in _CHANGES
    if abs(first) + abs(second) <= MAX_DISTANCE
]


def find_similar_pairs(
    probes_df: DataFrame, probe_col: str, candidates_df: DataFrame, candidate_col: str
) -> DataFrame:
    """Return all distinct probe-candidate pairs at most two edits apart, with their Levenshtein ``distance``."""
    probes_df = probes_df.select(probe_col).distinct()
    candidates_df = candidates_df.select(candidate_col).distinct()
    pairs = find_candidate_pairs(probes_df, candidates_df)
    for texts, hash_col in (
        (probes_df, "probe_hash"),
        (candidates_df, "candidate_hash"),
    ):
        pairs = lookup_join(
            pairs,
            texts.withColumn(hash_col, F.xxhash64(*texts.columns)).hint("merge"),
            [hash_col],
        )
    distance = F.levenshtein(probe_col, candidate_col, MAX_DISTANCE)
    return pairs.select(probe_col, candidate_col, distance.alias("distance")).filter(
        F.col("distance") >= 0
    )


def find_candidate_pairs(probes_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return the hash pairs of strings from two single-column DataFrames that share a signature and may match.

    Only hashes are shuffled, regardless of string length. A collision adds a pair to verify but never drops one.
    """
    probe_texts_df, candidate_texts_df = (
        texts.toDF("text").withColumns(
            {"hash": F.xxhash64("text"), "signature": F.lit(0)}
        )
        for texts in (probes_df, candidates_df)
    )
    pair_dfs = []
    while True:
        probe_sigs_df = _generate_signatures(probe_texts_df, _GROWTHS)
        candidate_sigs_df = _generate_signatures(candidate_texts_df, [(0, 0)])
        counts_df = (
            candidate_sigs_df.filter("is_divisible").groupBy("signature").count()
        )
        hot_sigs_df = materialize(counts_df.filter(F.col("count") > CROWDED_ABOVE))
        index_df = anti_join(candidate_sigs_df, hot_sigs_df, ["signature"]).select(
            "signature", F.col("hash").alias("candidate_hash")
        )
        # Spark estimates signature size from the input strings, hundreds of times too low, and would broadcast them.
        probe_hashes_df = probe_sigs_df.select(
            "signature", F.col("hash").alias("probe_hash")
        )
        pair_dfs.append(
            lookup_join(probe_hashes_df, index_df.hint("merge"), ["signature"])
        )
        if hot_sigs_df.isEmpty():
            return union_by_name(pair_dfs).drop("signature").distinct()
        probe_texts_df = materialize(
            semi_join(probe_sigs_df, hot_sigs_df, ["signature"])
        )
        candidate_texts_df = materialize(
            semi_join(candidate_sigs_df, probe_texts_df, ["signature"])
        )


def _generate_signatures(texts: DataFrame, growths: list[tuple[int, int]]) -> DataFrame:
    """Generate a signature per string, omitted segment pair and length change. The omitted segments become ``text``."""
    first = F.col("left_out")[0]
    second = F.col("left_out")[1]
    first_shift = F.col("growth")[0]
    total_shift = F.col("growth")[0] + F.col("growth")[1]
    length = F.col("length")

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * length / SEGMENTS).cast("int")

    offsets = [
        segment_start(first),
        segment_start(first + 1) + first_shift,
        segment_start(second) + first_shift,
        segment_start(second + 1) + total_shift,
    ]
    prefix, first_omitted, middle, second_omitted, suffix = (
        F.substring("text", start + 1, end - start)
        for start, end in pairwise([F.lit(0), *offsets, length + total_shift])
    )
    return (
        texts.withColumn("growth", _explode_pairs(growths))
        .withColumn("length", F.length("text") - total_shift)
        .withColumn("left_out", _explode_pairs(_LEFT_OUT))
        .select(
            "hash",
            F.xxhash64(
                "signature", length, first, second, prefix, middle, suffix
            ).alias("signature"),
            F.concat(first_omitted, second_omitted).alias("text"),
            (length > SEGMENTS).alias("is_divisible"),
        )
    )


def _explode_pairs(pairs: list[tuple[int, int]]) -> Column:
    return F.explode(F.expr(f"array({', '.join(f'array{pair}' for pair in pairs)})"))
