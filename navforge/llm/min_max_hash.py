"""Word shingling and min-max hash signatures (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity, and
the same holds for the maximum. Keeping both gives two signature values per hash evaluation. The two are sampled
without replacement, so their mean is unbiased and has lower variance than that of two minima.
"""

from dataclasses import dataclass
from itertools import pairwise
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from navforge.llm.batches import mix64, lengths_to_offsets

SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. Two texts are near-duplicates if their shingle sets have at least ``percent`` Jaccard similarity.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no band. It is far lower for more
    similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_size: int = 6
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_size) < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"{self} is out of range.")

    @property
    def permutations(self) -> int:
        """The number of permutations needed to meet ``miss_rate``. Half the bands use minima and half use maxima."""
        band_miss_rate = max(1 - (self.percent / 100) ** self.band_size, self.miss_rate)
        return ceil(log(self.miss_rate, band_miss_rate) / 2) * self.band_size


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words produces
    a single shingle of all its words, and a text with no words produces none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    word_offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
        encoded.indices.to_numpy()
    ]

    # ngram_hashes[n][i] is the hash of the n + 1 words starting at position i.
    ngram_hashes = [word_hashes]
    for extra_words in range(1, shingle_words):
        ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + word_hashes[extra_words:])
    shingle_sets = []
    for start, end in pairwise(word_offsets.tolist()):
        extra_words = max(min(shingle_words, end - start) - 1, 0)
        sorted_hashes = np.sort(ngram_hashes[extra_words][start : end - extra_words])
        shingle_sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return shingle_sets


def compute_signatures(
    shingle_sets: list[np.ndarray], num_permutations: int
) -> np.ndarray:
    """Return one signature per set: its minimum under each permutation of the 32-bit integers, then its maxima."""
    coefficients = mix64(
        np.arange(1, 2 * num_permutations + 1, dtype=np.uint64)
    ).astype(np.uint32)
    multipliers = coefficients[:num_permutations] | 1
    increments = coefficients[num_permutations:]
    min_hashes = np.full(
        (len(shingle_sets), num_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    max_hashes = np.zeros_like(min_hashes)
    for shingles, min_row, max_row in zip(shingle_sets, min_hashes, max_hashes):
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            permuted = (
                shingles[start : start + SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                * multipliers
            )
            permuted += increments
            np.minimum(min_row, permuted.min(axis=0), out=min_row)
            np.maximum(max_row, permuted.max(axis=0), out=max_row)
    return np.hstack([min_hashes, max_hashes])


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band together with its index.

    No band contains two values from the same permutation, so the values in a band match independently.
    """
    bands = signatures.reshape(len(signatures), -1, band_size)
    keys = mix64(np.arange(1, bands.shape[1] + 1, dtype=np.uint64))
    for i in range(band_size):
        keys = mix64(keys + bands[:, :, i])
    return keys
