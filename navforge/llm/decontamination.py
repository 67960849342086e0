"""Detect benchmark items that have leaked into training documents, using fuzzy matching.

Items and documents are case-folded, and each run of whitespace and punctuation is collapsed to one space. Items are
indexed in blocks of bounded size and shipped to the executors, so the corpus is scanned once per block and document
text is never shuffled. Most benchmarks fit in one block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.llm.batches import batch_udf, to_code_points, to_strings, from_code_points
from navforge.llm.edit_search import PatternIndex
from navforge.operators.joins import union_by_name
from navforge.sources.scratch import ScratchSpace, materialize

LEAK_FIELDS = ("item_id", "distance", "start", "end")
LEAKS_SCHEMA = f"array<struct<{', '.join(f'{name}: long' for name in LEAK_FIELDS)}>>"
SPACE = ord(" ")
# There are no uppercase letters, whitespace or punctuation above the first two Unicode planes.
FOLDED_CODE_POINTS = 0x20000


@dataclass(frozen=True)
class LeakRules:
    """Settings for leak detection.

    A match may differ in up to ``error_rate`` of the item's characters. Items shorter than ``min_item_chars`` are
    skipped because they would match by chance.
    """

    error_rate: float = 0.1
    min_item_chars: int = 20
    block_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or self.min_item_chars < 1:
            raise ValueError(
                "The error rate must be from 0 to below 1, and items need at least one character."
            )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per match between a document ``(doc_id, text)`` and an item ``(item_id, text)``.

    Each row has both ids, the edit ``distance`` of the best-matching substring, and its ``start`` and exclusive ``end``
    in code points of the original text. Ties go to the first match. Texts are never truncated. Null or empty documents
    and null, empty or too-short items never match. Duplicate items are deduplicated, duplicate documents are each
    reported, null ids are reported as null, and other columns are ignored.
    """
    empty_df = docs.limit(0).select("doc_id", F.inline(F.array().cast(LEAKS_SCHEMA)))
    leak_dfs = (
        docs.select("doc_id", F.inline(search_udf(F.col("text"))))
        for search_udf in _iter_search_udfs(items, rules)
    )
    return union_by_name([empty_df, *map(materialize, leak_dfs)])


def with_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add a ``leaks`` array with the ``find_leaks`` matches in each row's ``text``, sorted by item id (empty if none).

    All rows are kept and searched independently, so no id column is needed. An existing ``leaks`` column is replaced.
    """

    def append_leaks(df: DataFrame, new_leaks: Column) -> DataFrame:
        return df.withColumn("leaks", F.sort_array(F.concat("leaks", new_leaks)))

    return _apply_per_block(
        docs.withColumn("leaks", F.array().cast(LEAKS_SCHEMA)),
        items,
        rules,
        append_leaks,
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows whose ``text`` has a ``find_leaks`` match, preserving all columns."""
    return _apply_per_block(
        docs, items, rules, lambda df, leaks: df.filter(F.size(leaks) == 0)
    )


def _apply_per_block(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules,
    transform: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the documents and their leaks, once per block of items.

    The documents are materialized between blocks so that only one block's index is in memory at a time. Each
    intermediate copy is released once the next is written, so at most two exist at once.
    """
    current_scratch = None
    for block_idx, search_udf in enumerate(_iter_search_udfs(items, rules)):
        if block_idx:
            previous_scratch = current_scratch
            current_scratch = ScratchSpace(docs.sparkSession)
            docs = current_scratch.store(docs)
            if previous_scratch:
                previous_scratch.release()
        docs = transform(docs, search_udf(F.col("text")))
    return docs


def _iter_search_udfs(
    items: DataFrame, rules: LeakRules
) -> Iterator[Callable[[Column], Column]]:
    """Yield one UDF per block of items, which returns that block's leaks for a text column."""
    chars = map(chr, range(FOLDED_CODE_POINTS))
    fold_table = np.array(
        [ord(char.casefold()[0]) if char.isalnum() else SPACE for char in chars],
        np.uint32,
    )
    block, char_count = [], 0
    for item_id, text in (
        items.select("item_id", "text")
        .dropna(subset="text")
        .distinct()
        .toLocalIterator()
    ):
        pattern = from_code_points(_normalize_texts([text], fold_table)[0]).strip()
        if len(pattern) >= rules.min_item_chars:
            block.append((item_id, pattern))
            char_count += len(pattern)
        if block and char_count >= rules.block_chars:
            yield _make_search_udf(block, fold_table, rules.error_rate)
            block, char_count = [], 0
    if block:
        yield _make_search_udf(block, fold_table, rules.error_rate)


def _make_search_udf(
    block: list[tuple[int, str]], fold_table: np.ndarray, error_rate: float
) -> Callable[[Column], Column]:
    item_ids, patterns = zip(*block)
    index = PatternIndex(
        patterns, [int(error_rate * len(pattern)) for pattern in patterns]
    )

    def search(texts: pa.Array) -> pa.Array:
        code_points, positions, offsets = _normalize_texts(
            to_strings(texts), fold_table
        )
        leaks = [[] for _ in range(len(texts))]
        for text_idx, item_idx, distance, start, end in index.search(
            code_points, np.searchsorted(positions, offsets)
        ):
            offset = offsets[text_idx]
            leaks[text_idx].append(
                (
                    item_ids[item_idx],
                    distance,
                    positions[start] - offset,
                    positions[end - 1] + 1 - offset,
                )
            )
        return pa.array(
            leaks, pa.list_(pa.struct([(name, pa.int64()) for name in LEAK_FIELDS]))
        )

    return batch_udf(search, LEAKS_SCHEMA)


def _normalize_texts(
    texts: Sequence[str], fold_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points, their positions in the concatenated input, and the original text offsets."""
    code_points, offsets = to_code_points(texts)
    code_points = np.where(
        code_points < len(fold_table),
        fold_table.take(code_points, mode="clip"),
        code_points,
    )
    keep_mask = code_points != SPACE
    keep_mask[1:] |= code_points[:-1] != SPACE
    positions = np.flatnonzero(keep_mask)
    return code_points[positions], positions, offsets
