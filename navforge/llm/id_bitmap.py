"""Filter documents by integer id, avoiding a shuffle of their text where possible.

The ids are packed into a sparse bitmap with one row per non-empty 64-bit word. The bitmap is broadcast up to a row
count limit, above which both sides are shuffled. Spark's auto-broadcast threshold would consider only the size of
the ids, not the much larger text that it would shuffle instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Enough for any subset of 64 million consecutive ids, or for one million sparse ids.
MAX_BROADCAST_WORDS = 1_000_000


def id_bitmap(ids: DataFrame) -> DataFrame:
    """Build a ``(word, bits)`` bitmap with one bit set for each distinct non-null ``doc_id``."""
    word, bit_index = _word_and_bit_index(F.col("doc_id"))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    return (
        ids.dropna(subset="doc_id")
        .groupBy(word.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
    )


def filter_in_bitmap(docs: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in a materialized bitmap."""
    return _join_bitmap(docs, bitmap, "left_semi")


def filter_not_in_bitmap(docs: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in a materialized bitmap."""
    return _join_bitmap(docs, bitmap, "left_anti")


def _join_bitmap(docs: DataFrame, bitmap: DataFrame, how: str) -> DataFrame:
    word, bit_index = _word_and_bit_index(docs["doc_id"])
    is_set = (bitmap["word"] == word) & (F.bit_get(bitmap["bits"], bit_index) == 1)
    return docs.join(
        F.broadcast(bitmap) if bitmap.count() <= MAX_BROADCAST_WORDS else bitmap,
        is_set,
        how,
    )


def _word_and_bit_index(doc_id: Column) -> tuple[Column, Column]:
    long_id = doc_id.cast("long")
    return F.shiftright(long_id, 6), long_id.bitwiseAND(63).cast("int")
