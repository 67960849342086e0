"""SentencePiece encoding and decoding with deterministic BPE-dropout.

Dropout exposes a model to multiple segmentations of the same word. Merges are dropped by hash rather than by RNG, so
tokens are reproducible across task retries, partitionings and runs. Use a different seed for each epoch.
Every segmentation round-trips to the original text. No operation in this module triggers a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.llm.batches import (
    batch_udf,
    to_code_points,
    lengths_to_offsets,
    to_strings,
    from_code_points,
)
from navforge.llm.merge_agenda import ABSORBED, BpeMerger
from navforge.llm.piece_vocabulary import Vocabulary

# The lowest code points that require two, three and four bytes in UTF-8.
UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)


def with_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Add ``token_ids`` and a ``lossless`` flag indicating whether they decode back to the original text.

    Each candidate merge is skipped with probability ``dropout``, based on a hash of ``seed``, the row's ``key``, the
    position and the piece. Without dropout the output matches SentencePiece, except that a literal U+2581 uses byte
    fallback instead of being treated as a space. Equally ranked merges are applied left to right.

    Texts are not truncated. Null text yields null, empty text yields an empty array, and both count as lossless. Rows
    with the same key (including null) and text get the same tokens. Existing ``token_ids`` and ``lossless`` columns
    are overwritten; all other columns pass through.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("Dropout is a probability.")

    def encode_and_verify(batch: pa.StructArray) -> pa.Array:
        texts, keys = batch.flatten()
        token_ids = encode(vocabulary, texts, keys.to_numpy().view(np.uint64), dropout)
        lossless = pc.equal(decode(vocabulary, token_ids), texts).fill_null(True)
        return pa.StructArray.from_arrays(
            [token_ids, lossless], ["token_ids", "lossless"]
        )

    udf_input = F.struct(
        F.col(text).alias("text"),
        F.xxhash64(F.lit(seed).cast("long"), key).alias("key"),
    )
    encoded = batch_udf(encode_and_verify, "token_ids array<int>, lossless boolean")(
        udf_input
    )
    return docs.withColumns({name: encoded[name] for name in ("token_ids", "lossless")})


def with_decoded_text(
    df: DataFrame,
    vocabulary: Vocabulary,
    token_ids: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode the ``token_ids`` column into the ``output`` column, overwriting it if it exists.

    A null array decodes to null. Null, control and out-of-vocabulary IDs are skipped, and invalid UTF-8 is replaced
    with U+FFFD.
    """
    return df.withColumn(
        output,
        batch_udf(lambda ids: decode(vocabulary, ids), "string")(F.col(token_ids)),
    )


def encode(
    vocabulary: Vocabulary, texts: pa.Array, keys: np.ndarray, dropout: float
) -> pa.ListArray:
    """Encode a batch of texts as token IDs. ``keys`` holds one unsigned 64-bit dropout key per text."""
    code_points, offsets = to_code_points(
        [text and vocabulary.prefix + text for text in to_strings(texts)]
    )
    symbols = vocabulary.character_ids.take(code_points, mode="clip")
    BpeMerger(vocabulary, symbols, offsets, keys, dropout).run()

    positions = np.flatnonzero(symbols != ABSORBED)
    is_unknown = symbols[positions] == vocabulary.none
    unknown_code_points = code_points[positions[is_unknown]]
    tokens_per_symbol = np.ones(len(positions), np.int64)
    tokens_per_symbol[is_unknown] += np.searchsorted(
        UTF8_LENGTH_THRESHOLDS, unknown_code_points, side="right"
    )
    ids = np.repeat(symbols[positions], tokens_per_symbol)
    ids[ids == vocabulary.none] = vocabulary.byte_ids[
        np.frombuffer(from_code_points(unknown_code_points).encode(), np.uint8)
    ]
    token_offsets = lengths_to_offsets(tokens_per_symbol)[
        np.searchsorted(positions, offsets)
    ]
    return pa.ListArray.from_arrays(
        pa.array(token_offsets, pa.int32()), ids, mask=texts.is_null()
    )


def decode(vocabulary: Vocabulary, token_ids: pa.ListArray) -> pa.Array:
    """Decode a batch of token ID lists into texts."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    surfaces = vocabulary.surfaces.take(
        pa.array(ids, mask=(ids < 0) | (ids >= vocabulary.size))
    ).fill_null(b"")
    token_offsets = pa.array(
        lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy()),
        pa.int32(),
    )
    byte_strings = pc.binary_join(
        pa.ListArray.from_arrays(token_offsets, surfaces, mask=token_ids.is_null()), b""
    ).to_pylist()
    texts = [
        (
            None
            if raw is None
            else raw.decode(errors="replace").removeprefix(vocabulary.prefix)
        )
        for raw in byte_strings
    ]
    return pa.array(texts, pa.string())
