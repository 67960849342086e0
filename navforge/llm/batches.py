"""Helpers for running NumPy and Arrow code over a column, in slices small enough to bound worker memory."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20


def batch_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``function`` on slices of up to about 1 MB, or on a single larger value."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, _iter_slices(batch))

    return F.arrow_udf(apply_to_slices, return_type)


def to_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to a list of strings, replacing nulls with empty strings."""
    return texts.fill_null("").to_pylist()


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and each text's start offset followed by the total length."""
    return np.frombuffer(
        "".join(texts).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in texts])


def from_code_points(code_points: np.ndarray) -> str:
    """Decode an array of code points into a string."""
    return code_points.astype(np.uint32, copy=False).tobytes().decode("utf-32-le")


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _iter_slices(batch: pa.Array) -> Iterator[pa.Array]:
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _iter_slices(batch[: len(batch) // 2])
        yield from _iter_slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch
