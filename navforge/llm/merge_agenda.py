"""Vectorized byte-pair merging with dropout (Provilkov et al., "BPE-Dropout", 2020).

Each segment between two merge boundaries (``Vocabulary.wall``) has a priority queue of candidate merges, ordered by
rank and then position. The top candidate is popped and either dropped or applied. Applying it enqueues the pairs
formed with its two neighbours. Dropout is decided by a hash of the text's key, the position and the piece, so the
result does not depend on processing order.
"""

import heapq

import numpy as np

from navforge.llm.batches import mix64
from navforge.llm.piece_vocabulary import GOLDEN_RATIO, Vocabulary

# Segments of up to 64 characters are merged in lockstep, one per matrix column. Each entry packs a rank and an offset.
OFFSET_BITS = 6
MATRIX_HEIGHTS = (4, 8, 16, 2**OFFSET_BITS)
ABSORBED = -1


class BpeMerger:
    """Merges ``symbols`` in place. Each piece is stored at its start position, and its other positions become ``ABSORBED``."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        self.vocabulary = vocabulary
        self.symbols = symbols
        self.threshold = int(dropout * 2**32)
        lengths = np.diff(offsets)
        positions = np.arange(len(symbols)) - np.repeat(offsets[:-1], lengths)
        self.salts = np.repeat(keys, lengths) + positions.view(np.uint64) * GOLDEN_RATIO
        self.previous = np.arange(len(symbols)) - 1
        # The piece that would result from merging each symbol with the next one.
        self.candidates = vocabulary.merges.get(symbols, np.roll(symbols, -1))
        self.candidates[offsets[1:][lengths > 0] - 1] = vocabulary.wall

    def run(self) -> None:
        """Process the merge queue of every segment."""
        ends = np.flatnonzero(self.candidates == self.vocabulary.wall) + 1
        lengths = np.diff(ends, prepend=0)
        starts, prev_height = ends - lengths, 1
        for height in MATRIX_HEIGHTS:
            in_bucket = (lengths > prev_height) & (lengths <= height)
            self._merge_in_step(starts[in_bucket], ends[in_bucket], height)
            prev_height = height
        for start, end in zip(
            starts[lengths > prev_height], ends[lengths > prev_height]
        ):
            self._merge_by_heap(start, end)

    def _survives(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return (
            mix64(self.salts[positions] ^ pieces.astype(np.uint64)) >> 32
            >= self.threshold
        )

    def _merge_in_step(self, starts: np.ndarray, ends: np.ndarray, height: int) -> None:
        symbols = self.symbols
        candidates = self.candidates
        ranks = self.vocabulary.ranks
        widths = self.vocabulary.widths
        sentinel = self.vocabulary.size << OFFSET_BITS
        offsets = np.arange(height, dtype=np.int32)[:, None]
        queues = (
            ranks[candidates[np.minimum(starts + offsets, ends - 1)]] << OFFSET_BITS
            | offsets
        )

        def enqueue(columns: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            candidates[left] = pieces = self.vocabulary.merges.get(
                symbols[left], symbols[right]
            )
            offset = left - starts[columns]
            queues[offset, columns] = ranks[pieces] << OFFSET_BITS | offset

        while (
            columns := np.flatnonzero((heads := queues.min(axis=0)) < sentinel)
        ).size:
            offset = heads[columns] % 2**OFFSET_BITS
            queues[offset, columns] = sentinel
            left = starts[columns] + offset
            applied = np.flatnonzero(self._survives(left, candidates[left]))
            columns, left = columns[applied], left[applied]
            pieces, segment_starts = candidates[left], starts[columns]
            right, next_pos = left + widths[symbols[left]], left + widths[pieces]
            symbols[left], symbols[right] = pieces, ABSORBED
            queues[right - segment_starts, columns] = sentinel
            with_neighbour = np.flatnonzero(left > segment_starts)
            enqueue(
                columns[with_neighbour],
                self.previous[left[with_neighbour]],
                left[with_neighbour],
            )
            with_neighbour = np.flatnonzero(next_pos < ends[columns])
            self.previous[next_pos[with_neighbour]] = left[with_neighbour]
            enqueue(
                columns[with_neighbour], left[with_neighbour], next_pos[with_neighbour]
            )

    def _merge_by_heap(self, start: int, end: int) -> None:
        """Merge one long segment using a heap, since the matrix approach would take quadratic time."""
        symbols = self.symbols
        candidates = self.candidates
        ranks = self.vocabulary.ranks
        widths = self.vocabulary.widths
        no_merge = self.vocabulary.none
        positions = start + np.flatnonzero(candidates[start:end] < no_merge)
        heap = sorted(
            zip(
                ranks[candidates[positions]].tolist(),
                positions.tolist(),
                candidates[positions].tolist(),
            )
        )

        def enqueue(left: int, right: int) -> None:
            candidates[left] = piece = self.vocabulary.merges.get_one(
                int(symbols[left]), int(symbols[right])
            )
            if piece < no_merge:
                heapq.heappush(heap, (int(ranks[piece]), left, piece))

        with np.errstate(over="ignore"):
            while heap:
                _, left, piece = heapq.heappop(heap)
                if candidates[left] != piece or not self._survives(
                    left, candidates[left]
                ):
                    continue
                right, next_pos = left + widths[symbols[left]], left + widths[piece]
                symbols[left], symbols[right] = piece, ABSORBED
                candidates[left] = candidates[right] = no_merge
                if left > start:
                    enqueue(int(self.previous[left]), left)
                if next_pos < end:
                    self.previous[next_pos] = left
                    enqueue(left, next_pos)
