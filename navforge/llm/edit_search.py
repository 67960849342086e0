"""Multi-pattern approximate string matching with a pigeonhole filter.

If a pattern is split into k + 1 pieces, any k edits leave at least one piece intact, so only the windows around exact
piece hits need verification. Verification uses Myers' bit-parallel edit distance ("A Fast Bit-Vector Algorithm for
Approximate String Matching Based on Dynamic Programming", 1999), in two stages with no false negatives. By the same
principle, some group of j adjacent pieces has fewer than j edits. A group fits in a machine word, so it is checked
first, vectorized across hits. Only hits that pass are verified against the full pattern.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np

from navforge.llm.batches import from_code_points

PIECES_PER_GROUP = 3
WORD_BITS = 32
# The group check compares code points modulo this size. Collisions can lower a distance but never raise it.
ALPHABET_SIZE = 64
HIT_BATCH_SIZE = 2**15

BitVector = int | np.ndarray


def edit_distances(
    masks: Iterable[BitVector], pattern_length: BitVector
) -> Iterator[BitVector]:
    """For each text position, yield the minimum edit distance between the pattern and a substring ending there.

    Each text character is given as a bitmask of its positions in the pattern. Pass Python integers for one pattern of
    any length, or unsigned integer arrays to vectorize across many short patterns.
    """
    high_bit = 1 << (pattern_length - 1)
    full_mask = high_bit | (high_bit - 1)
    v_pos = full_mask
    v_neg = 0
    distance = pattern_length
    for mask in masks:
        diag_zero = (((mask & v_pos) + v_pos) ^ v_pos) | mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + ((h_pos & high_bit) != 0) - ((h_neg & high_bit) != 0)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        yield distance


def find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring closest to the pattern. Ties go to the earliest end."""
    masks: dict[str, int] = defaultdict(int)
    for pos, char in enumerate(pattern):
        masks[char] |= 1 << pos
    best = len(pattern), 0
    for end, distance in enumerate(
        edit_distances(map(masks.__getitem__, text), len(pattern)), 1
    ):
        if distance < best[0]:
            best = distance, end
            if not distance:
                break
    return best


class PatternIndex:
    """Aho-Corasick index of pattern pieces. Each pattern's edit budget must be less than its length."""

    def __init__(self, patterns: Sequence[str], budgets: Sequence[int]) -> None:
        self.patterns, self.budgets = patterns, budgets
        ids_by_piece = defaultdict(list)
        pieces = []
        probes = []
        for pattern_idx, (pattern, budget) in enumerate(zip(patterns, budgets)):
            bounds = _split_offsets(len(pattern), budget + 1)
            for first, last in pairwise(
                _split_offsets(budget + 1, max(1, (budget + 1) // PIECES_PER_GROUP))
            ):
                probe = pattern[bounds[first] : bounds[last]][:WORD_BITS]
                for start, end in pairwise(bounds[first : last + 1]):
                    ids_by_piece[pattern[start:end]].append(len(pieces))
                    pieces.append(
                        (
                            pattern_idx,
                            end,
                            len(probes),
                            end - bounds[first],
                            len(probe),
                            last - first - 1,
                        )
                    )
                probes.append(probe)
        columns = (
            "pattern",
            "end_in_pattern",
            "group",
            "end_in_group",
            "probe_length",
            "group_budget",
        )
        self.pieces = np.array(pieces, [(name, np.int32) for name in columns])
        self.group_masks = np.zeros(len(probes) * ALPHABET_SIZE, np.uint32)
        for group, probe in enumerate(probes):
            for pos, char in enumerate(probe):
                self.group_masks[group * ALPHABET_SIZE + ord(char) % ALPHABET_SIZE] |= (
                    1 << pos
                )
        self.automaton = ahocorasick.Automaton()
        for piece, piece_ids in ids_by_piece.items():
            self.automaton.add_word(piece, piece_ids)
        self.automaton.make_automaton()

    def search(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(text_idx, pattern_idx, distance, start, end)`` for the best match of each pattern in each text.

        Ties go to the first match. ``code_points`` holds the concatenated texts, delimited by ``offsets``. The start
        and end are indices into ``code_points``.
        """
        full_text = from_code_points(code_points)
        for (text_idx, pattern_idx), starts in sorted(
            self._likely_starts(full_text, code_points, offsets).items()
        ):
            pattern = self.patterns[pattern_idx]
            budget = self.budgets[pattern_idx]
            best = budget + 1, 0, 0
            for low, high in _merge_windows(
                sorted(starts), budget, len(pattern) + budget
            ):
                low = max(low, int(offsets[text_idx]))
                high = min(high, int(offsets[text_idx + 1]))
                distance, end = find_best_match_end(pattern, full_text[low:high])
                best = min(best, (distance, low, low + end))
            distance, low, end = best
            if distance <= budget:
                reversed_window = full_text[
                    max(low, end - len(pattern) - distance) : end
                ][::-1]
                yield text_idx, pattern_idx, distance, end - find_best_match_end(
                    pattern[::-1], reversed_window
                )[1], end

    def _likely_starts(
        self, full_text: str, code_points: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate match starts by ``(text_idx, pattern_idx)``, from piece hits that pass the group check."""
        starts = defaultdict(set)
        symbols = (code_points % ALPHABET_SIZE).astype(np.uint8)
        hits = (
            (last + 1, piece_id)
            for last, piece_ids in self.automaton.iter(full_text)
            for piece_id in piece_ids
        )
        while (
            batch := np.fromiter(
                chain.from_iterable(islice(hits, HIT_BATCH_SIZE)), np.int64
            )
        ).size:
            ends = batch[::2]
            pieces = self.pieces[batch[1::2]]
            window_starts, mask_offsets = ends - pieces["end_in_group"] - pieces[
                "group_budget"
            ], pieces["group"] * np.int64(ALPHABET_SIZE)
            steps = range((pieces["probe_length"] + 2 * pieces["group_budget"]).max())
            masks = (
                self.group_masks[
                    mask_offsets + symbols.take(window_starts + step, mode="clip")
                ]
                for step in steps
            )
            min_distances = lengths = pieces["probe_length"].astype(np.uint32)
            for distances in edit_distances(masks, lengths):
                min_distances = np.minimum(min_distances, distances)
            within_budget = min_distances <= pieces["group_budget"]
            ends = ends[within_budget]
            pieces = pieces[within_budget]
            candidates = (
                np.searchsorted(offsets, ends) - 1,
                pieces["pattern"],
                ends - pieces["end_in_pattern"],
            )
            for text_idx, pattern_idx, start in np.column_stack(candidates).tolist():
                starts[text_idx, pattern_idx].add(start)
        return starts


def _split_offsets(length: int, num_parts: int) -> list[int]:
    return [part * length // num_parts for part in range(num_parts + 1)]


def _merge_windows(starts: list[int], before: int, after: int) -> list[list[int]]:
    """Build a window around each position in the sorted ``starts`` and merge overlapping windows."""
    windows: list[list[int]] = []
    for start in starts:
        if windows and start - before <= windows[-1][1]:
            windows[-1][1] = start + after
        else:
            windows.append([start - before, start + after])
    return windows
