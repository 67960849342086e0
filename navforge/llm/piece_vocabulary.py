"""An array-backed SentencePiece BPE vocabulary that supports vectorized lookup of symbol pairs."""

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
GOLDEN_RATIO = 0x9E3779B97F4A7C15


class PairHashTable:
    """An open-addressing hash table that maps a pair of symbols to a symbol."""

    def __init__(self, entries: dict[tuple[int, int], int], missing: int) -> None:
        self.bits = max(len(entries), 1).bit_length() + 3
        # Linear probing never wraps around, so reserve overflow space for every entry after the last hash slot.
        self.keys = np.full(2**self.bits + len(entries) + 1, -1, np.int64)
        self.values = np.full(len(self.keys), missing, np.int32)
        keys, slots = self._locate(*np.array(list(entries), np.int32).reshape(-1, 2).T)
        for key, slot, value in zip(keys.tolist(), slots.tolist(), entries.values()):
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.values[slot] = key, value

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the value for each pair, or the ``missing`` value for pairs that are not in the table."""
        keys, slots = self._locate(left, right)
        stored_keys = self.keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while collisions.size:
            slots[collisions] += 1
            stored_keys = self.keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self.values[slots]

    def get_one(self, left: int, right: int) -> int:
        """Look up a single pair, avoiding the array overhead of ``get``."""
        key = left << 32 | right
        slot = key * GOLDEN_RATIO % 2**64 >> 64 - self.bits
        while self.keys[slot] not in (key, -1):
            slot += 1
        return int(self.values[slot])

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (keys.view(np.uint64) * GOLDEN_RATIO >> 64 - self.bits).view(
            np.int64
        )


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces indexed by id, followed by two sentinel ids.

    ``none`` marks a character or pair that is not in the vocabulary. ``wall`` marks a merge boundary: a pair of
    characters that occurs in no piece, so no merge can cross it.
    """

    size: int
    prefix: str
    surfaces: pa.BinaryArray
    widths: np.ndarray
    ranks: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    merges: PairHashTable

    @property
    def none(self) -> int:
        return self.size

    @property
    def wall(self) -> int:
        return self.size + 1


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a BPE model with byte fallback, by default from the ``TOKENIZER_DIR`` directory.

    The model file is only needed on the driver. The model's normalization is not applied because it is not
    reversible.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_file} has no byte fallback, so it cannot spell every text."
        )

    special_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    piece_ids = {
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
        for piece_id in range(size)
        if not any(check(piece_id) for check in special_checks)
    }
    surfaces = {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    surfaces |= {piece_id: piece.encode() for piece, piece_id in piece_ids.items()}
    widths = np.ones(size + 2, np.int64)
    widths[list(piece_ids.values())] = [len(piece) for piece in piece_ids]
    _, ranks = np.unique(
        [-model.get_score(piece_id) for piece_id in range(size)], return_inverse=True
    )

    code_point_ids = {
        ord(piece): piece_id for piece, piece_id in piece_ids.items() if len(piece) == 1
    }
    character_ids = np.full(max(code_point_ids) + 2, size, np.int32)
    character_ids[list(code_point_ids)] = list(code_point_ids.values())

    splits = [(piece, offset) for piece in piece_ids for offset in range(1, len(piece))]
    pairs = {(piece[offset - 1], piece[offset]): size for piece, offset in splits}
    pairs |= {
        (piece[:offset], piece[offset:]): piece_ids[piece] for piece, offset in splits
    }
    merges = {
        (piece_ids[left], piece_ids[right]): merged_id
        for (left, right), merged_id in pairs.items()
        if left in piece_ids and right in piece_ids
    }
    return Vocabulary(
        size=size,
        prefix=" " if model.normalize("a").startswith(SPACE_MARKER) else "",
        surfaces=pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(size)], pa.binary()
        ),
        widths=widths,
        ranks=np.append(ranks, [size, size]).astype(np.int32),
        character_ids=character_ids,
        byte_ids=np.array(byte_ids, np.int32),
        merges=PairHashTable(merges, missing=size + 1),
    )
