"""Document-level text quality features for any language with whitespace-delimited words."""

import operator
import unicodedata
from collections import Counter
from math import log1p

import numpy as np
import zstandard

from navforge.llm.batches import to_code_points
from navforge.llm.stop_words import STOP_WORDS

CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol")
FEATURE_NAMES = (
    *(f"{name}_share" for name in CHARACTER_CLASSES),
    "log_words",
    "mean_word_length",
    "stop_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "log_words_per_line",
    "repeated_line_share",
    "sentence_line_share",
    "compression_ratio",
)

# Prose punctuation and sentence terminators. Marks not in PUNCTUATION are classified as symbols.
PUNCTUATION = ".,;:?'\"()-–—’“”«»¿¡。，、"
SENTENCE_TERMINATORS = tuple('.?!"”。')
CODE_POINT_TABLE_SIZE = 0x20001


def build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to index in ``CHARACTER_CLASSES``.

    The last entry, a Han character, is used for all higher code points.
    """

    def classify(char: str) -> str:
        if char.isalpha() or unicodedata.category(char).startswith("M"):
            return "upper" if char.isupper() else "lower"
        if char.isspace():
            return "space"
        return (
            "digit"
            if char.isdigit()
            else "punctuation" if char in PUNCTUATION else "symbol"
        )

    chars = map(chr, range(CODE_POINT_TABLE_SIZE))
    return np.array(
        [CHARACTER_CLASSES.index(classify(char)) for char in chars], np.uint8
    )


def compute_text_features(texts: list[str], char_class_table: np.ndarray) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order.

    All values are finite. A text with no words gets a row of zeros.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    code_points, offsets = to_code_points(texts)
    char_classes = char_class_table.take(code_points, mode="clip")
    features = np.zeros((len(texts), len(FEATURE_NAMES)))
    for row, text, start, end in zip(features, texts, offsets, offsets[1:]):
        if not (words := text.lower().split()):
            continue
        word_counts, encoded = Counter(words), text.encode()
        lines = [line for line in map(str.strip, text.splitlines()) if line]
        row[:] = (
            *np.bincount(char_classes[start:end], minlength=len(CHARACTER_CLASSES))
            / len(text),
            log1p(len(words)),
            sum(map(len, words)) / len(words),
            sum(word_counts[word] for word in STOP_WORDS.intersection(word_counts))
            / len(words),
            len(word_counts) / len(words),
            max(word_counts.values()) / len(words),
            sum(map(operator.eq, words, words[1:])) / len(words),
            log1p(len(words) / len(lines)),
            1 - sum(map(len, set(lines))) / sum(map(len, lines)),
            sum(line.endswith(SENTENCE_TERMINATORS) for line in lines) / len(lines),
            len(compressor.compress(encoded)) / len(encoded),
        )
    return features
