"""String normalization and key generation."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from navforge.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property.
WHITESPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A word starts after whitespace, or after ASCII punctuation other than apostrophe, backtick and equals sign.
WORD_DELIMITERS = WHITESPACE + "".join(
    char for char in string.punctuation if char not in "'`="
)
# Title-case forms of the Unicode digraphs whose title case differs from their upper case.
DIGRAPHS = "ǅǈǋǲ"
NOT_AVAILABLE = "N/A"
NULL_KEY_PART = "<null>"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only strips ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def trim_name(name: ColumnOrName) -> Column:
    """Trim a longer string, saving a pass in the common case where its first and last bytes are visible ASCII."""
    encoded = as_column(name).cast("binary")
    min_byte = F.lit(b"!")
    max_byte = F.lit(b"~")
    is_trimmed = F.substring(encoded, 1, 1).between(min_byte, max_byte) & F.substring(
        encoded, -1, 1
    ).between(min_byte, max_byte)
    return F.when(is_trimmed, as_column(name)).otherwise(trim(name))


def null_if_blank(text: ColumnOrName) -> Column:
    """Return the trimmed string, or null if it is empty."""
    return F.nullif(trim(text), F.lit(""))


def null_if_not_available(text: ColumnOrName) -> Column:
    """Return null if the string is ``n/a``, ignoring case and padding; otherwise return it unchanged."""
    return F.when(F.upper(trim(text)) != NOT_AVAILABLE, as_column(text))


def title_case(text: ColumnOrName, delimiters: str = WORD_DELIMITERS) -> Column:
    """Convert a string to title case: ``r&d SERVICES`` becomes ``R&D Services``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted after every other delimiter. It also
    only partly uppercases a leading digraph or ``ß``. Strings with none of these characters take a fast path.
    """
    non_space_delimiters = delimiters.replace(" ", "")
    boundary_pattern = f"({_char_class_pattern(non_space_delimiters)}|^)"
    padded = F.replace(
        F.regexp_replace(text, boundary_pattern, "$1 "), F.lit(" ß"), F.lit(" ẞ")
    )
    capitalized = F.translate(F.initcap(padded), DIGRAPHS, DIGRAPHS.upper())
    has_special_chars = as_column(text).rlike(
        _char_class_pattern(
            f"{non_space_delimiters}ß{DIGRAPHS}{DIGRAPHS.lower()}{DIGRAPHS.upper()}"
        )
    )
    return F.when(
        has_special_chars, F.regexp_replace(capitalized, f"{boundary_pattern} ", "$1")
    ).otherwise(F.initcap(text))


def normalize_label(text: ColumnOrName, usual: Sequence[str] = ()) -> Column:
    """Normalize a category label for staging: trim it, convert it to title case, and return null if it is blank.

    ``usual`` lists the most frequent labels, which are resolved by a map lookup instead of being computed.
    """
    # Check the input for blanks. Checking the result would make Spark evaluate the title case twice.
    cleaned = F.when(trim(text) != "", trim(title_case(text)))
    if not usual:
        return cleaned
    label_map = F.str_to_map(
        F.lit(",".join(f"{label.lower()}:{label}" for label in usual))
    )
    return F.coalesce(F.try_element_at(label_map, F.lower(F.trim(text))), cleaned)


def country_key(text: ColumnOrName) -> Column:
    """Build a join key by lowercasing and keeping only the letters a to z, so that ``U.K.`` matches ``uk``."""
    return F.regexp_replace(F.lower(text), "[^a-z]+", "")


def name_key(name: ColumnOrName) -> Column:
    """Build a match key by lowercasing and removing whitespace. Digits, punctuation and accents are preserved."""
    return F.regexp_replace(F.lower(name), _char_class_pattern(WHITESPACE), "")


def normalize_words(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase, single-spaced words. Periods are removed, so ``L.P.`` is one word."""
    return F.trim(
        F.regexp_replace(F.replace(F.lower(name), F.lit(".")), r"[^\p{L}\p{N}]+", " ")
    )


def surrogate_key(*key_columns: ColumnOrName) -> Column:
    """Return the 32-character MD5 hash of the business keys, which is stable across runs and needs no lookup."""
    key_parts = [
        F.coalesce(as_column(column).cast("string"), F.lit(NULL_KEY_PART))
        for column in key_columns
    ]
    return F.md5(F.concat_ws("-", *key_parts))


def _char_class_pattern(chars: str) -> str:
    """Build a regex matching any of ``chars``, which must not include ASCII letters (ruled out first for speed)."""
    return f"[^{string.ascii_letters}](?<=[{re.escape(chars)}])"
