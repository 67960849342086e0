"""Fund name normalization, which removes formatting differences to produce a canonical match key.

``Harbour Growth III-B, L.P.`` normalizes to ``harbourgrowth#3-b``: a stem and a series, separated by ``#``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from navforge.functions.columns import ColumnOrName
from navforge.functions.text import normalize_words

# Suffixes that denote a fund's legal form or main vehicle and do not distinguish one fund from another.
LEGAL_SUFFIXES = (
    "lp",
    "llp",
    "llc",
    "ltd",
    "limited",
    "partnership",
    "inc",
    "plc",
    "scs",
    "scsp",
    "sicav",
    "main",
)
ROMAN_NUMERAL = (
    "^(?=[ivx]|..)m{0,3}(?:c[md]|d?c{0,3})(?:x[cl]|l?x{0,3})(?:i[xv]|v?i{0,3})$"
)
ROMAN_DIGITS = {"i": 1, "v": 5, "x": 10, "l": 50, "c": 100, "d": 500, "m": 1000}
ROMAN_SUBTRACTIONS = ("iv", "ix", "xl", "xc", "cd", "cm")
# English number words in ascending order, so that the 1-based position determines the value.
CARDINALS = """one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen""".split()
ORDINALS = """first second third fourth fifth sixth seventh eighth ninth tenth eleventh twelfth thirteenth fourteenth
    fifteenth sixteenth seventeenth eighteenth nineteenth twentieth""".split()
TENS = "ten twenty thirty forty fifty sixty seventy eighty ninety hundred".split()

# Tokens that distinguish sibling funds: any number, a standalone letter after the first word, or a number's letter suffix.
_SERIES_PATTERN = r"[0-9]+|(?<=[ 0-9])\p{L}(?= |$)"
_MARKER = "#"


def normalize_fund_name(name: ColumnOrName) -> Column:
    """Lowercase a fund name, strip whitespace, punctuation and legal suffixes, and convert numerals to digits."""
    without_suffix = F.regexp_replace(
        normalize_words(name), rf"(?: (?:{'|'.join(LEGAL_SUFFIXES)})\b)++$", ""
    )
    with_digits = F.array_join(
        F.transform(F.split(without_suffix, " "), _numeral_to_digits), " "
    )
    series_parts = F.regexp_extract_all(with_digits, F.lit(_SERIES_PATTERN), 0)
    return F.concat_ws(
        _MARKER,
        F.regexp_replace(with_digits, f"{_SERIES_PATTERN}| ", ""),
        F.array_join(series_parts, "-"),
    )


def stem(normalized_name: ColumnOrName) -> Column:
    """Extract the stem of a normalized name, which sibling funds share."""
    return F.substring_index(normalized_name, _MARKER, 1)


def extract_series(normalized_name: ColumnOrName) -> Column:
    """Extract the series that distinguishes a fund from its siblings, or an empty string if there is none."""
    return F.substring_index(normalized_name, _MARKER, -1)


def _numeral_to_digits(word: Column) -> Column:
    # The first digit of a subtractive pair is also counted on its own, so subtract it twice.
    symbol_values = ROMAN_DIGITS | {
        pair: -2 * ROMAN_DIGITS[pair[0]] for pair in ROMAN_SUBTRACTIONS
    }
    roman_value = sum(
        F.regexp_count(word, F.lit(symbol)) * value
        for symbol, value in symbol_values.items()
    )
    number_word_values = [
        F.when(
            word.isin(number_words),
            F.array_position(F.lit(number_words), word) * multiplier,
        )
        for number_words, multiplier in ((CARDINALS, 1), (ORDINALS, 1), (TENS, 10))
    ]
    return F.coalesce(
        F.coalesce(
            F.when(word.rlike(ROMAN_NUMERAL), roman_value), *number_word_values
        ).cast("string"),
        word,
    )
