"""Column expressions for detecting personal data (PII) in text and generating surrogate values of the same kind.

A *mention* is a value as it appears in the text. Its *entity* is the normalized form shared by all mentions of that
value: the digits of a number, a lowercased email address, or one part of a name.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names that are not also everyday words, by script and gender.
GIVEN_NAMES: GivenNames = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Ana Angela Anna Barbara Carmen Catherine Charlotte Claire Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
        Margaret Maria María Marie Mary Monika Nancy Olivia Patricia Petra Priya Sabine Sarah Sofia Sophie Susan
        Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David Diego Edward
        François George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Louis Luis Manuel
        Matthew Michael Miguel Mohammed Nicolas Pablo Paul Peter Pierre Richard Robert Stefan Thomas William
        Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γεώργιος Γιώργος Δημήτρης Ιωάννης Κώστας Νίκος".split(),
}
TITLES = r"(?:Dr|Mlle|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.?|Frau|Herr|Madame|Miss|Monsieur|Señor|Señora"


@dataclass(frozen=True)
class Script:
    """A writing system's letters, its family name suffixes, and the pattern that identifies female family names."""

    consonants: str
    vowels: str
    endings: Sequence[str]
    female_endings: Sequence[str] = ()
    female_pattern: str = ""


SCRIPTS = {
    "Cyrillic": Script(
        "бвгдзклмнпрстх",
        "аеиоу",
        ("нов", "лин", "вский"),
        ("нова", "лина", "вская"),
        "[ая]$",
    ),
    "Greek": Script(
        "βγδζκλμνπρστφχ", "αειο", ("πουλος", "λάκης"), ("πούλου", "λάκη"), "[^ς]$"
    ),
    "Latin": Script(
        "bcdfghklmnprstvz", "aeiou", ("ld", "ley", "n", "nt", "r", "rd", "s", "son")
    ),
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_NAME_PART = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?"
_EMAIL = r"(?<![._%+-])[\p{L}\p{N}._%+-]++@(?:[\p{L}\p{N}-]++\.){1,12}\p{L}{2,}"
# Number formats in matching order. Check digits are not validated, because a mistyped card number is still
# sensitive.
_NUMBER_PATTERNS = {
    "iban": r"(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)\d\d ?[A-Z\d]{4}"
    r"(?: ?(?![A-Z]{4})[A-Z\d]{4}){1,6}(?: ?\d{1,3})?",
    "ip_address": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "social_security": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
    r"|0[1-9](?:[ .]\d\d){4}|0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{4}",
}
_CALLING_CODE = r"^\+(?:\d{1,3}(?=\D)|[17]|\d\d)"
_ANY_NUMBER = "|".join(_NUMBER_PATTERNS.values())


def has_personal_data(text: Column, given_names: GivenNames) -> Column:
    """Return whether the text contains personal data. Each check rejects most positions on their first character."""
    has_email = text.contains("@") & text.rlike(f"{_START}{_EMAIL}{_END}")
    has_number = text.rlike(rf"(?=[\d+(A-S]){_START}(?:{_ANY_NUMBER}){_END}")
    return F.coalesce(
        has_email | has_number | text.rlike(_person_name_pattern(given_names)),
        F.lit(False),
    )


def mention_pattern(text: Column, given_names: GivenNames) -> Column:
    """Build a regex for all mentions in a text. Parts of a full or titled name also match on their own."""
    person_names = F.regexp_extract_all(
        text, F.lit(_person_name_pattern(given_names)), 0
    )
    parts_per_name = F.transform(
        person_names,
        lambda name: F.split(F.regexp_replace(name, f"^(?:(?:{TITLES}) )+", ""), " "),
    )
    name_parts = F.sort_array(F.array_distinct(F.flatten(parts_per_name)), asc=False)
    return F.concat(
        F.lit(f"{_START}(?:"),
        F.concat_ws("|", F.lit(f"{_EMAIL}|{_ANY_NUMBER}"), name_parts),
        F.lit(f"){_END}"),
    )


def classify_mention(mention: Column, given_names: GivenNames) -> Column:
    """Classify a mention as an email, one of the number formats, a given name or a family name."""
    kind = F.when(mention.contains("@"), "email")
    for number_kind, pattern in _NUMBER_PATTERNS.items():
        kind = kind.when(mention.rlike(f"^(?:{pattern})$"), number_kind)
    known_names = [name for names in given_names.values() for name in names]
    return kind.when(mention.isin(known_names), "given_name").otherwise("family_name")


def normalize_mention(mention: Column, kind: Column) -> Column:
    """Return the canonical form of a mention. Calling codes are stripped from phone numbers."""
    normalized_number = F.regexp_replace(mention, rf"{_CALLING_CODE}|[^A-Z\d]", "")
    return (
        F.when(kind == "email", F.lower(mention))
        .when(_is_formatted_number(kind), normalized_number)
        .otherwise(mention)
    )


def format_like_mention(surrogate: Column, mention: Column, kind: Column) -> Column:
    """Format a surrogate with the separators, calling code and letter case of the mention it replaces."""
    separators = F.split(F.regexp_replace(mention, _CALLING_CODE, ""), r"[A-Z\d]")
    formatted_chars = F.zip_with(
        separators,
        F.split(surrogate, ""),
        lambda separator, char: F.concat_ws("", separator, char),
    )
    cased_chars = F.zip_with(
        F.split(mention, ""),
        F.split(surrogate, ""),
        lambda old, new: F.when(old != F.lower(old), F.upper(new)).otherwise(new),
    )
    return (
        F.when(kind == "email", F.array_join(cased_chars, ""))
        .when(
            _is_formatted_number(kind),
            F.concat_ws(
                "", F.regexp_extract(mention, _CALLING_CODE, 0), formatted_chars
            ),
        )
        .otherwise(surrogate)
    )


def substitute_given_name(name: Column, key: str, given_names: GivenNames) -> Column:
    """Map a name to the next one of the same script and gender in a keyed shuffle. The mapping is one-to-one."""
    substitutions = {}
    for names in given_names.values():
        shuffled = sorted(
            names, key=lambda name: hashlib.sha256(f"{key}\0{name}".encode()).digest()
        )
        if len(set(names)) < max(len(names), 2) or not substitutions.keys().isdisjoint(
            names
        ):
            raise ValueError(
                "Each list of given names needs two names or more, and no name may be listed twice."
            )
        substitutions |= zip(shuffled, shuffled[1:] + shuffled[:1])
    return F.try_element_at(
        F.str_to_map(F.lit(",".join(map(":".join, substitutions.items())))), name
    )


def generate_surrogate(
    entity: Column, kind: Column, seed: Column, attempt: int
) -> Column:
    """Generate a seeded surrogate with the entity's kind, script and format. Later attempts use a larger value space."""
    digits = _randomize_characters(entity, seed, letters=False)
    email_without_tld = _randomize_characters(
        F.regexp_replace(entity, r"\.[^.]*$", ""), seed, letters=True
    )
    ssn_area = F.lpad((_seeded_int(seed, -1, 665) + 1).cast("string"), 3, "0")
    return (
        F.when(
            kind == "email",
            F.concat(email_without_tld, F.regexp_extract(entity, r"\.[^.]*$", 0)),
        )
        .when(
            kind == "family_name",
            _generate_family_name(entity, seed, syllables=2 + min(attempt, 4)),
        )
        .when(
            kind == "ip_address",
            _generate_ip_address(entity, seed, same_widths=attempt < 4),
        )
        .when(kind == "iban", _with_iban_check_digits(digits))
        .when(kind == "social_security", F.overlay(digits, ssn_area, 1))
        # Preserve the first digit: it is a card network identifier or a trunk prefix, and does not identify a person.
        .when(
            kind == "card",
            _with_luhn_check_digit(F.overlay(digits, F.substring(entity, 1, 1), 1)),
        )
        .otherwise(F.overlay(digits, F.substring(entity, 1, 1), 1))
    )


def _person_name_pattern(given_names: GivenNames) -> str:
    given_name_pattern = "|".join(
        re.escape(name) for names in given_names.values() for name in names
    )
    prefix_pattern = rf"(?:(?:{TITLES}) ){{1,3}}(?:{_NAME_PART} )?|(?:(?:{given_name_pattern}) ){{1,3}}"
    return rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_START}(?:{prefix_pattern}){_NAME_PART}{_END}"


def _is_formatted_number(kind: Column) -> Column:
    return kind.isin("iban", "card", "social_security", "phone")


def _seeded_int(
    seed: Column, position: Column | int, upper_bound: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(position)), F.lit(upper_bound)).cast("int")


def _seeded_choice(
    seed: Column, position: Column | int, choices: Sequence[str]
) -> Column:
    return F.get(
        F.split(F.lit(" ".join(choices)), " "),
        _seeded_int(seed, position, len(choices)),
    )


def _select_by_script(text: Column, values: Mapping[str, Column]) -> Column:
    non_latin_cases = [
        F.when(text.rlike(rf"\p{{Is{name}}}"), value)
        for name, value in values.items()
        if name != "Latin"
    ]
    return F.coalesce(*non_latin_cases, values["Latin"])


def _generate_letter(script: Script, seed: Column, position: Column) -> Column:
    return F.when(
        position % 2 == 0, _seeded_choice(seed, position, script.consonants)
    ).otherwise(_seeded_choice(seed, position, script.vowels))


def _randomize_characters(value: Column, seed: Column, letters: bool) -> Column:
    """Replace every digit, and every letter if ``letters`` is set, with a seeded random one."""

    def randomize_char(char: Column, position: Column) -> Column:
        replacement = F.when(
            char.rlike(r"\p{N}"), _seeded_int(seed, position, 10).cast("string")
        )
        if letters:
            letter_by_script = {
                name: _generate_letter(script, seed, position)
                for name, script in SCRIPTS.items()
            }
            replacement = replacement.when(
                char.rlike(r"\p{L}"), _select_by_script(char, letter_by_script)
            )
        return replacement.otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), randomize_char), "")


def _generate_family_name(name: Column, seed: Column, syllables: int) -> Column:
    def generate_for_script(script: Script) -> Column:
        stem = F.transform(
            F.sequence(F.lit(0), F.lit(2 * syllables - 1)),
            lambda position: _generate_letter(script, seed, position),
        )
        suffix = _seeded_choice(seed, -1, script.endings)
        if script.female_endings:
            suffix = F.when(
                name.rlike(script.female_pattern),
                _seeded_choice(seed, -1, script.female_endings),
            ).otherwise(suffix)
        return F.concat_ws("", stem, suffix)

    return F.initcap(
        _select_by_script(
            name,
            {
                script_name: generate_for_script(script)
                for script_name, script in SCRIPTS.items()
            },
        )
    )


def _generate_ip_address(address: Column, seed: Column, same_widths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        min_value, range_size = F.lit(1), F.lit(254)
        if same_widths:
            min_value, range_size = (
                F.element_at(F.lit(by_width), F.length(octet))
                for by_width in ([1, 10, 100], [9, 90, 155])
            )
        return (min_value + _seeded_int(seed, position, range_size)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _with_luhn_check_digit(number: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    payload = F.left(number, F.length(number) - 1)
    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substring(iban, 5, 34), F.substring(iban, 1, 2), F.lit("00"))
    check_digits = 98 - F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder)
    return F.overlay(iban, F.lpad(check_digits.cast("string"), 2, "0"), 3)
