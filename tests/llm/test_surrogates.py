"""Test that PII surrogates preserve type, format, uniqueness and coreference. All names and numbers are synthetic."""

import re

import pytest

from navforge.llm.personal_data import GIVEN_NAMES
from navforge.llm.surrogates import assign_surrogates, replace_personal_data

TEXT_WITHOUT_PII = "Version 2.0 of the Apache License came on 2004-01-15 at 10.30, with 1,250,400 copies and id a1234567890123456."
TEXTS = {
    "emails": "Jo.Bloggs7@mail1.example.com|jo.bloggs7@MAIL1.example.com|other@mail1.example.com|иван@пример.рф",
    "phones": "+1 (017) 555-7713|017-555-7713|+10175557713|+49 30 1234567|06 12 34 56 78",
    "cards": "4111 1111 1111 1112|4111111111111112|3782-822463-10005",
    "others": "10.0.113.7|078-05-1120|DE89 3704 0044 0532 0130 00",
    "names": "Maria Lopez|Ms. Lopez|Maria|John O'Brien|Dr. Lopez|Lopezville",
    "names again": "Maria Lopez",
    "scripts": "Анна Иванова|Иван Петров|Ελένη Παπαδάκη|Νίκος Παπαδάκης",
    "long": "word " * 200_000 + "10.0.113.7 " * 3_000,
    "clean": TEXT_WITHOUT_PII,
    "empty": "",
    "null": None,
}


def shape(text: str) -> str:
    return re.sub(
        "[а-я]",
        "я",
        re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text))),
    )


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def rows(spark):
    docs_df = spark.createDataFrame(
        [*TEXTS.items(), *[(None, "10.0.113.7")] * 2], "kind string, text string"
    )
    extra_columns_df = docs_df.selectExpr(
        "*", "1 AS row", "2 AS number", "'x' AS n_replaced", "3 AS `a.b`"
    )
    return replace_personal_data(
        extra_columns_df, "first key", counter="n_replaced"
    ).collect()


@pytest.fixture(scope="module")
def new(rows):
    return {row.kind: row.text for row in rows}


def test_replaces_values_and_preserves_formats(new):
    for kind in ("emails", "phones", "cards", "others"):
        assert shape(new[kind]) == shape(TEXTS[kind])
        assert not any(value in new[kind] for value in TEXTS[kind].split("|"))


def test_format_variants_map_to_same_surrogate(new):
    emails, phones, cards = (
        new[kind].split("|") for kind in ("emails", "phones", "cards")
    )
    assert emails[0].lower() == emails[1].lower() != emails[2]
    assert extract_digits(phones[0]) == "1" + extract_digits(
        phones[1]
    ) == extract_digits(phones[2]) and phones[3].startswith("+49 ")
    assert extract_digits(cards[0]) == cards[1]


def test_surrogates_are_valid(new):
    for card in map(extract_digits, new["cards"].split("|")):
        assert (
            sum(
                sum(divmod(int(digit) * (1 + position % 2), 10))
                for position, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
    ip_address, _, iban = new["others"].replace(" ", "").split("|")
    assert all(int(octet) < 256 for octet in ip_address.split("."))
    assert (
        iban[:2] == "DE"
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def test_names_preserve_gender_script_and_coreference(new):
    full_name, titled_name, given_only, other_name, doctor_name, town = new[
        "names"
    ].split("|")
    given_name, family_name = full_name.split()
    assert (
        given_name in set(GIVEN_NAMES["Latin", "female"]) - {"Maria"}
        and family_name != "Lopez"
    )
    assert (titled_name, given_only, doctor_name, town) == (
        f"Ms. {family_name}",
        given_name,
        f"Dr. {family_name}",
        "Lopezville",
    )
    assert (
        other_name.split()[0] in GIVEN_NAMES["Latin", "male"]
        and "Brien" not in other_name
    )
    assert new["names again"] == full_name

    suffixes = {
        ("Cyrillic", "female"): "[ая]",
        ("Cyrillic", "male"): "[внй]",
        ("Greek", "female"): "[υη]",
    }
    for name, (pool_key, suffix) in zip(
        new["scripts"].split("|"), [*suffixes.items(), (("Greek", "male"), "ς")]
    ):
        assert name.split()[0] in GIVEN_NAMES[pool_key] and re.fullmatch(
            f"[^A-Za-z]+{suffix}", name
        )
        assert not set(name.split()) & set(re.split("[ |]", TEXTS["scripts"]))
    assert re.fullmatch(r"[а-я]{4}@[а-я]{6}\.рф", new["emails"].split("|")[3])


def test_edge_case_rows(rows, new):
    ip_address = new["others"].split("|")[0]
    assert (new["clean"], new["empty"], new["null"]) == (TEXT_WITHOUT_PII, "", None)
    assert new["long"] == TEXTS["long"].replace("10.0.113.7", ip_address)
    assert [tuple(row) for row in rows if row.kind is None] == [
        (None, ip_address, 1, 2, 1, 3)
    ] * 2
    assert {
        row.n_replaced for row in rows if row.kind in ("clean", "empty", "null")
    } == {0}


def test_empty_table(spark):
    assert (
        replace_personal_data(spark.createDataFrame([], "text string"), "key").collect()
        == []
    )


def test_surrogate_is_determined_by_secret_key(spark, new):
    entity_df = spark.createDataFrame(
        [("ip_address", "10.0.113.7")], "kind string, entity string"
    )
    first, second = (
        assign_surrogates(entity_df, key).first().surrogate
        for key in ("first key", "second key")
    )
    assert new["others"].startswith(f"{first}|") and first != second


def test_surrogates_stay_unique_when_collisions_are_frequent(spark):
    originals = [
        f"{a}.{b}.{c}.{d}"
        for a in range(1, 4)
        for b in range(1, 10)
        for c in range(1, 10)
        for d in range(1, 10)
    ]
    entities_df = spark.createDataFrame(
        [("ip_address", value) for value in originals], "kind string, entity string"
    )
    assigned = {
        row.entity: row.surrogate
        for row in assign_surrogates(entities_df, "key", max_attempts=2).collect()
    }
    surrogates = set(assigned.values())
    assert (
        sorted(assigned) == originals
        and len(surrogates) == len(originals)
        and surrogates.isdisjoint(originals)
    )
    assert {shape(value)[:7] for value in surrogates} == {"9.9.9.9", "[aa_aaa"}
