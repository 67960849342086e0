"""Test mined URL rules against brute-force itemset counting, and explicitly listed rules. All URLs are synthetic."""

import re
from collections import Counter
from itertools import combinations
from random import Random

import pytest

from navforge.llm import policy, queries
from navforge.llm.url_rules import classify_urls, mine_rules

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"
WORDS = "free win news shop blog home sport prize".split()


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled unwanted if the host is "casino", or the host is "free" and the path has "prize"."""
    rng, rows = Random(seed), []
    for i in range(count):
        host = rng.choice([*WORDS, "casino"])
        path = rng.sample(WORDS, 2)
        url = (
            f"https://{host}.example.{rng.choice(['com', 'org'])}/{'/'.join(path)}/{i}"
        )
        rows.append((url, host == "casino" or (host == "free" and "prize" in path)))
    return rows


def brute_force_rules(
    rows: list[tuple[str, bool]],
) -> dict[tuple[str, ...], tuple[float, float]]:
    total_counts = Counter()
    unwanted_counts = Counter()
    for url, unwanted in rows:
        parts = zip(("host", "path"), url.removeprefix("https://").split("/", 1))
        tokens = sorted(
            {
                f"{name}:{word}"
                for name, part in parts
                for word in re.findall("[a-z]+", part)
            }
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        unwanted_counts.update(itemsets * unwanted)
    confident_rules = [
        itemset
        for itemset, count in unwanted_counts.items()
        if count >= 8 and count / total_counts[itemset] >= 0.9
    ]
    minimal_rules = [
        rule
        for rule in confident_rules
        if not any(set(other) < set(rule) for other in confident_rules)
    ]
    return {
        rule: (
            unwanted_counts[rule] / len(rows),
            unwanted_counts[rule] / total_counts[rule],
        )
        for rule in minimal_rules
    }


TRAINING_ROWS = [
    (url, unwanted != (i % 50 == 0))
    for i, (url, unwanted) in enumerate(generate_labelled_urls(11, 2_000))
]


@pytest.fixture(scope="module")
def mined(spark):
    training_df = spark.createDataFrame(
        [*TRAINING_ROWS, ("https://casino.example.com/", None)], LABELLED_URLS_SCHEMA
    )
    return mine_rules(training_df.selectExpr("*", "0 AS number", "0 AS basket"))


def test_mined_rules_are_minimal_high_confidence_itemsets(mined):
    expected = brute_force_rules(TRAINING_ROWS)
    assert {("host:casino",), ("host:free", "path:prize")} <= set(expected)
    assert {
        tuple(row.tokens): (row.support, row.confidence) for row in mined.collect()
    } == expected


@pytest.mark.parametrize("max_basket_tokens", [0, 4])
def test_rules_are_independent_of_max_basket_tokens(spark, max_basket_tokens):
    rules_df = mine_rules(
        spark.createDataFrame(TRAINING_ROWS, LABELLED_URLS_SCHEMA),
        max_basket_tokens=max_basket_tokens,
    )
    assert {
        tuple(row.tokens): (row.support, row.confidence) for row in rules_df.collect()
    } == brute_force_rules(TRAINING_ROWS)


@pytest.mark.parametrize("wide_rows", [4, 5])
def test_support_is_summed_across_narrow_and_wide_urls(spark, wide_rows):
    padding = "/".join(f"pad{letter}" for letter in "abcdefghijklmn")
    paths = [(f"x/y/z/{padding}", True)] * wide_rows + [("x/y/z", True)] * (
        8 - wide_rows
    )
    paths += [(padding, True), (padding, False)] * 10 + [
        ("x/y", False),
        ("x/z", False),
        ("y/z", False),
    ] * 20
    rows = [(f"https://example.org/{path}", unwanted) for path, unwanted in paths]
    rules_df = mine_rules(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA))
    assert (
        [tuple(row.tokens) for row in rules_df.collect()]
        == [*brute_force_rules(rows)]
        == [("path:x", "path:y", "path:z")]
    )


def test_classifies_held_out_urls_correctly(spark, mined):
    classified = classify_urls(
        spark.createDataFrame(generate_labelled_urls(12, 1_000), LABELLED_URLS_SCHEMA),
        mined,
    ).collect()
    assert len(classified) == 1_000 and all(
        (row.verdict == "block") == row.unwanted for row in classified
    )


def test_listed_rules_and_edge_case_urls(spark, mined):
    long_path = "/" + "very/long/" * 50_000 + "prize"
    cases = [
        ("http://A.Example.NET/de/X?q#f", "a.example.net", "/de/X", "net/", "block"),
        (
            "http://casino.example.net/en/1",
            "casino.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        (
            "http://example.com/de/#x://y",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
        ("x://org/fr/", "org", "/fr/", "org/fr/", "allow"),
        ("http://É.internet/a\nb", "É.internet", "/a\nb", None, "allow"),
        ("http://casino.example.org/", "casino.example.org", "/", None, "block"),
        ("http://casino.example.org/", "casino.example.org", "/", None, "block"),
        (f"http://free.example{long_path}", "free.example", long_path, None, "block"),
        ("casino.example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame(
        [case[:1] for case in cases], "url string"
    ).selectExpr("*", "1 AS host", "2 AS best")
    classified_df = classify_urls(pages_df, mined, policy.LISTED_URL_RULES)
    assert classified_df.columns == [
        "url",
        "best",
        "host",
        "path",
        "rule",
        "verdict",
        "mined_rule",
        "confidence",
    ]
    assert Counter(row[:5] for row in classified_df.drop("best").collect()) == Counter(
        cases
    )


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    many_token_url = "http://example.org/" + "/".join(
        a + b for a in "abcdefgh" for b in "abcdefgh"
    )
    rows = [(many_token_url, True), ("http://example.org/", False), (None, True)] * 20
    rules_df = mine_rules(spark.createDataFrame(rows, LABELLED_URLS_SCHEMA))
    assert [(len(row.tokens), row.confidence) for row in rules_df.collect()] == [
        (1, 1.0)
    ] * 64


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], LABELLED_URLS_SCHEMA)
    assert classify_urls(empty_df, mine_rules(empty_df)).collect() == []


def test_every_sample_page_gets_one_verdict(spark, sample_dir):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    assert (
        len(rows)
        == len({row.page_id for row in rows})
        == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    )
    assert {row.verdict for row in rows if row.rule in ("net/", "example.com/de/")} == {
        "block"
    }
