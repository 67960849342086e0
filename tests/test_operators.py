"""Tests of the generic operators against brute-force results, using random rows with hot keys, ties and nulls."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise
from math import floor
from random import Random

import pytest
from pyspark.sql import functions as F

from navforge.operators import dedup, graph, joins, similarity, temporal
from tests.brute_force import edit_distance, find_connected_components
from tests.builders import to_multiset, make_dataframe

KEYS = ["hot", "hot", "hot", "a", "b", None]


def date_from_offset(offset_days: int | None) -> date | None:
    return None if offset_days is None else date(1969, 10, 1) + timedelta(offset_days)


@pytest.fixture
def random() -> Random:
    return Random(5)


@pytest.fixture
def intervals(random) -> list[tuple]:
    spans = [
        (random.randrange(200), random.choice([1, 9, 150, None])) for _ in range(120)
    ]
    return [
        (
            random.choice(KEYS),
            date_from_offset(start),
            date_from_offset(days and start + days),
            Decimal(n),
        )
        for n, (start, days) in enumerate(spans)
    ]


def test_lookup_semi_and_anti_joins_are_null_safe(spark):
    df = make_dataframe(
        spark, [("a", 1), ("a", 1), (None, 2), ("c", 3)], "key string, n int"
    )
    lookup_df = make_dataframe(
        spark, [("a", "x"), (None, "y")], "key string, tag string"
    )
    assert to_multiset(joins.lookup_join(df, lookup_df, ["key"])) == to_multiset(
        [("a", 1, "x"), ("a", 1, "x"), (None, 2, "y")]
    )
    assert to_multiset(joins.semi_join(lookup_df, df, ["key"])) == to_multiset(
        lookup_df
    )
    assert to_multiset(joins.anti_join(df, lookup_df, ["key"])) == to_multiset(
        [("c", 3)]
    )


def test_diff_by_key_distinguishes_null_value_from_missing_key(spark):
    old_df = make_dataframe(
        spark, [("same", None), ("gone", None), (None, 1)], "key string, n int"
    )
    new_df = make_dataframe(
        spark, [("same", None), ("come", 2), (None, None)], "key string, n int"
    )
    expected = [("gone", (None,), None), ("come", None, (2,)), (None, (1,), (None,))]
    assert to_multiset(joins.diff_by_key(old_df, new_df, ["key"])) == to_multiset(
        expected
    )


def test_only_strictly_newer_versions_supersede_existing_rows(spark):
    existing_df = make_dataframe(
        spark,
        [("tie", 2), ("worse", 2), (None, 2), ("untouched", 2)],
        "key string, version int",
    )
    incoming_df = make_dataframe(
        spark,
        [("tie", 2), ("worse", 1), (None, 4), ("new", None)],
        "key string, version int",
    )
    result = dedup.filter_superseding_rows(
        incoming_df, existing_df, ["key"], [F.desc("version")]
    )
    assert to_multiset(result) == to_multiset(
        [(None, 4, (None, 2)), ("new", None, None)]
    )


def test_asof_join_takes_the_latest_row_even_if_its_value_is_null(spark, random):
    left_rows = {
        (random.choice(KEYS), date_from_offset(random.randrange(60)))
        for _ in range(100)
    }
    right_values = {
        (random.choice(KEYS), date_from_offset(random.randrange(9, 60))): random.choice(
            [n, None]
        )
        for n in range(40)
    }
    result = temporal.asof_join(
        make_dataframe(spark, list(left_rows), "key string, day date"),
        make_dataframe(
            spark,
            [(*key_and_date, value) for key_and_date, value in right_values.items()],
            "key string, since date, value int",
        ),
        ["key"],
        on="day",
        since="since",
    )
    expected = []
    for key, day in left_rows:
        since = max(
            (
                start
                for right_key, start in right_values
                if right_key == key and start <= day
            ),
            default=None,
        )
        expected.append((key, day, since, right_values.get((key, since))))
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize(("period_days", "lanes"), [(183, 16), (7, 4), (1, 1)])
def test_interval_join_returns_each_match_exactly_once(
    spark, random, intervals, period_days, lanes
):
    intervals.append(("hot", date_from_offset(5), date_from_offset(5), Decimal(-1)))
    points = [
        (random.choice(KEYS), date_from_offset(random.randrange(400)))
        for _ in range(150)
    ] + [("hot", date(2999, 1, 1))]
    result = temporal.interval_join(
        make_dataframe(
            spark,
            intervals,
            "key string, valid_from date, valid_to date, n decimal(38,9)",
        ),
        make_dataframe(spark, points, "key string, day date"),
        ["key"],
        "day",
        period_days,
        lanes,
    )
    expected = [
        (n, day)
        for key, start, end, n in intervals
        for point_key, day in points
        if point_key == key and start <= day < (end or date.max)
    ]
    assert to_multiset(result.select("n", "day")) == to_multiset(expected)


def test_sum_overlapping_intervals_matches_brute_force(spark, intervals):
    df = make_dataframe(
        spark, intervals, "key string, valid_from date, valid_to date, n decimal(38,9)"
    )
    expected = []
    for key, day in {
        (key, day) for key, *bounds, _ in intervals for day in bounds if day
    }:
        active = [
            (start, n)
            for interval_key, start, end, n in intervals
            if interval_key == key and start <= day < (end or date.max)
        ]
        expected.append(
            (
                key,
                day,
                sum(start == day for start, _ in active),
                len(active),
                sum(n for _, n in active),
            )
        )
    assert to_multiset(
        temporal.sum_overlapping_intervals(df, ["key"], "n")
    ) == to_multiset(expected)


def test_connected_components_handles_long_chains_hubs_and_isolated_nodes(
    spark, random
):
    nodes = random.sample(range(-300, 300), 600)
    edges = [
        *pairwise(nodes[:200]),
        *pairwise(sorted(nodes[200:300])),
        *[(nodes[300], n) for n in nodes[300:400]],
    ]
    edges += [tuple(random.choices(nodes[400:], k=2)) for _ in range(90)]
    result = graph.with_connected_components(
        make_dataframe(spark, [(node,) for node in nodes], "node long"),
        "node",
        make_dataframe(spark, edges, "a long, b long"),
        "root",
    )
    assert dict(result.collect()) == find_connected_components(nodes, edges)


def test_connected_components_keeps_only_last_iteration_on_disk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "navforge.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    result = graph.with_connected_components(
        spark.range(9),
        "id",
        make_dataframe(spark, [*pairwise(range(9))], "a long, b long"),
        "root",
    )
    assert len(list(tmp_path.iterdir())) == 1
    assert [row.root for row in result.collect()] == [0] * 9


def test_count_shared_values_is_unaffected_by_tiling(spark, random):
    memberships = {
        (random.randrange(60), random.choice([0, 0, random.randrange(25)]))
        for _ in range(400)
    }
    expected = Counter(
        (a, b)
        for a, value_a in memberships
        for b, value_b in memberships
        if value_a == value_b and a < b
    )
    result = graph.count_shared_values(
        make_dataframe(spark, list(memberships), "node int, via int"),
        "node",
        "via",
        tile_size=7,
    )
    assert to_multiset(result) == to_multiset(
        [(*pair, count) for pair, count in expected.items()]
    )


def test_blocking_limits_candidate_pairs_for_names_differing_only_by_serial_number(
    spark, random, monkeypatch
):
    monkeypatch.setattr(similarity, "CROWDED_ABOVE", 20)
    serials = [f"{number:06d}" for number in random.sample(range(10**6), 200)]
    texts_df = make_dataframe(
        spark,
        [(f"Evergreen Co-Investment Vehicle No. {serial}",) for serial in serials],
        "text string",
    )
    match_count = sum(edit_distance(a, b) <= 2 for a in serials for b in serials)
    max_extra_pairs = len(serials) * similarity.CROWDED_ABOVE
    assert (
        match_count
        <= similarity.find_candidate_pairs(texts_df, texts_df).count()
        <= match_count + max_extra_pairs
    )


@pytest.mark.parametrize("crowded_above", [0, similarity.CROWDED_ABOVE])
def test_find_similar_pairs_matches_brute_force(
    spark, random, monkeypatch, crowded_above
):
    monkeypatch.setattr(similarity, "CROWDED_ABOVE", crowded_above)
    alphabet = "abé\N{ROCKET}"

    def apply_random_edits(text: str) -> str:
        for _ in range(random.randrange(4)):
            position = random.randrange(len(text) + 1)
            text = (
                text[:position]
                + random.choice(["", *alphabet])
                + text[position + random.randrange(2) :]
            )
        return text

    candidates = [
        "".join(random.choices(alphabet, k=length))
        for length in [*range(24), *range(14), 41, 51]
    ]
    probes = [apply_random_edits(text) for text in candidates * 15]
    result = similarity.find_similar_pairs(
        make_dataframe(spark, [(text,) for text in probes], "probe string"),
        "probe",
        make_dataframe(spark, [(text,) for text in candidates], "candidate string"),
        "candidate",
    )
    pairs = {
        (a, b, edit_distance(a, b))
        for a in probes
        for b in candidates
        if abs(len(a) - len(b)) <= 2
    }
    assert to_multiset(result) == to_multiset([pair for pair in pairs if pair[2] <= 2])
