"""Test pigeonhole matching against a reference edit distance implementation, using deliberately corrupted texts."""

from collections import Counter
from random import Random

import pytest

from navforge.llm.batches import to_code_points
from navforge.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    with_leaks,
)
from navforge.llm.edit_search import PatternIndex
from tests.llm.prose import generate_paragraph

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def edit_distance_last_row(pattern: str, text: str, anchored: bool) -> list[int]:
    row = list(range(len(text) + 1)) if anchored else [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for pos, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[pos] + (pattern_char != text_char),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(rng: Random, text: str, num_edits: int, alphabet: str) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("alphabet", ["ab", "abcdé🙂¡"])
@pytest.mark.parametrize("error_rate", [0, 0.03, 0.1, 0.3])
def test_search_finds_exactly_the_matches_within_edit_budget(alphabet, error_rate):
    rng = Random(3)

    def random_text(min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    patterns = [random_text(5, 110) for _ in range(6)]
    budgets = [int(error_rate * len(pattern)) for pattern in patterns]
    texts = [""] + [
        random_text(0, padding)
        + apply_random_edits(rng, pattern, rng.randint(0, 2 * budget + 1), alphabet)
        + random_text(0, padding)
        for pattern, budget in zip(patterns, budgets)
        for padding in (0, 0, 0, 3, 40, 40)
    ]
    expected = set()
    for text_idx, text in enumerate(texts):
        for pattern_idx, pattern in enumerate(patterns):
            row = edit_distance_last_row(pattern, text, anchored=False)
            if min(row) <= budgets[pattern_idx]:
                expected.add((text_idx, pattern_idx, min(row), row.index(min(row))))

    code_points, offsets = to_code_points(texts)
    matches = list(PatternIndex(patterns, budgets).search(code_points, offsets))
    assert expected
    assert {
        (text_idx, pattern_idx, edits, end - offsets[text_idx])
        for text_idx, pattern_idx, edits, _, end in matches
    } == expected
    for _, pattern_idx, edits, start, end in matches:
        assert (
            edit_distance_last_row(
                patterns[pattern_idx], "".join(texts)[start:end], anchored=True
            )[-1]
            == edits
        )


@pytest.mark.parametrize("block_chars", [100, 2_000_000])
def test_detects_leaks_in_edge_case_rows(spark, block_chars):
    rng = Random(4)
    first, second, clean = (generate_paragraph(rng, 3)[:-1] for _ in range(3))
    reformatted = first.upper().replace(" ", " ,\n")
    rows = [
        (1, f"🙂 {first} {first}"),
        (2, reformatted),
        (3, second[:40] + "qq" + second[42:]),
        (4, None),
        (5, ""),
    ]
    rows += [
        (6, clean),
        (6, clean),
        (7, first[: len(first) // 2]),
        (None, f"{clean} " * 8_000 + second),
    ]
    docs_df = spark.createDataFrame(rows, DOCS).selectExpr(
        "*", "0 AS item_id", "0 AS distance"
    )
    items_df = spark.createDataFrame(
        [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "the")], ITEMS
    )
    rules = LeakRules(block_chars=block_chars)

    leak_offset = (len(clean) + 1) * 8_000
    assert sorted(
        map(tuple, find_leaks(docs_df, items_df, rules).collect()), key=str
    ) == [
        (1, 1, 0, 2, 2 + len(first)),
        (2, 1, 0, 0, len(reformatted)),
        (3, None, 2, 0, len(second)),
        (None, None, 0, leak_offset, leak_offset + len(second)),
    ]
    assert sorted(
        map(tuple, drop_contaminated(docs_df, items_df, rules).collect())
    ) == [(*row, 0, 0) for row in rows[3:8]]


@pytest.mark.parametrize("block_chars", [1, 2_000_000])
def test_reports_leaks_per_row_for_null_or_duplicate_ids(spark, block_chars):
    rng = Random(6)
    *leaked, clean = (generate_paragraph(rng, 2) for _ in range(4))
    cases = [
        (None, leaked[0], (0,)),
        (None, clean, ()),
        (1, None, ()),
        (1, " ".join(leaked[::-1]), (0, 1, 2)),
    ]
    cases += [(1, leaked[1], (1,))] * 2
    docs_df = spark.createDataFrame([case[:2] for case in cases], DOCS).selectExpr(
        "*", "0 AS leaks"
    )
    result_df = with_leaks(
        docs_df,
        spark.createDataFrame([*enumerate(leaked)], ITEMS),
        LeakRules(block_chars=block_chars),
    )
    assert Counter(
        (*row[:2], tuple(leak.item_id for leak in row.leaks))
        for row in result_df.collect()
    ) == Counter(cases)


def test_empty_tables(spark):
    row = (1, generate_paragraph(Random(5)))
    docs_df = spark.createDataFrame([row], DOCS)
    items_df = spark.createDataFrame([row], ITEMS)
    assert (
        find_leaks(docs_df.limit(0), items_df).collect()
        == find_leaks(docs_df, items_df.limit(0)).collect()
        == []
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 1
    assert (
        with_leaks(docs_df.limit(0), items_df).collect()
        == with_leaks(docs_df, items_df.limit(0)).first().leaks
        == []
    )
