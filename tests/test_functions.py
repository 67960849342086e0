"""Test column functions against exact Python arithmetic and explicit expected values."""

import hashlib
import math
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import product
from random import Random

import pytest
from pyspark.sql.types import DateType, DoubleType, LongType

from navforge.functions import casts, dates, money, text
from navforge.operators.allocation import prorate
from tests.builders import make_dataframe

BILLION = 10**9


def amount(unscaled: int) -> Decimal:
    return Decimal(f"{unscaled}E-9")


def round_to_decimal(exact: Fraction) -> Decimal | None:
    """Round to 9 decimal places, half away from zero. Return None if the result exceeds 38 digits."""
    magnitude = math.floor(abs(exact) * BILLION + Fraction(1, 2))
    return (
        amount(magnitude if exact >= 0 else -magnitude) if magnitude < 10**38 else None
    )


def random_amount(rng: Random, max_digits: int = 38) -> Decimal:
    return amount(rng.choice([-1, 1]) * rng.randrange(10 ** rng.randint(1, max_digits)))


def apply_column_function(spark, values: list, ddl_type: str, function) -> list:
    df = make_dataframe(spark, list(enumerate(values)), f"place int, value {ddl_type}")
    return [row[1] for row in sorted(df.select("place", function("value")).collect())]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_arithmetic_is_exact_over_full_decimal_range(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = Random(1)
    edge_values = [
        amount(sign * n)
        for n in (0, 1, 3, BILLION // 2, 2 * BILLION, 10**37, 10**38 - 1)
        for sign in (1, -1)
    ]
    pairs = [
        *product(edge_values, edge_values),
        *[(random_amount(rng), random_amount(rng)) for _ in range(4000)],
    ]
    operations = [money.add, money.subtract, money.multiply, money.divide]
    results_df = make_dataframe(
        spark, pairs, "a decimal(38,9), b decimal(38,9)"
    ).select(
        "a",
        "b",
        *[operation("a", "b") for operation in operations],
        money.negate("a"),
        money.absolute("a"),
    )
    assert {dtype for _, dtype in results_df.dtypes} == {money.MONEY}
    for row in results_df.collect():
        a, b = Fraction(row.a), Fraction(row.b)
        expected = [a + b, a - b, a * b, a / b if b else None, -a, abs(a)]
        assert list(row[2:]) == [
            None if exact is None else round_to_decimal(exact) for exact in expected
        ], (row.a, row.b)


def test_null_propagates_in_arithmetic_but_sums_as_zero(spark):
    df = make_dataframe(spark, [(None, Decimal(1))], "a decimal(38,9), b decimal(38,9)")
    results_df = df.select(
        money.add("b", "a", "b"), money.multiply("a", "b"), money.divide("b", "a")
    )
    assert results_df.first() == (None, None, None)
    assert df.agg(money.exact_sum("a")).first() == (0,)


def test_prorate_returns_exact_floor_and_remainder(spark):
    rng = Random(2)
    cases = []
    for _ in range(2000):
        part, whole = sorted(
            [random_amount(rng, 36), random_amount(rng, 36) or amount(1)], key=abs
        )
        cases.append(
            (rng.randrange(-(10**17), 10**17) // 10 ** rng.randrange(18), part, whole)
        )
    df = make_dataframe(
        spark, cases, "cents long, part decimal(38,9), whole decimal(38,9)"
    )
    for cents, part, whole, floor, remainder in prorate(
        df, "cents", "part", "whole"
    ).collect():
        exact = cents * Fraction(part) / Fraction(whole)
        assert floor == math.floor(exact)
        assert Fraction(remainder) == exact % 1 * abs(Fraction(whole)) * 1000


def test_to_cents_rounds_half_away_from_zero(spark):
    values = [
        Decimal(literal)
        for literal in ("0.005", "-0.005", "0.004999999", "12.345", "1E+20")
    ]
    assert apply_column_function(spark, values, money.MONEY, money.to_cents) == [
        1,
        -1,
        0,
        1235,
        None,
    ]


def test_to_money_uses_shortest_decimal_representation(spark):
    rng = Random(3)
    values = [
        0.1,
        5e-10,
        -5e-10,
        4.9e-10,
        2e23,
        1e23,
        2.82879384806159e17,
        9.9e28,
        1e29,
        9.9e37,
    ]
    values += [10 ** rng.uniform(-10, 15.9) for _ in range(3000)]
    values += [
        float(f"{10 ** rng.uniform(15, 29):.{rng.randrange(15)}e}") for _ in range(3000)
    ]
    assert apply_column_function(spark, values, "double", casts.to_money) == [
        round_to_decimal(Fraction(repr(value))) for value in values
    ]
    assert (
        apply_column_function(
            spark, [math.nan, math.inf, -math.inf, None], "double", casts.to_money
        )
        == [None] * 4
    )


def test_round_and_ceil_doubles_to_long(spark):
    values = [
        2.5,
        -2.5,
        0.49999999999999994,
        1.0000003,
        -0.5,
        -(2.0**63),
        2.0**63,
        math.nan,
        -math.inf,
        None,
    ]
    assert apply_column_function(spark, values, "double", casts.round_to_long) == [
        3,
        -3,
        0,
        1,
        -1,
        -(2**63),
        None,
        None,
        None,
        None,
    ]
    assert apply_column_function(spark, values, "double", casts.ceil_to_long) == [
        3,
        -2,
        1,
        2,
        0,
        -(2**63),
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            LongType(),
            {
                "+7": 7,
                "-007": -7,
                "2.5": None,
                "7 ": None,
                "7\n": None,
                str(2**63): None,
            },
        ),
        (
            DoubleType(),
            {"1.5e3": 1500.0, "-2": -2.0, "NaN": None, "1d": None, "1,000": None},
        ),
        (
            DateType(),
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-30": None,
                "2021": None,
                "0000-01-01": None,
            },
        ),
    ],
)
def test_text_is_parsed_strictly(spark, data_type, cases):
    assert apply_column_function(
        spark, list(cases), "string", lambda value: casts.parse_strict(value, data_type)
    ) == list(cases.values())


@pytest.mark.parametrize("trim", [text.trim, text.trim_name])
def test_trim_removes_all_leading_and_trailing_whitespace(spark, trim):
    padded = [f"{space}é  x{space} " for space in text.WHITESPACE]
    assert set(apply_column_function(spark, padded, "string", trim)) == {"é  x"}
    unchanged = ["a", "é", "", "\N{ZERO WIDTH SPACE}a", None]
    assert apply_column_function(spark, unchanged, "string", trim) == unchanged


@pytest.mark.parametrize("usual", [(), ("Call", "Private Equity")])
def test_normalize_label(spark, usual):
    cases = {
        " CALL ": "Call",
        "private\N{NO-BREAK SPACE}equity\t": "Private\N{NO-BREAK SPACE}Equity",
        "r&d - LABS/x_y": "R&D - Labs/X_Y",
        "CHILDREN'S a=b c`d 3rd": "Children's A=b C`d 3rd",
        "(élan)  vital.": "(Élan)  Vital.",
        " \t": None,
        None: None,
    }
    assert apply_column_function(
        spark, list(cases), "string", lambda value: text.normalize_label(value, usual)
    ) == list(cases.values())


def test_normalized_and_surrogate_keys(spark):
    names = [" Drévonne\N{NO-BREAK SPACE}II, L.P. 2"]
    assert apply_column_function(spark, names, "string", text.country_key) == [
        "drvonneiilp"
    ]
    assert apply_column_function(spark, names, "string", text.name_key) == [
        "drévonneii,l.p.2"
    ]
    assert apply_column_function(spark, names, "string", text.normalize_words) == [
        "drévonne ii lp 2"
    ]
    value_key, empty_key, null_key = apply_column_function(
        spark, ["é", "", None], "string", text.surrogate_key
    )
    assert value_key == hashlib.md5("é".encode()).hexdigest()
    assert empty_key != null_key


def test_quarter_functions(spark):
    input_dates = [date(2023, 12, 31), date(2024, 1, 1), date(2024, 5, 31)]
    quarter_ends = apply_column_function(
        spark,
        input_dates,
        "date",
        lambda value: dates.quarter_end(dates.quarter_number(value)),
    )
    assert quarter_ends == [date(2023, 12, 31), date(2024, 3, 31), date(2024, 6, 30)]
    assert apply_column_function(spark, input_dates, "date", dates.is_quarter_end) == [
        True,
        False,
        False,
    ]


def test_title_case_uppercases_initial_digraphs_and_sharp_s(spark):
    expected = {
        "ǆa": "Ǆa",
        "ǄǄ ǈ": "Ǆǆ Ǉ",
        "ßeta": "ẞeta",
        "straße ßß-ǳ": "Straße ẞß-Ǳ",
        "ssang": "Ssang",
    }
    expected |= {"-ß": "-ẞ", " -a": " -A", "a--b": "A--B", "- ß ": "- ẞ "}
    raw_df = spark.createDataFrame([(raw,) for raw in expected], "raw string")
    assert dict(raw_df.select("raw", text.title_case("raw")).collect()) == expected
