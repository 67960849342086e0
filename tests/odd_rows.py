"""Synthetic, deliberately malformed rows for edge-case tests.

Each column is sampled from a small set of values, so ties, duplicates, nulls and boundary values occur in
combinations that hand-written cases would miss.
"""

from datetime import date, datetime, timedelta
from math import inf, nan
from random import Random

from tests.builders import COMPANY_HEADER, FUND_HEADER, make_landing_rows

NBSP = "\N{NO-BREAK SPACE}"
FUNDS = [
    *[f"Odd Fund {numeral}" for numeral in ("I", "II", "III", "IV", "V", "VI")],
    *[
        f"{NBSP}Odd Fund I\t",
        "ODD FUND I",
        "Odd  Fund II",
        'Émile "Quote", L.P.',
        "#1 Fund",
        "Line\nBreak",
        "  ",
        None,
    ],
]
COMPANIES = [
    "Alpha",
    " Alpha",
    "ALPHA",
    "Beta, Inc.",
    "Gam ma",
    "Gamma",
    "Zeta \N{ROCKET}",
    "Zeta ｚ",
    "",
    None,
]
DATES = [
    *[
        date(2021, 3, 31),
        date(2021, 6, 30),
        date(2021, 7, 1),
        date(2021, 9, 30),
        date(2021, 12, 27),
    ],
    *[
        date(2021, 12, 28),
        date(2022, 2, 28),
        date(2024, 12, 31),
        date(2025, 7, 3),
        date(2025, 7, 4),
    ],
    *[
        date(2025, 12, 31),
        date(2026, 4, 1),
        date(2026, 4, 2),
        date(2019, 12, 31),
        date(2035, 3, 31),
        None,
    ],
]
AMOUNTS = [
    100.0,
    100.0,
    250.25,
    1 / 3,
    -100.0,
    -40.5,
    0.0,
    5e-10,
    0.005,
    123456.789012345678,
    None,
    nan,
    inf,
    9.9e37,
]
LABELS = [
    " r&d SERVICES\t",
    "children's a=b",
    "e-commerce/é",
    "n/a",
    f" N/A{NBSP}",
    "",
    "venture CAPITAL",
    None,
]
COUNTRIES = [
    "V.D.R.",
    " vdr ",
    "Atlantis",
    "ATLANTIS",
    "n/a",
    "NA",
    "12",
    "",
    "Nowhere",
    "Void",
    None,
]
COUNTRY_ALIASES = {
    "N.A.": "Narnia",
    "na": " Narnia",
    "nowhere": None,
    "void": "",
    "42": "X",
    None: "Y",
}


def tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows for every input table."""
    rng = Random(7)
    return {
        "fund_data": [_random_fund_row(rng) for _ in range(700)],
        "company_data": [_random_company_row(rng) for _ in range(2500)],
        "landing_lines": _make_landing_lines(),
        "country_map": [
            {"raw_value": raw, "country_standard": standard}
            for raw, standard in COUNTRY_ALIASES.items()
        ],
        "fx_rates": [_random_fx_rate(rng) for _ in range(120)],
    }


def _random_transaction(rng: Random) -> dict:
    transaction_date = rng.choice(DATES)
    lag = timedelta(
        days=rng.choice([-3, 0, 45, 46, 120, 121, 900]), hours=rng.choice([0, 23])
    )
    landed_at = (
        datetime.combine(transaction_date or date(2023, 1, 1), datetime.min.time())
        + lag
    )
    return {
        "transaction_date": transaction_date,
        "transaction_amount": rng.choice(AMOUNTS),
        "sector": rng.choice(LABELS),
        "country": rng.choice(COUNTRIES),
        "region": rng.choice(LABELS),
        "source_filename": f"odd/{rng.randrange(3)}.csv",
        "landed_at": min(max(landed_at, datetime(2020, 1, 1)), datetime(2026, 4, 3)),
    }


def _random_fund_row(rng: Random) -> dict:
    valuation_variants = ["Valuation", " valuation\t", "VALUATION"]
    transaction_types = [
        *valuation_variants,
        "Call",
        "call ",
        "Distribution",
        "Commitment",
        "fee-x",
        " ",
        None,
    ]
    return {
        **_random_transaction(rng),
        "fund_name": rng.choice(FUNDS),
        "fund_size": rng.choice(
            [3000.0] * 12 + [7000.5, 0.4, -2.5, None, nan, 2.0**63]
        ),
        "transaction_type": rng.choice(transaction_types),
        "transaction_index": rng.choice(
            [1.0, 1.0, 2.0, 1.0000003, 0.0, -1.5, None, nan, 1e20]
        ),
    }


def _random_company_row(rng: Random) -> dict:
    return {
        **_random_transaction(rng),
        "fund_name": rng.choice([*FUNDS, "Odd Fnud III", "Nobody's Fund"]),
        "company_id": rng.choice([-7, 0, 1, 2, 3, 10, 2**62, None]),
        "company_name": rng.choice(COMPANIES),
        "transaction_type": rng.choice(
            ["Valuation"] * 6 + [f"valuation{NBSP}", "write-off", "", None]
        ),
        "transaction_index": rng.choice([1, 1, 2, 0, -(2**63), 2**63 - 1, None]),
    }


def _random_fx_rate(rng: Random) -> dict:
    return {
        "currency": rng.choice(["ODD", "odd", "", None]),
        "effective_date": rng.choice(DATES),
        "units_per_usd": rng.choice([1.25, 1.5, 0.75, 0.0, -1.0, nan, inf, None]),
        "published_at": rng.choice([datetime(2022, 1, 1), datetime(2023, 1, 1), None]),
    }


def _make_landing_lines() -> list[dict]:
    fund_lines = [
        '"Odd, ""Q"" Fund",1e3,Valuation,+1,2021-03-31,1.5E2, pe ,"",',
        "Odd Fund I,3000,Valuation,2,2021-06-30,-0.5,,,",
        "Odd Fund I,3000,Valuation,2,2021-06-30,-0.5,,,",
        'Odd Fund I,"3000",,2,,,"""",a,b',
        *["", "   ", "\t", ",,,,,,,,", ",,,,,,,", "End of report"],
        *[
            f"Odd Fund I,{size},Call,1,2021-06-30,1,,,"
            for size in ('"1,250.00"', "#REF!", "NaN", " 1", "1d", "0x1")
        ],
        *[
            f"Odd Fund I,1,Call,1,{raw_date},1,,,"
            for raw_date in (
                "2023-02-30",
                "2024-02-29",
                "2021-6-30",
                "2021",
                "2021-06-30 ",
            )
        ],
        *[
            f"{name},1,Call,1,2021-06-30,1,,,"
            for name in ('"Open', 'In"side', '"Closed"early', ' "Padded"')
        ],
    ]
    company_lines = [
        *[
            f"Odd Fund I,{company_id},Alpha,Valuation,1,2021-06-30,7,N/A,vdr,"
            for company_id in ("2.5", "+4", "-5", 2**63, 8)
        ],
        'Odd Fund I,9,"' + 'long, ""name"" ' * 2000 + '",Valuation,1,2021-06-30,3,,,',
    ]
    return [
        *make_landing_rows(
            "odd/a b+c/fund_data.csv",
            "fund_data",
            [FUND_HEADER.upper() + ",,x y,x y", *fund_lines],
        ),
        *make_landing_rows(
            "odd/headless/fund_data.csv", "fund_data", ["", *fund_lines[:2]]
        )[1:],
        *make_landing_rows("odd/bare/fund_data.csv", "fund_data", [""]),
        *make_landing_rows(
            "odd/company_data.csv",
            "company_data",
            [f"\N{BYTE ORDER MARK}{COMPANY_HEADER}", *company_lines],
        ),
    ]
