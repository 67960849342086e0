"""Tests for fund name matching and entity resolution, using synthetic misspellings."""

from collections import Counter, defaultdict

from navforge.identity import names, queries
from navforge.models.specs import STG_FUND
from navforge.quality.specs import CHECK_RELATIONSHIPS
from navforge.sources.warehouse import Warehouse
from tests.brute_force import edit_distance
from tests.builders import to_multiset, make_company_row, make_fund_row, write_inputs
from tests.compare import fetch_rows


def make_quarterly_valuations(
    name: str, year: int = 2021, first_index: int = 1, size: float = 1000.0
) -> list[dict]:
    """Build four quarterly valuation rows with consecutive transaction indexes."""
    return [
        make_fund_row(
            name,
            "Valuation",
            f"{year}-{month:02d}-28",
            10,
            transaction_index=index,
            fund_size=size,
        )
        for index, month in enumerate((3, 6, 9, 12), first_index)
    ]


def test_orphan_fund_matching_matches_brute_force(spark, awkward_dir):
    def normalize(name: str) -> str:
        return "".join(name.lower().split())

    name_counts = Counter(row[0] for row in fetch_rows(awkward_dir, STG_FUND))
    expected = []
    for orphan, *_ in fetch_rows(awkward_dir, CHECK_RELATIONSHIPS):
        ranked = sorted(
            (
                edit_distance(normalize(orphan), normalize(name)),
                -name_counts[name],
                name,
            )
            for name in filter(normalize, name_counts)
        )
        matches = [(name, distance) for distance, _, name in ranked if distance <= 2]
        expected.append(
            (orphan, *(matches[0] if matches else (None, None)), len(matches))
        )
    assert to_multiset(queries.orphan_fund_matching(spark, awkward_dir)) == to_multiset(
        expected
    )


def test_resolves_name_variants_without_merging_different_series(spark, tmp_path):
    funds = [
        *make_quarterly_valuations("Harbour Growth II, L.P.", size=200.0),
        *make_quarterly_valuations("Harbour Growth III, L.P.", size=300.0),
        *make_quarterly_valuations("Harbour Growth III-B", size=50.0),
        *make_quarterly_valuations("Harbor Growth II", size=70.0),
        *make_quarterly_valuations("Old Mill Ventures I", size=90.0),
        *make_quarterly_valuations(
            "Newgate Capital I", year=2022, first_index=5, size=90.0
        ),
        make_fund_row(
            "Harbuor Growth III, L.P.",
            "Valuation",
            "2021-12-28",
            77,
            transaction_index=9,
        ),
    ]
    reported_names = [
        "HARBOUR  GROWTH 2 (Main)",
        "Harbour Growht III",
        "Harbour Growth IV, L.P.",
        "Harbo Growth II x",
    ]
    data_dir = write_inputs(
        tmp_path / "in",
        fund_data=funds,
        company_data=[
            make_company_row(name, 1, "2021-12-28", 5) for name in reported_names
        ],
    )
    rows = queries.fund_master_resolution(
        spark, data_dir, str(tmp_path / "out")
    ).collect()

    matches_by_fund = defaultdict(dict)
    for row in rows:
        matches_by_fund[row.fund_id][row.fund_name] = row.matched_by
    assert sorted(matches_by_fund.values(), key=min) == [
        {"Harbour Growth II, L.P.": "master", "HARBOUR  GROWTH 2 (Main)": "spelling"},
        {"Harbo Growth II x": "unresolved"},
        {"Harbor Growth II": "master"},
        {
            "Harbour Growth III, L.P.": "master",
            "Harbuor Growth III, L.P.": "misspelling",
            reported_names[1]: "misspelling",
        },
        {"Harbour Growth III-B": "master"},
        {"Harbour Growth IV, L.P.": "unresolved"},
        {"Newgate Capital I": "master", "Old Mill Ventures I": "renaming"},
    ]

    warehouse = Warehouse(spark, str(tmp_path / "out"))
    fund_iii_id = next(
        row.fund_id for row in rows if row.fund_name == reported_names[1]
    )
    events = warehouse.read("master", "fct_fund_event").collect()
    assert sorted(
        row.transaction_amount for row in events if row.fund_id == fund_iii_id
    ) == [10, 10, 10, 77]
    assert warehouse.read("master", "fct_company_valuation").count() == 2


def test_sibling_fund_without_ledger_is_not_matched_as_misspelling(spark, tmp_path):
    siblings = {
        "Stone Partners III-A Feeder": "Stone Partners III-B Feeder",
        "Meadow Capital Fund Five": "Meadow Capital Fund Nine",
        "Harbour Growth XL": "Harbour Growth XLI",
    }
    funds = [
        row
        for size, name in enumerate(siblings, 1)
        for row in make_quarterly_valuations(name, size=float(size))
    ]
    companies = [
        make_company_row(name, 1, "2021-12-28", 5) for name in siblings.values()
    ]
    resolved_df = queries.fund_master_resolution(
        spark, write_inputs(tmp_path, fund_data=funds, company_data=companies)
    )
    assert len({row.fund_id for row in resolved_df.collect()}) == 6


def test_extract_series_parses_numerals_and_number_words(spark):
    expected = {
        "Oak MCMXCIV": "1994",
        "Oak XLIX": "49",
        "Oak Twelve": "12",
        "Third Oak": "3",
        "Oak 3b Feeder": "3-b",
    }
    expected["Oak Mid Market"] = ""
    names_df = spark.createDataFrame([(name,) for name in expected], "name string")
    assert (
        dict(
            names_df.select(
                "name", names.extract_series(names.normalize_fund_name("name"))
            ).collect()
        )
        == expected
    )


def test_fund_id_is_stable_when_former_name_arrives_late(spark, tmp_path):
    def resolve_fund_ids(rows: list[dict]) -> list[str]:
        data_dir = write_inputs(tmp_path / "in", fund_data=rows)
        return [
            row.fund_id
            for row in queries.fund_master_resolution(
                spark, data_dir, str(tmp_path / "out")
            ).collect()
        ]

    initial_ids = resolve_fund_ids(
        make_quarterly_valuations("Newgate Capital I", year=2022, first_index=5)
    )
    assert (
        resolve_fund_ids(make_quarterly_valuations("Old Mill Ventures I"))
        == initial_ids * 2
    )
