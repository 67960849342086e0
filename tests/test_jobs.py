"""Tests for jobs that persist output: exit statuses, reruns and failure recovery."""

import gzip
from datetime import date, datetime
from time import monotonic

import pytest
from pyspark.errors import StreamingQueryException

from navforge.analytics import estimates
from navforge.analytics import queries as analytics
from navforge.models import specs as model_specs
from navforge.models.book import Book
from navforge.plans import incremental, restatement, specs, upsert
from navforge.quality.queries import fund_nav_quarantined, store_failures
from navforge.sources.extracts import stream_table
from navforge.sources.tables import KeyedTable, Table
from navforge.sources.warehouse import Warehouse
from navforge.streaming import queries as streams
from navforge.streaming import specs as stream_specs
from navforge.streaming.nav import CurrentFundNavSink
from navforge.workpapers.funds import nav_statement
from tests import odd_rows
from tests.builders import (
    to_multiset,
    make_company_row,
    make_fund_row,
    write_inputs,
    write_table,
)
from tests.compare import assert_matches_spec


class Stopped(Exception):
    """Simulates a crash of the whole application."""


@pytest.fixture
def stop_before(monkeypatch):
    """Make the first attempt to write a table's second batch fail."""

    def inject_failure(method: str, table_name: str) -> None:
        table_cls = KeyedTable if method == "merge" else Table
        original_write = getattr(table_cls, method)

        def fail_once(table, rows, batch):
            if table.path.endswith(f"/{table_name}") and len(table.batches()) == 1:
                monkeypatch.setattr(table_cls, method, original_write)
                raise Stopped
            return original_write(table, rows, batch)

        monkeypatch.setattr(table_cls, method, fail_once)

    return inject_failure


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


def test_reports_persist_side_outputs(spark, tmp_path, output):
    rates = [
        {"currency": "EUR", "effective_date": date(2021, 1, 1), "units_per_usd": rate}
        for rate in (0.0, 0.9)
    ]
    companies = [
        make_company_row("F", company_id, "2021-01-31", 5) for company_id in range(3)
    ]
    data_dir = write_inputs(tmp_path, fx_rates=rates, company_data=companies)
    warehouse = Warehouse(spark, output)
    analytics.fund_nav_fx(spark, data_dir, output)
    assert warehouse.read("quality", "fx_rate_issues").collect() == [
        ("EUR", date(2021, 1, 1), "unusable", 1, 0, 0)
    ]
    counts = to_multiset(analytics.approx_coverage_counts(spark, data_dir, output))
    assert (
        counts
        and to_multiset(
            estimates.estimate_coverage_counts(
                warehouse.read("marts", "coverage_summaries")
            )
        )
        == counts
    )


def test_nav_statement_is_sorted_by_fund_and_date(spark, awkward_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (row.fund_name, row.date) for row in nav_statement(spark, awkward_dir).collect()
    ]
    assert len(rows) > 100 and rows == sorted(rows)


@pytest.mark.parametrize(
    ("job", "layer", "open_table", "model"),
    [
        (
            upsert.fund_event_upsert,
            upsert.LAYER,
            incremental.get_event_table,
            "fct_fund_event",
        ),
        (
            upsert.company_valuation_upsert,
            upsert.LAYER,
            incremental.get_valuation_table,
            "fct_company_valuation",
        ),
        (
            restatement.fund_nav_restatement,
            restatement.LAYER,
            incremental.get_nav_table,
            "fund_nav",
        ),
    ],
)
def test_late_arriving_files_with_old_timestamps_are_applied(
    spark, tmp_path, output, job, layer, open_table, model
):
    def write_and_run(**landing_days: int) -> None:
        overrides_by_fund = {
            fund: {"landed_at": datetime(2025, 3, day)}
            for fund, day in landing_days.items()
        }
        funds = [
            make_fund_row(fund, "Valuation", "2021-01-31", 1, **overrides)
            for fund, overrides in overrides_by_fund.items()
        ]
        companies = [
            make_company_row(fund, 1, "2021-01-31", 1, **overrides)
            for fund, overrides in overrides_by_fund.items()
        ]
        job(
            spark,
            write_inputs(tmp_path, fund_data=funds, company_data=companies),
            output,
        )

    write_and_run(A=2)
    write_and_run(B=2, C=1)
    table = open_table(Warehouse(spark, output), layer)
    rebuilt_df = Book.open(spark, str(tmp_path)).model(model).drop("fund_sk")
    batches = table.batches()
    assert rebuilt_df.count() == 3 and to_multiset(
        table.read().select(rebuilt_df.columns)
    ) == to_multiset(rebuilt_df)
    job(spark, str(tmp_path), output)
    assert table.batches() == batches


def test_staged_rows_are_split_into_valid_and_quarantined(spark, tmp_path, output):
    rows = [
        make_fund_row("F", "Valuation", "2021-01-31", 100),
        make_fund_row("F", "Valuation", "2021-01-31", -100, transaction_index=2),
        make_fund_row("F", None, "2019-01-31", 5),
    ]
    result = fund_nav_quarantined(spark, write_inputs(tmp_path, fund_data=rows), output)
    assert result.collect() == [("F", date(2021, 1, 31), 100, -100, True)]
    quarantine_df = Warehouse(spark, output).read("quality", "fund_quarantine")
    failed_checks = dict(
        quarantine_df.select("transaction_amount", "failed_checks.check_name").collect()
    )
    assert failed_checks == {-100: ["sign_rule"], 5: ["not_null", "min_date"]}


def test_store_failures_keeps_staged_columns_and_overwrites_previous_run(
    spark, tmp_path, output
):
    store_failures(
        spark,
        write_inputs(
            tmp_path, company_data=[make_company_row("F", 1, "2021-01-31", -5)]
        ),
        output,
    )
    store_failures(
        spark,
        write_inputs(tmp_path, fund_data=[make_fund_row("F", "Call", "2021-01-31", 5)]),
        output,
    )
    failures_df = Warehouse(spark, output).read("quality", "failures")
    assert failures_df.select("model", "check_name", "sector").collect() == [
        ("stg_company", "positive", "Software")
    ]


def test_event_upsert_resumes_after_crash(spark, tmp_path, output, stop_before):
    rows = [
        row
        for row in odd_rows.tables()["fund_data"]
        if row["landed_at"].year in (2021, 2022, 2024)
    ]
    data_dir = write_inputs(tmp_path, fund_data=rows)
    stop_before("merge", "fct_fund_event")
    with pytest.raises(Stopped):
        upsert.fund_event_upsert(spark, data_dir, output)
    assert_matches_spec(
        upsert.fund_event_upsert(spark, data_dir, output),
        specs.FUND_EVENT_UPSERT,
        data_dir,
    )

    table = incremental.get_event_table(Warehouse(spark, output), upsert.LAYER)
    assert len(table.batches()) == 3
    assert incremental.merge_events(
        table, Book.open(spark, data_dir).fund_rows, table.next_batch(), 2025
    ).isEmpty()


def test_event_upsert_applies_later_files_from_same_year(spark, tmp_path, output):
    def upsert_and_get_amounts(amount: int, landed_at: datetime) -> list:
        data_dir = write_inputs(
            tmp_path,
            fund_data=[make_fund_row("F", "Call", None, amount, landed_at=landed_at)],
        )
        return [
            row.transaction_amount
            for row in upsert.fund_event_upsert(spark, data_dir, output).collect()
        ]

    assert upsert_and_get_amounts(1, datetime(2026, 1, 5)) == [1]
    assert upsert_and_get_amounts(2, datetime(2026, 1, 5, microsecond=1)) == [2]


def test_valuations_pending_late_arriving_fund_survive_mid_batch_crash(
    spark, tmp_path, output, stop_before
):
    def landing_fields(year: int, index: int = 1) -> dict:
        return {"landed_at": datetime(year, 6, 1), "transaction_index": index}

    data_dir = write_inputs(
        tmp_path,
        fund_data=[
            make_fund_row("Early", None, None, None, **landing_fields(2021)),
            make_fund_row("Late", None, None, None, **landing_fields(2022)),
        ],
        company_data=[
            make_company_row("Early", 1, None, 10, **landing_fields(2021)),
            make_company_row("Late", 1, None, 5, **landing_fields(2021)),
            make_company_row("Late", 1, None, 5, **landing_fields(2021)),
            make_company_row("Early", 1, None, 10, **landing_fields(2022, index=3)),
            make_company_row("Early", 1, None, 99, **landing_fields(2023, index=2)),
            make_company_row("Late", 1, None, None, **landing_fields(2023, index=2)),
        ],
    )
    stop_before("merge", "fct_company_valuation")
    with pytest.raises(Stopped):
        upsert.company_valuation_upsert(spark, data_dir, output)
    log_df = upsert.company_valuation_upsert(spark, data_dir, output)
    assert sorted(log_df.collect()) == [
        (2021, 1, 0, 2, 1, 10),
        (2022, 1, 0, 0, 2, 15),
        (2023, 0, 1, 0, 2, 10),
    ]


def test_restatement_recovers_from_crash_between_log_and_mart_writes(
    spark, awkward_dir, output, stop_before
):
    stop_before("merge", "fund_nav")
    with pytest.raises(Stopped):
        restatement.fund_nav_restatement(spark, awkward_dir, output)
    log_df = restatement.fund_nav_restatement(spark, awkward_dir, output)
    assert_matches_spec(log_df, specs.FUND_NAV_RESTATEMENT, awkward_dir)
    mart_df = incremental.get_nav_table(
        Warehouse(spark, output), restatement.LAYER
    ).read()
    assert_matches_spec(mart_df, model_specs.FUND_NAV, awkward_dir)


def test_restatement_reports_changes_since_previous_run(spark, tmp_path, output):
    def restate_and_get_changes(
        amount: int | None, index: int, landed_at: datetime
    ) -> list:
        row = make_fund_row(
            "F",
            "Valuation",
            "2021-01-31",
            amount,
            transaction_index=index,
            landed_at=landed_at,
        )
        log_df = restatement.fund_nav_restatement(
            spark, write_inputs(tmp_path, fund_data=[row]), output
        )
        return log_df.select("change", "old_nav", "new_nav").collect()

    assert (
        restate_and_get_changes(1, 1, datetime(2025, 6, 30, 23, 59, 59, 999999)) == []
    )
    assert restate_and_get_changes(2, 2, datetime(2025, 7, 1)) == [("restated", 1, 2)]
    assert restate_and_get_changes(None, 3, datetime(2025, 7, 2)) == [
        ("removed", 2, None)
    ]


@pytest.mark.parametrize(
    ("name", "method", "last_table"),
    [
        ("stream_landing_to_staging", "append", "malformed_lines"),
        ("stream_fund_nav", "merge", "current_nav"),
        ("stream_company_nav_scaled", "merge", "company_nav_scaled"),
        ("stream_latest_valuation", "merge", "latest_valuation"),
        ("stream_quality_monitor", "merge", "arrival_quality"),
    ],
)
def test_stream_output_is_independent_of_order_batching_and_crashes(
    spark, tmp_path, output, stop_before, name, method, last_table
):
    job = getattr(streams, name)
    tables = odd_rows.tables()
    data_dir = write_inputs(tmp_path / "in", country_map=tables.pop("country_map"))

    def write_and_run(part: int):
        write_inputs(
            tmp_path / "in", **{table: rows[part::3] for table, rows in tables.items()}
        )
        return job(spark, data_dir, output)

    write_and_run(0)
    stop_before(method, last_table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        write_and_run(1)
    # Only the last two parts contain well-formed company lines, so only two load timestamps appear.
    assert_matches_spec(
        write_and_run(2), getattr(stream_specs, name.upper()), data_dir, loads=2
    )


def test_stateful_stream_replays_written_but_uncommitted_batch(
    spark, tmp_path, output, monkeypatch
):
    original_merge = KeyedTable.merge

    def merge_then_crash(table, rows, batch):
        original_merge(table, rows, batch)
        raise Stopped

    data_dir = write_inputs(
        tmp_path / "in", company_data=[make_company_row("F", 1, "2021-01-31", 5)]
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patched.setattr(KeyedTable, "merge", merge_then_crash)
        streams.stream_quality_monitor(spark, data_dir, output)
    write_inputs(
        tmp_path / "in", company_data=[make_company_row("F", 2, "2021-01-31", 5)]
    )
    assert streams.stream_quality_monitor(spark, data_dir, output).select(
        "row_count"
    ).collect() == [(2,)]


def test_retracted_valuations_roll_back_then_delete_streamed_nav(
    spark, tmp_path, output
):
    def stream_and_get_navs(*rows: dict) -> list:
        current_nav_df = streams.stream_fund_nav(
            spark, write_inputs(tmp_path, fund_data=rows), output
        )
        return [row.nav for row in current_nav_df.collect()]

    assert stream_and_get_navs(
        make_fund_row("F", "Valuation", "2021-01-31", 1),
        make_fund_row("F", "Valuation", "2021-02-28", 2),
    ) == [2]
    assert stream_and_get_navs(
        make_fund_row("F", "Valuation", "2021-02-28", None, transaction_index=2)
    ) == [1]
    assert (
        stream_and_get_navs(
            make_fund_row("F", "Valuation", "2021-01-31", None, transaction_index=2)
        )
        == []
    )


def test_restart_with_different_run_date_updates_nav_without_new_data(
    spark, tmp_path, output
):
    rows = [
        make_fund_row("F", "Valuation", "2026-03-31", 1),
        make_fund_row("F", "Valuation", "2026-06-30", 2),
    ]
    data_dir = write_inputs(tmp_path, fund_data=rows)
    for month, expected_nav in [(4, 1), (7, 2), (5, 1)]:
        assert (
            streams.stream_fund_nav(
                spark, data_dir, output, run_date=date(2026, month, 1)
            )
            .first()
            .nav
            == expected_nav
        )


def test_polling_stream_processes_new_files_across_compaction(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("navforge.sources.tables.WRITES_PER_FOLD", 2)
    data_dir = write_inputs(
        tmp_path, fund_data=[make_fund_row("F", "Valuation", "2021-01-01", 100)]
    )
    sink = CurrentFundNavSink(Warehouse(spark, output), date(2026, 4, 1))
    query = sink.start(
        stream_table(spark, data_dir, "fund_data"), every="100 milliseconds"
    )
    deadline = monotonic() + 180
    try:
        for call_count in range(1, 4):
            write_table(
                tmp_path,
                "fund_data",
                [make_fund_row("F", "Call", f"2021-02-0{call_count}", 1)],
            )
            while sink.current.read().filter(f"nav = {100 + call_count}").isEmpty():
                assert not query.awaitTermination(0.2) and monotonic() < deadline
        query.processAllAvailable()
    finally:
        query.stop()
    assert "tier" in sink.events.folders()[0]
