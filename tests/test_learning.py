"""Tests that the ML models beat their baselines on held-out data without data leakage."""

from datetime import date
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from navforge.learning import capital_calls, peers, queries, specs, valuations
from navforge.models import specs as models
from navforge.models.book import Book
from navforge.sources.warehouse import Warehouse
from tests.builders import to_multiset, make_company_row, make_fund_row, write_inputs
from tests.compare import assert_matches_spec, fetch_rows

CUTOFF_DATE = date(2024, 12, 31)


def read_input_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def filter_to_cutoff(rows: list[dict]) -> list[dict]:
    return [
        row
        for row in rows
        if row["transaction_date"] and row["transaction_date"] <= CUTOFF_DATE
    ]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "out"))


def read_stored_table(warehouse: Warehouse, name: str):
    return warehouse.read(queries.LAYER, name)


def test_sector_imputation_beats_majority_class_baseline(spark, sample_dir, warehouse):
    predictions = queries.sector_imputation(spark, sample_dir, warehouse.root)
    held_out = predictions.toPandas().dropna()
    metrics = read_stored_table(warehouse, "sector_evaluation").first()
    assert metrics.accuracy == pytest.approx(
        (held_out.known_sector == held_out.predicted_sector).mean()
    )
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.3

    imputed_df = predictions.where("known_sector IS NULL").drop("known_sector")
    assert to_multiset(
        queries.score_sectors(spark, sample_dir, warehouse.root)
    ) == to_multiset(imputed_df)


def test_sector_imputation_avoids_label_leakage_and_handles_null_names(spark, tmp_path):
    companies = [
        (1, "Acme Remedies", "Health"),
        (2, "Bolt Remedies", "Health"),
        (3, "Core Compute", "Software"),
        (5, "Dune Remedies", "Leak"),
        (10, "Dune Compute", "Leak"),
        (11, None, "n/a"),
    ]
    rows = [
        make_company_row(None, company_id, None, None, company_name=name, sector=sector)
        for company_id, name, sector in companies
    ]
    result = queries.sector_imputation(
        spark, write_inputs(tmp_path, company_data=rows)
    ).collect()
    assert sorted(row[:2] for row in result) == [(5, "Leak"), (10, "Leak"), (11, None)]
    assert all(
        row.predicted_sector in ("Health", "Software") and 0 < row.confidence <= 1
        for row in result
    )


def test_valuation_forecast_beats_naive_baseline_without_lookahead(
    spark, sample_dir, warehouse, tmp_path
):
    forecasts = queries.valuation_forecast(spark, sample_dir, warehouse.root)
    labeled = (
        forecasts.toPandas()
        .dropna()
        .astype({"base_amount": float, "actual_amount": float})
    )
    predictions = labeled[["predicted_amount", "base_amount"]]
    model_error, baseline_error = (
        np.log(predictions.div(labeled.actual_amount, axis=0)).abs().median()
    )
    assert model_error <= 0.95 * baseline_error
    assert read_stored_table(
        warehouse, "valuation_evaluation"
    ).first() == pytest.approx((len(labeled), model_error, baseline_error), rel=0.01)
    latest_df = forecasts.where("base_date = '2025-12-31'")
    assert to_multiset(
        queries.score_valuations(spark, sample_dir, warehouse.root)
    ) == to_multiset(latest_df)

    companies = filter_to_cutoff(read_input_rows(sample_dir, "company_data"))
    cutoff_dir = write_inputs(
        tmp_path / "past",
        fund_data=read_input_rows(sample_dir, "fund_data"),
        company_data=companies,
    )
    cutoff_forecasts = {
        row[:3]: row.predicted_amount
        for row in queries.valuation_forecast(spark, cutoff_dir).collect()
    }
    assert cutoff_forecasts == pytest.approx(
        {
            row[:3]: row[-1]
            for row in forecasts.collect()
            if row.base_date == CUTOFF_DATE
        }
    )


def test_recent_quarter_end_valuations_get_finite_positive_forecasts(
    spark, awkward_dir
):
    forecasts = queries.valuation_forecast(spark, awkward_dir)
    assert_matches_spec(
        forecasts.drop("predicted_amount"), specs.FORECAST_VALUATIONS, awkward_dir
    )
    assert all(0 < row.predicted_amount < np.inf for row in forecasts.collect())


def test_unit_error_does_not_propagate_to_forecast(spark, tmp_path):
    amounts = {"2024-06-30": 100, "2024-09-30": 110, "2024-12-31": 120_000}
    rows = [
        make_company_row("F", 1, date_str, amount)
        for date_str, amount in amounts.items()
    ]
    examples = valuations.examples(
        Book.open(spark, write_inputs(tmp_path, company_data=rows)).latest_valuations
    )
    forecasts = valuations.predict(valuations.fit(examples), examples)
    assert all(row.predicted_amount < 200 for row in forecasts.collect())


def test_capital_call_forecast_beats_both_baselines_without_lookahead(
    spark, sample_dir, warehouse, tmp_path
):
    forecasts = queries.capital_call_forecast(spark, sample_dir, warehouse.root)
    funds = forecasts.toPandas().set_index("fund_name").astype(float)
    errors = [
        ((prediction - funds.actual_calls).abs() / funds.committed).clip(upper=1).mean()
        for prediction in (funds.predicted_calls, 0, funds.previous_calls)
    ]
    assert errors[0] <= 0.9 * min(errors[1:])
    assert read_stored_table(
        warehouse, "capital_call_evaluation"
    ).first() == pytest.approx((len(funds), *errors))

    cutoff_dir = write_inputs(
        tmp_path / "past",
        fund_data=filter_to_cutoff(read_input_rows(sample_dir, "fund_data")),
    )
    cutoff_model = capital_calls.fit(
        Book.open(spark, cutoff_dir).nav_trail, CUTOFF_DATE
    )
    assert to_multiset(cutoff_model) == to_multiset(
        read_stored_table(warehouse, "capital_call_model")
    )
    cutoff_forecasts = queries.score_capital_calls(
        spark, cutoff_dir, warehouse.root, CUTOFF_DATE
    )
    assert to_multiset(cutoff_forecasts.drop("actual_calls")) == to_multiset(
        forecasts.drop("actual_calls")
    )


def test_committed_funds_get_finite_non_negative_call_forecasts(spark, awkward_dir):
    forecasts = queries.capital_call_forecast(spark, awkward_dir)
    assert_matches_spec(
        forecasts.drop("predicted_calls"), specs.COMMITTED_FUNDS, awkward_dir
    )
    assert all(0 <= row.predicted_calls < np.inf for row in forecasts.collect())


def test_peer_groups_have_low_inertia_and_exact_centroid_distances(spark, sample_dir):
    amounts = pd.DataFrame(
        fetch_rows(sample_dir, specs.SECTOR_AMOUNTS),
        columns=["fund_name", "sector", "amount"],
    )
    sector_totals = (
        amounts.pivot(index="fund_name", columns="sector", values="amount")
        .astype(float)
        .fillna(0)
    )
    profiles = sector_totals.div(sector_totals.sum(axis=1), axis=0)
    result = (
        queries.fund_peer_groups(spark, sample_dir)
        .toPandas()
        .set_index("fund_name")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert list(result.main_sector) == list(profiles.idxmax(axis=1))
    np.testing.assert_allclose(result.main_share, profiles.max(axis=1))

    centroids = profiles.groupby(result.peer_group).mean()
    assert set(centroids.index) <= set(range(8))
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[result.peer_group].values, axis=1
    )
    nearest_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values[None], axis=2
    ).min(axis=1)
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    assert (assigned_distances <= nearest_distances + 1e-12).mean() >= 0.9


def test_each_sector_has_its_own_feature_dimension(spark):
    common_rows = [
        (f"Broad {fund}", f"Common {sector}", 1, 1 / 64)
        for fund in range(10)
        for sector in range(64)
    ]
    rare_rows = [
        (f"Niche {sector} {fund}", f"Rare {sector}", 1, 1.0)
        for fund in range(5)
        for sector in range(7)
    ]
    shares = spark.createDataFrame(
        common_rows + rare_rows,
        "fund_name string, sector string, amount long, share double",
    )
    groups = peers.assign_peer_groups(
        shares.withColumn("amount", shares.amount.cast("decimal(38,9)"))
    ).collect()
    assert (
        len({row.peer_group for row in groups}) == 8
        and max(row.distance for row in groups) < 1e-9
    )


def test_pacing_curve_training_data_covers_full_fund_history(spark, tmp_path):
    book = Book.open(
        spark,
        write_inputs(
            tmp_path, fund_data=[make_fund_row("F", "Commitment", "2010-12-31", 100)]
        ),
    )
    quarters = [
        row.cut_off
        for row in capital_calls.build_fund_positions(
            book.nav_trail, CUTOFF_DATE, historical=True
        ).collect()
    ]
    assert (len(quarters), min(quarters), max(quarters)) == (
        53,
        date(2010, 12, 31),
        date(2023, 12, 31),
    )


def test_anomaly_model_flags_injected_ledger_errors(spark, sample_dir, tmp_path):
    rng = Random(11)
    events = fetch_rows(
        sample_dir,
        f"FROM ({models.FCT_FUND_EVENT}) WHERE transaction_amount > 0 ORDER BY ALL",
    )
    sampled_events = rng.sample(
        [event[1:] for event in events if event[2] and event[3] == "Valuation"], 60
    )
    # Inject synthetic corrections with the wrong unit or sign.
    error_factors = {"too_large": 1000, "too_small": 0.001, "wrong_sign": -1}
    injected_errors = {
        event[:3]: rng.choice(list(error_factors)) for event in sampled_events
    }
    corrections = [
        make_fund_row(
            fund,
            event_type,
            str(day),
            float(amount) * error_factors[injected_errors[fund, day, event_type]],
        )
        | {"transaction_index": 9999, "fund_size": None}
        for fund, day, event_type, amount in sampled_events
    ]
    data_dir = write_inputs(
        tmp_path, fund_data=read_input_rows(sample_dir, "fund_data") + corrections
    )
    anomalies = sorted(queries.ledger_anomaly_model(spark, data_dir).collect())

    assert [row.review_rank for row in anomalies] == list(range(1, len(anomalies) + 1))
    assert [row.score for row in anomalies] == sorted(
        (row.score for row in anomalies), reverse=True
    )
    assert sum(
        injected_errors.get(row[1:4]) == row.reason for row in anomalies
    ) >= 0.9 * len(injected_errors)
    assert len(anomalies) <= 0.03 * len(events)
