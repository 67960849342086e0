"""Disk and memory usage tests for resource-intensive jobs. All funds, companies and amounts are synthetic."""

import hashlib
import io
import re
import time
from contextlib import redirect_stdout
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from navforge.analytics import queries as analytics
from navforge.identity import queries as identity
from navforge.models import company_nav, history
from navforge.models.book import Book
from navforge.operators import similarity
from navforge.operators.joins import diff_row_counts
from navforge.plans import upsert
from navforge.quality import accounting
from navforge.sources.scratch import materialize
from navforge.sources.warehouse import Warehouse
from navforge.workpapers import companies
from tests.builders import to_multiset, make_company_row, make_fund_row, write_inputs
from tests.test_query_plans import UNSCALABLE_PLAN_NODES

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def data_dir(tmp_path) -> str:
    fund_rows = [
        make_fund_row("F", txn_type, "2021-03-31", 10)
        for txn_type in ("Valuation", "Commitment")
    ]
    company_rows = [make_company_row(fund, 1, "2021-03-31", 5) for fund in "FG"]
    return write_inputs(tmp_path / "in", fund_data=fund_rows, company_data=company_rows)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    return plan.getvalue()


@pytest.fixture
def writes(monkeypatch) -> list[tuple[DataFrame, str]]:
    """Record the DataFrame and the advisory partition size in effect for each Parquet write."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        recorded_writes.append(
            (
                writer._df,
                writer._spark.conf.get(
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes"
                ),
            )
        )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


class ShuffleFileTracker:
    """Track the shuffle files a local Spark session writes after this tracker is created."""

    def __init__(self, spark):
        disk_block_manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        self.folders = list(disk_block_manager.localDirsString())
        self.earlier = set()
        self.earlier = self.present()

    def present(self) -> set[Path]:
        return {
            file
            for folder in self.folders
            for file in Path(folder).glob("*/shuffle_*.data")
        } - self.earlier

    def size(self) -> int:
        return sum(file.stat().st_size for file in self.present())

    def are_freed(self) -> bool:
        deadline = time.monotonic() + 5
        while self.present() and time.monotonic() < deadline:
            time.sleep(0.1)
        return not self.present()


def test_similarity_search_does_not_broadcast_signatures_or_texts(spark):
    texts_df = materialize(spark.range(50).selectExpr("md5(string(id)) AS text"))
    pairs_df = similarity.find_similar_pairs(
        texts_df.toDF("probe"), "probe", texts_df.toDF("candidate"), "candidate"
    )
    assert not re.search(r"BroadcastHashJoin .* Inner", get_query_plan(pairs_df))
    assert pairs_df.count() == 50


def test_diff_partitioned_by_series_key_reduces_shuffle_with_same_result(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "50"})
    df = spark.range(30_000, numPartitions=2).selectExpr(
        "sha2(string(id DIV 30), 256) AS name", "id % 30 AS day"
    )
    shuffle_sizes = []
    for partition_cols in ([], ["name"]):
        shuffle_tracker = ShuffleFileTracker(spark)
        diff_df = diff_row_counts(
            df, df.filter("day > 0"), "lost", "gained", partition_cols
        )
        assert [row[1:] for row in diff_df.collect()] == [(0, 1, 0)] * 1000
        shuffle_sizes.append(shuffle_tracker.size())
    assert shuffle_sizes[1] < shuffle_sizes[0] / 2


def test_valuation_carry_forward_does_not_shuffle_company_name_per_date(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "50", **NO_BROADCAST_CONF})
    fund_expr = "string(id DIV 200) AS fund_name"
    date_expr = "DATE '2020-03-31' + CAST(id % 20 * 91 AS INT)"
    valuations_df = spark.range(20_000, numPartitions=2).selectExpr(
        fund_expr,
        "id DIV 20 AS company_id",
        "sha2(string(id DIV 20), 512) AS company_name",
        f"{date_expr} AS valuation_date",
        "CAST(id AS DECIMAL(38,9)) AS valuation_amount",
    )
    ownership_df = (
        spark.range(20_000)
        .filter("id % 200 < 20")
        .selectExpr(fund_expr, f"{date_expr} AS asof_date", "0.5 AS ownership_pct")
    )
    shuffle_tracker = ShuffleFileTracker(spark)
    nav_df = company_nav.compute_ownership_nav(valuations_df, ownership_df)
    assert len(nav_df.collect()) == 20_000
    assert shuffle_tracker.size() < 20_000 * 128


def test_nav_as_known_uses_distributed_plan(spark, data_dir, writes):
    analytics.fund_nav_as_known(spark, data_dir)
    (plan,) = [get_query_plan(df) for df, _ in writes]
    assert "Window" in plan and not [
        node for node in UNSCALABLE_PLAN_NODES if node in plan
    ]


def test_merge_sorts_each_file_by_bucket_column(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).keyed_table(
        "facts", "numbers", ["id", "fund"], bucket_by="fund"
    )
    table.merge(spark.range(2000).selectExpr("id", "id % 97 AS fund"), 0)
    funds_per_file = [
        pq.ParquetFile(file).read()["fund"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, funds_per_file)) == 2000 and all(
        funds == sorted(funds) for funds in funds_per_file
    )


@pytest.fixture
def many_funds_dir(configure, tmp_path) -> str:
    """Write more funds than can be broadcast, plus one company valuation each for a known and an unknown fund."""
    configure(dict.fromkeys(NO_BROADCAST_CONF, "4k"))
    fund_names = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(2000)]
    fund_rows = [
        make_fund_row(name, "Valuation", "2021-03-31", 10) for name in fund_names
    ]
    company_rows = [
        make_company_row(fund, 1, "2021-03-31", 5)
        for fund in (fund_names[0], "unknown")
    ]
    return write_inputs(tmp_path, fund_data=fund_rows, company_data=company_rows)


def test_upsert_defers_unknown_funds_without_shuffling_valuations(
    spark, many_funds_dir, writes
):
    log_df = upsert.company_valuation_upsert(spark, many_funds_dir)
    assert log_df.select("inserted", "waiting").collect() == [(1, 1)]
    (pending_df,) = [df for df, _ in writes if df.columns[-1] == "valuation_amount"]
    assert "Exchange hashpartitioning" not in get_query_plan(pending_df)


def test_row_outcomes_are_summarized_without_joining_to_deduplicated_rows(
    spark, tmp_path
):
    latest_row = make_company_row("F", 1, "2021-03-31", 5, transaction_index=2)
    dropped_rows = [
        make_company_row("F", 1, "2021-03-31", 7),
        make_company_row("G", 1, "2021-03-31", 1),
    ]
    company_rows = (
        [latest_row] * 3
        + [{**latest_row, "source_filename": "later.csv"}]
        + dropped_rows * 2
    )
    write_inputs(
        tmp_path,
        fund_data=[make_fund_row("F", "Call", "2021-03-31", 1)],
        company_data=company_rows,
    )
    outcomes_df = accounting.summarize_row_outcomes(Book.open(spark, str(tmp_path)))
    assert "Inner" not in get_query_plan(outcomes_df)
    assert to_multiset(outcomes_df) == to_multiset(
        [
            ("fund_data", "delivery.csv", "kept", 1, 1),
            ("company_data", "delivery.csv", "kept", 1, 5),
            ("company_data", "delivery.csv", "repeat", 2, 10),
            ("company_data", "later.csv", "repeat", 1, 5),
            ("company_data", "delivery.csv", "superseded", 2, 14),
            ("company_data", "delivery.csv", "unknown_fund", 2, 2),
        ]
    )


def test_fund_id_resolution_uses_small_shuffle_partitions(spark, data_dir, writes):
    identity.fund_master_resolution(spark, data_dir)
    assert {partition_bytes for _, partition_bytes in writes} == {str(8 * 2**20)}


def test_valuation_history_drops_unknown_funds_without_extra_shuffle(
    spark, many_funds_dir
):
    book = Book.open(spark, many_funds_dir)
    history_df = history.build_valuation_history(book.company_rows, book.fund_rows)
    assert get_query_plan(history_df).count("Exchange hashpartitioning") == 2
    assert history_df.count() == 1
