"""Tests for physical plan properties that affect scalability."""

import re
from math import exp

import pytest
from pyspark.sql import DataFrame

from navforge.analytics import currency
from navforge.analytics import queries as analytics
from navforge.learning import sectors
from navforge.models import queries as models
from navforge.models.book import Book
from navforge.models.lineage import LAYERS
from navforge.sources.scratch import materialize
from navforge.sources.warehouse import Warehouse
from tests.builders import make_company_row, make_dataframe, make_fund_row, write_inputs

MODELS = [name for names in LAYERS.values() for name in names]
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "SinglePartition",
)
# The JVM interprets methods with more bytes of bytecode than this instead of JIT-compiling them.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def explain(capsys):
    def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_query_plan


@pytest.mark.parametrize("name", MODELS)
def test_model_plans_are_scalable_and_within_jit_limit(
    spark, configure, explain, awkward_dir, name
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    model = Book.open(spark, awkward_dir).model(name)
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in explain(model)]
    assert "Broadcast" not in explain(model)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain(model, "codegen"))))
        < HUGE_METHOD_LIMIT
    )


@pytest.mark.parametrize(
    "job",
    [
        models.company_nav_scaled_carried,
        analytics.portfolio_nav_daily,
        analytics.fund_nav_as_known,
        analytics.fund_nav_fx,
        analytics.fund_irr,
        analytics.fund_overlap,
        analytics.company_lookthrough,
    ],
)
def test_report_plans_are_scalable(spark, explain, awkward_dir, job):
    plan = explain(job(spark, awkward_dir))
    assert not [node for node in UNSCALABLE_PLAN_NODES if node in plan]


def test_fund_nav_prunes_columns_pushes_down_filter_and_avoids_joins(
    spark, explain, awkward_dir
):
    fund_nav = Book.open(spark, awkward_dir).fund_nav
    formatted_plan = explain(fund_nav, "formatted")
    assert re.search(r"ReadSchema: struct<(.*)>", formatted_plan)[1].count(":") == 5
    assert (
        "IsNotNull(transaction_date)"
        in re.search(r"PushedFilters: .*", formatted_plan)[0]
    )
    assert explain(fund_nav).count("Exchange") == 2 and "Join" not in formatted_plan


def test_versions_are_partially_deduplicated_before_shuffle(
    spark, explain, awkward_dir
):
    plan = explain(Book.open(spark, awkward_dir).fct_company_valuation)
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_keyed_table_read_filters_keys_before_shuffle(spark, explain):
    table = Warehouse(spark).keyed_table("facts", "numbers", ["id"])
    for batch in range(2):
        table.merge(spark.range(100), batch)
    plan = explain(table.read(among=spark.range(3)))
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
        < plan.index("FileScan")
    )


def test_ownership_scans_the_company_extract_once_and_forces_no_hash_join(
    spark, configure, explain, awkward_dir
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    plan = explain(Book.open(spark, awkward_dir).company_nav_ownership)
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*company_id", plan)) == 1
        and "ShuffledHashJoin" not in plan
    )
    assert plan.count("- Exchange") == 12


@pytest.fixture
def eager_skew_handling(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "40",
        }
    )


def test_fx_rate_join_splits_skewed_date_partition(spark, eager_skew_handling, explain):
    date_expr = "DATE '2021-03-31' + CAST(id DIV 3990 AS INT) AS date"
    nav_df = spark.range(4000, numPartitions=4).selectExpr(
        "md5(string(id)) AS fund_name", date_expr, "id AS nav"
    )
    rates_df = spark.range(1).selectExpr(
        "'EUR' AS currency",
        "DATE '2021-01-01' AS effective_date",
        "0.9D AS units_per_usd",
        "id AS published_at",
    )
    converted_df = currency.convert_nav(nav_df, materialize(rates_df))
    assert len(converted_df.collect()) == 4000 and "skew=true" in explain(converted_df)


def test_sector_model_join_splits_skewed_feature_partition(
    spark, eager_skew_handling, explain
):
    features_df = spark.range(4000, numPartitions=4).selectExpr(
        "id AS company_id", "if(id > 9, 'ltd', 'labs') AS clue"
    )
    weights = [
        (sectors.BIAS_FEATURE, "Health", -0.5),
        (sectors.BIAS_FEATURE, "Energy", -1.0),
        ("ltd", "Energy", 2.0),
    ]
    model = make_dataframe(
        spark,
        [*weights, (sectors.BIAS_FEATURE, "Retail", -3.0)],
        "clue string, sector string, weight double",
    )
    predictions_df = sectors.predict(
        model, features_df, features_df.select("company_id")
    )
    rows = sorted(predictions_df.collect())
    assert rows[0][1:] == (
        "Health",
        pytest.approx(exp(-0.5) / (exp(-0.5) + exp(-1) + exp(-3))),
    )
    assert rows[-1][1:] == (
        "Energy",
        pytest.approx(exp(1) / (exp(-0.5) + exp(1) + exp(-3))),
    )
    assert "skew=true" in explain(predictions_df)


@pytest.mark.parametrize(
    "name", ["fct_company_valuation", "company_nav_scaled", "company_nav_ownership"]
)
def test_company_models_split_skewed_fund_partition(
    spark, eager_skew_handling, explain, tmp_path, name
):
    for part in range(4):
        companies = [
            make_company_row("Hot", part * 1000 + offset, "2021-03-31", 1)
            for offset in range(1000)
        ]
        write_inputs(
            tmp_path,
            fund_data=[make_fund_row("Hot", "Valuation", "2021-03-31", 9)],
            company_data=companies,
        )
    model = Book.open(spark, str(tmp_path)).model(name)
    assert len(model.collect()) == 4000
    assert "skew=true" in explain(model)
