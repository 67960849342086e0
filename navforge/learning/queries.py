"""Training and scoring jobs that run on an input folder.

A job writes ``<name>_model``, its predictions, and ``<name>_evaluation`` (metrics compared with simple baselines)
to the ``learning`` layer. Models are stored as plain tables, which the ``score_`` jobs apply to later deliveries.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.learning import capital_calls, ledger, peers, sectors, valuations
from navforge.models.book import Book
from navforge.policy import REPORT_DATE
from navforge.session import run_concurrently
from navforge.sources.scratch import materialize
from navforge.sources.warehouse import Warehouse

LAYER = "learning"
TRAINING_CUT_OFF = date(2024, 12, 31)


def sector_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict sectors for unlabelled companies and for a 20% holdout of the labelled ones."""
    book = Book.open(spark, data_dir)
    warehouse = Warehouse(spark, output)
    companies, features = run_concurrently(
        spark,
        lambda: materialize(book.company_sectors),
        lambda: materialize(sectors.extract_features(book.company_rows)),
    )
    is_training = F.col("sector").isNotNull() & ~sectors.is_held_out()
    model = warehouse.publish(
        LAYER, "sector_model", sectors.fit(features, companies.filter(is_training))
    )
    to_predict = companies.filter(~is_training).withColumnRenamed(
        "sector", "known_sector"
    )
    predictions = warehouse.publish(
        LAYER, "sector_predictions", sectors.predict(model, features, to_predict)
    )
    warehouse.publish(LAYER, "sector_evaluation", sectors.evaluate(model, predictions))
    return predictions


def valuation_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: date = TRAINING_CUT_OFF,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Train on valuations through the cut-off, then forecast one quarter ahead from every quarter end since."""
    warehouse = Warehouse(spark, output)
    examples = materialize(
        valuations.examples(Book.open(spark, data_dir).fct_company_valuation)
    )
    is_training = F.last_day(F.add_months("base_date", 3)) <= cut_off
    model = warehouse.publish(
        LAYER, "valuation_model", valuations.fit(examples.filter(is_training))
    )
    test_examples = examples.filter(F.col("base_date").between(cut_off, report_date))
    forecasts = warehouse.publish(
        LAYER, "valuation_forecasts", valuations.predict(model, test_examples)
    )
    warehouse.publish(LAYER, "valuation_evaluation", valuations.evaluate(forecasts))
    return forecasts


def capital_call_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: date = TRAINING_CUT_OFF,
) -> DataFrame:
    """Forecast each fund's capital calls in the year after the cut-off, for cash planning."""
    nav_trail = Book.open(spark, data_dir).nav_trail
    warehouse = Warehouse(spark, output)
    model = warehouse.publish(
        LAYER, "capital_call_model", capital_calls.fit(nav_trail, cut_off)
    )
    forecasts = warehouse.publish(
        LAYER,
        "capital_call_forecasts",
        capital_calls.predict(model, nav_trail, cut_off),
    )
    warehouse.publish(
        LAYER, "capital_call_evaluation", capital_calls.evaluate(forecasts)
    )
    return forecasts


def score_sectors(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Predict sectors for the unclassified companies of a later delivery, using the model stored under ``output``."""
    book = Book.open(spark, data_dir)
    unclassified = book.company_sectors.filter(F.col("sector").isNull()).drop("sector")
    return sectors.predict(
        _load_model_table(spark, output, "sector_model"),
        sectors.extract_features(book.company_rows),
        unclassified,
    )


def score_valuations(
    spark: SparkSession, data_dir: str, output: str, base_date: date = REPORT_DATE
) -> DataFrame:
    """Forecast valuations one quarter after a given quarter end, using the model stored under ``output``."""
    examples = valuations.examples(Book.open(spark, data_dir).fct_company_valuation)
    current_examples = examples.filter(F.col("base_date") == base_date)
    return valuations.predict(
        _load_model_table(spark, output, "valuation_model"), current_examples
    )


def score_capital_calls(
    spark: SparkSession, data_dir: str, output: str, cut_off: date = REPORT_DATE
) -> DataFrame:
    """Forecast capital calls for the year after a later cut-off, using the model stored under ``output``."""
    model = _load_model_table(spark, output, "capital_call_model")
    return capital_calls.predict(model, Book.open(spark, data_dir).nav_trail, cut_off)


def fund_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds into eight peer groups by sector allocation."""
    book = Book.open(spark, data_dir)
    return peers.assign_peer_groups(
        peers.compute_sector_shares(book.fct_company_valuation, book.company_sectors)
    )


def ledger_anomaly_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the anomaly model on fund events and rank the anomalies for review."""
    book = Book.open(spark, data_dir)
    examples = materialize(ledger.build_examples(book.fct_fund_event, book.fund_rows))
    model = Warehouse(spark, output).publish(
        LAYER, "ledger_model", ledger.fit(examples)
    )
    return ledger.rank_anomalies(ledger.score(model, examples))


def _load_model_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    return Warehouse(spark, output).read(LAYER, name)
