"""Metadata catalog that lets other tools discover and query the published models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.models.book import Book
from navforge.models.lineage import MODEL_TO_LAYER, LAYERS, MODEL_PARENTS, STORED_MODELS
from navforge.models.views import VIEW_QUERIES
from navforge.operators.joins import union_by_name
from navforge.plans.refresh import publish_models
from navforge.session import with_low_resource_settings
from navforge.sources.files import qualified_path
from navforge.sources.warehouse import Warehouse

LAYER = "catalog"


@with_low_resource_settings
def publish_model_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all ten models with a catalog of their columns and lineage, and return that catalog.

    ``catalog/columns`` also stores each table's location and the publish timestamp. ``catalog/views`` stores one SQL
    ``statement`` per view, which creates that view over the persisted staging tables in any Spark session.
    """
    warehouse = Warehouse(spark, output)
    book = publish_models(Book.open(spark, data_dir), warehouse)
    locations = {
        name: qualified_path(spark, warehouse.path(MODEL_TO_LAYER[name], name))
        for name in STORED_MODELS
    }
    warehouse.publish(LAYER, "views", _build_view_statements(spark, locations))
    columns_df = union_by_name(
        _describe_columns(name, book.model(name), locations.get(name))
        for name in MODEL_PARENTS
    )
    catalog_df = warehouse.publish(
        LAYER,
        "columns",
        columns_df.withColumn("published_at", F.lit(datetime.now(UTC))),
    )
    return catalog_df.drop("location", "published_at")


def _build_view_statements(spark: SparkSession, locations: dict[str, str]) -> DataFrame:
    table_refs = {
        name: f"parquet.`{locations[name].replace('`', '``')}`"
        for name in LAYERS["staging"]
    }
    statements = [
        F.struct(
            F.lit(name).alias("model"),
            F.lit(
                f"CREATE OR REPLACE TEMP VIEW intermediate_{name} AS {query.format(**table_refs)}"
            ).alias("statement"),
        )
        for name, query in VIEW_QUERIES.items()
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(statements)))


def _describe_columns(
    model_name: str, df: DataFrame, location: str | None
) -> DataFrame:
    """Return one row of metadata and statistics per model column, computed in a single scan."""
    column_profiles = [
        F.struct(
            F.lit(model_name).alias("model"),
            F.lit(column).alias("column_name"),
            F.lit(f"{MODEL_TO_LAYER[model_name]}.{model_name}").alias("relation"),
            F.lit("table" if location else "view").alias("kind"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"),
            F.lit(",".join(sorted(MODEL_PARENTS[model_name]))).alias("parents"),
            F.lit(location).cast("string").alias("location"),
        )
        for position, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    return df.agg(F.array(column_profiles).alias("columns")).select(F.inline("columns"))
