"""Readers for an input folder that stores each table as ``<name>.parquet``, either a single file or a folder."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from navforge.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_at`` of an input table's files without opening them."""
    files = spark.read.format("binaryFile").load(f"{data_dir}/{name}.parquet")
    return files.selectExpr("path", "length", "modificationTime AS modified_at")


def read_files(spark: SparkSession, paths: Sequence[str], name: str) -> DataFrame:
    """Read specific files of an input table. Glob characters in the paths are escaped."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        *[re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files regardless of their age."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source requires a plain path to be a folder, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_country_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained country mapping from a CSV file with a header. A malformed line fails the load."""
    reader = spark.read.schema(TABLE_SCHEMAS["country_map"])
    # With a custom nullValue, an unquoted empty field is still null but a quoted "" stays an empty string.
    return reader.csv(
        path, header=True, escape='"', multiLine=True, nullValue="\0", mode="FAILFAST"
    )
