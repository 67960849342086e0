"""An output folder in which every published table has a fixed location that any Parquet reader can open.

A new version is first written in full under ``pending/``. The current version, if any, is then moved to ``previous/``
and the new one to ``<layer>/<name>/``, so that location never holds a mix of versions. Earlier versions are retained.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from navforge.sources import files
from navforge.sources.scratch import create_scratch_folder
from navforge.sources.tables import KeyedTable, Table

# Reserved warehouse folders that are not data layers.
CHECKPOINTS = "checkpoints"
PENDING = "pending"
PREVIOUS = "previous"


class NotPublishedError(FileNotFoundError):
    """Raised when a job reads a table that no upstream job has published."""


class Warehouse:
    """The tables and views under one output folder, addressed as ``<layer>/<name>``.

    Without a ``root``, tables are written to scratch space and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or create_scratch_folder(spark)).rstrip("/")

    def path(self, layer: str, name: str) -> str:
        """Return the folder of a table, export or streaming checkpoint."""
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str, schema: str | None = None) -> Table:
        """Return a table that is written incrementally in batches. It does not need to exist yet."""
        return Table(self.spark, self.path(layer, name), schema)

    def keyed_table(
        self,
        layer: str,
        name: str,
        key: Sequence[str],
        schema: str | None = None,
        **partitioning: str,
    ) -> KeyedTable:
        """Return a table that is updated by merging changes on ``key``."""
        return KeyedTable(
            self.spark, self.path(layer, name), key, schema, **partitioning
        )

    def publish(
        self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table, register it as the temp view ``<layer>_<name>``, and return the stored rows."""
        pending_path = self.new_draft(layer, name)
        df.write.partitionBy(*partition_by).parquet(pending_path)
        if partition_by and not files.list_subfolders(self.spark, pending_path):
            # An empty partitioned write produces no data files, so write one from which readers can get the schema.
            df.limit(0).write.mode("append").parquet(pending_path)
        published_df = self.spark.read.schema(df.schema).parquet(
            self.release(layer, name, pending_path)
        )
        return publish_view(layer, name, published_df.select(*df.columns))

    def new_draft(self, layer: str, name: str) -> str:
        """Return a unique path under ``pending/`` for writing the next version of a table."""
        return f"{self.root}/{PENDING}/{layer}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"

    def release(self, layer: str, name: str, pending_path: str) -> str:
        """Promote a fully written pending version to the table's fixed location, and return that location."""
        path = self.path(layer, name)
        files.write_success_marker(self.spark, pending_path)
        if files.exists(self.spark, path):
            files.move(
                self.spark,
                path,
                f"{self.root}/{PREVIOUS}/{layer}/{name}/{pending_path.rpartition('/')[2]}",
            )
        files.move(self.spark, pending_path, path)
        return path

    def current_folder(self, layer: str, name: str) -> str | None:
        """Return a published table's folder, if any. Fall back to the previous version if ``release`` was interrupted."""
        if files.exists(self.spark, self.path(layer, name)):
            return self.path(layer, name)
        archive_path = f"{self.root}/{PREVIOUS}/{layer}/{name}"
        return next(
            (
                f"{archive_path}/{version}"
                for version in reversed(files.list_subfolders(self.spark, archive_path))
            ),
            None,
        )

    def read(self, layer: str, name: str, schema: str | None = None) -> DataFrame:
        """Read a published table. With a DDL ``schema``, it reads as empty before it is first published."""
        folder = self.current_folder(layer, name)
        if folder:
            return self.spark.read.parquet(folder)
        if schema is None:
            raise NotPublishedError(
                f"Nothing has been published at {self.path(layer, name)}"
            )
        return self.spark.read.schema(StructType.fromDDL(schema)).parquet().limit(0)


def publish_view(layer: str, name: str, df: DataFrame) -> DataFrame:
    """Register ``df`` as the temp view ``<layer>_<name>`` without writing it to storage."""
    df.createOrReplaceTempView(f"{layer}_{name}")
    return df
