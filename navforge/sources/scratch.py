"""Scratch storage for intermediate results, in the shared ``spark.checkpoint.dir`` so they survive executor loss."""

import tempfile
from collections.abc import Sequence
from contextlib import AbstractContextManager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from navforge.sources.files import TemporaryFolder


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is set, only local mode falls back to a temporary folder."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark_context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="navforge-")
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application exits, and return its path."""
    return TemporaryFolder(spark, shared_folder(spark)).path


class ScratchSpace(AbstractContextManager):
    """Temporary storage for one step's intermediate results, deleted by ``release`` or on exiting the ``with`` block.

    Results needed after the step must be written elsewhere first, so that a retried task never reads deleted files.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = TemporaryFolder(spark, shared_folder(spark))

    def store(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write rows to Parquet and read them back, which truncates lineage and gives the optimizer size statistics."""
        path = f"{self._folder.path}/{uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def release(self) -> None:
        """Delete all stored results."""
        self._folder.remove()

    def __exit__(self, *exc_info: object) -> None:
        self.release()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize rows with ``ScratchSpace.store``, keeping the files until the application exits."""
    return ScratchSpace(rows.sparkSession).store(rows, partition_by)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint rows, preserving their partitioning and order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()
