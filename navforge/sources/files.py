"""Hadoop FileSystem helpers that work on any storage Spark supports."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path in the format of ``_metadata.file_path``: absolute, with a scheme, percent-encoded."""
    _, hadoop_path = _resolve_hadoop_path(spark, qualified_path(spark, path))
    return hadoop_path.toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within the same file system. The target must not already exist."""
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files directly under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isFile()
    )


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the folders directly under ``path``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder contains the ``_SUCCESS`` marker of a completed write."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return file_system.exists(marker_path)


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker unless Spark has already written it, as it does by default."""
    file_system, marker_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    file_system.createNewFile(marker_path)


class TemporaryFolder:
    """A uniquely named folder under ``parent`` that is deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/navforge-{uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
