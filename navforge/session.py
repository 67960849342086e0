"""Spark session defaults, settings for resource-intensive jobs, and concurrent execution of independent actions."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Forward-filling multiplies rows, so even small shuffle partitions are worth a task each.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Size estimates for compressed files are too low, so keep the static threshold small and let AQE use runtime sizes.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Use a shuffled hash join only if every partition is small at runtime; otherwise use sort-merge, which can spill.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Listing a few hundred partitions of a keyed table on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Jobs repeat the same staging steps across queries and batches, so let them share the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming state has one row per holding, which is too large for the default on-heap state store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maximum input size per task for resource-intensive jobs. Spark counts compressed bytes, and rows with repeated fund
# and company names take up to ten times as much memory in each of the task's sorts or hash tables.
TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 * 2**20,
}
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"


def get_session(
    app_name: str = "navforge", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on these settings, so any other session also works."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in DEFAULT_SETTINGS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


@contextmanager
def low_resource_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap task sizes, compress Parquet with zstd, and clean up shuffle files after each write.

    Smaller task sizes and a codec already set on the session take precedence. All settings are restored on exit.
    """
    original_conf = spark.conf.getAll
    task_sizes = {
        key: str(
            min(max_bytes, _parse_byte_size(original_conf.get(key, str(max_bytes))))
        )
        for key, max_bytes in TASK_SIZE_SETTINGS.items()
    }
    overrides = {
        **task_sizes,
        SHUFFLE_CLEANUP_KEY: "true",
        PARQUET_CODEC_KEY: original_conf.get(PARQUET_CODEC_KEY, "zstd"),
    }
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in overrides:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def with_low_resource_settings(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to run under ``low_resource_settings``. Actions triggered after it returns are not covered."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> Result:
        with low_resource_settings(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``64m``, to bytes."""
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", size.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
