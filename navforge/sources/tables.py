"""Parquet tables with atomic, idempotent batch writes.

Every write goes to a new folder, ``<table>/<batch>-<kind>-<token>``, and is committed only once it has a
``_SUCCESS`` marker. Readers therefore never see a partial write, an interrupted job can simply be rerun, and the
folder names act as the commit log of applied batches. Nothing is deleted here: ``superseded`` lists the folders
that a retention policy may expire. A table must have only one writer at a time.

Compaction is tiered: sixteen writes are compacted into one, sixteen of those into one again, and so on. A read
therefore opens only a few dozen writes, and a compaction rewrites only the rows that those batches changed.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count, takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from navforge.operators.dedup import first_per_key
from navforge.operators.joins import semi_join
from navforge.sources.files import (
    has_success_marker,
    write_success_marker,
    list_subfolders,
)

DELETED = "_deleted"
WRITES_PER_FOLD = 16
# Partition pruning depends on the bucket count, so it must not change for an existing table.
BUCKETS = 8

_BATCH, _PARTITION = "_batch", "partition"
_DELETED_FIELD = StructField(DELETED, BooleanType())
_BATCH_FIELD = StructField(_BATCH, LongType())
# Write kinds. Compactions are named by tier and sort after the other writes of the same batch.
_APPEND = "append"
_MERGE = "merge"
_SNAPSHOT = "snapshot"
_TIER = "tier"
_FOLDER_NAME = re.compile(
    rf"(?P<batch>[0-9]+)-(?P<kind>{_APPEND}|{_MERGE}|{_SNAPSHOT}|{_TIER}[0-9]+)-[0-9a-f]+"
)


@dataclass(frozen=True)
class TableWrite:
    """Metadata for a single write to a table."""

    batch: int
    kind: str
    path: str

    @property
    def tier(self) -> float:
        """The compaction tier. A write supersedes the lower-tier writes directly before it; snapshots rank highest."""
        if self.kind.startswith(_TIER):
            return int(self.kind.removeprefix(_TIER))
        return float("inf") if self.kind == _SNAPSHOT else 0


class Table:
    """A table that supports overwrite and append. With a DDL ``schema``, it reads as empty before its first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if schema else None
        self._finished: set[TableWrite] = set()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before the batch number ``before``."""
        if any(write.kind == _MERGE for write in self._writes()):
            raise ValueError(
                f"{self.path} holds merged changes, so it must be opened as a keyed table"
            )
        return self._scan([write.path for write in self._in_force(before)])

    def last_written(self) -> DataFrame:
        """Read only the rows written by the most recent batch."""
        return self._scan(
            [
                write.path
                for write in self._writes()
                if not write.kind.startswith(_TIER)
            ][-1:]
        )

    def replace(self, df: DataFrame, batch: int) -> DataFrame:
        """Overwrite the table with ``df`` unless the batch is already applied, and return the stored rows."""
        self.schema = df.schema
        return self._scan([self._write_once(batch, _SNAPSHOT, df)])

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Append ``df`` unless the batch is already applied, and return the batch's stored rows."""
        self.schema = df.schema
        path = self._write_once(batch, _APPEND, df)
        self._fold()
        return self._scan([path])

    def batches(self) -> list[int]:
        """Return the applied batch numbers in ascending order."""
        return sorted({write.batch for write in self._writes()})

    def next_batch(self) -> int:
        """Return the batch number that follows the last applied batch."""
        return max(self.batches(), default=-1) + 1

    def folders(self) -> list[str]:
        """Return the folders that make up the current table."""
        return [write.path for write in self._in_force()]

    def superseded(self) -> list[str]:
        """Return the folders, committed or not, that are not needed to read the table or replay its last batch."""
        last_batch = self.next_batch() - 1
        retained_writes = self._in_force(before=last_batch)
        return [
            write.path
            for write in self._attempts()
            if write.batch < last_batch and write not in retained_writes
        ]

    def _attempts(self) -> list[TableWrite]:
        matches = filter(
            None, map(_FOLDER_NAME.fullmatch, list_subfolders(self.spark, self.path))
        )
        return [
            TableWrite(int(match["batch"]), match["kind"], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _writes(self) -> list[TableWrite]:
        """Return the committed writes in order. Known commits are cached, so only other writes are checked in storage."""
        attempts = self._attempts()
        self._finished |= {
            write
            for write in set(attempts) - self._finished
            if has_success_marker(self.spark, write.path)
        }
        return [write for write in attempts if write in self._finished]

    def _in_force(self, before: int | None = None) -> list[TableWrite]:
        """Return the active writes, i.e. those not superseded by a later compaction or snapshot."""
        active_writes: list[TableWrite] = []
        for write in reversed(self._writes()):
            if (before is None or write.batch < before) and (
                not active_writes or write.tier >= active_writes[-1].tier
            ):
                active_writes.append(write)
                if write.kind == _SNAPSHOT:
                    break
        return active_writes[::-1]

    def _fold(self) -> None:
        for tier in count(1):
            writes_to_compact = list(
                takewhile(
                    lambda write, tier=tier: write.tier < tier,
                    reversed(self._in_force()),
                )
            )
            if len(writes_to_compact) < WRITES_PER_FOLD:
                return
            self._write_once(
                writes_to_compact[0].batch,
                f"{_TIER}{tier:02d}",
                self._combined([write.path for write in writes_to_compact]),
            )

    def _combined(self, paths: list[str]) -> DataFrame:
        return self._scan(paths)

    def _store(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _write_once(self, batch: int, kind: str, df: DataFrame) -> str:
        writes = self._writes()
        for existing_write in writes:
            if (existing_write.batch, existing_write.kind) == (batch, kind):
                return existing_write.path
        if batch < (writes[-1].batch if writes else 0):
            raise ValueError(f"Batch {batch} comes out of order for {self.path}")
        path = f"{self.path}/{batch:019d}-{kind}-{uuid4().hex[:8]}"
        self._store(df, path)
        write_success_marker(self.spark, path)
        return path

    def _scan(self, paths: list[str], *extra_fields: StructField) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        if self.schema is None:
            if not self.folders():
                raise FileNotFoundError(f"No table has been written to {self.path}")
            self.schema = reader.parquet(*self.folders()).drop(DELETED, _BATCH).schema
        read_schema = StructType([*self.schema, *extra_fields])
        df = reader.schema(read_schema).parquet(*paths)
        return df if paths else df.limit(0)


class KeyedTable(Table):
    """A merge-on-read table with one row per ``key`` that supports upserts and deletes.

    Only changes are written, and reads keep the latest change for each key. Each write is partitioned by a hash
    bucket of the key column ``bucket_by`` and by the year of the key column ``year_of``, if these are given.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        bucket_by: str | None = None,
        year_of: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._partitioning: dict[str, Column] = {}
        if bucket_by:
            self._partitioning[bucket_by] = F.pmod(
                F.xxhash64(bucket_by), F.lit(BUCKETS)
            )
        if year_of:
            self._partitioning[year_of] = F.coalesce(F.year(year_of), F.lit(0))

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table. If given, ``among`` holds full or partial keys used to filter rows and prune partitions."""
        writes = self._in_force(before)
        paths = [write.path for write in writes]
        if among is None:
            df = self._scan(paths, _DELETED_FIELD, _BATCH_FIELD)
        else:
            df = semi_join(
                self._scan(self._pruned(paths, among), _DELETED_FIELD, _BATCH_FIELD),
                among,
                among.columns,
            )
        if len(writes) > 1:
            df = self._latest(df)
        return df.filter(~F.col(DELETED).eqNullSafe(True)).drop(DELETED, _BATCH)

    def merge(self, changes: DataFrame, batch: int) -> DataFrame:
        """Merge at most one change per key unless the batch is already applied, and return the stored changes.

        Each change upserts the row with its key, or deletes it if the optional ``DELETED`` column is true.
        """
        self.schema = changes.drop(DELETED).schema
        path = self._write_once(
            batch, _MERGE, changes.withColumn(_BATCH, F.lit(batch).cast("long"))
        )
        self._fold()
        return self._scan([path], _DELETED_FIELD)

    def _latest(self, changes: DataFrame) -> DataFrame:
        return first_per_key(changes, self.key, [F.desc_nulls_last(_BATCH)])

    def _combined(self, paths: list[str]) -> DataFrame:
        return self._latest(self._scan(paths, _DELETED_FIELD, _BATCH_FIELD))

    def _store(self, df: DataFrame, path: str) -> None:
        if self._partitioning:
            partitioned_df = df.withColumn(
                _PARTITION, F.concat_ws("_", *self._partitioning.values())
            )
            # Sorted rows compress better, both in the Parquet files and in downstream shuffles.
            sorted_df = partitioned_df.hint(
                "rebalance", _PARTITION
            ).sortWithinPartitions(_PARTITION, *self._partitioning)
            sorted_df.write.partitionBy(_PARTITION).parquet(path)
        else:
            df.write.parquet(path)

    def _pruned(self, paths: list[str], among: DataFrame) -> list[str]:
        """Prune write paths to the partitions that may contain the keys. A write needed in full keeps its root path."""
        if not paths or self._partitioning.keys().isdisjoint(among.columns):
            return paths
        partition_exprs = [
            expr if name in among.columns else F.lit(".+")
            for name, expr in self._partitioning.items()
        ]
        partition_patterns = [
            row[0]
            for row in among.select(F.concat_ws("_", *partition_exprs))
            .distinct()
            .collect()
        ]
        matches_partition = re.compile(
            f"{_PARTITION}=(?:{'|'.join(partition_patterns)})"
        ).fullmatch
        pruned_paths = []
        for path in paths:
            all_partitions = list_subfolders(self.spark, path)
            matching_partitions = list(filter(matches_partition, all_partitions))
            pruned_paths += (
                [path]
                if matching_partitions == all_partitions
                else [f"{path}/{name}" for name in matching_partitions]
            )
        return pruned_paths
