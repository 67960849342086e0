"""Tracking of the input files that an incremental job has processed.

Files are identified by path, size and modification time, never by the dates they contain, so late-arriving files
are processed like any other. Only new files are read.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from navforge.models.book import Book
from navforge.operators.joins import anti_join, union_with_label
from navforge.sources.extracts import read_files, list_table_files
from navforge.sources.warehouse import Warehouse

FILE_SCHEMA = "source_name string, path string, length long, modified_at timestamp"


class DeliveryLog:
    """Groups the new files discovered by each job run into a numbered batch (an *intake*)."""

    def __init__(self, warehouse: Warehouse, job_name: str):
        self.spark = warehouse.spark
        self.accepted = warehouse.table(
            "deliveries", f"{job_name}_accepted", FILE_SCHEMA
        )
        self.applied = warehouse.table("deliveries", f"{job_name}_applied", FILE_SCHEMA)

    def intakes(
        self, data_dir: str, sources: Sequence[str]
    ) -> Iterator[tuple[int, Book]]:
        """Yield ``(batch_id, Book)`` for each pending batch: first any interrupted batch, then one for new files.

        A batch's file list is persisted before it is yielded, and is marked as applied when the next is requested.
        """
        if self.accepted.next_batch() > self.applied.next_batch():
            yield from self._hand_out(self.accepted.last_written(), sources)
        all_files_df = union_with_label(
            "source_name",
            {name: list_table_files(self.spark, data_dir, name) for name in sources},
        )
        new_files_df = anti_join(
            all_files_df, self.applied.read(), all_files_df.columns
        )
        if not new_files_df.isEmpty():
            yield from self._hand_out(
                self.accepted.append(new_files_df, self.applied.next_batch()), sources
            )

    def _hand_out(
        self, files_df: DataFrame, sources: Sequence[str]
    ) -> Iterator[tuple[int, Book]]:
        batch_id = self.applied.next_batch()
        files = files_df.collect()
        paths = {
            name: [file.path for file in files if file.source_name == name]
            for name in sources
        }
        yield batch_id, Book(
            **{name: read_files(self.spark, paths[name], name) for name in sources}
        )
        self.applied.append(files_df, batch_id)
