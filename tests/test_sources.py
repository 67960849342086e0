"""Tests for warehouse tables, landing CSV files, CSV reports and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from navforge.models.queries import load_country_seed
from navforge.plans.retention import list_superseded_folders
from navforge.sources import files, scratch, tables
from navforge.sources.landing import LandingFolder, parse_records
from navforge.sources.tables import DELETED
from navforge.sources.warehouse import Warehouse
from tests.builders import FUND_HEADER, to_multiset, make_dataframe


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "out"))


def test_publish_overwrites_and_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.publish("marts", "numbers", spark.range(5))
    warehouse.publish("marts", "numbers", spark.range(2))
    failing_df = spark.range(9, numPartitions=3).filter(
        F.assert_true(F.col("id") < 8).isNull()
    )
    with pytest.raises(PySparkException):
        warehouse.publish("marts", "numbers", failing_df)
    assert to_multiset(
        spark.read.parquet(f"{warehouse.root}/marts/numbers")
    ) == to_multiset([(0,), (1,)])
    assert spark.table("marts_numbers").count() == 2


def test_failure_during_directory_swap_keeps_previous_version_readable(
    spark, warehouse, monkeypatch
):
    original_move = files.move

    def fail_on_move_to_table_path(spark, source, target):
        if target == warehouse.path("marts", "numbers"):
            raise OSError("stopped")
        original_move(spark, source, target)

    for row_count in (1, 2):
        warehouse.publish("marts", "numbers", spark.range(row_count))
    monkeypatch.setattr(files, "move", fail_on_move_to_table_path)
    with pytest.raises(OSError, match="stopped"):
        warehouse.publish("marts", "numbers", spark.range(3))
    assert warehouse.read("marts", "numbers").count() == 2
    (superseded,) = list_superseded_folders(spark, warehouse.root).collect()
    assert spark.read.parquet(superseded.folder).count() == 1


def test_appends_are_compacted_to_limit_folders_read(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "WRITES_PER_FOLD", 3)
    table = warehouse.table("raw", "numbers")
    for batch_id in range(13):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert len(table.folders()) == 3
    assert to_multiset(table.read()) == to_multiset(spark.range(13)) and to_multiset(
        table.read(before=8)
    ) == to_multiset(spark.range(8))


def test_reads_and_compaction_prune_partitions_by_key(spark, warehouse, monkeypatch):
    def get_partitions(df) -> set[str]:
        return {Path(file).parent.name for file in df.inputFiles()}

    monkeypatch.setattr(tables, "WRITES_PER_FOLD", 2)
    table = warehouse.keyed_table(
        "facts", "keyed", ["fund", "day"], bucket_by="fund", year_of="day"
    )
    initial_df = spark.range(200).selectExpr(
        "id DIV 2 AS fund", "if(id % 2 = 0, DATE '2021-01-01', NULL) AS day", "0 AS n"
    )
    assert len(get_partitions(table.replace(initial_df, 0))) == 2 * tables.BUCKETS
    single_row_df = initial_df.filter("fund = 7 AND day IS NULL")
    for batch_id in (1, 2):
        table.merge(single_row_df.withColumn("n", F.lit(batch_id)), batch_id)

    by_key_df = table.read(among=single_row_df.select("fund", "day"))
    by_fund_df = table.read(among=single_row_df.select("fund"))
    assert by_key_df.collect() == [(7, None, 2)] and by_fund_df.count() == 2
    assert (len(get_partitions(by_key_df)), len(get_partitions(by_fund_df))) == (1, 2)
    _, compacted_folder = table.folders()
    assert get_partitions(spark.read.parquet(compacted_folder)) == get_partitions(
        by_key_df
    )


def test_missing_table_reads_as_empty_only_with_declared_schema(warehouse):
    assert warehouse.table("marts", "absent", schema="id long").read().collect() == []
    with pytest.raises(FileNotFoundError):
        warehouse.table("marts", "absent").read()


def test_empty_partitioned_table_preserves_columns(spark, warehouse):
    warehouse.publish(
        "quality",
        "nothing",
        spark.range(0).withColumn("kind", F.lit("a")),
        partition_by=["kind"],
    )
    assert warehouse.read("quality", "nothing").columns == ["id", "kind"]


def test_append_is_idempotent_and_rejects_out_of_order_batches(spark, warehouse):
    table = warehouse.table("raw", "numbers")
    table.append(spark.range(1), 3)
    table.append(spark.range(2), 5)
    assert to_multiset(table.append(spark.range(9), 3)) == to_multiset([(0,)])
    with pytest.raises(ValueError, match="out of order"):
        table.append(spark.range(9), 4)
    assert table.batches() == [3, 5]
    assert to_multiset(table.read()) == to_multiset([(0,), (0,), (1,)])


def test_merge_upserts_deletes_and_compacts(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "WRITES_PER_FOLD", 2)
    batches = [
        [("a", 1, False), (None, 1, False), ("never", 0, True)],
        [("a", 2, False), ("b", 2, False)],
        [(None, None, True)],
        [(None, 4, False), ("b", None, True)],
    ]
    for batch_id, changes in enumerate(batches):
        changes_df = make_dataframe(
            spark, changes, f"key string, n int, {DELETED} boolean"
        )
        warehouse.keyed_table("facts", "keyed", ["key"]).merge(changes_df, batch_id)
    table = warehouse.keyed_table("facts", "keyed", ["key"])
    assert to_multiset(table.read()) == to_multiset([("a", 2), (None, 4)])
    assert to_multiset(table.read(before=2)) == to_multiset(
        [("a", 2), ("b", 2), (None, 1)]
    )
    assert len(table.folders()) == 1

    superseded_folders = {
        row.folder for row in list_superseded_folders(spark, warehouse.root).collect()
    }
    assert len(superseded_folders) == 2 and superseded_folders.isdisjoint(
        table.folders()
    )


def test_reading_merged_table_without_key_raises(spark, warehouse):
    warehouse.keyed_table("facts", "keyed", ["id"]).merge(spark.range(3), 0)
    with pytest.raises(ValueError, match="key"):
        warehouse.table("facts", "keyed").read()


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "900"})
    lines = ["", *[f"line {line_no}" for line_no in range(2, 400)]]
    source_by_file = {
        "a b+c%/fund_data.csv": "fund_data",
        "fund_data/company_data-2.txt": "company_data",
    }
    for name, line_ending in zip(source_by_file, ["\r\n", "\n"], strict=True):
        file = tmp_path / "in box" / name
        file.parent.mkdir(parents=True)
        file.write_bytes(line_ending.join(lines).encode())
    expected = [
        (name, line_no, source, line)
        for name, source in source_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert to_multiset(
        LandingFolder(spark, str(tmp_path / "in box")).lines()
    ) == to_multiset(expected)


def test_each_record_is_parsed_or_rejected_with_reason(spark):
    expected_errors = {
        '" A, ""B"" ",1e3,Call,2,2021-01-31,-5,"",n/a, ': None,
        ",,,,,,,,": None,
        '"A,1,Call,2,2021-01-31,5,,,': "broken quoting",
        "End of report": "wrong number of cells",
        'A,"1,000",Call,2,2021-01-31,5,,,': "unreadable fund_size",
        "A,1,Call,2,2021-02-30,5,,,": "unreadable transaction_date",
    }
    numbered_lines = [
        ("f.csv", n, "fund_data", line)
        for n, line in enumerate([FUND_HEADER, *expected_errors, "", "  "], 1)
    ]
    lines_df = make_dataframe(
        spark,
        numbered_lines,
        "source_filename string, line_no long, source_name string, line_text string",
    )
    records = parse_records(lines_df, "fund_data")
    assert (
        dict(records.parsed.select("line_text", "problem").collect()) == expected_errors
    )
    populated_row = (
        ' A, "B" ',
        1000.0,
        "Call",
        2.0,
        date(2021, 1, 31),
        -5.0,
        None,
        "n/a",
        " ",
        "f.csv",
    )
    assert to_multiset(records.well_formed) == to_multiset(
        [populated_row, (*[None] * 9, "f.csv")]
    )
    assert sorted(row.line_no for row in records.malformed.collect()) == [4, 5, 6, 7]


def test_country_seed_is_loaded_from_csv(spark, tmp_path):
    file = tmp_path / "countries.csv"
    file.write_text(
        'raw_value,country_standard,iso2,region\nuk,B,,\nU.K.,"A, ""a""",,\nx,,,\ny,"",,\n42,C,,\n,D,,\n'
    )
    expected = [("uk", 'A, "a"', 2, True), ("x", None, 1, False), ("y", "", 1, False)]
    assert to_multiset(load_country_seed(spark, str(file))) == to_multiset(expected)


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.shared_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_space_deletes_only_its_own_files_on_failure(spark):
    with pytest.raises(ValueError, match="stopped"), scratch.ScratchSpace(
        spark
    ) as scratch_space:
        temp_df = scratch_space.store(spark.range(3))
        materialized_df = scratch.materialize(temp_df)
        temp_files = temp_df.inputFiles()
        raise ValueError("stopped")
    assert temp_files and not any(files.exists(spark, file) for file in temp_files)
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
