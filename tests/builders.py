"""Builders for small test inputs. All funds, companies and amounts are synthetic."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from navforge.sources.schemas import TABLE_SCHEMAS

FUND_HEADER = ",".join(TABLE_SCHEMAS["fund_data"].names[:9])
COMPANY_HEADER = ",".join(TABLE_SCHEMAS["company_data"].names[:10])


def day(iso_date: str | None) -> date | None:
    return date.fromisoformat(iso_date) if iso_date else None


def make_fund_row(
    name: str | None, kind: str | None, on: str | None, amount: float | None, **others
) -> dict:
    """Build a raw fund row whose defaults pass every data quality check."""
    return {
        "fund_name": name,
        "fund_size": 1000.0,
        "transaction_type": kind,
        "transaction_index": 1,
        "transaction_date": day(on),
        "transaction_amount": amount,
        "sector": "Private Equity",
        "country": "Sweden",
        "region": "Europe",
        "source_filename": "delivery.csv",
        "landed_at": datetime(2026, 3, 30),
        **others,
    }


def make_company_row(
    fund: str | None,
    company_id: int | None,
    on: str | None,
    amount: float | None,
    **others,
) -> dict:
    """Build a raw company valuation row whose defaults pass every data quality check."""
    company_fields = {
        "company_id": company_id,
        "company_name": f"Company {company_id}",
        "sector": "Software",
    }
    return make_fund_row(fund, "Valuation", on, amount, **{**company_fields, **others})


def make_landing_rows(filename: str, source_name: str, lines: list[str]) -> list[dict]:
    return [
        {
            "source_filename": filename,
            "line_no": line_no,
            "source_name": source_name,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table atomically, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
    hidden_path = file_path.with_name(f".{file_path.name}")
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])),
        hidden_path,
    )
    hidden_path.rename(file_path)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Append one file to every input table, writing an empty file for omitted tables."""
    for table_name in TABLE_SCHEMAS:
        write_table(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_dataframe(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).repartition(3)


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
