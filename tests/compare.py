"""Compare a DataFrame with its SQL specification, run by DuckDB over the same input directory."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each input table."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        conn.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return conn


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a query against the input tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as conn:
        return conn.sql(sql).fetchall()


def assert_matches_spec(
    result_df: DataFrame, sql: str, data_dir: str, loads: int = 1
) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order. Only doubles are compared with a tolerance.

    SQL cannot reproduce ``ingested_at``, so that column must instead have exactly ``loads`` distinct, non-null values.
    """
    actual = result_df.toArrow()
    assert actual.num_rows, "An empty result proves nothing."
    if "ingested_at" in actual.column_names:
        load_times = actual["ingested_at"].unique()
        assert len(load_times) == loads and not load_times.null_count
        actual = actual.drop_columns("ingested_at")
    with connect(data_dir) as conn:
        conn.execute(f"CREATE TABLE expected AS {sql}")
        conn.register("actual", actual)
        schemas = [
            [row[:2] for row in conn.sql(f"DESCRIBE {name}").fetchall()]
            for name in ("actual", "expected")
        ]
        assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"

        double_cols = [
            field.name for field in actual.schema if field.type == pa.float64()
        ]
        exact_cols = ", ".join(
            f'"{name}"' for name in actual.column_names if name not in double_cols
        )
        extra_rows, missing_rows = (
            conn.sql(
                f"SELECT {exact_cols} FROM {a} EXCEPT ALL SELECT {exact_cols} FROM {b} ORDER BY ALL LIMIT 3"
            ).fetchall()
            for a, b in (("actual", "expected"), ("expected", "actual"))
        )
        assert (
            not extra_rows and not missing_rows
        ), f"surplus: {extra_rows}\nmissing: {missing_rows}"

        for name in double_cols:
            actual_values, expected_values = (
                conn.sql(
                    f'SELECT "{name}" FROM {table} ORDER BY {exact_cols}, "{name}"'
                ).df()[name]
                for table in ("actual", "expected")
            )
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-12, err_msg=name
            )
