"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navforge.functions.columns import ColumnOrName, as_column
from navforge.operators.joins import union_by_name


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered from 1 in ``rank_col``. Null is treated as a regular key value.

    Spark also applies the limit on the map side, so a hot key shuffles at most ``n`` rows per task.
    The map side sorts by the keys, which is fastest with a high-cardinality numeric key first.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def filter_superseding_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the incoming rows that have a new key or sort strictly before the existing row for their key.

    Both inputs must have at most one row per key. The ``previous`` struct holds the superseded row, if any.
    """
    tagged_existing_df = existing_df.select(
        *incoming_df.columns, F.struct("*").alias("_stored")
    )
    is_incoming = F.col("_stored").isNull()
    window = Window.partitionBy(*keys).orderBy(*order_by, is_incoming)
    return (
        union_by_name([tagged_existing_df, incoming_df])
        .withColumns(
            {
                "_rank": F.row_number().over(window),
                "previous": F.lead("_stored").over(window),
            }
        )
        .filter(is_incoming & (F.col("_rank") == 1))
        .drop("_rank", "_stored")
    )


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return an aggregate expression for the value with the highest count, breaking ties by smallest value."""
    return F.min(F.struct(-as_column(count), as_column(value).alias("value")))["value"]
