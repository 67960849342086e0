"""Null-safe equi-joins that allow skewed keys to be split across tasks."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.sources.scratch import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df`` by ``keys``.

    Adaptive query execution (AQE) splits a skewed key only when both join sides read directly from their own
    shuffles. A lookup just aggregated by the same keys has no such shuffle, so one task would process the whole key.
    Joining on the keys as a single struct forces that shuffle, and stops downstream steps from relying on the
    join's partitioning. Spark still broadcasts a side that is small enough.
    """
    join_key = F.struct(*keys)
    value_cols = [name for name in lookup_df.columns if name not in keys]
    return df.join(
        lookup_df.select(join_key.alias("_key"), *value_cols),
        join_key == F.col("_key"),
        how,
    ).drop("_key")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys exist in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys do not exist in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def find_missing_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``df`` missing from ``other_df``, materialized so that Spark knows their size.

    The result is usually small even when ``other_df`` is large, so it can be broadcast to avoid shuffling ``df``.
    """
    return materialize(anti_join(df.select(*keys).distinct(), other_df, keys))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ between two versions of a keyed table.

    Non-key columns are returned in the ``old`` and ``new`` structs, each null if that side lacks the key.
    """
    join_key = F.struct(*keys).alias("_key")
    values = F.struct(*[name for name in new_df.columns if name not in keys])
    joined_df = old_df.select(join_key, values.alias("old")).join(
        new_df.select(join_key, values.alias("new")), "_key", "full"
    )
    return joined_df.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "_key.*", "old", "new"
    )


def diff_row_counts(
    left_df: DataFrame,
    right_df: DataFrame,
    left_surplus_col: str,
    right_surplus_col: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows whose counts differ between two tables, with the surplus on each side. Nulls compare equal.

    Entire rows are compared. If ``partition_by`` is given, rows are repartitioned by it and each group must fit in
    one task. Adjacent rows that share those values then stay together and compress well in the shuffle.
    """
    signed_df = union_by_name(
        [left_df.withColumn("_side", F.lit(1)), right_df.withColumn("_side", F.lit(-1))]
    )
    if partition_by:
        signed_df = signed_df.repartition(*partition_by)
    count_diff = F.col("_balance")
    mismatched_df = (
        signed_df.groupBy(*left_df.columns)
        .agg(F.sum("_side").alias("_balance"))
        .filter(count_diff != 0)
    )
    surplus_exprs = {
        left_surplus_col: F.greatest(count_diff, F.lit(0)),
        right_surplus_col: F.greatest(-count_diff, F.lit(0)),
    }
    return mismatched_df.withColumns(surplus_exprs).drop("_balance")
