"""As-of and interval operations on sparse daily time series, without cross joining dates.

A *series* has at most one row per key and day, so a window partition is bounded by the number of calendar days,
however many source rows the key had. An *interval* runs from ``valid_from`` (inclusive) to ``valid_to``
(exclusive), and is open-ended when ``valid_to`` is null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from navforge.functions import money
from navforge.functions.columns import ColumnOrName
from navforge.operators.joins import lookup_join, union_by_name


def ordered_window(keys: Sequence[str], *order_by: ColumnOrName) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``order_by``."""
    return Window.partitionBy(*keys).orderBy(*order_by)


def cumulative_window(keys: Sequence[str], *order_by: ColumnOrName) -> WindowSpec:
    """Return an ordered window from the start of the partition through the current row."""
    return ordered_window(keys, *order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def to_intervals(series_df: DataFrame, keys: Sequence[str], on: str) -> DataFrame:
    """Convert a series to intervals, each valid from the row's ``on`` date until the next row's."""
    return series_df.withColumn(
        "valid_to", F.lead(on).over(ordered_window(keys, on))
    ).withColumnRenamed(on, "valid_from")


def explode_to_days(intervals_df: DataFrame, date_col: str) -> DataFrame:
    """Explode each interval into one row per day. An open-ended interval yields only its first day."""
    last_day = F.coalesce(F.date_sub("valid_to", 1), "valid_from")
    # Generating a sequence of integers is several times cheaper than a sequence of dates.
    epoch_days = F.explode(F.sequence(F.unix_date("valid_from"), F.unix_date(last_day)))
    return intervals_df.withColumn(date_col, epoch_days).withColumn(
        date_col, F.date_from_unix_date(date_col)
    )


def asof_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], on: str, since: str
) -> DataFrame:
    """Join each row of the left series to the latest row of the right series where ``since`` <= ``on``.

    The matched row is used as is, so its nulls are not forward-filled. With no match, all right columns are null.
    """
    right_struct = F.struct(
        *[name for name in right_df.columns if name not in keys]
    ).alias("_value")
    left_struct = F.struct(
        *[name for name in left_df.columns if name not in keys]
    ).alias("_row")
    timeline_df = union_by_name(
        [
            right_df.select(*keys, F.col(since).alias("_day"), right_struct),
            left_df.select(*keys, F.col(on).alias("_day"), left_struct),
        ]
    )
    is_left = F.col("_row").isNotNull()
    filled_df = timeline_df.withColumn(
        "_value",
        F.last("_value", ignorenulls=True).over(
            cumulative_window(keys, "_day", is_left)
        ),
    )
    return filled_df.filter(is_left).select(*keys, "_row.*", "_value.*")


def interval_join(
    intervals_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    on: str,
    period_days: int = 183,
    lanes: int = 16,
) -> DataFrame:
    """Range join each interval to the rows of ``points_df`` with the same key and an ``on`` date inside it.

    Dates are binned into periods, which are assigned round-robin to ``lanes`` buckets. A point falls in one bucket
    and an interval is replicated to each bucket it overlaps, so the bucket can be part of the join key. This limits
    comparisons, spreads a hot key across buckets, and caps even an open-ended interval at ``lanes`` copies.

    Use ``lanes=1`` for many intervals against few points per key: nothing is replicated, each interval is compared
    with all points for its key, and skew is left to adaptive query execution.
    """

    def to_period(date_col: ColumnOrName) -> Column:
        return F.floor(F.unix_date(date_col) / period_days)

    start = F.col("valid_from")
    end = F.col("valid_to")
    point_date = F.col(on)
    periods = F.sequence(
        to_period(start),
        F.least(to_period(F.date_sub(end, 1)), to_period(start) + (lanes - 1)),
    )
    replicated_df = (
        intervals_df.filter(end.isNull() | (end > start))
        .withColumn("_lane", F.explode(periods))
        .withColumn("_lane", F.pmod("_lane", lanes))
    )
    joined_df = lookup_join(
        replicated_df,
        points_df.withColumn("_lane", F.pmod(to_period(point_date), lanes)),
        [*keys, "_lane"],
    )
    return joined_df.filter(
        (point_date >= start) & (end.isNull() | (point_date < end))
    ).drop("_lane")


def sum_overlapping_intervals(
    intervals_df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Sum overlapping intervals into a series with one row per day on which an interval starts or ends.

    As of each ``day``, ``in_force`` counts the active intervals, ``total`` sums their amounts, and ``started`` counts
    those starting that day. Only endpoints are aggregated, so the cost is independent of interval length.
    """
    endpoints = F.array(
        F.struct(F.col("valid_from").alias("day"), F.lit(1).alias("_step")),
        F.struct(F.col("valid_to").alias("day"), F.lit(-1).alias("_step")),
    )
    is_start = F.col("_step") > 0
    deltas_df = (
        intervals_df.select(*keys, amount_col, F.inline(endpoints))
        .filter(F.col("day").isNotNull())
        .groupBy(*keys, "day")
        .agg(
            F.count_if(is_start).alias("started"),
            F.sum("_step").alias("_net"),
            money.exact_sum(F.when(is_start, F.col(amount_col))).alias("_added"),
            money.exact_sum(F.when(~is_start, F.col(amount_col))).alias("_removed"),
        )
    )
    return deltas_df.select(
        *keys,
        "day",
        "started",
        F.sum("_net").over(cumulative_window(keys, "day")).alias("in_force"),
        F.try_sum(money.subtract("_added", "_removed"))
        .over(cumulative_window(keys, "day"))
        .alias("total"),
    )
