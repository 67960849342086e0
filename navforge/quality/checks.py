"""Data quality check types. Each check finds its violations and passes when there are none.

Nulls fail only ``not_null``, so a missing value is not also reported by every other check.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.operators.joins import lookup_join, anti_join, union_by_name
from navforge.sources.scratch import materialize

# The two types of one-to-one constraint violation.
ONE_TO_MANY = "A maps to many B"
MANY_TO_ONE = "B maps to many A"


class DataQualityError(RuntimeError):
    """Raised when a job has completed and written its results, but they have data quality issues."""


def find_failing_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where ``condition`` is false. Rows where it is null pass."""
    return df.filter(~condition)


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated single or composite keys with their ``row_count``, ignoring keys that contain a null."""
    counts_df = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.filter(F.col("row_count") > 1)


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Sequence[str]
) -> DataFrame:
    """Return each ``bad_value`` that is not in ``accepted``, with its ``row_count``."""
    invalid_df = find_failing_rows(df, F.col(column).isin(*accepted))
    return invalid_df.groupBy(F.col(column).alias("bad_value")).agg(
        F.count("*").alias("row_count")
    )


def find_orphan_rows(df: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return the rows whose non-null key is missing from the same column of ``parent_df``.

    The missing keys are materialized first so their size is known. There are usually few enough to broadcast, which
    avoids shuffling ``df``.
    """
    missing_keys_df = anti_join(
        df.select(column).dropna().distinct(), parent_df, [column]
    )
    return lookup_join(df, materialize(missing_keys_df), [column], "left_semi")


def find_one_to_one_violations(
    df: DataFrame, column_a: str, column_b: str
) -> DataFrame:
    """Return the values of either column that map to multiple values of the other, ignoring rows with a null."""
    key_structs = [
        F.struct(
            F.lit(issue).alias("issue"), F.col(column).cast("string").alias("key_value")
        )
        for issue, column in ((ONE_TO_MANY, column_a), (MANY_TO_ONE, column_b))
    ]
    pairs_df = df.select(column_a, column_b).dropna().distinct()
    grouped = pairs_df.select(F.inline(F.array(*key_structs))).groupBy(
        "issue", "key_value"
    )
    return grouped.agg(F.count("*").alias("distinct_other")).filter(
        F.col("distinct_other") > 1
    )


@dataclass(frozen=True)
class RowCheck:
    """A row-level check. With ``per_value``, distinct failing values are counted instead of rows."""

    name: str
    column: str
    holds: Column
    per_value: bool = False


@dataclass(frozen=True)
class RelationshipCheck:
    """A referential integrity check: every non-null value of ``column`` exists in the same column of ``parent``."""

    column: str
    parent: DataFrame
    name: str = "relationships"


@dataclass(frozen=True)
class GroupCheck:
    """A check across multiple rows. Each row returned by ``violations`` counts as one failure."""

    name: str
    column: str
    violations: Callable[[DataFrame], DataFrame]


Check = RowCheck | RelationshipCheck | GroupCheck


def not_null(*columns: str) -> list[RowCheck]:
    """Build checks that each column is not null."""
    return [
        RowCheck("not_null", column, F.col(column).isNotNull()) for column in columns
    ]


def positive(*columns: str) -> list[RowCheck]:
    """Build checks that each column is greater than 0."""
    return [RowCheck("positive", column, F.col(column) > 0) for column in columns]


def non_negative(*columns: str) -> list[RowCheck]:
    """Build checks that each column is greater than or equal to 0."""
    return [RowCheck("non_negative", column, F.col(column) >= 0) for column in columns]


def accepted_values(column: str, accepted: Sequence[str]) -> RowCheck:
    """Build a check that the column contains only values in ``accepted``."""
    return RowCheck(
        "accepted_values", column, F.col(column).isin(*accepted), per_value=True
    )


def unique(*columns: str) -> GroupCheck:
    """Build a check that the columns form a unique key."""
    name = "unique" if len(columns) == 1 else "unique_combination"
    return GroupCheck(
        name, ",".join(columns), lambda df: find_duplicate_keys(df, columns)
    )


def one_to_one(column_a: str, column_b: str) -> GroupCheck:
    """Build a check that two columns have a one-to-one mapping."""
    return GroupCheck(
        "one_to_one",
        column_a,
        lambda df: find_one_to_one_violations(df, column_a, column_b),
    )


def run_checks(
    model: str, df: DataFrame, checks: Sequence[Check], amount: Column | None = None
) -> DataFrame:
    """Return one row per check with its number of ``failures``. All row checks of the model share a single scan.

    If ``amount`` is given, that scan also computes the model's ``row_count`` and ``amount_total``. These are added to
    each row check result, or returned as a separate row if there are no row checks.
    """
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    result_dfs = (
        [_count_row_failures(df, row_checks, amount)]
        if row_checks or amount is not None
        else []
    )
    for check in checks:
        if isinstance(check, RelationshipCheck):
            result_dfs.append(_count_orphans(df, check))
        elif isinstance(check, GroupCheck):
            result_dfs.append(
                check.violations(df).agg(
                    *_check_id_columns(check), F.count("*").alias("failures")
                )
            )
    return union_by_name(result_dfs).select(
        F.lit(model).alias("model"), "*", (F.col("failures") == 0).alias("passed")
    )


def passes_all(checks: Sequence[RowCheck]) -> Column:
    """Return a non-null boolean column that is true when a row passes all the row checks."""
    return F.coalesce(reduce(and_, [check.holds for check in checks]), F.lit(True))


def find_invalid_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return the rows that fail any row check, with an added ``failed_checks`` array column."""
    failed_checks = F.array(
        *[F.when(~check.holds, F.struct(*_check_id_columns(check))) for check in checks]
    )
    # Use explode instead of a filter: predicate pushdown would re-evaluate the cleaning expressions for every check.
    failures_if_invalid = F.explode(F.when(~passes_all(checks), F.array(failed_checks)))
    return df.withColumn("failed_checks", failures_if_invalid).withColumn(
        "failed_checks", F.array_compact("failed_checks")
    )


def explode_row_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per row or relationship check that it fails, with ``check_name`` and ``column_name``."""
    invalid_df = find_invalid_rows(
        df, [check for check in checks if isinstance(check, RowCheck)]
    )
    orphan_dfs = [
        find_orphan_rows(df, check.column, check.parent).select(
            *_check_id_columns(check), "*"
        )
        for check in checks
        if isinstance(check, RelationshipCheck)
    ]
    return union_by_name(
        [invalid_df.select(F.inline("failed_checks"), *df.columns), *orphan_dfs]
    )


def raise_if_checks_failed(results_df: DataFrame) -> None:
    """Raise ``DataQualityError`` listing the failed checks, if the output of ``run_checks`` contains any."""
    failed_checks = (
        results_df.filter(~F.col("passed"))
        .orderBy("model", "column_name", "check_name")
        .collect()
    )
    if failed_checks:
        lines = [
            f"{row.model}.{row.column_name} {row.check_name}: {row.failures}"
            for row in failed_checks
        ]
        raise DataQualityError(
            "\n  ".join([f"{len(failed_checks)} data checks failed", *lines])
        )


def _check_id_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.name).alias("check_name"),
        F.lit(check.column).alias("column_name"),
    ]


def _count_row_failures(
    df: DataFrame, checks: Sequence[RowCheck], amount: Column | None
) -> DataFrame:
    # Group by the failing values, which are null in nearly every row, to count distinct values without expanding rows.
    bad_value_cols = []
    partial_aggs = [F.count("*").alias("_rows")]
    result_structs = []
    total_aggs = []
    if amount is not None:
        partial_aggs.append(F.try_sum(amount).alias("_amount"))
        total_aggs = [
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
            F.try_sum("_amount").alias("amount_total"),
        ]
    for i, check in enumerate(checks):
        check_col = f"_check_{i}"
        if check.per_value:
            bad_value_cols.append(
                F.when(~check.holds, F.col(check.column)).alias(check_col)
            )
            failure_count = F.count_distinct(check_col)
        else:
            partial_aggs.append(F.count_if(~check.holds).alias(check_col))
            failure_count = F.coalesce(F.sum(check_col), F.lit(0))
        result_structs.append(
            F.struct(*_check_id_columns(check), failure_count.alias("failures"))
        )
    results_array = F.array(*result_structs).cast(
        "array<struct<check_name: string, column_name: string, failures: long>>"
    )
    summary_df = (
        df.groupBy(*bad_value_cols)
        .agg(*partial_aggs)
        .agg(results_array.alias("_results"), *total_aggs)
    )
    return summary_df.select(F.inline_outer("_results"), "*").drop("_results")


def _count_orphans(df: DataFrame, check: RelationshipCheck) -> DataFrame:
    # Aggregating the union of both sides shuffles only per-key counts, whereas an anti-join would shuffle every row.
    child_df = df.select(check.column, F.lit(True).alias("_is_child"))
    parent_df = check.parent.select(check.column, F.lit(False).alias("_is_child"))
    orphan_count = F.when(
        F.col(check.column).isNotNull() & F.bool_and("_is_child"), F.count("*")
    )
    per_key_df = (
        union_by_name([child_df, parent_df])
        .groupBy(check.column)
        .agg(orphan_count.alias("_orphans"))
    )
    return per_key_df.agg(
        *_check_id_columns(check),
        F.coalesce(F.sum("_orphans"), F.lit(0)).alias("failures"),
    )
