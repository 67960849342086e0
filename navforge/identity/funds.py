"""Assign stable ids to funds, which the extracts identify only by manually entered names.

Three match rules link names. None of them links funds with different series:

* ``spelling``: the names have the same normalized name (the ``form`` column).
* ``misspelling``: a normalized name without its own ledger has a unique nearest match among those with a ledger.
* ``renaming``: one ledger ends, and another with the same fund size continues its transaction index soon after.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navforge.functions.text import surrogate_key
from navforge.identity import names
from navforge.operators.graph import with_connected_components
from navforge.operators.joins import lookup_join, union_by_name
from navforge.operators.similarity import find_similar_pairs
from navforge.policy import COMMITMENT
from navforge.sources.scratch import materialize

# A normalized name with a commitment, or at least this many fund rows, has its own ledger and is not treated as a typo.
MIN_LEDGER_ROWS = 4
CHARACTERS_PER_EDIT = 6
MAX_RENAME_GAP_DAYS = 200


def resolve_funds(
    fund_rows: DataFrame, company_rows: DataFrame, existing_ids: DataFrame
) -> DataFrame:
    """Map every fund name in either extract to a ``fund_id``, a ``master_name`` and its match rule (``matched_by``).

    The id comes from the fund's earliest ledger, preferring one already in ``existing_ids`` from a previous run, so
    that it is stable across new spellings and renames. The master name comes from the latest ledger. An
    ``unresolved`` name gets its own provisional id.
    """
    name_stats = materialize(_summarize_names(fund_rows, company_rows))
    normalized_names = materialize(_summarize_normalized_names(name_stats))
    clustered = with_connected_components(
        normalized_names,
        "form",
        union_by_name(
            [
                _find_misspelling_edges(normalized_names),
                _find_rename_edges(normalized_names),
            ]
        ),
        "cluster",
    )
    issued_ids = (
        existing_ids.select("fund_id").distinct().withColumn("is_issued", F.lit(True))
    )
    funds = (
        lookup_join(clustered, issued_ids, ["fund_id"], "left")
        .groupBy("cluster")
        .agg(
            F.min(
                F.struct(
                    ~F.col("has_ledger"),
                    F.col("is_issued").isNull(),
                    "opening",
                    "fund_id",
                )
            ).alias("first"),
            F.max(F.struct("has_ledger", "closing", "form", "usual_name")).alias(
                "last"
            ),
        )
    )
    matched_by = (
        F.when(~F.col("last.has_ledger"), "unresolved")
        .when(F.col("fund_name") == F.col("last.usual_name"), "master")
        .when(F.col("form") == F.col("last.form"), "spelling")
        .when(F.col("has_ledger"), "renaming")
        .otherwise("misspelling")
    )
    resolved = lookup_join(
        clustered.select("form", "has_ledger", "cluster"), funds, ["cluster"]
    )
    return lookup_join(name_stats, resolved, ["form"]).select(
        "fund_name",
        "first.fund_id",
        F.col("last.usual_name").alias("master_name"),
        matched_by.alias("matched_by"),
        "fund_rows",
        "company_rows",
    )


def rekey_by_fund_id(df: DataFrame, fund_ids: DataFrame) -> DataFrame:
    """Replace ``fund_name`` values with the fund id, so that models treat all of a fund's aliases as one fund."""
    joined = lookup_join(df, fund_ids.select("fund_name", "fund_id"), ["fund_name"])
    return joined.withColumn("fund_name", F.col("fund_id")).drop("fund_id")


def _summarize_names(fund_rows: DataFrame, company_rows: DataFrame) -> DataFrame:
    """Return one row per fund name, with its normalized name, row counts, and first and last ledger entries."""
    entry = F.struct(
        F.col("transaction_index").alias("index"),
        F.col("transaction_date").alias("day"),
        "fund_size",
    )
    indexed_entry = F.when(F.col("transaction_index") > 0, entry)
    ledger_stats = fund_rows.groupBy("fund_name").agg(
        F.count("*").alias("fund_rows"),
        F.count_if(F.col("transaction_type") == COMMITMENT).alias("commitments"),
        F.min(indexed_entry).alias("opening"),
        F.max(indexed_entry).alias("closing"),
    )
    company_row_counts = (
        company_rows.dropna(subset="fund_name")
        .groupBy("fund_name")
        .agg(F.count("*").alias("company_rows"))
    )
    return (
        ledger_stats.join(company_row_counts, "fund_name", "full")
        .fillna(0)
        .withColumn("form", names.normalize_fund_name("fund_name"))
    )


def _summarize_normalized_names(name_stats: DataFrame) -> DataFrame:
    """Return one row per normalized name. Rows with a blank name span many funds, so they never count as a ledger."""
    has_commitment = F.sum("commitments") > 0
    has_name = F.max("fund_name") != ""
    return name_stats.groupBy("form").agg(
        surrogate_key("form").alias("fund_id"),
        F.min(F.struct(-F.col("fund_rows"), -F.col("company_rows"), "fund_name"))[
            "fund_name"
        ].alias("usual_name"),
        has_commitment.alias("has_commitment"),
        (has_name & (has_commitment | (F.sum("fund_rows") >= MIN_LEDGER_ROWS))).alias(
            "has_ledger"
        ),
        F.min("opening").alias("opening"),
        F.max("closing").alias("closing"),
    )


def _find_misspelling_edges(normalized_names: DataFrame) -> DataFrame:
    """Return edges from each likely typo to the nearest ledger in its series by edit distance, skipping ties."""
    typo_candidates = normalized_names.filter(~F.col("has_ledger")).select(
        F.col("form").alias("a")
    )
    ledgers = normalized_names.filter("has_ledger").select(F.col("form").alias("b"))
    is_within_threshold = F.col("distance") * CHARACTERS_PER_EDIT <= F.length(
        names.stem("b")
    )
    similar_pairs = find_similar_pairs(typo_candidates, "a", ledgers, "b").filter(
        (names.extract_series("a") == names.extract_series("b")) & is_within_threshold
    )
    matches_by_distance = similar_pairs.groupBy("a", "distance").agg(
        F.count("*").alias("rivals"), F.min("b").alias("b")
    )
    nearest = matches_by_distance.groupBy("a").agg(
        F.min(F.struct("distance", "rivals", "b")).alias("nearest")
    )
    return nearest.filter(F.col("nearest.rivals") == 1).select("a", "nearest.b")


def _find_rename_edges(normalized_names: DataFrame) -> DataFrame:
    """Return edges between ledgers with the same series and size and consecutive indexes, skipping ambiguous groups."""
    ledgers = normalized_names.filter("has_ledger").withColumn(
        "series", names.extract_series("form")
    )
    ledger_ends = ledgers.select(
        "series", "closing.*", F.col("form").alias("a")
    ).withColumnRenamed("day", "ended")
    ledger_starts = ledgers.filter(~F.col("has_commitment")).select(
        "series", "opening.*", F.col("form").alias("b")
    )
    rename_candidates = (
        union_by_name(
            [ledger_ends, ledger_starts.withColumn("index", F.col("index") - 1)]
        )
        .filter(F.col("fund_size") > 0)
        .groupBy("series", "fund_size", "index")
        .agg(
            F.min("a").alias("a"),
            F.min("b").alias("b"),
            F.count("*").alias("ledgers"),
            F.datediff(F.min("day"), F.min("ended")).alias("pause"),
        )
    )
    return rename_candidates.filter(
        (F.col("ledgers") == 2) & F.col("pause").between(0, MAX_RENAME_GAP_DAYS)
    ).select("a", "b")
