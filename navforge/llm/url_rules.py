"""Classify URLs with manual rules and association rules mined from labelled URLs. Uses no Python UDFs.

FP-growth finds frequent token itemsets among the URLs labelled as unwanted. Itemsets with sufficient support and
confidence become blocking rules, unless a subset is already a rule. Rules are matched through an inverted index
keyed on each rule's rarest token, so a URL is only compared with candidate rules.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.llm.itemsets import (
    mine_candidate_itemsets,
    filter_minimal_itemsets,
    join_contained_itemsets,
)
from navforge.operators.joins import lookup_join
from navforge.sources.scratch import ScratchSpace, materialize

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
RULE_SCHEMA = "tokens array<string>, anchor string, support double, confidence double"


@dataclass(frozen=True)
class ManualRule:
    """An allow or block rule for a host and its subdomains, matching all paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` to the path, query or fragment; empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text between the host and the query or fragment; empty if absent."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct word tokens in a URL's host, path and query, such as ``host:casino``.

    Digits are dropped as uninformative.
    """

    def extract_tokens(prefix: str, group: int) -> Column:
        words = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            extract_tokens("host", 1),
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.002,
    min_count: int = 8,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 3,
    max_basket_tokens: int = 12,
) -> DataFrame:
    """Mine blocking rules ``(tokens, anchor, support, confidence)`` from ``url`` and boolean ``unwanted`` columns.

    A rule must match at least ``min_count`` unwanted rows, making up at least ``min_support`` of all rows. The search
    is exhaustive for itemsets of up to ``max_rule_tokens`` tokens, and counts use all tokens of all rows.
    ``max_basket_tokens`` limits the FP-tree depth without affecting the result, because URLs that have more frequent
    tokens than the limit are mined separately.

    Unlabelled rows are dropped, a null URL has no tokens, and duplicate rows are each counted. The result is empty if
    there are too few unwanted rows. Other columns are ignored.
    """
    spark = labelled_urls.sparkSession
    hit_count = F.count_if("unwanted").alias("hits")
    confidence = F.avg(F.col("unwanted").cast("int")).alias("confidence")
    with ScratchSpace(spark) as scratch:
        tokenized = labelled_urls.dropna(subset="unwanted").select(
            tokenize_url(F.col("url")).alias("basket"), "unwanted"
        )
        tokenized = scratch.store(
            tokenized.withColumn("number", F.monotonically_increasing_id())
        )
        total_count, unwanted_count = tokenized.agg(
            F.count("*"), F.count_if("unwanted")
        ).first()
        min_hits = max(min_count, ceil(min_support * total_count), 1)
        if unwanted_count < min_hits:
            return spark.range(0).select(
                F.inline(F.array().cast(f"array<struct<{RULE_SCHEMA}>>"))
            )
        is_frequent = F.col("hits") >= min_hits
        is_confident = F.col("confidence") >= min_confidence

        url_tokens = tokenized.select(
            "number", "unwanted", F.explode("basket").alias("token")
        )
        frequent_tokens = (
            url_tokens.groupBy("token")
            .agg(hit_count, confidence, F.count("*").alias("uses"))
            .filter(is_frequent)
        )
        frequent_tokens = scratch.store(frequent_tokens)
        # A token that is already a rule cannot be part of a longer minimal rule, so it goes in its own basket.
        baskets = (
            lookup_join(url_tokens.filter("unwanted"), frequent_tokens, ["token"])
            .groupBy("number", F.when(is_confident, F.col("token")))
            .agg(F.collect_list("token").alias("basket"))
            .select("basket")
        )
        itemsets = mine_candidate_itemsets(
            baskets, min_hits, max_rule_tokens, max_basket_tokens, scratch
        )
        itemset_tokens = lookup_join(
            itemsets.withColumn("token", F.explode("tokens")),
            frequent_tokens,
            ["token"],
        )
        rarest_token = F.min(F.struct("uses", "token"))["token"].alias("anchor")
        rules = (
            join_contained_itemsets(
                tokenized,
                scratch.store(itemset_tokens.groupBy("tokens").agg(rarest_token)),
            )
            .groupBy("tokens", "anchor")
            .agg(hit_count, confidence)
            .filter(is_frequent & is_confident)
            .select(
                "tokens",
                "anchor",
                (F.col("hits") / total_count).alias("support"),
                "confidence",
            )
        )
        return materialize(filter_minimal_itemsets(scratch.store(rules)))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    manual_rules: Sequence[ManualRule] = (),
    url: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, manual ``rule``, ``mined_rule`` with its ``confidence``, and ``verdict``.

    The longest matching manual rule takes precedence, with ties broken by list order. Otherwise a URL is blocked if
    any mined rule matches. The mined rule with the highest confidence is reported, with ties broken alphabetically.

    All rows are preserved, including duplicates. A URL that is null or has no ``://`` gets an empty host and path and
    is allowed. Long URLs are not truncated. Existing columns with the output names are overwritten; all other columns
    pass through.
    """
    packed_rows = pages.select(F.struct("*").alias("row"), F.col(url).alias("url"))
    mined_matches = join_contained_itemsets(
        packed_rows.select("url", tokenize_url(F.col("url")).alias("basket")),
        mined_rules,
    )
    best_rule = F.min(
        F.struct(
            (-F.col("confidence")).alias("doubt"),
            F.array_join("tokens", " ").alias("name"),
        )
    )
    with_best_rule = lookup_join(
        packed_rows,
        materialize(mined_matches.groupBy("url").agg(best_rule.alias("best"))),
        ["url"],
        "left",
    )

    host, path = F.col("host"), F.col("path")
    manual_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(manual_rules, key=lambda rule: -len(rule.name))
    ]
    mined_verdict = F.when(F.col("best").isNull(), ALLOW).otherwise(BLOCK)
    decision = F.coalesce(
        *manual_matches,
        F.struct(
            F.lit(None).cast("string").alias("name"), mined_verdict.alias("verdict")
        ),
    )
    new_columns = {
        "host": host,
        "path": path,
        "rule": decision["name"],
        "verdict": decision["verdict"],
        "mined_rule": F.col("best.name"),
        "confidence": -F.col("best.doubt"),
    }
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in pages.columns
        if name.lower() not in new_columns
    ]
    parsed = with_best_rule.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    return parsed.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in new_columns.items()),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, group)
