"""Pseudonymize PII with realistic surrogates derived from a secret key. Uses no Python UDFs.

The mapping from entities to surrogates is one-to-one and consistent across the corpus. Texts without PII are neither
materialized nor shuffled.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navforge.functions.columns import with_pushdown_barrier
from navforge.llm import personal_data
from navforge.llm.personal_data import GIVEN_NAMES, GivenNames
from navforge.operators.joins import lookup_join, semi_join, union_by_name
from navforge.sources.scratch import materialize

ENTITY_KEY = ["kind", "entity"]
MAX_ATTEMPTS = 12


def replace_personal_data(
    docs: DataFrame,
    secret_key: str,
    text: str = "text",
    counter: str | None = None,
    given_names: GivenNames = GIVEN_NAMES,
) -> DataFrame:
    """Replace PII in the ``text`` column, optionally writing the mention count to the ``counter`` column.

    Detects email addresses, phone, card, bank account and social security numbers, IPv4 addresses, and names that
    start with a title or one of ``given_names``. Anyone with ``secret_key`` can test guesses against the output, and
    the key appears in query plans, so keep both the key and the plans confidential.

    All rows are preserved, including duplicates, and no ID column is required. Null, empty and PII-free texts are
    unchanged and get a count of 0. Long texts are not truncated. When mentions overlap, the leftmost takes precedence.
    An existing ``counter`` column is overwritten; all other columns pass through.
    """
    has_pii = personal_data.has_personal_data(F.col(text), given_names)
    docs = docs.withColumn(counter, F.lit(0)) if counter else docs
    pii_docs = docs.filter(has_pii).select(
        F.struct("*").withField(text, F.lit("")).alias("row"),
        F.col(text).alias("text"),
        personal_data.mention_pattern(F.col(text), given_names).alias("pattern"),
    )
    # Materialize the generated row IDs so that a task retry cannot change IDs already used downstream.
    split_docs = materialize(
        pii_docs.select(
            F.monotonically_increasing_id().alias("number"),
            "row",
            F.split("text", F.col("pattern")).alias("gaps"),
            F.regexp_extract_all("text", F.col("pattern"), 0).alias("mentions"),
        )
    )

    mention = F.col("mention")
    kind = F.col("kind")
    surrogate = F.col("surrogate")
    mentions = (
        split_docs.select("number", F.posexplode("mentions").alias("place", "mention"))
        .withColumn("kind", personal_data.classify_mention(mention, given_names))
        .withColumn("entity", personal_data.normalize_mention(mention, kind))
    )
    is_placeholder = surrogate.startswith("[")
    replacement = F.when(is_placeholder, surrogate).otherwise(
        personal_data.format_like_mention(surrogate, mention, kind)
    )
    replacements = (
        lookup_join(
            mentions, assign_surrogates(mentions, secret_key, given_names), ENTITY_KEY
        )
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", replacement.alias("new"))))[
                "new"
            ].alias("spellings")
        )
    )
    rewritten_text = F.array_join(
        F.zip_with(
            "gaps", "spellings", lambda segment, value: F.concat_ws("", segment, value)
        ),
        "",
    )
    row = F.col("row").withField(text, rewritten_text)
    row = row.withField(counter, F.size("mentions")) if counter else row
    rewritten_docs = (
        split_docs.join(replacements, "number", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
    return docs.filter(~has_pii).union(rewritten_docs)


def assign_surrogates(
    entities: DataFrame,
    secret_key: str,
    given_names: GivenNames = GIVEN_NAMES,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Assign each distinct ``(kind, entity)`` a ``surrogate`` that is unique within its kind.

    Given names are permuted among themselves. Every other entity gets a candidate derived from its keyed hash, and
    retries if the candidate occurs in the corpus, is already assigned, or collides with that of an entity that sorts
    first. If a format has so few unused values that all ``max_attempts`` attempts fail, the surrogate falls back to a
    placeholder such as ``[phone-1f3a…]``.
    """
    entities = materialize(entities.select(*ENTITY_KEY).distinct())
    kind = F.col("kind")
    entity = F.col("entity")
    seed = F.col("seed")
    is_given_name = kind == "given_name"
    surrogate_name = personal_data.substitute_given_name(
        entity, secret_key, given_names
    )
    assigned_dfs = [
        entities.filter(is_given_name).withColumn("surrogate", surrogate_name)
    ]
    original_values = entities.select("kind", entity.alias("surrogate"))
    pending = entities.filter(~is_given_name)
    collision_window = Window.partitionBy("kind", "surrogate").orderBy(
        entity.asc_nulls_first()
    )

    for attempt in count():
        inner_hash = F.sha2(
            F.concat_ws("\0", F.lit(secret_key), kind, entity, F.lit(str(attempt))), 256
        )
        seeded = pending.select(
            with_pushdown_barrier(
                *ENTITY_KEY,
                F.sha2(F.concat(F.lit(secret_key), inner_hash), 256).alias("seed")
            )
        )
        placeholder = F.format_string("[%s-%s]", kind, F.substring(seed, 1, 24))
        candidate = (
            personal_data.generate_surrogate(entity, kind, seed, attempt)
            if attempt < max_attempts
            else placeholder
        )
        candidates = seeded.select(
            with_pushdown_barrier(*ENTITY_KEY, candidate.alias("surrogate"))
        )
        # Reserved values are unioned in with a null entity, so they rank ahead of any colliding candidate.
        reserved = semi_join(
            union_by_name([original_values, *assigned_dfs[1:]]).select(
                "kind", "surrogate"
            ),
            candidates,
            ["kind", "surrogate"],
        )
        ranked = union_by_name([candidates, reserved]).withColumn(
            "won", F.row_number().over(collision_window) == 1
        )
        attempt_results = materialize(ranked.filter(entity.isNotNull()))
        assigned_dfs.append(attempt_results.filter("won").drop("won"))
        pending = attempt_results.filter(~F.col("won")).select(*ENTITY_KEY)
        if pending.isEmpty():
            return union_by_name(assigned_dfs)
