"""Detect credentials and classify them by ownership to find those worth revoking. Uses no Python UDFs.

A key committed by many unrelated owners was copied from documentation. A high-entropy key with a single owner is
probably live, regardless of how many repositories contain it. Secrets are hashed during the scan, so plaintext
values are never shuffled, stored or returned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navforge.operators.joins import lookup_join
from navforge.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of secret. Capture group ``group`` holds the secret and must end where the match ends."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


GENERIC_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Detector("access", "AKIA[A-Z0-9]+", min_chars=16),
    Detector("hex", "[0-9a-f]{32,}"),
)
# Documented token prefixes of code hosting, chat, payment and cloud services, plus standard credential formats.
FORMAT_DETECTORS = (
    Detector(
        "service",
        r"(?=[gxsrA])(?<![\w-])(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Detector("bearer", r"Bearer ([\w+/.=-]{20,})", 1),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]{6,}+)(?=@)", 1),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\s]{63,}[A-Za-z0-9+/=])(?=\s*+-----END)",
        1,
    ),
)
DETECTORS = GENERIC_DETECTORS + FORMAT_DETECTORS
VERDICTS = ("live", "shared", "example", "placeholder")

# Words and character sequences commonly used as placeholders for a real secret.
PLACEHOLDER_PATTERN = r"(?i)change_?me|dummy|example|password|placeholder|redacted|sample|your[_-]|x{5}|0{8}|12345678"


@dataclass(frozen=True)
class OwnershipRules:
    """Thresholds for widely copied examples, and the minimum entropy of a real secret in bits per character."""

    example_owners: int = 3
    example_repositories: int = 20
    min_entropy: float = 2.75


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: Sequence[Detector] = DETECTORS,
    rules: OwnershipRules = OwnershipRules(),
) -> DataFrame:
    """Return one row per secret in each ``doc_id``'s ``text``. ``repository`` and ``owner`` are column names.

    Each row has the ``kind``, the ``start`` and exclusive ``end`` offsets in code points, the ``match_start`` of the
    full match including any prefix such as ``token=``, the ``secret_sha256``, the corpus-wide counts
    ``n_repositories`` and ``n_owners`` for that secret, and a ``verdict``:

    - ``example``: has many owners, or has several owners and appears in many repositories
    - ``placeholder``: not widely copied, but has low entropy or matches a placeholder pattern
    - ``shared``: looks real and has a few owners
    - ``live``: looks real and has a single owner

    Matches of the same kind are leftmost and non-overlapping; matches of different kinds may overlap. Texts are not
    truncated, and null or empty texts produce no rows. Duplicate rows count once. A null id, repository or owner is
    treated as a regular value. Other columns are ignored.
    """
    return (
        _classify_matches(_scan_documents(docs, repository, owner, detectors), rules)
        .drop("number")
        .distinct()
    )


def scan_secrets_by_row(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: Sequence[Detector] = DETECTORS,
    rules: OwnershipRules = OwnershipRules(),
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``secrets`` array of its ``scan_secrets`` findings, sorted by start offset.

    Findings are reported per input row, even for null or duplicate ids. Rows without secrets get an empty array.
    """
    scanned = _scan_documents(docs, repository, owner, detectors)
    finding = F.struct(
        "start",
        "end",
        "kind",
        "secret_sha256",
        "n_repositories",
        "n_owners",
        "verdict",
        "match_start",
    )
    findings_by_row = (
        _classify_matches(scanned, rules)
        .groupBy("number")
        .agg(F.sort_array(F.collect_list(finding)).alias("secrets"))
    )
    return scanned.join(findings_by_row, "number", "left").select(
        "doc_id", F.coalesce("secrets", F.array()).alias("secrets")
    )


def _scan_documents(
    docs: DataFrame, repository: str, owner: str, detectors: Sequence[Detector]
) -> DataFrame:
    """Scan the texts in a single pass, returning each row with a unique id (``number``) and its hashed ``matches``."""

    def hash_match(match: Column) -> Column:
        secret = match["secret"]
        return F.struct(
            *(
                match[name].alias(name)
                for name in ("kind", "min_chars", "place", "advance", "match_chars")
            ),
            F.sha2(secret, 256).alias("secret_sha256"),
            F.length(secret).alias("chars"),
            _entropy(secret).alias("entropy"),
            secret.rlike(PLACEHOLDER_PATTERN).alias("is_placeholder"),
        )

    matches = F.concat(
        *[_extract_matches(F.col("text"), detector) for detector in detectors]
    )
    # Row ids are assigned during materialization, so a task retry cannot change ids that are already in use.
    return materialize(
        docs.select(
            F.monotonically_increasing_id().alias("number"),
            "doc_id",
            F.col(repository).alias("repository"),
            F.col(owner).alias("owner"),
            F.transform(
                F.filter(matches, lambda match: match["secret"].isNotNull()), hash_match
            ).alias("matches"),
        )
    )


def _classify_matches(scanned: DataFrame, rules: OwnershipRules) -> DataFrame:
    """Return the matches that meet the minimum length, with their offsets, ownership counts and verdict."""
    matches = scanned.select(
        "number", "doc_id", "repository", "owner", F.inline("matches")
    )
    is_long_enough = F.col("chars") >= F.col("min_chars")
    end = F.sum("advance").over(Window.partitionBy("number", "kind").orderBy("place"))
    with_offsets = matches.withColumns(
        {
            "start": end - F.col("chars"),
            "end": end,
            "match_start": end - F.col("match_chars"),
        }
    )
    findings = with_offsets.filter(is_long_enough).drop(
        "min_chars", "place", "advance", "chars", "match_chars"
    )
    # Aggregate in stages, dropping one grouping key at a time, so a very common secret does not skew a single task.
    occurrences = (
        matches.filter(is_long_enough)
        .select("secret_sha256", "owner", "repository")
        .distinct()
    )
    repos_per_owner = occurrences.groupBy("secret_sha256", "owner").count()
    ownership_counts = repos_per_owner.groupBy("secret_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners >= rules.example_owners) | (
        (n_owners > 1) & (n_repositories >= rules.example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(
            F.col("is_placeholder") | (F.col("entropy") < rules.min_entropy),
            "placeholder",
        )
        .when(n_owners > 1, "shared")
        .otherwise("live")
    )
    return (
        lookup_join(findings, ownership_counts, ["secret_sha256"])
        .withColumn("verdict", verdict)
        .drop("is_placeholder")
    )


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Extract a detector's matches. ``advance`` is the offset of a match's end from the previous match's end."""
    pattern = F.lit(detector.pattern)
    match_lengths = F.transform(
        F.regexp_extract_all(text, pattern, 0), lambda match: F.length(match)
    )
    extents = F.zip_with(
        F.split(text, pattern),
        match_lengths,
        lambda gap, length: F.struct(
            (F.length(gap) + length).alias("advance"), length.alias("chars")
        ),
    )
    secrets = F.regexp_extract_all(text, pattern, detector.group)
    raw_matches = F.arrays_zip(extents.alias("extent"), secrets.alias("secret"))

    def to_match_struct(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.min_chars).alias("min_chars"),
            index.alias("place"),
            match["extent"]["advance"].alias("advance"),
            match["extent"]["chars"].alias("match_chars"),
            match["secret"].alias("secret"),
        )

    return F.when(
        text.rlike(detector.pattern), F.transform(raw_matches, to_match_struct)
    ).otherwise(F.array())


def _entropy(secret: Column) -> Column:
    """Compute the Shannon entropy in bits per character."""
    distinct_chars = F.array_distinct(F.split(secret, ""))
    length = F.greatest(F.length(secret), F.lit(1))
    probabilities = F.transform(
        distinct_chars, lambda char: 1 - F.length(F.replace(secret, char)) / length
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
