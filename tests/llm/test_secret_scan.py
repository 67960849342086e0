"""Test secret spans against a regex reference, and ownership-based verdicts. All secrets are synthetic."""

import hashlib
import re
from collections import Counter
from random import Random

from navforge.llm import queries
from navforge.llm.secret_scan import scan_secrets

DOCS_SCHEMA = "doc_id long, text string, repo string, source string"
GENERIC_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def make_fake_secret(name: str) -> str:
    return hashlib.sha256(name.encode()).hexdigest()[:24].upper()


def find_generic_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(GENERIC_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_spans_match_regex_reference(spark, tmp_path):
    rng = Random(2)
    parts = ["token", "API_KEY", "paſſword", "=", ": ", '"', " ", "\n", "🙂"]
    parts += ["AKIA", "QWERTY123456", "0a1b2c3d" * 2, "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 120))) for _ in range(400)]
    texts += [
        None,
        "",
        "token=token=12345678",
        "é " * 300_000 + "secret=abcdefgh " * 5_000,
        "f" * 500_000,
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    rows += [
        (
            -1,
            f"ghp_{make_fake_secret('own')} token={make_fake_secret('other')}",
            None,
            "a",
        )
    ]
    rows += [
        (-2 - i, f"ghp_{make_fake_secret('copied')}", None, owner)
        for i, owner in enumerate("abc")
    ]
    spark.createDataFrame(rows, DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result = {
        row.doc_id: row
        for row in queries.document_secrets(spark, str(tmp_path)).collect()
    }
    assert len(result) == len(rows)
    for doc_id, text in enumerate(texts):
        spans, row = find_generic_spans(text or ""), result[doc_id]
        assert row.spans == ",".join(spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(span.startswith(kind) for span in spans) for kind, *_ in GENERIC_RULES
        ]
    assert result[-1].spans == result[-1].live_spans == "service:0:28,assign:29:59"
    assert result[-1].base_sha256 == hashlib.sha256(b"assign:29:59").hexdigest()
    assert (result[-2].spans, result[-2].n_example) == ("", 1)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    text = f"🙂 Token = '{'0a' * 16}' Bearer {make_fake_secret('bearer')}"
    spark.createDataFrame([(1, text, None, None)], DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    row = queries.document_secrets(spark, str(tmp_path)).first()
    assert row.spans == "assign:2:43,hex:11:43,bearer:52:76"
    assert row.base_sha256 == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()


def test_rows_with_null_or_duplicate_ids_keep_their_own_spans(spark, tmp_path):
    first = f"token={make_fake_secret('first')}"
    second = f"see AKIA{make_fake_secret('second')}"
    texts = [
        (None, first),
        (None, "clean"),
        (1, first),
        (1, first),
        (1, second),
        (1, None),
    ]
    spark.createDataFrame(
        [(*row, None, None) for row in texts], DOCS_SCHEMA
    ).write.parquet(f"{tmp_path}/documents.parquet")
    actual = Counter(
        (row.doc_id, row.spans)
        for row in queries.document_secrets(spark, str(tmp_path)).collect()
    )
    assert actual == Counter(
        (doc_id, ",".join(find_generic_spans(text or ""))) for doc_id, text in texts
    )


def test_verdict_depends_on_ownership(spark):
    locations_by_secret = {
        make_fake_secret("manual"): [("site", owner) for owner in "abcde"] * 200,
        make_fake_secret("template"): [(f"repo{i}", "ab"[i % 2]) for i in range(20)],
        make_fake_secret("deploy"): [(f"repo{i}", "a") for i in range(30)],
        make_fake_secret("fork"): [("app", "a"), ("app", None)],
        "xxxxxxxxxxxx": [(None, None)],
    }
    occurrences = [
        (f"password = '{secret}'", *location)
        for secret, locations in locations_by_secret.items()
        for location in locations
    ]
    rows = [(doc_id, *occurrence) for doc_id, occurrence in enumerate(occurrences)] + [
        (None, *occurrences[-1])
    ] * 2
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS kind", "2 AS owner", "3 AS secret"
    )

    findings = scan_secrets(docs_df, repository="repo", owner="source").collect()
    assert len(findings) == len(rows) - 1 and {row.start for row in findings} == {12}
    verdicts = {
        row.secret_sha256: (row.verdict, row.n_repositories, row.n_owners)
        for row in findings
    }
    assert [
        verdicts[hashlib.sha256(secret.encode()).hexdigest()]
        for secret in locations_by_secret
    ] == [
        ("example", 5, 5),
        ("example", 20, 2),
        ("live", 30, 1),
        ("shared", 2, 2),
        ("placeholder", 1, 1),
    ]
    assert (
        scan_secrets(docs_df.limit(0), repository="repo", owner="source").collect()
        == []
    )


def test_detects_known_secret_formats(spark):
    secret = make_fake_secret("format")
    texts = {
        "jwt": ("see ", f"eyJ{secret}.eyJ{secret}.{secret}", " here"),
        "bearer": ("Authorization: Bearer ", secret, ""),
        "url_password": ("db://admin:", secret, "@host.example/x"),
        "private_key": (
            "-----BEGIN PRIVATE KEY-----\n",
            "\n".join([secret] * 3),
            "\n-----END PRIVATE KEY-----",
        ),
    }
    rows = [
        (doc_id, "".join(parts), "repo", "owner")
        for doc_id, parts in enumerate(texts.values())
    ]
    findings = scan_secrets(
        spark.createDataFrame(rows, DOCS_SCHEMA), repository="repo", owner="source"
    ).collect()
    extracted = {row.kind: rows[row.doc_id][1][row.start : row.end] for row in findings}
    assert extracted == {kind: parts[1] for kind, parts in texts.items()}
