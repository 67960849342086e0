"""Test the content-addressed archive against hashlib, and check that WARC records round-trip byte for byte."""

import base64
import gzip
import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from navforge.llm import archive, queries, warc

PAGES_SCHEMA = "page_id long, url string, html string"


def record(warc_type: str, content_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:  {warc_type}",
        f"Content-Type: {content_type}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, *headers]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_records_df(spark, records):
    return spark.createDataFrame([(raw,) for raw in records], "record binary")


# Synthetic records, including invalid UTF-8 bytes and a payload that looks like a WARC record.
IMAGE = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n"
RECORDS = [
    record("warcinfo", "application/warc-fields", "operator: Zoë\r\n".encode()),
    record(
        "response", "application/http", b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n" + IMAGE
    ),
    record(
        "response",
        "application/http",
        b"HTTP/1.1 200 OK\r\nServer: \xff\r\n\r\n" + IMAGE,
    ),
    record("resource", "image/png", IMAGE),
    record("resource", "image/png", IMAGE),
    record("request", "application/http", b"GET / HTTP/1.1"),
    record("metadata", "text/plain", b""),
]


def build_expected_index(rows, min_revisit_bytes):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    for page_id, payload in payloads:
        max_id = max(
            other_id or 0
            for other_id, other_payload in payloads
            if other_payload == payload
        )
        is_revisit = (
            page_id is not None
            and page_id != max_id
            and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, "revisit" if is_revisit else "response", (
            max_id if is_revisit else None
        ), True


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_archives_pages_as_response_and_revisit_records(
    spark, tmp_path, min_revisit_bytes
):
    rows = [
        (page_id, f"http://example.org/{page_id}", "<p>café 🙂</p>")
        for page_id in range(-2, 30)
    ]
    rows += [
        (40, None, None),
        (41, "", ""),
        (42, "http://example.org/\r\nWARC-Refers-To: <x:page:1>", "a\r\n\r\nb"),
    ]
    rows += [
        (43, "http://example.org/long", "é" * 2_000_000),
        (None, "http://example.org/", ""),
        rows[3],
        rows[-1],
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS address", "2 AS payload", "3 AS size"
    )
    archive.archive_pages(pages_df, str(tmp_path), min_revisit_bytes)

    index_df = archive.build_page_index(
        archive.restore_records(spark, str(tmp_path))
    ).drop("target_uri")
    assert Counter(map(tuple, index_df.collect())) == Counter(
        build_expected_index(rows, min_revisit_bytes)
    )
    assert pq.read_table(tmp_path / "payloads").num_rows == 3


def test_external_records_round_trip_through_warc_files_and_archive(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(b"".join(RECORDS[:2]))
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, RECORDS[2:]))
    )
    archive.archive_records(
        warc.read_warc_files(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    warc.write_warc_files(
        archive.restore_records(spark, f"{tmp_path}/archive"), f"{tmp_path}/out"
    )

    assert sorted(
        row.record for row in warc.read_warc_files(spark, f"{tmp_path}/out").collect()
    ) == sorted(RECORDS)
    assert (
        pq.read_table(tmp_path / "archive" / "payloads")["payload"]
        .to_pylist()
        .count(IMAGE)
        == 1
    )


def test_malformed_records_are_flagged_without_data_loss(spark):
    malformed = [b"", b"WARC", RECORDS[1][:-9], RECORDS[1][:30]]
    parsed = warc.parse_records(
        spark.createDataFrame([(raw,) for raw in [*malformed, None]], "record binary")
    ).collect()
    assert [row.head + row.payload + row.tail for row in parsed] == malformed
    assert not any(row.well_formed for row in parsed)


def test_read_raises_on_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(RECORDS[1][:-9])
    with pytest.raises(Exception, match="not as long as it declares"):
        warc.read_warc_files(spark, str(tmp_path)).collect()


def test_restore_raises_on_corrupt_payload(spark, tmp_path):
    address = hashlib.sha256(b"original").digest()
    tables = {
        "headers": {
            "head": [b"WARC/1.1\r\n\r\n"],
            "address": [address],
            "tail": [b"\r\n\r\n"],
        },
        "payloads": {"address": [address], "payload": [b"tampered"]},
    }
    for name, columns in tables.items():
        pq.write_to_dataset(pa.table(columns), tmp_path / name)
    with pytest.raises(Exception, match=f"no intact payload {address.hex()}"):
        archive.restore_records(spark, str(tmp_path)).collect()


def test_incremental_crawl_appends_only_new_payloads(spark, tmp_path):
    crawls = [RECORDS[:2], RECORDS[2:], []]
    for crawl in crawls:
        archive.archive_records(
            make_records_df(spark, crawl), str(tmp_path), extend=True
        )

    assert sorted(
        row.record for row in archive.restore_records(spark, str(tmp_path)).collect()
    ) == sorted(RECORDS)
    assert pq.read_table(tmp_path / "payloads")["payload"].to_pylist().count(IMAGE) == 1
    assert archive.audit_archive(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        archive.archive_records(make_records_df(spark, RECORDS), str(tmp_path))


def test_restores_html_for_all_pages_including_revisits(spark, tmp_path):
    htmls = ["<p>café</p>"] * 20 + [None, "", "other", "é" * 500_000]
    rows = [
        (page_id, f"http://example.org/é{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [rows[0], rows[19], (None, "http://example.org/", "other")]
    archive.archive_pages(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path))

    restored_df = archive.restore_captures(spark, str(tmp_path)).selectExpr(
        "target_uri", "string(payload)"
    )
    assert Counter(map(tuple, restored_df.collect())) == Counter(
        (url, html or "") for _, url, html in rows
    )


def test_resolves_revisits_only_when_payload_is_unambiguous(spark, tmp_path):
    def make_capture(
        warc_type: str, record_id: str, block: bytes, *headers: str
    ) -> bytes:
        return record(
            warc_type, "text/plain", block, f"WARC-Record-ID: {record_id}", *headers
        )

    # Fake digests; two different payloads share one to simulate a hash collision.
    unique_digest = "WARC-Payload-Digest: sha1:ALONE"
    shared_digest = "WARC-Payload-Digest: sha1:SHARED"
    originals = [
        ("a", b"one", unique_digest),
        ("b", b"two", shared_digest),
        ("c", b"three", shared_digest),
    ]
    revisits = {
        "by_digest": [unique_digest],
        "by_id": ["WARC-Refers-To: c", shared_digest],
        "ambiguous": [shared_digest],
        "elsewhere": ["WARC-Refers-To: z"],
        "unlinked": [],
    }
    records = [make_capture("resource", *original) for original in originals]
    records += [
        make_capture("revisit", record_id, b"", *headers)
        for record_id, headers in revisits.items()
    ]
    archive.archive_records(
        make_records_df(spark, [*records, RECORDS[0]]), str(tmp_path)
    )

    payloads = dict(
        archive.restore_captures(spark, str(tmp_path))
        .select("record_id", "payload")
        .collect()
    )
    resolved = {
        "a": b"one",
        "b": b"two",
        "c": b"three",
        "by_digest": b"one",
        "by_id": b"three",
    }
    assert payloads == resolved | dict.fromkeys(["ambiguous", "elsewhere", "unlinked"])


def test_audit_reports_every_fault_type(spark, tmp_path):
    def hash_payload(payload: str) -> bytes:
        return hashlib.sha256(payload.encode()).digest()

    # A deliberately corrupted archive, with each payload named after its fault.
    referenced = [
        *map(hash_payload, ["sound", "missing", "missing", "damaged", "repeated"]),
        None,
    ]
    stored = ["sound", "damaged", "repeated", "repeated", "unused"]
    tables = {
        "headers": {
            "head": [b""] * len(referenced),
            "address": referenced,
            "tail": [b""] * len(referenced),
        },
        "payloads": {
            "address": [*map(hash_payload, stored)],
            "payload": [name.encode().lstrip(b"d") for name in stored],
        },
    }
    for name, columns in tables.items():
        pq.write_to_dataset(pa.table(columns), tmp_path / name)

    records_per_fault = {"missing": 2, "damaged": 1, "repeated": 1, "unused": 0}
    expected = [
        (hash_payload(fault).hex(), fault, n_records)
        for fault, n_records in records_per_fault.items()
    ]
    assert sorted(
        map(tuple, archive.audit_archive(spark, str(tmp_path)).collect())
    ) == sorted(expected)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.page_archive(spark, str(tmp_path)).collect() == []
    archive.archive_records(make_records_df(spark, [None]), f"{tmp_path}/empty")
    assert archive.restore_captures(spark, f"{tmp_path}/empty").collect() == []
    assert archive.audit_archive(spark, f"{tmp_path}/empty").collect() == []
