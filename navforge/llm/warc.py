"""WARC 1.1 utilities for building headers, parsing records, and reading and writing files.

A record consists of a head (the WARC header plus, for HTTP messages, the HTTP header), a payload and two CRLFs.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
RECORD_TERMINATOR = 2 * CRLF
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_MAGIC = b"\x1f\x8b"
RECORDS_PER_BATCH = 256

# The base32 alphabets used by Spark's conv and by RFC 4648, respectively.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def compute_payload_digest(payload: Column) -> Column:
    """Compute the base32-encoded SHA-1 digest of a payload, the conventional format in web archives."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")), ""
    )
    return F.translate(digits, CONV_DIGITS, BASE32_DIGITS)


def build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header, including its trailing blank line. String values are literals, and null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(CRLF, F.lit(first_line), *lines), F.lit(RECORD_TERMINATOR)
    )


def target_uri(url: Column) -> Column:
    """Percent-encode characters that could allow header injection. A null or empty URL becomes ``about:invalid``."""
    for char in "\0\t\n\r ":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:invalid"))


def extract_header_field(header_text: Column | str, name: str) -> Column:
    """Extract the first value of a header field by case-insensitive name; null if missing or empty."""
    return F.nullif(
        F.regexp_extract(header_text, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the ``record`` column, dropping null records and all other columns.

    ``head``, ``payload`` and ``tail`` concatenate to the original bytes, even for malformed records. ``warc_header``
    and ``http_header`` hold the decoded head, for use with ``extract_header_field``. ``well_formed`` indicates whether
    the record matches its Content-Length and ends with the record terminator.
    """
    record = F.col("record")
    record_length = F.length("record")
    # Latin-1 is a single-byte encoding, so character offsets in the text equal byte offsets in the record.
    text = F.decode(record, "ISO-8859-1")
    parsed = records.filter(record.isNotNull()).select(record, text.alias("text"))
    parsed = parsed.select(
        record,
        F.substring_index("text", RECORD_TERMINATOR, 1).alias("first"),
        F.length(F.substring_index("text", RECORD_TERMINATOR, 2)).alias("second_end"),
    )
    terminator_length = len(RECORD_TERMINATOR)
    block_end = F.greatest(record_length - terminator_length, F.lit(0))
    block_start = F.least(F.length("first") + terminator_length, block_end)
    is_http = F.lower(extract_header_field("first", "Content-Type")).startswith(
        "application/http"
    )
    parsed = parsed.select(
        record,
        block_start.alias("block_start"),
        F.when(is_http, F.least(F.col("second_end") + terminator_length, block_end))
        .otherwise(block_start)
        .alias("payload_start"),
        extract_header_field("first", "Content-Length")
        .try_cast("long")
        .alias("declared"),
    )

    def slice_record(start: Column, end: Column) -> Column:
        return F.substring(record, start + 1, end - start)

    block_start = F.col("block_start")
    payload_start = F.col("payload_start")
    tail = slice_record(block_end, record_length)
    return parsed.select(
        slice_record(F.lit(0), payload_start).alias("head"),
        slice_record(payload_start, block_end).alias("payload"),
        tail.alias("tail"),
        F.make_valid_utf8(slice_record(F.lit(0), block_start).cast("string")).alias(
            "warc_header"
        ),
        F.decode(slice_record(block_start, payload_start), "ISO-8859-1").alias(
            "http_header"
        ),
        (
            F.col("declared").eqNullSafe(block_end - block_start)
            & (tail == RECORD_TERMINATOR.encode())
        ).alias("well_formed"),
    )


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write the ``record`` column to a new directory, one gzipped WARC file per partition.

    Records must be well-formed.
    """
    record = F.col("record")
    # The text writer passes bytes through unchanged, and lineSep restores the terminator stripped here.
    stripped_record = F.substring(
        record, 1, F.length(record) - len(RECORD_TERMINATOR)
    ).cast("string")
    records.filter(record.isNotNull()).select(stripped_record).write.text(
        path, compression="gzip", lineSep=RECORD_TERMINATOR
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under ``path`` into a ``record`` column. A corrupt file fails the read.

    Each task holds one raw file in memory and decompresses it incrementally, in batches of records.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for records in batched(
                    _iter_records(file_path.as_py(), content.as_py()), RECORDS_PER_BATCH
                ):
                    yield pa.record_batch({"record": pa.array(records, pa.binary())})

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(extract_records, "record binary")
    )


def _iter_records(file_path: str, content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    while first_line := stream.readline():
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        length_match = re.search(rb"(?i)\ncontent-length:[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(
                f"{file_path} has no WARC header where a record should begin."
            )
        expected_length = int(length_match[1]) + len(RECORD_TERMINATOR)
        body = stream.read(expected_length)
        if len(body) < expected_length or not body.endswith(RECORD_TERMINATOR.encode()):
            raise ValueError(
                f"{file_path} has a record that is not as long as it declares."
            )
        yield header + body
