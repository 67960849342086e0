"""A content-addressed web archive that stores each distinct payload once, keyed by its SHA-256.

An archive is a folder with two Parquet tables. ``payloads`` holds an ``address`` and the payload bytes. ``headers``
holds, for each WARC record, the exact bytes before and after its payload and that payload's address. Joining the two
reconstructs the records byte for byte.

Addresses are verified on both write and read. Writes deduplicate payloads by their bytes and fail on a hash
collision. Reads rehash every payload and fail if one is corrupt or missing. An audit reports all such faults.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.llm import warc
from navforge.llm.storage import eager_shuffle_cleanup
from navforge.operators.joins import lookup_join, anti_join, union_by_name
from navforge.sources.files import exists
from navforge.sources.scratch import materialize

HEADERS_SCHEMA = "head binary, address binary, tail binary"
PAYLOADS_SCHEMA = "address binary, payload binary"
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = DEFAULT_CAPTURE_TIME,
) -> None:
    """Write a new archive with one record per ``(page_id, url, html)`` row. Other columns are ignored.

    The payload is the full html in UTF-8, or empty if null. Among pages with identical payloads of at least
    ``min_revisit_bytes``, the one with the largest id is a response and the others are revisits of it. Smaller
    payloads and pages without an id are always responses. Duplicate rows produce duplicate records, and empty input
    produces an empty archive.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = materialize(
        pages.select(
            "page_id",
            warc.target_uri(F.col("url")).alias("uri"),
            _content_address(payload).alias("address"),
            warc.compute_payload_digest(payload).alias("digest"),
            F.length(payload).alias("size"),
        )
    )
    originals = (
        captures.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("address")
        .agg(
            F.max(F.struct("page_id", "uri")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    linked_captures = lookup_join(captures, originals, ["address"], "left").withColumn(
        "original",
        F.when(F.col("page_id") < F.col("original.page_id"), F.col("original")),
    )
    headers = linked_captures.select(
        _build_capture_headers(captured_at).cast("binary").alias("head"),
        F.when(
            F.col("original").isNull() & (F.col("size") > 0), F.col("address")
        ).alias("address"),
        F.lit(warc.RECORD_TERMINATOR.encode()).alias("tail"),
    )
    _write_archive(headers, pages.select(payload.alias("payload")), path)


def archive_records(records: DataFrame, path: str, extend: bool = False) -> None:
    """Archive existing WARC records of any type from the ``record`` column. Nulls are skipped.

    With ``extend``, records can be appended to an existing archive: only its addresses are read, and only new
    payloads are written. Concurrent appends are not supported. A job that fails before its headers are written is
    safe to retry. Records that are added twice are restored twice.
    """
    parsed = warc.parse_records(records)
    address = F.when(F.length("payload") > 0, _content_address(F.col("payload")))
    _write_archive(
        parsed.select("head", address.alias("address"), "tail"),
        parsed.select("payload"),
        path,
        extend,
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Reconstruct every ``record`` in an archive, byte for byte."""
    return _with_payloads(_read_headers(spark, path), path).select(
        F.concat("head", "payload", "tail").alias("record")
    )


def restore_captures(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(record_id, record_type, target_uri, payload)`` for every response, resource and revisit in an archive.

    A revisit resolves to the payload of the record it refers to or, if it has no reference, of the records that
    declare the same digest. Its payload is null if no record matches or the matches have different payloads.
    Duplicate records produce duplicate rows. Revisits are resolved from the headers, so payloads are joined only once.
    """

    def extract_field(name: str) -> Column:
        return warc.extract_header_field(
            F.substring_index(
                F.make_valid_utf8(F.col("head").cast("string")),
                warc.RECORD_TERMINATOR,
                1,
            ),
            name,
        )

    output_fields = {
        "record_id": "WARC-Record-ID",
        "record_type": "WARC-Type",
        "target_uri": "WARC-Target-URI",
    }
    reference_fields = {"refers_to": "WARC-Refers-To", "digest": "WARC-Payload-Digest"}
    fields = [
        extract_field(name).alias(column)
        for column, name in (output_fields | reference_fields).items()
    ]
    captures = materialize(_read_headers(spark, path).select(*fields, "address"))
    originals = captures.filter(
        F.col("record_type").isin("response", "resource")
    ).withColumn("is_known", F.lit(True))
    lookup_keys = originals.select(
        F.explode(F.array("record_id", "digest")).alias("name"), "address"
    ).dropna(subset="name")
    addresses_by_key = (
        lookup_keys.distinct()
        .groupBy("name")
        .agg(F.max("address").alias("address"), F.count("*").alias("payloads"))
    )
    unambiguous_keys = addresses_by_key.filter(F.col("payloads") == 1).select(
        "name", "address", F.lit(True).alias("is_known")
    )
    revisits = captures.filter(F.col("record_type") == "revisit")
    revisits = revisits.select(
        *output_fields, F.coalesce(*reference_fields).alias("name")
    )
    resolved = union_by_name(
        [originals, lookup_join(revisits, unambiguous_keys, ["name"], "left")]
    )
    payload = F.when(F.col("is_known"), F.col("payload"))
    return _with_payloads(resolved, path).select(
        *output_fields, payload.alias("payload")
    )


def audit_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(address, fault, n_records)`` for each faulty address, in hex, with its count of referencing records.

    A payload is ``missing``, ``damaged`` (its hash no longer matches its address), ``repeated`` (stored more than
    once) or ``unused`` (orphaned, e.g. by a failed job). A valid archive returns no rows. Payloads are not shuffled.
    """
    is_intact = _content_address(F.col("payload")).eqNullSafe(F.col("address"))
    stored = _read_payloads(spark, path).select("address", is_intact.alias("is_intact"))
    referenced = (
        _read_headers(spark, path)
        .select("address", F.lit(True).alias("is_needed"))
        .dropna()
    )
    counts = (
        union_by_name([stored, referenced])
        .groupBy("address")
        .agg(
            F.count("is_intact").alias("copies"),
            F.count_if("is_intact").alias("intact_copies"),
            F.count("is_needed").alias("n_records"),
        )
    )
    fault = (
        F.when(F.col("copies") == 0, "missing")
        .when(F.col("intact_copies") == 0, "damaged")
        .when(F.col("copies") > 1, "repeated")
        .when(F.col("n_records") == 0, "unused")
    )
    faults = counts.select(
        F.lower(F.hex("address")).alias("address"), fault.alias("fault"), "n_records"
    )
    return faults.dropna(subset="fault")


def build_page_index(records: DataFrame) -> DataFrame:
    """Extract per-page metadata from records written by ``archive_pages``.

    A response's size and digest are recomputed, and it is ``verified`` if they match its header. A revisit reports
    the size and digest of the payload it refers to.
    """

    def extract_page_id(field_name: str) -> Column:
        return F.regexp_extract(
            warc.extract_header_field("warc_header", field_name), r":page:(-?\d+)>", 1
        ).try_cast("long")

    metadata = warc.parse_records(records).select(
        "well_formed",
        extract_page_id("WARC-Record-ID").alias("page_id"),
        extract_page_id("WARC-Refers-To").alias("refers_to"),
        warc.extract_header_field("warc_header", "WARC-Type").alias("record_type"),
        warc.extract_header_field("warc_header", "WARC-Target-URI").alias("target_uri"),
        F.struct(
            warc.extract_header_field("http_header", "Content-Length")
            .try_cast("long")
            .alias("size"),
            F.substring_index(
                warc.extract_header_field("warc_header", "WARC-Payload-Digest"), ":", -1
            ).alias("digest"),
        ).alias("declared"),
        F.struct(
            F.length("payload").cast("long").alias("size"),
            warc.compute_payload_digest(F.col("payload")).alias("digest"),
        ).alias("measured"),
    )
    payload_info = F.when(
        F.col("record_type") == "revisit", F.col("declared")
    ).otherwise(F.col("measured"))
    return metadata.select(
        "page_id",
        payload_info["size"].alias("payload_bytes"),
        payload_info["digest"].alias("payload_digest"),
        "record_type",
        "refers_to",
        "target_uri",
        (F.col("well_formed") & (payload_info == F.col("declared"))).alias("verified"),
    )


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HEADERS_SCHEMA).parquet(f"{path}/headers")


def _read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAYLOADS_SCHEMA).parquet(f"{path}/payloads")


def _with_payloads(df: DataFrame, path: str) -> DataFrame:
    """Add the verified ``payload`` for each row's ``address``, or an empty payload if the address is null."""
    valid_payloads = _read_payloads(df.sparkSession, path).filter(
        _content_address(F.col("payload")) == F.col("address")
    )
    missing_error = F.raise_error(
        F.concat(F.lit("The archive has no intact payload "), F.lower(F.hex("address")))
    )
    joined = lookup_join(
        df.filter(F.col("address").isNotNull()), valid_payloads, ["address"], "left"
    )
    # Records without a payload, such as revisits, bypass the join to avoid skew on the null key.
    null_key_rows = df.filter(F.col("address").isNull())
    return union_by_name(
        [
            joined.withColumn("payload", F.coalesce("payload", missing_error)),
            null_key_rows.withColumn("payload", F.lit(b"")),
        ]
    )


def _build_capture_headers(captured_at: datetime) -> Column:
    """Build the WARC and HTTP headers for a capture. A capture with an ``original`` is a revisit."""
    captured_at_utc = captured_at.astimezone(UTC)
    is_revisit = F.col("original").isNotNull()

    def build_record_id(page_id: Column) -> Column:
        return F.concat(
            F.lit(f"<urn:navforge:{captured_at_utc:%Y%m%d%H%M%S}:page:"),
            page_id.cast("string"),
            F.lit(">"),
        )

    fallback_id = F.concat(F.lit("unnumbered-"), F.md5(F.concat("uri", "digest")))
    http_header = warc.build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.coalesce(
            build_record_id(F.col("page_id")), build_record_id(fallback_id)
        ),
        "WARC-Date": f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, warc.REVISIT_PROFILE),
        "WARC-Refers-To": build_record_id(F.col("original.page_id")),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(warc.build_header("WARC/1.1", fields), http_header)


def _write_archive(
    headers: DataFrame, payloads: DataFrame, path: str, extend: bool = False
) -> None:
    """Write payloads before headers, so a failed job never leaves headers with dangling references."""
    spark = headers.sparkSession
    mode = "append" if extend else "error"
    distinct_payloads = payloads.distinct().filter(F.length("payload") > 0)
    new_payloads = distinct_payloads.select(
        _content_address(F.col("payload")).alias("address"), "payload"
    )
    if extend and exists(spark, f"{path}/payloads"):
        new_payloads = anti_join(new_payloads, _read_payloads(spark, path), ["address"])
    with eager_shuffle_cleanup(spark):
        new_payloads.write.parquet(f"{path}/payloads", mode, compression="zstd")
    address_counts = _read_payloads(spark, path).groupBy("address").count()
    if collision := address_counts.filter(F.col("count") > 1).first():
        raise ValueError(
            f"Different payloads share the address {collision.address.hex()}."
        )
    headers.write.parquet(f"{path}/headers", mode, compression="zstd")
