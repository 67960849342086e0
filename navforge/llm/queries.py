"""Queries that run each corpus operator with production settings on its full table in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.llm import archive, policy
from navforge.llm.decontamination import with_leaks
from navforge.llm.main_text import with_main_text
from navforge.llm.min_max_hash import SimilarityConfig
from navforge.llm.near_duplicates import find_near_duplicate_groups
from navforge.llm.piece_vocabulary import load_vocabulary
from navforge.llm.quality_classifier import train_quality_model, with_quality
from navforge.llm.secret_scan import (
    DETECTORS,
    GENERIC_DETECTORS,
    VERDICTS,
    scan_secrets_by_row,
)
from navforge.llm.storage import read_corpus
from navforge.llm.surrogates import replace_personal_data
from navforge.llm.tokenization import with_token_ids
from navforge.llm.url_rules import classify_urls, mine_rules, extract_path, tokenize_url
from navforge.llm.vector_search import quantize, top_k_inner_product_search
from navforge.sources.scratch import create_scratch_folder


def page_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to a content-addressed archive, restore the WARC records and return an index of them."""
    path = output or f"{create_scratch_folder(spark)}/archive"
    archive.archive_pages(read_corpus(spark, data_dir, "pages"), path)
    return archive.build_page_index(archive.restore_records(spark, path))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = with_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in each document with surrogate values."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        docs, policy.get_surrogate_secret(spark), counter="n_replaced"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, and which of them are likely live.

    Generic detector matches are always reported and span the full match, so an assignment starts at its keyword.
    ``base_sha256`` is a digest of those spans only. Secrets in known formats are also reported unless they are
    classified as widely copied examples.
    """
    docs = read_corpus(spark, data_dir, "documents")
    generic_kinds = [detector.kind for detector in GENERIC_DETECTORS]
    kind_order = F.lit([detector.kind for detector in DETECTORS])

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_sortable_span(secret: Column) -> Column:
        start = F.when(
            secret["kind"].isin(generic_kinds), secret["match_start"]
        ).otherwise(secret["start"])
        span_text = F.concat_ws(":", secret["kind"], start, secret["end"])
        return F.struct(
            start, F.array_position(kind_order, secret["kind"]), span_text.alias("text")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["text"], ","
        )

    reported_secrets = F.filter(
        "secrets",
        lambda secret: secret["kind"].isin(generic_kinds)
        | (secret["verdict"] != "example"),
    )
    secrets_by_category = {
        name: filter_secrets("kind", name) for name in generic_kinds
    } | {name: filter_secrets("verdict", name) for name in VERDICTS}
    count_cols = [
        F.size(secrets).cast("long").alias(f"n_{name}")
        for name, secrets in secrets_by_category.items()
    ]
    return scan_secrets_by_row(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *count_cols[: len(generic_kinds)],
        F.sha2(format_spans(filter_secrets("kind", *generic_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(reported_secrets).alias("spans"),
        format_spans(filter_secrets("verdict", "live")).alias("live_spans"),
        *count_cols[len(generic_kinds) :],
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, and where they occur."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return with_leaks(docs, read_corpus(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_leaks"),
        "leaks",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 embeddings by quantized inner product, using every 50th embedding as a query."""
    vectors = read_corpus(spark, data_dir, "embeddings").withColumn(
        "vector", quantize(F.col("embedding"), 256)
    )
    return top_k_inner_product_search(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def document_tokens(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece and BPE dropout, and check that decoding round-trips."""
    docs = with_token_ids(
        read_corpus(spark, data_dir, "documents"), load_vocabulary(model_file)
    )
    return docs.select(
        "doc_id", "token_ids", F.array_size("token_ids").alias("n_tokens"), "lossless"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the manual rules, falling back to rules mined from labelled pages."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_rules(_label_urls(pages, read_corpus(spark, data_dir, "labels")))
    return classify_urls(pages, mined_rules, policy.LISTED_URL_RULES).drop("url")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained without the labels of the 20% holdout set."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = policy.is_held_out(F.col("doc_id"))
    model = train_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= policy.MIN_QUALITY).cast("int")
    return with_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "weakest_term",
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigram similarity and flag the one to keep in each group."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, percent=80),
    )


def _label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Label a URL unwanted if its host has a blocked topic or its path refers to a low-quality or toxic document."""
    doc_id = F.regexp_extract(extract_path(F.col("url")), r"/(\d+)\D*$", 1).try_cast(
        "long"
    )
    doc_labels = labels.select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_poor")
    )
    blocked_tokens = F.lit([f"host:{topic}" for topic in policy.BLOCKED_TOPICS])
    is_unwanted = F.arrays_overlap(tokenize_url(F.col("url")), blocked_tokens) | F.col(
        "is_poor"
    )
    return (
        pages.withColumn("doc_id", doc_id)
        .join(doc_labels, "doc_id", "left")
        .select("url", is_unwanted.alias("unwanted"))
    )
