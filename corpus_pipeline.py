"""Pipeline from raw documents to training tokens: ``python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``.

Each stage is checkpointed to Parquet and read back by the next, so losing an executor only reruns its own tasks. All
stages except the last preserve their input columns. Null or empty text is scored by the quality model like any other
text and, if kept, passes through the later stages unchanged. Near-duplicate removal keeps or drops all rows with the
same id together. Empty input produces empty output.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navforge.llm import policy
from navforge.llm.decontamination import drop_contaminated
from navforge.llm.min_max_hash import SimilarityConfig
from navforge.llm.near_duplicates import drop_near_duplicates
from navforge.llm.piece_vocabulary import load_vocabulary
from navforge.llm.quality_classifier import drop_low_quality, train_quality_model
from navforge.llm.storage import read_corpus
from navforge.llm.surrogates import replace_personal_data
from navforge.llm.tokenization import with_token_ids
from navforge.session import get_session
from navforge.sources.files import exists, move
from navforge.sources.scratch import create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels that are not held out, and drop low-quality documents."""
    labels = read_corpus(spark, data_dir, "labels").filter(
        ~policy.is_held_out(F.col("doc_id"))
    )
    return drop_low_quality(docs, train_quality_model(docs, labels), policy.MIN_QUALITY)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data with surrogates and recompute ``n_chars``."""
    pseudonymized = replace_personal_data(docs, policy.get_surrogate_secret(spark))
    return pseudonymized.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    ).to(docs.schema)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's SentencePiece token ids, encoded with merge dropout, and its token count."""
    return with_token_ids(docs, load_vocabulary()).withColumn(
        "n_tokens", F.array_size("token_ids")
    )


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymize),
    ("tokens", tokenize),
]


def run(
    spark: SparkSession, data_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``, writing each under its name in ``output`` or in a shared scratch folder.

    Stage output is moved to its final path only once fully written. With ``resume``, an interrupted run continues after
    its last completed stage, so the input must be unchanged. Otherwise, existing stage output raises an error.
    """
    output_dir = output or create_scratch_folder(spark)
    docs = read_corpus(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{output_dir}/{name}"
        if not exists(spark, path):
            temp_path = f"{output_dir}/pending/{name}-{uuid4().hex}"
            stage(spark, docs, data_dir).write.parquet(temp_path)
            move(spark, temp_path, path)
            resume = False
        elif not resume:
            raise FileExistsError(
                f"{path} is from another run. Resume that run, or name a new output folder."
            )
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="carry on after the last stage that was finished",
    )
    arguments = parser.parse_args()
    run(
        get_session("navforge corpus pipeline"),
        arguments.input,
        arguments.output,
        arguments.resume,
    )
