"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from navforge.llm.piece_vocabulary import load_vocabulary
from navforge.llm.tokenization import with_decoded_text
from tests.llm.prose import generate_paragraph

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, n_replaced string"
EMAIL = "some.one@mail.example.com"


def write_corpus(spark, data_dir, docs, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", None if text is None else len(text), "x", "y")
        for doc_id, text in docs
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_applies_every_stage(spark, tmp_path):
    rng = Random(17)
    benchmark_text = generate_paragraph(rng, 2)
    clean = [(i, generate_paragraph(rng, 4 + i**2 // 5)) for i in range(60)]
    clean += [(60 + i, [None, ""][i % 2]) for i in range(10)] + [
        (None, clean[0][1]),
        clean[1],
    ]
    spam = [(100 + i, "BUY!! " * (20 + i)) for i in range(30)]
    duplicates = [(200, clean[20][1]), (201, f"{clean[21][1]} Extra words.")]
    leaked_doc = (300, f"{generate_paragraph(rng)} {benchmark_text}")
    pii_doc = (400, f"{generate_paragraph(rng, 30)} Ask Maria Lopez at {EMAIL}.")
    labels = [(doc_id, 1) for doc_id, _ in clean] + [(doc_id, 0) for doc_id, _ in spam]
    write_corpus(
        spark,
        tmp_path,
        [*clean, *spam, *duplicates, leaked_doc, pii_doc],
        labels,
        [(1, benchmark_text)],
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == spark.createDataFrame([], DOCUMENTS_SCHEMA).schema
        for df in stage_dfs
    )
    filtered, deduplicated, decontaminated, pseudonymized = (
        Counter(row[:2] for row in df.collect()) for df in stage_dfs
    )
    assert filtered == Counter([*clean, *duplicates, leaked_doc, pii_doc])
    assert deduplicated == Counter([*clean, leaked_doc, pii_doc])
    assert decontaminated == Counter([*clean, pii_doc])
    assert decontaminated - pseudonymized == Counter([pii_doc])

    rows = with_decoded_text(result_df, load_vocabulary(), output="decoded").collect()
    assert Counter((row.doc_id, row.decoded) for row in rows) == pseudonymized
    assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert not any(
        EMAIL in row.text or " Lopez " in row.text for row in rows if row.text
    )
    assert {(row.score, row.n_replaced, row.lossless) for row in rows} == {
        ("x", "y", True)
    }


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    write_corpus(spark, tmp_path, [(doc_id, "text") for doc_id in range(6)], [], [])

    def run_pipeline(first_filter: str, second_filter: str, resume: bool) -> list[int]:
        stages = [
            ("first", lambda _, df, __: df.filter(first_filter)),
            ("second", lambda _, df, __: df.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), output_dir, resume
            ).collect()
        )

    output_dir = f"{tmp_path}/out"
    failing_filter = "doc_id < 5 OR CAST(raise_error('stopped') AS boolean)"
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("doc_id > 0", failing_filter, resume=False)
    with pytest.raises(FileExistsError):
        run_pipeline("doc_id > 0", "doc_id != 3", resume=False)
    assert (
        run_pipeline(failing_filter, "doc_id != 3", resume=True)
        == run_pipeline(failing_filter, failing_filter, resume=True)
        == [1, 2, 4, 5]
    )


def test_empty_tables(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
