"""Test the additive model on known functions, and the quality classifier on held-out documents."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from navforge.llm import queries
from navforge.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from navforge.llm.quality_classifier import (
    drop_low_quality,
    train_quality_model,
    with_quality,
)
from navforge.llm.text_features import (
    FEATURE_NAMES,
    build_character_class_table,
    compute_text_features,
)
from tests.llm.prose import generate_paragraph

DOCS = "doc_id long, text string"
LABELS = "doc_id long, quality int"


def test_learns_pairwise_interaction_without_main_effects():
    features = np.random.default_rng(13).normal(size=(6_000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)
    pairwise_model, baseline_model = (
        fit_additive_model(
            features[:4_000], labels[:4_000], BoostingParams(pairs=pairs)
        )
        for pairs in (1, 0)
    )
    accuracies = [
        np.mean((model.probabilities(features[4_000:]) > 0.5) == labels[4_000:])
        for model in (pairwise_model, baseline_model)
    ]
    assert (
        (1, 3) in pairwise_model.tables and accuracies[0] > 0.95 and accuracies[1] < 0.6
    )
    restored_model = AdditiveModel.from_json(pairwise_model.to_json())
    assert np.array_equal(
        restored_model.probabilities(features), pairwise_model.probabilities(features)
    )


def test_features_match_hand_computed_values():
    actual = dict(
        zip(
            FEATURE_NAMES,
            compute_text_features(
                ["The the cat.\n#1\n#1"], build_character_class_table()
            )[0],
        )
    )
    expected = {
        "upper_share": 1 / 18,
        "symbol_share": 2 / 18,
        "stop_word_share": 0.4,
        "distinct_word_share": 0.6,
    }
    expected |= {
        "stutter_share": 0.4,
        "repeated_line_share": 2 / 16,
        "sentence_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == expected


def test_predicts_held_out_labels_without_label_leakage(spark, sample_dir, tmp_path):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = [
        quality ^ (doc_id in held_out_ids) for doc_id, quality in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scores = sorted(queries.quality_scores(spark, sample_dir).collect())
    assert scores == sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.95
    )


def test_handles_edge_case_rows(spark):
    rng = Random(14)
    rows = [
        (doc_id, generate_paragraph(rng) if doc_id % 2 else "BUY!! " * (20 + doc_id))
        for doc_id in range(200)
    ]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(200)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 7),
        (999, 1),
        (200, 0),
    ]
    edge_case_rows = [
        (200, None),
        (201, ""),
        (None, rows[1][1]),
        rows[1],
        (202, "BUY!! " * 500_000),
    ]
    docs_df = spark.createDataFrame(rows + edge_case_rows, DOCS).selectExpr(
        "*", "'x' AS score", "'y' AS quality", "0 AS features"
    )
    labels_df = spark.createDataFrame(label_rows, LABELS)

    model = train_quality_model(docs_df, labels_df, max_training_rows=60)
    assert max(map(len, model.edges)) < 60
    scores = [row.score for row in with_quality(docs_df, model).collect()]
    assert [score > 0.5 for score in scores[:200]] == [
        doc_id % 2 == 1 for doc_id in range(200)
    ]
    assert (
        0 <= scores[200] == scores[201] <= 1
        and scores[202] == scores[203] == scores[1]
        and scores[204] < 0.5
    )
    filtered_df = drop_low_quality(docs_df, model, 0.5)
    assert filtered_df.schema == docs_df.schema and filtered_df.count() == sum(
        score >= 0.5 for score in scores
    )

    untrained_model = train_quality_model(docs_df.limit(0), labels_df.limit(0))
    assert {
        (row.score, row.weakest_term)
        for row in with_quality(docs_df.limit(3), untrained_model).collect()
    } == {(0.5, None)}
    assert with_quality(docs_df.limit(0), model).collect() == []
