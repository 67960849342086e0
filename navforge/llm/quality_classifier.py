"""Document quality scoring with an additive model whose per-term tables explain why a document was rejected.

The model uses only features computed from the text. It is trained on a bounded sample of labelled documents, and
then scores the corpus in one scan without a shuffle.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navforge.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from navforge.llm.batches import batch_udf, to_strings
from navforge.llm.text_features import (
    FEATURE_NAMES,
    build_character_class_table,
    compute_text_features,
)

HASH_RANGE = 2**32


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a model on binary ``(doc_id, quality)`` labels and the full ``text`` of the matching documents.

    At most ``max_training_rows`` labels are sampled by a hash of their id. This bounds both the broadcast and the
    data collected to the driver, which contains features but no text. Null ids, labels other than 0 or 1, and labels
    without a document are dropped. Duplicate ids count once, with their lowest label. Null text is treated as empty
    and other columns are ignored. With no labels, the model scores every text 0.5.
    """
    char_classes = build_character_class_table()
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality")
    )
    sample_hash = F.pmod(F.xxhash64("doc_id"), F.lit(HASH_RANGE))
    # Prefilter so that the final top-N task does not receive max_training_rows rows from every partition.
    prefiltered = deduped_labels.filter(
        sample_hash
        < 2 * HASH_RANGE * max_training_rows / max(deduped_labels.count(), 1)
    )
    sample = prefiltered.orderBy(sample_hash, "doc_id").limit(max_training_rows)

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(compute_text_features(to_strings(texts), char_classes)),
            pa.list_(pa.float64()),
        )

    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(
            "doc_id",
            "quality",
            batch_udf(extract_features, "array<double>")(F.col("text")).alias(
                "features"
            ),
        )
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_additive_model(features, examples["quality"].to_numpy(), boosting)


def with_quality(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and ``weakest_term``, the model term that lowers the score most.

    All rows are preserved and identical texts get the same score. Texts are not truncated. Null is scored as empty
    text, whose features are all zero. Ties for the weakest term go to the first term. Existing columns with these two
    names are overwritten; all others pass through.
    """
    prediction = _make_scoring_udf(model)(F.col(text_col))
    return docs.withColumns(
        {name: prediction[name] for name in ("score", "weakest_term")}
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows whose ``with_quality`` score is at least ``min_score``, without adding columns."""
    return docs.filter(_make_scoring_udf(model)(F.col(text_col))["score"] >= min_score)


def _make_scoring_udf(model: AdditiveModel) -> Callable[[Column], Column]:
    char_classes = build_character_class_table()
    term_names = pa.array(
        [
            *(
                " x ".join(FEATURE_NAMES[feature] for feature in term)
                for term in model.tables
            ),
            None,
        ],
        pa.string(),
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        features = compute_text_features(to_strings(texts), char_classes)
        weakest_indices = np.argmin(
            [*model.contributions(features).values(), np.full(len(features), np.inf)],
            axis=0,
        )
        columns = model.probabilities(features), term_names.take(weakest_indices)
        return pa.StructArray.from_arrays(columns, ["score", "weakest_term"])

    return batch_udf(score_batch, "score double, weakest_term string")
