"""Test filtering documents by an ID bitmap, both within and above the broadcast threshold."""

from collections import Counter

import pytest

from navforge.llm.id_bitmap import id_bitmap, filter_in_bitmap, filter_not_in_bitmap
from navforge.sources.scratch import materialize


@pytest.mark.parametrize("is_sent", [True, False])
def test_filters_rows_by_bitmap_membership(spark, configure, monkeypatch, is_sent):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(
        "navforge.llm.id_bitmap.MAX_BROADCAST_WORDS", 10 if is_sent else 9
    )
    bitmap_ids = [*range(-198, 200, 3), 0, -1, -(2**63), 2**63 - 1]
    all_ids = [*range(-260, 260), 0, None, None, -(2**63), 2**63 - 2, 2**63 - 1]
    bitmap_df = materialize(
        id_bitmap(
            spark.createDataFrame(
                [(doc_id,) for doc_id in [*bitmap_ids, None]], "doc_id long"
            )
        )
    )
    docs_df = spark.createDataFrame(
        [(doc_id, "x", 0) for doc_id in all_ids], "doc_id long, word string, bits long"
    )

    matched_df = filter_in_bitmap(docs_df, bitmap_df)
    unmatched_df = filter_not_in_bitmap(docs_df, bitmap_df)
    assert Counter(row.doc_id for row in matched_df.collect()) == Counter(
        n for n in all_ids if n in bitmap_ids
    )
    assert Counter(row.doc_id for row in unmatched_df.collect()) == Counter(
        n for n in all_ids if n not in bitmap_ids
    )
    assert matched_df.columns == unmatched_df.columns == docs_df.columns
    assert (
        "BroadcastHashJoin"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    ) == is_sent
