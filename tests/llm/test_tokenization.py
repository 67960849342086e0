"""Test BPE-dropout encoding against the SentencePiece library, and lossless decoding."""

import os
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from navforge.llm import merge_agenda
from navforge.llm.piece_vocabulary import DEFAULT_MODEL, load_vocabulary
from navforge.llm.tokenization import decode, encode, with_decoded_text, with_token_ids
from tests.llm.prose import generate_paragraph

TEXTS = [
    "",
    " ",
    "  two  spaces \r\n\ttab ",
    "<s> 12345 ﬁ é\0",
    "日本語 🙂 𒀀",
    "a" * 999,
    " " * 200,
    "international" * 40,
]
TEXTS += ["=" * length for length in range(60, 70)] + [
    generate_paragraph(Random(8), 50)
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def tokens(vocabulary, texts, dropout):
    keys = np.random.default_rng(9).integers(2**64, size=len(texts), dtype=np.uint64)
    return encode(vocabulary, pa.array(texts, pa.string()), keys, dropout)


def test_tokens_match_sentencepiece_without_dropout(vocabulary, library, sample_dir):
    texts = TEXTS + pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    assert tokens(vocabulary, texts, 0).to_pylist() == library.encode(texts)


def test_dropout_token_count_matches_sentencepiece_sampling(vocabulary, library):
    texts = [generate_paragraph(Random(10), 40)] * 50
    actual = tokens(vocabulary, texts, 0.2).to_pylist()
    reference = library.encode(texts, enable_sampling=True, alpha=0.2)
    assert sum(map(len, actual)) == pytest.approx(sum(map(len, reference)), rel=0.02)
    assert len(set(map(tuple, actual))) == 50 and library.decode(actual) == texts
    assert len(tokens(vocabulary, ["the word"], 1)[0]) == len(" the word")


def test_matrix_and_heap_agendas_produce_same_tokens(vocabulary, monkeypatch):
    matrix_tokens = tokens(vocabulary, TEXTS, 0.3)
    monkeypatch.setattr(merge_agenda, "MATRIX_HEIGHTS", ())
    assert tokens(vocabulary, TEXTS, 0.3) == matrix_tokens


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.text("the ▁\n"), min_size=1),
    st.sampled_from([0, 0.1, 0.6, 1]),
)
def test_encode_decode_round_trip_is_lossless(vocabulary, texts, dropout):
    assert decode(vocabulary, tokens(vocabulary, texts, dropout)).to_pylist() == texts


def test_edge_case_rows_and_seed_determinism(spark, vocabulary):
    paragraph = TEXTS[-1]
    rows = [
        (1, None),
        (2, ""),
        (3, paragraph),
        (3, paragraph),
        (4, paragraph),
        (None, paragraph),
        (5, paragraph * 300),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'x' AS token_ids", "0 AS key"
    )

    def collect_tokens_by_id(df, seed):
        encoded_df = with_token_ids(df.filter("doc_id < 5"), vocabulary, seed=seed)
        return {row.doc_id: row.token_ids for row in encoded_df.collect()}

    result = with_decoded_text(
        with_token_ids(docs_df, vocabulary), vocabulary, output="decoded"
    ).collect()
    assert [(row.doc_id, row.decoded) for row in result] == rows and all(
        row.lossless for row in result
    )
    assert [row.token_ids for row in result[:2]] == [None, []]
    assert result[2].token_ids == result[3].token_ids != result[4].token_ids
    assert (
        collect_tokens_by_id(docs_df.repartition(3), seed=0)[3]
        == result[2].token_ids
        != collect_tokens_by_id(docs_df, seed=1)[3]
    )
    assert with_token_ids(docs_df.limit(0), vocabulary).collect() == []


def test_decode_handles_control_and_invalid_ids(vocabulary, library):
    ids = [
        1,
        None,
        -4,
        99_999,
        library.piece_to_id("▁word"),
        library.piece_to_id("<0xFF>"),
        2,
    ]
    assert decode(vocabulary, pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        "word\ufffd"
    ]
