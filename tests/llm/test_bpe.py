"""Test byte-pair encoding for parity with tiktoken and lossless round trips."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    generate_edge_case_documents,
)
from threadloom.llm import bpe

EDGE_CASE_TEXTS = [
    "It's   42 o'clock\r\n\r\n  and we'LL see  ",
    "<|endoftext|> is ordinary text",
    "日本語のテキスト 🙂🙂 مرحبا á  x\x1c\x85y",
    "a" * 20_001,
    " " * 5_000 + "x",
]


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return bpe.load_standard_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_vocabulary_lookup_is_minimal_perfect_hash(vocabulary):
    ids, is_token = vocabulary.look_up(vocabulary.tokens)
    assert is_token.all() and ids.tolist() == sorted(vocabulary.ids) == list(
        range(len(vocabulary.tokens))
    )
    assert not vocabulary.look_up(pa.array([b"", b" thequick", b"\xff\xfe\xfd"]))[
        1
    ].any()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text("aab 'st\n1é"), max_size=4))
def test_encoder_matches_tiktoken_on_arbitrary_text(vocabulary, expected_ids, texts):
    ids, n_ids = bpe.Encoder(vocabulary).encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, np.cumsum(n_ids))[:-1]] == list(
        map(expected_ids, texts)
    )
    assert vocabulary.decode(ids, n_ids).to_pylist() == [
        text.encode() for text in texts
    ]


def test_very_long_pre_token_round_trips(vocabulary):
    text = "".join(random.Random(0).choices("etaoin", k=300_000))
    assert vocabulary.decode(
        *bpe.Encoder(vocabulary).encode(pa.array([text]))
    ).to_pylist() == [text.encode()]


def test_encode_matches_tiktoken_on_edge_cases(at_scale, vocabulary, expected_ids):
    rows = [*generate_edge_case_documents(), *enumerate(EDGE_CASE_TEXTS)]
    actual = [
        (*row[:2], tuple(row.token_ids))
        for row in bpe.encode(create_documents_df(at_scale, rows), vocabulary).collect()
    ]
    assert to_multiset(actual) == to_multiset(
        (i, len(ids := tuple(expected_ids(text or ""))), ids) for i, text in rows
    )


@pytest.mark.parametrize("packed", [False, True])
def test_decode_restores_original_bytes(spark, vocabulary, packed):
    rows = [*generate_edge_case_documents(), *enumerate(EDGE_CASE_TEXTS)]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows), vocabulary, packed=packed, round_trip=True
    )
    expected = to_multiset((doc_id, (text or "").encode()) for doc_id, text in rows)
    assert (
        to_multiset(bpe.decode(encoded_df, vocabulary))
        == to_multiset(encoded_df.select("doc_id", "decoded"))
        == expected
    )


def test_decode_skips_null_ids_and_rejects_unknown_ids(spark, vocabulary):
    token_ids_df = spark.createDataFrame(
        [(1, None), (2, [None, 64])], "doc_id long, token_ids array<int>"
    )
    assert to_multiset(bpe.decode(token_ids_df, vocabulary)) == to_multiset(
        [(1, b""), (2, b"a")]
    )
    with pytest.raises(ValueError, match="not in the vocabulary"):
        vocabulary.decode(np.array([60_000]), np.array([1]))


def test_handles_invalid_utf8_and_empty_table(spark, vocabulary):
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert (
        bpe.encode(invalid_utf8_df, vocabulary, round_trip=True).first().decoded
        == "a�b".encode()
    )
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )
