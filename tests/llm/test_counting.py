"""Test sharded counting with and without the relay stage used for very large corpora."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    generate_edge_case_documents,
    reference_jaccard_groups,
    reference_lm_scores,
    reference_remove_repeats,
)
from tests.llm.test_lm_scoring import assert_same_scores
from threadloom.llm.common import arrays, counting
from threadloom.llm.common.counting import ShardedCounter, decode_totals
from threadloom.llm.jaccard_join import jaccard_groups
from threadloom.llm.lm_scoring import score_texts
from threadloom.llm.suffix_dedup import remove_repeats


def make_uniform_keys(n_keys: int) -> np.ndarray:
    return np.sort(arrays.mix64(np.arange(n_keys, dtype=np.uint64)))


@pytest.mark.parametrize("max_direct_shards", [30, 29])
def test_each_chunk_receives_global_counts_for_its_keys(
    spark, monkeypatch, max_direct_shards
):
    monkeypatch.setattr(counting, "MAX_DIRECT_SHARDS", max_direct_shards)
    rng = np.random.default_rng(0)
    keys = make_uniform_keys(500)
    counter = ShardedCounter(30, key_bytes=6)
    is_requested = rng.random((40, len(keys))) < 0.05
    counts = rng.integers(0, 3, is_requested.shape) * is_requested
    is_requested[:, 7], counts[:, 7] = True, 2**32 - 1
    requests = [
        counter.questions(chunk, keys[mask], counts[chunk, mask])
        for chunk, mask in enumerate(is_requested)
    ]
    responses = counter.answers(
        spark.createDataFrame(pa.Table.from_batches(requests))
    ).toArrow()
    totals = counts.sum(axis=0)
    for chunk, mask in enumerate(is_requested):
        assert (
            decode_totals(
                responses.filter(pc.equal(responses["chunk"], chunk))
            ).tolist()
            == totals[mask].tolist()
        )
    assert pc.sum(responses["n_counted"]).as_py() == np.count_nonzero(totals)
    assert pc.sum(responses["n_occurrences"]).as_py() == totals.sum()


def test_requests_stay_batched_with_millions_of_shards():
    keys = make_uniform_keys(500_000)
    assert (
        len(ShardedCounter(25_000_000).questions(0, keys, np.ones(len(keys)))) == 5_000
    )


def test_operators_match_reference_with_relay_stage(spark, monkeypatch):
    monkeypatch.setattr(counting, "MAX_DIRECT_SHARDS", 1)
    rows = generate_edge_case_documents()
    documents = create_documents_df(spark, rows)
    assert to_multiset(jaccard_groups(documents, chunk_bytes=5_000)) == to_multiset(
        reference_jaccard_groups(rows, 5, 0.8)
    )
    deduplicated_df = remove_repeats(documents, chunk_bytes=5_000).select(
        "document.doc_id", "kept"
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (doc_id, kept_bytes)
        for doc_id, _, kept_bytes in reference_remove_repeats(rows, 100)
    )
    scored_df = score_texts(documents, prior_strength=10, chunk_bytes=5_000)
    assert_same_scores(scored_df, reference_lm_scores(rows, lambda i: True, 3, 10))
