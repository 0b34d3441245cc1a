"""Test the backoff automaton against the recursive n-gram formula it implements."""

from __future__ import annotations

import random
from math import log10

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    create_documents_df,
    generate_edge_case_documents,
    reference_lm_scores,
)
from threadloom.llm.lm_scoring import score_texts


def assert_same_scores(result_df, expected) -> None:
    def sort_and_flatten(rows):
        return [
            value
            for row in sorted((repr(row[:2]), *row[2:]) for row in rows)
            for value in row
        ]

    assert sort_and_flatten(result_df.collect()) == pytest.approx(
        sort_and_flatten(expected), abs=1e-6
    )


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_automaton_scores_match_smoothed_log_probabilities(spark, order):
    rows = generate_edge_case_documents(order)
    result_df = score_texts(
        create_documents_df(spark, rows),
        col("doc_id") % 3 != 0,
        order,
        prior_strength=2.5,
    )
    assert_same_scores(
        result_df,
        reference_lm_scores(rows, lambda i: i is not None and i % 3 != 0, order, 2.5),
    )


def test_scores_match_reference_with_small_chunks(at_scale):
    rows = generate_edge_case_documents()
    result_df = score_texts(
        create_documents_df(at_scale, rows), prior_strength=10, chunk_bytes=500
    )
    assert_same_scores(result_df, reference_lm_scores(rows, lambda i: True, 3, 10))


def test_scores_match_hand_computed_example(spark):
    result_df = score_texts(
        create_documents_df(spark, [(1, "a B a"), (2, "b c")]),
        col("doc_id") == 1,
        order=2,
        prior_strength=1,
    )
    # N = 4 and V = 3, so the unigram probabilities of a, b, c and the end token are 3/8, 2/8, 1/8 and 2/8.
    training_prob = (
        (1 + 3 / 8) / 2 * (1 + 2 / 8) / 3 * (1 + 3 / 8) / 2 * (1 + 2 / 8) / 3
    )
    held_out_prob = (2 / 8) / 2 * (1 / 8) / 2 * (2 / 8)
    expected = [
        (1, True, 4, 4, 4, log10(36 / 8**4), log10(training_prob)),
        (2, False, 3, 2, 4, log10(4 / 8**3), log10(held_out_prob)),
    ]
    assert_same_scores(result_df, expected)


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [" ".join(f"w{rng.randrange(200)}" for _ in range(5)) for _ in range(30)]
    rows = [(doc_id, " ".join(rng.choices(phrases, k=40))) for doc_id in range(-1, 400)]
    rows.append((-2, " ".join(rng.sample(rows[0][1].split(), 200))))
    scored_df = (
        score_texts(create_documents_df(spark, rows), col("doc_id") >= 0)
        .filter("NOT trained")
        .orderBy("doc_id")
    )
    shuffled, original = scored_df.collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert original.score > original.base_score > shuffled.score


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "never seen")]])
def test_handles_empty_training_set(spark, rows):
    assert_same_scores(
        score_texts(create_documents_df(spark, rows), lit(False)),
        reference_lm_scores(rows, lambda i: False, 3, 1),
    )
