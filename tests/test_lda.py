"""Tests for LDA fitting: shuffle volume, inclusion of every entry, and quality relative to Spark ML."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from tests.stages import recorded_stages
from tests.support import table
from threadloom.operators.lda import (
    ENTRIES_PER_BLOCK,
    E_STEP_ITERATIONS,
    FEATURES_PER_SLICE,
    fit_lda,
)
from threadloom.operators.vectors import to_ml_vectors
from threadloom.plans.learning import themes


def create_document_vectors(spark, weights: np.ndarray):
    entries = [
        (int(item), int(index), float(weights[item, index]))
        for item, index in zip(*weights.nonzero())
    ]
    return to_ml_vectors(
        table(spark, "item int, index int, weight double", entries), weights.shape[1]
    )


def test_total_shuffled_rows_stay_within_small_multiple_of_input(spark, warehouse):
    weights_df = spark.range(6_000).selectExpr(
        "string(id DIV 2) AS submission_id", "string(id % 3001) word", "1D tfidf"
    )
    with recorded_stages(spark) as stages:
        themes.fit_topic_model(weights_df, warehouse.trained("topics"), k=3)
    assert 0 < sum(stage.shuffled for stage in stages) < 8 * 6_000


def test_fit_across_blocks_and_slices_matches_dense_reference(at_scale):
    rng = np.random.default_rng(1)
    vocab_size = FEATURES_PER_SLICE + ENTRIES_PER_BLOCK
    weights = rng.uniform(1, 2, (120, vocab_size)) * (
        rng.random((120, vocab_size)) < np.linspace(0.0005, 0.01, 120)[:, None]
    )
    weights[0, ::2] = 0.5
    expected = np.random.default_rng(3).uniform(1, 2, (vocab_size, 4))
    for _ in range(3):
        topics = (expected + 0.01) / (expected + 0.01).sum(axis=0)
        doc_topics = np.ones((120, 4))
        for _ in range(E_STEP_ITERATIONS):
            doc_topics = doc_topics * ((weights / (doc_topics @ topics.T)) @ topics) + 1
        expected = topics * ((weights / (doc_topics @ topics.T)).T @ doc_topics)
    actual = (
        fit_lda(create_document_vectors(at_scale, weights), 4, 3, 2.0, 1.01, seed=3)
        .topicsMatrix()
        .toArray()
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-4)
    np.testing.assert_allclose(actual.sum(axis=1), weights.sum(axis=0), rtol=1e-5)


def test_perplexity_on_mixed_topic_documents_is_on_par_with_spark_ml(spark):
    rng = np.random.default_rng(2)
    word_probs = rng.dirichlet([0.3] * 4, 150) @ rng.dirichlet([0.05] * 200, 4)
    weights = rng.multinomial(200, word_probs)
    documents_df = create_document_vectors(spark, weights[:, weights.any(axis=0)])
    baseline_lda = LDA(
        k=4,
        optimizer="em",
        maxIter=40,
        docConcentration=[2.0],
        topicConcentration=1.01,
        seed=themes.SEED,
    )
    model = fit_lda(documents_df, 4, seed=themes.SEED, **themes.LDA_SETTINGS)
    assert model.logPerplexity(documents_df) <= 1.001 * baseline_lda.fit(
        documents_df
    ).toLocal().logPerplexity(documents_df)
