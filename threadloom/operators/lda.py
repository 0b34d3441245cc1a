"""Latent Dirichlet allocation by expectation maximization, without shuffling the documents.

Spark ML's EM optimizer builds a graph with an edge per document-word pair, and sends topic counts along
it in every pass. Here the documents are packed and materialized once. In each pass, every task fits its
documents' topic mixtures to the broadcast topics, and only its sums per feature and topic are shuffled.
Mixtures are not retained between passes, so losing an executor only requires retrying its running tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from threadloom.storage.scratch import materialize, scratch_scope

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# In each pass, a document's topic mixture is initialized uniformly and updated this many times.
E_STEP_ITERATIONS = 10

# Documents are packed into blocks of roughly this many entries, so their topic weights fit in the CPU cache.
ENTRIES_PER_BLOCK = 8_192
BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.enable.dictionary": "false",
}

# Partial sums from the tasks are reduced in slices of this many features.
FEATURES_PER_SLICE = 16_384

# Spark ML's default shape for the gamma distribution that initializes a document's topic mixture.
GAMMA_SHAPE = 100.0


def fit_lda(
    documents: DataFrame,
    k: int,
    passes: int,
    doc_concentration: float,
    topic_concentration: float,
    seed: int,
) -> LocalLDAModel:
    """Fit a Spark ML model with `k` topics, using all `documents` in every pass.

    `features` must hold sparse, non-zero vectors of the same size. As in Spark ML's EM optimizer, each
    concentration is the intended pseudo-count plus 1. The driver holds `k` values per feature,
    regardless of the number of documents.
    """
    vectors = documents.select(unwrap_udt("features").alias("vector")).select(
        "vector.*"
    )
    counts = np.random.default_rng(seed).uniform(
        1, 2, (vectors.select("size").first()[0], k)
    )
    with scratch_scope():
        packed = vectors.select("indices", "values").mapInArrow(
            _build_padded_blocks, "width int, indices binary, weights binary"
        )
        blocks = materialize(packed, options=BLOCK_WRITE_OPTIONS)
        for _ in range(passes):
            smoothed = counts + (topic_concentration - 1)
            counts = _compute_expected_counts(
                blocks, smoothed / smoothed.sum(axis=0), doc_concentration - 1
            )
    priors = {
        "docConcentration": [doc_concentration],
        "topicConcentration": topic_concentration,
    }
    return _build_lda_model(
        documents.sparkSession,
        counts,
        LDA(k=k, optimizer="em", maxIter=passes, seed=seed, **priors),
    )


def _build_padded_blocks(batches: Batches) -> Batches:
    """Pack documents of similar length into rows of index and weight matrices, padded to `width` with zero weights."""
    for batch in batches:
        lengths = batch["indices"].value_lengths().to_numpy()
        starts = np.cumsum(lengths) - lengths
        indices, weights = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        remaining_docs = np.argsort(-lengths, kind="stable")
        while remaining_docs.size:
            width = lengths[remaining_docs[0]]
            block_docs, remaining_docs = np.split(
                remaining_docs, [max(ENTRIES_PER_BLOCK // width, 1)]
            )
            is_entry = np.arange(width) < lengths[block_docs, None]
            positions = (starts[block_docs, None] + np.arange(width)) * is_entry
            padded_weights = (weights[positions] * is_entry).astype(np.float32)
            columns = [
                pa.array([width], pa.int32()),
                [indices[positions].tobytes()],
                [padded_weights.tobytes()],
            ]
            yield pa.record_batch(columns, ["width", "indices", "weights"])


def _compute_expected_counts(
    blocks: DataFrame, topics: np.ndarray, pseudo_count: float
) -> np.ndarray:
    """Run one pass and return the expected counts per feature and topic, summed over all documents."""
    sc = blocks.sparkSession.sparkContext
    broadcast_topics = sc.broadcast(topics.astype(np.float32))
    partial_sums = blocks.mapInArrow(
        partial(
            _compute_sufficient_statistics,
            shared=broadcast_topics,
            pseudo_count=pseudo_count,
        ),
        "slice int, sums binary",
    )
    n_partitions = min(sc.defaultParallelism, len(topics) // FEATURES_PER_SLICE + 1)
    # Unlike a DataFrame, an RDD can clean up its shuffle files as soon as the pass completes.
    sums = partial_sums.rdd.mapValues(np.frombuffer).reduceByKey(np.add, n_partitions)
    slices = sums.collectAsMap()
    sums.cleanShuffleDependencies()
    broadcast_topics.destroy()
    return topics * np.concatenate(
        [slices[slice_id] for slice_id in sorted(slices)]
    ).reshape(topics.shape)


def _compute_sufficient_statistics(
    batches: Batches, shared: Broadcast, pseudo_count: float
) -> Batches:
    """Sum (topic proportion * weight / probability) per feature and topic, and yield the sums in numbered slices.

    Single precision is sufficient within a document. Sums across documents use double precision.
    """
    sums = np.zeros(shared.value.shape)
    k = shared.value.shape[1]
    for width, packed_indices, packed_weights in (
        block for batch in batches for block in zip(*batch.columns)
    ):
        indices = np.frombuffer(packed_indices.as_buffer(), np.int32).astype(np.intp)
        weights = np.frombuffer(packed_weights.as_buffer(), np.float32).reshape(
            -1, 1, width.as_py()
        )
        topic_word_probs = (
            shared.value.take(indices, axis=0)
            .reshape(len(weights), -1, k)
            .swapaxes(1, 2)
            .copy()
        )
        mixtures = np.ones((len(weights), 1, k), np.float32)
        for _ in range(E_STEP_ITERATIONS):
            mixtures = (
                mixtures
                * (
                    (weights / (mixtures @ topic_word_probs))
                    @ topic_word_probs.swapaxes(1, 2)
                )
                + pseudo_count
            )
        ratios = (weights / (mixtures @ topic_word_probs)).astype(np.float64)
        for topic in range(k):
            np.add.at(
                sums[:, topic], indices, (ratios * mixtures[:, :, topic, None]).ravel()
            )
    slices = [
        part.tobytes()
        for part in np.split(
            sums, range(FEATURES_PER_SLICE, len(sums), FEATURES_PER_SLICE)
        )
    ]
    yield pa.record_batch(
        [pa.array(range(len(slices)), pa.int32()), slices], ["slice", "sums"]
    )


def _build_lda_model(
    spark: SparkSession, counts: np.ndarray, estimator: LDA
) -> LocalLDAModel:
    """Build a model from feature-topic counts through the JVM, since PySpark exposes no constructor for this."""
    sc, spark_package, (n_features, k) = (
        spark.sparkContext,
        spark._jvm.org.apache.spark,
        counts.shape,
    )
    matrix = _py2java(sc, DenseMatrix(n_features, k, counts.ravel(order="F")))
    prior = _py2java(sc, DenseVector(estimator.getDocConcentration() * k))
    mllib_model = spark_package.mllib.clustering.LocalLDAModel(
        matrix, prior, estimator.getTopicConcentration(), GAMMA_SHAPE
    )
    model = spark_package.ml.clustering.LocalLDAModel(
        estimator.uid, n_features, mllib_model, spark._jsparkSession
    )
    return estimator._copyValues(LocalLDAModel(model))
