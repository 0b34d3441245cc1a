"""Unsupervised learning on thread text: nearest neighbours, clustering and topic modelling."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, desc, expr

from threadloom.operators.joins import lookup_join
from threadloom.operators.lda import fit_lda
from threadloom.operators.ranking import number_in_ranges, get_top_k_per_group
from threadloom.operators.sizes import in_portions
from threadloom.operators.vectors import (
    to_ml_vectors,
    find_nearest_neighbours,
    normalize_vectors,
)
from threadloom.plans.models.threads import THREAD_KEY
from threadloom.storage.scratch import materialize, materialize_with_totals
from threadloom.storage.tables import empty_table
from threadloom.storage.versions import SavedModel

SEED = 7
N_NEIGHBOURS = 5
N_THEMES = 12
TOP_WORDS_PER_CLUSTER = 15

# Every word maps to a feature index. Beyond this vocabulary size, rarer words share an index with more frequent
# ones. This bounds the size of the centroids and topics that Spark ML collects and broadcasts without dropping words.
MAX_FEATURES = 2**18

# K-means stops as soon as its centroids converge, which happens well before this limit.
MAX_CLUSTER_ITERATIONS = 300

# Each thread's weights are scaled to this total pseudo-count, so that a very long thread can't dominate a topic.
THREAD_TOTAL_WEIGHT = 200
# Each pass covers all threads. The concentration priors are the intended pseudo-counts plus 1.
LDA_SETTINGS = {"passes": 40, "doc_concentration": 2.0, "topic_concentration": 1.01}


@dataclass(frozen=True)
class Themes:
    """Clustering or topic model output: a summary of each cluster or topic, and each thread's membership."""

    summaries: DataFrame
    threads: DataFrame


def build_thread_vectors(tfidf: DataFrame) -> DataFrame:
    """Return the L2-normalized TF-IDF vector of each thread, omitting all-zero vectors."""
    return normalize_vectors(
        tfidf.selectExpr(
            f"{THREAD_KEY} AS item", "word", "docs_with_word", "tfidf AS weight"
        )
    )


def find_similar_threads(tfidf: DataFrame, k: int = N_NEIGHBOURS) -> DataFrame:
    """Return up to `k` nearest neighbours per thread, with their exact cosine similarity."""
    shared_word_weights = build_thread_vectors(tfidf).filter("docs_with_word > 1")
    return find_nearest_neighbours(shared_word_weights, k).toDF(
        THREAD_KEY, "rank_no", "similar_id", "cosine"
    )


def cluster_threads(
    tfidf: DataFrame, k: int = N_THEMES, max_features: int = MAX_FEATURES
) -> Themes:
    """Group the threads into at most `k` clusters using spherical k-means on all their words.

    summaries  cluster_no, cluster_size and the centroid's top words (`leading_words`)
    threads    each thread's cluster, the cluster size, and the thread's cosine `similarity` to the centroid
    """
    vectors = build_thread_vectors(tfidf)
    clustered_vectors = lookup_join(
        vectors,
        _assign_clusters(vectors, k, max_features),
        "item",
        reused=True,
        portioned=True,
    )
    centroids = materialize(
        clustered_vectors.groupBy("cluster_no", "word").agg(
            expr("sum(weight) AS centre"), expr("count(*) AS frequency")
        )
    )
    dot_products = materialize(
        lookup_join(
            clustered_vectors,
            centroids.drop("frequency"),
            ["cluster_no", "word"],
            frequencies=centroids,
            portioned=True,
        )
        .groupBy("item", "cluster_no")
        .agg(expr("sum(weight * centre) AS product"))
    )
    # Each centroid is stored as the sum of its thread vectors, so their dot products with it sum to its squared norm.
    cluster_stats = dot_products.groupBy("cluster_no").agg(
        expr("count(*) AS cluster_size"), expr("sqrt(sum(product)) length")
    )
    top_words = (
        get_top_k_per_group(
            centroids, ["cluster_no"], [desc("centre"), "word"], TOP_WORDS_PER_CLUSTER
        )
        .groupBy("cluster_no")
        .agg(
            expr(
                "sort_array(collect_list(struct(rank_no, word))).word AS leading_words"
            )
        )
    )
    # Safe to broadcast: one row per cluster.
    threads = dot_products.join(broadcast(cluster_stats), "cluster_no").selectExpr(
        f"item AS {THREAD_KEY}",
        "cluster_no",
        "cluster_size",
        "least(product / length, 1D) AS similarity",
    )
    return Themes(cluster_stats.drop("length").join(top_words, "cluster_no"), threads)


def fit_topic_model(
    tfidf: DataFrame,
    saved_model: SavedModel,
    k: int = N_THEMES,
    max_features: int = MAX_FEATURES,
) -> Themes:
    """Fit and save a latent Dirichlet allocation model with `k` topics, using all threads and words.

    summaries  topic_no, and every word with its `weight`: its probability within the topic
    threads    each thread's topic distribution, as one `share` per topic; a thread's shares sum to 1

    Words are weighted by TF-IDF, which excludes words that occur in every thread from the topics.
    A thread that contains only such words gets a uniform topic distribution.
    """
    spark = tfidf.sparkSession
    item_tfidf = tfidf.withColumnRenamed(THREAD_KEY, "item")
    thread_totals = materialize(
        item_tfidf.groupBy("item").agg(expr("sum(tfidf) AS mass"))
    )
    scaled_weight_expr = f"{THREAD_TOTAL_WEIGHT} * tfidf / mass AS weight"
    positive_tfidf = item_tfidf.filter("tfidf > 0").select("item", "word", "tfidf")
    word_weights = lookup_join(
        positive_tfidf, thread_totals, "item", reused=True, portioned=True
    ).selectExpr("item", "word", scaled_weight_expr)
    word_index, features = _build_features(word_weights, max_features)
    if features is None:
        feature_weights = empty_table(spark, "index int, weights array<double>")
        topic_distributions = empty_table(spark, "item string, shares array<double>")
    else:
        lda_model = fit_lda(features, k, seed=SEED, **LDA_SETTINGS)
        saved_model.save(PipelineModel([lda_model]))
        topics_matrix = lda_model.topicsMatrix().toArray()
        weight_arrays = pa.FixedSizeListArray.from_arrays(
            (topics_matrix / topics_matrix.sum(axis=0)).ravel(), k
        )
        weight_columns = {
            "index": np.arange(len(weight_arrays), dtype=np.int32),
            "weights": weight_arrays,
        }
        feature_weights = spark.createDataFrame(pa.table(weight_columns))
        topic_distributions = lda_model.transform(features).select(
            "item", vector_to_array("topicDistribution").alias("shares")
        )
    topic_words = (
        word_index.join(feature_weights, "index")
        .selectExpr(
            "word", "feature_share", "posexplode(weights) AS (topic_no, weight)"
        )
        .selectExpr("topic_no", "word", "weight * feature_share AS weight")
    )
    thread_topics = thread_totals.join(topic_distributions, "item", "left").selectExpr(
        f"item AS {THREAD_KEY}",
        f"posexplode(coalesce(shares, array_repeat(1D / {k}, {k}))) AS (topic_no, share)",
    )
    return Themes(topic_words, thread_topics)


def _assign_clusters(vectors: DataFrame, k: int, max_features: int) -> DataFrame:
    _, features = _build_features(vectors, max_features)
    if features is None:
        return empty_table(vectors.sparkSession, "item string, cluster_no int")
    kmeans = KMeans(
        k=k, distanceMeasure="cosine", maxIter=MAX_CLUSTER_ITERATIONS, seed=SEED
    )
    return materialize(
        kmeans.fit(features)
        .transform(features)
        .selectExpr("item", "prediction AS cluster_no")
    )


def _build_features(
    word_weights: DataFrame, max_features: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return each word's feature `index` and share of that feature, and the items' ML vectors (None for empty input)."""
    word_totals = word_weights.groupBy("word").agg(
        expr("count(*) AS frequency"), expr("sum(weight) AS mass")
    )
    vocabulary, counts = materialize_with_totals(word_totals, words=count("*"))
    word_index = materialize(
        number_in_ranges(vocabulary, by=[], order=[desc("frequency"), "word"])
        .selectExpr(
            "word",
            "frequency",
            "mass",
            f"int((position - 1) % {max_features}) AS index",
        )
        .selectExpr("*", "mass / sum(mass) OVER (PARTITION BY index) AS feature_share")
    )
    if not counts["words"]:
        return word_index, None
    indexed_weights = lookup_join(
        word_weights,
        word_index.select("word", "index"),
        "word",
        frequencies=word_index,
        portioned=True,
    )
    weights_by_item = in_portions(
        indexed_weights.select("item", "index", "weight"), "item"
    )
    feature_weights = weights_by_item.groupBy("item", "index").agg(
        expr("sum(weight) AS weight")
    )
    return word_index, to_ml_vectors(
        feature_weights, min(counts["words"], max_features)
    )
