"""Queries that build the models from a data folder. Those that write start from a fresh warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadloom.operators.tfidf import tfidf, compute_word_statistics
from threadloom.plans.ingest.loader import (
    load_posts,
    load_threads,
    run_loader,
    seed_stores,
)
from threadloom.plans.ingest.selection import get_listed_post_names
from threadloom.plans.models import base, hotness, threads, views, vocabulary
from threadloom.plans.models.build import (
    build,
    build_from,
    run_model,
    write_model,
    write_tfidf,
)
from threadloom.plans.models.descriptions import (
    COMMENTS_VIEW,
    POSTS_VIEW,
    SCORES,
    TFIDF,
    VOCABULARY,
)
from threadloom.plans.models.dictionary import build_data_dictionary, summarize_models
from threadloom.plans.models.forum import Forum
from threadloom.plans.models.incremental import update_tfidf
from threadloom.sources.records import COMMENTS, SUBMISSIONS
from threadloom.storage.scratch import materialize
from threadloom.storage.tables import empty_table
from threadloom.storage.warehouse import Warehouse


def base_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base posts model and register it as the `base_submissions` view."""
    return views.register_base_view(POSTS_VIEW, Forum(spark, data_dir).raw(SUBMISSIONS))


def base_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base comments model and register it as the `base_comments` view."""
    return views.register_base_view(COMMENTS_VIEW, Forum(spark, data_dir).raw(COMMENTS))


def key_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the key tests on the stores and on the raw fetch logs."""
    forum = Forum(spark, data_dir)

    def check_layer(layer: str, posts: DataFrame, comments: DataFrame) -> DataFrame:
        keys = posts.selectExpr("name AS id"), comments.selectExpr(
            "name AS id", "link_id AS submission_id"
        )
        return base.check_keys(*keys).select(lit(layer).alias("layer"), "*")

    store_results = check_layer("store", forum.raw(SUBMISSIONS), forum.raw(COMMENTS))
    return store_results.unionByName(
        check_layer("fetches", forum.fetches(SUBMISSIONS), forum.fetches(COMMENTS))
    )


def submissions_score_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of all posts with their hotness scores."""
    posts = base.base_posts(Forum(spark, data_dir).raw(SUBMISSIONS))
    return write_model(Warehouse.fresh(spark), SCORES, hotness.score_posts(posts))


def community_score_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's hotness score within its own community."""
    return hotness.score_posts_within_community(Forum(spark, data_dir).posts)


def comment_score_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's hotness score."""
    return hotness.score_comments(Forum(spark, data_dir).comments)


def thread_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of TF-IDF weights per thread and word."""
    return write_tfidf(Warehouse.fresh(spark), Forum(spark, data_dir).tfidf())


def tfidf_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the `documents` table using the generic operator for tables with id and text columns."""
    forum = Forum(spark, data_dir)
    return tfidf(
        forum.table("documents"),
        "text",
        id_column="doc_id",
        stop_words=forum.stop_words,
        unique_ids=True,
    )


def tfidf_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the raw HTML in the `pages` table. The operator strips the tags."""
    forum = Forum(spark, data_dir)
    return tfidf(
        forum.table("pages"),
        "html",
        id_column="page_id",
        stop_words=forum.stop_words,
        unique_ids=True,
    )


def dim_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the vocabulary table."""
    return write_model(
        Warehouse.fresh(spark), VOCABULARY, Forum(spark, data_dir).vocabulary()
    )


def community_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the per-community vocabulary table."""
    forum = Forum(spark, data_dir)
    words = vocabulary.build_vocabulary_by_community(
        forum.posts, forum.comments, forum.stop_words
    )
    return write_model(Warehouse.fresh(spark), "community_vocabulary", words)


def thread_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all threads as paginated documents and return the written table."""
    forum = Forum(spark, data_dir)
    documents = threads.paginate_threads(forum.posts, forum.comments)
    return Warehouse.fresh(spark).model("thread_documents").replace(documents)


def corpus_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each post is included in the TF-IDF model and, if not, why."""
    forum = Forum(spark, data_dir)
    return threads.get_exclusion_reasons(forum.posts, forum.comments)


def tfidf_for_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for fetched posts that aren't stored yet, using statistics saved from the stored threads."""
    forum = Forum(spark, data_dir)
    statistics = (
        Warehouse.fresh(spark)
        .model("word_statistics")
        .replace(compute_word_statistics(forum.word_counts()))
    )
    new_posts = vocabulary.find_new_posts(
        forum.fetches(SUBMISSIONS), forum.raw(SUBMISSIONS).select("name")
    )
    return vocabulary.compute_new_post_tfidf(new_posts, statistics)


def incremental_thread_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the TF-IDF table from the stores, load the listed threads, then update the table incrementally."""
    forum = Forum(spark, data_dir)
    warehouse = seed_stores(Warehouse.fresh(spark), forum)
    update_tfidf(warehouse, forum.stop_words)
    load_threads(warehouse, forum, get_listed_post_names(forum.table("post_ids")))
    return update_tfidf(warehouse, forum.stop_words)


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full model build and return its report."""
    forum = Forum(spark, data_dir)
    return build(
        Warehouse.fresh(spark),
        forum.raw(SUBMISSIONS),
        forum.raw(COMMENTS),
        forum.stop_words,
    ).report()


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return their data dictionary: each column's description, type, and row and null counts."""
    forum = Forum(spark, data_dir)
    result = build(
        Warehouse.fresh(spark),
        forum.raw(SUBMISSIONS),
        forum.raw(COMMENTS),
        forum.stop_words,
    )
    return build_data_dictionary(result.views | result.tables)


def serve_named_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the model views from a new session after a build, and again after a load and a second build."""
    forum = Forum(spark, data_dir)
    warehouse = seed_stores(Warehouse.fresh(spark), forum)

    def build_and_summarize(build_no: int) -> DataFrame:
        build_from(warehouse, views.STORES, forum.stop_words)
        reader_session = spark.newSession()
        summaries = summarize_models(
            reader_session,
            views.register_models(Warehouse(reader_session, warehouse.root)),
        )
        return materialize(
            summaries.select(lit(build_no).alias("build_no"), "*"), spark
        )

    first_summary = build_and_summarize(1)
    load_threads(warehouse, forum, get_listed_post_names(forum.table("post_ids")))
    return first_summary.union(build_and_summarize(2))


def run_selected_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's score before and after loading new votes and rebuilding only the scores and vocabulary."""
    forum = Forum(spark, data_dir)
    warehouse = seed_stores(Warehouse.fresh(spark), forum)
    *_, before = [
        run_model(warehouse, name, forum.stop_words)
        for name in (SCORES, TFIDF, VOCABULARY)
    ]
    load_posts(
        warehouse,
        forum.fetches(SUBMISSIONS),
        get_listed_post_names(forum.table("post_ids")),
    )
    *_, after = [run_model(warehouse, name) for name in (SCORES, VOCABULARY)]
    joined = after.join(
        before.selectExpr("word", "word_score AS previous_score"), "word", "left"
    )
    return joined.select("word", "docs_with_word", "previous_score", "word_score")


def refresh_to_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: load, publish, test and build. Return the vocabulary, or no rows if a test failed."""
    forum = Forum(spark, data_dir)
    warehouse = seed_stores(Warehouse.fresh(spark), forum)
    run_loader(warehouse, forum, refresh=True)
    result = build_from(warehouse, views.PUBLISHED, forum.stop_words)
    if result.failed_tests:
        return empty_table(
            spark, "word string, docs_with_word bigint, word_score double"
        )
    return result.tables[VOCABULARY]
