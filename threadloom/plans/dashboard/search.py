"""Thread search: ranking by upvotes, topic or saved filter, and building an inverted index.

`scored_tfidf` refers to TF-IDF rows that include their post's `score_adjusted`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last, expr

from threadloom.operators.ranking import number_in_ranges, get_top_k_per_group
from threadloom.operators.sizes import materialize_narrow
from threadloom.operators.tfidf import filter_term_rows
from threadloom.plans.models.threads import THREAD_KEY
from threadloom.storage.scratch import materialize

THREADS_PER_TOPIC = 20
POSTINGS_PER_WORD = 50

# Columns displayed in post listings.
LISTED_COLUMNS = ("title", "upvotes", "num_comments", "creation_date", "submission_url")


def desc_rounded(metric_col: str) -> Column:
    """Return a descending sort expression, rounded so that floating-point error cannot break ties."""
    return F.round(metric_col, 9).desc()


def extract_topic_words(topic_filters: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct topics in the saved filters as lowercase `word` values, along with `extra_cols`."""
    return (
        topic_filters.filter("topic IS NOT NULL")
        .selectExpr(*extra_cols, "lower(topic) AS word")
        .distinct()
    )


def rank_by_upvotes(posts: DataFrame) -> DataFrame:
    """Rank all posts by upvotes, descending with nulls last. Each task sorts only its own range partition."""
    ranked = number_in_ranges(
        posts.select("id", *LISTED_COLUMNS),
        by=[],
        order=[desc_nulls_last("upvotes"), "id"],
    )
    return ranked.selectExpr("id", "position AS rank_no", *LISTED_COLUMNS)


def rank_threads_by_topic(
    scored_tfidf: DataFrame,
    posts: DataFrame,
    topics: DataFrame,
    k: int = THREADS_PER_TOPIC,
) -> DataFrame:
    """Return the top `k` threads per topic by relevance (the topic's TF-IDF times the post's hotness)."""
    candidates = (
        scored_tfidf.filter("score_adjusted IS NOT NULL")
        .join(topics, "word", "left_semi")
        .selectExpr("word AS topic", THREAD_KEY, "tfidf * score_adjusted AS relevance")
    )
    ranked = get_top_k_per_group(
        candidates, ["topic"], [desc_rounded("relevance"), THREAD_KEY], k
    )
    post_details = posts.selectExpr(f"id AS {THREAD_KEY}", "title", "upvotes")
    return ranked.join(post_details, THREAD_KEY).select(
        "topic", "rank_no", THREAD_KEY, "relevance", "title", "upvotes"
    )


def rank_threads_by_community(
    tfidf: DataFrame, scores: DataFrame, topics: DataFrame, k: int = THREADS_PER_TOPIC
) -> DataFrame:
    """Apply the `rank_threads_by_topic` ranking within each `community`, using the per-community model tables."""
    posts = scores.withColumnRenamed("id", THREAD_KEY)
    group_cols = ["community", "topic"]
    candidates = (
        tfidf.join(topics, "word", "left_semi")
        .join(posts.select(THREAD_KEY, "score_adjusted").dropna(), THREAD_KEY)
        .selectExpr("*", "word AS topic", "tfidf * score_adjusted AS relevance")
    )
    ranked = get_top_k_per_group(
        candidates, group_cols, [desc_rounded("relevance"), THREAD_KEY], k
    )
    output_cols = [
        THREAD_KEY,
        "title",
        "docs_with_word",
        "tfidf",
        "score_adjusted",
        "relevance",
    ]
    return ranked.join(posts.select(THREAD_KEY, "title"), THREAD_KEY).select(
        *group_cols, "rank_no", *output_cols
    )


def rank_threads_by_filter(
    scored_tfidf: DataFrame, topic_filters: DataFrame, k: int = THREADS_PER_TOPIC
) -> DataFrame:
    """For each saved filter, return the `k` most relevant threads that match all of its topics."""
    filter_topics = extract_topic_words(topic_filters, "filter_id").selectExpr(
        "*", "count(*) OVER (PARTITION BY filter_id) n_topics"
    )
    matches = materialize(
        scored_tfidf.filter("score_adjusted IS NOT NULL")
        .join(filter_topics, "word")
        .groupBy("filter_id", "n_topics", THREAD_KEY)
        .agg(
            expr("count(*) AS n_hits"),
            expr("max(score_adjusted) * sum(tfidf) AS relevance"),
        )
        .filter("n_hits = n_topics")
        .select("filter_id", THREAD_KEY, "relevance")
    )
    match_counts = matches.groupBy("filter_id").agg(expr("count(*) AS n_matches"))
    ranked = get_top_k_per_group(
        matches, ["filter_id"], [desc_rounded("relevance"), THREAD_KEY], k
    )
    return ranked.join(match_counts, "filter_id").select(
        "filter_id", "rank_no", THREAD_KEY, "relevance", "n_matches"
    )


def build_inverted_index(
    word_counts: DataFrame, k: int = POSTINGS_PER_WORD
) -> DataFrame:
    """Return each word's document frequency and a postings list of its top `k` threads by term frequency."""
    term_rows = materialize_narrow(filter_term_rows(word_counts))
    ranked = get_top_k_per_group(term_rows, ["word"], [desc("tf"), THREAD_KEY], k)
    posting_expr = (
        f"struct(rank_no, struct({THREAD_KEY}, occurrences, words_in_doc) AS posting)"
    )
    postings = ranked.groupBy("word").agg(
        expr(f"sort_array(collect_list({posting_expr})).posting AS postings")
    )
    return (
        term_rows.groupBy("word")
        .agg(expr("count(*) AS docs_with_word"))
        .join(postings, "word")
    )
