"""Build the vocabulary and apply its word statistics to posts that arrive after the build.

`word_score` measures how strongly a word is associated with hot threads: the sum of tfidf times hotness
over its threads, with the mean imputed for unscored threads. It is null if none of them has a score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, expr

from threadloom.functions.text import POST_MARKERS, StopWords, has_marker, tokens
from threadloom.operators.joins import lookup_join
from threadloom.operators.ranking import get_latest_per_key
from threadloom.operators.sizes import in_portions, materialize_unless_small
from threadloom.operators.tfidf import compute_word_statistics
from threadloom.plans.models.hotness import fit_post_bounds, with_score
from threadloom.plans.models.threads import (
    THREAD_KEY,
    filter_text_posts,
    count_thread_words,
)

MEAN_WEIGHTED_SCORE_EXPR = "avg(tf * score_adjusted) AS mean_heat"


def build_vocabulary_from_counts(
    counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the vocabulary from word counts that include `score_adjusted`.

    idf is constant across a word's threads, so it is applied once per word and the TF-IDF table
    is never built.
    """
    return _score_words(
        compute_word_statistics(counts, expr(MEAN_WEIGHTED_SCORE_EXPR), by=by), by
    )


def build_vocabulary_from_models(
    tfidf: DataFrame, scores: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the vocabulary, globally or per `by` group, from a TF-IDF table and a table of scored posts."""
    agg_exprs = [
        "max(docs_with_word) AS docs_with_word",
        "max(idf) AS idf",
        MEAN_WEIGHTED_SCORE_EXPR,
    ]
    scored = with_post_columns(tfidf, scores, "score_adjusted")
    return _score_words(scored.groupBy(*by, "word").agg(*map(expr, agg_exprs)), by)


def build_vocabulary_by_community(
    posts: DataFrame, comments: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Build all community vocabularies in one job, each as a separate corpus. Comments use their post's community."""
    by = ["community"]
    scores = with_score(posts, fit_post_bounds(posts, by), by)
    return build_vocabulary_from_counts(
        count_thread_words(scores, comments, stop_words, *by, "score_adjusted"), by
    )


def with_post_columns(tfidf: DataFrame, posts: DataFrame, *columns: str) -> DataFrame:
    """Left-join the given post columns onto a persisted TF-IDF table."""
    post_lookup = materialize_unless_small(
        posts.selectExpr(f"id AS {THREAD_KEY}", *columns)
    )
    return lookup_join(tfidf, post_lookup, THREAD_KEY, "left", portioned=True)


def find_new_posts(post_fetches: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Return the latest fetch of each post not yet in the store: `id`, `is_self`, `title` and `selftext`."""
    fetched = post_fetches.filter("name IS NOT NULL").select(
        "name", "fetch_id", "is_self", "title", "selftext"
    )
    latest = get_latest_per_key(fetched, ["name"], "fetch_id")
    return latest.join(stored_names, "name", "left_anti").withColumnRenamed(
        "name", "id"
    )


def compute_new_post_tfidf(posts: DataFrame, statistics: DataFrame) -> DataFrame:
    """Compute TF-IDF for each text post's title and body from saved `statistics`, so no post affects another.

    Out-of-vocabulary words produce no rows but count toward the post's length. A task holds the
    counts of all its posts, so the aggregation and the join run on size-bounded partitions.
    """
    eligible_posts = in_portions(
        filter_text_posts(posts).filter(~has_marker("title", POST_MARKERS)), "id"
    )
    counts = (
        eligible_posts.select(
            col("id").alias(THREAD_KEY),
            concat(tokens("title"), tokens("selftext")).alias("words"),
        )
        .selectExpr(THREAD_KEY, "size(words) AS n_words", "words")
        .selectExpr(THREAD_KEY, "n_words", "explode_outer(words) AS word")
        .groupBy(THREAD_KEY, "n_words", "word")
        .agg(count("*").alias("occurrences"))
    )
    frequencies = statistics.withColumnRenamed("docs_with_word", "frequency")
    counts_with_idf = lookup_join(
        counts,
        statistics.select("word", "idf"),
        "word",
        frequencies=frequencies,
        portioned=True,
    )
    return counts_with_idf.selectExpr(
        THREAD_KEY,
        "word",
        "occurrences / n_words AS tf",
        "idf",
        "occurrences / n_words * idf AS tfidf",
    )


def _score_words(statistics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    word_score = "round(mean_heat * idf * docs_with_word, 3) AS word_score"
    return statistics.selectExpr(*by, "word", "docs_with_word", word_score)
