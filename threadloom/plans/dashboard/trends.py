"""Monthly word and topic trends. Threads are grouped by the UTC month of their post's `creation_date`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, desc, expr, lag, when

from threadloom.operators.joins import join_statistics
from threadloom.operators.ranking import get_top_k_per_group
from threadloom.operators.sizes import materialize_narrow
from threadloom.operators.tfidf import SHORT_DOCUMENT_THRESHOLD, filter_term_rows
from threadloom.plans.dashboard.search import desc_rounded
from threadloom.plans.models.threads import THREAD_KEY
from threadloom.storage.scratch import materialize

WORDS_PER_MONTH = 20
MIN_RISING_THREADS = 3

MONTH_START_EXPR = "trunc(creation_date, 'month') AS month_start"


def get_hottest_words_by_month(tfidf: DataFrame, k: int = WORDS_PER_MONTH) -> DataFrame:
    """Return the `k` highest-scoring words per community and month, using forum-wide weights and scores.

    Each `tfidf` row must include its post's `community`, `creation_date` and `score_adjusted`.
    """
    group_cols = ["community", "month_start"]
    monthly_scores = (
        tfidf.filter("creation_date IS NOT NULL AND score_adjusted IS NOT NULL")
        .groupBy("community", expr(MONTH_START_EXPR), "word")
        .agg(
            expr("count(*) AS n_threads"),
            expr("sum(tfidf * score_adjusted) AS word_score"),
        )
    )
    ranked = get_top_k_per_group(
        monthly_scores, group_cols, [desc_rounded("word_score"), "word"], k
    )
    return ranked.select(*group_cols, "rank_no", "word", "n_threads", "word_score")


def get_trending_words(word_counts: DataFrame, k: int = WORDS_PER_MONTH) -> DataFrame:
    """Return each month's top `k` words by month-over-month growth in thread share.

    Each `word_counts` row must include its post's `creation_date`. Add-one smoothing keeps growth
    finite for new words. A month is omitted if the previous month has no threads.
    """
    dated_terms = materialize_narrow(
        filter_term_rows(word_counts)
        .filter("creation_date IS NOT NULL")
        .selectExpr(THREAD_KEY, MONTH_START_EXPR, "word")
    )
    monthly_counts = dated_terms.groupBy("word", "month_start").agg(
        expr("count(*) AS n_threads")
    )
    totals = dated_terms.groupBy("month_start").agg(
        expr(f"count(DISTINCT {THREAD_KEY}) AS total")
    )
    # Each word has one row per calendar month, so the window partitions and the totals are small.
    word_window = Window.partitionBy("word").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(word_window) == add_months(
        "month_start", -1
    )
    candidates = (
        monthly_counts.withColumn(
            "n_threads_before",
            when(is_consecutive_month, lag("n_threads").over(word_window)).otherwise(0),
        )
        .filter(f"n_threads >= {MIN_RISING_THREADS}")
        .selectExpr("*", "(n_threads + 1) / (n_threads_before + 1) AS ratio")
    )
    return (
        get_top_k_per_group(candidates, ["month_start"], [desc("ratio"), "word"], k)
        .join(totals, "month_start")
        .join(
            totals.selectExpr(
                "add_months(month_start, 1) AS month_start", "total AS total_before"
            ),
            "month_start",
        )
        .selectExpr(
            "month_start",
            "rank_no",
            "word",
            "n_threads",
            "n_threads_before",
            "((n_threads + 1) / (total + 1)) / ((n_threads_before + 1) / (total_before + 1)) AS growth",
        )
    )


def summarize_topics_by_month(topic_counts: DataFrame) -> DataFrame:
    """Return the thread count, thread share and mean hotness per topic and month.

    Each `topic_counts` row must include its post's `creation_date` and `score_adjusted`. Short threads are excluded.
    """
    monthly_stats = materialize(
        topic_counts.filter(
            f"creation_date IS NOT NULL AND words_in_doc > {SHORT_DOCUMENT_THRESHOLD}"
        )
        .groupBy("word", expr(MONTH_START_EXPR))
        .agg(expr("count(*) AS n_threads"), expr("avg(score_adjusted) AS mean_score"))
    )
    totals = monthly_stats.filter("word IS NULL").selectExpr(
        "month_start", "n_threads AS total"
    )
    return join_statistics(
        filter_term_rows(monthly_stats), totals, ["month_start"]
    ).selectExpr(
        "word AS topic",
        "month_start",
        "n_threads",
        "n_threads / total AS thread_share",
        "mean_score",
    )
