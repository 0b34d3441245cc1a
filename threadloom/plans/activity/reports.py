"""Activity reports by day, author, flair and linked domain, plus thread response metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lower,
    unix_date,
)

from threadloom.functions.text import BOT, DELETION_MARKERS, has_marker
from threadloom.operators.joins import join_statistics
from threadloom.operators.ranking import number_in_ranges, number_in_windows
from threadloom.operators.sizes import materialize_unless_small
from threadloom.operators.skew import (
    transform_with_skew_split,
    find_hot_keys,
    filter_hot_rows,
)


def union_posts_and_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Union posts and comments into a common schema with `submission_id`, `text` and an `is_post` flag."""
    common_columns = [
        "id",
        "community",
        "author_id",
        "author_name",
        "created_at_utc",
        "creation_date",
        "upvotes",
    ]
    post_rows = posts.selectExpr(
        *common_columns,
        "true AS is_post",
        "id AS submission_id",
        "selftext AS text",
        "subreddit_subscribers",
    )
    comment_rows = comments.selectExpr(
        *common_columns, "false AS is_post", "submission_id", "body AS text"
    )
    return post_rows.unionByName(comment_rows, allowMissingColumns=True)


def summarize_by_day(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate posts, comments, authors, removals, rolling 7-day comments and subscribers per community and UTC day."""
    daily = (
        union_posts_and_comments(posts, comments)
        .filter("creation_date IS NOT NULL")
        .groupBy("community", col("creation_date").alias("activity_date"))
        .agg(
            expr("count_if(is_post) AS n_posts"),
            expr("count_if(NOT is_post) AS n_comments"),
            expr("count(DISTINCT author_id) AS n_authors"),
            count_if(has_marker("text", DELETION_MARKERS)).alias("n_removed"),
            expr("max(subreddit_subscribers) AS subscribers"),
        )
    )
    # Each window partition holds at most one row per calendar day.
    window_7d = (
        Window.partitionBy("community")
        .orderBy(unix_date("activity_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        *daily.columns[:-1],
        F.sum("n_comments").over(window_7d).alias("comments_7d"),
        "subscribers",
    )


def summarize_by_author(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Build one profile per author with activity counts, upvotes, first and last seen times, and latest username."""
    activity = union_posts_and_comments(posts, comments).filter("author_id IS NOT NULL")
    latest_name = (
        "max(IF(author_name IS NULL, NULL, struct(created_at_utc, id, author_name)))"
    )
    # Pre-aggregate by thread to reduce skew from very active authors and to get distinct thread counts.
    per_thread = activity.groupBy("author_id", "submission_id").agg(
        expr(f"{latest_name} AS latest"),
        expr("count_if(is_post) AS n_posts"),
        expr("count_if(NOT is_post) AS n_comments"),
        expr("sum(upvotes) AS upvotes"),
        expr("min(created_at_utc) AS first_seen"),
        expr("max(created_at_utc) AS last_seen"),
    )
    profiles = per_thread.groupBy("author_id").agg(
        expr("max(latest).author_name AS author_name"),
        expr("sum(n_posts) AS n_posts"),
        expr("sum(n_comments) AS n_comments"),
        expr("count(submission_id) AS n_threads"),
        expr("coalesce(sum(upvotes), 0) AS total_upvotes"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
    )
    community_counts = activity.groupBy("author_id").agg(
        count_distinct("community").alias("n_communities")
    )
    return profiles.join(community_counts, "author_id").select(
        *profiles.columns[:5], "n_communities", *profiles.columns[5:]
    )


def summarize_by_flair(scores: DataFrame) -> DataFrame:
    """Compute post count, post share, median upvotes and mean hotness per community and flair.

    The exact median is cheap because Spark keeps one count per distinct value and votes are 16-bit integers.
    """
    flair_stats = scores.groupBy("community", "link_flair_text").agg(
        expr("count(*) AS n_posts"),
        expr("median(upvotes) AS median_upvotes"),
        expr("avg(score_adjusted) AS mean_score"),
    )
    community_totals = scores.groupBy("community").agg(count("*").alias("all_posts"))
    return join_statistics(flair_stats, community_totals, ["community"]).selectExpr(
        "community",
        "link_flair_text",
        "n_posts",
        "n_posts / all_posts AS post_share",
        "median_upvotes",
        "mean_score",
    )


def count_stored_comments(comments: DataFrame) -> DataFrame:
    """Count total and top-level stored comments per post `id`."""
    return comments.groupBy(col("submission_id").alias("id")).agg(
        expr("count(*) AS n_stored"),
        expr("count_if(parent_id = submission_id) AS n_top_level"),
    )


def summarize_by_linked_domain(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Aggregate link posts by lowercased domain: post, author and comment counts, mean upvotes and the top post."""
    return (
        posts.filter("NOT is_self AND domain IS NOT NULL")
        .join(count_stored_comments(comments), "id", "left")
        .groupBy(lower("domain").alias("domain"))
        .agg(
            expr("count(*) AS n_posts"),
            expr("count(DISTINCT author_id) AS n_authors"),
            expr("coalesce(sum(n_stored), 0) AS n_stored_comments"),
            expr("avg(upvotes) AS mean_upvotes"),
            expr(
                "min(struct(upvotes IS NULL, -cast(upvotes AS int), id)).id AS top_submission_id"
            ),
        )
    )


def reconcile_comment_counts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compare each post's reported comment count, an input to its hotness score, with its stored comment count."""
    comment_counts = posts.join(
        count_stored_comments(comments), "id", "left"
    ).selectExpr(
        "id AS submission_id",
        "num_comments AS n_claimed",
        "coalesce(n_stored, 0) AS n_stored",
        "coalesce(n_top_level, 0) AS n_top_level",
        "num_comments - coalesce(n_stored, 0) AS difference",
    )
    return comment_counts.selectExpr(
        "*",
        """CASE WHEN difference IS NULL THEN 'unknown'
                WHEN difference = 0 THEN 'match'
                WHEN difference > 0 THEN 'comments_missing'
                ELSE 'claim_too_low' END AS status""",
    )


def compute_response_times(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute each post's response count and its first, median and last response delays in seconds.

    Excludes comments by the post's author or by bots, and comments that predate the post. The median is
    derived from row numbers, so that no task has to hold all delays of a very large thread.
    """
    thread_key = ["submission_id"]
    sort_columns = ["delay", "id"]
    eligible_comments = comments.filter("is_submitter IS NOT TRUE").filter(
        ~has_marker("body", [BOT]).eqNullSafe(True)
    )
    post_times = posts.selectExpr("id AS submission_id", "created_at_utc AS posted_at")
    hot_keys = find_hot_keys(comments, thread_key)

    def compute_delays(replies: DataFrame, thread_posts: DataFrame) -> DataFrame:
        delay_expr = "unix_seconds(created_at_utc) - unix_seconds(posted_at) AS delay"
        return (
            replies.join(thread_posts, thread_key)
            .selectExpr(*thread_key, "id", delay_expr)
            .filter("delay >= 0")
        )

    def aggregate_delays(ranked: DataFrame) -> DataFrame:
        return ranked.groupBy(*thread_key).agg(
            expr("count(*) AS n_answers"),
            expr("max(IF(position = 1, id, NULL)) AS first_answer_id"),
            expr("min(delay) AS first_delay"),
            expr(
                "avg(IF(2 * position BETWEEN group_size AND group_size + 2, delay, NULL)) AS median_delay"
            ),
            expr("max(delay) AS last_delay"),
        )

    def summarize_regular_threads(df: DataFrame) -> DataFrame:
        return aggregate_delays(
            number_in_windows(compute_delays(df, post_times), thread_key, sort_columns)
        )

    def summarize_skewed_threads(df: DataFrame) -> DataFrame:
        return aggregate_delays(
            number_in_ranges(
                materialize_unless_small(
                    compute_delays(df, broadcast(filter_hot_rows(post_times, hot_keys)))
                ),
                thread_key,
                sort_columns,
            )
        )

    response_times = transform_with_skew_split(
        eligible_comments, hot_keys, summarize_regular_threads, summarize_skewed_threads
    )
    return (
        post_times.select(thread_key)
        .join(response_times, thread_key, "left")
        .fillna(0, "n_answers")
    )
