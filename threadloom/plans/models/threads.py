"""Threads as documents, each made up of a text post's title and body and all its readable comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    col,
    count,
    expr,
    size,
    when,
)

from threadloom.functions.text import (
    POLL,
    POST_MARKERS,
    StopWords,
    has_marker,
    is_readable_comment,
    tokens,
)
from threadloom.operators.ranking import number_in_ranges, number_in_windows
from threadloom.operators.sizes import materialize_unless_small, repartition_small_input
from threadloom.operators.skew import (
    transform_with_skew_split,
    find_hot_keys,
    filter_hot_rows,
)
from threadloom.operators.tfidf import SHORT_DOCUMENT_THRESHOLD, count_words

THREAD_KEY = "submission_id"

COMMENTS_PER_PAGE = 200


def is_text_post() -> Column:
    """Return a predicate for text (non-link) posts that have a title and whose body is not deleted or a poll."""
    return (
        col("is_self")
        & col("title").isNotNull()
        & ~has_marker("selftext", POST_MARKERS)
    )


def filter_text_posts(posts: DataFrame) -> DataFrame:
    """Return the posts that satisfy `is_text_post`."""
    return posts.filter(is_text_post())


def count_thread_words(
    posts: DataFrame,
    comments: DataFrame,
    stop_words: StopWords,
    *post_columns: str,
    only: DataFrame | None = None,
) -> DataFrame:
    """Count the words in each thread that has a text post and at least one readable comment.

    Every row includes the `post_columns` of its post. They are carried along with the post's text,
    which avoids a downstream join on the largest table. `only` is passed through to `count_words`.
    """
    post_texts = filter_text_posts(posts).selectExpr(
        f"id AS {THREAD_KEY}",
        *post_columns,
        "true AS has_post",
        "explode(array(title, selftext)) AS text",
    )
    comment_texts = comments.filter(is_readable_comment()).selectExpr(
        THREAD_KEY, "true AS has_comment", "body AS text"
    )
    texts = post_texts.unionByName(comment_texts, allowMissingColumns=True)
    hot_keys = find_hot_keys(comments, [THREAD_KEY])
    return count_words(
        texts,
        THREAD_KEY,
        hot_keys,
        stop_words,
        required=["has_post", "has_comment"],
        only=only,
    )


def paginate_threads(
    posts: DataFrame, comments: DataFrame, page_size: int = COMMENTS_PER_PAGE
) -> DataFrame:
    """Render each thread as text in chronological order, paginated to limit row size for very large threads.

    The first page starts with the post's title and body. Joining the pages with spaces gives the
    full document. The comments of non-skewed threads are shuffled once.
    """
    post_texts = filter_text_posts(posts).selectExpr(
        f"id AS {THREAD_KEY}", "concat(title, ' ', selftext) AS opening"
    )
    readable_comments = comments.filter(is_readable_comment()).select(
        THREAD_KEY, "created_at_utc", "id", "body"
    )
    order_by = [asc_nulls_last("created_at_utc"), "id"]
    hot_keys = find_hot_keys(comments, [THREAD_KEY])

    def build_pages(numbered: DataFrame) -> DataFrame:
        return numbered.groupBy(
            THREAD_KEY,
            expr(f"cast((position - 1) DIV {page_size} + 1 AS int) AS page_no"),
        ).agg(
            expr("cast(count(*) AS int) AS n_comments"),
            expr(
                "array_join(sort_array(collect_list(struct(position, body))).body, ' ') AS body"
            ),
        )

    def paginate_non_skewed(df: DataFrame) -> DataFrame:
        return build_pages(number_in_windows(df, [THREAD_KEY], order_by)).join(
            post_texts, THREAD_KEY
        )

    def paginate_skewed(df: DataFrame) -> DataFrame:
        matched_comments = materialize_unless_small(
            df.join(
                broadcast(filter_hot_rows(post_texts.select(THREAD_KEY), hot_keys)),
                THREAD_KEY,
                "left_semi",
            )
        )
        first_pages = post_texts.selectExpr("*", "1 AS page_no")
        return build_pages(
            number_in_ranges(matched_comments, [THREAD_KEY], order_by)
        ).join(first_pages, [THREAD_KEY, "page_no"], "left")

    return transform_with_skew_split(
        readable_comments, hot_keys, paginate_non_skewed, paginate_skewed
    ).selectExpr(
        THREAD_KEY,
        "page_no",
        "n_comments",
        "IF(page_no = 1, concat(opening, ' ', body), body) AS body",
    )


def get_exclusion_reasons(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the first rule that excludes each post from the TF-IDF model, or `included` if none applies."""
    readable_comments = repartition_small_input(
        comments.filter(is_readable_comment()).select("id", THREAD_KEY, "body"), "id"
    )
    comment_stats = readable_comments.groupBy(col(THREAD_KEY).alias("id")).agg(
        count("*").alias("n_kept"),
        bool_or(has_marker("body", [POLL])).alias("has_poll"),
        F.sum(size(tokens("body"))).alias("comment_tokens"),
    )
    post_reason = (
        when(expr("is_self IS NOT TRUE"), "not_self")
        .when(expr("title IS NULL OR selftext IS NULL"), "no_text")
        .when(
            has_marker("title", POST_MARKERS) | has_marker("selftext", POST_MARKERS),
            "post_marker",
        )
    )
    n_post_tokens = size(tokens("title")) + size(tokens("selftext"))
    comment_reason = "CASE WHEN n_kept IS NULL THEN 'no_comments' WHEN has_poll THEN 'poll_comment' END"
    return (
        posts.select(
            "id", post_reason.alias("own_fault"), n_post_tokens.alias("own_tokens")
        )
        .join(comment_stats, "id", "left")
        .selectExpr(
            "id",
            f"coalesce(own_fault, {comment_reason}) AS fault",
            "coalesce(n_kept, 0) AS n_kept_comments",
            "own_tokens + comment_tokens AS n_tokens",
        )
        .selectExpr(
            f"id AS {THREAD_KEY}",
            f"coalesce(fault, IF(n_tokens > {SHORT_DOCUMENT_THRESHOLD}, 'included', 'too_short')) AS status",
            "n_kept_comments",
            "IF(fault IS NULL, n_tokens, NULL) AS n_tokens",
        )
    )
