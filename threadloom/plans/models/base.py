"""Base models: stored records with descriptive column names and UTC timestamps, keyed by their prefixed ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, timestamp_seconds

from threadloom.functions.dates import to_utc_date
from threadloom.operators import quality
from threadloom.sources.records import COMMENTS, SUBMISSIONS, require_columns

# Permalinks are relative to this URL.
BASE_URL = "https://reddit.com"

COMMON_COLUMNS = (
    "name AS id",
    "archived",
    "author_fullname AS author_id",
    "author AS author_name",
    "author_flair_text",
)


def base_posts(raw: DataFrame, *also: str) -> DataFrame:
    """Return one row per stored post, with any extra raw columns in `also`. Fails if a declared column is missing."""
    require_columns(raw, SUBMISSIONS.field_names, SUBMISSIONS.name)
    return raw.select(
        *map(expr, COMMON_COLUMNS),
        *_build_creation_columns(),
        "domain",
        "is_self",
        "link_flair_text",
        "link_flair_type",
        "num_comments",
        "num_crossposts",
        _build_permalink_url().alias("submission_url"),
        col("ups").alias("upvotes"),
        "upvote_ratio",
        "selftext",
        "subreddit_subscribers",
        "title",
        "url",
        *also,
    )


def base_comments(raw: DataFrame, *also: str) -> DataFrame:
    """Return one row per stored comment, with any extra raw columns in `also`. Fails if a declared column is missing."""
    require_columns(raw, COMMENTS.field_names, COMMENTS.name)
    return raw.select(
        *map(expr, COMMON_COLUMNS),
        "body",
        *_build_creation_columns(),
        "distinguished",
        "is_submitter",
        col("link_id").alias("submission_id"),
        "parent_id",
        _build_permalink_url().alias("url"),
        col("ups").alias("upvotes"),
        *also,
    )


def check_keys(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Test that ids are unique and non-null, and that every comment references an existing post.

    Requires only `id` in `posts`, and `id` and `submission_id` in `comments`. Each test name is
    prefixed with the table that it tests.
    """
    return quality.combine_test_results(
        {
            "submissions_id_unique": quality.check_unique(posts, "id"),
            "submissions_id_not_null": quality.not_null(posts, "id"),
            "comments_id_unique": quality.check_unique(comments, "id"),
            "comments_id_not_null": quality.not_null(comments, "id"),
            "comments_submission_exists": quality.check_relationship(
                comments, "submission_id", posts, "id"
            ),
        }
    )


def _build_creation_columns() -> list[Column]:
    return [
        timestamp_seconds("created_utc").alias("created_at_utc"),
        to_utc_date(col("created_utc")).alias("creation_date"),
    ]


def _build_permalink_url() -> Column:
    return concat(lit(BASE_URL), "permalink")
