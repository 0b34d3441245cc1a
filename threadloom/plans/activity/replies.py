"""Reply graph analysis: metrics for reply trees of any depth, and author influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from threadloom.operators.graphs import page_rank
from threadloom.operators.joins import lookup_join
from threadloom.operators.trees import compute_tree_metrics


def compute_reply_tree_metrics(comments: DataFrame) -> DataFrame:
    """Compute each comment's depth, top-level ancestor and subtree aggregates within its thread.

    A top-level comment has depth 1 and is its own `top_id`. All metrics are null for comments
    whose ancestor chain contains a missing parent or a cycle.
    """
    nodes = comments.selectExpr(
        "submission_id AS tree",
        "id AS node",
        "nullif(parent_id, submission_id) AS parent",
        "upvotes AS weight",
    )
    return compute_tree_metrics(nodes).selectExpr(
        "node AS id",
        "tree AS submission_id",
        "cast(depth AS int) AS depth",
        "root AS top_id",
        "size - 1 AS n_descendants",
        "cast(height AS int) AS height",
        "total AS subtree_upvotes",
    )


def join_parents(
    posts: DataFrame, comments: DataFrame, column: str, *extra_columns: str
) -> DataFrame:
    """Join comments to their parent post or comment, keeping pairs where `column` is non-null on both sides.

    Returns `column`, the parent's value as `parent_<column>`, `parent_kind`, and any `extra_columns`.
    """

    def select_parent_columns(df: DataFrame, kind: str) -> DataFrame:
        non_null = df.filter(col(column).isNotNull())
        return non_null.selectExpr(
            "id AS parent_id",
            f"{column} AS parent_{column}",
            f"'{kind}' AS parent_kind",
        )

    parents = select_parent_columns(posts, "post").unionByName(
        select_parent_columns(comments, "comment")
    )
    replies = comments.filter(col(column).isNotNull()).select(
        "parent_id", column, *extra_columns
    )
    return lookup_join(replies, parents, "parent_id")


def compute_author_influence(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute PageRank over replier-to-parent-author edges, weighted by reply count and excluding self-replies."""
    edges = (
        join_parents(posts, comments, "author_id")
        .filter("author_id != parent_author_id")
        .groupBy(
            col("author_id").alias("source"), col("parent_author_id").alias("target")
        )
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).selectExpr(
        "node AS author_id",
        "weight_in AS n_received",
        "weight_out AS n_sent",
        "rank AS influence",
    )
