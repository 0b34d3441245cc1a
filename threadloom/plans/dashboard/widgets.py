"""Dashboard lookups against prebuilt model tables, for the whole forum or a single `community`.

These queries are fast because they do not scan the raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last

from threadloom.operators.ranking import get_top_k
from threadloom.plans.dashboard.search import LISTED_COLUMNS, desc_rounded
from threadloom.plans.dashboard.words import get_hottest_words
from threadloom.plans.models.communities import CommunityModels
from threadloom.plans.models.descriptions import SCORES, TFIDF, VOCABULARY
from threadloom.plans.models.threads import THREAD_KEY
from threadloom.storage.warehouse import Warehouse


def get_top_posts(
    warehouse: Warehouse, k: int, topic: str | None = None, community: str | None = None
) -> DataFrame:
    """Return the top `k` posts by upvotes, or by relevance (TF-IDF times hotness) if `topic` is given.

    The word filter is pushed down to the Parquet scan, which skips the pages for other words.
    """
    posts = _read_model(warehouse, SCORES, community)
    sort_order = desc_nulls_last("upvotes")
    if topic is not None:
        weights = _read_model(warehouse, TFIDF, community).filter(
            col("word") == topic.lower()
        )
        posts = posts.join(weights.selectExpr(f"{THREAD_KEY} AS id", "tfidf"), "id")
        posts = posts.selectExpr("*", "tfidf * score_adjusted AS relevance")
        sort_order = desc_rounded("relevance")
    return (
        get_top_k(posts, [sort_order, "id"], k)
        .select("rank_no", "id", *LISTED_COLUMNS)
        .orderBy("rank_no")
    )


def top_words(warehouse: Warehouse, k: int, community: str | None = None) -> DataFrame:
    """Return the `k` highest-scoring words in the vocabulary."""
    return get_hottest_words(_read_model(warehouse, VOCABULARY, community), k).orderBy(
        "rank_no"
    )


def _read_model(warehouse: Warehouse, name: str, community: str | None) -> DataFrame:
    return (
        warehouse.model(name).read()
        if community is None
        else CommunityModels(warehouse).read(name, community)
    )
