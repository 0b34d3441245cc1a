"""Tests for the physical plan properties that determine execution cost on a cluster."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from threadloom.operators.tfidf import count_words_in_rows
from threadloom.plans.activity import replies
from threadloom.plans.dashboard import words
from threadloom.plans.ingest import history
from threadloom.plans.models import hotness, threads
from threadloom.plans.models.forum import Forum
from threadloom.sources.records import SUBMISSIONS


@pytest.fixture(scope="module")
def forum(spark, sample_dir) -> Forum:
    """Return the sample tables in a session where none is auto-broadcast or treated as small."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    return Forum(session, sample_dir)


def get_shuffle_keys(df) -> list[str]:
    return sorted(
        re.findall(r"Exchange (?:\w+partitioning\()?(\w+)", get_physical_plan(df))
    )


def test_word_count_shuffles_once_and_reads_two_comment_columns(forum):
    counts_df = threads.count_thread_words(
        forum.scores, forum.comments, ["the"], "score_adjusted"
    )
    assert get_shuffle_keys(counts_df) == ["submission_id"]
    assert "ReadSchema: struct<body:string,link_id:string>" in get_physical_plan(
        counts_df
    )
    assert get_physical_plan(counts_df).count(
        "regexp_extract_all"
    ) == 1 and "Python" not in get_physical_plan(counts_df)


def test_scoring_does_not_shuffle_posts(forum):
    assert get_shuffle_keys(hotness.score_posts(forum.posts)) == []


def test_pagination_shuffles_each_table_once(forum):
    assert (
        get_shuffle_keys(threads.paginate_threads(forum.posts, forum.comments))
        == ["submission_id"] * 2
    )


def test_reply_tree_metrics_shuffle_once(forum):
    assert get_shuffle_keys(replies.compute_reply_tree_metrics(forum.comments)) == [
        "tree"
    ]


def test_version_history_shuffles_once(forum):
    assert get_shuffle_keys(history.versions(forum.fetches(SUBMISSIONS))) == ["id"]


@pytest.mark.parametrize(
    "table, columns",
    [("documents", ("doc_id", "text")), ("pages", ("page_id", "html"))],
)
def test_word_count_on_single_row_documents_does_not_shuffle(forum, table, columns):
    plan = get_physical_plan(
        count_words_in_rows(
            forum.table(table).select(*columns).toDF("id", "text"), "id"
        )
    )
    assert (
        "Exchange" not in plan
        and "Window" not in plan
        and plan.count("regexp_extract_all") == 1
    )


def test_topic_filter_is_pushed_below_word_count_aggregation(forum):
    plan = get_physical_plan(
        forum.word_counts(
            words=forum.table("topic_filters").selectExpr("topic AS word")
        )
    )
    assert (
        plan.index("partial_sum(")
        < plan.index("is_listed")
        < plan.index("Generate explode(")
    )


def test_top_k_applies_partial_limit_before_shuffle(forum):
    weights_df = forum.comments.selectExpr(
        "submission_id", "id AS word", "double(upvotes) AS tfidf"
    )
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(words.extract_keywords(weights_df)),
    )
