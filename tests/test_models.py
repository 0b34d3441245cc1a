"""Tests for model builds and incremental updates: dependencies, registration and failure handling."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_same_rows,
    make_comment,
    make_fetch,
    create_fetch_log_df,
    post,
    create_comments_df,
    create_posts_df,
    collect_sorted_tuples,
)
from threadloom.plans.ingest.loader import load_fetches
from threadloom.plans.models import descriptions, incremental, views
from threadloom.plans.models.base import base_comments, base_posts
from threadloom.plans.models.build import build, build_from, run_model
from threadloom.plans.models.communities import CommunityModels
from threadloom.plans.models.descriptions import (
    COMMENTS_VIEW,
    POSTS_VIEW,
    SCORES,
    TFIDF,
    VOCABULARY,
)
from threadloom.plans.models.dictionary import build_data_dictionary, summarize_models
from threadloom.sources.records import COMMENTS, SUBMISSIONS, MissingColumnsError
from threadloom.storage.warehouse import Warehouse

THREADS = ["kept", "edited", "emptied", "source", "target"]
POSTS = [
    post(name, selftext=f"{name} lake " * 16, ups=n) for n, name in enumerate(THREADS)
]
REPLIES = [
    *(make_comment(name, name, "reply") for name in THREADS),
    make_comment("moved", "source", "wandering"),
]


def test_build_fails_on_missing_source_column(spark, warehouse):
    with pytest.raises(MissingColumnsError, match="score"):
        build(
            warehouse,
            create_posts_df(spark, *POSTS).drop("score"),
            create_comments_df(spark, *REPLIES),
        )


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    warehouse.store(SUBMISSIONS).create(create_posts_df(spark, *POSTS))
    warehouse.store(COMMENTS).create(create_comments_df(spark, *REPLIES))
    return warehouse


def load(warehouse: Warehouse, record_type, first_fetch_id: int, *rows: dict) -> None:
    fetches = (
        make_fetch(fetch_id, row) for fetch_id, row in enumerate(rows, first_fetch_id)
    )
    load_fetches(
        warehouse,
        record_type,
        create_fetch_log_df(warehouse.spark, record_type, *fetches),
    )


def test_new_session_resolves_models_and_descriptions_by_name(spark, stocked):
    build_from(stocked, views.STORES)
    new_session = spark.newSession()
    registered_models = views.register_models(Warehouse(new_session, stocked.root))
    expected_counts = {
        POSTS_VIEW: 5,
        COMMENTS_VIEW: 6,
        SCORES: 5,
        TFIDF: 16,
        VOCABULARY: 8,
    }
    for session in (spark, new_session):
        summaries = collect_sorted_tuples(
            summarize_models(session, registered_models),
            "model_name",
            "n_rows",
            "description",
        )
        assert summaries == sorted(
            (name, n_rows, descriptions.TABLE_DESCRIPTIONS[name])
            for name, n_rows in expected_counts.items()
        )
    assert (
        dict(collect_sorted_tuples(new_session.table("model_descriptions")))
        == registered_models
    )
    entries = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            build_data_dictionary(
                {name: new_session.table(name) for name in registered_models}
            )
        )
    }
    assert len(entries) == 20 + 14 + 27 + 6 + 3
    for (name, column), entry in entries.items():
        assert entry[:2] == (
            dict(new_session.table(name).dtypes)[column],
            descriptions.get_column_descriptions(name)[column],
        )
    assert entries[SCORES, "url"][2:] == (5, 5) and entries[VOCABULARY, "word"][2:] == (
        8,
        0,
    )


def test_update_refreshes_views_and_blocked_tables_keep_last_version(spark, stocked):
    incremental.update_models(stocked)
    load(stocked, SUBMISSIONS, 0, post("new", selftext="fresh " * 31))
    load(
        stocked, COMMENTS, 0, make_comment("n", "new"), make_comment("stray", "unknown")
    )
    assert incremental.update_models(stocked).failed_tests == [
        "comments_submission_exists"
    ]
    assert [
        spark.table(name).count() for name in (COMMENTS_VIEW, SCORES, TFIDF, VOCABULARY)
    ] == [8, 6, 16, 8]
    load(stocked, SUBMISSIONS, 1, post("unknown"))
    assert not incremental.update_models(stocked).failed_tests
    assert [
        spark.table(name).count() for name in (COMMENTS_VIEW, SCORES, TFIDF, VOCABULARY)
    ] == [8, 7, 17, 9]


def test_run_model_replaces_only_its_table_and_requires_upstream_models(stocked):
    with pytest.raises(ValueError, match="no model table"):
        run_model(stocked, "words")
    run_model(stocked, SCORES)
    with pytest.raises(FileNotFoundError, match=TFIDF):
        run_model(stocked, VOCABULARY)
    for name in (TFIDF, VOCABULARY, SCORES):
        run_model(stocked, name)
    assert [
        len(stocked.model(name).versions()) for name in (SCORES, TFIDF, VOCABULARY)
    ] == [2, 1, 1]


def test_community_models_are_isolated_from_other_communities(spark, warehouse):
    expected_tables = build(
        warehouse, create_posts_df(spark, *POSTS), create_comments_df(spark, *REPLIES)
    ).tables
    models = CommunityModels(warehouse)

    def rebuild(other_text: str, community: str | None) -> list[tuple]:
        other_post = post("other", selftext=other_text * 31, ups=900, community="")
        comments = [{**reply, "community": ""} for reply in REPLIES] + [
            make_comment("other", "other")
        ]
        posts_df = base_posts(
            create_posts_df(
                spark, other_post, *(POSTS[1:] if community == "" else POSTS)
            ),
            "community",
        )
        models.build(
            posts_df,
            base_comments(create_comments_df(spark, *comments)),
            community=community,
        )
        for name, expected_df in expected_tables.items():
            assert_same_rows(
                collect_sorted_tuples(models.read(name, "main"), *expected_df.columns),
                collect_sorted_tuples(expected_df),
            )
        return collect_sorted_tuples(
            models.read(VOCABULARY).filter("community != 'main'"), "community", "word"
        )

    assert rebuild("lake ", None) == rebuild("river ", "main") == [("", "lake")]
    assert rebuild("river ", "") == [("", "river")]


def test_failed_data_tests_block_only_downstream_tables(spark, warehouse):
    def rebuild(posts: list, comments: list) -> tuple:
        failed_tests = build(
            warehouse,
            create_posts_df(spark, *posts),
            create_comments_df(spark, *comments),
        ).failed_tests
        return failed_tests, [
            len(warehouse.model(name).versions())
            for name in (SCORES, TFIDF, VOCABULARY)
        ]

    assert rebuild(POSTS, REPLIES) == ([], [1, 1, 1])
    assert rebuild(POSTS[1:], REPLIES * 2) == (
        ["comments_id_unique", "comments_submission_exists"],
        [2, 1, 1],
    )
    assert rebuild([*POSTS, post("x", name=None)], REPLIES) == (
        ["submissions_id_not_null"],
        [2, 1, 1],
    )


def test_incremental_update_matches_full_build_after_multiple_loads_and_failure(
    spark, stocked, monkeypatch
):
    incremental.update_tfidf(stocked)
    load(
        stocked,
        SUBMISSIONS,
        0,
        post("edited", selftext="interim " * 31),
        post("new", selftext="fresh " * 31),
    )
    load(
        stocked,
        COMMENTS,
        0,
        make_comment("moved", "target", "here"),
        make_comment("n", "new", "[View Poll]"),
    )
    stocked.store(SUBMISSIONS).table.consolidate()
    load(stocked, SUBMISSIONS, 5, post("edited", selftext="other " * 31))
    assert "t3_new" not in {
        row[0] for row in collect_sorted_tuples(incremental.update_tfidf(stocked))
    }
    load(
        stocked,
        COMMENTS,
        5,
        make_comment("emptied", "emptied", "[deleted]"),
        make_comment("n", "new"),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(stocked.model(incremental.TALLIES), "replace", None)
        incremental.update_tfidf(stocked)
    updated_rows = collect_sorted_tuples(
        incremental.update_tfidf(Warehouse(spark, stocked.root))
    )
    assert collect_sorted_tuples(incremental.update_tfidf(stocked)) == updated_rows
    assert {row[0] for row in updated_rows} == {
        "t3_kept",
        "t3_edited",
        "t3_source",
        "t3_target",
        "t3_new",
    }
    assert_same_rows(updated_rows, collect_sorted_tuples(run_model(stocked, TFIDF)))
