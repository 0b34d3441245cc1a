"""Tests for tokenization, content markers and TF-IDF, using synthetic texts small enough to verify by hand."""

from __future__ import annotations

import math

import pytest

from tests.support import (
    assert_same_rows,
    make_comment,
    post,
    create_comments_df,
    create_posts_df,
    table,
    collect_sorted_tuples,
)
from threadloom.functions.text import (
    DEFAULT_STOP_WORDS,
    is_readable_comment,
    tokens,
    remove_stop_words,
)
from threadloom.operators.tfidf import tfidf
from threadloom.plans.models.base import base_comments, base_posts
from threadloom.plans.models.threads import (
    get_exclusion_reasons,
    paginate_threads,
    count_thread_words,
)

LONG_TEXT = "lake " * 31


def test_tokenization(spark):
    expected = {
        "a<br>b": ["ab"],
        "xx < 3 yy > 2 zz": ["xx", "zz"],
        "ab<c\nd>ef <> gh": ["abef", "gh"],
        "Éa ABC déf x9y": ["abc"],
        "\N{KELVIN SIGN}ey": ["key"],
        "KİRA": ["ki", "ra"],
        "": [],
    }
    texts_df = table(spark, "text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted_tuples(texts_df.select("text", tokens("text")))) == expected
    )


def test_is_readable_comment_keeps_polls_and_drops_deleted_removed_and_bot_comments(
    spark,
):
    bodies = [
        None,
        "",
        "plain",
        "so [Deleted] it is",
        "[REMOVED]",
        "*I am a bot",
        "i am a bot",
        "[view poll]",
    ]
    readable_df = table(spark, "body string", [(body,) for body in bodies]).filter(
        is_readable_comment()
    )
    assert collect_sorted_tuples(readable_df) == [
        ("",),
        ("[view poll]",),
        ("i am a bot",),
        ("plain",),
    ]


def test_short_documents_and_stop_words_count_toward_totals_but_produce_no_rows(spark):
    texts = [
        "",
        "lake " * 30,
        "lake " * 10 + "the " * 21,
        "the " * 31,
        LONG_TEXT + "[Removed]",
        None,
    ]
    documents_df = table(spark, "number int, content string", enumerate(texts))
    weights_df = tfidf(documents_df, "content", id_column="number", output_id="doc")
    assert weights_df.columns == ["doc", "word", "tf", "docs_with_word", "idf", "tfidf"]
    assert_same_rows(
        collect_sorted_tuples(weights_df),
        [(2, "lake", 10 / 31, 1, math.log(4), 10 / 31 * math.log(4))],
    )


def test_rows_with_same_id_form_one_document(at_scale):
    rows = [("big", "aa bb")] * 100 + [
        ("small", "aa"),
        ("small", "cc"),
        (None, "aa dd"),
    ]
    texts_df = table(at_scale, "id string, text string", rows)
    weights_df = tfidf(texts_df, "text", stop_words=[], short_document=1)
    expected = [
        ("big", "aa", 0.5, 2),
        ("big", "bb", 0.5, 1),
        ("small", "aa", 0.5, 2),
        ("small", "cc", 0.5, 1),
    ]
    assert (
        collect_sorted_tuples(weights_df, "id", "word", "tf", "docs_with_word")
        == expected
    )


def test_remove_stop_words_accepts_collection_or_dataframe(spark):
    stop_list = ["the", "the", "LAKE", "it's", "a", ""]
    words_df = table(spark, "word string", [("the",), ("lake",), ("it",), (None,)])
    for stop_words in (
        stop_list,
        table(spark, "word string", [(word,) for word in stop_list]),
    ):
        assert collect_sorted_tuples(remove_stop_words(words_df, stop_words)) == [
            (None,),
            ("it",),
            ("lake",),
        ]


def test_default_stop_words_have_no_duplicates():
    assert len(set(DEFAULT_STOP_WORDS)) == len(DEFAULT_STOP_WORDS) == 85


def test_exclusion_rules_filter_threads_from_corpus(spark):
    post_overrides = {
        "included": {},
        "too_short": {"selftext": "lake " * 29},
        "not_self": {"is_self": None},
        "no_text": {"selftext": None},
        "post_marker": {"title": "[removed]"},
        "no_comments": {},
        "poll_comment": {},
    }
    bodies = {
        **dict.fromkeys(post_overrides, "fine"),
        "no_comments": "[deleted]",
        "poll_comment": "[View Poll]",
    }
    posts_df = base_posts(
        create_posts_df(
            spark,
            *(
                post(name, **{"selftext": LONG_TEXT, **post_overrides[name]})
                for name in post_overrides
            ),
        )
    )
    comments = [
        make_comment(name, name, body)
        for name, body in {**bodies, "no_post": LONG_TEXT}.items()
    ]
    comments_df = base_comments(create_comments_df(spark, *comments))
    assert collect_sorted_tuples(
        get_exclusion_reasons(posts_df, comments_df), "submission_id", "status"
    ) == sorted((f"t3_{status}", status) for status in post_overrides)
    documents_df = count_thread_words(posts_df, comments_df, []).filter("word IS NULL")
    assert collect_sorted_tuples(documents_df, "submission_id", "words_in_doc") == [
        ("t3_included", 32),
        ("t3_too_short", 30),
    ]


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_pages_concatenate_to_full_thread(request, session):
    spark = request.getfixturevalue(session)
    posts_df = base_posts(
        create_posts_df(spark, post("a", title="Title", selftext="text"))
    )
    comments = [
        make_comment(f"c{n}", "a", str(n), created_utc=-n or None) for n in range(45)
    ]
    pages = collect_sorted_tuples(
        paginate_threads(
            posts_df, base_comments(create_comments_df(spark, *comments)), page_size=20
        )
    )
    assert [page[1:3] for page in pages] == [(1, 20), (2, 20), (3, 5)]
    assert " ".join(page[3] for page in pages) == "Title text " + " ".join(
        map(str, range(44, -1, -1))
    )
