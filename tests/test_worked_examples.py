"""Tests queries against hand-computed results for a forum of nine posts. All texts and accounts are synthetic.

Seven posts are documents of 40 tokens. Upvotes and comment counts both have the distinct values 0, 5,
10, 20 and 30, so both are capped at 10. Post d has no score, b and c tie, and March has no threads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta
from math import log

import pytest

from tests.odd_forum import SCHEMAS, write_tables
from tests.support import (
    FETCH_TIME,
    create_arrow_table,
    assert_same_rows,
    make_comment,
    make_fetch,
    post,
    collect_sorted_tuples,
)
from threadloom.catalog import QUERIES

JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
APR = date(2023, 4, 1)
START = datetime(2023, 1, 10)
EVENING = datetime(2023, 12, 31, 18)
NOW = FETCH_TIME.replace(tzinfo=None)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# IDF of words that appear in four and in three of the seven documents, respectively.
IN_FOUR, IN_THREE = log(7 / 4), log(7 / 3)

ANN = {"author_fullname": "t2_a", "author": "ann"}
BOB = {"author_fullname": "t2_b", "author": "bob"}


def to_epoch_seconds(timestamp: datetime) -> int:
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def make_thread(
    name: str,
    words: str,
    created_at: datetime,
    ups: int | None,
    n_comments: int,
    **fields,
) -> dict:
    text = words + " the" * (39 - len(words.split()))
    return post(
        name,
        selftext=text,
        created_utc=to_epoch_seconds(created_at),
        ups=ups,
        num_comments=n_comments,
        **fields,
    )


POSTS = [
    make_thread(
        "a",
        "spark " * 4 + "lake " * 2,
        START,
        0,
        0,
        link_flair_text="Help",
        subreddit_subscribers=100,
        **ANN,
    ),
    make_thread(
        "b",
        "spark lake river " * 2,
        datetime(2023, 2, 1),
        10,
        10,
        link_flair_text="Help",
    ),
    make_thread(
        "c",
        "spark lake river " * 2,
        datetime(2023, 2, 1),
        10,
        10,
        link_flair_text="help",
    ),
    make_thread("d", "spark river lone", datetime(2023, 2, 1), None, 20),
    make_thread("e", "boat " * 8, datetime(2023, 4, 1), 5, 5, community="side"),
    make_thread("f", "boat " * 4, datetime(2023, 4, 1), 5, 5, community="side"),
    make_thread("g", "boat " * 4, datetime(2023, 4, 1), 5, 5, community="side"),
    post(
        "h",
        is_self=False,
        domain="Site.example",
        created_utc=to_epoch_seconds(START),
        ups=20,
        num_comments=5,
        **ANN,
    ),
    post("i", is_self=False, domain="site.example", ups=30, num_comments=30),
]
TABLES = {
    "raw_submissions": POSTS,
    "raw_comments": [
        *(make_comment(f"on_{name}", name, "the") for name in "abcdefg"),
        make_comment(
            "h1",
            "h",
            "data lake",
            created_utc=to_epoch_seconds(START + MINUTE),
            ups=2,
            **BOB,
        ),
        make_comment(
            "h2",
            "h",
            "Data lake",
            created_utc=to_epoch_seconds(START + MINUTE),
            parent_id="t1_h1",
            **BOB,
        ),
        make_comment(
            "h3",
            "h",
            "data lake data",
            created_utc=to_epoch_seconds(START + 6 * DAY),
            ups=-1,
            is_submitter=True,
            **ANN,
        ),
        make_comment(
            "h4", "h", "[removed]", created_utc=to_epoch_seconds(START + 7 * DAY)
        ),
        make_comment(
            "h5", "h", "*I am a bot", created_utc=to_epoch_seconds(START) + 10
        ),
    ],
    "submission_fetches": [
        make_fetch(3, POSTS[1], fetched_at=FETCH_TIME + 2 * HOUR),
        make_fetch(1, POSTS[1], ups=4),
        make_fetch(2, POSTS[1], ups=4, fetched_at=FETCH_TIME + HOUR),
        *[make_fetch(4, POSTS[2], ups=15, title="edited")] * 2,
        make_fetch(5, post("n", title="First", ups=8, num_comments=10)),
        make_fetch(
            6,
            post(
                "n", title="Spark", selftext="spark unknown the", ups=5, num_comments=10
            ),
        ),
        make_fetch(7, post("m", is_self=False, ups=40_000, num_comments=None)),
    ],
    "comment_fetches": [
        make_fetch(
            9,
            make_comment("n1", "n", "[deleted]", created_utc=to_epoch_seconds(EVENING)),
        ),
        *[
            make_fetch(
                1,
                make_comment("n1", "n", "Spark", created_utc=to_epoch_seconds(EVENING)),
            )
        ]
        * 2,
        make_fetch(
            2,
            make_comment(
                "n2", "n", "spark spark", created_utc=to_epoch_seconds(EVENING) + 3_600
            ),
        ),
        make_fetch(
            3, make_comment("n3", "n", created_utc=to_epoch_seconds(EVENING) + 7_200)
        ),
        make_fetch(
            4,
            make_comment(
                "n4",
                "n",
                "[deleted]",
                created_utc=to_epoch_seconds(EVENING) + 7_200 + 3_601,
            ),
        ),
        make_fetch(
            5,
            make_comment("on_a", "a", "[Removed]", created_utc=to_epoch_seconds(START)),
        ),
        make_fetch(6, make_comment("stray", "x", parent_id="t1_gone")),
        make_fetch(7, make_comment("loose", "a", link_id=None)),
    ],
    "archive_lines": [
        (
            1,
            "comment",
            "main",
            '{"id": "1", "name": "t1_1", "link_id": "t3_a", "parent_id": "t3_a", "gilded": []}',
        ),
        (2, "comment", "main", '{"id": null, "name": "t1_2", "parent_id": ""}'),
        (3, "submission", "main", '{"id": "3", "name": "t3_3", "ups": "7"}'),
        (4, "submission", "main", "[]"),
        (5, "message", "main", "{}"),
    ],
    "post_ids": [("b",), ("b",), ("n",), ("zz",), (None,)],
    "stop_words": [("the",)],
    "topic_filters": [(1, "Spark"), (1, "river"), (2, "boat"), (3, "the"), (4, None)],
}

# Columns to compare for each query. Queries not listed here are compared on all columns.
COLUMNS = {
    "topic_top_submissions": "topic rank_no submission_id relevance",
    "community_topic_search": "community topic rank_no submission_id docs_with_word relevance",
    "thread_keywords": "submission_id rank_no word",
    "submission_history": "id version_no valid_from valid_to n_fetches ups",
    "top_submissions": "rank_no id",
    "top_words": "rank_no word",
}
EXPECTED = {
    "dim_words": [
        ("boat", 3, 0.169),
        ("lake", 3, 0.085),
        ("lone", 1, None),
        ("river", 3, 0.127),
        ("spark", 4, 0.075),
    ],
    "community_vocabulary": [
        ("main", "lake", 3, 0.029),
        ("main", "lone", 1, None),
        ("main", "river", 3, 0.043),
        ("main", "spark", 4, 0.0),
        ("side", "boat", 3, 0.0),
    ],
    "tfidf_for_new_posts": [("t3_n", "spark", 0.5, IN_FOUR, 0.5 * IN_FOUR)],
    "top_submissions": [
        (rank, f"t3_{name}") for rank, name in enumerate("ihbcefgad", 1)
    ],
    "topic_top_submissions": [
        ("boat", 1, "t3_e", 0.1 * IN_THREE),
        ("boat", 2, "t3_f", 0.05 * IN_THREE),
        ("boat", 3, "t3_g", 0.05 * IN_THREE),
        ("river", 1, "t3_b", 0.05 * IN_THREE),
        ("river", 2, "t3_c", 0.05 * IN_THREE),
        ("spark", 1, "t3_b", 0.05 * IN_FOUR),
        ("spark", 2, "t3_c", 0.05 * IN_FOUR),
        ("spark", 3, "t3_a", 0.0),
    ],
    "community_topic_search": [
        *(
            ("main", "river", rank, f"t3_{name}", 3, 0.05 * log(4 / 3))
            for rank, name in enumerate("bc", 1)
        ),
        *(
            ("main", "spark", rank, f"t3_{name}", 4, 0.0)
            for rank, name in enumerate("abc", 1)
        ),
        *(
            ("side", "boat", rank, f"t3_{name}", 3, 0.0)
            for rank, name in enumerate("efg", 1)
        ),
    ],
    "multi_topic_search": [
        (1, 1, "t3_b", 0.05 * (IN_FOUR + IN_THREE), 2),
        (1, 2, "t3_c", 0.05 * (IN_FOUR + IN_THREE), 2),
        (2, 1, "t3_e", 0.1 * IN_THREE, 3),
        (2, 2, "t3_f", 0.05 * IN_THREE, 3),
        (2, 3, "t3_g", 0.05 * IN_THREE, 3),
    ],
    "topic_index": [
        (
            word,
            len(postings),
            [
                {
                    "submission_id": f"t3_{name}",
                    "occurrences": postings[name],
                    "words_in_doc": 40,
                }
                for name in postings
            ],
        )
        for word, postings in {
            "boat": {"e": 8, "f": 4, "g": 4},
            "lake": {"a": 2, "b": 2, "c": 2},
            "lone": {"d": 1},
            "river": {"b": 2, "c": 2, "d": 1},
            "spark": {"a": 4, "b": 2, "c": 2, "d": 1},
        }.items()
    ],
    "top_words": [(1, "boat"), (2, "river"), (3, "lake"), (4, "spark")],
    "top_phrases": [(1, "data lake", 3, 6 / 7)],
    "thread_keywords": [
        (f"t3_{name}", rank, word)
        for names, words in dict(
            a="spark lake", bc="lake river spark", d="lone river spark", efg="boat"
        ).items()
        for name in names
        for rank, word in enumerate(words.split(), 1)
    ],
    "related_topics": [
        ("river", 1, "spark", 3, 0.75),
        ("river", 2, "lake", 2, 0.5),
        ("spark", 1, "lake", 3, 0.75),
        ("spark", 2, "river", 3, 0.75),
    ],
    "topic_word_groups": [
        ("lake", 2, "lake", 3),
        ("river", 2, "lake", 3),
        ("spark", 2, "lake", 3),
    ],
    "stop_word_candidates": [("data", 3, 4, 1, 0.3), ("lake", 3, 3, 1, 0.3)],
    "monthly_top_words": [
        ("main", JAN, 1, "lake", 1, 0.0),
        ("main", JAN, 2, "spark", 1, 0.0),
        ("main", FEB, 1, "lake", 2, 0.1 * IN_THREE),
        ("main", FEB, 2, "river", 2, 0.1 * IN_THREE),
        ("main", FEB, 3, "spark", 2, 0.1 * IN_FOUR),
        ("side", APR, 1, "boat", 3, 0.2 * IN_THREE),
    ],
    "rising_words": [(FEB, 1, "river", 3, 0, 2.0), (FEB, 2, "spark", 3, 1, 1.0)],
    "topic_trend": [
        ("boat", APR, 3, 1.0, 0.5),
        ("river", FEB, 3, 1.0, 1.0),
        ("spark", JAN, 1, 1.0, 0.0),
        ("spark", FEB, 3, 1.0, 1.0),
    ],
    "daily_activity": [
        ("main", date(2023, 1, 10), 2, 3, 2, 0, 3, 100),
        ("main", date(2023, 1, 16), 0, 1, 1, 0, 4, None),
        ("main", date(2023, 1, 17), 0, 1, 0, 1, 2, None),
        ("main", FEB, 3, 0, 0, 0, 0, None),
        ("side", APR, 3, 0, 0, 0, 0, None),
    ],
    "author_activity": [
        ("t2_a", "ann", 2, 1, 2, 1, 19, START, START + 6 * DAY),
        ("t2_b", "bob", 0, 2, 1, 1, 2, START + MINUTE, START + MINUTE),
    ],
    "flair_engagement": [
        ("main", None, 3, 3 / 6, 25.0, 0.875),
        ("main", "Help", 2, 2 / 6, 5.0, 0.5),
        ("main", "help", 1, 1 / 6, 10.0, 1.0),
        ("side", None, 3, 1.0, 5.0, 0.5),
    ],
    "link_domain_summary": [("site.example", 2, 1, 5, 25.0, "t3_i")],
    "comment_count_reconciliation": [
        ("t3_a", 0, 1, 1, -1, "claim_too_low"),
        *((f"t3_{name}", 10, 1, 1, 9, "comments_missing") for name in "bc"),
        ("t3_d", 20, 1, 1, 19, "comments_missing"),
        *((f"t3_{name}", 5, 1, 1, 4, "comments_missing") for name in "efg"),
        ("t3_h", 5, 5, 4, 0, "match"),
        ("t3_i", 30, 0, 0, 30, "comments_missing"),
    ],
    "thread_response_times": [
        ("t3_h", 3, "t1_h1", 60, 60.0, 604_800),
        *((f"t3_{name}", 0, None, None, None, None) for name in "abcdefgi"),
    ],
    "submission_history": [
        ("b", 1, NOW, NOW + 2 * HOUR, 2, 4),
        ("b", 2, NOW + 2 * HOUR, None, 1, 10),
        ("c", 1, NOW, None, 1, 15),
        ("m", 1, NOW, None, 1, 40_000),
        ("n", 1, NOW, NOW, 1, 8),
        ("n", 2, NOW, None, 1, 5),
    ],
    "id_list_coverage": [
        ("b", "t3_b", 2, 3, True, 0),
        ("n", "t3_n", 1, 2, False, 4),
        ("zz", "t3_zz", 1, 0, False, 0),
    ],
    "upsert_change_report": [
        ("b", 3, "unchanged", [], 0),
        ("c", 4, "replace", ["title", "ups"], 5),
        ("n", 6, "insert", [], None),
    ],
    "store_constraint_violations": [
        ("comments", 7, "link_id", "not_null", "loose"),
        ("submissions", 7, "ups", "range", "m"),
    ],
    "archive_line_validation": [
        (1, "ok", []),
        (2, "missing_required", ["id", "link_id"]),
        (3, "bad_value", ["ups"]),
        (4, "not_object", []),
        (5, "unknown_type", []),
    ],
    "orphan_comments": [("t1_stray", "t3_x", "t1_gone", True, True)],
    "source_freshness": [
        ("comments", "main", NOW, 6, NOW, 0),
        ("submissions", "main", NOW + 2 * HOUR, 2, NOW, 7_200),
    ],
    "stream_hourly_activity": [("main", EVENING + n * HOUR, 1, 1) for n in range(4)],
    "stream_topic_mentions": [("spark", EVENING.date(), 2, 1)],
    "stream_hotness": [
        ("t3_b", 3, 1.0, 1.0),
        ("t3_c", 4, 1.0, 1.0),
        ("t3_m", 7, None, None),
        ("t3_n", 6, 0.75, 0.9),
    ],
    "stream_thread_bursts": [("t3_n", EVENING, EVENING + 2 * HOUR, 3)],
    "stream_comment_removals": [
        ("n1", 9, "t3_n", NOW, "deleted"),
        ("on_a", 5, "t3_a", NOW, "removed"),
    ],
    "stream_comments_with_posts": [
        *((f"t1_n{n}", "t3_n", "stream", "First", None, None) for n in range(1, 5)),
        ("t1_on_a", "t3_a", "store", "", "Help", START),
        ("t1_stray", "t3_x", "missing", None, None, None),
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    tables = {
        name: create_arrow_table(SCHEMAS[name], rows) for name, rows in TABLES.items()
    }
    return write_tables(tables, tmp_path_factory.mktemp("worked"))


@pytest.fixture(scope="module")
def results(spark, data_dir):
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(
        collect_sorted_tuples(results[name].result(), *COLUMNS.get(name, "").split()),
        EXPECTED[name],
    )


def test_field_drift_counts_present_empty_and_absent_keys(spark, data_dir):
    drift_df = QUERIES["source_field_drift"](spark, data_dir).filter(
        "field_name IN ('id', 'parent_id', 'gilded', 'body')"
    )
    assert collect_sorted_tuples(drift_df) == [
        ("comment", "body", True, 0, 0, 2),
        ("comment", "gilded", False, 1, 1, 1),
        ("comment", "id", True, 2, 1, 0),
        ("comment", "parent_id", True, 2, 0, 0),
        ("submission", "id", True, 1, 0, 0),
    ]
