"""Tests for the shuffle and write volume of incremental TF-IDF, and its consistency with a full build."""

from __future__ import annotations

from itertools import product
from string import ascii_lowercase

import pytest
from pyspark.sql.functions import split

from tests.stages import recorded_stages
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
from threadloom.plans.models.build import run_model
from threadloom.plans.models.descriptions import TFIDF
from threadloom.plans.models.incremental import BAGS, SETTLED, TALLIES, update_tfidf
from threadloom.sources.records import COMMENTS, SUBMISSIONS
from threadloom.storage.warehouse import Warehouse

N_THREADS = 100
WORDS = [f"x{first}{second}" for first, second in product(ascii_lowercase, "abcdefgh")]


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    thread_ids = [str(n) for n in range(N_THREADS)]
    warehouse.store(SUBMISSIONS).create(create_posts_df(spark, *map(post, thread_ids)))
    warehouse.store(COMMENTS).create(
        create_comments_df(
            spark, *(make_comment(n, n, " ".join(WORDS)) for n in thread_ids)
        )
    )
    return warehouse


def test_initial_build_shuffles_records_not_individual_words(spark, stocked):
    with recorded_stages(spark) as stages:
        weights_df = update_tfidf(stocked)
    assert weights_df.count() == N_THREADS * len(WORDS)
    assert 0 < sum(stage.shuffled for stage in stages) < N_THREADS * len(WORDS) / 4


def test_update_writes_counts_for_changed_threads_until_compaction(spark, stocked):
    def update_and_get_counted_threads(
        first_fetch_id: int, *comments: dict
    ) -> set[str]:
        fetches = (
            make_fetch(fetch_id, comment)
            for fetch_id, comment in enumerate(comments, first_fetch_id)
        )
        load_fetches(stocked, COMMENTS, create_fetch_log_df(spark, COMMENTS, *fetches))
        assert_same_rows(
            collect_sorted_tuples(update_tfidf(stocked)),
            collect_sorted_tuples(run_model(stocked, TFIDF)),
        )
        return {
            submission_id
            for (submission_id,) in collect_sorted_tuples(
                stocked.model(TALLIES).read(), "submission_id"
            )
        }

    update_tfidf(stocked)
    load_fetches(
        stocked,
        SUBMISSIONS,
        create_fetch_log_df(
            spark, SUBMISSIONS, make_fetch(0, post("1", is_self=False))
        ),
    )
    assert update_and_get_counted_threads(0, make_comment("1", "2", "moved")) == {
        "t3_1",
        "t3_2",
    }
    assert (
        len(
            update_and_get_counted_threads(
                1, *(make_comment(f"n{n}", str(n), "lake") for n in range(3, N_THREADS))
            )
        )
        == N_THREADS - 1
    )
    assert len(stocked.model(SETTLED).versions()) == 1
    assert update_and_get_counted_threads(
        200, make_comment("n5", "5", "[View Poll]")
    ) == {"t3_5"}
    assert len(stocked.model(SETTLED).versions()) == 2


def test_bags_of_words_stored_as_arrays_are_recomputed(spark, stocked):
    update_tfidf(stocked)
    bags_table = stocked.table(BAGS)
    counts_table = stocked.model(TALLIES)
    bags_table.replace(
        bags_table.read().drop("n_tokens").withColumn("words", split("words", " "))
    )
    counts_table.replace(counts_table.read(), "posts1-comments1-bags2")
    load_fetches(
        stocked,
        COMMENTS,
        create_fetch_log_df(
            spark, COMMENTS, make_fetch(0, make_comment("7", "7", "lake " * 31))
        ),
    )
    assert_same_rows(
        collect_sorted_tuples(update_tfidf(Warehouse(spark, stocked.root))),
        collect_sorted_tuples(run_model(stocked, TFIDF)),
    )
