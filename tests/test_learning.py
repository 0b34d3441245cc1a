"""Test nearest neighbours and clustering against brute force, and predictions on held-out posts."""

from __future__ import annotations

import random
from calendar import timegm
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.odd_forum import write_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    post,
    create_posts_df,
    table,
    collect_sorted_tuples,
)
from threadloom.operators.vectors import find_nearest_neighbours, normalize_vectors
from threadloom.plain_sql import render_sql
from threadloom.plans.learning import predictions, queries, themes
from threadloom.plans.models.base import base_posts
from threadloom.plans.models.forum import Forum
from threadloom.storage.warehouse import Warehouse

TFIDF_SCHEMA = "submission_id string, word string, docs_with_word bigint, tfidf double"


@cache
def weights_in(data_dir: str) -> list[tuple]:
    columns = "submission_id, word, docs_with_word, tfidf"
    return (
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM ({render_sql('thread_tfidf')})")
        .fetchall()
    )


def generate_topic_weights() -> list[tuple]:
    """Generate TF-IDF rows for three topics with disjoint vocabularies, an isolated thread and a zero vector."""
    rng = random.Random(4)
    entries = [
        (f"{t}{n}", f"{t}_{w}")
        for t in "abc"
        for n in range(40)
        for w in rng.sample(range(12), 8)
    ]
    doc_freq = Counter(word for _, word in entries)
    rows = [
        (thread, word, doc_freq[word], rng.uniform(0.5, 1)) for thread, word in entries
    ]
    return [*rows, ("loner", "unique", 1, 1.0), ("blank", "everywhere", 1, 0.0)]


def to_dense_matrix(weights: list[tuple]) -> tuple[dict[str, int], np.ndarray]:
    """Return each thread's row index and the matrix of L2-normalized thread vectors."""
    row_index, column_index = {}, {}
    cells = [
        (
            row_index.setdefault(t, len(row_index)),
            column_index.setdefault(w, len(column_index)),
            x,
        )
        for t, w, _, x in weights
        if x
    ]
    matrix = np.zeros((len(row_index), len(column_index)))
    for row, column, value in cells:
        matrix[row, column] = value
    return row_index, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assert_neighbour_quality(neighbours: list[tuple], weights: list[tuple]) -> None:
    row_index, vectors = to_dense_matrix(weights)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)
    assert [row[3] for row in neighbours] == pytest.approx(
        [cosines[row_index[row[0]], row_index[row[2]]] for row in neighbours]
    )
    assert len({(row[0], row[2]) for row in neighbours}) == len(neighbours)
    for prev_row, (thread, rank_no, _, cosine) in zip(
        [(None,), *neighbours], neighbours
    ):
        assert 0 < cosine and rank_no <= 5
        assert (
            rank_no == 1
            if thread != prev_row[0]
            else rank_no == prev_row[1] + 1 and cosine <= prev_row[3]
        )
    assert sum(row[3] for row in neighbours) >= 0.9 * np.sort(cosines)[:, -5:].sum()


def assert_cluster_similarities(assignments: list[tuple], weights: list[tuple]) -> None:
    row_index, vectors = to_dense_matrix(weights)
    assert [row[0] for row in assignments] == sorted(row_index)
    for cluster_no in {row[1] for row in assignments}:
        members = [row for row in assignments if row[1] == cluster_no]
        member_vectors = vectors[[row_index[row[0]] for row in members]]
        assert 0 <= cluster_no < themes.N_THEMES and {row[2] for row in members} == {
            len(members)
        }
        assert [row[3] for row in members] == pytest.approx(
            member_vectors
            @ member_vectors.sum(axis=0)
            / np.linalg.norm(member_vectors.sum(axis=0))
        )


@pytest.fixture(params=["sample", "odd"])
def inputs(request, spark, at_scale, sample_root, odd_dir) -> tuple:
    return (
        (spark, str(sample_root / "sf0.01"))
        if request.param == "sample"
        else (at_scale, odd_dir)
    )


def test_similar_threads_approximate_exact_nearest_neighbours(inputs):
    assert_neighbour_quality(
        collect_sorted_tuples(queries.similar_threads(*inputs)), weights_in(inputs[1])
    )


def test_finds_neighbours_for_duplicate_and_near_uniform_vectors(spark):
    weights = [(f"copy{n}", word, 0, 1.0) for n in range(200) for word in ("aa", "bb")]
    weights += [
        (name, f"w{n}", 0, 1.1 if n == 7 else 1.0)
        for name in ("flat1", "flat2")
        for n in range(1_000)
    ]
    vectors_df = normalize_vectors(
        table(spark, "item string, word string, unused int, weight double", weights)
    )
    neighbours = collect_sorted_tuples(
        find_nearest_neighbours(vectors_df, 5, cell_size=32)
    )
    assert_neighbour_quality(neighbours, weights)
    assert {row[0] for row in neighbours} == {row[0] for row in weights}


def test_cosine_similarity_is_exact_for_multi_slice_vectors(at_scale):
    rng = random.Random(5)
    weights = [
        (name, f"w{n}", 0, rng.uniform(1, 2) / (n + 1))
        for name in ("huge1", "huge2")
        for n in range(12_000)
    ]
    weights += [
        (f"short{n}", f"w{w}", 0, rng.uniform(1, 2))
        for n in range(30)
        for w in rng.sample(range(20), 4)
    ]
    vectors_df = normalize_vectors(
        table(at_scale, "item string, word string, unused int, weight double", weights)
    )
    neighbours = collect_sorted_tuples(find_nearest_neighbours(vectors_df, 5))
    assert_neighbour_quality(neighbours, weights)
    assert [row[2][:5] for row in neighbours if row[0] == "huge1"] == [
        "huge2",
        *["short"] * 4,
    ]


def test_neighbours_are_independent_of_arrow_batch_and_slice_size(
    spark, at_scale, sample_root
):
    def get_neighbour_pairs(session, **kwargs) -> set[tuple]:
        weights_df = table(
            session, TFIDF_SCHEMA, weights_in(str(sample_root / "sf0.01"))
        )
        neighbours_df = find_nearest_neighbours(
            themes.build_thread_vectors(weights_df), 5, cell_size=8, **kwargs
        )
        return set(collect_sorted_tuples(neighbours_df, "item", "neighbour"))

    assert get_neighbour_pairs(spark) == get_neighbour_pairs(
        at_scale, slice_entries=200
    )


def test_cluster_similarity_beats_single_cluster_baseline_on_large_sample(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.1")
    similarity, n_threads = (
        queries.thread_clusters(spark, data_dir)
        .selectExpr("avg(similarity)", "count(*)")
        .first()
    )
    vector_sum = (
        themes.build_thread_vectors(Forum(spark, data_dir).tfidf())
        .groupBy("word")
        .sum("weight")
        .toPandas()
    )
    assert (
        n_threads >= 2_000
        and similarity >= 1.3 * np.linalg.norm(vector_sum["sum(weight)"]) / n_threads
    )


@pytest.mark.parametrize("max_features", [themes.MAX_FEATURES, 1_000])
def test_clustering_separates_topics_differing_only_in_rare_words(spark, max_features):
    threads = [f"{topic}{n}" for topic in "ab" for n in range(6)]
    weights = [
        (thread, f"common{n}", 12, 0.01) for thread in threads for n in range(6_000)
    ]
    weights += [
        (thread, f"{thread[0]}_rare{n}", 6, 1.0) for thread in threads for n in range(3)
    ]
    assignments_df = themes.cluster_threads(
        table(spark, TFIDF_SCHEMA, weights), k=2, max_features=max_features
    ).threads
    assert (
        len({(row[0][0], row[1]) for row in collect_sorted_tuples(assignments_df)})
        == len({row[1] for row in collect_sorted_tuples(assignments_df)})
        == 2
    )


def test_cluster_similarity_beats_single_cluster_baseline(inputs):
    assignments = collect_sorted_tuples(queries.thread_clusters(*inputs))
    weights = weights_in(inputs[1])
    assert_cluster_similarities(assignments, weights)
    assert np.mean([row[3] for row in assignments]) > np.linalg.norm(
        to_dense_matrix(weights)[1].mean(axis=0)
    )


def test_clustering_separates_synthetic_topics(spark):
    result = themes.cluster_threads(
        table(spark, TFIDF_SCHEMA, generate_topic_weights())
    )
    assignments = collect_sorted_tuples(result.threads)
    assert_cluster_similarities(assignments, generate_topic_weights())
    for cluster_no, size, top_words in collect_sorted_tuples(result.summaries):
        members = [
            thread
            for thread, assigned_cluster, _, _ in assignments
            if assigned_cluster == cluster_no
        ]
        assert size == len(members)
        assert (
            len(
                {
                    name[0]
                    for name in members + top_words
                    if name not in ("loner", "unique")
                }
            )
            == 1
        )


def test_topic_model_recovers_synthetic_topics_and_covers_vocabulary(spark, warehouse):
    result = themes.fit_topic_model(
        table(spark, TFIDF_SCHEMA, generate_topic_weights()),
        warehouse.trained("topics"),
        k=3,
    )
    words_by_topic = (
        result.summaries.toPandas().sort_values("weight").groupby("topic_no")
    )
    topic_labels = words_by_topic.word.last().str[0]
    assert sorted(topic_labels) == ["a", "b", "c"]
    assert words_by_topic.size().tolist() == [
        37
    ] * 3 and words_by_topic.weight.sum().tolist() == pytest.approx([1] * 3)
    shares = [row for row in collect_sorted_tuples(result.threads) if row[0] != "loner"]
    assert (
        len(shares) == 3 * 121
        and warehouse.trained("topics").load().stages[0].vocabSize() == 37
    )
    for thread, topic_no, share in shares:
        expected = (
            1 / 3 if thread == "blank" else float(thread[0] == topic_labels[topic_no])
        )
        assert share == pytest.approx(expected, abs=0.1)


def test_topic_distribution_sums_to_one_for_every_thread(at_scale, odd_dir):
    totals = Counter()
    for _, _, thread, share in collect_sorted_tuples(
        queries.topic_model(at_scale, odd_dir).where("part = 'thread_topic'")
    ):
        totals[thread] += share
    assert dict(totals) == pytest.approx({row[0]: 1.0 for row in weights_in(odd_dir)})


def test_flair_prediction_beats_majority_class_baseline(spark, sample_root):
    rows = [
        row
        for row in collect_sorted_tuples(
            queries.flair_prediction(spark, str(sample_root / "sf0.1"))
        )
        if row[1]
    ]
    majority_count = Counter(row[1] for row in rows).most_common(1)[0][1]
    assert sum(row[1] == row[2] for row in rows) >= majority_count + 0.2 * len(rows)


def test_predicted_hotness_correlates_with_actual_score(spark, sample_root):
    predictions_df = queries.hotness_prediction(
        spark, str(sample_root / "sf0.1")
    ).dropna()
    assert predictions_df.corr("score_adjusted", "predicted_score") >= 0.1


def test_models_detect_synthetic_signals_in_held_out_posts(spark, warehouse):
    rng = random.Random(6)
    title_by_flair = {"Help": "stuck", "help": "how", "rare": None}
    flairs = ["Help", "help"] * 150 + ["rare"]
    rows = [
        post(
            str(n),
            link_flair_text=flair,
            title=title_by_flair[flair],
            selftext=rng.choice(["noise", "<b>", None]),
            ups=n,
        )
        for n, flair in enumerate(flairs)
    ]
    posts_df = base_posts(create_posts_df(spark, *rows), "community")
    scored_df = posts_df.selectExpr(
        "*", "double(link_flair_text = 'Help') AS score_adjusted"
    )
    test_df = scored_df.where("upvotes < 40")
    train_df = scored_df.where("upvotes >= 40")
    flair_model = warehouse.table("trained/flair")
    hotness_model = warehouse.trained("hotness")
    predictions.train_flair_model(train_df, flair_model)
    predictions.train_hotness_model(train_df, hotness_model)
    assert (
        predictions.suggest_flair(test_df, flair_model)
        .where("actual_flair = predicted_flair")
        .count()
        == 40
    )
    predictions_df = predictions.predict_hotness(
        test_df, hotness_model, "score_adjusted"
    )
    assert predictions_df.where("round(predicted_score) = score_adjusted").count() == 40


def test_flair_model_predicts_all_300_classes(at_scale):
    words = ["".join(letters) for letters in product("abcdefg", repeat=3)][:300]
    rows = [
        post(f"{word}{n}", link_flair_text=word, title=f"{word} shared")
        for word in words
        for n in range(2)
    ]
    posts_df = base_posts(create_posts_df(at_scale, *rows))
    flair_model = Warehouse.fresh(at_scale).table("trained/flair")
    predictions.train_flair_model(posts_df, flair_model)
    assert (
        predictions.suggest_flair(posts_df, flair_model)
        .where("actual_flair = predicted_flair")
        .count()
        == 600
    )


def test_hotness_model_learns_rare_domain_despite_many_frequent_words(spark, warehouse):
    rng = random.Random(7)
    words = ["".join(letters) for letters in product("abcdefghijkl", repeat=3)]
    domains = ["rare.example"] * 20 + ["usual.example"] * 600
    rows = [
        post(str(n), domain=name, title=" ".join(rng.sample(words, 100)))
        for n, name in enumerate(domains)
    ]
    scored_df = base_posts(create_posts_df(spark, *rows), "community").selectExpr(
        "*", "double(domain < 's') score_adjusted"
    )
    predictions.train_hotness_model(scored_df, warehouse.trained("hotness"))
    test_df = base_posts(
        create_posts_df(spark, *(post(name, domain=name) for name in set(domains))),
        "community",
    )
    (_, rare_score), (_, common_score) = collect_sorted_tuples(
        predictions.predict_hotness(test_df, warehouse.trained("hotness"))
    )
    assert rare_score > common_score + 0.05


@pytest.mark.parametrize(
    "query, labels",
    [
        (queries.flair_prediction, ["link_flair_text"]),
        (queries.hotness_prediction, ["ups", "num_comments"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_tables, odd_dir, tmp_path, query, labels
):
    posts = odd_tables["raw_submissions"].to_pylist()
    held_out_posts = [
        row
        for row in posts
        if (row["created_utc"] or 0) >= timegm(predictions.TRAINING_CUTOFF.timetuple())
    ]
    # Permuting the labels leaves the score scaling unchanged.
    for row, swapped_labels in zip(
        held_out_posts,
        [{name: row[name] for name in labels} for row in reversed(held_out_posts)],
    ):
        row.update(swapped_labels)
    permuted_table = pa.Table.from_pylist(posts, odd_tables["raw_submissions"].schema)
    assert permuted_table != odd_tables["raw_submissions"]
    folders = odd_dir, write_tables(
        {**odd_tables, "raw_submissions": permuted_table}, tmp_path
    )
    assert_same_rows(
        *(
            collect_sorted_tuples(
                query(spark, folder).drop("actual_flair", "score_adjusted")
            )
            for folder in folders
        )
    )


def test_predictions_cover_posts_with_null_fields(at_scale, odd_dir):
    def select_post_ids(condition: str) -> list[str]:
        base_sql = render_sql("base_submissions")
        return sorted(
            post_id
            for (post_id,) in connect_duckdb(odd_dir)
            .sql(f"SELECT id FROM ({base_sql}) WHERE {condition}")
            .fetchall()
        )

    flairs = collect_sorted_tuples(queries.flair_prediction(at_scale, odd_dir))
    scores = collect_sorted_tuples(queries.hotness_prediction(at_scale, odd_dir))
    training_filter = "creation_date < '2023-10-01' AND link_flair_text != ''"
    assert [row[0] for row in flairs] == select_post_ids(
        f"({training_filter}) IS NOT TRUE"
    )
    assert [row[0] for row in scores] == select_post_ids(
        "creation_date >= '2023-10-01'"
    )
    assert all(
        row[2] in ("Help", "help", "Career") and 0 <= row[3] <= 1 for row in flairs
    )
    assert all(0 <= row[2] <= 1 for row in scores)


def test_models_train_on_single_post_without_text(spark, warehouse):
    single_post_df = base_posts(
        create_posts_df(spark, post("a", title=None, link_flair_text="Help")),
        "community",
    )
    assert predictions.train_flair_model(
        single_post_df, warehouse.table("trained/flair")
    )
    assert predictions.train_hotness_model(
        single_post_df.selectExpr("*", "0D AS score_adjusted"),
        warehouse.trained("hotness"),
    )
    reopened = Warehouse(spark, warehouse.root)
    assert collect_sorted_tuples(
        predictions.suggest_flair(single_post_df, reopened.table("trained/flair"))
    ) == [("t3_a", "Help", "Help", 1.0)]
    assert collect_sorted_tuples(
        predictions.predict_hotness(single_post_df, reopened.trained("hotness"))
    ) == [("t3_a", 0.0)]
