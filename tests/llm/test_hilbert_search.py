"""Test Hilbert curve nearest-neighbour search against a brute-force scan."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tests.llm.support import to_multiset, make_invalid_vectors, create_embeddings_df
from threadloom.llm.common import embeddings
from threadloom.llm.hilbert_search import (
    SearchSettings,
    hilbert_keys,
    find_nearest_neighbours,
)


@pytest.mark.parametrize("n_dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_curve_visits_every_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("n_clusters, spread", [(1, 1.0), (60, 0.15)])
def test_recall_generalizes_beyond_probe_queries_and_distances_are_exact(
    spark, monkeypatch, n_clusters, spread
):
    monkeypatch.setattr(embeddings, "BYTES_PER_PASS", 0)
    rng = np.random.default_rng(0)
    centres = 5 + rng.standard_normal((n_clusters, 32))
    points = (
        centres[rng.integers(0, n_clusters, 4_000)]
        + spread * rng.standard_normal((4_000, 32))
    ).astype("f4")
    embeddings_df = create_embeddings_df(spark, list(enumerate(points.tolist())))
    points = points.astype(float)
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 10 = 0"),
        settings=SearchSettings(probe_queries=40),
    )
    n_correct = 0
    for query_id, neighbours in (
        result_df.orderBy("rank").toPandas().groupby("query_id")
    ):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        assert (
            neighbours["rank"].tolist() == list(range(1, 11))
            and neighbours.score.is_monotonic_increasing
        )
        assert neighbours.score.tolist() == pytest.approx(
            distances[neighbours.vec_id].tolist(), rel=1e-12
        )
        n_correct += len(set(neighbours.vec_id) & set(np.argsort(distances)[1:11]))
    assert n_correct >= 0.9 * 4_000


def test_handles_ties_duplicates_and_edge_cases(at_scale):
    rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (5, [1.0, 2.0]),
        (4, [2.0, 1.0]),
        (3, [9.0, 9.0]),
        (3, [1.0, 3.0]),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (6, [1.0, 1.0, 1.0]),
        (7, [1.0, 1.0, 4.0]),
        (8, [1.0]),
        *make_invalid_vectors(10, 2),
    ]
    rows += [(vec_id, [50.0, 50.0]) for vec_id in range(100, 200)]
    embeddings_df = create_embeddings_df(at_scale, rows)
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where(
            "vec_id IS NULL OR vec_id IN (1, 6, 8, 10, 12, 14, 101, 150)"
        ),
        k=3,
    )
    expected = {
        1: [(4, 1.0), (5, 1.0), (3, 2.0)],
        6: [(7, 3.0)],
        101: [(100, 0.0), (102, 0.0), (103, 0.0)],
        150: [(100, 0.0), (101, 0.0), (102, 0.0)],
    }
    assert to_multiset(result_df) == to_multiset(
        (query_id, rank, *hit)
        for query_id in expected
        for rank, hit in enumerate(expected[query_id], 1)
    )


def test_handles_external_and_out_of_range_queries(spark):
    embeddings_df = create_embeddings_df(
        spark, [(i, [float(i), 1.0]) for i in range(500)]
    )
    result_df = find_nearest_neighbours(
        embeddings_df,
        create_embeddings_df(spark, [(-1, [1e6, 1.0]), (-2, [7.25, 1.0])], "double"),
        k=2,
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (-1, 1, 499, 999_501),
            (-1, 2, 498, 999_502),
            (-2, 1, 7, 0.25),
            (-2, 2, 8, 0.75),
        ]
    )


@pytest.mark.parametrize("rows", [[], make_invalid_vectors(0, 4), [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert find_nearest_neighbours(embeddings_df, embeddings_df).count() == 0
