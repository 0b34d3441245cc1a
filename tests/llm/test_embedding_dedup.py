"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import (
    to_multiset,
    is_valid_vector,
    reference_components,
    make_invalid_vectors,
    create_embeddings_df,
)
from threadloom.llm.common import embeddings
from threadloom.llm.embedding_dedup import group_similar_embeddings


def generate_clustered_vectors(length: int) -> list[tuple]:
    """Generate loose clusters with many near-threshold pairs, a tight cluster, a heavily duplicated vector and edge cases."""
    rng = np.random.default_rng(length)
    centres = rng.standard_normal((8, length))
    loose_clusters = centres[rng.integers(0, 7, 220)] + 0.36 * rng.standard_normal(
        (220, length)
    )
    tight_cluster = centres[7] + 1e-5 * rng.standard_normal((50, length))
    vectors = (
        np.vstack(
            [
                loose_clusters * rng.uniform(0.01, 100, (220, 1)),
                tight_cluster,
                [loose_clusters[0]] * 60,
            ]
        )
        .astype(np.float32)
        .tolist()
    )
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    mismatched_dimension_rows = [
        (900, [1.0] * (length + 1)),
        (901, [2.0] * (length + 1)),
        (902, [3.0] * (length + 2)),
    ]
    edge_case_id_rows = [
        rows[1],
        (rows[2][0], vectors[3]),
        (None, vectors[4]),
        (None, [-1.0] * (length + 2)),
        (None, None),
    ]
    return [
        *rows,
        *mismatched_dimension_rows,
        *edge_case_id_rows,
        *make_invalid_vectors(1_000, length),
    ]


def reference_embedding_groups(rows: list[tuple], min_cosine: float) -> list[tuple]:
    unit_vectors = [
        np.array(vector) / np.linalg.norm(vector) if is_valid_vector(vector) else ()
        for _, vector in rows
    ]

    def has_edge(left: int, right: int) -> bool:
        return (
            len(unit_vectors[left]) == len(unit_vectors[right]) > 0
            and unit_vectors[left] @ unit_vectors[right] >= min_cosine
        )

    ids = [vec_id for vec_id, _ in rows]
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (degree, min_id) in zip(ids, reference_components(ids, has_edge))
    ]


@pytest.mark.parametrize("length, min_cosine", [(64, 0.9), (13, 0.8), (2, 0.999)])
def test_degrees_and_components_match_brute_force(spark, length, min_cosine):
    rows = generate_clustered_vectors(length)
    assert to_multiset(
        group_similar_embeddings(create_embeddings_df(spark, rows), min_cosine)
    ) == to_multiset(reference_embedding_groups(rows, min_cosine))


def test_matches_brute_force_with_small_tiles_and_blocks_over_multiple_passes(
    at_scale, monkeypatch
):
    monkeypatch.setattr(embeddings, "BYTES_PER_PASS", 200_000)
    rows = generate_clustered_vectors(20)
    result_df = group_similar_embeddings(
        create_embeddings_df(at_scale, rows), block_dimensions=3, vectors_per_tile=20
    )
    assert to_multiset(result_df) == to_multiset(reference_embedding_groups(rows, 0.9))


def test_threshold_is_inclusive_at_any_magnitude(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [3 * 2.0**600, 4 * 2.0**600]),
        (3, [3 * 2.0**-600, -4.000000001 * 2.0**-600]),
    ]
    result_df = group_similar_embeddings(
        create_embeddings_df(spark, rows, "double"), min_cosine=0.6
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


@pytest.mark.parametrize("rows", [[], make_invalid_vectors(0, 4)])
def test_handles_table_without_valid_vectors(spark, rows):
    assert to_multiset(
        group_similar_embeddings(create_embeddings_df(spark, rows))
    ) == to_multiset((i, 0, i, True) for i, _ in rows)
