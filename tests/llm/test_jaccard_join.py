"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    apply_random_edits,
    generate_edge_case_documents,
    reference_jaccard_groups,
    generate_text,
)
from tests.support import get_physical_plan
from threadloom.llm.jaccard_join import drop_near_duplicates, jaccard_groups


@pytest.mark.parametrize("n, threshold", [(4, 0.85), (5, 0.8), (1, 0.5), (2, 1.0)])
def test_groups_and_degrees_match_brute_force(spark, n, threshold):
    rows = generate_edge_case_documents(n)
    assert to_multiset(
        jaccard_groups(create_documents_df(spark, rows), n, threshold)
    ) == to_multiset(reference_jaccard_groups(rows, n, threshold))


def test_matches_brute_force_with_small_chunks_small_lanes_and_hot_keys(at_scale):
    rows = generate_edge_case_documents()
    result_df = jaccard_groups(
        create_documents_df(at_scale, rows),
        3,
        0.6,
        chunk_bytes=2_000,
        shingles_per_lane=300,
    )
    assert to_multiset(result_df) == to_multiset(reference_jaccard_groups(rows, 3, 0.6))


def test_pairs_sharing_multiple_join_keys_are_counted_once(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijkl", rng.randint(1, 12))))
        for doc_id in range(300)
    ]
    result_df = jaccard_groups(
        create_documents_df(spark, rows), 1, 0.7, shingles_per_lane=400
    )
    assert to_multiset(result_df) == to_multiset(reference_jaccard_groups(rows, 1, 0.7))


def test_pair_matches_at_threshold_but_not_below(spark):
    def make_text(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (1, make_text("a", 103)),
        (2, make_text("a", 88)),
        (3, make_text("b", 103)),
        (4, make_text("b", 87)),
    ]
    expected = [(1, 100, 1, 1), (2, 85, 1, 1), (3, 100, 3, 0), (4, 84, 4, 0)]
    assert to_multiset(
        jaccard_groups(create_documents_df(spark, rows), 4, 0.85)
    ) == to_multiset(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c = (
        " ".join(f"{prefix}{i}" for i in range(60)) for prefix in "abc"
    )
    expected_rows = [
        (2, text_a),
        (5, text_b),
        (5, "alone"),
        (None, text_c),
        (7, None),
        (8, None),
        (9, ""),
    ]
    duplicate_rows = [
        (3, text_a),
        (4, text_a + " more"),
        (2, text_a),
        (None, text_b),
        (None, text_c),
        (7, None),
    ]
    documents = create_documents_df(spark, duplicate_rows + expected_rows)
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        create_documents_df(spark, expected_rows)
    )


def test_avoids_shuffling_and_sorting_texts_without_duplicate_rows(spark):
    deduplicated_df = drop_near_duplicates(
        create_documents_df(
            spark, [(2, "the same"), (1, "The same"), (3, "another"), (None, None)]
        )
    )
    assert not any(
        operator in get_physical_plan(deduplicated_df)
        for operator in ("hashpartitioning", "Sort", "Window")
    )
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(1,), (3,), (None,)]
    )


def test_matches_brute_force_on_texts_with_shared_template(spark):
    template = generate_text(random.Random(2), 40)
    rows = [
        (i, " ".join([template, *(f"own{i}x{n}" for n in range(i % 8))]))
        for i in range(80)
    ]
    assert to_multiset(jaccard_groups(create_documents_df(spark, rows))) == to_multiset(
        reference_jaccard_groups(rows, 5, 0.8)
    )


def test_deduplicating_large_cluster_keeps_same_ids_as_brute_force(spark):
    rng = random.Random(3)
    base_texts = [generate_text(rng, 80) for _ in range(2)]
    rows = [
        (
            i,
            apply_random_edits(
                rng, base_texts[i % 8 == 0], rng.choice([1, 1, 1, 2, 3])
            ),
        )
        for i in range(400)
    ]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows), shingles_per_lane=600
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == {
        row[2] for row in reference_jaccard_groups(rows, 5, 0.8)
    }


def test_keeps_one_row_for_near_duplicates_with_same_id(spark):
    text = " ".join(f"a{i}" for i in range(60))
    assert (
        drop_near_duplicates(
            create_documents_df(spark, [(1, text), (1, text + " more")])
        ).count()
        == 1
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_corpus_without_words(spark, rows):
    assert to_multiset(jaccard_groups(create_documents_df(spark, rows))) == to_multiset(
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    )
