"""Tests comparing passage deduplication with a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    generate_edge_case_documents,
    reference_remove_repeats,
)
from threadloom.llm.suffix_dedup import (
    remove_repeats,
    find_tied_suffixes,
    deduplicate_passages,
)


def collect_dedup_results(spark, rows, *dedup_args) -> Counter:
    results = remove_repeats(create_documents_df(spark, rows), *dedup_args).collect()
    return to_multiset(
        (row.document.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in results
    )


@pytest.mark.parametrize("window", [100, 24, 7, 1])
def test_spans_and_retained_bytes_match_reference(spark, window):
    rows = [row for row in generate_edge_case_documents(window) if row[0] is not None]
    rows = list({doc_id: (doc_id, text) for doc_id, text in rows}.values())
    assert collect_dedup_results(spark, rows, window) == to_multiset(
        reference_remove_repeats(rows, window)
    )


def test_handles_edge_case_ids_small_chunks_and_skewed_anchors_and_texts(at_scale):
    rows = generate_edge_case_documents()
    assert collect_dedup_results(at_scale, rows, 100, 3_000, 4) == to_multiset(
        reference_remove_repeats(rows, 100)
    )


def test_handles_windows_with_long_common_prefixes(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, "".join(rng.choices("ab", [30, 1], k=rng.randint(0, 400))))
        for doc_id in range(60)
    ]
    assert collect_dedup_results(spark, rows, 100) == to_multiset(
        reference_remove_repeats(rows, 100)
    )


def test_windows_overlap_but_do_not_cross_document_boundaries(spark):
    rows = [(1, "abc"), (2, "def"), (3, "bcde"), (4, "xxxxxx"), (5, "-bcde+bcd")]
    expected = [
        (1, (), b"abc"),
        (2, (), b"def"),
        (3, (), b"bcde"),
        (4, ((1, 6),), b"x"),
        (5, ((1, 5),), b"-+bcd"),
    ]
    assert collect_dedup_results(spark, rows, 4) == to_multiset(expected)


def test_duplicate_ids_retain_shared_passage_exactly_once(spark):
    retained_texts = sorted(
        retained_bytes
        for _, _, retained_bytes in collect_dedup_results(
            spark, [(1, "passage+"), (1, "passage-")], 7
        )
    )
    assert retained_texts in ([b"+", b"passage-"], [b"-", b"passage+"])


def test_dedup_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    rows = [
        (1, "ĩabcdefgé"),
        (2, "1éabcdefgè2"),
        (3, "abcdefg"),
        (4, None),
        (5, ""),
        (6, "🙂abcdefg🙂"),
    ]
    documents_df = create_documents_df(spark, rows)
    deduplicated_df = deduplicate_passages(documents_df, 7)
    assert deduplicated_df.columns == documents_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        create_documents_df(
            spark, [rows[0], (2, "12"), (4, None), (5, ""), (6, "🙂🙂")]
        )
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_corpus_without_full_windows(spark, rows):
    assert collect_dedup_results(spark, rows) == to_multiset(
        reference_remove_repeats(rows, 100)
    )


def test_radix_sort_returns_tied_suffixes_in_order():
    data = bytes(random.Random(0).choices(b"ab", [6, 1], k=2_000))
    depth = 19
    offsets = np.arange(len(data) - depth + 1)
    tied_offsets, is_group_start = find_tied_suffixes(
        np.frombuffer(data, np.uint8), offsets, np.zeros_like(offsets), depth
    )
    counts = Counter(data[offset : offset + depth] for offset in offsets)
    assert [data[offset : offset + depth] for offset in tied_offsets] == sorted(
        w for w in counts.elements() if counts[w] > 1
    )
    assert is_group_start.sum() == sum(count > 1 for count in counts.values())
