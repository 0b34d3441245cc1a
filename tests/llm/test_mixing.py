"""Test proportionate-fair mixing: every output prefix is within one block of the target mixture."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import to_multiset, with_conflicting_columns
from threadloom.llm import mixing
from threadloom.llm.mixing import (
    Mixture,
    build_capped_mixture,
    earliest_deadline_first,
    mix_sources,
    schedule_sources,
)


def create_source_documents_df(spark, source_counts: dict):
    sources = Counter(source_counts).elements()
    rows = [
        (i if i % 50 else None, None if i % 7 else "text " * i, source)
        for i, source in enumerate(sources)
    ]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(parts=st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_target(parts):
    period, block_counts = sum(parts), Counter()
    for n_slots, scheduled_source in enumerate(
        earliest_deadline_first(parts)[0], start=1
    ):
        block_counts[scheduled_source] += 1
        assert all(
            abs(block_counts[source] * period - weight * n_slots) < period
            for source, weight in enumerate(parts)
        )


def test_schedule_matches_hand_computed_period():
    assert earliest_deadline_first([3, 2, 1]) == (
        [0, 1, 0, 1, 0, 2],
        [0, 0, 1, 1, 2, 0],
    )


def test_blocks_are_scheduled_within_windows_until_first_source_is_exhausted(at_scale):
    weights = {"web": 0.5, "books": 0.3, None: 0.2, "spam": 0}
    documents = create_source_documents_df(
        at_scale, {"web": 900, "books": 120, None: 200, "spam": 30, "unlisted": 5}
    )
    rows = schedule_sources(documents, Mixture(weights), block_documents=4).collect()
    assert to_multiset(row.document for row in rows) == to_multiset(documents)
    scheduled_rows = [row for row in rows if row.slot is not None]
    assert len({row.position for row in scheduled_rows}) == len(scheduled_rows) == 1_220
    assert all(
        row.release <= row.slot < row.deadline
        and row.weight == weights[row.document.source]
        for row in scheduled_rows
    )
    blocks = sorted({(row.slot, row.document.source) for row in rows if row.selected})
    block_counts = Counter()
    assert [slot for slot, _ in blocks] == list(range(101))
    for slot, source in blocks:
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )
    assert block_counts["books"] == 30


def test_mixing_preserves_columns_and_is_independent_of_partitioning(spark):
    documents = create_source_documents_df(spark, {"a": 40, "b": 9}).filter(
        "doc_id IS NOT NULL"
    )
    single_partition_df, multi_partition_df = (
        mix_sources(documents.repartition(n), Mixture({"a": 2, "b": 1}), 1)
        for n in (1, 5)
    )
    assert (
        single_partition_df.columns == documents.columns
        and single_partition_df.collect() == multi_partition_df.collect()
    )
    assert (
        "".join(row.source for row in single_partition_df.collect()) == "aab" * 9 + "aa"
    )


def test_duplicate_rows_are_scheduled_individually(spark):
    documents = spark.createDataFrame(
        [(1, "a")] * 6 + [(2, "b")] * 3, "doc_id long, source string"
    )
    assert (
        "".join(
            row.source
            for row in mix_sources(documents, Mixture({"a": 2, "b": 1}), 1).collect()
        )
        == "aab" * 3
    )


@pytest.mark.parametrize("resolution", [mixing.RESOLUTION, 200])
def test_downsamples_only_dominant_source(spark, monkeypatch, resolution):
    monkeypatch.setattr(mixing, "RESOLUTION", resolution)
    documents = create_source_documents_df(
        spark, {"hot": 700, "a": 199, "b": 100, None: 1}
    )
    mixed_df = mix_sources(
        documents,
        build_capped_mixture(documents, 0.3, block_documents=1),
        block_documents=1,
    )
    assert Counter(row.source for row in mixed_df.collect()) == {
        "hot": 300,
        "a": 199,
        "b": 100,
        None: 1,
    }


def test_positions_follow_write_order_when_scan_reads_largest_file_first(
    spark, tmp_path
):
    documents = with_conflicting_columns(
        spark.range(0, 60, 1, 6).selectExpr(
            "id AS doc_id", "repeat(uuid(), id * id) AS text"
        )
    )
    documents.selectExpr("*", "1 AS _metadata", "2 AS file").write.parquet(
        path := str(tmp_path / "mixed")
    )
    reloaded_df = spark.read.parquet(path)
    assert [row.doc_id for row in reloaded_df.collect()] != list(range(60))
    for df in (reloaded_df, documents):
        result_df = mixing.recover_positions(df).select("document.doc_id", "position")
        assert to_multiset(result_df) == to_multiset((i, i) for i in range(60))


def test_handles_empty_table_and_rejects_unschedulable_weights(spark):
    documents = create_source_documents_df(spark, {})
    assert mix_sources(documents, build_capped_mixture(documents)).count() == 0
    assert mix_sources(documents, Mixture({"a": 1})).count() == 0
    with pytest.raises(ValueError, match="round the weights"):
        schedule_sources(documents, Mixture({"a": 2**0.5, "b": 1}))
