"""Use scan metrics to verify that a small batch reads a fraction of a large table, even if it contains an old ID."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    FETCH_TIME,
    create_arrow_table,
    make_comment,
    make_fetch,
    get_physical_plan,
    post,
    scanned_rows,
)
from threadloom.functions.text import REMOVED
from threadloom.plans.ingest import loader, weekly
from threadloom.plans.models.incremental import update_tfidf
from threadloom.sources.archive import ARCHIVE_SCHEMA
from threadloom.sources.fetches import build_fetch_schema
from threadloom.sources.folder import DataFolder
from threadloom.sources.records import COMMENTS, SUBMISSIONS
from threadloom.storage import tables
from threadloom.storage.warehouse import Warehouse
from threadloom.streaming import jobs

N_RECORDS = 12_000

# Oldest first. Half have seven characters and half eight, so the newest sort in the middle lexicographically.
IDS = [
    np.base_repr(36**7 + 97 * (n - N_RECORDS // 2), 36).lower()
    for n in range(N_RECORDS + 2)
]
STORED = IDS[:N_RECORDS]
BATCH = [IDS[100], IDS[N_RECORDS // 2 + 100], *IDS[N_RECORDS:]]


def write_landing_files(folder: Path, ids: list[str], week: int) -> None:
    """Write a post fetch, a comment fetch and a dump line for each ID to the landing folder."""
    fetch_time = FETCH_TIME + timedelta(weeks=week)
    indexed_ids = list(enumerate(ids, week * len(IDS)))
    timestamps = {"fetched_at": fetch_time, "created_utc": int(fetch_time.timestamp())}
    line_template = (
        '{{"id": "{0}", "name": "t1_{0}", "link_id": "t3_{0}", "parent_id": "t3_{0}"}}'
    )
    files = {
        "submission_fetches": (
            build_fetch_schema(SUBMISSIONS),
            [make_fetch(n, post(i), **timestamps) for n, i in indexed_ids],
        ),
        "comment_fetches": (
            build_fetch_schema(COMMENTS),
            [
                make_fetch(n, make_comment(i, i, REMOVED), **timestamps)
                for n, i in indexed_ids
            ],
        ),
        "archive_lines": (
            ARCHIVE_SCHEMA,
            [(n, "comment", "main", line_template.format(i)) for n, i in indexed_ids],
        ),
    }
    for name, (schema, rows) in files.items():
        (folder / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(schema, rows),
            folder / f"{name}.parquet" / f"{week}.parquet",
        )


@pytest.fixture
def folder(tmp_path) -> Path:
    pq.write_table(
        create_arrow_table(SUBMISSIONS.schema, map(post, STORED)),
        tmp_path / "raw_submissions.parquet",
    )
    comments = [make_comment(i, i, "word " * 31) for i in STORED]
    pq.write_table(
        create_arrow_table(COMMENTS.schema, comments), tmp_path / "raw_comments.parquet"
    )
    return tmp_path


@pytest.fixture
def warehouse(at_scale, monkeypatch) -> Warehouse:
    monkeypatch.setattr(tables, "MIN_PRUNED_BYTES", 0)
    return Warehouse.fresh(at_scale)


@pytest.mark.parametrize(
    "job, key",
    [
        (jobs.upsert_submissions, "id"),
        (jobs.archive_comments, "id"),
        (jobs.comment_removals, "id"),
        (jobs.comments_with_posts, "submission_id"),
        (jobs.thread_bursts, "submission_id"),
    ],
)
def test_streaming_micro_batch_prunes_scans(warehouse, folder, job, key):
    write_landing_files(folder, STORED, week=0)
    job(warehouse, DataFolder(warehouse.spark, str(folder))).catch_up()
    write_landing_files(folder, BATCH, week=1)
    with scanned_rows(warehouse.spark, key) as row_counts:
        job(
            warehouse, DataFolder(warehouse.spark, str(folder))
        ).start().awaitTermination()
    assert 0 < max(row_counts) < N_RECORDS / 4


def test_subsequent_backfill_week_prunes_scans(warehouse, folder):
    def backfill(week: int) -> None:
        write_landing_files(folder, BATCH, week)
        data = DataFolder(warehouse.spark, str(folder))
        weekly.load_weeks(
            loader.seed_stores(warehouse, data, COMMENTS),
            COMMENTS,
            data.fetches(COMMENTS),
        )

    backfill(0)
    with scanned_rows(warehouse.spark, "id") as row_counts:
        backfill(1)
    assert 0 < max(row_counts) < N_RECORDS / 10
    assert {
        row.store_rows
        for row in weekly.get_ledger_table(warehouse, COMMENTS).read().collect()
    } == {len(IDS)}


def test_tfidf_update_prunes_scans_and_store_read_avoids_full_shuffle(
    warehouse, folder
):
    write_landing_files(folder, BATCH, week=0)
    data = DataFolder(warehouse.spark, str(folder))
    update_tfidf(loader.seed_stores(warehouse, data))
    loader.load_fetches(warehouse, COMMENTS, data.fetches(COMMENTS))
    with scanned_rows(warehouse.spark, "body") as row_counts:
        assert update_tfidf(warehouse).count() == N_RECORDS - 2
    assert row_counts == [len(BATCH)]

    store = warehouse.store(COMMENTS)
    assert store.read().count() == len(IDS)
    plan_above_join, plan_below_join = get_physical_plan(store.read()).split("Join", 1)
    assert (
        "Exchange" not in plan_above_join
        and plan_above_join.count("FileScan") == 2
        and BATCH[0] in plan_below_join
    )

    store.table.consolidate()
    files = sorted(Path(store.table.latest().path).glob("*.parquet"))
    assert len(files) > 1 and [
        i for file in files for i in pq.read_table(file)["id"].to_pylist()
    ] == sorted(IDS)
