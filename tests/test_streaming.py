"""Tests that streaming output is unaffected by batch boundaries, arrival order, duplicate deliveries and crashes."""

from __future__ import annotations

import shutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql
from threadloom.catalog import STREAM_JOBS
from threadloom.plain_sql import render_sql
from threadloom.sources.folder import DataFolder
from threadloom.storage.tables import Table
from threadloom.storage.warehouse import Warehouse
from threadloom.streaming.runner import StreamJob

# Maps each streaming source table to the column that orders its rows.
STREAM_KEY_COLUMNS = {
    "submission_fetches": "fetch_id",
    "comment_fetches": "fetch_id",
    "archive_lines": "line_id",
}


def write_landing_batch(
    tables: dict[str, pa.Table], folder: Path, batch_index: int
) -> None:
    """Write one third of each stream to the landing folder, overlapping the next batch to create duplicates."""
    for name, sequence_column in STREAM_KEY_COLUMNS.items():
        batch_size = len(tables[name]) // 3 + 1
        (folder / f"{name}.parquet").mkdir(exist_ok=True)
        batch = (
            tables[name]
            .sort_by(sequence_column)
            .slice(batch_index * batch_size, batch_size + 10)
        )
        pq.write_table(batch, folder / f"{name}.parquet" / f"{batch_index}.parquet")


class CrashingWarehouse(Warehouse):
    """Warehouse that raises after any upsert, leaving a multi-table batch partially written."""

    def table(self, *args, **kwargs) -> Table:
        table = super().table(*args, **kwargs)
        table.upsert = crash_after_write(partial(Table.upsert, table))
        return table


def crash_after_write(write_fn: Callable) -> Callable:
    def write_and_crash(*args, **kwargs) -> None:
        write_fn(*args, **kwargs)
        raise RuntimeError("lost before the checkpoint")

    return write_and_crash


def run_with_crashes(
    spark, make_job, tables: dict[str, pa.Table], folder: Path
) -> pa.Table:
    """Run a job over three out-of-order batches with injected crashes and return its final table.

    The middle batch arrives first. The job then crashes partway through writing the oldest batch,
    and again after fully writing the newest.
    """
    root = Warehouse.fresh(spark).root

    def restart_job(warehouse_cls: type[Warehouse] = Warehouse) -> StreamJob:
        return make_job(warehouse_cls(spark, root), DataFolder(spark, str(folder)))

    def assert_crashes(job: StreamJob) -> None:
        with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
            job.catch_up()

    write_landing_batch(tables, folder, 1)
    restart_job().catch_up()
    write_landing_batch(tables, folder, 0)
    assert_crashes(restart_job(CrashingWarehouse))
    restart_job().catch_up()
    write_landing_batch(tables, folder, 2)
    job = restart_job()
    assert_crashes(replace(job, write_batch=crash_after_write(job.write_batch)))
    return restart_job().catch_up().toArrow()


@pytest.fixture(scope="module")
def results(request, spark, odd_tables, odd_dir, tmp_path_factory):
    """Run the selected jobs concurrently in separate folders and yield futures of their final tables by job name."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    ignore_streams = shutil.ignore_patterns(
        *(f"{name}.parquet" for name in STREAM_KEY_COLUMNS)
    )
    folders = {
        name: shutil.copytree(
            odd_dir, tmp_path_factory.mktemp(name) / "data", ignore=ignore_streams
        )
        for name in job_names
    }
    pool = ThreadPoolExecutor(max_workers=8)
    yield {
        name: pool.submit(
            run_with_crashes, spark, STREAM_JOBS[name], odd_tables, folders[name]
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_job_matches_batch_result_after_crash_recovery(results, odd_dir, name):
    assert_matches_sql(results[name].result(), render_sql(f"stream_{name}"), odd_dir)
