"""Backfill a fetch log in weekly batches, checkpointing progress in a ledger so that an interrupted run can resume."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from threadloom.functions.dates import SECONDS_PER_DAY, truncate_to_utc_week
from threadloom.plans.ingest.loader import load_fetches
from threadloom.session import run_concurrently
from threadloom.sources.fetches import is_valid_fetch
from threadloom.sources.records import RecordType
from threadloom.storage.stores import Store
from threadloom.storage.tables import Table
from threadloom.storage.warehouse import Warehouse

LEDGER_METRICS = ("n_fetches", "n_rejected", "n_inserted", "n_replaced", "store_rows")
LEDGER_SCHEMA = ", ".join(
    ["week_start date", *(f"{name} bigint" for name in LEDGER_METRICS)]
)


def get_ledger_table(warehouse: Warehouse, record_type: RecordType) -> Table:
    """Return the ledger table, which has one row per completed week."""
    return warehouse.table(
        f"stores/{record_type.name}_ledger", key=["week_start"], schema=LEDGER_SCHEMA
    )


def load_weeks(
    warehouse: Warehouse,
    record_type: RecordType,
    fetches: DataFrame,
    before: date | None = None,
    on_written: Callable[[date], None] | None = None,
) -> None:
    """Load each UTC week of `fetched_at` that is missing from the ledger, oldest first, and record it there.

    If a run is interrupted between writing a week and recording it, the next run has nothing new to
    write for that week, and computes its metrics against the store version that preceded the write.

    A recorded week is never reprocessed, so pass the current Monday as `before` while the log is
    still growing. `on_written` is called between the store write and the ledger update.
    """
    store = warehouse.store(record_type)
    ledger = get_ledger_table(warehouse, record_type)
    store.create()
    weeks = fetches.select(
        truncate_to_utc_week(col("fetched_at")).alias("week_start")
    ).distinct()
    # Safe to collect: one row per calendar week, regardless of the size of the log.
    pending_weeks = sorted(
        row.week_start
        for row in weeks.join(ledger.read(), "week_start", "left_anti").collect()
    )
    for week in pending_weeks:
        if before is not None and week >= before:
            break
        batch = _filter_by_fetch_week(fetches, week)
        label = f"week-{week.isoformat()}"
        version = _get_version_before(store, label)
        load_batch = partial(load_fetches, warehouse, record_type, batch, label)
        compute_metrics = partial(
            _compute_ledger_metrics,
            batch,
            store,
            version,
            _get_row_count_at_version(store, version, ledger),
        )
        _, metrics = run_concurrently(warehouse.spark, load_batch, compute_metrics)
        if on_written:
            on_written(week)
        values = [lit(week), *(lit(metric).cast("long") for metric in metrics)]
        entry = (
            warehouse.spark.range(1, numPartitions=1)
            .select(*values)
            .toDF("week_start", *LEDGER_METRICS)
        )
        ledger.upsert(entry, label=f"store{store.version()}-rows{metrics[-1]}")


def _filter_by_fetch_week(fetches: DataFrame, week: date) -> DataFrame:
    """Filter fetches to one week, using a plain range predicate so that Parquet pushdown skips other weeks' files."""
    start = (week - date(1970, 1, 1)).days * SECONDS_PER_DAY
    end = start + 7 * SECONDS_PER_DAY
    return fetches.filter(
        f"fetched_at >= timestamp_seconds({start}) AND fetched_at < timestamp_seconds({end})"
    )


def _get_version_before(store: Store, label: str) -> int:
    matching_versions = [
        version.number for version in store.table.versions() if version.label == label
    ]
    return matching_versions[0] - 1 if matching_versions else store.version()


def _get_row_count_at_version(store: Store, version: int, ledger: Table) -> int:
    """Return the store's row count at `version`, reusing the count in the ledger label unless another load has run since."""
    cached_version, _, cached_count = (ledger.label() or "").partition("-rows")
    return (
        int(cached_count)
        if cached_version == f"store{version}"
        else store.read(as_of=version).count()
    )


def _compute_ledger_metrics(
    batch: DataFrame, store: Store, version: int, n_stored: int
) -> list[int]:
    """Compute the `LEDGER_METRICS` for loading the batch on top of `version`. A null id marks a rejected fetch."""
    fetches = batch.select(
        "fetch_id", when(is_valid_fetch(store.record), col("id")).alias("id")
    )
    batch_counts = fetches.selectExpr(
        "count(DISTINCT fetch_id)",
        "count(DISTINCT IF(id IS NULL, fetch_id, NULL))",
        "count(DISTINCT id)",
    )
    existing_rows = store.table.read(version, matching=fetches.select("id").distinct())
    (n_fetches, n_rejected, n_accepted), n_replaced = run_concurrently(
        batch.sparkSession, batch_counts.first, existing_rows.count
    )
    return [
        n_fetches,
        n_rejected,
        n_accepted - n_replaced,
        n_replaced,
        n_stored + n_accepted - n_replaced,
    ]
