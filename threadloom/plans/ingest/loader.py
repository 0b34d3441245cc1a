"""Validate incoming records, quarantine the rejected ones and upsert the rest.

Every step is idempotent. Records that are already stored or quarantined are identified by their
fetch or line id, so a failed load can always be recovered by rerunning it.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from threadloom.operators.joins import lookup_join
from threadloom.operators.sizes import materialize_unless_small, repartition_small_input
from threadloom.plans.ingest.publish import publish_stores
from threadloom.plans.ingest.selection import (
    get_listed_post_names,
    get_requested_post_names,
    build_load_request,
)
from threadloom.session import run_concurrently
from threadloom.sources.archive import (
    get_accepted_lines,
    get_rejected_lines,
    parse_and_validate_lines,
)
from threadloom.sources.fetches import (
    get_accepted_fetches,
    is_valid_fetch,
    get_rejected_fetches,
)
from threadloom.sources.folder import DataFolder
from threadloom.sources.records import COMMENTS, RECORD_TYPES, SUBMISSIONS, RecordType
from threadloom.storage.scratch import materialize, scratch_scope
from threadloom.storage.warehouse import Warehouse


def seed_stores(
    warehouse: Warehouse, data_folder: DataFolder, *record_types: RecordType
) -> Warehouse:
    """Create any missing stores for `record_types` (default: both), seeded from raw tables where available."""

    def seed_store(record: RecordType) -> None:
        warehouse.store(record).create(
            data_folder.raw(record) if data_folder.has(f"raw_{record.name}") else None
        )

    run_concurrently(
        warehouse.spark,
        *(partial(seed_store, record) for record in record_types or RECORD_TYPES),
    )
    return warehouse


def load_fetches(
    warehouse: Warehouse,
    record: RecordType,
    fetches: DataFrame,
    label: str | None = None,
) -> None:
    """Upsert each id's latest valid fetch as a full row, and quarantine rejected fetches."""
    _upsert_records(
        warehouse,
        record,
        "fetch_id",
        get_accepted_fetches(fetches, record),
        get_rejected_fetches(fetches, record),
        label,
    )


def load_dump_lines(warehouse: Warehouse, record: RecordType, lines: DataFrame) -> None:
    """Upsert each id's latest valid dump line, and quarantine rejected lines with their raw text."""
    with scratch_scope():
        validated_lines = materialize(
            parse_and_validate_lines(repartition_small_input(lines, "line_id"), record),
            warehouse.spark,
        )
        _upsert_records(
            warehouse,
            record,
            "line_id",
            get_accepted_lines(validated_lines, record),
            get_rejected_lines(validated_lines),
        )


def load_posts(
    warehouse: Warehouse, post_fetches: DataFrame, post_names: DataFrame
) -> None:
    """Load the posts in `post_names`. Names with no matching fetch are ignored."""
    load_fetches(
        warehouse,
        SUBMISSIONS,
        lookup_join(post_fetches, post_names, "name", "left_semi", reused=True),
    )


def load_comments(
    warehouse: Warehouse,
    post_fetches: DataFrame,
    comment_fetches: DataFrame,
    post_names: DataFrame,
) -> None:
    """Load comments at any depth for the posts in `post_names`. Comments on rejected posts are skipped."""
    valid_post_names = lookup_join(
        post_fetches.filter(is_valid_fetch(SUBMISSIONS)).select("name"),
        post_names,
        "name",
        "left_semi",
    )
    matching_fetches = lookup_join(
        comment_fetches,
        materialize_unless_small(valid_post_names.toDF("link_id")),
        "link_id",
        "left_semi",
        reused=True,
    )
    load_fetches(warehouse, COMMENTS, matching_fetches)


def load_threads(
    warehouse: Warehouse, data_folder: DataFolder, post_names: DataFrame
) -> None:
    """Load the named posts and then their comments, so that no reader sees a comment without its post."""
    post_fetches = data_folder.fetches(SUBMISSIONS)
    load_posts(warehouse, post_fetches, post_names)
    load_comments(warehouse, post_fetches, data_folder.fetches(COMMENTS), post_names)


def load_requests(
    warehouse: Warehouse, data_folder: DataFolder, requests: DataFrame
) -> None:
    """Load the threads of all requested communities and date ranges in one pass."""
    load_threads(
        warehouse,
        data_folder,
        get_requested_post_names(requests, data_folder.fetches(SUBMISSIONS)),
    )


def load_date_range(
    warehouse: Warehouse,
    data_folder: DataFolder,
    community: str,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
) -> None:
    """Load a community's threads created between two yyyy-MM-dd dates (default: the last 365 days)."""
    load_requests(
        warehouse,
        data_folder,
        build_load_request(warehouse.spark, community, start_date, end_date),
    )


def run_loader(
    warehouse: Warehouse,
    data_folder: DataFolder,
    refresh: bool = False,
    id_list: DataFrame | None = None,
) -> None:
    """Publish both stores. If `refresh` is set, first load the threads in `id_list` (default: the `post_ids` table)."""
    if refresh:
        load_threads(
            warehouse,
            data_folder,
            get_listed_post_names(
                data_folder.table("post_ids") if id_list is None else id_list
            ),
        )
    publish_stores(warehouse)


def _upsert_records(
    warehouse: Warehouse,
    record: RecordType,
    source_id_col: str,
    accepted: DataFrame,
    rejected: DataFrame,
    label: str | None = None,
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(record).upsert(accepted, source_id_col, label),
        lambda: warehouse.rejected(record, source_id_col).upsert(
            rejected, unless="true"
        ),
    )
