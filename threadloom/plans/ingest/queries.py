"""Ingest jobs that run on a data folder. Jobs that write start from a fresh warehouse."""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC, date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadloom.plans.ingest import audits, history, loader, weekly
from threadloom.plans.ingest.publish import compute_control_totals, publish
from threadloom.plans.ingest.selection import (
    get_listed_post_names,
    select_posts_in_ranges,
)
from threadloom.session import run_concurrently
from threadloom.sources.folder import DataFolder
from threadloom.sources.id_list import read_id_list, write_id_list
from threadloom.sources.records import COMMENTS, RECORD_TYPES, SUBMISSIONS, RecordType
from threadloom.storage.warehouse import Warehouse

# `load_fetches_and_dumps` loads the fetches made before this time, then backfills from the dumps.
BACKFILL_TIME = datetime(2024, 1, 16, tzinfo=UTC)


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the posts in the saved id list and return the post store."""
    data = DataFolder(spark, data_dir)
    warehouse = loader.seed_stores(Warehouse.fresh(spark), data, SUBMISSIONS)
    loader.load_posts(
        warehouse,
        data.fetches(SUBMISSIONS),
        get_listed_post_names(_save_and_read_id_list(data, warehouse)),
    )
    return warehouse.store(SUBMISSIONS).read()


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all comments on the listed posts and return the comment store."""
    data = DataFolder(spark, data_dir)
    warehouse = loader.seed_stores(Warehouse.fresh(spark), data, COMMENTS)
    post_names = get_listed_post_names(data.table("post_ids"))
    loader.load_comments(
        warehouse, data.fetches(SUBMISSIONS), data.fetches(COMMENTS), post_names
    )
    return warehouse.store(COMMENTS).read()


def ingest_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested date ranges and return both stores, with each row's source `fetch_id`."""
    data = DataFolder(spark, data_dir)
    warehouse = loader.seed_stores(Warehouse.fresh(spark), data)
    loader.load_requests(warehouse, data, data.table("ingest_requests"))

    def read_store(record_type: RecordType) -> DataFrame:
        columns = [
            "id",
            "community",
            "ups",
            f"{record_type.text_column} AS content",
            "fetch_id",
        ]
        return (
            warehouse.store(record_type)
            .read("fetch_id")
            .selectExpr(f"'{record_type.name}' AS table_name", *columns)
        )

    return reduce(DataFrame.unionByName, map(read_store, RECORD_TYPES))


def load_archive_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill posts from the JSON dumps and return the post store."""
    data = DataFolder(spark, data_dir)
    warehouse = loader.seed_stores(Warehouse.fresh(spark), data, SUBMISSIONS)
    loader.load_dump_lines(warehouse, SUBMISSIONS, data.table("archive_lines"))
    return warehouse.store(SUBMISSIONS).read()


def load_fetches_and_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the early fetches, backfill from the dumps, replay all fetches, and return both stores with row lineage.

    The stores are compacted before the replay. Replaying an already applied fetch doesn't undo the backfill.
    """
    data = DataFolder(spark, data_dir)
    warehouse = loader.seed_stores(Warehouse.fresh(spark), data)

    def load_and_read_store(record_type: RecordType) -> DataFrame:
        store = warehouse.store(record_type)
        fetches = data.fetches(record_type)
        loader.load_fetches(
            warehouse, record_type, fetches.filter(col("fetched_at") < BACKFILL_TIME)
        )
        loader.load_dump_lines(warehouse, record_type, data.table("archive_lines"))
        store.table.consolidate()
        loader.load_fetches(warehouse, record_type, fetches)
        columns = [
            "id",
            "community",
            "author",
            "ups",
            f"{record_type.text_column} AS content",
            "origin",
        ]
        return store.read("origin", "fetch_id", "line_id").selectExpr(
            f"'{record_type.name}' AS table_name",
            *columns,
            "IF(origin = 'fetch', fetch_id, line_id) AS origin_id",
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(load_and_read_store, r) for r in RECORD_TYPES)
        ),
    )


def publish_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw tables twice and return the control totals. The second publish overwrites the first."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    for _ in range(2):
        publish(
            warehouse,
            {record_type: data.raw(record_type) for record_type in RECORD_TYPES},
        )
    return compute_control_totals(warehouse)


def refresh_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals of two loader runs: one that only publishes, then one that refreshes first."""
    data = DataFolder(spark, data_dir)
    warehouse = loader.seed_stores(Warehouse.fresh(spark), data)
    reports = []
    for refresh in (False, True):
        loader.run_loader(warehouse, data, refresh)
        totals = compute_control_totals(warehouse).drop("first_created", "last_created")
        reports.append(totals.select(lit(refresh).alias("refreshed"), "*"))
    return reduce(DataFrame.unionByName, reports)


def resume_stopped_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery by interrupting and resuming a weekly backfill, and return its ledger.

    The interruption is the worst case: the second week is written to the store but not yet recorded in the ledger.
    """
    data = DataFolder(spark, data_dir)
    warehouse = loader.seed_stores(Warehouse.fresh(spark), data, COMMENTS)
    written_weeks = []

    def interrupt_on_second_week(week: date) -> None:
        written_weeks.append(week)
        if len(written_weeks) == 2:
            raise InterruptedError(f"stopped before recording {week}")

    with suppress(InterruptedError):
        weekly.load_weeks(
            warehouse,
            COMMENTS,
            data.fetches(COMMENTS),
            on_written=interrupt_on_second_week,
        )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    weekly.load_weeks(reopened_warehouse, COMMENTS, data.fetches(COMMENTS))
    return weekly.get_ledger_table(reopened_warehouse, COMMENTS).read()


def select_ids_by_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts selected by each load request."""
    data = DataFolder(spark, data_dir)
    return select_posts_in_ranges(
        data.table("ingest_requests"), data.fetches(SUBMISSIONS)
    )


def id_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed post was fetched and stored."""
    data = DataFolder(spark, data_dir)
    id_list = _save_and_read_id_list(data, Warehouse.fresh(spark))
    return audits.audit_id_list_coverage(
        id_list,
        data.fetches(SUBMISSIONS),
        data.fetches(COMMENTS),
        data.raw(SUBMISSIONS),
    )


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes from a dry-run upsert of the whole post fetch log."""
    data = DataFolder(spark, data_dir)
    return audits.preview_upsert(
        data.fetches(SUBMISSIONS), data.raw(SUBMISSIONS), SUBMISSIONS
    )


def store_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fetched value that violates a store constraint."""
    data = DataFolder(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        (audits.find_rule_violations(data.fetches(r), r) for r in RECORD_TYPES),
    )


def archive_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every dump line."""
    return audits.audit_dump_lines(DataFolder(spark, data_dir).table("archive_lines"))


def source_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by comparing the fields in the dumps with the declared fields."""
    return audits.detect_schema_drift(
        DataFolder(spark, data_dir).table("archive_lines")
    )


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored or fetched comments whose post or parent was neither stored nor fetched."""
    data = DataFolder(spark, data_dir)
    keys = ["name", "link_id", "parent_id"]
    posts = (
        data.raw(SUBMISSIONS)
        .select("name")
        .unionByName(data.fetches(SUBMISSIONS).select("name"))
    )
    return audits.find_orphan_comments(
        posts,
        data.raw(COMMENTS)
        .select(keys)
        .unionByName(data.fetches(COMMENTS).select(keys)),
    )


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incompletely stored threads, and save them as an id list for the next load."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    incomplete_threads = audits.find_posts_to_refetch(
        data.table("post_ids"), data.raw(SUBMISSIONS), data.raw(COMMENTS)
    )
    refetch_df = warehouse.model("refetch_list").replace(incomplete_threads)
    write_id_list(refetch_df, warehouse.path("id_list"))
    return refetch_df


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and age of each community's backlog of records that are fetched but not yet loaded."""
    data = DataFolder(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        (audits.audit_freshness(data.raw(r), data.fetches(r), r) for r in RECORD_TYPES),
    )


def submission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the version history of every post."""
    fetches = DataFolder(spark, data_dir).fetches(SUBMISSIONS)
    return (
        Warehouse.fresh(spark)
        .model("submission_history")
        .replace(history.versions(fetches))
    )


def _save_and_read_id_list(data: DataFolder, warehouse: Warehouse) -> DataFrame:
    """Save the folder's `post_ids` as an id list file so that the run is reproducible, then read it back."""
    write_id_list(data.table("post_ids"), warehouse.path("id_list"))
    return read_id_list(data.spark, warehouse.path("id_list"), multiline=True)
