"""Tests for loader guarantees: idempotency, retention of rejected records, and failure recovery."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import (
    FETCH_TIME,
    make_comment,
    make_fetch,
    create_fetch_log_df,
    post,
    create_comments_df,
    create_posts_df,
    table,
    collect_sorted_tuples,
)
from threadloom.plans.ingest import audits, loader, weekly
from threadloom.plans.ingest.selection import (
    get_listed_post_names,
    resolve_request_ranges,
    build_load_request,
)
from threadloom.sources.archive import ARCHIVE_SCHEMA, parse_and_validate_lines
from threadloom.sources.folder import DataFolder
from threadloom.sources.id_list import read_id_list, write_id_list
from threadloom.sources.records import COMMENTS, RECORD_TYPES, SUBMISSIONS
from threadloom.storage import tables
from threadloom.storage.warehouse import Warehouse


def get_table_versions(warehouse: Warehouse) -> list:
    store_versions = [
        warehouse.store(record_type).table.versions() for record_type in RECORD_TYPES
    ]
    return store_versions + [
        warehouse.rejected(record_type, "fetch_id").versions()
        for record_type in RECORD_TYPES
    ]


def test_numeric_looking_ids_are_read_as_strings(spark, tmp_path):
    (tmp_path / "ids.csv").write_text("0012\n1e5\nnull\n\n0012\n")
    ids_df = read_id_list(spark, str(tmp_path / "ids.csv"))
    assert collect_sorted_tuples(get_listed_post_names(ids_df)) == [
        ("t3_0012",),
        ("t3_0012",),
        ("t3_1e5",),
        ("t3_null",),
    ]


def test_id_list_round_trips_special_characters(spark, tmp_path):
    ids = [("",), (" a ",), ("#b",), ("c,d",), ('"e"',), ("f\ng",), ("h\\",), ("ü",)]
    write_id_list(
        table(spark, "post_id string", [*ids, (None,)]), str(tmp_path / "ids")
    )
    assert collect_sorted_tuples(
        read_id_list(spark, str(tmp_path / "ids"), multiline=True)
    ) == sorted(ids)


def test_load_request_defaults_to_last_365_days(spark):
    ranges_df = resolve_request_ranges(
        build_load_request(spark, "main", today=date(2024, 3, 1))
    )
    assert collect_sorted_tuples(ranges_df, "range_start", "range_end") == [
        (date(2023, 3, 2), date(2024, 3, 1))
    ]


def test_upserts_latest_valid_fetch_and_records_rejection_reasons(spark, warehouse):
    store = warehouse.store(SUBMISSIONS)
    store.create(
        create_posts_df(spark, post("a", title="old"), post("b", title="kept"))
    )
    invalid_fetch = make_fetch(3, post("a"), ups=40_000, name=None)
    fetches = [
        make_fetch(1, post("a")),
        make_fetch(2, post("a"), title=None, author={"name": "ann"}),
        invalid_fetch,
        invalid_fetch,
    ]
    loader.load_fetches(
        warehouse, SUBMISSIONS, create_fetch_log_df(spark, SUBMISSIONS, *fetches)
    )
    loader.load_fetches(
        warehouse,
        SUBMISSIONS,
        create_fetch_log_df(spark, SUBMISSIONS, make_fetch(0, post("a", title="late"))),
    )
    assert collect_sorted_tuples(store.read(), "id", "title", "author") == [
        ("a", None, "ann"),
        ("b", "kept", None),
    ]
    rejected_df = warehouse.rejected(SUBMISSIONS, "fetch_id").read()
    assert collect_sorted_tuples(rejected_df, "fetch_id", "ups", "reason") == [
        (3, 40_000, "name: not_null; ups: range")
    ]


def test_skips_comments_on_rejected_or_unlisted_posts(spark, warehouse):
    posts_df = create_fetch_log_df(
        spark,
        SUBMISSIONS,
        make_fetch(1, post("a")),
        make_fetch(2, post("b", ups=-40_000)),
        make_fetch(3, post("c")),
    )
    comments_df = create_fetch_log_df(
        spark,
        COMMENTS,
        *(
            make_fetch(n, make_comment(f"on_{post_id}", post_id))
            for n, post_id in enumerate("abc")
        ),
    )
    loader.load_comments(
        warehouse,
        posts_df,
        comments_df,
        table(spark, "name string", [("t3_a",), ("t3_b",)]),
    )
    assert collect_sorted_tuples(warehouse.store(COMMENTS).read(), "id") == [("on_a",)]


def test_dump_lines_are_cleaned_or_rejected_with_raw_payload(spark, warehouse):
    # Synthetic payloads; the last three are intentionally invalid.
    payloads = [
        '{"id": "a", "name": "t3_a", "author": {"name": "ann"}, "title": "", "url": [], "ups": 12.0, "extra": 1}',
        '{"id": "b", "name": "t3_b", "title": 7, "ups": 40000}',
        '{"id": {}, "name": "t3_c"}',
        '{"id": "d", "na',
    ]
    lines_df = table(
        spark,
        ARCHIVE_SCHEMA,
        [(n, "submission", "main", payload) for n, payload in enumerate(payloads)],
    )
    loader.load_dump_lines(warehouse, SUBMISSIONS, lines_df)
    assert collect_sorted_tuples(
        warehouse.store(SUBMISSIONS).read(), "author", "title", "url", "ups"
    ) == [("ann", "", None, 12)]
    reasons = ["bad_value: title, ups", "missing_required: id", "not_object"]
    rejected_df = warehouse.rejected(SUBMISSIONS, "line_id").read()
    assert collect_sorted_tuples(rejected_df, "reason", "payload") == list(
        zip(reasons, payloads[1:])
    )


def test_repeated_load_writes_no_new_versions(spark, warehouse, odd_dir):
    data = DataFolder(spark, odd_dir)
    loader.seed_stores(warehouse, data)
    loader.load_date_range(warehouse, data, "main", "2023-01-01", "2024-01-01")
    first_load_versions = get_table_versions(warehouse)
    assert [len(versions) for versions in first_load_versions] == [2, 2, 1, 1]
    loader.load_date_range(
        Warehouse(spark, warehouse.root), data, "main", "2023-01-01", "2024-01-01"
    )
    assert get_table_versions(warehouse) == first_load_versions


def test_publishing_without_refresh_reads_no_fetches(
    spark, warehouse, odd_dir, tmp_path
):
    data = DataFolder(spark, odd_dir)
    loader.run_loader(
        loader.seed_stores(warehouse, data), DataFolder(spark, str(tmp_path))
    )
    for record_type in RECORD_TYPES:
        published_df = warehouse.published(record_type).read()
        assert published_df.dtypes == data.raw(
            record_type
        ).dtypes and collect_sorted_tuples(published_df) == collect_sorted_tuples(
            data.raw(record_type)
        )


def test_resumed_backfill_matches_full_load(spark, warehouse, odd_dir):
    fetches_df = DataFolder(spark, odd_dir).fetches(COMMENTS)
    loaded_weeks = []

    def fail_on_second_write(week: date) -> None:
        loaded_weeks.append(week.day)
        if len(loaded_weeks) == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        weekly.load_weeks(
            warehouse, COMMENTS, fetches_df, on_written=fail_on_second_write
        )
    weekly.load_weeks(
        Warehouse(spark, warehouse.root),
        COMMENTS,
        fetches_df,
        on_written=fail_on_second_write,
    )
    assert loaded_weeks == [1, 8, 8, 15]
    full_load_warehouse = Warehouse.fresh(spark)
    loader.load_fetches(full_load_warehouse, COMMENTS, fetches_df)
    assert collect_sorted_tuples(
        warehouse.store(COMMENTS).read()
    ) == collect_sorted_tuples(full_load_warehouse.store(COMMENTS).read())
    rejected_ids = [
        collect_sorted_tuples(wh.rejected(COMMENTS, "fetch_id").read(), "fetch_id")
        for wh in (warehouse, full_load_warehouse)
    ]
    assert rejected_ids[0] == rejected_ids[1] != []


def test_backfill_skips_incomplete_weeks(spark, warehouse):
    fetches_df = create_fetch_log_df(
        spark, COMMENTS, make_fetch(1, make_comment("c", "a"))
    )
    weekly.load_weeks(warehouse, COMMENTS, fetches_df, before=date(2024, 1, 1))
    assert (
        weekly.get_ledger_table(warehouse, COMMENTS).read().isEmpty()
        and warehouse.store(COMMENTS).read().isEmpty()
    )


@pytest.mark.parametrize(
    "max_folders, rewrite_share",
    [(16, 0), (2, 0), (2, 1_000)],
    ids=["never", "full", "merged"],
)
def test_stale_fetch_does_not_overwrite_dump_line_regardless_of_compaction(
    spark, warehouse, monkeypatch, max_folders, rewrite_share
):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", max_folders)
    monkeypatch.setattr(tables, "REWRITE_SHARE", rewrite_share)
    line_df = table(
        spark,
        ARCHIVE_SCHEMA,
        [(7, "submission", "main", '{"id": "a", "name": "t3_a", "title": "dump"}')],
    )

    def load_fetch_then_dump(fetch_id: int) -> list[tuple]:
        loader.load_fetches(
            warehouse,
            SUBMISSIONS,
            create_fetch_log_df(spark, SUBMISSIONS, make_fetch(fetch_id, post("a"))),
        )
        loader.load_dump_lines(warehouse, SUBMISSIONS, line_df)
        return collect_sorted_tuples(
            warehouse.store(SUBMISSIONS).table.read(),
            "title",
            "origin",
            "fetch_id",
            "line_id",
        )

    assert (
        load_fetch_then_dump(5) == load_fetch_then_dump(3) == [("dump", "dump", 5, 7)]
    )
    assert load_fetch_then_dump(6) == [("", "fetch", 6, 7)]


def test_integer_field_accepts_only_whole_numbers_in_range(spark):
    expected_by_literal = {
        "1.2e1": 12,
        "-120E-1": -12,
        "0e999": 0,
        "9.223372036854775807e18": 2**63 - 1,
        "9.223372036854775808e18": None,
        "1e-400": None,
        "1e999999999": None,
        "1.00000000000000000001e0": None,
        "9e-1": None,
        "12.5": None,
    }
    # Synthetic payload: the same key also appears inside a string value and a nested object.
    json_prefix = r'{"id": "a", "name": "\"created\": 5e0 \\", "extra": {"created": 3e0}, "created": '
    lines = [
        (n, "submission", "main", f"{json_prefix}{literal}}}")
        for n, literal in enumerate(expected_by_literal)
    ]
    actual = collect_sorted_tuples(
        parse_and_validate_lines(table(spark, ARCHIVE_SCHEMA, lines), SUBMISSIONS),
        "line_id",
        "created",
        "verdict",
    )
    assert actual == [
        (n, value, "bad_value" if value is None else "ok")
        for n, value in enumerate(expected_by_literal.values())
    ]


def test_freshness_audit_counts_pending_changes(spark):
    def make_fetch_at(minute: int, fetch_id: int, record: dict) -> dict:
        return make_fetch(
            fetch_id, record, fetched_at=FETCH_TIME + timedelta(minutes=minute)
        )

    stored_posts = [
        post("a", created_utc=900),
        post("b", ups=1),
        post("c", community="loaded"),
    ]
    lagging_fetches = [
        make_fetch_at(0, 1, post("b", ups=2)),
        make_fetch_at(1, 2, post("b", ups=3)),
        make_fetch_at(2, 3, post("old")),
        make_fetch_at(5, 4, stored_posts[0]),
    ]
    up_to_date_fetches = [
        make_fetch_at(0, 5, stored_posts[2]),
        make_fetch_at(
            9, 6, post("d", community="loaded", created_utc=9_000, ups=40_000)
        ),
    ]
    new_community_fetches = [
        make_fetch_at(3, 7, post("e", community="new")),
        make_fetch_at(4, 8, post("f", community="new")),
    ]
    fetches_df = create_fetch_log_df(
        spark,
        SUBMISSIONS,
        *lagging_fetches,
        *lagging_fetches,
        *up_to_date_fetches,
        *new_community_fetches,
    )
    freshness_df = audits.audit_freshness(
        create_posts_df(spark, *stored_posts), fetches_df, SUBMISSIONS
    )
    expected = [("loaded", 0, 0), ("main", 2, 240), ("new", 2, 60)]
    assert (
        collect_sorted_tuples(freshness_df, "community", "n_pending", "seconds_behind")
        == expected
    )


def test_refetch_list_covers_every_type_of_missing_data(spark):
    posts_df = create_posts_df(
        spark, post("whole"), post("short", num_comments=2), post("torn")
    )
    comments = [
        make_comment("1", "whole"),
        make_comment("2", "short"),
        make_comment("3", "torn", parent_id="t1_0"),
        make_comment("4", "x"),
    ]
    ids_df = table(spark, "post_id string", [("whole",), ("x",), ("y",), (None,)])
    assert collect_sorted_tuples(
        audits.find_posts_to_refetch(
            ids_df, posts_df, create_comments_df(spark, *comments)
        )
    ) == [
        ("short", ["comments_missing"]),
        ("torn", ["parent_missing"]),
        ("x", ["comments_without_post", "listed_not_stored"]),
        ("y", ["listed_not_stored"]),
    ]
