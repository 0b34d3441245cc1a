"""Tests that table and store writes are atomic and that readers see exactly the committed data."""

from __future__ import annotations

import random
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import post, create_posts_df, table, collect_sorted_tuples
from threadloom.operators.quality import DataTestFailure
from threadloom.sources.records import SUBMISSIONS
from threadloom.storage import tables
from threadloom.storage.files import NewFolder
from threadloom.storage.scratch import materialize, scratch_scope, get_scratch_root
from threadloom.storage.tables import Table

SCHEMA = "id int, value int"


@pytest.fixture
def keyed(spark, tmp_path) -> Table:
    keyed_table = Table(spark, str(tmp_path / "table"), ["id"])
    keyed_table.replace(table(spark, SCHEMA, [(1, 10), (2, 20)]), description="numbers")
    return keyed_table


def test_upsert_updates_inserts_and_deletes_rows(spark, keyed):
    keyed.upsert(table(spark, SCHEMA, [(2, None), (3, 30)]))
    keyed.upsert(
        table(spark, SCHEMA, [(3, 31)]), deleted=table(spark, "id int", [(1,)])
    )
    reopened = Table(spark, keyed.folder.path)
    assert collect_sorted_tuples(reopened.read()) == [(2, None), (3, 31)]
    assert collect_sorted_tuples(reopened.read(as_of=2)) == [
        (1, 10),
        (2, None),
        (3, 30),
    ]
    assert [
        collect_sorted_tuples(reopened.upserted_since(version)) for version in (1, 2, 3)
    ] == [[(2, None), (3, 31)], [(3, 31)], []]


def test_empty_or_stale_batch_creates_no_version(spark, keyed):
    assert not keyed.upsert(table(spark, SCHEMA, []))
    assert not keyed.upsert(
        table(spark, SCHEMA, [(1, 9), (2, 20)]), unless="new.value <= old.value"
    )
    assert keyed.folder.names() == ["v000001-full"]


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_failed_write_is_not_visible_to_readers(spark, keyed, write):
    failing_df = spark.range(100).selectExpr(
        "int(id) AS id", "IF(id < 99, 0, raise_error('lost')) AS value"
    )
    with pytest.raises(SparkRuntimeException):
        write(keyed, failing_df)
    assert collect_sorted_tuples(keyed.read()) == [(1, 10), (2, 20)]
    keyed.upsert(table(spark, SCHEMA, [(1, 11)]))
    assert collect_sorted_tuples(keyed.read()) == [(1, 11), (2, 20)]


def test_reads_have_snapshot_isolation(spark, keyed):
    snapshot_df = keyed.read()
    keyed.replace(snapshot_df.filter("id = 1"))
    assert (snapshot_df.count(), keyed.read().count()) == (2, 1)
    assert keyed.upserted_since(1) is None


@pytest.mark.parametrize("rewrite_share", [0, 1_000])
def test_compaction_preserves_rows_and_supersedes_old_versions(
    spark, keyed, monkeypatch, rewrite_share
):
    monkeypatch.setattr(tables, "MAX_CHANGE_FOLDERS", 3)
    monkeypatch.setattr(tables, "REWRITE_SHARE", rewrite_share)
    rng, expected = random.Random(3), {1: 10, 2: 20}
    for value in range(6):
        deleted_id, *upserted_ids = rng.sample(range(6), 3)
        keyed.upsert(
            table(spark, SCHEMA, [(n, value) for n in upserted_ids]),
            deleted=table(spark, "id int", [(deleted_id,)]),
        )
        expected.update(dict.fromkeys(upserted_ids, value))
        expected.pop(deleted_id, None)
    for path in keyed.superseded():
        shutil.rmtree(path)
    assert len(keyed.versions()) <= 3
    assert collect_sorted_tuples(keyed.read()) == sorted(expected.items())
    assert keyed.description() == "numbers"


def test_missing_store_is_created_empty_with_schema(warehouse):
    store = warehouse.store(SUBMISSIONS)
    store.create()
    assert store.read().schema == SUBMISSIONS.schema and store.read().isEmpty()


@pytest.mark.parametrize(
    "rows",
    [[post("a"), post("a")], [post("a", name=None)]],
    ids=["repeated id", "no name"],
)
def test_store_creation_rejects_constraint_violations(spark, warehouse, rows):
    with pytest.raises(DataTestFailure):
        warehouse.store(SUBMISSIONS).create(create_posts_df(spark, *rows))
    assert not warehouse.store(SUBMISSIONS).table.exists()


def test_out_of_range_value_fails_entire_upsert(spark, warehouse):
    posts_df = create_posts_df(spark, post("a"), post("b")).drop("ups").repartition(2)
    unvalidated_df = posts_df.selectExpr(
        "*", "IF(id = 'a', 1, 40000) AS ups", "1 AS fetch_id"
    )
    with pytest.raises(SparkRuntimeException, match="ups refuses 40000"):
        warehouse.store(SUBMISSIONS).upsert(unvalidated_df, "fetch_id")
    assert warehouse.store(SUBMISSIONS).read().isEmpty()


def test_scratch_scope_removes_only_its_own_intermediate_results(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        materialize(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_new_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        NewFolder(spark, str(tmp_path))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
