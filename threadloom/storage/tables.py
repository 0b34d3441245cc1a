"""Merge-on-read Parquet tables with atomic overwrites and upserts.

    submissions/v000001-full        full snapshot
    submissions/v000002-changes     rows from one upsert
    submissions/v000003-changes

Parquet can't update rows in place, so readers apply the changes on top of the latest full snapshot.
An upsert therefore writes only its batch. Keyed tables are sorted, so a batch also skips most of the
data when reading.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from threadloom.operators.joins import lookup_join
from threadloom.operators.ranking import get_top_k_per_group
from threadloom.operators.sizes import (
    estimate_size_bytes,
    fits_broadcast,
    estimate_record_partitions,
)
from threadloom.storage.files import Folder, NewFolder
from threadloom.storage.layout import SMALL_PAGE_OPTIONS, build_key_range_filter
from threadloom.storage.versions import Version, VersionedFolder

FULL = "full"
CHANGES = "changes"
MERGED = "merged"
COMPACTED = "compacted"
DESCRIPTION_FILE = "_DESCRIPTION"
KEY_FILE = "_KEY"
CHANGE_COLUMNS = (
    StructField("_deleted", BooleanType()),
    StructField("_version", LongType()),
)

# Compaction runs once this many change folders accumulate. Small changes are merged into one folder;
# once they reach this fraction of the full snapshot's size, a new full snapshot is written instead.
MAX_CHANGE_FOLDERS = 16
REWRITE_SHARE = 0.25

# Up to this size, a full table scan is faster than computing which pages to skip.
MIN_PRUNED_BYTES = 2**18


class Table(VersionedFolder):
    """A versioned table at `path`. Upserts require a `key`; a `schema` allows reads before the first write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at its latest version, or at version `as_of`.

        `matching` contains either the first key column or all of them. Only rows with those key
        values are returned, and pages that contain none are skipped.
        """
        snapshot, changes = self._in_force(as_of)
        if not changes:
            if snapshot:
                return self._narrowing([snapshot], matching)(self._scan([snapshot]))
            if self.schema is None:
                raise FileNotFoundError(
                    f"no table has been written to {self.folder.path}"
                )
            return empty_table(self.spark, self.schema)
        self.key = (
            self.key or Folder(self.spark, changes[-1].path).read_text(KEY_FILE).split()
        )
        filter_by_keys = self._narrowing(
            [snapshot, *changes] if snapshot else changes, matching
        )
        changes_df = filter_by_keys(self._scan(changes))
        rows = _drop_tombstones(
            changes_df if len(changes) == 1 else self._newest(changes_df)
        )
        if not snapshot:
            return rows
        snapshot_df = filter_by_keys(self._scan([snapshot]))
        changed_keys_df = changes_df.select(self.key)
        if matching is None and not fits_broadcast(changed_keys_df):
            # The anti join needs a shuffle, so let rows outside the changed key ranges bypass it.
            range_filter = build_key_range_filter(changed_keys_df)
            rows = rows.unionByName(snapshot_df.filter(~range_filter))
            snapshot_df = snapshot_df.filter(range_filter)
            if num_partitions := estimate_record_partitions(snapshot_df):
                # Repartition the keys so that Spark shuffles the snapshot to match. A repartition
                # on the snapshot side would be moved after the join by the optimizer.
                changed_keys_df = changed_keys_df.repartition(num_partitions, *self.key)
        return rows.unionByName(
            snapshot_df.join(changed_keys_df, self.key, "left_anti")
        )

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read the current rows needed for a join with `keys`. A broadcastable table is returned unfiltered."""
        snapshot, changes = self._in_force()
        return self.read(
            matching=(
                None
                if fits_broadcast(
                    self._scan([snapshot, *changes] if snapshot else changes)
                )
                else keys
            )
        )

    def label(self) -> str | None:
        """Return the label of the latest version, or None if there is none."""
        latest = self.latest()
        return latest and latest.label

    def description(self) -> str | None:
        """Return the current full snapshot's description. Column descriptions are in `comment` metadata."""
        snapshot, _ = self._in_force()
        return snapshot and Folder(self.spark, snapshot.path).read_text(
            DESCRIPTION_FILE
        )

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        description: str | None = None,
        in_key_ranges: bool = False,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows`, sorted by key if it has one, and return a scan of the written data.

        Set `in_key_ranges` if `rows` is already clustered by key range, as in a scan of a table with the
        same key: each file is then sorted without a shuffle. `options` are passed to the Parquet writer.
        """
        _, folder = self._begin(FULL, label)
        self._write(
            self._key_ranges(rows) if self.key and not in_key_ranges else rows,
            folder,
            options,
        )
        if description:
            folder.write_text(DESCRIPTION_FILE, description)
        self._commit(folder)
        self.schema = rows.schema
        return self.spark.read.schema(rows.schema).parquet(folder.path)

    def upsert(
        self,
        rows: DataFrame,
        unless: str | None = None,
        deleted: DataFrame | None = None,
        label: str | None = None,
    ) -> bool:
        """Insert or update `rows` by key, and delete the keys in `deleted`.

        Keys must be non-null and unique across both inputs. `unless` is a SQL predicate over the
        existing (`old`) and incoming (`new`) rows; when it is true, the incoming row is skipped.
        Returns False and leaves the table unchanged if there is nothing to write.
        """
        if not self.key:
            raise ValueError("an upsert needs the table's key")
        self.schema = self.schema or rows.schema
        if unless and self.exists():
            rows = self._not_outranked(rows, unless)
        version_number, folder = self._begin(CHANGES, label)
        changes_df = rows.selectExpr(
            *self.schema.names, "false AS _deleted", f"{version_number}L AS _version"
        )
        if deleted is not None:
            tombstones_df = deleted.selectExpr(
                *self.key, "true AS _deleted", f"{version_number}L AS _version"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(changes_df, folder)
        if self.spark.read.schema("_deleted boolean").parquet(folder.path).isEmpty():
            folder.remove()
            return False
        self._commit_changes(folder)
        self._compact_if_due()
        return True

    def consolidate(self) -> None:
        """Compact the table into a new full snapshot, sorted by key and without superseded rows."""
        if self._in_force()[1]:
            self.replace(self.read(), COMPACTED, self.description())

    def upserted_since(self, since_version: int) -> DataFrame | None:
        """Incrementally read the current rows upserted after `since_version`, without scanning the rest.

        Returns None if the changes can't be determined because the table was replaced or that version was deleted.
        """
        versions = self.versions()
        newer_versions = [
            version for version in versions if version.number > since_version
        ]
        was_replaced = any(
            version.kind == FULL and version.label != COMPACTED
            for version in newer_versions
        )
        if was_replaced or since_version not in [
            version.number for version in versions
        ]:
            return None
        changes = [version for version in newer_versions if version.kind != FULL]
        if not changes:
            return self.read().limit(0)
        return _drop_tombstones(
            self._newest(self._scan(changes).filter(f"_version > {since_version}"))
        )

    def superseded(self) -> list[str]:
        """Return the folders the current version no longer needs. Deleting them is left to a retention policy."""
        snapshot, changes = self._in_force()
        active_numbers = {version.number for version in (snapshot, *changes) if version}
        latest_number = max(active_numbers, default=0)
        return [
            version.path
            for version in self._begun()
            if version.number < latest_number and version.number not in active_numbers
        ]

    def _in_force(
        self, as_of: int | None = None
    ) -> tuple[Version | None, list[Version]]:
        """Return the latest full snapshot and the changes to apply to it. Only their commit markers are checked."""
        changes: list[Version] = []
        for version in reversed(self._begun()):
            is_too_new = as_of is not None and version.number > as_of
            is_compacted = (
                version.kind != FULL and changes and changes[0].kind == MERGED
            )
            if is_too_new or is_compacted or not self._is_committed(version):
                continue
            if version.kind == FULL:
                return version, changes
            changes.insert(0, version)
        return None, changes

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        reader = self.spark.read
        if self.schema is not None:
            metadata_fields = () if versions[0].kind == FULL else CHANGE_COLUMNS
            reader = reader.schema(StructType([*self.schema, *metadata_fields]))
        return reader.parquet(*(version.path for version in versions))

    def _key_ranges(self, rows: DataFrame) -> DataFrame:
        """Range-partition `rows` by key. Each task sorts one range, so the partition count scales with data size."""
        num_partitions = estimate_record_partitions(rows)
        return (
            rows.repartitionByRange(num_partitions, *self.key)
            if num_partitions
            else rows.repartitionByRange(*self.key)
        )

    def _write(
        self,
        rows: DataFrame,
        folder: NewFolder,
        options: Mapping[str, str] | None = None,
    ) -> None:
        writer = (
            rows.sortWithinPartitions(*self.key).write.options(**SMALL_PAGE_OPTIONS)
            if self.key
            else rows.write
        )
        writer.options(**(options or {})).parquet(folder.path)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return get_top_k_per_group(changes_df, self.key, [desc("_version")], 1).drop(
            "rank_no"
        )

    def _not_outranked(self, rows: DataFrame, skip_condition: str) -> DataFrame:
        """Drop incoming rows that meet `skip_condition`. Reads only the key and compared columns of the table."""
        existing_df = self.read_near(rows.select(self.key))
        key_condition = " AND ".join(f"old.{name} = new.{name}" for name in self.key)
        return rows.alias("new").join(
            existing_df.alias("old"),
            expr(f"{key_condition} AND ({skip_condition})"),
            "left_anti",
        )

    def _narrowing(
        self, versions: Sequence[Version], matching: DataFrame | None
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that filters scans of these versions to the keys in `matching`."""
        if matching is None:
            return lambda rows: rows
        range_filter = (
            build_key_range_filter(matching)
            if estimate_size_bytes(self._scan(versions)) > MIN_PRUNED_BYTES
            else lit(True)
        )

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if set(matching.columns) == set(self.key):
                return (
                    rows.filter(range_filter)
                    .join(matching, self.key, "left_semi")
                    .selectExpr(*rows.columns)
                )
            return lookup_join(
                rows.filter(range_filter), matching, matching.columns, "left_semi"
            ).selectExpr(*rows.columns)

        return filter_by_keys

    def _compact_if_due(self) -> None:
        snapshot, changes = self._in_force()
        if len(changes) < MAX_CHANGE_FOLDERS:
            return
        changed_bytes = sum(
            Folder(self.spark, version.path).size() for version in changes
        )
        if (
            not snapshot
            or changed_bytes >= REWRITE_SHARE * Folder(self.spark, snapshot.path).size()
        ):
            self.consolidate()
            return
        _, folder = self._begin(MERGED)
        self._write(self._key_ranges(self._newest(self._scan(changes))), folder)
        self._commit_changes(folder)

    def _commit_changes(self, folder: NewFolder) -> None:
        """Commit a change folder along with the key column names, so readers only need the table path."""
        folder.write_text(KEY_FILE, " ".join(self.key))
        self._commit(folder)


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter("NOT _deleted").drop("_version", "_deleted")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).selectExpr(
        *(f"cast(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields)
    )


def with_descriptions(rows: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Attach a description to every column. Spark stores them in the Parquet footer as column comments."""
    return rows.select(
        *(
            col(name).alias(name, metadata={"comment": descriptions[name]})
            for name in rows.columns
        )
    )
