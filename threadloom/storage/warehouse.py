"""The warehouse: a single root folder for all of a deployment's output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from threadloom.sources.records import RecordType
from threadloom.storage.scratch import new_scratch_path
from threadloom.storage.stores import Store
from threadloom.storage.tables import Table
from threadloom.storage.versions import SavedModel, VersionedJson


class Warehouse:
    """Defines the folder layout under `root`:

    stores/      keyed post and comment stores
    rejected/    records that failed validation, with the rejection reason
    published/   store snapshots that the models are built from
    models/      model tables, view definitions and test results
    communities/ per-community model tables
    trained/     trained ML models
    streams/     tables maintained by streaming jobs
    checkpoints/ streaming job checkpoints
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, Table] = {}
        self._stores: dict[str, Store] = {}

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the session's scratch root, for a run with no prior state."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        """Return the full path of a folder in the warehouse."""
        return f"{self.root}/{name}"

    def table(
        self, name: str, key: Sequence[str] = (), schema: StructType | str | None = None
    ) -> Table:
        """Return the table in folder `name`. It is cached, so only the first call's `key` and `schema` apply."""
        if name not in self._tables:
            self._tables[name] = Table(self.spark, self.path(name), key, schema)
        return self._tables[name]

    def store(self, record_type: RecordType) -> Store:
        """Return the keyed store for posts or comments."""
        if record_type.name not in self._stores:
            self._stores[record_type.name] = Store(
                self.spark, self.path(f"stores/{record_type.name}"), record_type
            )
        return self._stores[record_type.name]

    def rejected(self, record_type: RecordType, origin: str) -> Table:
        """Return the table of rejected fetches or dump lines, keyed by `origin` (fetch_id or line_id)."""
        return self.table(f"rejected/{record_type.name}_by_{origin}", key=[origin])

    def published(self, record_type: RecordType) -> Table:
        """Return the table holding a store's latest published snapshot."""
        return self.table(f"published/{record_type.name}")

    def model(self, name: str) -> Table:
        """Return a model table, which is fully refreshed on each build."""
        return self.table(f"models/{name}")

    def note(self, name: str) -> VersionedJson:
        """Return a small JSON document stored alongside the models."""
        return VersionedJson(self.spark, self.path(f"models/{name}"))

    def trained(self, name: str) -> SavedModel:
        """Return the versioned storage for a trained model."""
        return SavedModel(self.spark, self.path(f"trained/{name}"))
