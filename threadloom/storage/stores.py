"""The post and comment stores: typed tables with one row per id, maintained by upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.types import LongType, StringType, StructField, StructType

from threadloom.operators.quality import DataTestFailure, count_key_violations
from threadloom.operators.ranking import get_latest_per_key
from threadloom.sources.records import RecordType, require_columns
from threadloom.storage.tables import Table, empty_table

# Each stored row tracks the highest `fetch_id` and `line_id` it has received. Its `origin` column
# records which source supplied its current values, or `store` if it is unchanged since the initial load.
ORIGINS = {"fetch_id": "fetch", "line_id": "dump"}


class Store:
    """Stores all records of one type. Writes go through `create` and `upsert`, which enforce the constraints."""

    def __init__(self, spark: SparkSession, path: str, record_type: RecordType):
        self.record = record_type
        origin_fields = [
            *(StructField(name, LongType()) for name in ORIGINS),
            StructField("origin", StringType()),
        ]
        self.table = Table(
            spark,
            path,
            key=["id"],
            schema=StructType([*record_type.schema, *origin_fields]),
        )

    def create(self, initial_df: DataFrame | None = None) -> None:
        """Create the store if it doesn't exist, either empty or seeded with `initial_df` after validating it."""
        if self.table.exists():
            return
        if initial_df is None:
            self.table.replace(empty_table(self.table.spark, self.table.schema))
            return
        require_columns(initial_df, self.record.columns, self.record.name)
        violations = count_key_violations(initial_df, "id", self.record.required)
        if violations:
            raise DataTestFailure(
                f"the initial {self.record.name} break the store's rules: {violations}"
            )
        self.table.replace(self._stored_form(initial_df, origin=None))

    def read(self, *origin_cols: str, as_of: int | None = None) -> DataFrame:
        """Read the stored records, including any requested `origin_cols`."""
        return self.table.read(as_of).select(*self.record.columns, *origin_cols)

    def version(self) -> int:
        """Return the store's current version number."""
        return self.table.latest().number

    def upsert(
        self, accepted_df: DataFrame, origin: str, label: str | None = None
    ) -> bool:
        """Upsert the latest record for each id. Returns whether any rows were written.

        `origin` is the sequence column that orders the records. A record is skipped unless it is newer
        than the stored row by that column, so stale and duplicate deliveries are no-ops. Only the id and
        origin columns in the batch's key ranges are read, and only the batch is written.
        """
        self.create()
        latest_df = get_latest_per_key(
            self._stored_form(accepted_df, origin), ["id"], origin
        )
        ids_df = accepted_df.select("id").distinct()
        existing_df = self.table.read_near(ids_df).selectExpr(
            "id", *(f"{n} AS old_{n}" for n in ORIGINS)
        )
        updates_df = latest_df.join(existing_df, "id", "left").filter(
            f"({origin} <= old_{origin}) IS NOT TRUE"
        )
        return self.table.upsert(
            updates_df.withColumns({n: coalesce(n, f"old_{n}") for n in ORIGINS}),
            label=label,
        )

    def _stored_form(self, df: DataFrame, origin: str | None) -> DataFrame:
        """Cast `df` to the store schema. A null in a required column or an invalid cast fails the whole write."""

        def build_strict_cast(field: StructField) -> str:
            name = field.name
            cast_expr = f"try_cast({field.name} AS {field.dataType.simpleString()})"
            error_expr = f"raise_error('{self.record.name}.{name} refuses ' || coalesce(cast({name} AS string), 'null'))"
            if name in self.record.required:
                return f"coalesce({cast_expr}, {error_expr}) AS {name}"
            if df.schema[name].dataType == field.dataType:
                return name
            return f"IF({name} IS NULL, NULL, coalesce({cast_expr}, {error_expr})) AS {name}"

        origin_exprs = [
            f"cast({name if name == origin else 'NULL'} AS bigint) AS {name}"
            for name in ORIGINS
        ]
        return df.selectExpr(
            *map(build_strict_cast, self.record.schema),
            *origin_exprs,
            f"'{ORIGINS.get(origin, 'store')}' origin",
        )
