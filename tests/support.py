"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from threadloom.sources.fetches import build_fetch_schema
from threadloom.sources.records import COMMENTS, SUBMISSIONS, RecordType

FETCH_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def create_arrow_table(
    schema: StructType | str, rows: Iterable[tuple | Mapping]
) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are set to null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(struct_type.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def post(bare_id: str, **fields) -> dict:
    defaults = {
        "is_self": True,
        "title": "",
        "selftext": "",
        "community": "main",
        "ups": 1,
        "num_comments": 1,
    }
    return {"id": bare_id, "name": f"t3_{bare_id}", **defaults, **fields}


def make_comment(bare_id: str, post_id: str, body: str | None = "", **fields) -> dict:
    defaults = {
        "link_id": f"t3_{post_id}",
        "parent_id": f"t3_{post_id}",
        "community": "main",
    }
    return {"id": bare_id, "name": f"t1_{bare_id}", "body": body, **defaults, **fields}


def make_fetch(fetch_id: int, record: Mapping, **fields) -> dict:
    return {"fetch_id": fetch_id, "fetched_at": FETCH_TIME, **record, **fields}


def create_posts_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, SUBMISSIONS.schema, rows)


def create_comments_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, COMMENTS.schema, rows)


def create_fetch_log_df(
    spark: SparkSession, record_type: RecordType, *rows: Mapping
) -> DataFrame:
    return table(spark, build_fetch_schema(record_type), rows)


def collect_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with timestamps in UTC, selecting only `columns` if given."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).toArrow()

    def normalize_timestamp(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return _sort_rows(
        tuple(normalize_timestamp(row[name]) for name in columns or row)
        for row in rows.to_pylist()
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(rows: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB query result, ignoring row order and float rounding error."""
    expected = connect_duckdb(data_dir).sql(sql)
    assert rows.schema.names == expected.columns
    assert_same_rows(collect_sorted_tuples(rows), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string without executing the query."""
    return rows._jdf.queryExecution().executedPlan().toString()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (0,) if value is None or isinstance(value, float | list) else (1, value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


@contextmanager
def scanned_rows(spark: SparkSession, column: str) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the output row count of each Parquet scan that read `column`."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_collection) -> list:
        return list(
            spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_collection)
        )

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    row_counts = []
    previous_execution_id = get_last_execution_id()
    yield row_counts
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        metric_entries = (
            status_store.executionMetrics(execution_id).mkString("|").split("|")
        )
        metric_values = dict(
            entry.split(" -> ", 1) for entry in metric_entries if entry
        )
        for node in to_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet") and re.match(
                rf"[^\]]*[\[,]{column}#", node.desc()
            ):
                (output_rows_metric,) = (
                    metric
                    for metric in to_list(node.metrics())
                    if metric.name() == "number of output rows"
                )
                row_counts.append(
                    int(
                        metric_values.get(
                            str(output_rows_metric.accumulatorId()), "0"
                        ).replace(",", "")
                    )
                )
