"""Intermediate results, written to the shared folder that `spark.checkpoint.dir` names.

A written result survives the loss of any executor, cuts the plan's lineage, and has a true size
from which Spark can choose a join strategy.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from threadloom.storage.files import NewFolder

_scoped_folders: ContextVar[list[NewFolder] | None] = ContextVar(
    "scoped_folders", default=None
)
_folders_by_dataframe: WeakKeyDictionary[DataFrame, NewFolder] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. Falls back to a temporary folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    read_session: SparkSession | None = None,
    schema: StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute `df` once, write it to Parquet with the given `options`, and return a scan of the result.

    The scan uses `read_session` and `schema` if provided. The files are deleted by `release`, when
    the enclosing `scratch_scope` exits, or otherwise when the application ends.
    """
    spark = read_session or df.sparkSession
    folder = NewFolder(spark, new_scratch_path(spark, "intermediate"))
    df.write.options(**(options or {})).parquet(folder.path)
    _register_cleanup(_scoped_folders.get(), folder)
    materialized_df = spark.read.schema(schema or df.schema).parquet(folder.path)
    _folders_by_dataframe[materialized_df] = folder
    return materialized_df


def materialize_with_totals(
    df: DataFrame, options: Mapping[str, str] | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it along with aggregate metrics observed during the same write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, options=options), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folders_by_dataframe.pop(df, None):
            folder.remove()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything materialized in the block on exit, so long-running jobs don't accumulate files.

    Yields a function that excludes one `materialize` result from this cleanup and returns it.
    """
    outer_scope, folders = _scoped_folders.get(), []

    def retain(materialized_df: DataFrame) -> DataFrame:
        folders.remove(_folders_by_dataframe[materialized_df])
        _register_cleanup(outer_scope, _folders_by_dataframe[materialized_df])
        return materialized_df

    token = _scoped_folders.set(folders)
    try:
        yield retain
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _register_cleanup(scope: list[NewFolder] | None, folder: NewFolder) -> None:
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
