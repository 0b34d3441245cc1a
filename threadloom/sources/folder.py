"""Input data folder: one Parquet file or folder per table, named `<table>.parquet`."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from threadloom.functions.text import DEFAULT_STOP_WORDS, StopWords
from threadloom.sources.archive import ARCHIVE_SCHEMA
from threadloom.sources.fetches import build_fetch_schema
from threadloom.sources.records import (
    COMMENTS,
    SUBMISSIONS,
    RecordType,
    require_columns,
)
from threadloom.storage.files import Folder

# These tables are read with an explicit schema: extra columns are dropped and missing ones are null.
DECLARED_SCHEMAS = {
    "submission_fetches": build_fetch_schema(SUBMISSIONS),
    "comment_fetches": build_fetch_schema(COMMENTS),
    "archive_lines": ARCHIVE_SCHEMA,
    "post_ids": "post_id string",
    "stop_words": "word string",
    "topic_filters": "filter_id bigint, topic string",
    "ingest_requests": "request_id bigint, requested_on date, community string, start_date string, end_date string",
}

# Cap the input size of each micro-batch so that a backlog is processed incrementally.
MAX_BYTES_PER_BATCH = 64 * 1024**3

# Stop word lists up to this size are inlined in the query plan as a set. Larger ones use a join.
MAX_INLINE_STOP_WORDS = 2_000


class DataFolder:
    """Reads the input tables under `path` as batch or streaming DataFrames."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
    ):
        if not Folder(spark, path).exists():
            raise FileNotFoundError(f"there is no data folder {path}")
        self.spark = spark
        self.path = path.rstrip("/")
        self.max_bytes_per_batch = max_bytes_per_batch
        self._tables: dict[str, DataFrame] = {}

    def has(self, name: str) -> bool:
        """Return whether the table exists in this folder."""
        return Folder(self.spark, self._location(name)).exists()

    def table(self, name: str) -> DataFrame:
        """Read a table by name. Its files are listed only once, so all callers see the same snapshot."""
        if name not in self._tables:
            schema = DECLARED_SCHEMAS.get(name)
            self._tables[name] = self.spark.read.load(
                self._location(name), format="parquet", schema=schema
            )
        return self._tables[name]

    def raw(self, record_type: RecordType) -> DataFrame:
        """Read the raw posts or comments table. Raises if a declared column is missing."""
        name = f"raw_{record_type.name}"
        return require_columns(self.table(name), record_type.columns, name)

    def fetches(self, record_type: RecordType) -> DataFrame:
        """Read the fetch log for posts or comments."""
        return self.table(f"{record_type.dump_name}_fetches")

    @cached_property
    def stop_words(self) -> StopWords:
        """The folder's stop words, or the defaults if it has no `stop_words` table."""
        if not self.has("stop_words"):
            return DEFAULT_STOP_WORDS
        stop_words_df = self.table("stop_words").dropna()
        words = [row.word for row in stop_words_df.take(MAX_INLINE_STOP_WORDS + 1)]
        return words if len(words) <= MAX_INLINE_STOP_WORDS else stop_words_df

    def fetch_stream(self, record_type: RecordType) -> DataFrame:
        """Read the fetch log for posts or comments as a stream."""
        return self.stream(f"{record_type.dump_name}_fetches")

    def stream(self, name: str) -> DataFrame:
        """Stream a table that has a declared schema: existing files first, then new files as they arrive."""
        location = self._location(name)
        if Folder(self.spark, location).is_file():
            # The streaming file source only accepts directories and globs, so match a single file with a glob.
            location = f"{self.path}/{{{name}}}.parquet"
        # Process files of any age; by default Spark skips files over a week older than the newest one.
        options = {
            "maxBytesPerTrigger": self.max_bytes_per_batch,
            "maxFileAge": "36500d",
        }
        return (
            self.spark.readStream.schema(DECLARED_SCHEMAS[name])
            .options(**options)
            .parquet(location)
        )

    def _location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
