"""Write streams to warehouse tables with checkpointing, so jobs can be stopped and resumed at any point."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from threadloom.storage.scratch import scratch_scope
from threadloom.storage.warehouse import Warehouse

# Sentinel fetch ID for rows seeded from data stored before the stream started.
MIN_FETCH_ID = -(2**63)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and result reader.

    Spark's checkpoint, stored in the warehouse under the job name, tracks the input files and state of
    committed batches. An uncommitted batch is replayed on restart, so `write_batch` must be idempotent,
    even after a partial write. Keyed upserts meet this requirement.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    write_batch: Callable[[DataFrame], object]
    result: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute"). If omitted, process available data and stop."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with scratch_scope():
                self.write_batch(batch_df)

        return (
            self.stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints/{self.name}")
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.result()
