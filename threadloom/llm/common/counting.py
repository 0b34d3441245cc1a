"""Compute corpus-wide counts for the keys in each chunk of a corpus.

This is a group-by count joined back to its input, for inputs with a key per word or per few bytes,
where one Spark row per key would take ten times the size of the text:

1. Each chunk pre-aggregates its counts and partitions its distinct keys into per-shard requests (`questions`).
2. Each shard sums the counts across chunks and responds with the totals in request order (`answers`).
3. Each chunk reassembles its responses in key order (`decode_totals`).

With millions of chunks and shards, each row would hold a single key, and the shard of a hot key
would receive a row from every chunk. At that scale, *relays* add an intermediate aggregation stage.
Each relay combines the requests from a subset of chunks to one range of shards, then forwards them
as if it were a chunk. With n shards, this keeps fan-in and fan-out near sqrt(n) regardless of key skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadloom.llm.common.arrays import pack, unpack

REQUEST_SCHEMA = "chunk long, shard long, keys binary, counts binary"

# Summed over all responses, the last two columns give the number of keys with a nonzero total and their grand total.
RESPONSE_SCHEMA = (
    "chunk long, shard long, totals binary, n_counted long, n_occurrences long"
)

KEYS_PER_SHARD = 2**19

# Above this shard count, requests are routed through relays. The totals are the same either way.
MAX_DIRECT_SHARDS = 2**15


class ShardedCounter:
    """Counts uniformly distributed 64-bit keys.

    A key's high bits select its shard, and only its lowest `key_bytes` bytes are sent there. Keys that
    collide on both share a total, so totals can overcount but never undercount. The collision rate is
    one key in 8,000 with 4 bytes, and one in 500 million with 6.
    """

    def __init__(self, n_shards: int, key_bytes: int = 8):
        if n_shards <= MAX_DIRECT_SHARDS:
            self.from_chunks = _ShuffleFormat(n_shards, 1, key_bytes, np.uint32)
            self.from_relays = None
        else:
            self.from_chunks = _ShuffleFormat(n_shards, isqrt(n_shards), 8, np.uint32)
            self.from_relays = _ShuffleFormat(n_shards, 1, key_bytes, np.int64)

    def questions(
        self, chunk: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Pack a chunk's key counts into one request per shard or shard range. `keys` must be sorted and distinct."""
        return self.from_chunks.questions(chunk, keys, counts)

    def answers(self, requests_df: DataFrame) -> DataFrame:
        """Return one response row per request, with the totals of its keys across all chunks."""
        chunk_format = self.from_chunks
        relay_format = self.from_relays
        if relay_format is None:
            return chunk_format.answers(requests_df)

        def combine_requests(requests: pa.Table) -> pa.Table:
            key_totals = _KeyTotals(requests, chunk_format)
            return pa.table(
                relay_format.questions(
                    requests["relay"][0].as_py(), key_totals.keys, key_totals.totals
                )
            )

        def fan_out_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            summary = (
                responses[name].to_numpy().sum()
                for name in ("n_counted", "n_occurrences")
            )
            return _KeyTotals(requests, chunk_format).answered(
                decode_totals(responses), *summary
            )

        relay_id = expr(
            f"shard * {chunk_format.width} + pmod(xxhash64(chunk), {chunk_format.width})"
        )
        requests_by_relay = requests_df.withColumn("relay", relay_id).groupBy("relay")
        totals_df = relay_format.answers(
            requests_by_relay.applyInArrow(combine_requests, REQUEST_SCHEMA)
        )
        return requests_by_relay.cogroup(totals_df.groupBy("chunk")).applyInArrow(
            fan_out_responses, RESPONSE_SCHEMA
        )


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode one chunk's responses into corpus-wide totals, aligned with its sorted keys."""
    return unpack(responses.sort_by("shard")["totals"], np.int64)[0]


@dataclass(frozen=True)
class _ShuffleFormat:
    """Request encoding for one shuffle: a row per `width` adjacent shards, with the given key size and count type."""

    n_shards: int
    width: int
    key_bytes: int
    count_type: type

    def questions(
        self, sender_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        shards = (keys >> 32) * np.uint64(self.n_shards) >> 32
        destinations, lengths = np.unique(shards // self.width, return_counts=True)
        truncated_keys = keys.view(np.uint8).reshape(-1, 8)[:, : self.key_bytes].ravel()
        return pa.record_batch(
            {
                "chunk": np.full(len(destinations), sender_id),
                "shard": destinations.astype(np.int64),
                "keys": pack(truncated_keys, lengths * self.key_bytes),
                "counts": pack(counts.astype(self.count_type), lengths),
            }
        )

    def answers(self, requests_df: DataFrame) -> DataFrame:
        def aggregate_shard(requests: pa.Table) -> pa.Table:
            key_totals = _KeyTotals(requests, self)
            return key_totals.answered(
                key_totals.totals,
                np.count_nonzero(key_totals.totals),
                key_totals.totals.sum(),
            )

        return requests_df.groupBy("shard").applyInArrow(
            aggregate_shard, RESPONSE_SCHEMA
        )


class _KeyTotals:
    """Aggregates a group of requests into sorted, distinct `keys` and the `totals` of their counts."""

    def __init__(self, requests: pa.Table, shuffle_format: _ShuffleFormat):
        self.asked = requests
        counts, self.lengths = unpack(requests["counts"], shuffle_format.count_type)
        keys = np.zeros((len(counts), 8), dtype=np.uint8)
        keys[:, : shuffle_format.key_bytes] = unpack(requests["keys"])[0].reshape(
            -1, shuffle_format.key_bytes
        )
        self.keys, self.key_nos = np.unique(
            keys.view(np.uint64).ravel(), return_inverse=True
        )
        self.totals = np.bincount(self.key_nos, counts).astype(np.int64)

    def answered(
        self, totals: np.ndarray, n_counted: int, n_occurrences: int
    ) -> pa.Table:
        """Build a `RESPONSE_SCHEMA` row per request from corpus-wide `totals`. The first row holds the summary."""
        summary = np.zeros((2, len(self.asked)), dtype=np.int64)
        summary[:, 0] = n_counted, n_occurrences
        columns = [
            self.asked["chunk"],
            self.asked["shard"],
            pack(totals[self.key_nos], self.lengths),
            *summary,
        ]
        return pa.table(
            columns, ["chunk", "shard", "totals", "n_counted", "n_occurrences"]
        )
