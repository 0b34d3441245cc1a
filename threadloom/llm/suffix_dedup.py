"""Deduplicate passages using a suffix sort whose depth is limited to the minimum passage length.

Two suffixes start with the same window if and only if they are still tied after `window` bytes of a
most-significant-digit radix sort, so there is no need to sort deeper or build a full suffix array.

The first radix digit is the window's *anchor*: a substring one third as long, selected by content
alone (a minimizer). Equal windows have equal anchors, so Spark can partition the suffixes by anchor
and sort each partition independently. Two optimizations keep the shuffle small:

- Adjacent windows usually share an anchor, so they are shuffled together as one *segment* of text.
- A segment whose anchor is unique in the corpus has no duplicates and is filtered out before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    expr,
    length,
    lit,
    pmod,
    size,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from threadloom.llm.common import arrays
from threadloom.llm.common.counting import (
    KEYS_PER_SHARD,
    REQUEST_SCHEMA,
    ShardedCounter,
    decode_totals,
)
from threadloom.llm.common.frames import (
    fingerprint,
    compute_num_partitions,
    text_bytes,
    working_space,
)
from threadloom.operators.batches import rebatch_by_key
from threadloom.operators.joins import lookup_join
from threadloom.operators.skew import transform_with_skew_split, select_hot_keys
from threadloom.storage.scratch import materialize_with_totals

CHUNK_BYTES = 4 * 2**20

# If an anchor has more segments than this, its windows are partitioned individually by full-window hash.
ANCHOR_SKEW_THRESHOLD = 4_096

# Windows per scan step, chosen so that the working arrays fit in the CPU cache.
WINDOWS_PER_STEP = 2**15

# Columns that identify and order distinct texts: minimum document id, then fingerprint.
TEXT_SORT_COLUMNS = ["first_id", "high", "low"]
MAX_DOC_ID = 2**63 - 1

# A segment covers `n_windows` windows from `start`. Null `bytes` marks a known duplicate of an earlier segment.
SEGMENT_SCHEMA = "bucket long, first_id long, high long, low long, start long, n_windows long, anchor_at long, bytes binary"
SPAN_TYPE = "array<struct<start: long, end: long>>"


def remove_repeats(
    documents: DataFrame,
    window: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    skew_threshold: int = ANCHOR_SKEW_THRESHOLD,
) -> DataFrame:
    """Remove every byte covered by a substring of `window` UTF-8 bytes that has an earlier occurrence.

    Earlier means in a document with a smaller integer `doc_id`, or at a lower offset in the same one. Substrings
    may overlap, never cross documents, and are matched against the original input. Returns one row per input row:
    the input row as the struct `document`, the maximal removed `spans` (byte offsets, `end`
    exclusive) and the `kept` bytes. `chunk_bytes` and `skew_threshold` affect memory use, never the result.

    - A null text is treated as empty. Texts shorter than the window are kept, and long texts are searched in full.
    - Rows with the same id and text are treated as one document and get the same result.
    - Different texts with the same id are ordered by their hashes. Null ids sort last.
    - Other columns pass through inside `document`, regardless of their names.
    """
    if window < 1:
        raise ValueError("the window must have at least one byte")
    sort_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id")
    keyed_df = documents.select(
        struct("*").alias("document"), sort_id, fingerprint(text_bytes()).alias("key")
    )
    keyed_df = keyed_df.select("document", "id", "key.high", "key.low")
    text = coalesce(col("document.text").cast("binary"), lit(b""))
    with working_space(documents.sparkSession) as materialize_result:
        texts = keyed_df.select(
            col("id").alias("first_id"), "high", "low", text.alias("text")
        )
        repeats_df = materialize_result(
            _find_repeats(
                texts.filter(length("text") >= window),
                window,
                chunk_bytes,
                skew_threshold,
            )
        )
    full_text_spans = array(struct(lit(0), length(text))).cast(SPAN_TYPE)
    spans = when(col("id") > col("first_id"), full_text_spans).otherwise(
        coalesce("spans", array())
    )
    spans_df = lookup_join(keyed_df, repeats_df, ["high", "low"], "left").select(
        "document", spans.alias("spans")
    )
    return spans_df.withColumn(
        "kept",
        _let(text, lambda data: _remove_spans(data, col("spans"))).cast("binary"),
    )


def deduplicate_passages(documents: DataFrame, window: int = 100) -> DataFrame:
    """Apply `remove_repeats` to each document's `text`, leaving other columns unchanged.

    Spans are expanded to UTF-8 character boundaries so that no partial characters remain. Documents whose
    text is removed entirely are dropped. Those with nothing to remove are kept as is, even if null or empty.
    """

    def align_offset(data: Column, offset: Column, step: int) -> Column:
        def is_continuation(n_steps: int) -> Column:
            return substring(data, offset + n_steps * step + 1, 1).between(
                lit(b"\x80"), lit(b"\xbf")
            )

        return offset + step * when(~is_continuation(0), 0).when(
            ~is_continuation(1), 1
        ).when(~is_continuation(2), 2).otherwise(3)

    def remove_aligned_spans(data: Column) -> Column:
        aligned_spans = transform(
            "spans",
            lambda s: struct(
                align_offset(data, s.start, -1), align_offset(data, s.end, 1)
            ),
        )
        return _remove_spans(data, aligned_spans.cast(SPAN_TYPE))

    text = col("document.text")
    is_unchanged = size("spans") == 0
    deduped_text = when(is_unchanged, text).otherwise(
        _let(text.cast("binary"), remove_aligned_spans)
    )
    return (
        remove_repeats(documents, window)
        .filter(is_unchanged | (deduped_text != ""))
        .select(col("document").withField("text", deduped_text).alias("document"))
        .select("document.*")
    )


def find_tied_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Radix sort the `suffixes` of `data` by bucket and then by their first `depth` bytes, eight bytes per pass.

    Returns the indices of the suffixes that remain tied, in sorted order, and a mask marking the start
    of each group of ties. A suffix is dropped as soon as it is the only member of its group, and each
    pass reorders only the groups whose members differ in the current digit.
    """
    words = arrays.sliding_uint64_view(data)
    order = np.argsort(buckets)
    is_group_start = arrays.is_run_start(buckets[order])
    positions = suffixes[order]
    for offset in range(0, depth + 8, 8):
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        if not is_tied.all():
            order = order[is_tied]
            is_group_start = is_group_start[is_tied]
            positions = positions[is_tied]
        if offset >= depth:
            break
        digits = words[positions + offset] & arrays.BYTE_MASKS[min(depth - offset, 8)]
        splits = arrays.is_run_start(digits) & ~is_group_start
        if splits.any():
            group_ids = np.cumsum(is_group_start)
            is_split = np.zeros(group_ids[-1] + 1, dtype=bool)
            is_split[group_ids[splits]] = True
            to_sort = np.flatnonzero(is_split[group_ids])
            reordered = to_sort[
                np.lexsort((digits[to_sort].byteswap(), group_ids[to_sort]))
            ]
            order[to_sort], positions[to_sort], digits[to_sort] = (
                order[reordered],
                positions[reordered],
                digits[reordered],
            )
            is_group_start |= arrays.is_run_start(digits)
    return order, is_group_start


@dataclass(frozen=True)
class _Segments:
    """Runs of consecutive windows in a chunk, each with a start offset, window count, anchor offset and bucket."""

    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    buckets: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> _Segments:
        return _Segments(
            self.starts[index],
            self.n_windows[index],
            self.anchors[index],
            self.buckets[index],
        )


class _Chunk:
    """A few megabytes of distinct texts, each at least one window long, concatenated in sort order."""

    def __init__(self, texts: pa.Table, window: int):
        self.texts = texts.sort_by([(name, "ascending") for name in TEXT_SORT_COLUMNS])
        self.window = window
        self.data, lengths = arrays.unpack(self.texts["text"])
        self.offsets = arrays.lengths_to_offsets(lengths)

    def pieces(self) -> _Segments:
        """Group consecutive windows that share an anchor into segments, bucketed by anchor hash."""
        anchor_bytes = max(self.window // 3, 1)
        changes, anchors = _find_anchor_changes(self.data, self.window, anchor_bytes)
        past_last_window = self.offsets[1:] - self.window + 1
        boundaries = np.sort(
            np.concatenate([changes, self.offsets[:-1], past_last_window])
        )
        starts = boundaries[:-1]
        n_windows = np.diff(boundaries)
        is_in_text = (n_windows > 0) & (
            starts < past_last_window[self._text_of(starts)]
        )
        starts = starts[is_in_text]
        n_windows = n_windows[is_in_text]
        anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
        buckets = arrays.hash_spans(
            self.data, anchors, np.full(len(anchors), anchor_bytes)
        )
        return _Segments(starts, n_windows, anchors, buckets)

    def dealt(
        self, anchor_counts: np.ndarray, skew_threshold: int
    ) -> Iterator[pa.Table]:
        """Yield `SEGMENT_SCHEMA` tables for segments whose anchor occurs more than once according to `anchor_counts`."""
        segments = self.pieces()
        frequencies = anchor_counts[np.unique(segments.buckets, return_inverse=True)[1]]
        segments = segments[frequencies > 1]
        frequencies = frequencies[frequencies > 1]
        for batch_slice in arrays.slice_by_size(
            segments.n_windows + self.window, 2 * CHUNK_BYTES
        ):
            batch = segments[batch_slice]
            is_skewed = frequencies[batch_slice] > skew_threshold
            contents, is_first = self._contents(batch)
            yield self._settled(batch[~is_first])
            yield self._rows(
                batch[is_first & ~is_skewed], contents.filter(is_first & ~is_skewed)
            )
            yield from self._singly(batch[is_first & is_skewed])

    def _singly(self, segments: _Segments) -> Iterator[pa.Table]:
        for batch_slice in arrays.slice_by_size(
            segments.n_windows * self.window, CHUNK_BYTES
        ):
            starts = arrays.concat_ranges(
                segments.starts[batch_slice], segments.n_windows[batch_slice]
            )
            buckets = arrays.hash_spans(
                self.data, starts, np.full(len(starts), self.window)
            )
            windows = _Segments(starts, np.ones_like(starts), starts, buckets)
            contents, is_first = self._contents(windows)
            yield self._settled(windows[~is_first])
            yield self._rows(windows[is_first], contents.filter(is_first))

    def _contents(self, segments: _Segments) -> tuple[pa.Array, np.ndarray]:
        """Return each segment's bytes and a mask marking the first occurrence of each distinct value."""
        lengths = segments.n_windows + self.window - 1
        contents = arrays.pack(
            self.data[arrays.concat_ranges(segments.starts, lengths)], lengths
        )
        return contents, pc.index_in(contents, contents).to_numpy() == np.arange(
            len(contents)
        )

    def _settled(self, repeats: _Segments) -> pa.Table:
        """Build rows for duplicate segments found within this chunk. They need no suffix sort and can go to any partition."""
        starts, ends = _merge_overlapping_spans(
            repeats.starts,
            repeats.starts + repeats.n_windows,
            self._text_of(repeats.starts),
        )[:2]
        buckets = arrays.mix64(
            starts.astype(np.uint64) + np.uint64(len(self.data) << 32)
        )
        return self._rows(
            _Segments(starts, ends - starts, starts, buckets),
            pa.nulls(len(starts), pa.binary()),
        )

    def _rows(self, segments: _Segments, contents: pa.Array) -> pa.Table:
        text_indices = self._text_of(segments.starts)
        return pa.table(
            {
                "bucket": segments.buckets.view(np.int64),
                **{
                    name: self.texts[name].take(text_indices)
                    for name in TEXT_SORT_COLUMNS
                },
                "start": segments.starts - self.offsets[text_indices],
                "n_windows": segments.n_windows,
                "anchor_at": segments.anchors - segments.starts,
                "bytes": contents,
            }
        )

    def _text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _find_repeats(
    texts: DataFrame, window: int, chunk_bytes: int, skew_threshold: int
) -> DataFrame:
    """Return the fingerprint, `first_id` and `spans` to remove for each distinct text with duplicates or repeated passages."""
    spark = texts.sparkSession
    key_cols = ["high", "low"]
    text_stats_df, totals = materialize_with_totals(
        texts.groupBy(*key_cols).agg(
            *map(
                expr,
                ["min(first_id) first_id", "count(*) copies", "max(length(text)) size"],
            )
        ),
        size=F.sum("size"),
    )
    n_chunks = compute_num_partitions(spark, totals["size"], chunk_bytes)
    # Expect about three anchors per window length. Short keys may collide and overcount unique anchors, which is harmless.
    counter = ShardedCounter(
        compute_num_partitions(
            spark, totals["size"], KEYS_PER_SHARD * max(window // 3, 1)
        ),
        key_bytes=4,
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("chunk", *key_cols).agg(
            expr("min(first_id) AS first_id"), expr("any_value(text) AS text")
        )

    def build_count_requests(rows: pa.Table) -> pa.Table:
        buckets, counts = np.unique(
            _Chunk(rows, window).pieces().buckets, return_counts=True
        )
        return pa.table(counter.questions(rows["chunk"][0].as_py(), buckets, counts))

    def build_segments(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return pa.concat_tables(
            [
                _empty_segments_table(),
                *_Chunk(rows, window).dealt(decode_totals(responses), skew_threshold),
            ]
        )

    # Pre-aggregate heavily duplicated texts to avoid skew; deduplicate the rest after repartitioning by chunk.
    hot_keys = select_hot_keys(
        text_stats_df.selectExpr(
            *key_cols, "(copies - 1) * (1 + size DIV 256) AS frequency"
        ),
        key_cols,
    )
    chunked_df = texts.withColumn("chunk", pmod("high", lit(n_chunks)))
    chunks = deduplicate(
        transform_with_skew_split(
            chunked_df, hot_keys, lambda df: df, deduplicate
        ).repartition("chunk")
    ).groupBy("chunk")
    anchor_counts_df = counter.answers(
        chunks.applyInArrow(build_count_requests, REQUEST_SCHEMA)
    )
    segments_df = chunks.cogroup(anchor_counts_df.groupBy("chunk")).applyInArrow(
        build_segments, SEGMENT_SCHEMA
    )
    spans_df = (
        segments_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_repeated_spans, window=window),
            "high long, low long, start long, end long",
        )
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "start")
        .mapInArrow(_merge_spans_per_text, f"high long, low long, spans {SPAN_TYPE}")
    )
    return (
        text_stats_df.join(spans_df, key_cols, "left")
        .filter("copies > 1 OR spans IS NOT NULL")
        .select(*key_cols, "first_id", "spans")
    )


def _empty_segments_table() -> pa.Table:
    int_cols = ["bucket", *TEXT_SORT_COLUMNS, "start", "n_windows", "anchor_at"]
    return pa.schema(
        [*((name, pa.int64()) for name in int_cols), ("bytes", pa.binary())]
    ).empty_table()


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of windows whose anchor differs from the previous window's, and the offsets of those anchors.

    A window's anchor is the candidate whose leading bytes have the minimum hash. Ties go to the leftmost.
    """
    words = arrays.sliding_uint64_view(data)
    n_windows = len(data) - window + 1
    n_candidates = window - anchor_bytes + 1
    positions = np.arange(WINDOWS_PER_STEP + n_candidates, dtype=np.uint64)
    hash_mask = ~arrays.BYTE_MASKS[4]
    changes, anchors = [], []
    for start in range(0, n_windows, WINDOWS_PER_STEP):
        minimizers = words[
            start : min(start + WINDOWS_PER_STEP, n_windows) + n_candidates - 1
        ]
        minimizers = (
            minimizers & arrays.BYTE_MASKS[min(anchor_bytes, 8)]
        ) * arrays.GOLDEN & hash_mask | positions[: len(minimizers)]
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        changed = np.flatnonzero(arrays.is_run_start(minimizers))
        changes.append(start + changed)
        anchors.append(start + (minimizers[changed] & ~hash_mask).astype(np.int64))
    changes = np.concatenate(changes)
    anchors = np.concatenate(anchors)
    is_new = arrays.is_run_start(anchors)
    return changes[is_new], anchors[is_new]


def _find_repeated_spans(batches: arrays.Batches, window: int) -> arrays.Batches:
    """Yield the byte spans covered by windows that have an earlier occurrence. Segments must be sorted by bucket."""
    for batch in rebatch_by_key(batches, "bucket"):
        batch = batch.sort_by(
            [(name, "ascending") for name in (*TEXT_SORT_COLUMNS, "start")]
        )
        known_repeats = batch.filter(batch["bytes"].is_null())
        segments = batch.filter(batch["bytes"].is_valid())
        yield _build_span_batch(
            known_repeats,
            known_repeats["start"].to_numpy(),
            known_repeats["n_windows"].to_numpy() + window - 1,
        )
        data, lengths = arrays.unpack(segments["bytes"])
        segment_ids = arrays.lengths_to_segment_ids(lengths - window + 1)
        window_offsets = arrays.concat_ranges(0, lengths - window + 1)
        # Equal windows also have their anchor at the same relative offset.
        first_digits = (
            segments["bucket"].to_numpy() + segments["anchor_at"].to_numpy()
        )[segment_ids] - window_offsets
        tied, is_group_start = find_tied_suffixes(
            data,
            arrays.lengths_to_offsets(lengths)[segment_ids] + window_offsets,
            first_digits,
            window,
        )
        is_repeat = np.zeros(len(segment_ids), dtype=bool)
        is_repeat[tied] = True
        is_repeat[np.minimum.reduceat(tied, np.flatnonzero(is_group_start))] = False
        starts, ends, segment_ids = _merge_overlapping_spans(
            window_offsets[is_repeat],
            window_offsets[is_repeat] + window,
            segment_ids[is_repeat],
        )
        span_segments = segments.select(["high", "low", "start"]).take(segment_ids)
        yield _build_span_batch(
            span_segments, span_segments["start"].to_numpy() + starts, ends - starts
        )


def _build_span_batch(
    segments: pa.RecordBatch, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "high": segments["high"],
            "low": segments["low"],
            "start": starts,
            "end": starts + lengths,
        }
    )


def _merge_spans_per_text(batches: arrays.Batches) -> arrays.Batches:
    """Merge spans and collect them into one row per text. Input must be sorted by text fingerprint and start."""
    for batch in rebatch_by_key(batches, "high"):
        is_text_start = arrays.is_run_start(
            batch["high"].to_numpy(), batch["low"].to_numpy()
        )
        starts, ends, text_indices = _merge_overlapping_spans(
            batch["start"].to_numpy(),
            batch["end"].to_numpy(),
            np.cumsum(is_text_start) - 1,
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        spans_per_text = pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(np.bincount(text_indices)), spans
        )
        yield batch.select(["high", "low"]).filter(is_text_start).append_column(
            "spans", spans_per_text
        )


def _merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. Input must be sorted by group id and start."""
    if not len(starts):
        return starts, ends, group_ids
    running_max_end = np.maximum.accumulate(group_ids << 32 | ends)
    first_indices = np.flatnonzero(
        np.append(True, (group_ids << 32 | starts)[1:] > running_max_end[:-1])
    )
    return (
        starts[first_indices],
        np.maximum.reduceat(ends, first_indices),
        group_ids[first_indices],
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. Spark would otherwise copy the full text for each span."""
    return transform(array(value), func)[0]


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of `data` outside `spans` as a string. Spark concatenates strings without validating their encoding."""
    starts = array_prepend(spans.end, lit(0).cast("long"))
    ends = array_append(spans.start, length(data).cast("long"))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "")
