"""Approximate nearest neighbour search using shifted Hilbert curves (Liao, Lopez and Leutenegger, 2001).

For each curve, vectors are projected onto a few random directions, shifted, and sorted by Hilbert key.
Nearby vectors usually have nearby keys, and neighbours separated on one curve tend to be close on
another. Spark range-partitions each curve by key. Each query is compared with a window of ranges
around its own key, and the top matches from all windows are merged by exact distance.

The required window size depends on the data: a few ranges for clustered embeddings, but a large
fraction of the table for isotropic noise. It is therefore calibrated by running a brute-force search
for a bounded sample of queries and choosing the smallest window that achieves `target_recall` on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, size

from threadloom.llm.common import arrays
from threadloom.llm.common.embeddings import (
    count_by_length,
    hash_sample,
    run_in_passes,
    is_valid_embedding,
    to_matrix,
)
from threadloom.llm.common.frames import fingerprint, working_space
from threadloom.operators.joins import lookup_join
from threadloom.operators.ranking import get_top_k_per_group
from threadloom.operators.sizes import repartition_small_input
from threadloom.storage.scratch import materialize
from threadloom.storage.tables import empty_table

# Each key uses a fixed number of bits per projected dimension. The remaining bits break ties within a cell.
CURVE_DIMENSIONS = 12
BITS_PER_DIMENSION = 4

# Target number of ranges on each side of a search window, subject to these range size limits.
RANGES_PER_SIDE = 4
MIN_RANGE_ROWS, MAX_RANGE_ROWS = 16, 8_192

PAIRS_PER_STEP = 2**20
SEED = 7

MATCH_SCHEMA = "query long, node long, distance double"


@dataclass(frozen=True)
class SearchSettings:
    """Number of curves, target recall for window calibration, and size limits for samples collected to the driver.

    Sample sizes are approximate: `fit_components` vector components fit the curves' centre and scale,
    `key_sample` vectors determine the range boundaries, and `probe_queries` queries calibrate the window.
    """

    n_curves: int = 8
    target_recall: float = 0.97
    fit_components: int = 2**19
    key_sample: int = 2**18
    probe_queries: int = 256


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours in `vectors` by Euclidean distance, excluding its own id.

    Both inputs have `vec_id` and `embedding` columns. Returns `query_id`, `rank` (1-based), `vec_id` and
    `score`, the exact distance in double precision. Ties are broken by the smaller id.

    - Rows are skipped if the id is null, or the vector is null, empty or zero or has a null or
      non-finite component. Vectors of different lengths are never compared.
    - A query returns fewer than `k` rows only if there are no more candidates.
    - Duplicate rows count once. An id with several vectors is scored by its nearest one.
    - Other columns are ignored.
    """
    spark = vectors.sparkSession
    with working_space(spark) as materialize_result:
        # Deduplicate identical vectors before searching. No query needs more than their k + 1 smallest ids.
        keyed_vectors = get_top_k_per_group(
            _fingerprint_vectors(vectors).dropDuplicates(["key", "vec_id"]),
            ["key"],
            ["vec_id"],
            k + 1,
        )
        nodes = _deduplicate_with_ids(
            keyed_vectors, "node", expr("collect_list(vec_id) AS ids")
        )
        keyed_queries = _fingerprint_vectors(queries)
        distinct_queries = _deduplicate_with_ids(keyed_queries, "query")
        node_counts = count_by_length(nodes)
        matches = [empty_table(spark, MATCH_SCHEMA)]
        for length, n_queries in count_by_length(distinct_queries).items():
            if length in node_counts:
                has_length = size("embedding") == length
                search = _KnnSearch(
                    nodes.filter(has_length),
                    node_counts[length],
                    length,
                    k + 1,
                    settings,
                )
                matches.append(
                    search.matches(distinct_queries.filter(has_length), n_queries)
                )
        merged = (
            reduce(DataFrame.union, matches)
            .groupBy("query", "node")
            .agg(expr("min(distance) AS score"))
        )
        candidates = lookup_join(
            materialize(merged), nodes.select("node", "ids"), "node"
        )
        top_matches = _select_top_k(
            candidates.selectExpr("query", "explode(ids) AS vec_id", "score"),
            "query",
            k + 1,
        )
        match_lists = top_matches.groupBy("query").agg(
            expr("collect_list(struct(vec_id, score)) AS found")
        )
        matches_by_key = distinct_queries.select("key", "query").join(
            match_lists, "query"
        )
        matched_queries = lookup_join(
            keyed_queries.selectExpr("key", "vec_id AS query_id"), matches_by_key, "key"
        )
        neighbours = matched_queries.selectExpr("query_id", "inline(found)").filter(
            "vec_id != query_id"
        )
        return materialize_result(
            _select_top_k(neighbours, "query_id", k).selectExpr(
                "query_id", "rank_no AS rank", "vec_id", "score"
            )
        )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates below `2**bits` (Skilling, 2004)."""
    axes = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in range(len(axes)):
            is_bit_set = axes[axis] >> level & 1
            swap_bits = (axes[0] ^ axes[axis]) & low_mask * (1 - is_bit_set)
            axes[axis] = axes[axis] ^ swap_bits
            axes[0] = axes[0] ^ (swap_bits | low_mask * is_bit_set)
    gray = np.zeros(len(cells), dtype=np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray = gray << 1 | axis >> level & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


@dataclass(frozen=True)
class HilbertCurves:
    """Per-curve projections and shifts that map centred vectors into the unit cube."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int) -> HilbertCurves:
        """Fit curves whose unit cubes span six robust standard deviations of the sample."""
        rng = np.random.default_rng(SEED)
        length = sample.shape[1]
        n_dimensions = min(CURVE_DIMENSIONS, length)
        centre = np.median(sample, axis=0).astype(np.float64)
        directions = np.linalg.qr(
            rng.standard_normal((n_curves, length, n_dimensions))
        )[0]
        robust_std = 1.4826 * np.median(
            np.abs((sample - centre) @ directions), axis=(1, 2), keepdims=True
        )
        shifts = rng.uniform(0.45, 0.55, (n_curves, 1, n_dimensions))
        return cls(
            centre, directions / (6 * np.where(robust_std > 0, robust_std, 1)), shifts
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the vectors' keys, one row per curve. The low bits hold a hash so that dense cells can be split."""
        vectors_f64 = vectors.astype(np.float64) + 0.0
        unit_coords = np.nan_to_num(
            (vectors_f64 - self.centre) @ self.projections + self.shifts
        ).clip(0, 1 - 1e-9)
        cells = (unit_coords * 2**BITS_PER_DIMENSION).reshape(-1, unit_coords.shape[-1])
        n_hash_bits = 63 - BITS_PER_DIMENSION * unit_coords.shape[-1]
        sizes = np.full(len(vectors_f64), 8 * vectors_f64.shape[1])
        hashes = arrays.hash_spans(
            vectors_f64.view(np.uint8).ravel(),
            arrays.lengths_to_offsets(sizes)[:-1],
            sizes,
        )
        cell_keys = hilbert_keys(cells, BITS_PER_DIMENSION).reshape(
            len(self.shifts), -1
        )
        return cell_keys << n_hash_bits | (hashes >> 64 - n_hash_bits).view(np.int64)


class _KnnSearch:
    """Search over `n_nodes` distinct vectors of the same `length` for each query's top `k` matches, including ties."""

    def __init__(
        self,
        nodes: DataFrame,
        n_nodes: int,
        length: int,
        k: int,
        settings: SearchSettings,
    ):
        self.nodes = nodes
        self.n_nodes = n_nodes
        self.length = length
        self.k = k
        self.settings = settings
        self.share = nodes.sparkSession.sparkContext.broadcast
        sample = self._sample(
            nodes, n_nodes, max(settings.fit_components // length, 64)
        )
        self.curves = HilbertCurves.fit(sample, settings.n_curves)

    def matches(self, queries: DataFrame, n_queries: int) -> DataFrame:
        """Return `MATCH_SCHEMA` rows with the nearest nodes that each task finds in each query's windows."""
        sampled_keys = self._sampled_keys()
        rows_per_key = self.n_nodes / sampled_keys.shape[1]
        window = max(
            self._window(queries, n_queries, sampled_keys),
            ceil(2 * self.k / rows_per_key),
        )
        range_rows = np.clip(
            window * rows_per_key / RANGES_PER_SIDE, MIN_RANGE_ROWS, MAX_RANGE_ROWS
        )
        step = ceil(range_rows / rows_per_key)
        boundaries = self.share(sampled_keys[:, step::step])
        curves = self.curves
        length = self.length
        k = self.k

        def assign_ranges(
            df: DataFrame, id_col: str, radius: int, curve_ids: range
        ) -> DataFrame:
            schema = f"range long, is_query boolean, number long, embedding {dict(df.dtypes)['embedding']}"
            return repartition_small_input(df.select(id_col, "embedding")).mapInArrow(
                lambda batches: _assign_to_ranges(
                    batches,
                    curves,
                    curve_ids,
                    boundaries.value,
                    radius,
                    id_col == "query",
                ),
                schema,
            )

        def search_curves(curve_ids: range) -> DataFrame:
            ranges = assign_ranges(self.nodes, "node", 0, curve_ids).union(
                assign_ranges(queries, "query", ceil(window / step), curve_ids)
            )
            sorted_df = ranges.repartitionByRange("range").sortWithinPartitions(
                "range", "is_query"
            )
            return sorted_df.mapInArrow(
                lambda batches: _merge_top_k(_search_ranges(batches, length, k), k),
                MATCH_SCHEMA,
            )

        return run_in_passes(
            [1] * self.settings.n_curves, self.n_nodes * length * 4, search_curves
        )

    def _sample(self, df: DataFrame, n_rows: int, sample_size: int) -> np.ndarray:
        sample_df = hash_sample(df.select("embedding"), n_rows, sample_size)
        return to_matrix(sample_df.toArrow()["embedding"], self.length)

    def _sampled_keys(self) -> np.ndarray:
        """Return the sorted Hilbert keys of a sample of nodes, one row per curve."""
        curves, length = self.curves, self.length

        def compute_keys(batches: arrays.Batches) -> arrays.Batches:
            for batch in batches:
                keys = curves.keys(to_matrix(batch["embedding"], length))
                yield pa.record_batch({"keys": [keys.T.tobytes()]})

        sample_df = hash_sample(
            self.nodes.select("embedding"), self.n_nodes, self.settings.key_sample
        )
        keys = arrays.unpack(
            sample_df.mapInArrow(compute_keys, "keys binary").toArrow()["keys"],
            np.int64,
        )[0]
        return np.sort(keys.reshape(-1, self.settings.n_curves).T, axis=1)

    def _window(
        self, queries: DataFrame, n_queries: int, sampled_keys: np.ndarray
    ) -> int:
        """Return the window radius, in sampled keys, needed to achieve the target recall on the probe queries."""
        probes = self._sample(queries, n_queries, self.settings.probe_queries)
        broadcast_probes = self.share(probes)
        length = self.length
        k = self.k

        def brute_force_search(batches: arrays.Batches) -> arrays.Batches:
            for batch in batches:
                for probe_idx, row_idx, distances in _find_nearest_candidates(
                    broadcast_probes.value, to_matrix(batch["embedding"], length), k
                ):
                    yield pa.record_batch(
                        {
                            "embedding": batch[0].take(row_idx),
                            "probe": probe_idx,
                            "distance": distances,
                        }
                    )

        candidates = repartition_small_input(self.nodes.select("embedding"))
        matches = candidates.mapInArrow(
            brute_force_search,
            f"embedding {candidates.dtypes[0][1]}, probe long, distance double",
        )
        ground_truth = (
            get_top_k_per_group(matches, ["probe"], ["distance", "embedding"], k)
            .filter("distance > 0")
            .toArrow()
        )
        if not len(ground_truth):
            return 0
        pair_keys = map(
            self.curves.keys,
            (
                probes[ground_truth["probe"].to_numpy()],
                to_matrix(ground_truth["embedding"], length),
            ),
        )
        rank_gaps = [
            abs(keys.searchsorted(left) - keys.searchsorted(right))
            for keys, left, right in zip(sampled_keys, *pair_keys)
        ]
        return (
            int(
                np.quantile(
                    np.min(rank_gaps, axis=0),
                    self.settings.target_recall,
                    method="higher",
                )
            )
            + 1
        )


def _fingerprint_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.filter(is_valid_embedding() & col("vec_id").isNotNull())
    return valid_df.select("vec_id", "embedding", fingerprint("embedding").alias("key"))


def _deduplicate_with_ids(
    keyed_df: DataFrame, id_col: str, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate vectors by key and assign ids, materializing the result to keep the ids stable across retries."""
    distinct_df = keyed_df.groupBy("key").agg(
        expr("any_value(embedding) AS embedding"), *extra_aggs
    )
    return materialize(distinct_df.withColumn(id_col, monotonically_increasing_id()))


def _select_top_k(matches: DataFrame, query_col: str, k: int) -> DataFrame:
    distinct_matches = matches.groupBy(query_col, "vec_id").agg(
        expr("min(score) AS score")
    )
    return get_top_k_per_group(distinct_matches, [query_col], ["score", "vec_id"], k)


def _assign_to_ranges(
    batches: arrays.Batches,
    curves: HilbertCurves,
    curve_ids: range,
    boundaries: np.ndarray,
    radius: int,
    is_query: bool,
) -> arrays.Batches:
    """Replicate each row to its home range and `radius` ranges on either side, for each curve in `curve_ids`."""
    n_ranges = boundaries.shape[1] + 1
    selected_curves = replace(
        curves,
        projections=curves.projections[curve_ids],
        shifts=curves.shifts[curve_ids],
    )
    for batch in batches:
        for curve_id, keys in zip(
            curve_ids,
            selected_curves.keys(to_matrix(batch["embedding"], len(curves.centre))),
        ):
            home_ranges = np.searchsorted(boundaries[curve_id], keys, "right")
            for offset in range(-radius, radius + 1):
                row_idx = np.flatnonzero(
                    (home_ranges + offset >= 0) & (home_ranges + offset < n_ranges)
                )
                key_columns = [
                    curve_id * n_ranges + home_ranges[row_idx] + offset,
                    np.full(len(row_idx), is_query),
                ]
                yield pa.record_batch(
                    key_columns + batch.take(row_idx).columns,
                    ["range", "is_query", "number", "embedding"],
                )


def _search_ranges(
    batches: arrays.Batches, length: int, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Buffer one range's nodes at a time and stream its queries against them. Yield query ids, node ids and distances."""
    current_range, node_batches = None, []
    for batch in batches:
        ranges = batch["range"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(arrays.is_run_start(ranges, is_query))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            run = batch[start:stop]
            if ranges[start] != current_range:
                current_range, node_batches = ranges[start], []
            if not is_query[start]:
                node_batches.append(run)
            elif node_batches:
                nodes = pa.concat_batches(node_batches)
                vectors = (
                    to_matrix(rows["embedding"], length) for rows in (run, nodes)
                )
                for query_idx, node_idx, distances in _find_nearest_candidates(
                    *vectors, k
                ):
                    yield run["number"].to_numpy()[query_idx], nodes[
                        "number"
                    ].to_numpy()[node_idx], distances


def _merge_top_k(matches: Iterator[tuple[np.ndarray, ...]], k: int) -> arrays.Batches:
    """Reduce a task's buffered matches to the top `k` per query (with ties), since adjacent ranges share queries."""

    def merge_parts(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(column) for column in zip(*parts)]
        order = np.lexsort((columns[1], columns[2], columns[0]))
        order = order[arrays.is_run_start(columns[0][order], columns[1][order])]
        queries, nodes, distances = (column[order] for column in columns)
        _, starts, counts = np.unique(queries, return_index=True, return_counts=True)
        is_top_k = distances <= np.repeat(
            distances[starts + np.minimum(counts, k) - 1], counts
        )
        return pa.record_batch(
            {"query": queries, "node": nodes, "distance": distances}
        ).filter(is_top_k)

    buffer, n_buffered = [], 0
    for part in matches:
        buffer.append(part)
        if (n_buffered := n_buffered + len(part[0])) >= PAIRS_PER_STEP:
            yield merge_parts(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield merge_parts(buffer)


def _find_nearest_candidates(
    queries: np.ndarray, nodes: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield query indices, node indices and exact distances for nodes that may be among a query's `k` nearest.

    Candidates are selected using a matrix product, with a tolerance for rounding error.
    """
    queries = queries.astype(np.float64)
    nodes = nodes.astype(np.float64)
    centre = nodes.mean(axis=0)
    centred = nodes - centre
    kth = min(k, len(nodes)) - 1
    sq_norms = (centred**2).sum(axis=1)
    batch_size = max(PAIRS_PER_STEP // len(nodes), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size] - centre
        approx_scores = sq_norms - 2 * batch @ centred.T
        tolerance = 1e-12 * (sq_norms.max() + (batch**2).sum(axis=1))
        query_idx, node_idx = np.nonzero(
            ~(
                approx_scores
                > (np.partition(approx_scores, kth, axis=1)[:, kth] + tolerance)[
                    :, None
                ]
            )
        )
        for chunk in np.array_split(
            np.arange(len(query_idx)),
            1 + len(query_idx) * nodes.shape[1] // PAIRS_PER_STEP,
        ):
            differences = queries[start + query_idx[chunk]] - nodes[node_idx[chunk]]
            yield start + query_idx[chunk], node_idx[chunk], np.sqrt(
                (differences**2).sum(axis=1)
            )
