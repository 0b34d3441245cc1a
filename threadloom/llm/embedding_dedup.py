"""Exact near-duplicate detection for embeddings, using a pigeonhole similarity join over subspaces.

Unit vectors with cosine similarity of at least t lie within a squared distance of 2 - 2t. If their
coordinates are split into blocks, then in at least one block they are within that block's share of
this distance budget. A range join per low-dimensional block therefore finds every link, and candidates
are verified against the original vectors. A random rotation first balances the variance across blocks.

For the range join, each block's space is partitioned into k-d cells of bounded size (tiles). A vector
is assigned to one home tile and replicated as a probe (`is_visitor`) to later tiles within its search
radius. Spark shuffles by tile; each task indexes a tile's home vectors and streams the probes against them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, size, when

from threadloom.llm.common import arrays
from threadloom.llm.common.embeddings import (
    count_by_length,
    hash_sample,
    run_in_passes,
    is_valid_embedding,
    to_matrix,
)
from threadloom.llm.common.frames import fingerprint, working_space
from threadloom.llm.common.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    build_duplicate_groups,
)
from threadloom.operators.joins import lookup_join
from threadloom.operators.sizes import repartition_small_input
from threadloom.storage.scratch import materialize
from threadloom.storage.tables import empty_table

BLOCK_DIMENSIONS = 8
VECTORS_PER_TILE = 8_192
VECTORS_PER_LEAF = 512

# Approximate total number of vector components sampled to fit the k-d cells.
SAMPLE_COMPONENTS = 2**21

# Rotated unit vectors are quantised to this many steps per unit. Their squared distances are then integers
# that float32 represents exactly, so all tasks agree on which blocks a pair is close in.
GRID_SCALE = 1_024

PAIRS_PER_STEP = 2**17
SEED = 7

TILE_BATCH_SCHEMA = "block int, tile int, is_visitor boolean, nodes binary, copies binary, vectors binary"


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    block_dimensions: int = BLOCK_DIMENSIONS,
    vectors_per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Link all vector pairs whose cosine similarity, computed in double precision, is at least `min_cosine`.

    Returns one row per input row: `vec_id`, `n_links`, `component_id` (the smallest id in its connected
    component, including its own) and `kept` (whether the row has that id). `block_dimensions` and
    `vectors_per_tile` affect performance only, never the result.

    - Vectors that are null, empty or zero, or have a null or non-finite component, are never linked.
    - Vectors of different lengths are never linked. The threshold is inclusive.
    - Each row counts separately: duplicate rows link to each other, and a shared id alone creates no link.
    - Rows with a null id can be linked; `component_id` is null only if all ids in the component are null.
    - Columns other than `vec_id` and `embedding` are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    keyed_df = vectors.select(
        "vec_id",
        "embedding",
        when(is_valid_embedding(), fingerprint("embedding")).alias("key"),
    )
    valid_df = keyed_df.filter("key IS NOT NULL")
    with working_space(vectors.sparkSession) as materialize_result:
        nodes = materialize(
            valid_df.groupBy("key")
            .agg(
                *map(
                    expr,
                    [
                        "min(vec_id) first_id",
                        "count(*) copies",
                        "any_value(embedding) embedding",
                    ],
                )
            )
            .withColumn("node", monotonically_increasing_id())
        )
        link_counts = [empty_table(vectors.sparkSession, LINK_COUNTS_SCHEMA)]
        for length, n_vectors in count_by_length(nodes).items():
            same_length_nodes = nodes.filter(size("embedding") == length).select(
                "node", "copies", "embedding"
            )
            space = Subspaces.of(length, min_cosine, block_dimensions)
            link_counts.append(
                _compute_link_counts(
                    same_length_nodes, n_vectors, space, vectors_per_tile
                )
            )
        groups = build_duplicate_groups(nodes, reduce(DataFrame.union, link_counts))
        return materialize_result(
            lookup_join(valid_df.drop("embedding"), groups, "key", "left")
            .unionByName(
                keyed_df.filter("key IS NULL").select("vec_id"),
                allowMissingColumns=True,
            )
            .selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
            )
            .selectExpr("*", "vec_id <=> component_id AS kept")
        )


@dataclass(frozen=True)
class Subspaces:
    """A rotation, the block boundaries (`borders`), and each block's squared-distance budget in grid units."""

    min_cosine: float
    rotation: np.ndarray
    borders: np.ndarray
    budgets: np.ndarray

    @classmethod
    def of(cls, length: int, min_cosine: float, block_dimensions: int) -> Subspaces:
        """Split the dimensions into near-equal blocks, with budgets that allow for worst-case rounding error."""
        boundaries = (
            np.linspace(0, length, ceil(length / block_dimensions) + 1)
            .round()
            .astype(int)
        )
        radius_per_dim = (
            GRID_SCALE * sqrt((2 - 2 * min_cosine) / length) + 1 + sqrt(length) / 256
        )
        rotation = np.rint(
            2**20
            * np.linalg.qr(
                np.random.default_rng(SEED).standard_normal((length, length))
            )[0]
        )
        return cls(
            min_cosine,
            rotation,
            boundaries,
            np.ceil(np.diff(boundaries) * radius_per_dim**2).astype(np.float32),
        )

    def on_grid(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise the vectors. Integer-valued operands keep results identical across machines."""
        scaled, norms = _rescale_with_norms(vectors)
        return np.rint(
            np.rint(scaled * (2**20 / norms[:, None]))
            @ self.rotation
            * (GRID_SCALE / 2**40)
        ).astype(np.float32)

    def part(self, points: np.ndarray, block: int) -> np.ndarray:
        """Return the points' coordinates in the given block."""
        return points[:, self.borders[block] : self.borders[block + 1]]

    def pairs_of_block(self, differences: np.ndarray, block: int) -> np.ndarray:
        """Return the indices of pairs within the total budget for which `block` is the first block within budget."""
        candidate_idx = np.flatnonzero(
            np.einsum("ij,ij->i", differences, differences) <= self.budgets.sum()
        )
        fits_budget = (
            np.add.reduceat(differences[candidate_idx] ** 2, self.borders[:-1], axis=1)
            <= self.budgets
        )
        return candidate_idx[fits_budget.argmax(axis=1) == block]


def build_kd_tree(
    sample: np.ndarray, points_per_tile: float, first_tile: int = 0
) -> tuple:
    """Build a k-d tree over a sample: `(tiles, None)` for a leaf, else `(tiles, (dimension, threshold, left, right))`.

    A leaf cell that cannot be split gets enough tiles to hold its vectors, which are hash-partitioned across them.
    """
    if len(sample) > max(points_per_tile, 16) and np.ptp(sample, axis=0).any():
        dimension = int(sample.var(axis=0).argmax())
        values = sample[:, dimension]
        threshold = min(np.floor(np.median(values)), values.max() - 1) + 0.5
        left = build_kd_tree(sample[values < threshold], points_per_tile, first_tile)
        right = build_kd_tree(sample[values > threshold], points_per_tile, left[0].stop)
        return range(first_tile, right[0].stop), (
            dimension,
            float(threshold),
            left,
            right,
        )
    return (
        range(first_tile, first_tile + max(ceil(len(sample) / points_per_tile), 1)),
        None,
    )


def find_cells_in_range(
    tree: tuple, points: np.ndarray, budget: float
) -> Iterator[tuple[range, np.ndarray]]:
    """Yield each cell's tiles and the indices of the points whose squared distance to the cell is within `budget`."""
    axes = points.T.astype(np.float64, order="C")
    stack = [(tree, {}, np.arange(len(points)), np.zeros(len(points)))]
    while stack:
        (tiles, split), bounding_box, point_idx, distances = stack.pop()
        if split is None:
            yield tiles, point_idx
            continue
        dimension, threshold, left, right = split
        values, (lower, upper) = axes[dimension][point_idx], bounding_box.get(
            dimension, (-np.inf, np.inf)
        )
        other_dim_distances = distances - (values - values.clip(lower, upper)) ** 2
        for child, bounds in ((left, (lower, threshold)), (right, (threshold, upper))):
            child_distances = other_dim_distances + (values - values.clip(*bounds)) ** 2
            if len(in_range := np.flatnonzero(child_distances <= budget)):
                stack.append(
                    (
                        child,
                        {**bounding_box, dimension: bounds},
                        point_idx[in_range],
                        child_distances[in_range],
                    )
                )


class _VectorBatch:
    """Vectors decoded from `TILE_BATCH_SCHEMA` rows."""

    def __init__(self, batch: pa.RecordBatch, space: Subspaces, dtype: np.dtype):
        self.nodes, self.copies = (
            arrays.unpack(batch[name], np.int64)[0] for name in ("nodes", "copies")
        )
        vectors = arrays.unpack(batch["vectors"], dtype)[0].reshape(len(self.nodes), -1)
        self.vectors = vectors
        self.points = space.on_grid(vectors)


class _RangeIndex:
    """A k-d tree index of a tile's home vectors (`residents`) over one block's coordinates."""

    def __init__(self, home_vectors: _VectorBatch, space: Subspaces, block: int):
        self.residents = home_vectors
        self.space = space
        self.block = block
        self.tree = build_kd_tree(
            space.part(home_vectors.points, block), VECTORS_PER_LEAF
        )
        self.leaves = dict(
            find_cells_in_range(self.tree, space.part(home_vectors.points, block), 0)
        )
        self.ranks = np.argsort(np.concatenate(list(self.leaves.values())))

    def links(self, probes: _VectorBatch) -> pa.RecordBatch:
        """Count links between the home vectors and `probes`, excluding links found by an earlier block.

        Pass the home vectors as `probes` for a self-join.
        """
        home_vectors, space = self.residents, self.space
        batches = [home_vectors] if probes is home_vectors else [home_vectors, probes]
        counter = LinkCounter(
            *np.hstack([(batch.nodes, batch.copies) for batch in batches])
        )
        for probe_idx, home_idx in self._candidates(probes):
            differences = probes.points.take(probe_idx, axis=0)
            differences -= home_vectors.points.take(home_idx, axis=0)
            if len(block_pairs := space.pairs_of_block(differences, self.block)):
                probe_idx = probe_idx[block_pairs]
                home_idx = home_idx[block_pairs]
                is_link = (
                    _cosine_similarities(
                        probes.vectors[probe_idx], home_vectors.vectors[home_idx]
                    )
                    >= space.min_cosine
                )
                if probes is home_vectors:
                    is_link &= self.ranks[home_idx] < self.ranks[probe_idx]
                counter.add(
                    len(counter.nodes) - len(probes.nodes) + probe_idx[is_link],
                    home_idx[is_link],
                )
        return counter.rows()

    def _candidates(
        self, probes: _VectorBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the range join, yielding batches of (probe, home vector) index pairs within the block's budget."""
        space, block = self.space, self.block
        probe_factors, home_factors = _build_distance_factors(
            space, block, probes.points, self.residents.points
        )
        block0_probe_factors, block0_home_factors = _build_distance_factors(
            space, 0, probes.points, self.residents.points
        )
        for leaf, probe_idx in find_cells_in_range(
            self.tree, space.part(probes.points, block), space.budgets[block]
        ):
            home_idx = self.leaves[leaf]
            if probes is self.residents:
                probe_idx = probe_idx[self.ranks[probe_idx] > self.ranks[home_idx[0]]]
            for probe_chunk in np.array_split(
                probe_idx, 1 + len(probe_idx) * len(home_idx) // PAIRS_PER_STEP
            ):
                pairs = np.flatnonzero(
                    probe_factors[probe_chunk] @ home_factors[:, home_idx] <= 0
                )
                if block and 20 * len(pairs) > len(probe_chunk) * len(home_idx):
                    # In a dense cluster, it is cheaper to prune the many pairs covered by the first block up front.
                    pairs = pairs[
                        (
                            block0_probe_factors[probe_chunk]
                            @ block0_home_factors[:, home_idx]
                        ).ravel()[pairs]
                        > 0
                    ]
                for pair_chunk in np.array_split(
                    pairs, 1 + len(pairs) * len(space.rotation) // PAIRS_PER_STEP
                ):
                    yield probe_chunk[pair_chunk // len(home_idx)], home_idx[
                        pair_chunk % len(home_idx)
                    ]


def _compute_link_counts(
    nodes: DataFrame, n_vectors: int, space: Subspaces, vectors_per_tile: int
) -> DataFrame:
    """Compute link counts for distinct vectors of the same length."""
    length = len(space.rotation)
    sample_table = hash_sample(
        nodes.select("embedding"), n_vectors, ceil(SAMPLE_COMPONENTS / length)
    ).toArrow()
    sample = to_matrix(sample_table["embedding"], length)
    dtype = sample.dtype
    points = space.on_grid(sample)
    points_per_tile = vectors_per_tile * max(len(sample), 1) / n_vectors
    trees = [
        build_kd_tree(space.part(points, block), points_per_tile)
        for block in range(len(space.budgets))
    ]
    # Estimate the fraction of vectors each tile receives: those in range whose home tile is this or an earlier one.
    tile_fractions = {
        (block, tile): len(point_idx) / max(len(sample), 1) * (tile + 1) / len(tree[0])
        for block, tree in enumerate(trees)
        for tiles, point_idx in find_cells_in_range(
            tree, space.part(points, block), space.budgets[block]
        )
        for tile in tiles
    }
    # The trees are no larger than the sample, so they are safe to broadcast.
    all_tiles, broadcast = sorted(
        tile_fractions
    ), nodes.sparkSession.sparkContext.broadcast((vars(space), trees))

    def join_tile_range(tile_range: range) -> DataFrame:
        tile_bounds = all_tiles[tile_range[0]], all_tiles[tile_range[-1]]
        # Sort the rows so that a retried task produces the same tile batches.
        return (
            repartition_small_input(nodes)
            .sortWithinPartitions("node")
            .mapInArrow(
                lambda batches: _build_tile_batches(
                    batches,
                    Subspaces(**broadcast.value[0]),
                    broadcast.value[1],
                    *tile_bounds,
                ),
                TILE_BATCH_SCHEMA,
            )
            .repartition("block", "tile")
            .sortWithinPartitions("block", "tile", "is_visitor")
            .mapInArrow(
                lambda batches: _join_tiles(
                    batches, Subspaces(**broadcast.value[0]), dtype
                ),
                LINK_COUNTS_SCHEMA,
            )
        )

    return run_in_passes(
        [tile_fractions[tile] for tile in all_tiles],
        n_vectors * length * dtype.itemsize,
        join_tile_range,
    )


def _build_tile_batches(
    batches: arrays.Batches, space: Subspaces, trees: list, first: tuple, last: tuple
) -> arrays.Batches:
    """Pack each batch into a row of home vectors and a row of probes per (block, tile) from `first` to `last`."""
    column_names = ["block", "tile", "is_visitor", "nodes", "copies", "vectors"]
    for batch in batches:
        nodes, copies = batch["node"].to_numpy(), batch["copies"].to_numpy()
        vectors = to_matrix(batch["embedding"], len(space.rotation))
        points = space.on_grid(vectors)
        hashes = (arrays.mix64(nodes.view(np.uint64)) >> 1).view(np.int64)
        for block in range(first[0], last[0] + 1):
            for tile, is_probe, row_idx in _assign_to_tiles(
                trees[block], space.part(points, block), space.budgets[block], hashes
            ):
                if len(row_idx) and first <= (block, tile) <= last:
                    payload = (
                        [column[row_idx].tobytes()]
                        for column in (nodes, copies, vectors)
                    )
                    yield pa.record_batch(
                        [[np.int32(block)], [np.int32(tile)], [is_probe], *payload],
                        column_names,
                    )


def _assign_to_tiles(
    tree: tuple, points: np.ndarray, budget: float, hashes: np.ndarray
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """For each tile, yield the indices of its home points, then those of in-range probes from earlier tiles."""
    home_tiles = np.zeros(len(points), dtype=np.int64)
    for tiles, home_idx in find_cells_in_range(tree, points, 0):
        home_tiles[home_idx] = tiles.start + hashes[home_idx] % len(tiles)
    for tiles, point_idx in find_cells_in_range(tree, points, budget):
        for tile in tiles:
            yield tile, False, point_idx[home_tiles[point_idx] == tile]
            yield tile, True, point_idx[home_tiles[point_idx] < tile]


def _join_tiles(
    batches: arrays.Batches, space: Subspaces, dtype: np.dtype
) -> arrays.Batches:
    """Yield link counts from sorted tile batches: self-join each tile's home vectors, then join them to its probes."""

    def iter_runs() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("block", "tile", "is_visitor")
            ]
            starts = np.flatnonzero(arrays.is_run_start(*keys))
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                yield tuple(key[start] for key in keys), batch[start:stop]

    indexed_tile, index = None, None
    for (block, tile, is_probe), parts in groupby(iter_runs(), key=lambda run: run[0]):
        if not is_probe:
            home_vectors = _VectorBatch(
                pa.concat_batches([part for _, part in parts]), space, dtype
            )
            indexed_tile, index = (block, tile), _RangeIndex(home_vectors, space, block)
            yield index.links(home_vectors)
        elif indexed_tile == (block, tile):
            yield from (
                index.links(_VectorBatch(part, space, dtype)) for _, part in parts
            )


def _build_distance_factors(
    space: Subspaces, block: int, probes: np.ndarray, home_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product gives the pairwise squared distances in this block, minus its budget."""
    probe_coords = space.part(probes, block)
    home_coords = space.part(home_points, block)
    return (
        np.column_stack(
            [
                probe_coords,
                np.ones_like(probe_coords[:, 0]),
                (probe_coords**2).sum(axis=1) - space.budgets[block],
            ]
        ),
        np.vstack(
            [
                -2 * home_coords.T,
                (home_coords**2).sum(axis=1),
                np.ones_like(home_coords[:, 0]),
            ]
        ),
    )


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    (left_scaled, left_norms), (right_scaled, right_norms) = _rescale_with_norms(
        left
    ), _rescale_with_norms(right)
    return (left_scaled * right_scaled).sum(axis=1) / (left_norms * right_norms)


def _rescale_with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as float64, and their norms. Scaling by a power of two is exact and prevents overflow."""
    vectors_f64 = vectors.astype(np.float64)
    if vectors.dtype == np.float64:
        vectors_f64 = np.ldexp(
            vectors_f64, -np.frexp(np.abs(vectors_f64).max(axis=1, keepdims=True))[1]
        )
    return vectors_f64, np.sqrt((vectors_f64 * vectors_f64).sum(axis=1))
