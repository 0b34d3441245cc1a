"""Python transformations that run on executors, over Arrow batches that Spark has partitioned and sorted."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def distinct_within_batches(batches: Batches) -> Batches:
    """Deduplicate the rows within each batch."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by `key` so that all rows with the same key are in one batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (buffered and buffered[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def measure_sorted_trees(batches: Batches) -> Batches:
    """Implement `trees.compute_tree_metrics` for nodes sorted by tree. Buffers one batch and one tree at a time."""
    for batch in rebatch_by_key(batches, "tree"):
        yield _compute_tree_metrics(pa.table(batch))


def products_in_cells(batches: Batches, k: int) -> Batches:
    """Yield the positive pairwise dot products within each `piece`. Input must be sorted by piece and item.

    If a piece covers its entire cell, pairs that can't be in the top `k` of either item are pruned.
    """
    for batch in rebatch_by_key(batches, "piece"):
        pieces = batch["piece"].to_numpy()
        n_slices = batch["n_slices"].to_numpy()
        pairs = []
        offsets = np.append(0, np.cumsum(batch["words"].value_lengths()))
        words, weights = (
            batch[name].flatten().to_numpy() for name in ("words", "weights")
        )
        boundaries = [0, *np.flatnonzero(pieces[1:] != pieces[:-1]) + 1, len(pieces)]
        for start, stop in zip(boundaries, boundaries[1:]):
            entries = slice(offsets[start], offsets[stop])
            products = _pairwise_dot_products(
                words[entries], weights[entries], np.diff(offsets[start : stop + 1])
            )
            thresholds = (
                np.sort(products)[:, -k] - 1e-11
                if n_slices[start] == 1 and len(products) > k
                else np.zeros(1)
            )
            left, right = np.nonzero(
                np.triu(
                    (products >= np.minimum.outer(thresholds, thresholds))
                    & (products > 0)
                )
            )
            pairs.append((start + left, start + right, products[left, right]))
        left, right, products = map(np.concatenate, zip(*pairs))
        columns = [
            batch["cell"].take(left),
            batch["item"].take(left),
            batch["item"].take(right),
            products,
        ]
        yield pa.record_batch(columns, ["cell", "one", "other", "product"])


def _compute_tree_metrics(nodes: pa.Table) -> pa.RecordBatch:
    """Compute metrics for entire trees by pointer doubling. Pointers are row indices, with -1 for null."""
    tree, node, parent = (
        nodes[name].combine_chunks() for name in ("tree", "node", "parent")
    )
    tree_indices = tree.dictionary_encode().indices.to_numpy()
    ancestor = pc.index_in(parent, node).fill_null(-1).to_numpy()
    ancestor = np.where(tree_indices[ancestor] == tree_indices, ancestor, -1)
    root = np.where(parent.is_null(), np.arange(len(node)), -1)
    total = np.array(nodes["weight"], dtype=np.int64)
    depth = np.ones_like(total)
    size = np.ones_like(total)
    height = np.zeros_like(total)
    active, stride = np.flatnonzero(ancestor >= 0), 1
    while active.size and stride < len(node):
        active_ancestors = ancestor[active]
        np.add.at(size, active_ancestors, size[active])
        np.add.at(total, active_ancestors, total[active])
        np.maximum.at(height, active_ancestors, height[active] + stride)
        depth[active] += depth[active_ancestors]
        root[active], ancestor[active] = (
            root[active_ancestors],
            ancestor[active_ancestors],
        )
        active = active[ancestor[active] >= 0]
        stride = stride * 2
    root_indices, *metrics = [
        pa.array(values, mask=root < 0) for values in (root, depth, size, height, total)
    ]
    names = ["tree", "node", "root", "depth", "size", "height", "total"]
    return pa.record_batch([tree, node, node.take(root_indices), *metrics], names)


def _pairwise_dot_products(
    words: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the dot product of every pair of sparse vectors, skipping words that occur in only one vector."""
    _, word_indices, doc_frequencies = np.unique(
        words, return_inverse=True, return_counts=True
    )
    is_shared = doc_frequencies > 1
    shared_mask = is_shared[word_indices]
    matrix = np.zeros((len(lengths), is_shared.sum()))
    matrix[
        np.repeat(np.arange(len(lengths)), lengths)[shared_mask],
        np.cumsum(is_shared)[word_indices[shared_mask]] - 1,
    ] = weights[shared_mask]
    products = matrix @ matrix.T
    np.fill_diagonal(products, 0)
    return products
