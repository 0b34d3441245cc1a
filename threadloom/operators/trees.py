"""Compute depth, root and subtree aggregates for forests of any depth using pointer doubling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from threadloom.operators.batches import measure_sorted_trees
from threadloom.operators.joins import lookup_join
from threadloom.operators.skew import transform_with_skew_split, find_hot_keys
from threadloom.storage.scratch import materialize, materialize_with_totals

TREE_METRICS = ("depth", "size", "height", "total")


def compute_tree_metrics(nodes: DataFrame) -> DataFrame:
    """Compute each node's root, depth and subtree aggregates.

    `nodes` has `tree`, `node` (unique), `parent` (null for a root) and an integer `weight`. Parents
    are resolved only within the same `tree`. Returns one row per node with

    root    the node's root ancestor, or itself if it is a root
    depth   the number of nodes on the path to the root, including both ends
    size    the number of nodes in its subtree, including itself
    height  the number of edges to its deepest descendant
    total   the sum of `weight` over its subtree

    All five are null for nodes below a missing parent, and for those in or below a cycle.

    Each node tracks the ancestor `stride` levels above it and aggregates over descendants fewer
    than `stride` levels below it. Each iteration doubles `stride`, so depth d takes log2(d) iterations
    and no ancestor lists are built. Regular trees are shuffled once and processed within a single
    task; trees with a hot key run each iteration as a distributed join.
    """
    weighted = nodes.selectExpr(
        "tree", "node", "parent", "coalesce(cast(weight AS bigint), 0L) AS weight"
    )
    return transform_with_skew_split(
        weighted,
        find_hot_keys(nodes, ["tree"]),
        ordinary=_compute_metrics_in_partitions,
        large=_compute_metrics_with_joins,
    )


def _compute_metrics_in_partitions(nodes: DataFrame) -> DataFrame:
    types = dict(nodes.dtypes)
    columns = [
        f"tree {types['tree']}",
        f"node {types['node']}",
        f"root {types['node']}",
    ]
    schema = ", ".join([*columns, *(f"{name} bigint" for name in TREE_METRICS)])
    return (
        nodes.repartition("tree")
        .sortWithinPartitions("tree")
        .mapInArrow(measure_sorted_trees, schema)
    )


def _compute_metrics_with_joins(nodes: DataFrame) -> DataFrame:
    """Compute tree metrics with iterative joins. Converged nodes leave the active set, so later iterations are cheap."""
    active = materialize(
        nodes.selectExpr(
            "tree",
            "node",
            "parent AS ancestor",
            "IF(parent IS NULL, node, NULL) AS root",
            "1L AS depth",
            "1L AS size",
            "0L AS height",
            "weight AS total",
        )
    )
    finished, stride = [], 1
    while True:
        state, counts = materialize_with_totals(
            _apply_pointer_doubling(active, stride),
            climbing=expr("count(ancestor)"),
            arrived=expr(f"count_if(root IS NOT NULL AND depth > {stride})"),
        )
        stride *= 2
        # If no node resolved its root in this iteration, none will later: the rest have no reachable root.
        if not counts["climbing"] or not counts["arrived"]:
            finished.append(state)
            break
        is_active = expr(f"ancestor IS NOT NULL OR height >= {stride - 1}")
        finished.append(state.filter(~is_active))
        active = state.filter(is_active)
    metric_exprs = [
        f"IF(root IS NULL, NULL, {name}) AS {name}" for name in TREE_METRICS
    ]
    return reduce(DataFrame.unionByName, finished).selectExpr(
        "tree", "node", "root", *metric_exprs
    )


def _apply_pointer_doubling(state: DataFrame, stride: int) -> DataFrame:
    """Run one iteration: merge each node's subtree aggregates into its ancestor and jump to that ancestor's pointer."""
    unresolved = state.filter("ancestor IS NOT NULL")
    ancestors = state.selectExpr(
        "tree",
        "node AS ancestor",
        "ancestor AS next",
        "root AS found",
        "depth AS further",
    )
    advanced = lookup_join(
        unresolved, ancestors, ["tree", "ancestor"], "left"
    ).selectExpr(
        "tree",
        "node",
        "next AS ancestor",
        "found AS root",
        "depth + further AS depth",
        "size",
        "height",
        "total",
    )
    descendant_metrics = unresolved.groupBy("tree", col("ancestor").alias("node")).agg(
        expr("sum(size) AS size_below"),
        expr("max(height) AS height_below"),
        expr("sum(total) AS total_below"),
    )
    return (
        advanced.unionByName(state.filter("ancestor IS NULL"))
        .join(descendant_metrics, ["tree", "node"], "left")
        .selectExpr(
            "tree",
            "node",
            "ancestor",
            "root",
            "depth",
            "size + coalesce(size_below, 0) AS size",
            f"coalesce(height_below + {stride}, height) AS height",
            "total + coalesce(total_below, 0) AS total",
        )
    )
