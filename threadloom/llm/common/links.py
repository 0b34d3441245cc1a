"""Aggregate per-task links into link counts and connected components without materializing the linked pairs.

A group of n near-duplicates has O(n^2) links. Each task therefore emits only two values per node: the
number of links it found for that node, and the smallest node id reachable through the task's links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadloom.operators.graphs import connected_components
from threadloom.operators.joins import lookup_join
from threadloom.storage.scratch import materialize

LINK_COUNTS_SCHEMA = "node long, root long, n_links long"


class LinkCounter:
    """Union-find over `nodes` that counts links, weighted by each node's `copies`. Nodes are addressed by index."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self.nodes, self.copies = nodes, copies
        self.n_links = np.zeros(len(nodes), dtype=np.int64)
        self.roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Count the linked pairs and merge their components. Each pair must be added only once across all tasks."""
        np.add.at(self.n_links, left, self.copies[right])
        np.add.at(self.n_links, right, self.copies[left])
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            is_left_smaller = self.nodes[left] < self.nodes[right]
            self.roots[np.where(is_left_smaller, right, left)] = np.where(
                is_left_smaller, left, right
            )
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def rows(self) -> pa.RecordBatch:
        """Return a `LINK_COUNTS_SCHEMA` row for each node with at least one link."""
        linked = np.flatnonzero(self.n_links)
        columns = {
            "node": self.nodes[linked],
            "root": self.nodes[self.roots[linked]],
            "n_links": self.n_links[linked],
        }
        return pa.record_batch(columns)


def resolve_components(link_counts: DataFrame) -> DataFrame:
    """Map each `node` in the materialized `link_counts` to its `component`, identified by the smallest node id."""
    edges = link_counts.filter("node != root").selectExpr(
        "stack(2, node, root, root, node) AS (node, neighbour)"
    )
    return connected_components(edges)


def build_duplicate_groups(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return a materialized table of `key`, `n_links` and `component_id` for nodes with links or exact duplicates.

    `nodes` has the columns `node`, `key`, `copies` (the row count) and `first_id` (the smallest id of those
    rows). Exact duplicates link to each other, and each component is identified by its smallest id.
    """
    link_counts = materialize(
        link_counts.groupBy("node", "root").agg(expr("sum(n_links) AS n_links"))
    )
    linked = (
        link_counts.groupBy("node")
        .agg(expr("sum(n_links) AS n_links"))
        .join(resolve_components(link_counts), "node")
    )
    members = materialize(
        nodes.join(linked, "node", "left")
        .withColumn("n_links", expr("coalesce(n_links, 0) + copies - 1"))
        .selectExpr(
            "key", "first_id", "n_links", "coalesce(component, node) AS component"
        )
        .filter("n_links > 0")
    )
    component_ids = members.groupBy("component").agg(
        expr("min(first_id) AS component_id")
    )
    return materialize(
        lookup_join(members, component_ids, "component").select(
            "key", "n_links", "component_id"
        )
    )
