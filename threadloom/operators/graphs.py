"""PageRank and connected components as iterative joins. State is materialized to survive executor loss."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from threadloom.operators.joins import lookup_join
from threadloom.storage.scratch import (
    materialize,
    materialize_with_totals,
    release,
    scratch_scope,
)

# A node's outgoing edges are split into slices of roughly this size, which are distributed across tasks.
EDGES_PER_SLICE = 10_000
LINKS_PER_TASK = 1_000_000
CHECKPOINT_INTERVAL = 5

# Id of the virtual node that represents all dangling nodes.
DANGLING_NODE_ID = -1


@dataclass(frozen=True)
class _NodeIndex:
    """Graph nodes with their id (`number`), `weight_in`, `weight_out` and `n_slices` (0 for a dangling node)."""

    rows: DataFrame
    even_share: float
    n_dead_ends: int
    pool_slices: int

    @property
    def pool(self) -> DataFrame:
        return self.rows.sparkSession.sql(
            f"SELECT {DANGLING_NODE_ID}L AS number, {self.pool_slices} AS n_slices"
        )


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_slice: int = EDGES_PER_SLICE,
) -> DataFrame:
    """Compute weighted PageRank. `edges` must have one row per (source, target), with a positive `weight`.

    Returns `node`, `weight_in`, `weight_out` and `rank`. Ranks start uniform and sum to 1; the rank of
    dangling nodes (those without outgoing edges) is redistributed across all nodes.

    Until the last iteration, dangling nodes are lumped into a virtual node with an edge to every node
    (Ipsen and Selee, 2007). Each iteration is then one join and one aggregation, with no total to collect
    in between. The edges are partitioned once and cached, so only ranks and partial sums are shuffled.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    edges = materialize(edges)
    nodes = _index_nodes(edges, edges_per_slice)
    links = _build_transition_links(edges, nodes).persist(StorageLevel.MEMORY_AND_DISK)
    uniform_rank = (
        when(col("number") == DANGLING_NODE_ID, nodes.n_dead_ends).otherwise(1)
        * nodes.even_share
    )
    new_rank = (1 - damping) * uniform_rank + damping * col("received")

    def propagate_ranks(ranks: DataFrame, *group_exprs: str) -> DataFrame:
        ranks_per_slice = ranks.selectExpr(
            "number", "explode(sequence(0, n_slices - 1)) AS slice", "rank"
        )
        contributions = links.join(ranks_per_slice, ["number", "slice"]).groupBy(
            *map(expr, group_exprs)
        )
        return contributions.agg(expr("sum(rank * share) AS received")).withColumn(
            "rank", new_rank
        )

    sources = (
        nodes.rows.filter("n_slices > 0").select("number", "n_slices").union(nodes.pool)
    )
    ranks = checkpoint = sources.withColumn("rank", uniform_rank)
    try:
        for iteration in range(1, iterations):
            ranks = propagate_ranks(
                ranks, "lumped_target AS number", "lumped_slices AS n_slices"
            )
            if iteration % CHECKPOINT_INTERVAL == 0:
                ranks = materialize(ranks)
                release(checkpoint)
                checkpoint = ranks
        ranks = materialize(propagate_ranks(ranks, "target AS number"))
        release(checkpoint, edges)
    finally:
        links.unpersist()
    return nodes.rows.join(ranks, "number").select(
        "node", "weight_in", "weight_out", "rank"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`.

    `edges` holds `node` and `neighbour`, with each edge in both directions. A node propagates the
    minimum label among its neighbours to itself and to its parent, the node it is labelled with
    (hooking), and each label is replaced by its own label (shortcutting). This is FastSV (Zhang, Azad
    and Hu, 2020): a chain of n nodes converges in about log n iterations instead of n.
    """
    labels = materialize(
        edges.groupBy("node").agg(least("node", F.min("neighbour")).alias("component"))
    )
    n_changed = 1
    while n_changed:
        with scratch_scope() as keep:
            relabelled, n_changed = _propagate_labels(
                labels.select("node", "component"), edges
            )
            release(labels)
            labels = keep(relabelled)
    return labels.select("node", "component")


def _propagate_labels(labels: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Run one iteration of `connected_components`. Return the materialized labels and the number that changed."""
    parent_labels = labels.selectExpr("node AS component", "component AS offer")
    grandparents = materialize(lookup_join(labels, parent_labels, "component"))
    neighbour_labels = lookup_join(
        edges, grandparents.selectExpr("node AS neighbour", "offer"), "neighbour"
    ).drop("neighbour")
    min_labels = (
        grandparents.unionByName(neighbour_labels, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("component").alias("before"), F.min("offer").alias("offer"))
    )
    relabelled, counts = materialize_with_totals(
        min_labels.selectExpr(
            "stack(2, node, before, offer, before, NULL, offer) AS (node, before, offer)"
        )
        .groupBy("node")
        .agg(F.min("before").alias("before"), F.min("offer").alias("component")),
        changed=count_if(col("before") != col("component")),
    )
    return relabelled, counts["changed"]


def _index_nodes(edges: DataFrame, edges_per_slice: int) -> _NodeIndex:
    """Assign numeric node ids for faster joins. The ids are materialized to keep them stable across retries."""
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, weight_in, weight_out)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("sum(weight_in) AS weight_in"),
        expr("sum(weight_out) AS weight_out"),
        expr(f"int(ceil(count_if(weight_out > 0) / {edges_per_slice})) AS n_slices"),
    )
    indexed_nodes, counts = materialize_with_totals(
        nodes.withColumn("number", monotonically_increasing_id()),
        nodes=expr("count(*)"),
        dead_ends=expr("count_if(n_slices = 0)"),
    )
    n_nodes = max(counts["nodes"], 1)
    return _NodeIndex(
        indexed_nodes, 1 / n_nodes, counts["dead_ends"], ceil(n_nodes / edges_per_slice)
    )


def _build_transition_links(edges: DataFrame, nodes: _NodeIndex) -> DataFrame:
    """Compute the transition probability (`share`) from each source node `number` and `slice` to each `target`.

    `lumped_target` is the virtual node if the target is dangling, and otherwise the target itself.
    """
    sources = nodes.rows.selectExpr(
        "node AS source", "number", "n_slices", "weight_out"
    )
    targets = nodes.rows.selectExpr(
        "node",
        "number AS target",
        f"IF(n_slices = 0, {DANGLING_NODE_ID}, number) AS lumped_target",
        f"IF(n_slices = 0, {nodes.pool_slices}, n_slices) AS lumped_slices",
    )
    target_columns = ["target", "lumped_target", "lumped_slices"]
    edges_with_source = lookup_join(
        edges.withColumnRenamed("target", "node"), sources, "source", reused=True
    )
    edge_links = lookup_join(edges_with_source, targets, "node").selectExpr(
        "number", "n_slices", *target_columns, "weight / weight_out AS share"
    )
    dangling_links = targets.select(
        lit(DANGLING_NODE_ID),
        lit(nodes.pool_slices),
        *target_columns,
        lit(nodes.even_share),
    )
    # A zero-weight self-loop retains the virtual node, and therefore every node, if the graph has no dangling nodes.
    self_loop = nodes.pool.select(
        "number", "n_slices", "number", "number", "n_slices", lit(0.0)
    )
    sliced = (
        edge_links.union(dangling_links)
        .union(self_loop)
        .selectExpr("*", "pmod(hash(target), n_slices) AS slice")
    )
    links, counts = materialize_with_totals(
        sliced.drop("n_slices"), links=expr("count(*)")
    )
    # Spark doesn't resize the partitions of a cached table, so derive the partition count from the link count.
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        counts["links"] // LINKS_PER_TASK,
    )
    return links.repartition(n_partitions, "number", "slice").sortWithinPartitions(
        "number", "slice"
    )
