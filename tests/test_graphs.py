"""Tests comparing tree metrics, PageRank and connected components with brute-force references."""

from __future__ import annotations

import random
from pathlib import Path
from collections import Counter

import pytest

from tests.support import table, collect_sorted_tuples
from threadloom.operators.graphs import connected_components, page_rank
from threadloom.operators.trees import compute_tree_metrics


def generate_edge_case_trees() -> list[tuple]:
    """Generate a 150-node chain, a star, random trees, cycles with descendants, and missing or cross-tree parents."""
    rng = random.Random(1)
    nodes = [("chain", f"c{n}", f"c{n - 1}" if n else None) for n in range(150)]
    nodes += [
        ("chain", "self", "self"),
        ("chain", "lost", "nobody"),
        ("chain", "below_lost", "lost"),
    ]
    nodes += [
        ("chain", f"loop{n}", f"loop{(n + 1) % 3 if n < 3 else n - 1}")
        for n in range(9)
    ]
    nodes += [("star", f"s{n}", "s0" if n else None) for n in range(60)] + [
        ("star", "stranger", "c3")
    ]
    for tree in range(20):
        names = [f"r{tree}_{n}" for n in range(rng.randrange(1, 40))]
        nodes += [
            (f"r{tree}", name, rng.choice([None, *names[:n]][-3:]))
            for n, name in enumerate(names)
        ]
    return [
        (*node, rng.choice([None, -2, 5])) for node in rng.sample(nodes, len(nodes))
    ]


def reference_tree_metrics(nodes: list[tuple]) -> list[tuple]:
    parents = {(tree, node): parent for tree, node, parent, _ in nodes}
    weights = {node: weight or 0 for _, node, _, weight in nodes}
    paths_to_root = {}
    for tree, node, _, _ in nodes:
        path = [node]
        while parents.get((tree, path[-1])) and len(path) <= len(nodes):
            path.append(parents[tree, path[-1]])
        if parents.get((tree, path[-1]), "missing") is None:
            paths_to_root[node] = path

    def compute_node_metrics(node: str) -> tuple:
        if node not in paths_to_root:
            return (None,) * 5
        distances = {
            descendant: path.index(node)
            for descendant, path in paths_to_root.items()
            if node in path
        }
        return (
            paths_to_root[node][-1],
            len(paths_to_root[node]),
            len(distances),
            max(distances.values()),
            sum(weights[n] for n in distances),
        )

    return sorted(
        (tree, node, *compute_node_metrics(node)) for tree, node, _, _ in nodes
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_task_local_tree_metrics_match_reference(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    nodes_df = table(
        session,
        "tree string, node string, parent string, weight int",
        generate_edge_case_trees(),
    )
    assert collect_sorted_tuples(
        compute_tree_metrics(nodes_df)
    ) == reference_tree_metrics(generate_edge_case_trees())


def test_join_based_metrics_for_large_trees_match_reference(at_scale):
    nodes_df = table(
        at_scale,
        "tree string, node string, parent string, weight int",
        generate_edge_case_trees(),
    )
    assert collect_sorted_tuples(
        compute_tree_metrics(nodes_df)
    ) == reference_tree_metrics(generate_edge_case_trees())


def reference_pagerank(
    edges: dict[tuple[int, int], int], iterations: int
) -> dict[int, float]:
    nodes = {node for edge in edges for node in edge}
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in edges.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks


@pytest.mark.parametrize(
    ("edges", "iterations"),
    [
        pytest.param({(1, 2): 1}, 1, id="one edge"),
        pytest.param(
            {(1, 2): 3, (2, 1): 1, (2, 3): 2, (3, 1): 1, (4, 1): 1}, 3, id="no dead end"
        ),
        pytest.param(
            {**{(0, n): n for n in range(1, 40)}, **{(n, 0): 1 for n in range(9, 60)}},
            7,
            id="hub",
        ),
    ],
)
def test_page_rank_matches_reference(at_scale, edges, iterations):
    edges_df = table(
        at_scale,
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in edges.items()],
    )
    ranks_df = page_rank(edges_df, iterations, edges_per_slice=4)
    assert dict(collect_sorted_tuples(ranks_df, "node", "rank")) == pytest.approx(
        reference_pagerank(edges, iterations), rel=1e-12
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(2).sample(range(200), 200)
    chains = [nodes[:150], nodes[150:198], nodes[198:]]
    edges = [
        edge
        for chain in chains
        for a, b in zip(chain, chain[1:])
        for edge in ((a, b), (b, a))
    ]
    components_df = connected_components(table(spark, "node int, neighbour int", edges))
    assert dict(collect_sorted_tuples(components_df, "node", "component")) == {
        node: min(chain) for chain in chains for node in chain
    }


def test_checkpoint_dir_count_does_not_grow_with_iterations(spark):
    checkpoint_root = Path(spark.conf.get("spark.checkpoint.dir"))

    def count_leftover_dirs(n: int) -> int:
        initial_count = len(list(checkpoint_root.iterdir()))
        chain_df = spark.range(n)
        connected_components(
            chain_df.selectExpr("stack(2, id, id + 1, id + 1, id) AS (node, neighbour)")
        ).collect()
        page_rank(
            chain_df.selectExpr("id AS source", "id + 1 AS target", "1L AS weight"),
            iterations=n,
        ).collect()
        return len(list(checkpoint_root.iterdir())) - initial_count

    assert count_leftover_dirs(2) == count_leftover_dirs(16) <= 4
