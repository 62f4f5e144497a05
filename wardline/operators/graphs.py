"""Graph reachability over paths of any length in few iterations.

Along a chain, each iteration multiplies the distance covered. Each result is materialized to a
scratch table, so query plans stay small and a lost executor costs at most one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.grouping import aggregate
from wardline.operators.joins import skew_safe_join
from wardline.sources.scratch import delete_materialized, materialize

_JUMPS_PER_PASS = 4
_PASSES_PER_MERGE = 16


def compute_transitive_closure(steps: DataFrame) -> DataFrame:
    """Find all pairs of distinct nodes connected by a path of directed ``(node, target)`` edges.

    Returns ``node``, ``target`` and ``distance``, the shortest path length. A shortest path longer
    than d passes through a node at distance exactly d, so extending only those pairs doubles the
    distance covered.
    """
    closure = (
        steps.filter("node <> target")
        .distinct()
        .selectExpr("node", "target", "1 AS distance")
    )
    max_distance = 1
    while not (frontier := closure.filter(f"distance = {max_distance}")).isEmpty():
        endpoints = frontier.selectExpr("node AS origin", "target AS node")
        extended_paths = (
            skew_safe_join(endpoints, closure, ["node"], "inner")
            .filter("origin <> target")
            .selectExpr(
                "origin AS node", "target", f"distance + {max_distance} AS distance"
            )
        )
        paths = aggregate(
            closure.unionByName(extended_paths),
            ["node", "target"],
            distance="min(distance)",
        )
        previous_closure = closure
        closure = materialize(paths, "paths")
        if max_distance > 1:
            delete_materialized(previous_closure)
        max_distance *= 2
    return closure


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Takes undirected ``(node, other)`` edges and returns ``node`` and ``root``, excluding the roots
    themselves. In each iteration, a node takes its smallest neighbour as its parent. The edge to
    the parent is redirected to the grandparent, and every other edge to the parents of its
    endpoints. The edge count never grows, and the algorithm converges when each component is a
    star centred on its root.
    """
    edges = _materialize_distinct_edges(
        edges.selectExpr("node", "other", "true AS moved")
    )
    while not edges.filter("moved").isEmpty():
        parents = aggregate(edges, ["node"], parent="min(other)")
        edges_with_parents = skew_safe_join(
            skew_safe_join(edges, parents, ["node"]),
            parents.toDF("other", "other_parent"),
            ["other"],
        )
        updated_edges = _materialize_distinct_edges(
            edges_with_parents.selectExpr(
                "if(other = parent, node, parent) AS node",
                "coalesce(other_parent, other) AS other",
                "other <> parent OR other_parent IS NOT NULL AS moved",
            )
        )
        delete_materialized(edges)
        edges = updated_edges
    return edges.selectExpr("node", "other AS root")


def _materialize_distinct_edges(edges: DataFrame) -> DataFrame:
    """Materialize deduplicated edges, with the larger endpoint first and self-loops removed."""
    oriented_edges = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other", "moved"
    )
    return materialize(
        aggregate(oriented_edges, ["node", "other"], moved="max(moved)"), "links"
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each node's distance to its nearest source over undirected ``(node, other)`` edges.

    Returns ``node``, ``distance`` and ``source`` for all sources and all nodes reachable from one.
    Ties go to the smallest source. Unbranched chains are first contracted into shortcut edges, so
    the search takes one iteration per junction on a path rather than one per edge.
    """
    both_directions = "stack(2, node, other, other, node) AS (node, other)"
    directed_edges = materialize(
        edges.filter("node <> other").selectExpr(both_directions).distinct(), "links"
    )
    initial_labels = sources.selectExpr("node", "0L AS distance", "node AS source")
    frontier = materialize(initial_labels.distinct(), "labels")
    label_dfs = [frontier]
    exits = _find_chain_exits(directed_edges, frontier.select("node"))
    first_hops = directed_edges.selectExpr(
        "node", "other AS head", "node AS came_from", "1L AS length"
    )
    shortcuts = materialize(
        _advance_to_chain_exits(first_hops, exits).select("node", "head", "length"),
        "bridges",
    )
    while not frontier.isEmpty():
        # Each iteration materializes only the labels it improves; compact them periodically.
        if len(label_dfs) > _PASSES_PER_MERGE:
            merged_labels = materialize(
                _keep_nearest_source(reduce(DataFrame.union, label_dfs[:-1])), "labels"
            )
            delete_materialized(*label_dfs[:-1])
            label_dfs = [merged_labels, frontier]
        candidates = skew_safe_join(
            shortcuts, frontier.withColumnRenamed("node", "head"), ["head"], "inner"
        )
        candidates = _keep_nearest_source(
            candidates.selectExpr("node", "distance + length AS distance", "source")
        )
        known_labels = reduce(DataFrame.union, label_dfs).selectExpr(
            "node AS at", "(distance, source) AS old"
        )
        is_dominated = F.expr("node = at AND old <= (distance, source)")
        frontier = materialize(
            candidates.join(known_labels, is_dominated, "left_anti"), "labels"
        )
        label_dfs.append(frontier)
    return _keep_nearest_source(reduce(DataFrame.union, label_dfs))


def _keep_nearest_source(labels: DataFrame) -> DataFrame:
    nearest = aggregate(labels, ["node"], best="min(struct(distance, source))")
    return nearest.select("node", "best.*")


def _find_chain_exits(directed_edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each chain node's exit in both directions by pointer jumping.

    A chain node is a non-source node of degree 2, so a walk can only pass straight through it.
    Each row describes a walk that enters ``node`` from ``entrance`` and reaches ``head`` after
    ``length`` more edges, with ``came_from`` as the predecessor of ``head``.
    """
    neighbours = aggregate(
        directed_edges, ["node"], degree="count(1)", a="min(other)", b="max(other)"
    )
    chain_nodes = neighbours.filter("degree = 2").join(sources, "node", "left_anti")
    both_directions = (
        "array(struct(a AS entrance, b AS head), struct(b AS entrance, a AS head))"
    )
    first_hops = chain_nodes.selectExpr(
        "node",
        f"inline({both_directions})",
        "node AS came_from",
        "1L AS length",
        "true AS moving",
    )
    exits = materialize(first_hops, "exits")
    previous_active_count = None
    while True:
        active_count = exits.filter("moving").count()
        # If no more walks have terminated, the remaining ones are in cycles with no exit.
        if active_count in (0, previous_active_count):
            return exits
        previous_active_count, walks = active_count, exits
        for _ in range(_JUMPS_PER_PASS):
            walks = _advance_to_chain_exits(walks, exits)
        previous_exits = exits
        exits = materialize(walks, "exits")
        delete_materialized(previous_exits)


def _advance_to_chain_exits(walks: DataFrame, exits: DataFrame) -> DataFrame:
    """Advance each walk whose head is a chain node to that node's known exit."""
    exit_lookup = exits.selectExpr(
        "node AS head",
        "entrance AS came_from",
        "struct(head, came_from, length) AS onward",
    )
    passthrough_cols = [name for name in walks.columns if name in ("node", "entrance")]
    return skew_safe_join(walks, exit_lookup, ["head", "came_from"]).selectExpr(
        *passthrough_cols,
        "coalesce(onward.head, head) AS head",
        "coalesce(onward.came_from, came_from) AS came_from",
        "length + coalesce(onward.length, 0) AS length",
        "onward IS NOT NULL AS moving",
    )
