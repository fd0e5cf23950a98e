"""Connected components and shortest paths over edge lists, such as the links between stations.

Traffic is first deduplicated into distinct edges, whose count depends only on the network. Both algorithms use
iterative joins, so no task has to hold a whole graph in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.operators.lookups import Lookup
from railcast.operators.salting import join_salted
from railcast.sources.workspace import checkpoint, stage


def connected_components(edges: DataFrame, graph_col: str) -> DataFrame:
    """Compute the connected components of each undirected graph identified by ``graph_col``.

    ``edges`` has the bigint endpoints ``a`` and ``b``; an isolated node is a self-loop. Returns one row per ``node``
    with the smallest node ID in its component as ``component_id``, and the ``component_size``.
    """
    # Key each node by its graph ID, which may be null, so that all graphs can be processed together.
    endpoint_exprs = (
        f"named_struct('graph', {graph_col}, 'node', {end}) AS {end}"
        for end in ("a", "b")
    )
    edges = stage(
        edges.select(graph_col, "a", "b").distinct().selectExpr(*endpoint_exprs)
    )
    self_labels = edges.selectExpr("stack(2, a, a, b, b) AS (id, component_id)")
    labels = (
        self_labels.union(find_min_reachable_ids(edges))
        .groupBy("id")
        .agg(F.expr("min(component_id) AS root"))
    )
    sizes = Lookup.of(labels.groupBy("root").agg(F.expr("count(*) AS component_size")))
    labelled = sizes.join_to(labels, ["root"], spread_by=["id"])
    return labelled.selectExpr(
        f"id.graph AS {graph_col}",
        "id.node",
        "root.node AS component_id",
        "component_size",
    )


def find_min_reachable_ids(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] = stage
) -> DataFrame:
    """Label each non-isolated ``id`` in ``edges`` (``a``, ``b``) with its smallest reachable ID as ``component_id``.

    Each iteration takes the minimum of a node and its neighbours as its parent, then rewires edges to the parents of
    their endpoints, until every component is a star. Path lengths halve per iteration, ``materialize`` persists the
    intermediate results, and joins are salted for high-degree nodes.
    """
    edges = edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    while True:
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (id, other)")
        nodes = adjacency.groupBy("id").agg(
            F.expr("least(id, min(other)) AS parent"),
            F.expr("max(other) AS highest"),
            F.expr("count(*) AS degree"),
        )
        nodes = materialize(nodes)
        if nodes.where("parent NOT IN (id, highest)").isEmpty():
            return nodes.selectExpr("id", "parent AS component_id")
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            parents = nodes.selectExpr(
                f"id AS {endpoint}", f"parent AS above_{endpoint}", "degree"
            )
            edges = join_salted(
                edges, parents, endpoint, "degree", other_endpoint
            ).drop("degree")
        rewired = edges.selectExpr(
            "if(b = above_a, a, above_a) AS a", "above_b AS b"
        ).where("a != b")
        edges = materialize(
            rewired.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``origin`` to every other reachable ``destination``.

    ``edges`` has the bigint columns ``origin``, ``destination`` and a non-negative ``cost``. Each iteration extends
    the newly improved paths by one edge, until convergence. Ties are broken by the fewest ``legs``.
    """
    cheapest = (
        edges.where("origin != destination")
        .groupBy("origin", "destination")
        .agg(F.expr("min(cost) AS cost"))
    )
    direct_edges = Lookup.of(cheapest)
    next_hops = direct_edges.select(
        "origin AS destination", "destination AS beyond", "cost AS step"
    )
    paths = frontier = direct_edges.table.selectExpr("*", "1 AS legs")
    legs = 1
    while not frontier.isEmpty():
        legs += 1
        extended = next_hops.join_to(
            frontier, ["destination"], "inner", spread_by=["origin"]
        ).where("origin != beyond")
        candidates = extended.selectExpr(
            "origin", "beyond AS destination", "cost + step AS cost", "legs + 1 AS legs"
        )
        paths_by_pair = paths.unionByName(candidates).groupBy("origin", "destination")
        best_paths = paths_by_pair.agg(F.expr("min(struct(cost, legs)) AS path"))
        paths = checkpoint(best_paths.select("origin", "destination", "path.*"))
        frontier = paths.where(f"legs = {legs}")
    return paths
