"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.lookup import lookup
from lacuna.storage.scratch import materialize


def connected_components(
    edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    max_solver_edges: int = 0,
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(one, other)`` with a ``component``, the id of one of its members.

    Each iteration merges every node into the neighbor with the lowest hash. Reseeding the hash each time shrinks
    even a long chain by a constant factor, so the number of iterations is logarithmic in the component size.
    Once at most ``max_solver_edges`` edges remain, ``small_graph_solver``, if given, labels their nodes in one step.
    """
    edges = materialize(edges.select("one", "other").distinct())
    mappings = []
    while not mappings or not edges.isEmpty():
        if small_graph_solver and edges.count() <= max_solver_edges:
            mappings.append(small_graph_solver(edges))
            break
        mappings.append(_merge_into_neighbour(edges, seed=len(mappings)))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS component", "component AS _final")
        labels = lookup(mapping, final_labels, ["component"], "left")
        labels = labels.selectExpr("node", "coalesce(_final, component) AS component")
    return labels


def _merge_into_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint_sql = (
        f"IF(xxhash64(one, {seed}) < xxhash64(other, {seed}), one, other) AS _lower"
    )
    endpoints = edges.selectExpr("explode(array(one, other)) AS node", min_endpoint_sql)
    return endpoints.groupBy("node").agg(
        F.expr(f"min_by(_lower, xxhash64(_lower, {seed})) AS component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        joined = lookup(edges, mapping.withColumnRenamed("node", endpoint), [endpoint])
        edges = joined.drop(endpoint).withColumnRenamed("component", endpoint)
    undirected = edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return undirected.filter("one != other").distinct()
