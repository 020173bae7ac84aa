"""Connected components of a graph given as an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Each iteration merges every node into the neighbour with the
lowest hash, which shrinks the graph by a constant factor regardless of topology: a path of n edges
takes about log n iterations, whereas label propagation would take n.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.sources.scratch import ScratchSpace


def connected_components(
    edges: DataFrame,
    scratch: ScratchSpace,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    small_graph_threshold: int = 0,
) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by an edge ``(a, b)``.

    A component is identified by an arbitrary one of its nodes. Every iteration is checkpointed to
    ``scratch``, which truncates the lineage and tolerates executor loss. Once at most
    ``small_graph_threshold`` edges remain, ``small_graph_solver`` computes their components in
    place of the remaining iterations.
    """
    mappings: list[DataFrame] = []
    edges = scratch.keep(_deduplicate_edges(edges))
    while (num_edges := edges.count()) > small_graph_threshold:
        mappings.append(scratch.keep(_merge_targets(edges, seed=len(mappings))))
        edges = scratch.keep(_deduplicate_edges(_contract_edges(edges, mappings[-1])))
    if num_edges:
        mappings.append(scratch.keep(small_graph_solver(edges)))
    if not mappings:
        return edges.toDF("node", "component")

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.toDF("component", "final")
        resolved = join_dimensions(
            mapping, optional={"component": final_mapping}, row_id="node"
        )
        components = scratch.keep(
            resolved.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""

    def hash_node(column: str):
        return xxhash64(lit(seed), column)

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        when(hash_node("a") <= hash_node("b"), col("a"))
        .otherwise(col("b"))
        .alias("target"),
    )
    return endpoints.groupBy("node").agg(
        min_by("target", hash_node("target")).alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    lookups = {
        endpoint: mapping.toDF(endpoint, f"merged_{endpoint}")
        for endpoint in ("a", "b")
    }
    remapped = join_dimensions(edges, lookups, row_id=struct("a", "b"))
    return remapped.select(col("merged_a").alias("a"), col("merged_b").alias("b"))
