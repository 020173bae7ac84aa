"""Connected components for grouping linked documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedbackmart.llm.tasks import map_arrow_partitions
from feedbackmart.operators.components import connected_components
from feedbackmart.sources.scratch import ScratchSpace

# Below this many edges (16 MB), scheduling overhead dominates the cost of a distributed iteration.
_EDGES_PER_TASK = 1_000_000


def find_components(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``(node, component)`` rows for the graph with edges ``(a, b)``.

    The graph is contracted across the cluster until the remaining edges fit in a single task.
    """

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = pa.Table.from_batches(batches)
        nodes, roots = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})

    def solve_in_single_task(contracted_df: DataFrame) -> DataFrame:
        return map_arrow_partitions(
            contracted_df.coalesce(1), label_components, "node bigint, component bigint"
        )

    return connected_components(
        edges_df, scratch, solve_in_single_task, _EDGES_PER_TASK
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of edges ``(src[i], dst[i])`` and the minimum ID in each one's component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    while True:
        min_roots, max_roots = np.sort(parent[endpoint_indices].reshape(2, -1), axis=0)
        if (min_roots == max_roots).all():
            return nodes, nodes[parent]
        np.minimum.at(parent, max_roots, min_roots)
        while (parent != parent[parent]).any():
            parent = parent[parent]
