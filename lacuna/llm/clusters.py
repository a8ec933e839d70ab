"""Connected components over 64-bit node IDs, computed within a task or distributed across a cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lacuna.llm.batches import map_partitions
from lacuna.operators.components import connected_components

LINKS_PER_TASK = 500_000


def merge_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components joined by edges ``(src, dst)``. ``labels`` maps each index to the lowest in its component."""
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def clusters(edges: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edges ``(one, other)``, identified by one of its members.

    The graph is contracted across the cluster until at most ``links_per_task`` edges remain.
    """

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        if endpoints := [
            np.stack([batch["one"].to_numpy(), batch["other"].to_numpy()])
            for batch in batches
        ]:
            nodes, indices = np.unique(np.hstack(endpoints), return_inverse=True)
            yield [
                nodes,
                nodes[merge_components(np.arange(len(nodes)), *indices.reshape(2, -1))],
            ]

    def label_in_single_task(remaining_edges: DataFrame) -> DataFrame:
        return map_partitions(
            remaining_edges.coalesce(1), label_partition, "node long, component long"
        )

    return connected_components(edges, label_in_single_task, links_per_task)
