"""Find all pairs of 64-bit fingerprints within a given Hamming distance using vantage-point trees (Yianilos, 1993).

Each node splits its points at the median distance from a vantage point. By the triangle inequality, a
query and its neighbours are at similar distances from the vantage point, so only queries near the
median need to search both subtrees.

Over all 64 bits, distances concentrate around the median and a single tree would prune poorly. The bits
are therefore split into enough bands that any two neighbours differ by at most one bit in some band. Each
band has its own tree that measures distance on that band alone, which gives much tighter bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lacuna.llm.arrays import sizes_to_offsets, slice_by_size, expand_runs
from lacuna.llm.batches import map_partitions
from lacuna.llm.clusters import merge_components

SHARD_SIZE = 20_000

_ALL_BITS = np.uint64(2**64 - 1)
_LEAF_SIZE = 8
_QUERIES_PER_BATCH = 1024
_COMPARISONS_PER_BATCH = 1 << 20
# Cap the shard count at 2 ** _MAX_SHARD_LEVELS to bound the sample and routing trees. Past that, shards get larger.
_MAX_SHARD_LEVELS = 14
_SAMPLES_PER_SHARD = 64
_ROUTED_SCHEMA = "tree int, shard int, fingerprint long, visitor boolean"


@dataclass(frozen=True)
class BitBand:
    """A band of bits, covering pairs that differ by at most ``slack`` bits within it and ``max_distance`` overall."""

    mask: np.uint64
    slack: int
    max_distance: int


def build_bit_bands(max_distance: int) -> list[BitBand]:
    """Split the 64 bits into bands so that every pair within ``max_distance`` is covered by at least one band."""
    band_count = max_distance // 2 + 1
    boundaries = [64 * index // band_count for index in range(band_count + 1)]
    return [
        BitBand(np.uint64(2**end - 2**start), max_distance // band_count, max_distance)
        for start, end in pairwise(boundaries)
    ]


@dataclass(frozen=True)
class _Level:
    """The nodes at one tree depth. Node ``n`` has children ``2n`` (inside its radius) and ``2n + 1`` (outside)."""

    vantage: np.ndarray
    mask: np.ndarray
    slack: np.ndarray
    radius: np.ndarray

    def excess(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count((points ^ self.vantage[nodes]) & self.mask[nodes])
            - self.radius[nodes]
        )


class VantagePointTree:
    """A complete binary tree with ``depth`` levels, built and searched one level at a time."""

    def __init__(self, points: np.ndarray, depth: int, band: BitBand):
        self._levels: list[_Level] = []
        rng = np.random.default_rng(0)
        points = np.sort(points)
        nodes = np.zeros(len(points), np.int64)
        for level in range(depth):
            vantage_points = np.zeros(1 << level, np.uint64)
            permutation = rng.permutation(len(points))
            vantage_points[nodes[permutation]] = points[permutation]
            self._levels.append(_split_nodes(points, nodes, vantage_points, band))
            nodes = 2 * nodes + (self._levels[-1].excess(points, nodes) > 0)

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that each point is assigned to."""
        nodes = np.zeros(len(points), np.int64)
        for level in self._levels:
            nodes = 2 * nodes + (level.excess(points, nodes) > 0)
        return nodes

    def visits(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query index, leaf) pairs for every leaf not pruned by the triangle inequality."""
        for batch_start in range(0, len(queries), _QUERIES_PER_BATCH):
            indices = np.arange(
                batch_start, min(batch_start + _QUERIES_PER_BATCH, len(queries))
            )
            nodes = np.zeros(len(indices), np.int64)
            for level in self._levels:
                excess = level.excess(queries[indices], nodes)
                slack = level.slack[nodes]
                search_inside = excess <= slack
                search_outside = excess > -slack
                indices = np.concatenate(
                    [indices[search_inside], indices[search_outside]]
                )
                nodes = np.concatenate(
                    [2 * nodes[search_inside], 2 * nodes[search_outside] + 1]
                )
            yield indices, nodes


def find_near_pairs(
    points: np.ndarray, indexed_count: int, band: BitBand
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of points within ``band.max_distance``, including every pair that ``band`` covers.

    Only the first ``indexed_count`` points are stored in the tree, so each pair's second point is one of those.
    """
    depth = _tree_depth(indexed_count, _LEAF_SIZE)
    tree = VantagePointTree(points[:indexed_count], depth, band)
    assigned_leaves = np.concatenate(
        [
            tree.homes(points[:indexed_count]),
            np.zeros(len(points) - indexed_count, np.int64),
        ]
    )
    leaf_order = np.argsort(assigned_leaves[:indexed_count])
    leaf_sizes = np.bincount(assigned_leaves[:indexed_count], minlength=1 << depth)
    leaf_offsets = sizes_to_offsets(leaf_sizes)
    sorted_points = points[leaf_order]
    for indices, leaves in tree.visits(points):
        # Two indexed points would find each other, so search only from the lower-numbered leaf.
        should_probe = leaves >= assigned_leaves[indices]
        indices = indices[should_probe]
        leaves = leaves[should_probe]
        for chunk in slice_by_size(leaf_sizes[leaves], _COMPARISONS_PER_BATCH):
            probe_indices, positions_in_leaf = expand_runs(leaf_sizes[leaves[chunk]])
            query_indices = indices[chunk][probe_indices]
            candidate_indices = (
                leaf_offsets[leaves[chunk]][probe_indices] + positions_in_leaf
            )
            is_match = (
                np.bitwise_count(
                    points[query_indices] ^ sorted_points[candidate_indices]
                )
                <= band.max_distance
            )
            yield query_indices[is_match], leaf_order[candidate_indices[is_match]]


def find_near_links(
    fingerprints_df: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges ``(one, other)`` that connect distinct ``fingerprint`` values into near-duplicate components.

    The connected components are the same as those formed by all pairs within ``max_distance``.

    The top levels of each tree are built from a sample of at most about a million fingerprints, and their
    leaves define the shards. Each fingerprint is indexed in one shard and probes shards across nearby boundaries.
    Each shard builds the rest of its tree and reduces the pairs it finds to one edge per fingerprint.
    The sample affects only partitioning. ``fingerprints_df`` is scanned repeatedly and should be cheap to read.
    """
    fingerprint_count = fingerprints_df.count()
    depth = min(_tree_depth(fingerprint_count, shard_size), _MAX_SHARD_LEVELS)
    sample_fraction = (
        min((_SAMPLES_PER_SHARD << depth) / fingerprint_count, 0.5) if depth else 0.0
    )
    sample = _to_uint64(
        fingerprints_df.select("fingerprint")
        .sample(sample_fraction, seed=0)
        .toArrow()["fingerprint"]
    )
    bands = build_bit_bands(max_distance)
    trees = [VantagePointTree(sample, depth, band) for band in bands]

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            points = _to_uint64(batch["fingerprint"])
            for tree_index, tree in enumerate(trees):
                assigned_shards = tree.homes(points)
                for indices, shards in tree.visits(points):
                    should_probe = _should_probe_shard(assigned_shards[indices], shards)
                    indices = indices[should_probe]
                    shards = shards[should_probe]
                    yield [
                        np.full(len(indices), tree_index),
                        shards,
                        points[indices].view(np.int64),
                        shards != assigned_shards[indices],
                    ]

    def search_shard(shard: pa.Table) -> pa.Table:
        points = _to_uint64(shard.sort_by("visitor")["fingerprint"])
        indexed_count = len(points) - np.count_nonzero(shard["visitor"].to_numpy())
        labels = np.arange(len(points))
        for src, dst in find_near_pairs(
            points, indexed_count, bands[shard["tree"][0].as_py()]
        ):
            labels = merge_components(labels, src, dst)
        non_root_indices = np.flatnonzero(labels != np.arange(len(points)))
        signed_points = points.view(np.int64)
        return pa.table(
            {
                "one": signed_points[non_root_indices],
                "other": signed_points[labels[non_root_indices]],
            }
        )

    routed_df = map_partitions(
        fingerprints_df.select("fingerprint"), route_to_shards, _ROUTED_SCHEMA
    )
    return routed_df.groupBy("tree", "shard").applyInArrow(
        search_shard, "one long, other long"
    )


def _split_nodes(
    points: np.ndarray, nodes: np.ndarray, vantage_points: np.ndarray, band: BitBand
) -> _Level:
    """Split each node at its median distance, falling back to all 64 bits if most of its points match on the band."""
    node_count = len(vantage_points)
    diff_bits = points ^ vantage_points[nodes]
    node_sizes = np.bincount(nodes, minlength=node_count)
    use_all_bits = (
        8 * np.bincount(nodes[diff_bits & band.mask != 0], minlength=node_count)
        < node_sizes
    )
    mask = np.where(use_all_bits, _ALL_BITS, band.mask)
    distances = np.bitwise_count(diff_bits & mask[nodes])
    cumulative_counts = (
        np.bincount(65 * nodes + distances, minlength=65 * node_count)
        .reshape(node_count, 65)
        .cumsum(axis=1)
    )
    radius = np.abs(2 * cumulative_counts - node_sizes[:, None]).argmin(axis=1)
    slack = np.where(use_all_bits, band.max_distance, band.slack)
    return _Level(vantage_points, mask, slack.astype(np.int16), radius.astype(np.int16))


def _should_probe_shard(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return whether points in the ``source`` shard should probe the ``target`` shard.

    Each pair of shards is probed in one direction only, chosen by parity to balance the load.
    """
    return (source == target) | ((source < target) == ((source + target) % 2 == 0))


def _tree_depth(point_count: int, leaf_size: int) -> int:
    return math.ceil(math.log2(max(point_count / leaf_size, 1)))


def _to_uint64(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
