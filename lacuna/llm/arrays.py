"""NumPy utilities for ragged arrays and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

# Odd multiplier: the 64-bit golden ratio constant.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, with the total length as the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 32-bit keys in ascending order and return them with their original indices."""
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    return (packed >> 32).view(np.int64), (packed & 0xFFFFFFFF).view(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with a total size under ``limit`` excluding its last element."""
    starts = np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash per segment, given ascending ``starts`` offsets. Trailing zeros are ignored."""
    powers = np.cumprod(np.broadcast_to(np.uint64(HASH_MULTIPLIER), len(values)))
    sums = np.add.reduceat(values * powers, starts)
    # Each sum is scaled by the power at its start offset; rescale all to a common power, then divide it out.
    return mix64(
        sums * powers[::-1][starts] * pow(HASH_MULTIPLIER, -len(values), 1 << 64)
    )
