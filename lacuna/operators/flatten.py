"""Flatten overlapping intervals within a partition, one bounded-size chunk at a time.

Flattening is associative, so the same step serves as a map-side combiner before a shuffle and as the
final step after it. Spark has no window frame for "the highest-priority active interval"; the equivalent
with built-in functions needs three sorts and takes about three times as long.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lacuna.workers import register_pickle_by_value

register_pickle_by_value(__name__)

# A worker uses several hundred bytes per row of a chunk, and retains that memory between tasks.
_ROWS_PER_CHUNK = 50_000


def flatten_partitions(
    intervals: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[tuple[str, str]] = (),
    value_columns: Sequence[str] = (),
    presorted: bool = False,
) -> DataFrame:
    """Flatten each chunk of each partition into disjoint segments.

    Each segment takes its ``value_columns`` from the covering interval that sorts last by ``order_by`` (Arrow
    sort keys). Adjacent segments with equal values are merged. Set ``presorted`` if partitions are sorted by
    key and start time to get disjoint output across the whole partition: each chunk then carries over to the
    next only the segments that a later interval could still overlap or touch.
    """
    output_columns = [*keys, "start_ts", "end_ts", *value_columns]
    carried_columns = list(
        dict.fromkeys([*value_columns, *(name for name, _ in order_by)])
    )

    def flatten_chunk(chunk: pa.Table, columns: Sequence[str]) -> pa.Table:
        return _flatten_table(
            chunk.sort_by(order_by) if order_by else chunk, keys, columns
        )

    def flatten_sorted_chunks(chunks: Iterator[pa.Table]) -> Iterator[pa.Table]:
        pending: list[pa.Table] = []
        for chunk in chunks:
            segments = flatten_chunk(
                pa.concat_tables([*pending, chunk]), carried_columns
            )
            segments = segments.select(chunk.column_names).cast(chunk.schema)
            is_active = _active_segment_mask(chunk[-1:], segments, keys)
            pending = [segments.filter(is_active)]
            yield segments.filter(~is_active)
        yield from pending

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = _iter_chunks(batches)
        for segments in (
            filter(len, flatten_sorted_chunks(chunks))
            if presorted
            else (flatten_chunk(chunk, value_columns) for chunk in chunks)
        ):
            if presorted and len(carried_columns) > len(value_columns):
                segments = _flatten_table(segments, keys, value_columns)
            yield from segments.select(output_columns).to_batches()

    projected = intervals.selectExpr(
        *dict.fromkeys([*output_columns, *carried_columns])
    )
    return projected.mapInArrow(
        process_partition, projected.selectExpr(*output_columns).schema.toNullable()
    )


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly ``_ROWS_PER_CHUNK`` rows."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if any(buffer):
        yield pa.Table.from_batches(buffer)


def _active_segment_mask(
    row: pa.Table, segments: pa.Table, keys: Sequence[str]
) -> np.ndarray:
    """Return a mask of the segments that have the same key as ``row`` and end at or after its start."""
    codes = _factorize_columns(pa.concat_tables([row, segments]), keys)
    return (codes[1:] == codes[0]) & (
        segments["end_ts"].to_numpy() >= row["start_ts"].to_numpy()
    )


def _factorize_columns(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return a dense integer code per row. Rows with equal values in ``columns`` get the same code."""
    codes = np.zeros(len(table), np.int64)
    for column in columns:
        column_codes = pc.dictionary_encode(
            table[column].combine_chunks(), null_encoding="encode"
        ).indices.to_numpy()
        codes = (
            pc.dictionary_encode(codes * len(table) + column_codes)
            .indices.to_numpy()
            .astype(np.int64)
        )
    return codes


def _flatten_table(
    table: pa.Table, keys: Sequence[str], value_columns: Sequence[str]
) -> pa.Table:
    """Flatten intervals, giving later rows priority. Coordinate compression maps all keys' bounds onto one axis."""
    bounds = np.concatenate([table["start_ts"].to_numpy(), table["end_ts"].to_numpy()])
    timestamps, timestamp_indices = np.unique(
        bounds.view(np.int64), return_inverse=True
    )
    coords, coord_indices = np.unique(
        np.tile(_factorize_columns(table, keys), 2) * len(timestamps)
        + timestamp_indices,
        return_inverse=True,
    )
    covering_rows = _find_last_covering_range(*np.split(coord_indices, 2), len(coords))

    value_codes = np.where(
        covering_rows < 0, -1, _factorize_columns(table, value_columns)[covering_rows]
    )
    change_points = np.flatnonzero(np.diff(value_codes, prepend=-1))
    change_times = timestamps[coords[change_points] % len(timestamps)].view(
        bounds.dtype
    )
    starts = np.flatnonzero(value_codes[change_points] >= 0)
    segments = table.select([*keys, *value_columns]).take(
        covering_rows[change_points[starts]]
    )
    return segments.append_column(
        "start_ts", pa.array(change_times[starts])
    ).append_column("end_ts", pa.array(change_times[starts + 1]))


def _find_last_covering_range(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """For each position, return the highest index among the ranges ``[starts, ends)`` that contain it, or -1.

    This is a sparse table built in reverse. Each range is written to two overlapping blocks of power-of-two
    length. Each block then pushes its maximum down to its two halves, from the longest blocks to the
    shortest, so even nested ranges cost at most ``O(n log n)``.
    """
    levels = np.log2(ends - starts).astype(int)
    max_indices = np.full(size, -1)
    for level in range(levels.max(), -1, -1):
        range_indices = np.flatnonzero(levels == level)
        block_size = 1 << level
        np.maximum.at(max_indices, starts[range_indices], range_indices)
        np.maximum.at(max_indices, ends[range_indices] - block_size, range_indices)
        if half := block_size // 2:
            max_indices[half:] = np.maximum(max_indices[half:], max_indices[:-half])
    return max_indices
