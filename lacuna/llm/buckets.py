"""Pack many small records into a few rows for shuffling. Each row holds records from one task for one bucket."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lacuna.llm.arrays import changes, sort_with_indices
from lacuna.llm.batches import rows_of

PACKED_SCHEMA = "bucket long, records binary"

_RECORDS_PER_BATCH = 500_000


def columns_to_records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Combine columns into a structured array of the given ``dtype``."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def pack(records: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Split records at the ``starts`` offsets and serialize each segment, byte-transposed for better compression."""
    byte_matrix = records.view(np.uint8).reshape(-1, records.itemsize)
    return [segment.T.tobytes() for segment in np.split(byte_matrix, starts)[1:]]


def unpack(packed: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Deserialize buffers produced by :func:`pack` into a single array of records."""
    byte_matrices = [
        np.frombuffer(buffer, np.uint8).reshape(dtype.itemsize, -1)
        for buffer in (b"", *packed)
    ]
    return np.hstack(byte_matrices).T.ravel().view(dtype)


def pack_buckets(chunks: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[list]:
    """Pack ``(buckets, records)`` chunks into ``PACKED_SCHEMA`` columns, buffering a bounded number of records."""
    buffer, record_count = [], 0
    for buckets, records in chunks:
        buffer.append((buckets.astype(np.uint32), records))
        record_count += len(records)
        if record_count >= _RECORDS_PER_BATCH:
            yield _pack_by_bucket(*map(np.concatenate, zip(*buffer)))
            buffer, record_count = [], 0
    if record_count:
        yield _pack_by_bucket(*map(np.concatenate, zip(*buffer)))


def colocate_buckets(df: DataFrame) -> DataFrame:
    """Repartition and sort by ``bucket`` so each bucket's rows are contiguous within one partition."""
    return df.repartition("bucket").sortWithinPartitions("bucket")


def iter_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Yield each bucket's rows from a partition produced by :func:`colocate_buckets`."""
    return (
        list(rows)
        for _, rows in groupby(
            (row for batch in batches for row in rows_of(batch)), itemgetter(0)
        )
    )


def _pack_by_bucket(buckets: np.ndarray, records: np.ndarray) -> list:
    buckets, sort_indices = sort_with_indices(buckets)
    starts = np.flatnonzero(changes(buckets))
    return [buckets[starts], pack(records.take(sort_indices), starts)]
