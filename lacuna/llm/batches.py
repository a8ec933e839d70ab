"""Run NumPy code over partitions in size-bounded batches of text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lacuna.llm.arrays import slice_by_size
from lacuna.storage.sizes import input_bytes

BATCH_BYTES = 512 * 1024

_BYTES_PER_ROW = 64
_TASK_BYTES_RANGE = (1024 * 1024, 64 * 1024 * 1024)
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default suits short rows. With long texts, both the JVM and Python retain much larger buffers.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def slice_texts_by_bytes(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``target_bytes`` over non-null ``texts``. Individual texts are never split."""
    return slice_by_size(
        pc.binary_length(texts).to_numpy().astype(int) + _BYTES_PER_ROW, target_bytes
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` in its ``text`` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts_by_bytes(batch["text"], target_bytes)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Stream each partition's batches through ``func``, which yields lists of columns matching ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in func(batches)
            if columns
        )

    return df.mapInArrow(process_partition, schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to batches bounded by ``text`` size. It must return a list of columns matching ``schema``."""
    return map_partitions(df, lambda batches: map(func, split_batches(batches)), schema)


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over a batch's rows as tuples, for row-at-a-time processing."""
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_columns(rows: Iterable[tuple]) -> list[tuple]:
    """Transpose rows into a list of columns."""
    return list(zip(*rows))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count for work that favors large tasks: a multiple of the core count, or fewer for small inputs."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = input_bytes(df)
    min_task_bytes, max_task_bytes = _TASK_BYTES_RANGE
    if size_bytes >= 1 << 60:
        return max(1, df.rdd.getNumPartitions())
    return max(
        1,
        min(
            size_bytes // min_task_bytes,
            -(-size_bytes // (max_task_bytes * cores)) * cores,
        ),
    )
