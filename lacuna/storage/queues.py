"""A queue backed by a folder of Parquet files, which batch jobs append to and a stream can consume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import ids, times
from lacuna.storage.filesystem import FileSystem


def with_delivery_metadata(messages: DataFrame, sent_at_column: str) -> DataFrame:
    """Add ``sent_at`` and ``batch_id``. Messages with the same timestamp form a batch, so batches sort in send order."""
    return messages.withColumns(
        {
            "sent_at": F.col(sent_at_column),
            "batch_id": times.epoch_micros(sent_at_column),
        }
    )


def enqueue(
    deliveries: DataFrame, folder: str, key_columns: Sequence[str]
) -> DataFrame:
    """Append the deliveries not already queued, matching on ``key_columns``, and return the full queue.

    A duplicate has the same ``batch_id`` as its original, so only that range of the queue is scanned. Messages
    with the same batch and ``raw_collection_id`` fail together, so they are written to one file, which a stream
    picks up atomically. ``deliveries`` should be cheap to recompute.
    """
    spark = deliveries.sparkSession
    reader = spark.read.schema(deliveries.schema)
    if FileSystem(spark, folder).exists(folder):
        in_batch_range = F.col("batch_id").between(
            *deliveries.agg(F.min("batch_id"), F.max("batch_id")).first()
        )
        queued = reader.parquet(folder).filter(
            in_batch_range | F.col("batch_id").isNull()
        )
        deliveries = deliveries.join(queued, list(key_columns), "left_anti")
    partitioned = deliveries.repartition(
        "batch_id", ids.replace_dots("raw_collection_id")
    )
    partitioned.write.mode("append").option("maxRecordsPerFile", 0).parquet(folder)
    return reader.parquet(folder)
