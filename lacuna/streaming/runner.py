"""Write a stream to a state store, committing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lacuna.schemas import Table
from lacuna.storage.filesystem import FileSystem
from lacuna.storage.scratch import materialize, scratch_scope
from lacuna.storage.state import Change, Snapshot, StateStore

UPDATE_INTERVAL = "30 seconds"

_INITIAL_BATCH_ID = -1


def read_stream(spark: SparkSession, table: Table, folder: str) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, regardless of file age."""
    FileSystem(spark, folder).make_folder(folder)
    return (
        spark.readStream.schema(table.schema)
        .option("maxFileAge", "36500d")
        .parquet(folder)
    )


def create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one zero-column row per trigger, so that updates run even without new data."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    ).select()


def start_update_stream(
    stream: DataFrame,
    store: StateStore,
    name: str,
    compute_changes: Callable[[Snapshot, DataFrame], Iterable[Change]],
    interval: str | None = UPDATE_INTERVAL,
    initialize: Callable[[Snapshot], Iterable[Change]] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Commit ``compute_changes(state, batch_df)`` every ``interval``; if it is None, process available data and stop.

    The changes from ``initialize`` are committed once, before the very first batch. Each batch ID is committed
    atomically with its changes, so a batch that Spark replays after a restart is detected and skipped.
    Spark's checkpoint is kept inside the store, because the two must stay consistent.
    """
    progress_key = f"stream:{name}"
    if initialize and progress_key not in store.snapshot().marks:
        store.update(initialize, {progress_key: _INITIAL_BATCH_ID})

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Fully consume even a replayed batch, or stateful operators would not commit their state.
            materialized_df = materialize(batch_df, store.spark)
            if batch_id > store.snapshot().marks.get(progress_key, _INITIAL_BATCH_ID):
                store.update(
                    lambda state: compute_changes(state, materialized_df),
                    {progress_key: batch_id},
                )

    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/streams/{name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .start()
    )
