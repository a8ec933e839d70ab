"""Intermediate tables in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lacuna.storage.filesystem import FileSystem
from lacuna.storage.sizes import is_plain_scan, may_fan_out, has_small_sources

Result = TypeVar("Result")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 8
_tables_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_tables", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lacuna-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/lacuna/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, split_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a Parquet table, which truncates its lineage and gives it accurate size statistics.

    The table is read back through ``spark``, by default the session of ``df``. ``split_by`` names boolean or
    low-cardinality columns to partition by, so that filters on them benefit from partition pruning.
    """
    spark = spark or df.sparkSession
    folder = new_folder(spark, "table")
    if (scratch_folders := _tables_in_scope.get()) is not None:
        scratch_folders.append(folder)
    if split_by:
        _enable_concurrent_writers(df.sparkSession)
        df.write.partitionBy(*split_by).parquet(folder)
        return spark.read.schema(df.schema).parquet(folder).select(*df.columns)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote inside the block."""
    scratch_folders: list[str] = []
    token = _tables_in_scope.set(scratch_folders)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for folder in scratch_folders:
            FileSystem(spark, folder).remove_folder(folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark clean up shuffle files after each query in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse unless it is cheap to recompute."""
    is_cheap = is_plain_scan(df) or (has_small_sources(df) and not may_fan_out(df))
    return df if is_cheap else materialize(df)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent table-writing steps concurrently so that they share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task write to several partition folders at once, instead of sorting all its rows first by default.

    The setting is never restored, because that would fail any write that another thread has planned with it.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
