"""Bulk load granules from tab-separated files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.intervals import union_all
from lacuna.schemas import Table
from lacuna.sources.tsv import read_granule_files
from lacuna.storage.scratch import materialize
from lacuna.storage.state import Change, Snapshot, StateStore, replace

# Lines have no primary key and may be duplicated, so each load fully overwrites both tables.
STAGED_GRANULES = Table(
    "staged_granules",
    "collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz",
    (),
)
REJECTED_LINES = Table(
    "rejected_lines", "collection_id string, cause string, line string", ()
)


def load_granule_files(store: StateStore, path: str) -> Snapshot:
    """Load the files at ``path`` into the typed staging table, writing malformed lines to ``REJECTED_LINES``."""

    def build_changes(_: Snapshot) -> list[Change]:
        lines = materialize(read_granule_files(store.spark, path))
        valid = lines.filter("cause IS NULL")
        rejected = lines.filter("cause IS NOT NULL")
        return [replace(STAGED_GRANULES, valid), replace(REJECTED_LINES, rejected)]

    return store.update(build_changes)


def summarize_load(state: Snapshot) -> DataFrame:
    """Return the loaded and rejected line counts and the loaded time range for each collection."""
    return (
        union_all(state.read(STAGED_GRANULES), state.read(REJECTED_LINES))
        .groupBy("collection_id")
        .agg(
            F.count("start_ts").alias("loaded"),
            F.count("cause").alias("rejected"),
            F.min("start_ts").alias("first_start"),
            F.max("end_ts").alias("last_end"),
        )
    )
