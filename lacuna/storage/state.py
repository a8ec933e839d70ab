"""Versioned tables with atomic multi-table commits: Parquet folders plus one small JSON manifest per version.

A job writes its changed rows to new folders and then publishes the next manifest, which lists the
folders of every table. Until then readers see none of the change, and if two jobs start from the
same version only one can commit. Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from threading import RLock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.schemas import Table
from lacuna.storage.filesystem import FileSystem
from lacuna.storage.scratch import (
    materialize_if_expensive,
    scratch_scope,
    run_concurrently,
)
from lacuna.storage.sizes import input_bytes, has_small_sources

log = logging.getLogger(__name__)

# Edits are compacted into one at this count; the base is rewritten once they reach this fraction of its size.
MAX_EDITS = 8
_COMPACTION_RATIO = 0.2
_MAX_UPDATE_ATTEMPTS = 5
# A Parquet page is the smallest unit that a scan can skip.
_ROWS_PER_PAGE = 2000
_locks_by_root: dict[str, RLock] = {}

SnapshotMetadata = Mapping[str, int | str | list[str]]


class ConcurrentUpdateError(RuntimeError):
    """Raised when another job commits the same version first."""


@dataclass(frozen=True)
class Change:
    """Rows to write to a table, at most one per key. Rows with ``_removed`` set are tombstones."""

    table: Table
    rows: DataFrame
    replaces: bool = False


def replace(table: Table, rows: DataFrame) -> Change:
    """Build a change that overwrites the table with ``rows``."""
    return Change(table, table.conform(rows), replaces=True)


def upsert(table: Table, rows: DataFrame) -> Change:
    """Build a change that upserts ``rows`` by key."""
    return Change(table, table.conform(rows, "false AS _removed"))


def delete(table: Table, rows: DataFrame) -> Change:
    """Build a change that deletes the existing ``rows`` from the table."""
    return Change(table, table.conform(rows, "true AS _removed"))


def diff_to_change(table: Table, before: DataFrame, after: DataFrame) -> Change:
    """Diff the stored rows ``before`` against ``after`` and build a change with only the rows that differ."""
    value_columns = [name for name in table.columns if name not in table.key]
    on_both_sides = "min(_removed) != max(_removed)"
    unchanged_conditions = [
        on_both_sides,
        *[
            f"min_by({name}, _removed) <=> max_by({name}, _removed)"
            for name in value_columns
        ],
    ]
    combined = table.conform(before, "true AS _removed").unionByName(
        table.conform(after, "false AS _removed")
    )
    compared = combined.groupBy(*table.key).agg(
        *[
            F.min_by(name, "_removed").alias(name)
            for name in (*value_columns, "_removed")
        ],
        F.expr(" AND ".join(unchanged_conditions)).alias("_unchanged"),
    )
    return Change(table, table.conform(compared.filter("NOT _unchanged"), "_removed"))


@dataclass(frozen=True)
class Snapshot:
    """All tables at one version. ``marks`` holds metadata committed with them, such as a stream's progress."""

    store: StateStore
    version: int = 0
    tables: Mapping[str, dict] = field(default_factory=dict)
    marks: SnapshotMetadata = field(default_factory=dict)

    def was_written(self, table: Table) -> bool:
        """Return whether the table has any files, even if they contain no rows."""
        return any(self._folders(table).values())

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it was never written."""
        base = self._base(table)
        edits = self._edits(table)
        return _apply_edits(table, base, _merge_edits(table, edits)) if edits else base

    def read_part(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the rows that ``filter_fn`` selects by key and ``scan_aids`` columns, filtering before any shuffle."""
        physical_table = Table(
            table.name,
            ", ".join([table.schema, *(f"{name} int" for name in table.scan_aids)]),
            table.key,
        )
        base = self._base(physical_table)
        edits = self._edits(physical_table)
        if not edits:
            return table.conform(filter_fn(base))
        if self._folders(table)["base"]:
            edits = [physical_table.conform(base, "false AS _removed"), *edits]
        if len(edits) == 1:
            return materialize_if_expensive(
                table.conform(filter_fn(edits[0].filter("NOT _removed")))
            )
        history = filter_fn(_union_edits_in_order(edits))
        return materialize_if_expensive(
            table.conform(_get_latest_edits(table, history).filter("NOT _removed"))
        )

    def folders_in_use(self) -> set[str]:
        """Return the folders inside the store that this version's tables and metadata reference."""
        table_folders = [
            folder
            for table in self.tables.values()
            for folder in (table["base"], *table["edits"])
        ]
        metadata_folders = [
            folder
            for value in self.marks.values()
            if isinstance(value, list)
            for folder in value
        ]
        return {
            folder
            for folder in (*table_folders, *metadata_folders)
            if str(folder).startswith(f"{self.store.root}/")
        }

    def stored_columns(self, table: Table) -> list[str]:
        """Return the data columns in the table's base files, which may include extra ones from an older schema."""
        base = self._folders(table)["base"]
        return (
            self.store.spark.read.parquet(base).drop(*table.scan_aids).columns
            if base
            else table.columns
        )

    def adopt(self, locations: Mapping[Table, str | None]) -> Snapshot:
        """Register missing tables over existing Parquet data without copying it, or as empty if they have no path."""
        requested_tables = {
            table.name: {"base": path, "edits": []} for table, path in locations.items()
        }
        missing_tables = {
            name: folders
            for name, folders in requested_tables.items()
            if name not in self.tables
        }
        return self._publish(missing_tables, {}) if missing_tables else self

    def commit(
        self, changes: Iterable[Change], metadata: SnapshotMetadata | None = None
    ) -> Snapshot:
        """Write the changes concurrently and publish them atomically as one version, or raise and publish nothing."""
        changes = list(changes)
        table_names = [change.table.name for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"a commit takes one change per table, got {table_names}")
        if not changes and not metadata:
            return self
        table_folders = run_concurrently(
            self.store.spark, *[partial(self._write, change) for change in changes]
        )
        return self._publish(dict(zip(table_names, table_folders)), metadata or {})

    def _folders(self, table: Table) -> dict:
        return self.tables.get(table.name, {"base": None, "edits": []})

    def _base(self, table: Table) -> DataFrame:
        spark = self.store.spark
        base = self._folders(table)["base"]
        return (
            spark.read.schema(table.schema).parquet(base)
            if base
            else table.empty(spark)
        )

    def _edits(self, table: Table) -> list[DataFrame]:
        reader = self.store.spark.read.schema(f"{table.schema}, _removed boolean")
        return [reader.parquet(folder) for folder in self._folders(table)["edits"]]

    def _write(self, change: Change) -> dict:
        table = change.table
        rows = change.rows
        replaces = change.replaces
        base = self._folders(table)["base"]
        edits = self._folders(table)["edits"]
        if not replaces and len(edits) >= MAX_EDITS:
            existing_edits = self._edits(table)
            rows = _merge_edits(table, [*existing_edits, rows])
            edits = []
            if sum(map(input_bytes, existing_edits)) >= _COMPACTION_RATIO * input_bytes(
                self._base(table)
            ):
                rows = _apply_edits(table, self._base(table), rows)
                replaces = True
        folder = self.store.new_folder(f"tables/{table.name}")
        _range_partition_and_sort(table, rows).write.option(
            "parquet.page.row.count.limit", _ROWS_PER_PAGE
        ).parquet(folder)
        return (
            {"base": folder, "edits": []}
            if replaces
            else {"base": base, "edits": [*edits, folder]}
        )

    def _publish(
        self, tables: Mapping[str, dict], metadata: SnapshotMetadata
    ) -> Snapshot:
        manifest = {
            "tables": {**self.tables, **tables},
            "marks": {**self.marks, **metadata},
        }
        try:
            self.store.files.publish_text(
                self.store.version_file(self.version + 1),
                json.dumps(manifest, indent=1),
            )
        except FileExistsError as error:
            raise ConcurrentUpdateError(
                f"version {self.version + 1} of {self.store.root} already exists"
            ) from error
        log.info(
            "%s: version %d changes %s",
            self.store.root,
            self.version + 1,
            ", ".join([*tables, *metadata]),
        )
        return Snapshot(self.store, self.version + 1, **manifest)


class StateStore:
    """A store of versioned tables under one ``root`` folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._turn = _locks_by_root.setdefault(self.root, RLock())

    def version_file(self, version: int) -> str:
        """Return the path of a version's manifest. The version is published once this file exists."""
        return f"{self.root}/versions/{version:010d}.json"

    def new_folder(self, parent: str) -> str:
        """Return a unique path for data that a future version will reference."""
        return f"{self.root}/{parent}/{uuid.uuid4().hex}"

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the given version, or the latest, found by binary search since version numbers are contiguous."""
        if version is None:
            version = bisect_left(
                range(1, 2**31),
                True,
                key=lambda n: not self.files.exists(self.version_file(n)),
            )
        manifest = (
            json.loads(self.files.read_text(self.version_file(version)))
            if version
            else {}
        )
        return Snapshot(self, version, **manifest)

    def read(self, table: Table) -> DataFrame:
        """Read a table at the latest version."""
        return self.snapshot().read(table)

    def update(
        self,
        compute_changes: Callable[[Snapshot], Iterable[Change]],
        metadata: SnapshotMetadata | None = None,
    ) -> Snapshot:
        """Run ``compute_changes`` on the latest snapshot and commit the result, retrying on a commit conflict.

        Updates are therefore serializable; within one application they wait on a lock instead of
        conflicting. Their scratch tables are deleted afterwards.
        """
        for _ in range(_MAX_UPDATE_ATTEMPTS):
            with self._turn, scratch_scope(self.spark):
                snapshot = self.snapshot()
                try:
                    return snapshot.commit(compute_changes(snapshot), metadata)
                except ConcurrentUpdateError as error:
                    log.warning("%s; starting over", error)
        raise ConcurrentUpdateError(
            f"{self.root} changed under {_MAX_UPDATE_ATTEMPTS} attempts in a row"
        )


def _range_partition_and_sort(table: Table, rows: DataFrame) -> DataFrame:
    """Sort each partition by the table's layout, range-partitioning large input so that file ranges do not overlap."""
    if not (sort_keys := [F.expr(expression) for expression in table.layout]):
        return rows
    rows = rows.withColumns(
        {name: F.expr(expression) for name, expression in table.scan_aids.items()}
    )
    return (
        rows.sortWithinPartitions(sort_keys)
        if has_small_sources(rows)
        else rows.orderBy(sort_keys)
    )


def _merge_edits(table: Table, edits: list[DataFrame]) -> DataFrame:
    """Merge several edits into one, keeping the latest row for each key."""
    return (
        edits[0]
        if len(edits) == 1
        else _get_latest_edits(table, _union_edits_in_order(edits))
    )


def _union_edits_in_order(edits: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [edit.selectExpr("*", f"{index} AS _edit") for index, edit in enumerate(edits)],
    )


def _get_latest_edits(table: Table, edits: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(F.desc("_edit"))
    )
    return edits.withColumn("_age", row_number).filter("_age = 1").drop("_edit", "_age")


def _apply_edits(table: Table, base: DataFrame, edit: DataFrame) -> DataFrame:
    unchanged_rows = base.join(edit, list(table.key), "left_anti")
    return table.conform(
        unchanged_rows.unionByName(edit.filter("NOT _removed").drop("_removed"))
    )
