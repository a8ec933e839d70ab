"""State store maintenance: bootstrap, audit, compaction and collection deregistration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import ids
from lacuna.jobs.gap_table import EVENT_DECISIONS, QUEUE_DECISIONS
from lacuna.operators.intervals import union_all
from lacuna.plans.integrity import RULES, state_findings
from lacuna.schemas import COLLECTIONS, CORE_TABLES, GAPS, REASONS, TOLERANCES, Table
from lacuna.sources.catalog import described_extents
from lacuna.sources.registry import NAME_AND_VERSION, filter_by_collections
from lacuna.storage.scratch import materialize, materialize_if_expensive
from lacuna.storage.state import Change, Snapshot, StateStore, delete, replace

AUDIT_FINDINGS = Table(
    "audit_findings",
    "rule_name string, collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz",
    ("rule_name", "collection_id", "start_ts", "end_ts"),
)
AUDIT_COUNTS = Table(
    "audit_counts", "rule_name string, finding_count bigint", ("rule_name",)
)

# Column from the legacy gap schema, before reasons moved to a separate table.
_LEGACY_COLUMN = "reason"


def bootstrap(
    store: StateStore, export: Mapping[Table, DataFrame] | None = None
) -> Snapshot:
    """Create missing core tables, seed never-written ones from ``export``, and migrate the legacy gap schema.

    Populated tables are never reloaded, so the job is safe to run on every deployment.
    """

    def build_changes(state: Snapshot) -> Iterator[Change]:
        for table, df in (export or {}).items():
            if not state.was_written(table):
                missing_columns = {
                    name: F.lit(None)
                    for name in table.columns
                    if name not in (*df.columns, *table.key)
                }
                yield replace(table, df.withColumns(missing_columns))
        if _LEGACY_COLUMN in state.stored_columns(GAPS):
            yield replace(GAPS, state.read(GAPS))

    store.snapshot().adopt(dict.fromkeys(CORE_TABLES))
    return store.update(build_changes)


def summarize_tables(state: Snapshot) -> DataFrame:
    """Return each core table's row and collection counts, and whether its stored schema has a reason column."""
    summaries = [
        state.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(
                *(table.key if table is TOLERANCES else COLLECTIONS.key)
            ).alias("collection_count"),
            F.lit(_LEGACY_COLUMN in state.stored_columns(table)).alias(
                "has_reason_column"
            ),
        )
        for table in CORE_TABLES
    ]
    return union_all(*summaries)


def audit(store: StateStore) -> Snapshot:
    """Check the stored state against every integrity rule, and store the findings and a count per rule."""

    def build_changes(state: Snapshot) -> list[Change]:
        findings = materialize(
            state_findings(
                state.read(COLLECTIONS), state.read(GAPS), state.read(REASONS)
            )
        )
        rules = store.spark.range(1).select(
            F.explode(F.lit(list(RULES))).alias("rule_name")
        )
        counts = (
            union_all(rules, findings)
            .groupBy("rule_name")
            .agg(F.count("collection_id").alias("finding_count"))
        )
        return [replace(AUDIT_FINDINGS, findings), replace(AUDIT_COUNTS, counts)]

    return store.update(build_changes)


def compact(store: StateStore) -> Snapshot:
    """Compact the core and decision tables into sorted files so lookups and updates can skip most files."""
    tables = (*CORE_TABLES, QUEUE_DECISIONS, EVENT_DECISIONS)
    return store.update(
        lambda state: [
            replace(table, state.read(table))
            for table in tables
            if state.was_written(table)
        ]
    )


def superseded_folders(store: StateStore, versions_to_keep: int = 100) -> list[str]:
    """List folders referenced only by versions outside the retention window. Deletion is left to the operator."""
    oldest_retained = store.snapshot(
        max(store.snapshot().version - max(versions_to_keep, 1) + 1, 0)
    )
    candidate_folders = set().union(
        *(
            store.snapshot(version).folders_in_use()
            for version in range(1, oldest_retained.version)
        )
    )
    return sorted(candidate_folders - oldest_retained.folders_in_use())


def deregister(store: StateStore, catalog: DataFrame) -> Snapshot:
    """Delete collections that the catalog reports as "not found", along with their gaps.

    Reasons are retained. A missing or malformed catalog response does not trigger a deletion.
    """

    def build_changes(state: Snapshot) -> list[Change]:
        not_found = described_extents(catalog).filter("status = 'not_found'")
        retired_ids = materialize_if_expensive(
            not_found.select(
                ids.collection_id(*NAME_AND_VERSION).alias("collection_id")
            ).distinct()
        )
        tables = filter(
            state.was_written, (COLLECTIONS, GAPS, QUEUE_DECISIONS, EVENT_DECISIONS)
        )
        return [
            delete(
                table,
                state.read_part(
                    table, lambda df: filter_by_collections(df, retired_ids)
                ),
            )
            for table in tables
        ]

    return store.update(build_changes)


def summarize_removals(before: Snapshot, after: Snapshot) -> DataFrame:
    """For each collection in ``before``, report whether it was removed in ``after``, with gap and reason counts."""
    dfs_by_metric = {
        "was_registered": before.read(COLLECTIONS),
        "is_registered": after.read(COLLECTIONS),
        "gaps_before": before.read(GAPS),
        "gaps_left": after.read(GAPS),
        "reasons_left": after.read(REASONS),
    }
    tagged = union_all(
        *[
            df.selectExpr("collection_id", f"true AS {name}")
            for name, df in dfs_by_metric.items()
        ]
    )
    counts = tagged.groupBy("collection_id").agg(
        *[F.count(name).alias(name) for name in dfs_by_metric]
    )
    return counts.filter("was_registered > 0").selectExpr(
        "collection_id",
        "is_registered = 0 AS removed",
        "gaps_before - gaps_left AS gaps_deleted",
        "gaps_left",
        "reasons_left",
    )
