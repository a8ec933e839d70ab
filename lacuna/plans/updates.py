"""Apply granule ingests and deletions to a gap table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.operators.intervals import (
    BOUND_COLUMNS,
    COLLECTION_KEY,
    select_bounds,
    as_layer,
    merge,
    union_all,
    subtract,
    find_intervals_where,
)
from lacuna.operators.overlaps import count_overlaps, flag_overlaps, join_disjoint
from lacuna.operators.precedence import winners
from lacuna.sources.granules import (
    IS_DELETE,
    IS_INGEST,
    to_coverage_intervals,
    deduplicate_events,
)
from lacuna.sources.registry import get_extents


def rebuild_gaps(collections: DataFrame, events: DataFrame) -> DataFrame:
    """Recompute gaps by subtracting all ingested coverage from each registered collection's extent."""
    return select_bounds(
        subtract(
            get_extents(collections), to_coverage_intervals(events.filter(IS_INGEST))
        )
    )


def apply_ingests(gaps: DataFrame, ingested: DataFrame) -> DataFrame:
    """Subtract ``ingested`` coverage from the gaps and return maximal intervals."""
    return find_intervals_where(
        union_all(as_layer(gaps, "in_gap"), as_layer(ingested, "covered")),
        "in_gap AND NOT covered",
    )


def after_ingest(gaps: DataFrame, ingested: DataFrame) -> DataFrame:
    """Return the gap table after subtracting the ``ingested`` coverage intervals.

    The remaining parts of gaps that overlap the coverage are merged where adjacent and flagged
    as ``changed``. All other gaps are returned unchanged.
    """
    remaining = subtract(select_bounds(gaps), ingested)
    return _merge_changed(
        remaining.withColumn(
            "changed", F.expr("start_ts > base.start_ts OR end_ts < base.end_ts")
        )
    )


def after_deletion(gaps: DataFrame, deleted: DataFrame) -> DataFrame:
    """Return the gap table after reopening the ``deleted`` coverage intervals as gaps.

    Deleted intervals are merged with overlapping or adjacent gaps and flagged as ``changed``. All other
    gaps are returned unchanged. The collection's extent and coverage from other granules are not checked.
    """
    return _merge_changed(
        flag_overlaps(
            union_all(select_bounds(gaps), select_bounds(deleted)),
            deleted,
            "changed",
            touching=True,
        )
    )


def _merge_changed(intervals: DataFrame) -> DataFrame:
    """Merge changed intervals per collection, keeping each unchanged row in its own group."""
    groups = intervals.selectExpr("*", "IF(changed, NULL, start_ts) AS _group")
    return merge(groups, [*COLLECTION_KEY, "changed", "_group"]).select(
        *COLLECTION_KEY, *BOUND_COLUMNS, "changed"
    )


def resolve_latest_changes(
    changes: DataFrame, order_by: Sequence[str], keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Resolve changes into disjoint intervals, with ``is_gap`` true where the latest change is a deletion.

    ``changes`` holds coverage intervals with a ``kind``. On ties in ``order_by``, deletions take precedence.
    """
    return winners(
        changes.withColumn("is_gap", F.expr(IS_DELETE)),
        [*order_by, "is_gap"],
        ["is_gap"],
        keys,
    )


def apply_gap_overrides(gaps: DataFrame, overrides: DataFrame) -> DataFrame:
    """Apply the disjoint ``overrides`` and return maximal gaps. Time outside the overrides is unaffected."""
    layers = overrides.selectExpr(
        *COLLECTION_KEY, *BOUND_COLUMNS, "is_gap AS reopened", "NOT is_gap AS closed"
    )
    return find_intervals_where(
        union_all(as_layer(gaps, "stored"), layers),
        "reopened OR (stored AND NOT closed)",
    )


def find_affected_gaps(gaps: DataFrame, events: DataFrame) -> DataFrame:
    """Return the gaps that ``events`` would rewrite, with counts of overlapping events and adjacent deletions."""
    # Emit a second copy of each deletion, padded by a microsecond on each side, to also match adjacent gaps.
    layers = (
        to_coverage_intervals(deduplicate_events(events, "kind", *BOUND_COLUMNS))
        .selectExpr("*", f"explode(IF({IS_DELETE}, array(0, 1), array(0))) AS _margin")
        .select(
            "collection_id",
            times.add_micros("start_ts", -F.col("_margin")).alias("start_ts"),
            times.add_micros("end_ts", F.col("_margin")).alias("end_ts"),
            F.expr(f"{IS_INGEST} AS ingest_overlaps"),
            F.expr(f"{IS_DELETE} AND _margin = 0 AS delete_overlaps"),
            F.expr("_margin = 1 AS near"),
        )
    )
    affected_gaps = count_overlaps(gaps, layers).filter(
        "ingest_overlaps > 0 OR near > 0"
    )
    return affected_gaps.selectExpr(
        "gap_id",
        "collection_id",
        "ingest_overlaps",
        "delete_overlaps",
        "near - delete_overlaps AS delete_touches",
    )


def find_deletion_overlaps(events: DataFrame, gaps: DataFrame) -> DataFrame:
    """Join deleted granules to overlapping gaps. An overlap suggests the granule's ingest was never applied."""
    granules = deduplicate_events(events.filter(IS_DELETE), *BOUND_COLUMNS).selectExpr(
        "*", "end_ts AS granule_end"
    )
    return join_disjoint(to_coverage_intervals(granules), gaps, "gap").selectExpr(
        "event_id",
        "gap.gap_id",
        "collection_id",
        "start_ts AS granule_start",
        "granule_end",
        "gap.start_ts AS gap_start",
        "gap.end_ts AS gap_end",
    )


def summarize_deletion_overlaps(deleted: DataFrame, gaps: DataFrame) -> DataFrame:
    """Count the deletions that overlap an existing gap, per collection. ``deleted`` must be deduplicated."""
    return aggregate_overlap_counts(
        count_overlaps(deleted, as_layer(gaps, "gaps_hit")), "gaps_hit"
    )


def aggregate_overlap_counts(deletions: DataFrame, count_column: str) -> DataFrame:
    """Total deletions and overlaps per collection. ``count_column`` holds each deletion's gap overlap count."""
    return deletions.groupBy("collection_id").agg(
        F.expr("count(*) AS deletions"),
        F.expr(f"count_if({count_column} > 0) AS overlapping_deletions"),
        F.expr(f"sum({count_column}) AS overlap_pairs"),
    )
