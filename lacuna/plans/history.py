"""Gap history and reconciliation of the stored gap table against the event log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.functions.text import first_matching_rule
from lacuna.operators.intervals import (
    BOUND_COLUMNS,
    COLLECTION_KEY,
    classify,
    intersect,
    as_layer,
    overlay,
    union_all,
    merge_within_partitions,
)
from lacuna.operators.overlaps import prune_to_overlap_candidates
from lacuna.operators.precedence import winners
from lacuna.plans.updates import resolve_latest_changes
from lacuna.sources.granules import (
    IS_DELETE,
    IS_INGEST,
    LOG_ORDER,
    to_coverage_intervals,
    get_live_coverage,
)
from lacuna.sources.registry import (
    clip_to_extents,
    get_extents,
    filter_by_collections,
    with_extent,
)
from lacuna.storage.scratch import materialize_if_expensive


def find_false_gaps(events: DataFrame) -> DataFrame:
    """Find intervals that a deletion marked as gaps but that a live granule still covers."""
    deleted_intervals = materialize_if_expensive(
        merge_within_partitions(to_coverage_intervals(events.filter(IS_DELETE)))
    )
    combined = union_all(
        to_coverage_intervals(events.drop("granule_id")),
        as_layer(get_live_coverage(events), "live"),
    )
    candidates = prune_to_overlap_candidates(combined, deleted_intervals)
    return intersect(
        resolve_latest_changes(candidates.filter("live IS NULL"), LOG_ORDER).filter(
            "is_gap"
        ),
        candidates.filter("live"),
    )


def detect_drift(
    collections: DataFrame, gaps: DataFrame, events: DataFrame
) -> DataFrame:
    """Compare stored gaps with live granule coverage and return ``stale`` and ``missing`` gap intervals."""
    layers = union_all(
        as_layer(get_extents(collections), "expected"),
        as_layer(get_live_coverage(events), "live"),
        as_layer(gaps, "stored"),
    )
    drift_type = first_matching_rule(
        stale="stored AND (live OR NOT expected)",
        missing="expected AND NOT live AND NOT stored",
    )
    return classify(layers, drift_type, "drift").select(
        "collection_id", "drift", *BOUND_COLUMNS
    )


def diff_gaps(old_gaps: DataFrame, new_gaps: DataFrame) -> DataFrame:
    """Return the gap intervals that ``opened`` or ``closed`` between two versions of the gap table."""
    direction = first_matching_rule(
        opened="is_gap AND NOT was_gap", closed="was_gap AND NOT is_gap"
    )
    changed_intervals = classify(
        union_all(as_layer(old_gaps, "was_gap"), as_layer(new_gaps, "is_gap")),
        direction,
        "direction",
    )
    return changed_intervals.select("collection_id", "direction", *BOUND_COLUMNS)


def diff_gaps_between_cutoffs(
    collections: DataFrame,
    events: DataFrame,
    start_cutoff: datetime,
    end_cutoff: datetime,
) -> DataFrame:
    """Replay the event log to each cutoff and return the gap intervals that ``opened`` or ``closed`` in between."""
    received_at = F.col("received_at")
    event_intervals = to_coverage_intervals(
        events.filter(received_at < times.timestamp_literal(end_cutoff))
    ).withColumn("early", received_at < times.timestamp_literal(start_cutoff))
    affected_intervals = materialize_if_expensive(
        merge_within_partitions(event_intervals.filter("NOT early"))
    )
    candidates = filter_by_collections(
        prune_to_overlap_candidates(
            event_intervals.drop("granule_id"), affected_intervals
        ),
        collections,
    )
    latest_changes = resolve_latest_changes(
        candidates, LOG_ORDER, [*COLLECTION_KEY, "early"]
    ).selectExpr(
        *COLLECTION_KEY,
        *BOUND_COLUMNS,
        "early AND is_gap AS deleted_before",
        "early AND NOT is_gap AS ingested_before",
        "NOT early AND is_gap AS deleted_since",
        "NOT early AND NOT is_gap AS ingested_since",
    )
    was_gap = "(deleted_before OR (expected AND NOT ingested_before))"
    direction = first_matching_rule(
        opened=f"deleted_since AND NOT {was_gap}",
        closed=f"ingested_since AND {was_gap}",
    )
    changed_intervals = classify(
        union_all(latest_changes, as_layer(get_extents(collections), "expected")),
        direction,
        "direction",
    )
    return changed_intervals.select("collection_id", "direction", *BOUND_COLUMNS)


def compute_weekly_backlog(
    collections: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute newly covered and still missing monitored time per collection and arrival week."""
    extents = get_extents(collections).withColumn(
        "end_ts", F.least("end_ts", times.timestamp_literal(as_of))
    )
    arrivals = to_coverage_intervals(events.filter(IS_INGEST)).withColumn(
        "week_start", times.period_start("received_at", "week")
    )
    first_covered = clip_to_extents(
        winners(arrivals, ["week_start"], first=True), extents
    )
    week_key = ["collection_id", "week_start"]
    weekly_coverage = (
        union_all(
            first_covered.select(*week_key, times.duration_us().alias("_us")),
            arrivals.select(*week_key),
        )
        .groupBy(*week_key)
        .agg(F.expr("coalesce(sum(_us), 0) AS newly_covered_us"))
    )
    monitored_us = F.greatest(
        times.micros_between("extent_start", "extent_end"), F.lit(0)
    )
    # Window partitions are bounded: each collection has one row per week.
    covered_us = F.sum("newly_covered_us").over(
        Window.partitionBy("collection_id").orderBy("week_start")
    )
    return with_extent(weekly_coverage, extents).select(
        *weekly_coverage.columns, (monitored_us - covered_us).alias("missing_us")
    )


def compute_fill_times(
    gaps: DataFrame, events: DataFrame, since: datetime
) -> DataFrame:
    """Compute each gap's filled duration, first fill time and close time from ingests at or after ``since``."""
    arrivals = to_coverage_intervals(
        events.filter(IS_INGEST).filter(
            F.col("received_at") >= times.timestamp_literal(since)
        )
    )
    segments = overlay(
        gaps, materialize_if_expensive(winners(arrivals, ["received_at"], first=True))
    )
    return segments.groupBy("base.gap_id", "collection_id").agg(
        F.sum(
            F.when(F.col("mark").isNotNull(), times.duration_us()).otherwise(0)
        ).alias("filled_us"),
        F.expr("min(mark.received_at) AS first_fill_at"),
        F.expr(
            "IF(bool_and(mark IS NOT NULL), max(mark.received_at), NULL) AS closed_at"
        ),
    )
