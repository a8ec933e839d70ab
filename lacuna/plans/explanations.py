"""Matching of recorded reasons to the gaps they explain."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.functions.text import cause_of, first_matching_rule
from lacuna.operators.admission import refused_requests
from lacuna.operators.intervals import (
    BOUND_COLUMNS,
    COLLECTION_KEY,
    select_bounds,
    clip,
    split_by_calendar,
    overlay,
    union_all,
)
from lacuna.operators.overlaps import flag_overlaps, prune_to_overlap_candidates
from lacuna.sources.posts import REQUEST_ORDER
from lacuna.sources.registry import with_name_and_version, with_tolerance
from lacuna.storage.scratch import materialize

IS_WHOLE_GAP = "(start_ts = base.start_ts AND end_ts = base.end_ts)"


def get_display_segments(
    gaps: DataFrame, reasons: DataFrame, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Return the segments shown to users: the explained parts of each gap, or the whole gap if it has none."""
    return overlay(gaps, reasons, keys).filter(f"mark IS NOT NULL OR {IS_WHOLE_GAP}")


def join_gaps_with_reasons(gaps: DataFrame, reasons: DataFrame) -> DataFrame:
    """Intersect each gap with its overlapping reasons. Unmatched gaps are returned whole, with a null reason."""
    return get_display_segments(gaps, reasons).select(
        "base.gap_id", "collection_id", *BOUND_COLUMNS, "mark.reason"
    )


def find_unexplained_intervals(gaps: DataFrame, reasons: DataFrame) -> DataFrame:
    """Find the segments of each gap that no reason covers."""
    segments = overlay(gaps, select_bounds(reasons)).filter("mark IS NULL")
    return segments.selectExpr(
        "base.gap_id",
        "collection_id",
        *BOUND_COLUMNS,
        f"NOT {IS_WHOLE_GAP} AS partly_explained",
    )


def find_gaps_without_reason(
    gaps: DataFrame, reasons: DataFrame, tolerances: DataFrame, as_of: datetime
) -> DataFrame:
    """Find gaps that are at least as long as their collection's tolerance and have no overlapping reason."""
    reportable_gaps = with_tolerance(with_name_and_version(gaps), tolerances).filter(
        times.lasts_at_least("tolerance")
    )
    unexplained_gaps = flag_overlaps(
        reportable_gaps.select(*gaps.columns), reasons, "_known"
    ).filter("NOT _known")
    return unexplained_gaps.select(
        "gap_id",
        "collection_id",
        "start_ts",
        times.resolve_open_end("end_ts", as_of).alias("end_ts"),
    )


def compute_reason_usage(reasons: DataFrame, gaps: DataFrame) -> DataFrame:
    """Measure each reason's overlap with gaps and classify it as ``stale`` (none), ``partly`` or ``in_full``."""
    overlap_us = F.sum(
        F.when(F.col("mark").isNotNull(), times.duration_us()).otherwise(0)
    )
    segments = overlay(select_bounds(reasons), select_bounds(gaps))
    overlap_stats = segments.groupBy("collection_id", "base").agg(
        F.count("mark").alias("gap_count"), overlap_us.alias("gap_us")
    )
    usage_status = first_matching_rule(
        stale="gap_us = 0",
        in_full=F.col("gap_us") == times.duration_us(),
        partly="true",
    )
    return overlap_stats.select(
        "collection_id", "base.*", "gap_count", "gap_us"
    ).withColumn("verdict", usage_status)


def summarize_downtime(
    gaps: DataFrame, reasons: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate the archive's explained gap time before ``as_of`` by cause and calendar year."""
    explained_segments = clip(
        overlay(gaps, reasons).filter("mark IS NOT NULL"),
        end=times.timestamp_literal(as_of),
    )
    per_gap = (
        split_by_calendar(explained_segments, "year", "_year")
        .withColumns(
            {"cause": cause_of("mark.reason"), "calendar_year": F.year("_year")}
        )
        .groupBy("cause", "calendar_year", "collection_id", "base.gap_id")
        .agg(F.sum(times.duration_us()).alias("_us"))
    )
    # Sum as decimal because archive-wide microsecond totals can overflow a 64-bit integer.
    return per_gap.groupBy("cause", "calendar_year").agg(
        F.expr(f"double(sum(CAST(_us AS decimal(28)))) / {times.HOUR_US} AS gap_hours"),
        F.count("*").alias("gap_count"),
        F.count_distinct("collection_id").alias("collection_count"),
    )


def resolve_post_requests(
    entries: DataFrame, reasons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the request outcomes, including any rejection ``cause``, and the entries to store.

    Requests are evaluated in arrival order and accepted or rejected atomically, so that a
    collection's reasons never overlap.
    """
    entries = materialize(entries)
    valid_entries = entries.filter("entry_no > 0").join(
        entries.filter("problem IS NOT NULL"), "request_id", "left_anti"
    )
    rejected_requests = refused_requests(
        valid_entries,
        prune_to_overlap_candidates(select_bounds(reasons), valid_entries),
        REQUEST_ORDER,
    )
    conflicts = rejected_requests.selectExpr(
        "request_id", "0 AS entry_no", "'conflict' AS problem"
    )
    first_error = F.expr("min_by(problem, entry_no) FILTER (WHERE problem IS NOT NULL)")
    outcome = first_matching_rule(
        added="cause IS NULL",
        bad_request="cause = 'bad_request'",
        conflict="cause = 'conflict'",
        invalid="true",
    )
    outcomes = materialize(
        union_all(entries, conflicts)
        .groupBy("request_id")
        .agg(first_error.alias("cause"), F.max("entry_no").alias("_entries"))
        .withColumns(
            {"outcome": outcome, "rows_added": F.expr("IF(cause IS NULL, _entries, 0)")}
        )
    )
    return outcomes, entries.join(
        outcomes.filter("rows_added > 0"), "request_id", "left_semi"
    )
