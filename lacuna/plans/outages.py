"""Analysis of concurrent gaps across collections, which suggest a common cause."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import ids, times
from lacuna.operators.coincidence import group_coinciding_intervals
from lacuna.operators.intervals import (
    BOUND_COLUMNS,
    clip,
    split_by_calendar,
    compute_coverage_depth,
)
from lacuna.operators.lookup import lookup
from lacuna.operators.similarity import find_similar_members
from lacuna.plans.explanations import join_gaps_with_reasons
from lacuna.plans.triage import get_closed_gaps
from lacuna.sources.posts import SHORTEST_REASON_SECONDS
from lacuna.storage.scratch import materialize, materialize_if_expensive


def compute_daily_peaks(gaps: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the daily peak number of collections with concurrent closed gaps and when it was first reached."""
    # Days are independent, so the year can serve as the partition key; there is no other at archive level.
    by_year = split_by_calendar(
        clip(get_closed_gaps(gaps), end=times.timestamp_literal(as_of)), "year", "_year"
    )
    depth_profile = split_by_calendar(
        compute_coverage_depth(by_year, ["_year"]), "day", "gap_day"
    )
    return depth_profile.groupBy("gap_day").agg(
        F.expr("max(depth) AS peak_collections"),
        F.expr("min_by(start_ts, struct(-depth, start_ts)) AS peak_at"),
    )


def find_similar_collections(
    gaps: DataFrame, min_similarity: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Find same-platform collection pairs whose closed gap time has Jaccard similarity >= ``min_similarity``."""
    pairs = find_similar_members(
        _get_closed_gaps_with_platform(gaps),
        "collection_id",
        ["platform"],
        min_similarity,
    )
    return pairs.selectExpr(
        "least(smaller, larger) AS collection_a",
        "greatest(smaller, larger) AS collection_b",
        "shared_us",
        "either_us",
        "shared_us / either_us AS similarity",
    )


def group_into_incidents(gaps: DataFrame) -> DataFrame:
    """Assign each closed gap to an incident: a group of same-platform gaps that coincide directly or transitively."""
    incident_gaps = materialize_if_expensive(
        group_coinciding_intervals(
            _get_closed_gaps_with_platform(gaps), "_incident", ["platform"]
        )
    )
    incident_stats = incident_gaps.groupBy("_incident").agg(
        F.min("gap_id").alias("incident_id"),
        F.count("*").alias("gap_count"),
        F.count_distinct("collection_id").alias("collection_count"),
        F.min("start_ts").alias("incident_start"),
        F.max("end_ts").alias("incident_end"),
    )
    return lookup(
        incident_gaps.select("gap_id", "_incident"), incident_stats, ["_incident"]
    ).drop("_incident")


def infer_reasons_from_incidents(gaps: DataFrame, reasons: DataFrame) -> DataFrame:
    """For each unexplained gap, suggest the reason that explains the most gaps in its incident.

    Ties go to the lexicographically smallest reason. Every row can be posted as is: it meets the
    minimum duration and overlaps no stored reason.
    """
    incident_gaps = (
        group_into_incidents(gaps)
        .filter("gap_count > 1")
        .select("gap_id", "incident_id")
    )
    segments = materialize(
        join_gaps_with_reasons(gaps, reasons).join(incident_gaps, "gap_id")
    )
    most_common_reasons = (
        segments.filter("reason != ''")
        .groupBy("incident_id", "reason")
        .agg(F.count_distinct("gap_id").alias("explained_gaps"))
        .groupBy("incident_id")
        .agg(
            F.expr("min_by(reason, (-explained_gaps, reason)) AS reason"),
            F.expr("max(explained_gaps) AS _gaps"),
        )
    )
    unexplained_gaps = segments.filter("reason IS NULL").filter(
        times.lasts_at_least(F.lit(SHORTEST_REASON_SECONDS))
    )
    return lookup(
        unexplained_gaps.drop("reason"), most_common_reasons, ["incident_id"]
    ).selectExpr(
        "gap_id",
        "collection_id",
        *BOUND_COLUMNS,
        "incident_id",
        "reason",
        "_gaps AS explained_gaps",
    )


def _get_closed_gaps_with_platform(gaps: DataFrame) -> DataFrame:
    return get_closed_gaps(gaps).withColumn(
        "platform", ids.platform_of("collection_id")
    )
