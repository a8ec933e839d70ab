"""Temporal coverage metrics for collections, products and platforms."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import ids, times
from lacuna.functions.text import first_matching_rule
from lacuna.operators import intervals
from lacuna.operators.covering import find_minimal_cover
from lacuna.operators.intervals import BOUND_COLUMNS, select_bounds, as_layer, union_all
from lacuna.operators.lookup import lookup
from lacuna.operators.overlaps import join_overlapping
from lacuna.sources.granules import (
    IS_INGEST,
    to_coverage_intervals,
    deduplicate_events,
    get_live_coverage,
)
from lacuna.sources.registry import clip_to_extents, get_monitored_intervals
from lacuna.storage.scratch import materialize, materialize_if_expensive

_COVERAGE_RATIO_SQL = "(watched_us - gap_us) / watched_us AS covered_share"


def merge_ingested_coverage(events: DataFrame) -> DataFrame:
    """Merge each collection's ingested granules into contiguous intervals and count the events in each."""
    return intervals.merge_and_count(
        to_coverage_intervals(
            deduplicate_events(events.filter(IS_INGEST), *BOUND_COLUMNS)
        ),
        "event_count",
    )


def summarize_redundancy(events: DataFrame) -> DataFrame:
    """Sum each collection's covered time by depth (the number of overlapping live granules)."""
    depth_profile = intervals.compute_coverage_depth(get_live_coverage(events))
    return depth_profile.groupBy("collection_id", "depth").agg(
        F.sum(times.duration_us()).alias("time_us")
    )


def compute_deletion_impact(events: DataFrame) -> DataFrame:
    """Compute the coverage exclusive to each live granule, which would be lost if it were deleted."""
    exclusive_intervals = intervals.find_exclusive_intervals(
        get_live_coverage(events), "event_id"
    )
    return exclusive_intervals.groupBy("event_id", "collection_id").agg(
        F.count("*").alias("lost_stretches"),
        F.sum(times.duration_us()).alias("lost_us"),
    )


def find_essential_granules(events: DataFrame) -> DataFrame:
    """Find the smallest set of ingested granules that preserves each collection's coverage."""
    return find_minimal_cover(
        to_coverage_intervals(events.filter(IS_INGEST)), "event_id"
    ).selectExpr(
        "event_id",
        "collection_id",
        "pick_no",
        "start_ts AS cover_start",
        "end_ts AS cover_end",
    )


def build_timeline(
    collections: DataFrame, gaps: DataFrame, reasons: DataFrame, as_of: datetime
) -> DataFrame:
    """Split each collection's monitored time into ``covered``, ``known_gap`` and ``unknown_gap`` intervals."""
    monitored = get_monitored_intervals(collections, as_of)
    layers = union_all(
        as_layer(monitored, "watched"),
        as_layer(gaps, "in_gap"),
        as_layer(reasons, "explained"),
    )
    state = first_matching_rule(
        covered="NOT in_gap", known_gap="explained", unknown_gap="true"
    )
    return intervals.classify(layers, F.when(F.col("watched"), state), "coverage")


def summarize_completeness(
    collections: DataFrame, gaps: DataFrame, reasons: DataFrame, as_of: datetime
) -> DataFrame:
    """Summarize gaps, explained gap time and coverage ratio within each collection's monitored time."""
    monitored = get_monitored_intervals(collections, as_of)
    segments = intervals.overlay(
        materialize_if_expensive(clip_to_extents(select_bounds(gaps), monitored)),
        select_bounds(reasons),
    )
    gap_stats = segments.groupBy("collection_id").agg(
        F.expr("count_if(start_ts = base.start_ts) AS gap_count"),
        F.sum(times.duration_us()).alias("gap_us"),
        F.max(times.micros_between("base.start_ts", "base.end_ts")).alias(
            "longest_gap_us"
        ),
        F.sum(F.when(F.col("mark").isNotNull(), times.duration_us())).alias(
            "explained_us"
        ),
    )
    monitored_durations = monitored.select(
        "collection_id", times.duration_us().alias("watched_us")
    )
    return (
        monitored_durations.join(gap_stats, "collection_id", "left")
        .fillna(0)
        .selectExpr("*", _COVERAGE_RATIO_SQL)
    )


def compute_monthly_coverage(
    collections: DataFrame, gaps: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute gap time and coverage ratio per collection and monitored month."""
    monitored = get_monitored_intervals(collections, as_of)
    layers = union_all(
        as_layer(monitored, "is_gap", "false"),
        as_layer(clip_to_extents(select_bounds(gaps), monitored), "is_gap", "true"),
    )
    segments = intervals.split_by_calendar(layers, "month", "month_start").withColumn(
        "_us", times.duration_us()
    )
    monthly_stats = segments.groupBy("collection_id", "month_start").agg(
        F.expr("sum(IF(is_gap, 0, _us)) AS watched_us"),
        F.expr("sum(IF(is_gap, _us, 0)) AS gap_us"),
        F.expr("count_if(is_gap) AS gap_count"),
    )
    return monthly_stats.selectExpr("*", _COVERAGE_RATIO_SQL)


def get_covered_intervals(
    collections: DataFrame, gaps: DataFrame, as_of: datetime
) -> DataFrame:
    """Subtract gaps from each collection's monitored time and return the remaining maximal intervals."""
    return select_bounds(
        intervals.subtract(get_monitored_intervals(collections, as_of), gaps)
    )


def find_cross_version_coverage(
    collections: DataFrame, gaps: DataFrame, as_of: datetime
) -> DataFrame:
    """Find the parts of each gap that are covered by another version of the same product."""
    product = ids.short_name_of("collection_id")
    multi_version_products = (
        collections.groupBy(product.alias("product"))
        .count()
        .filter("count > 1")
        .select("product")
    )

    def filter_multi_version(df: DataFrame) -> DataFrame:
        return lookup(
            df.withColumn("product", product),
            multi_version_products,
            ["product"],
            "left_semi",
        )

    candidate_gaps = materialize(filter_multi_version(gaps))
    covered_intervals = materialize(
        get_covered_intervals(
            filter_multi_version(collections), candidate_gaps, as_of
        ).withColumn("product", product)
    )
    # A gap never overlaps its own collection's coverage, so every match is between two different versions.
    return join_overlapping(
        candidate_gaps, covered_intervals, "other", ["product"]
    ).selectExpr(
        "gap_id",
        "collection_id",
        "other.collection_id AS other_collection_id",
        "greatest(start_ts, other.start_ts) AS start_ts",
        "least(end_ts, other.end_ts) AS end_ts",
    )


def compute_joint_coverage(
    collections: DataFrame, gaps: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the intervals in which every product of a platform has data in at least one version."""
    product_keys = {
        "platform": ids.platform_of("collection_id"),
        "product": ids.extract_product("collection_id"),
    }
    product_counts = (
        collections.withColumns(product_keys)
        .groupBy("platform")
        .agg(F.count_distinct("product").alias("product_count"))
    )
    product_coverage = intervals.merge(
        get_covered_intervals(collections, gaps, as_of).withColumns(product_keys),
        list(product_keys),
    )
    depth_profile = lookup(
        intervals.compute_coverage_depth(product_coverage, ["platform"]),
        product_counts,
        ["platform"],
    )
    return depth_profile.filter("depth = product_count").select(
        "platform", *BOUND_COLUMNS, "product_count"
    )
