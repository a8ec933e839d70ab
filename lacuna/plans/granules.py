"""Granule event analysis: archive inventory, data quality checks and arrival metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions import ids, times
from lacuna.functions.text import first_matching_rule
from lacuna.operators.intervals import (
    BOUND_COLUMNS,
    COLLECTION_KEY,
    explode_endpoints,
    union_all,
)
from lacuna.operators.lookup import lookup
from lacuna.operators.ordered import (
    preceding_max,
    last_non_null,
    with_tiebreaker,
    previous_non_null,
    with_window_columns,
    with_window_columns_unmaterialized,
    next_non_null,
)
from lacuna.operators.quantiles import approx_quantiles
from lacuna.sources.granules import (
    IS_DELETE,
    IS_INGEST,
    to_coverage_intervals,
    deduplicate_events,
    get_latest_events,
)
from lacuna.sources.registry import get_extents, with_extent

# HyperLogLog sketches with 2^14 registers have a relative error of about 0.8%.
_HLL_PRECISION_BITS = 14
# Duplicate events are adjacent after sorting, so they can be dropped without an extra shuffle.
_IS_FIRST_OCCURRENCE = "event_id IS DISTINCT FROM _last_id"


def build_inventory(events: DataFrame) -> DataFrame:
    """Return the granules currently in the archive, with counts of their earlier ingests and deletes."""
    prior_counts = F.expr(f"count_if({IS_INGEST}) - 1 AS earlier_ingests"), F.expr(
        f"count_if({IS_DELETE}) AS earlier_deletes"
    )
    live_granules = get_latest_events(events.distinct(), *prior_counts).filter(
        IS_INGEST
    )
    return live_granules.select(
        "event_id",
        "collection_id",
        "granule_id",
        *BOUND_COLUMNS,
        "earlier_ingests",
        "earlier_deletes",
    )


def find_interval_anomalies(events: DataFrame, collections: DataFrame) -> DataFrame:
    """Find ingest events whose interval is invalid, outside a registered extent, duplicated or overlapping."""
    is_valid = "start_ts <= end_ts"
    windowed = with_window_columns(
        events.filter(IS_INGEST).select("event_id", *COLLECTION_KEY, *BOUND_COLUMNS),
        COLLECTION_KEY,
        [*BOUND_COLUMNS, "event_id"],
        _last_id=previous_non_null("event_id"),
        _before=previous_non_null(f"IF({is_valid}, struct(start_ts, end_ts), NULL)"),
        _reach=preceding_max(f"IF({is_valid}, end_ts, NULL)"),
    )
    rule = first_matching_rule(
        null_bound="start_ts IS NULL OR end_ts IS NULL",
        swapped="end_ts < start_ts",
        unregistered="extent_start IS NULL",
        outside_extent="start_ts < extent_start OR end_ts > extent_end",
        duplicate="_before = struct(start_ts, end_ts)",
        overlap="_reach > start_ts",
    )
    events_with_extent = with_extent(
        windowed.filter(_IS_FIRST_OCCURRENCE), get_extents(collections), "left"
    )
    return events_with_extent.select(
        "event_id", "collection_id", rule.alias("rule_name")
    ).filter("rule_name IS NOT NULL")


def find_unregistered_collections(
    events: DataFrame, collections: DataFrame
) -> DataFrame:
    """Find unregistered collections that have events, along with any dotted ID they may be registered under."""
    unregistered_events = lookup(
        events, collections.select("collection_id"), COLLECTION_KEY, "left_anti"
    )
    deduplicated = deduplicate_events(unregistered_events, "kind", "received_at")
    event_stats = deduplicated.groupBy("collection_id").agg(
        F.expr(f"count_if({IS_INGEST}) AS ingests"),
        F.expr(f"count_if({IS_DELETE}) AS deletes"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    by_ingest_id = collections.groupBy(
        ids.replace_dots("collection_id").alias("collection_id")
    )
    return event_stats.join(
        by_ingest_id.agg(F.min("collection_id").alias("registered_as")),
        "collection_id",
        "left",
    )


def find_bounding_granules(gaps: DataFrame, events: DataFrame) -> DataFrame:
    """Find the last granule that ends before each gap and the first that starts after it."""
    granules = to_coverage_intervals(events.filter(IS_INGEST)).select(
        "event_id", *COLLECTION_KEY, *BOUND_COLUMNS
    )
    # For equal timestamps, sort granule ends, then gap bounds, then granule starts.
    # The lowest event IDs sort closest to the gap bounds.
    endpoints = explode_endpoints(
        with_tiebreaker(union_all(gaps, granules))
    ).selectExpr(
        "*",
        "IF(gap_id IS NULL, _side, 0) AS _turn",
        "IF(_side = 1, event_id, ~event_id) AS _nearness",
    )
    windowed = with_window_columns_unmaterialized(
        endpoints,
        COLLECTION_KEY,
        ["_at", "_turn", "_nearness", "_tie"],
        _ended=last_non_null("IF(_turn = -1, struct(event_id, _at), NULL)"),
        _starting=next_non_null("IF(_turn = 1, struct(event_id, _at), NULL)"),
    )
    return (
        windowed.filter("_turn = 0")
        .groupBy("gap_id", "collection_id")
        .agg(
            F.expr("max(IF(_side = 1, _ended.event_id, NULL)) AS before_event_id"),
            F.expr("max(IF(_side = 1, _ended._at, NULL)) AS before_end"),
            F.expr("max(IF(_side = -1, _starting.event_id, NULL)) AS after_event_id"),
            F.expr("max(IF(_side = -1, _starting._at, NULL)) AS after_start"),
        )
    )


def summarize_late_arrivals(events: DataFrame) -> DataFrame:
    """Count the granules that arrive after newer data in each collection and report the maximum lag."""
    # Events with the same arrival time are sorted by ascending start, so none is late relative to another.
    order_by = ["received_at", "start_ts", "event_id"]
    arrivals = events.filter(f"{IS_INGEST} AND start_ts IS NOT NULL").select(
        *COLLECTION_KEY, *order_by
    )
    windowed = with_window_columns(
        arrivals,
        COLLECTION_KEY,
        order_by,
        _last_id=previous_non_null("event_id"),
        _front=preceding_max("start_ts"),
    )
    lag_us = F.when(
        F.col("_front") > F.col("start_ts"), times.micros_between("start_ts", "_front")
    )
    deduplicated = windowed.filter(_IS_FIRST_OCCURRENCE)
    return deduplicated.groupBy("collection_id").agg(
        F.count("*").alias("event_count"),
        F.count(lag_us).alias("late_count"),
        F.max(lag_us).alias("max_behind_us"),
    )


def infer_cadence(events: DataFrame) -> DataFrame:
    """Compute each collection's median step between granule starts and estimate missing granules from longer steps."""
    start_us = times.epoch_micros("start_ts")
    start_seconds = F.call_function(
        "div",
        start_us - F.pmod(start_us, F.lit(times.SECOND_US)),
        F.lit(times.SECOND_US),
    )
    starts = events.filter(f"{IS_INGEST} AND start_ts IS NOT NULL").select(
        "collection_id", start_seconds.alias("_second")
    )
    histogram = (
        with_window_columns(
            starts, COLLECTION_KEY, ["_second"], _before=preceding_max("_second")
        )
        .filter("_before < _second")
        .groupBy("collection_id", F.expr("_second - _before AS _step"))
        .agg(F.count("*").alias("_times"))
    )
    # Window partitions are bounded: 10,000 years can hold fewer than a million distinct step sizes.
    collection_window = Window.partitionBy("collection_id")
    is_upper_half = 2 * F.sum("_times").over(
        collection_window.orderBy("_step")
    ) >= F.sum("_times").over(collection_window)
    rounded_ratio = "(2 * _step + _median) div (2 * _median)"
    return (
        histogram.withColumn("_upper_half", F.when(is_upper_half, F.col("_step")))
        .withColumn("_median", F.min("_upper_half").over(collection_window))
        .groupBy("collection_id")
        .agg(
            F.expr("sum(_times) AS step_count"),
            F.expr("max(_median) AS cadence_seconds"),
            F.expr(
                f"sum(_times * greatest({rounded_ratio} - 1, 0)) AS missing_granules"
            ),
        )
    )


def estimate_weekly_distinct_granules(events: DataFrame) -> DataFrame:
    """Estimate weekly and cumulative distinct counts of ingested and deleted granules."""
    granule_hash = F.when(
        F.col("granule_id").isNotNull(), F.xxhash64("collection_id", "granule_id")
    )
    weekly_sketches = events.groupBy(
        times.period_start("received_at", "week").alias("week_start"), "kind"
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(granule_hash, _HLL_PRECISION_BITS).alias("_sketch"),
    )
    # Window partitions are bounded: each event kind has one sketch per week.
    cumulative_sketch = F.hll_union_agg("_sketch").over(
        Window.partitionBy("kind").orderBy("week_start")
    )
    return weekly_sketches.select(
        "week_start",
        "kind",
        "row_count",
        F.hll_sketch_estimate("_sketch").alias("week_granules"),
        F.hll_sketch_estimate(cumulative_sketch).alias("granules_to_date"),
    )


def summarize_ingest_latency(events: DataFrame) -> DataFrame:
    """Estimate latency quantiles (granule end to arrival) per collection and arrival month."""
    latencies = deduplicate_events(
        events.filter(f"{IS_INGEST} AND end_ts IS NOT NULL"), "end_ts", "received_at"
    ).select(
        "collection_id",
        times.period_start("received_at", "month").alias("month_start"),
        times.micros_between("end_ts", "received_at").alias("delay_us"),
    )
    return approx_quantiles(
        latencies, ["collection_id", "month_start"], "delay_us", "event_count"
    )
