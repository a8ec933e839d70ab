"""Streaming queries that monitor message traffic and store the results in tables.

They use no watermark, so late rows and late duplicates are handled like any others. Their state is
keyed by message or by collection and week, which distributes it evenly across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lacuna.functions import ids, times
from lacuna.jobs.counters import add_counts
from lacuna.jobs.gap_table import find_candidate_gaps
from lacuna.jobs.messages import DELETION_OVERLAPS
from lacuna.operators.intervals import BOUND_COLUMNS, union_all
from lacuna.plans.updates import summarize_deletion_overlaps
from lacuna.schemas import Table
from lacuna.sources import notifications
from lacuna.sources.granules import IS_DELETE, IS_INGEST, to_coverage_intervals
from lacuna.sources.registry import filter_by_collections
from lacuna.storage.scratch import materialize_if_expensive
from lacuna.storage.state import Change, Snapshot, StateStore, diff_to_change, upsert
from lacuna.streaming.runner import UPDATE_INTERVAL, start_update_stream

DELETION_WARNINGS = Table(
    "deletion_warnings", DELETION_OVERLAPS.schema, DELETION_OVERLAPS.key
)
HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    "hour_start timestamp_ntz, route string, delivery_count bigint, message_count bigint, collection_count bigint",
    ("hour_start", "route"),
)
FEED_ACTIVITY = Table(
    "feed_activity",
    "collection_id string, period timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz",
    ("collection_id", "period"),
)
FEED_SILENCES = Table(
    "feed_silences",
    "collection_id string, silent_from timestamp_ntz, silent_until timestamp_ntz, ongoing boolean",
    ("collection_id", "silent_from"),
)

REPORT_PERIOD = timedelta(days=7)


def warn_of_deletions(
    store: StateStore, events: DataFrame, interval: str | None = UPDATE_INTERVAL
) -> StreamingQuery:
    """Count the deletions that overlap a stored gap, per collection."""

    def compute_changes(state: Snapshot, deletions: DataFrame) -> list[Change]:
        return [
            add_counts(
                state,
                DELETION_WARNINGS,
                summarize_deletion_overlaps(
                    deletions, find_candidate_gaps(state, deletions)
                ),
            )
        ]

    deletions = (
        to_coverage_intervals(events.filter(IS_DELETE))
        .select("event_id", "collection_id", *BOUND_COLUMNS)
        .dropDuplicates(["event_id"])
    )
    return start_update_stream(
        deletions, store, DELETION_WARNINGS.name, compute_changes, interval
    )


def count_hourly_traffic(
    store: StateStore,
    topic_messages: DataFrame,
    interval: str | None = UPDATE_INTERVAL,
    workflows: Sequence[str] = notifications.INGEST_WORKFLOWS,
) -> StreamingQuery:
    """Count deliveries, distinct messages and distinct collections by publication hour and route."""

    def compute_changes(state: Snapshot, batch_df: DataFrame) -> list[Change]:
        count_exprs = [
            F.count_if(F.col("counter") == name).alias(name)
            for name in HOURLY_TRAFFIC.columns[2:]
        ]
        return [
            add_counts(
                state,
                HOURLY_TRAFFIC,
                batch_df.groupBy(*HOURLY_TRAFFIC.key).agg(*count_exprs),
            )
        ]

    routed = notifications.route_notifications(topic_messages, workflows).select(
        times.floor_to("published_at", times.HOUR_US).alias("hour_start"),
        F.expr("coalesce(kind, 'dropped') AS route"),
        "message_id",
        ids.replace_dots("record.collectionId").alias("collection_id"),
    )
    unpivot_sql = "stack(2, 'message_count', message_id, 'collection_count', collection_id) AS (counter, name)"
    distinct_ids = (
        routed.selectExpr(*HOURLY_TRAFFIC.key, unpivot_sql)
        .filter("name IS NOT NULL")
        .dropDuplicates()
    )
    deliveries = routed.selectExpr(*HOURLY_TRAFFIC.key, "'delivery_count' AS counter")
    return start_update_stream(
        union_all(deliveries, distinct_ids.drop("name")),
        store,
        HOURLY_TRAFFIC.name,
        compute_changes,
        interval,
    )


def watch_for_silence(
    store: StateStore,
    events: DataFrame,
    interval: str | None = UPDATE_INTERVAL,
    longer_than: timedelta = REPORT_PERIOD,
) -> StreamingQuery:
    """Detect past and ongoing silences: intervals exceeding ``longer_than`` in which a collection had no ingests.

    Events are bucketed into periods of that length. A silence cannot fit within one period, so the state holds
    only each period's first and last arrival, regardless of event count. A micro-batch recomputes only the
    collections with new events and those with an arrival that has just become one period old.
    """
    period_us = longer_than // timedelta(microseconds=1)

    def compute_changes(state: Snapshot, updates: DataFrame) -> list[Change]:
        stored_activity = state.read(FEED_ACTIVITY)
        last_us = times.epoch_micros("last_at")
        latest_arrivals_us = [
            latest_us
            for df in (stored_activity, updates)
            if (latest_us := df.agg(F.max(last_us)).first()[0]) is not None
        ]
        if not latest_arrivals_us:
            return []
        stale_before_us = max(latest_arrivals_us) - period_us
        newly_stale = stored_activity.filter(
            last_us.between(latest_arrivals_us[0] - period_us, stale_before_us)
        )
        affected_collections = materialize_if_expensive(
            union_all(updates, newly_stale).select("collection_id").distinct()
        )
        previous_activity = state.read_part(
            FEED_ACTIVITY, lambda df: filter_by_collections(df, affected_collections)
        )
        previous_silences = state.read_part(
            FEED_SILENCES, lambda df: filter_by_collections(df, affected_collections)
        )
        activity = previous_activity.join(
            updates, list(FEED_ACTIVITY.key), "left_anti"
        ).unionByName(updates)
        silences = _detect_silences(activity, period_us, stale_before_us)
        return [
            upsert(FEED_ACTIVITY, updates),
            diff_to_change(FEED_SILENCES, previous_silences, silences),
        ]

    ingests_by_period = events.filter(IS_INGEST).groupBy(
        "collection_id", times.floor_to("received_at", period_us).alias("period")
    )
    arrivals = ingests_by_period.agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at")
    )
    return start_update_stream(
        arrivals,
        store,
        FEED_SILENCES.name,
        compute_changes,
        interval,
        output_mode="update",
    )


def _detect_silences(
    activity: DataFrame, period_us: int, stale_before_us: int
) -> DataFrame:
    # Window partitions stay small because a collection has at most one row per period.
    next_arrival = F.lead("first_at").over(
        Window.partitionBy("collection_id").orderBy("period")
    )
    idle_intervals = activity.select(
        "collection_id",
        F.col("last_at").alias("silent_from"),
        next_arrival.alias("silent_until"),
    )
    is_silence = F.coalesce(
        times.micros_between("silent_from", "silent_until") > period_us,
        times.epoch_micros("silent_from") < stale_before_us,
    )
    return idle_intervals.filter(is_silence).withColumn(
        "ongoing", F.col("silent_until").isNull()
    )
