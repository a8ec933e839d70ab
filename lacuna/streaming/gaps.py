"""Streaming queries that keep the gap table up to date.

None of them uses a watermark, so late-arriving granules are never dropped. Ingests alone can be
applied in any order. When deletions are included, a decisions table tracks the latest change to each
time interval (last write wins), so that an older change arriving out of order cannot undo a newer one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lacuna.functions import times
from lacuna.jobs.backfill import get_rejected_listings
from lacuna.jobs.gap_table import (
    EVENT_DECISIONS,
    merge_touching_gaps,
    get_rejected_events,
    replace_gaps,
    update_gaps,
    update_gaps_in_order,
)
from lacuna.jobs.messages import (
    apply_in_batch_order,
    build_service_changes,
    quarantine_notifications,
)
from lacuna.operators.intervals import union_all, subtract
from lacuna.plans.deliveries import validate_unbatched_granules
from lacuna.schemas import COLLECTIONS, QUEUE_MESSAGES
from lacuna.sources import notifications
from lacuna.sources.catalog import listed_granules, with_bounds, with_collection
from lacuna.sources.granules import IS_INGEST, to_coverage_intervals
from lacuna.sources.registry import get_extents, filter_by_collections
from lacuna.storage.quarantine import upsert_quarantine_records
from lacuna.storage.queues import with_delivery_metadata
from lacuna.storage.state import Change, Snapshot, StateStore
from lacuna.streaming.runner import UPDATE_INTERVAL, start_update_stream, read_stream


def maintain_from_queues(
    store: StateStore,
    ingest_queue: str,
    deletion_queue: str,
    interval: str | None = UPDATE_INTERVAL,
    redrive: bool = False,
) -> StreamingQuery:
    """Start the long-running service that applies both queues to the stored gaps in ``batch_id`` order.

    Each update also stores failed deliveries, their attempts and dead letters, and running counts of the
    deletions that overlap a stored gap. With ``redrive``, it also applies failed deliveries that are
    individually valid, such as those that arrived before their collection was registered.

    A collection's messages in one batch fail or succeed together, so they must arrive together. Every update
    processes all available files.
    """

    def compute_changes(state: Snapshot, decoded: DataFrame) -> list[Change]:
        return build_service_changes(state, decoded, redrive)

    messages = union_all(
        *[
            read_stream(store.spark, QUEUE_MESSAGES, folder)
            for folder in (ingest_queue, deletion_queue)
        ]
    )
    return start_update_stream(
        notifications.decode(messages),
        store,
        "queues",
        compute_changes,
        interval,
        merge_touching_gaps,
    )


def maintain_from_topic(
    store: StateStore,
    topic_messages: DataFrame,
    interval: str | None = UPDATE_INTERVAL,
    workflows: Sequence[str] = notifications.INGEST_WORKFLOWS,
) -> StreamingQuery:
    """Start the service without queues, routing raw notifications and applying them in publication order."""

    def compute_changes(state: Snapshot, routed: DataFrame) -> list[Change]:
        validated = validate_unbatched_granules(
            with_delivery_metadata(routed, "published_at"), state.read(COLLECTIONS)
        )
        return [
            *apply_in_batch_order(state, validated.filter("cause IS NULL")),
            quarantine_notifications(validated),
        ]

    granules = notifications.get_routed_granules(topic_messages, workflows)
    return start_update_stream(
        granules, store, "topic", compute_changes, interval, merge_touching_gaps
    )


def shrink_by_ingests(
    store: StateStore, events: DataFrame, interval: str | None = UPDATE_INTERVAL
) -> StreamingQuery:
    """Subtract the coverage of a stream of typed ingest events from the stored gaps."""

    def compute_changes(state: Snapshot, batch_df: DataFrame) -> list[Change]:
        rejected_events = get_rejected_events(batch_df, state.read(COLLECTIONS))
        return [
            update_gaps(state, subtract, to_coverage_intervals(batch_df)),
            upsert_quarantine_records(rejected_events),
        ]

    return start_update_stream(
        events.filter(IS_INGEST),
        store,
        "ingests",
        compute_changes,
        interval,
        merge_touching_gaps,
    )


def backfill_with_live(
    store: StateStore,
    pages: DataFrame,
    events: DataFrame,
    interval: str | None = UPDATE_INTERVAL,
) -> StreamingQuery:
    """Build the gap table from the registered extents, consuming catalog pages and live ingests in one stream."""

    def compute_changes(state: Snapshot, batch_df: DataFrame) -> list[Change]:
        rejected_events = get_rejected_events(
            batch_df.filter("page_id IS NULL"), state.read(COLLECTIONS)
        )
        return [
            update_gaps(state, subtract, to_coverage_intervals(batch_df)),
            upsert_quarantine_records(
                rejected_events,
                get_rejected_listings(batch_df.filter("page_id IS NOT NULL")),
            ),
        ]

    granules = union_all(
        with_bounds(listed_granules(with_collection(pages))), events.filter(IS_INGEST)
    )
    return start_update_stream(
        granules,
        store,
        "backfill_with_live",
        compute_changes,
        interval,
        _initialize_gaps_from_extents,
    )


def follow_event_log(
    store: StateStore, events: DataFrame, interval: str | None = UPDATE_INTERVAL
) -> StreamingQuery:
    """Build the gap table from the registered extents and an unordered log of ingests and deletions."""

    def compute_changes(state: Snapshot, batch_df: DataFrame) -> list[Change]:
        registry = state.read(COLLECTIONS)
        ordering_columns = {
            "sequence": times.epoch_micros("received_at"),
            "tiebreak": F.col("event_id"),
        }
        changes = to_coverage_intervals(
            filter_by_collections(batch_df, registry)
        ).withColumns(ordering_columns)
        return [
            *update_gaps_in_order(state, EVENT_DECISIONS, changes),
            upsert_quarantine_records(get_rejected_events(batch_df, registry)),
        ]

    return start_update_stream(
        events,
        store,
        "event_log",
        compute_changes,
        interval,
        _initialize_gaps_from_extents,
    )


def _initialize_gaps_from_extents(state: Snapshot) -> list[Change]:
    return [replace_gaps(get_extents(state.read(COLLECTIONS)))]
