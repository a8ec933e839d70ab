"""Route notifications to queues, apply queued messages to the gap table, and handle failed deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.jobs.counters import add_counts
from lacuna.jobs.gap_table import (
    QUEUE_DECISIONS,
    find_candidate_gaps,
    rewrite_gaps,
    update_gaps,
    update_gaps_in_order,
)
from lacuna.operators.intervals import BOUND_COLUMNS, union_all
from lacuna.operators.lookup import lookup
from lacuna.plans import deliveries, updates
from lacuna.schemas import COLLECTIONS, GAPS, QUEUE_MESSAGES, TOPIC_MESSAGES, Table
from lacuna.sources import notifications
from lacuna.sources.granules import IS_DELETE, IS_INGEST, to_coverage_intervals
from lacuna.sources.registry import filter_by_collections
from lacuna.storage.quarantine import upsert_quarantine_records, to_quarantine_records
from lacuna.storage.queues import with_delivery_metadata, enqueue
from lacuna.storage.scratch import materialize, materialize_if_expensive, scratch_scope
from lacuna.storage.state import (
    Change,
    Snapshot,
    StateStore,
    delete,
    replace,
    diff_to_change,
    upsert,
)

_DELIVERY_SCHEMA = "batch_id bigint, message_id string, kind string, collection_id string, cause string, body string"
_OUTCOME_SCHEMA = "message_id string, kind string, attempts int, last_batch_id bigint, outcome string, last_cause string"
_BODY_IF_FAILED = "IF(cause IS NULL, NULL, body)"

FAILED_DELIVERIES = Table("failed_deliveries", _DELIVERY_SCHEMA, QUEUE_MESSAGES.key)
ATTEMPTS = Table("delivery_attempts", _DELIVERY_SCHEMA, QUEUE_MESSAGES.key)
RETRIES = Table("retries", _OUTCOME_SCHEMA, ("message_id",))
INGEST_DEAD_LETTERS = Table(
    "ingest_dead_letters", f"{_OUTCOME_SCHEMA}, body string", RETRIES.key
)
DELETE_DEAD_LETTERS = Table(
    "delete_dead_letters", INGEST_DEAD_LETTERS.schema, RETRIES.key
)
DEAD_LETTERS = {"ingest": INGEST_DEAD_LETTERS, "delete": DELETE_DEAD_LETTERS}
DELETION_OVERLAPS = Table(
    "deletion_overlaps",
    "collection_id string, deletions bigint, overlapping_deletions bigint, overlap_pairs bigint",
    ("collection_id",),
)
SERVICE_OVERLAPS = Table(
    "service_deletion_overlaps", DELETION_OVERLAPS.schema, DELETION_OVERLAPS.key
)


def route_to_queues(
    topic_messages: DataFrame,
    ingest_queue: str,
    deletion_queue: str,
    workflows: Sequence[str] = notifications.INGEST_WORKFLOWS,
) -> DataFrame:
    """Enqueue completed ingests and deletions, deduplicated by message ID, and return both queues' contents."""
    routed = notifications.route_notifications(topic_messages, workflows).filter(
        "kind IS NOT NULL"
    )
    wrapped = with_delivery_metadata(routed, "published_at").withColumns(
        {
            "body": notifications.wrap_in_envelope(F.col("payload")),
            "raw_collection_id": F.col("record.collectionId"),
        }
    )
    with scratch_scope(topic_messages.sparkSession):
        queued = materialize(
            QUEUE_MESSAGES.conform(wrapped, "raw_collection_id").distinct()
        )
        folders = {IS_INGEST: ingest_queue, IS_DELETE: deletion_queue}
        return union_all(
            *[
                enqueue(queued.filter(predicate), folder, ["message_id"])
                for predicate, folder in folders.items()
            ]
        )


def store_failed_deliveries(validated: DataFrame) -> Change:
    """Build an upsert of the failed deliveries with their failure cause and raw body."""
    return upsert(
        FAILED_DELIVERIES,
        FAILED_DELIVERIES.conform(validated.filter("cause IS NOT NULL")).distinct(),
    )


def quarantine_notifications(validated: DataFrame) -> Change:
    """Quarantine the routed notifications that failed validation."""
    return upsert_quarantine_records(
        to_quarantine_records(
            validated, TOPIC_MESSAGES.name, TOPIC_MESSAGES.key, "payload"
        )
    )


def record_failures(store: StateStore, messages: DataFrame) -> Snapshot:
    """Record the deliveries that would be requeued, without modifying the gap table."""
    return store.update(
        lambda state: [
            store_failed_deliveries(
                deliveries.validate_messages(messages, state.read(COLLECTIONS))
            )
        ]
    )


def apply_ingests(store: StateStore, messages: DataFrame) -> Snapshot:
    """Subtract the ingest queue's granule intervals from the stored gaps."""

    def build_changes(state: Snapshot) -> list[Change]:
        validated = deliveries.validate_messages(
            messages.filter(IS_INGEST), state.read(COLLECTIONS)
        )
        ingested = to_coverage_intervals(validated.filter("cause IS NULL"))
        return [
            update_gaps(state, updates.after_ingest, ingested),
            store_failed_deliveries(validated),
        ]

    return store.update(build_changes)


def apply_deletions(store: StateStore, messages: DataFrame) -> Snapshot:
    """Add gaps for the deletion queue's granules, and record overlaps with existing gaps."""

    def build_changes(state: Snapshot) -> list[Change]:
        validated = deliveries.validate_messages(
            messages.filter(IS_DELETE), state.read(COLLECTIONS)
        )
        deleted = to_coverage_intervals(validated.filter("cause IS NULL")).select(
            "message_id", "collection_id", *BOUND_COLUMNS
        )
        candidate_gaps = find_candidate_gaps(state, deleted)
        return [
            rewrite_gaps(
                candidate_gaps, updates.after_deletion(candidate_gaps, deleted)
            ),
            replace(
                DELETION_OVERLAPS,
                updates.summarize_deletion_overlaps(deleted.distinct(), candidate_gaps),
            ),
            store_failed_deliveries(validated),
        ]

    return store.update(build_changes)


def apply_in_batch_order(state: Snapshot, succeeded: DataFrame) -> list[Change]:
    """Apply decoded ingests and deletions except where a later batch supersedes them. Deletions win within a batch."""
    changes = to_coverage_intervals(succeeded).selectExpr(
        "*", "batch_id AS sequence", "0 AS tiebreak"
    )
    return update_gaps_in_order(state, QUEUE_DECISIONS, changes)


def apply_queues(store: StateStore, messages: DataFrame) -> Snapshot:
    """Apply deliveries from both queues in batch order.

    Gaps that overlap or are adjacent to an updated interval are fully merged; all others are unchanged.
    """

    def build_changes(state: Snapshot) -> list[Change]:
        validated = deliveries.validate_messages(messages, state.read(COLLECTIONS))
        return [
            *apply_in_batch_order(state, validated.filter("cause IS NULL")),
            store_failed_deliveries(validated),
        ]

    return store.update(build_changes)


def redrive(store: StateStore) -> Snapshot:
    """Reprocess recoverable deliveries and remove them from the failed deliveries table.

    These failed because their batch had an invalid message or their collection was not yet registered. Each keeps
    its original batch order, so it cannot overwrite a later batch from ``apply_queues`` or the long-running service.
    """

    def build_changes(state: Snapshot) -> list[Change]:
        recoverable = _find_recoverable_failures(state)
        return [
            *apply_in_batch_order(state, recoverable),
            delete(FAILED_DELIVERIES, recoverable),
            *_track_failed_messages(state, recoverable),
        ]

    return store.update(build_changes)


def build_service_changes(
    state: Snapshot, decoded: DataFrame, with_redrive: bool = False
) -> list[Change]:
    """Build the state changes for one service update from the ``decoded`` deliveries of both queues."""
    validated = deliveries.validate_decoded_messages(decoded, state.read(COLLECTIONS))
    if with_redrive:
        recoverable = _find_recoverable_failures(state)
        validated = _partition_by_failure(
            union_all(
                validated.withColumn("cause", F.expr("nullif(cause, 'sibling')")),
                recoverable,
            )
        )
        failures_change = diff_to_change(
            FAILED_DELIVERIES, recoverable, validated.filter("failed")
        )
    else:
        validated = _partition_by_failure(validated)
        failures_change = store_failed_deliveries(validated.filter("failed"))
    succeeded = validated.filter("NOT failed")
    deleted = to_coverage_intervals(succeeded.filter(IS_DELETE)).select(
        "message_id", "collection_id", *BOUND_COLUMNS
    )
    overlaps = materialize(
        updates.summarize_deletion_overlaps(
            deleted.distinct(), find_candidate_gaps(state, deleted)
        )
    )
    tracking_changes = [
        failures_change,
        add_counts(state, SERVICE_OVERLAPS, overlaps),
        *_track_failed_messages(state, validated),
    ]
    return [*apply_in_batch_order(state, succeeded), *tracking_changes]


def apply_topic(
    store: StateStore,
    topic_messages: DataFrame,
    workflows: Sequence[str] = notifications.INGEST_WORKFLOWS,
) -> Snapshot:
    """Route notifications and apply them in publication order, merging all overlapping or adjacent gaps.

    Notifications are not batched through a queue, so an invalid one does not cause others to fail.
    """

    def build_changes(state: Snapshot) -> list[Change]:
        routed = materialize(
            notifications.get_routed_granules(topic_messages, workflows)
        )
        validated = deliveries.validate_unbatched_granules(
            routed, state.read(COLLECTIONS)
        )
        latest_changes = updates.resolve_latest_changes(
            to_coverage_intervals(validated.filter("cause IS NULL")), ["published_at"]
        )
        gaps = state.read(GAPS)
        return [
            rewrite_gaps(gaps, updates.apply_gap_overrides(gaps, latest_changes)),
            quarantine_notifications(validated),
        ]

    return store.update(build_changes)


def track_retries(store: StateStore, messages: DataFrame) -> Snapshot:
    """Track delivery attempts across runs, record pending retries, and dead-letter messages with no retries left."""
    return store.update(
        lambda state: _record_attempts(
            state, deliveries.validate_messages(messages, state.read(COLLECTIONS))
        )
    )


def get_message_outcomes(state: Snapshot) -> DataFrame:
    """Return the current outcome of each tracked message."""
    return deliveries.compute_message_outcomes(
        deliveries.get_first_attempts(state.read(ATTEMPTS))
    ).drop("body")


def _find_recoverable_failures(state: Snapshot) -> DataFrame:
    """Return stored failures that now pass validation individually, decoded and with a null ``cause``."""
    failed = state.read(FAILED_DELIVERIES).filter(
        "cause IN ('sibling', 'unregistered')"
    )
    decoded = notifications.decode(
        filter_by_collections(failed, state.read(COLLECTIONS))
    )
    return materialize(
        decoded.withColumn("cause", deliveries.granule_validation_error()).filter(
            "cause IS NULL"
        )
    )


def _partition_by_failure(validated: DataFrame) -> DataFrame:
    """Materialize deliveries partitioned by ``failed``, nulling the body of successful ones as it is not read again."""
    flagged = validated.withColumns(
        {"failed": F.expr("cause IS NOT NULL"), "body": F.expr(_BODY_IF_FAILED)}
    )
    return materialize(
        flagged.select(*FAILED_DELIVERIES.columns, *BOUND_COLUMNS, "failed"),
        split_by=["failed"],
    )


def _track_failed_messages(state: Snapshot, validated: DataFrame) -> list[Change]:
    """Track attempts starting at a message's first failure, so the tables grow with failures rather than traffic."""
    failed_ids = (
        union_all(validated.filter("cause IS NOT NULL"), state.read(ATTEMPTS))
        .select("message_id")
        .distinct()
    )
    tracked = materialize(lookup(validated, failed_ids, ["message_id"], "left_semi"))
    return [] if tracked.isEmpty() else _record_attempts(state, tracked)


def _record_attempts(state: Snapshot, validated: DataFrame) -> list[Change]:
    """Merge validated deliveries into the attempts table and recompute message outcomes. Success is a terminal state."""
    message_ids = materialize_if_expensive(validated.select("message_id").distinct())

    def read_existing(table: Table) -> DataFrame:
        return state.read_part(
            table, lambda df: lookup(df, message_ids, ["message_id"], "left_semi")
        )

    existing = {
        table: read_existing(table)
        for table in (ATTEMPTS, RETRIES, *DEAD_LETTERS.values())
    }
    new_attempts = ATTEMPTS.conform(
        validated.withColumn("body", F.expr(_BODY_IF_FAILED))
    )
    best_attempt = F.min(F.struct("cause", "kind", "collection_id", "body")).alias(
        "_best"
    )
    merged = (
        existing[ATTEMPTS]
        .unionByName(new_attempts)
        .groupBy(*ATTEMPTS.key)
        .agg(best_attempt)
        .select(*ATTEMPTS.key, "_best.*")
    )
    attempts = materialize(deliveries.get_first_attempts(merged))
    outcomes = materialize(
        deliveries.compute_message_outcomes(attempts).filter("outcome != 'applied'")
    )
    dead_letters = outcomes.filter("outcome = 'dead_letter'")
    results = {
        ATTEMPTS: attempts,
        RETRIES: outcomes.filter("outcome = 'waiting'"),
        **{
            table: dead_letters.filter(F.col("kind") == kind)
            for kind, table in DEAD_LETTERS.items()
        },
    }
    return [diff_to_change(table, existing[table], df) for table, df in results.items()]
