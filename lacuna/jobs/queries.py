"""Batch job entry points, each run on a fresh fork of the archive tables in a folder.

The archive itself is never modified. Results are read back from the job's stored output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lacuna.jobs import (
    backfill,
    gap_table,
    messages,
    reasons,
    registration,
    responses,
    upkeep,
)
from lacuna.operators.intervals import select_bounds
from lacuna.plans.history import diff_gaps
from lacuna.schemas import GAPS, TOLERANCES
from lacuna.sources.archive import AS_OF, Archive
from lacuna.storage.scratch import new_folder
from lacuna.storage.state import Snapshot


def rebuild_gaps_from_granules(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the gaps of every registered collection from scratch."""
    archive = Archive(spark, folder)
    return select_bounds(
        gap_table.rebuild(
            archive.fork_state(), archive.collections, archive.events
        ).read(GAPS)
    )


def audit_stored_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored rows that violate an integrity rule."""
    return upkeep.audit(Archive(spark, folder).fork_state()).read(upkeep.AUDIT_FINDINGS)


def deregister_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Deregister collections dropped from the catalog and summarize the remaining rows per collection."""
    archive = Archive(spark, folder)
    store = archive.fork_state()
    return upkeep.summarize_removals(
        store.snapshot(), upkeep.deregister(store, archive.catalog)
    )


def route_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the notifications routed to the ingest or deletion queue."""
    queue_root = new_folder(spark, "queues")
    queued = messages.route_to_queues(
        Archive(spark, folder).topic_messages,
        f"{queue_root}/ingest",
        f"{queue_root}/delete",
    )
    return queued.selectExpr(
        "message_id", "kind", "sent_at AS published_at", "raw_collection_id"
    )


def apply_ingest_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the ingest queue and return the updated gap table."""
    archive = Archive(spark, folder)
    return select_bounds(
        messages.apply_ingests(archive.fork_state(), archive.queue_messages).read(GAPS)
    )


def apply_deletion_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the deletion queue and return the updated gap table."""
    archive = Archive(spark, folder)
    return select_bounds(
        messages.apply_deletions(archive.fork_state(), archive.queue_messages).read(
            GAPS
        )
    )


def queue_failed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deliveries that would be requeued, with their failure cause."""
    archive = Archive(spark, folder)
    state = messages.record_failures(archive.fork_state(), archive.queue_messages)
    return state.read(messages.FAILED_DELIVERIES).drop("body")


def retry_and_dead_letter(spark: SparkSession, folder: str) -> DataFrame:
    """Return each queued message's outcome: applied, awaiting retry or dead-lettered."""
    archive = Archive(spark, folder)
    return messages.get_message_outcomes(
        messages.track_retries(archive.fork_state(), archive.queue_messages)
    )


def redrive_failed_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Redrive valid messages from failed batches and return the gap intervals opened or closed."""
    archive = Archive(spark, folder)
    store = archive.fork_state()
    before = messages.apply_queues(store, archive.queue_messages)
    return diff_gaps(before.read(GAPS), messages.redrive(store).read(GAPS))


def compile_backfill_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Build an ingest message for each granule in the catalog pages."""
    archive = Archive(spark, folder)
    sent = backfill.send_as_messages(
        archive.fork_state(), archive.pages, new_folder(spark, "ingest-queue")
    )
    return sent.select(
        "page_id",
        "entry_no",
        "message_id",
        "raw_collection_id",
        "beginning",
        "ending",
        "body",
    )


def backfill_through_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill through the ingest queue and summarize granule outcomes and gaps per collection."""
    archive = Archive(spark, folder)
    return backfill.send_and_drain(
        archive.fork_state(), archive.pages, new_folder(spark, "ingest-queue")
    )


def force_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all registered collections and summarize the gaps closed."""
    archive = Archive(spark, folder)
    return backfill.repair_all(archive.fork_state(), archive.pages).read(
        backfill.BACKFILL_RESULTS
    )


def upsert_tolerances(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert tolerances from all registration requests and return the tolerance table."""
    archive = Archive(spark, folder)
    return registration.store_tolerances(archive.fork_state(), archive.posts).read(
        TOLERANCES
    )


def register_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Process registration requests and return the outcome of each entry."""
    archive = Archive(spark, folder)
    return registration.register(archive.fork_state(), archive.posts, archive.catalog)


def register_and_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Register and backfill the requested collections, and return their gaps."""
    archive = Archive(spark, folder)
    return select_bounds(
        registration.onboard(
            archive.fork_state(), archive.posts, archive.catalog, archive.pages
        )
    )


def register_from_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Onboard collections from the uploaded lists and return their outcomes and remaining gap counts."""
    archive = Archive(spark, folder)
    return registration.onboard_lists(
        archive.fork_state(), archive.lists, archive.catalog, archive.pages
    )


def add_known_gap_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Store the posted gap reasons and return each request's outcome."""
    archive = Archive(spark, folder)
    return reasons.add_reasons(archive.fork_state(), archive.posts)


def answer_gap_requests(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the response rows for each valid gap request."""
    archive = Archive(spark, folder)
    return responses.answer_gaps(archive.fork_state(), archive.gets, as_of)


def answer_reason_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the matching reasons for each valid reason request."""
    archive = Archive(spark, folder)
    return responses.answer_reasons(archive.fork_state(), archive.gets)


def gap_response_documents(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Render each gap response as JSON, writing oversized responses to files."""
    archive = Archive(spark, folder)
    return responses.gap_documents(
        archive.fork_state().snapshot(),
        archive.gets,
        as_of,
        new_folder(spark, "responses"),
    )


def reason_response_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Render each reason response as JSON, writing oversized responses to files."""
    archive = Archive(spark, folder)
    return responses.reason_documents(
        archive.fork_state().snapshot(), archive.gets, new_folder(spark, "responses")
    )
