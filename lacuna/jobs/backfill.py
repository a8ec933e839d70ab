"""Backfill gaps from catalog granule listings, either directly or through the ingest queue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.functions.text import first_matching_rule
from lacuna.jobs.gap_table import rewrite_gaps
from lacuna.operators.intervals import union_all
from lacuna.operators.lookup import lookup
from lacuna.plans.backfill import with_ingest_messages
from lacuna.plans.deliveries import (
    validate_messages_individually,
    granule_validation_error,
)
from lacuna.plans.updates import after_ingest, apply_ingests
from lacuna.schemas import COLLECTIONS, GAPS, GRANULE_PAGES, QUEUE_MESSAGES, Table
from lacuna.sources import notifications
from lacuna.sources.catalog import listed_granules, with_bounds, with_collection
from lacuna.sources.granules import coverage_error, to_coverage_intervals
from lacuna.sources.registry import filter_by_collections
from lacuna.storage.quarantine import (
    json_payload_sql,
    upsert_quarantine_records,
    to_quarantine_records,
)
from lacuna.storage.queues import with_delivery_metadata, enqueue
from lacuna.storage.scratch import materialize, scratch_scope
from lacuna.storage.state import Change, Snapshot, StateStore, replace, upsert

_ENTRY_KEY = ("page_id", "entry_no")

BACKFILL_RESULTS = Table(
    "backfill_results",
    "collection_id string, usable_entries bigint, gaps_before bigint, gaps_after bigint, closed_us bigint",
    ("collection_id",),
)
BACKFILL_SENDS = Table(
    "backfill_sends",
    "collection_id string, fetched bigint, sent bigint",
    ("collection_id",),
)
QUEUED_BACKFILLS = Table(
    "queued_backfills",
    "collection_id string, sent bigint, applied bigint, dead_letters bigint, gaps_after bigint, closed_us bigint",
    ("collection_id",),
)
DRAINED_PAGES = Table(
    "drained_pages", "page_id bigint, collection_id string", GRANULE_PAGES.key
)
# Granule ids may be empty or duplicated, so messages are keyed by page id and entry number.
BACKFILL_DEAD_LETTERS = Table(
    "backfill_dead_letters",
    "page_id bigint, entry_no int, message_id string, collection_id string, cause string, body string",
    _ENTRY_KEY,
)


def get_rejected_listings(listings: DataFrame) -> DataFrame:
    """Return quarantine records for malformed pages and parsed entries without a valid coverage interval."""
    cause = F.when(F.col("entry_no") > 0, coverage_error()).otherwise(
        first_matching_rule(bad_page="bad_page")
    )
    payload = f"IF(bad_page, body, {json_payload_sql('granule_id', 'time_start', 'time_end')})"
    return to_quarantine_records(
        listings.withColumn("cause", cause), GRANULE_PAGES.name, _ENTRY_KEY, payload
    )


def _parse_collection_listings(pages: DataFrame, collections: DataFrame) -> DataFrame:
    """Parse and materialize the listings for ``collections``, filtering out other pages before parsing."""
    return materialize(
        with_bounds(
            listed_granules(filter_by_collections(with_collection(pages), collections))
        )
    )


def backfill_collections(
    store: StateStore, pages: DataFrame, collections: DataFrame
) -> Snapshot:
    """Subtract listed granule coverage from the gaps of the given distinct collections and merge the remaining gaps."""

    def build_changes(state: Snapshot) -> list[Change]:
        listings = _parse_collection_listings(pages, collections)
        gaps = filter_by_collections(state.read(GAPS), collections)
        return [
            rewrite_gaps(gaps, apply_ingests(gaps, to_coverage_intervals(listings))),
            upsert_quarantine_records(get_rejected_listings(listings)),
        ]

    return store.update(build_changes)


def repair_all(store: StateStore, pages: DataFrame) -> Snapshot:
    """Backfill every registered collection that has catalog pages and store statistics on the closed gaps."""

    def build_changes(state: Snapshot) -> list[Change]:
        registry = state.read(COLLECTIONS)
        target_collections = filter_by_collections(
            with_collection(pages).select("collection_id").distinct(), registry
        )
        listings = _parse_collection_listings(pages, registry)
        before = filter_by_collections(state.read(GAPS), target_collections)
        after = materialize(after_ingest(before, to_coverage_intervals(listings)))
        metrics = union_all(
            target_collections,
            to_coverage_intervals(listings).selectExpr(
                "collection_id", "true AS _usable"
            ),
            before.select("collection_id", times.duration_us().alias("_before_us")),
            after.select("collection_id", times.duration_us().alias("_after_us")),
        )
        results = metrics.groupBy("collection_id").agg(
            F.count("_usable").alias("usable_entries"),
            F.count("_before_us").alias("gaps_before"),
            F.count("_after_us").alias("gaps_after"),
            F.expr("sum(coalesce(_before_us, -_after_us, 0)) AS closed_us"),
        )
        return [
            rewrite_gaps(before, after),
            replace(BACKFILL_RESULTS, results),
            upsert_quarantine_records(get_rejected_listings(listings)),
        ]

    return store.update(build_changes)


def send_as_messages(
    store: StateStore, pages: DataFrame, ingest_queue: str
) -> DataFrame:
    """Enqueue one ingest message per listed granule and return the queued messages for these pages.

    Entries with unparseable or reversed timestamps are batched separately so they cannot fail valid entries.
    Malformed pages are quarantined, and counts of fetched granules and queued messages are stored per collection.
    """
    with scratch_scope(store.spark):
        listings = materialize(with_bounds(listed_granules(with_collection(pages))))
        batch_id = F.when(
            granule_validation_error().isNull(), F.col("batch_id")
        ).otherwise(F.bitwise_not("batch_id"))
        messages = with_delivery_metadata(with_ingest_messages(listings), "fetched_at")
        messages = messages.withColumns({"kind": F.lit("ingest"), "batch_id": batch_id})
        extra_cols = (
            *_ENTRY_KEY,
            "collection_id",
            "raw_collection_id",
            "beginning",
            "ending",
        )
        queued_messages = enqueue(
            QUEUE_MESSAGES.conform(messages, *extra_cols), ingest_queue, _ENTRY_KEY
        )
        sent_messages = queued_messages.join(
            pages.select("page_id"), "page_id", "left_semi"
        )
        fetched_and_sent = union_all(
            listings.select("collection_id", "entry_no"),
            sent_messages.select("collection_id", "batch_id"),
        )
        counts = fetched_and_sent.groupBy("collection_id").agg(
            F.expr("count_if(entry_no > 0) AS fetched"),
            F.count("batch_id").alias("sent"),
        )
        bad_pages = to_quarantine_records(
            listings,
            GRANULE_PAGES.name,
            _ENTRY_KEY,
            "body",
            "IF(bad_page, 'bad_page', NULL)",
        )
        store.update(
            lambda _: [
                upsert(BACKFILL_SENDS, counts),
                upsert_quarantine_records(bad_pages),
            ]
        )
    return sent_messages


def send_and_drain(store: StateStore, pages: DataFrame, ingest_queue: str) -> DataFrame:
    """Backfill through the ingest queue, blocking until every message is applied or dead-lettered.

    Messages are validated independently. The result has one row per collection in ``pages``, with cumulative
    message counts and closed gap duration, plus the number of remaining merged gaps. A page is marked as
    drained in the commit that applies it, so rerunning an interrupted job completes it without double counting.
    """
    sent_messages = send_as_messages(store, pages, ingest_queue).select(
        *_ENTRY_KEY, "message_id", "body"
    )
    input_pages = DRAINED_PAGES.conform(with_collection(pages))

    def build_changes(state: Snapshot) -> list[Change]:
        pending_pages = materialize(
            input_pages.join(state.read(DRAINED_PAGES), "page_id", "left_anti")
        )
        if pending_pages.isEmpty():
            return []
        target_collections = materialize(
            pending_pages.select("collection_id").distinct()
        )
        pending_messages = notifications.decode(
            lookup(
                sent_messages, pending_pages.select("page_id"), ["page_id"], "left_semi"
            )
        )
        validated_messages = validate_messages_individually(
            pending_messages, state.read(COLLECTIONS)
        )
        validated_messages = materialize(
            validated_messages.withColumn(
                "body", F.expr("IF(cause IS NULL, NULL, body)")
            )
        )
        before = filter_by_collections(state.read(GAPS), target_collections)
        after = materialize(
            apply_ingests(
                before,
                to_coverage_intervals(validated_messages.filter("cause IS NULL")),
            )
        )
        previous_stats = filter_by_collections(
            state.read(QUEUED_BACKFILLS), target_collections
        ).drop("gaps_after")
        return [
            rewrite_gaps(before, after),
            upsert(
                BACKFILL_DEAD_LETTERS, validated_messages.filter("cause IS NOT NULL")
            ),
            upsert(
                QUEUED_BACKFILLS,
                _accumulate_backfill_stats(
                    union_all(target_collections, previous_stats),
                    validated_messages,
                    before,
                    after,
                ),
            ),
            upsert(DRAINED_PAGES, pending_pages),
        ]

    return filter_by_collections(
        store.update(build_changes).read(QUEUED_BACKFILLS),
        input_pages.select("collection_id").distinct(),
    )


def _accumulate_backfill_stats(
    previous_stats: DataFrame,
    validated_messages: DataFrame,
    before: DataFrame,
    after: DataFrame,
) -> DataFrame:
    """Add this run's message outcomes and gap changes to each collection's ``previous_stats``."""
    outcome_exprs = (
        "1L AS sent",
        "bigint(cause IS NULL) AS applied",
        "bigint(cause IS NOT NULL) AS dead_letters",
    )
    metrics = union_all(
        previous_stats,
        validated_messages.selectExpr("collection_id", *outcome_exprs),
        before.select("collection_id", times.duration_us().alias("closed_us")),
        after.select(
            "collection_id",
            (-times.duration_us()).alias("closed_us"),
            F.expr("1L AS gaps_after"),
        ),
    )
    sum_exprs = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in QUEUED_BACKFILLS.columns[1:]
    ]
    return metrics.groupBy("collection_id").agg(*sum_exprs)
