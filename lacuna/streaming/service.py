"""Streaming service that handles registrations, backfills, ingest and deletion queues, and retries.

Incoming records are buffered in an inbox and processed once the service watermark passes their due time.
The watermark is the time up to which every feed is complete, so each attempt sees exactly the preceding
events, regardless of micro-batch boundaries. Late data is never dropped: it is processed in the next update.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lacuna.functions import times
from lacuna.jobs.backfill import get_rejected_listings
from lacuna.jobs.counters import add_counts
from lacuna.jobs.gap_table import (
    find_overlapping_or_adjacent_gaps,
    merge_touching_gaps,
    rewrite_gaps,
)
from lacuna.jobs.messages import DEAD_LETTERS, SERVICE_OVERLAPS
from lacuna.jobs.registration import REGISTRATIONS, process_registration_requests
from lacuna.operators.intervals import union_all
from lacuna.operators.lookup import lookup
from lacuna.plans import timeline
from lacuna.plans.attempts import RetryPolicy, retry_until, get_first_deliveries
from lacuna.plans.deliveries import flag_failed_transactions
from lacuna.plans.registration import NEEDS_BACKFILL
from lacuna.plans.updates import aggregate_overlap_counts
from lacuna.schemas import (
    CATALOG_COLLECTIONS,
    COLLECTIONS,
    GRANULE_PAGES,
    POST_REQUESTS,
    QUEUE_MESSAGES,
    Table,
)
from lacuna.sources import notifications
from lacuna.sources.catalog import listed_granules, with_bounds, with_collection
from lacuna.sources.granules import IS_DELETE, coverage_error, to_coverage_intervals
from lacuna.sources.registry import filter_by_collections
from lacuna.storage.quarantine import upsert_quarantine_records
from lacuna.storage.scratch import materialize, run_concurrently
from lacuna.storage.state import Change, Snapshot, StateStore, replace, upsert
from lacuna.streaming.runner import (
    UPDATE_INTERVAL,
    start_update_stream,
    create_heartbeat_stream,
    read_stream,
)

# The `number` column holds the batch, request or page ID, depending on the feed.
INBOX = Table(
    "service_inbox",
    "feed string, number bigint, message_id string, kind string, sent_at timestamp_ntz, body string",
    ("feed", "number", "message_id"),
)
PROGRESS = Table("service_progress", "feed string, newest timestamp_ntz", ("feed",))
PENDING_MESSAGES = Table(
    "waiting_messages",
    "message_id string, kind string, batch_id bigint, attempts int, due_at timestamp_ntz, last_cause string, "
    "collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, body string",
    ("message_id",),
)
SETTLED_MESSAGES = Table(
    "settled_messages",
    "message_id string, kind string, attempts int, settled_at timestamp_ntz, outcome string, last_cause string, "
    "overlapped_gaps bigint",
    ("message_id",),
)

_QUEUES = ("ingest", "delete")
_FEEDS = (*_QUEUES, "posts", "pages")
# Extra key in the progress table that stores the delivery time of the last processed batch.
_DELIVERED = "delivered"


def run_service(
    store: StateStore,
    ingest_queue: str,
    deletion_queue: str,
    post_folder: str,
    page_folder: str,
    catalog_table: str,
    interval: str | None = UPDATE_INTERVAL,
    ingest_retry_seconds: int = RetryPolicy.ingest_seconds,
    deletion_retry_seconds: int = RetryPolicy.deletion_seconds,
    max_attempts: int = RetryPolicy.max_attempts,
    landing_seconds: int = 60,
    landed_until: datetime | None = None,
) -> StreamingQuery:
    """Start the stream that registers and backfills collections, processes both queues and retries failures.

    Messages are deduplicated to their first delivery. A failed message is retried individually after its queue's
    retry delay and dead-lettered after ``max_attempts``. Each update atomically commits the gaps, the pending
    and settled messages, the dead letters and the counts of deletions that overlap a gap.

    Queues must deliver complete batches in ascending ID order, and posts and pages must arrive in time order.
    A feed is considered complete up to its latest row or ``landing_seconds`` ago in UTC, whichever is later.
    To replay recorded feeds, pass ``landed_until`` in place of that wall-clock cutoff.
    """
    spark = store.spark
    policy = RetryPolicy(ingest_retry_seconds, deletion_retry_seconds, max_attempts)

    def process_batch(state: Snapshot, batch_df: DataFrame) -> list[Change]:
        min_watermark = landed_until or datetime.now(UTC).replace(
            tzinfo=None
        ) - timedelta(seconds=landing_seconds)
        pages = spark.read.schema(GRANULE_PAGES.schema).parquet(page_folder)
        catalog = spark.read.schema(CATALOG_COLLECTIONS.schema).parquet(catalog_table)
        return _ServiceUpdate(state, pages, catalog, policy).changes(
            batch_df.filter("feed IS NOT NULL"), min_watermark
        )

    def read_feed(name: str, table: Table, folder: str, *columns: str) -> DataFrame:
        return read_stream(spark, table, folder).selectExpr(
            f"'{name}' AS feed", f"{table.key[0]} AS number", *columns
        )

    feeds = union_all(
        read_feed(
            "ingest",
            QUEUE_MESSAGES,
            ingest_queue,
            "message_id",
            "kind",
            "sent_at",
            "body",
        ),
        read_feed(
            "delete",
            QUEUE_MESSAGES,
            deletion_queue,
            "message_id",
            "kind",
            "sent_at",
            "body",
        ),
        read_feed(
            "posts",
            POST_REQUESTS,
            post_folder,
            "endpoint AS kind",
            "received_at AS sent_at",
            "body",
        ),
        read_feed("pages", GRANULE_PAGES, page_folder, "fetched_at AS sent_at"),
        create_heartbeat_stream(spark),
    )
    return start_update_stream(
        feeds, store, "service", process_batch, interval, merge_touching_gaps
    )


@dataclass(frozen=True)
class _ServiceUpdate:
    """A single micro-batch update, computed from the ``state`` snapshot."""

    state: Snapshot
    pages: DataFrame
    catalog: DataFrame
    policy: RetryPolicy

    def changes(self, batch_df: DataFrame, landed_until: datetime) -> list[Change]:
        """Add ``batch_df`` to the inbox, advance the watermark and return the changes for all due records."""
        batch_id = F.when(F.col("feed").isin(*_QUEUES), F.col("number"))
        items = union_all(self.state.read(INBOX), batch_df).withColumn(
            "batch_id", batch_id
        )
        last_sent = materialize(
            items.groupBy("feed", "batch_id").agg(F.max("sent_at").alias("sent_at"))
        )
        progress = union_all(
            self.state.read(PROGRESS), last_sent.selectExpr("feed", "sent_at AS newest")
        )
        latest_by_feed = dict(_get_latest_time_per_feed(progress).collect())
        watermark = max(
            landed_until,
            min(latest_by_feed.get(feed) or datetime.min for feed in _FEEDS),
        )
        is_due = F.col("due_at") < times.timestamp_literal(watermark)

        scheduled = _with_due_time(items, last_sent, latest_by_feed.get(_DELIVERED))
        inbox = materialize(
            scheduled.withColumn("is_due", is_due), split_by=["is_due", "feed"]
        )
        due_items = inbox.filter("is_due")
        waiting = self.state.read(PENDING_MESSAGES)
        delivery_times = due_items.filter(F.col("feed").isin(*_QUEUES)).selectExpr(
            f"'{_DELIVERED}' AS feed", "due_at AS newest"
        )
        state_changes = [
            replace(INBOX, inbox.filter("NOT is_due").distinct()),
            replace(
                PROGRESS, _get_latest_time_per_feed(union_all(progress, delivery_times))
            ),
        ]
        if due_items.isEmpty() and waiting.filter(is_due).isEmpty():
            return [] if batch_df.isEmpty() else state_changes
        return [*state_changes, *self._act(due_items, waiting, watermark)]

    def _act(
        self, due_items: DataFrame, waiting: DataFrame, watermark: datetime
    ) -> list[Change]:
        state, spark = self.state, self.state.store.spark
        posts = due_items.filter("feed = 'posts'").selectExpr(
            "number AS request_id", "sent_at AS received_at", "kind AS endpoint", "body"
        )
        requests, new_messages = run_concurrently(
            spark,
            lambda: process_registration_requests(
                state, posts.distinct(), self.catalog
            ),
            lambda: self._new_messages(due_items),
        )
        registry = timeline.registered_since(state.read(COLLECTIONS), requests.outcomes)
        attempts, granules = run_concurrently(
            spark,
            lambda: self._tried_messages(
                union_all(waiting, new_messages), registry, watermark
            ),
            lambda: self._listed_granules(due_items, requests.outcomes, watermark),
        )
        applied_intervals = to_coverage_intervals(
            attempts.filter("outcome = 'applied'")
        )
        queue_changes = timeline.as_changes(
            applied_intervals,
            "tried_at",
            timeline.BEFORE_POSTS,
            "is_deletion",
            "batch_id",
        )
        changes = materialize(
            timeline.gap_changes(requests.outcomes, granules, queue_changes)
        )
        existing_gaps = find_overlapping_or_adjacent_gaps(state, changes)
        updated_gaps, overlaps = timeline.play(existing_gaps, changes)
        not_due = waiting.filter(F.col("due_at") >= times.timestamp_literal(watermark))
        return [
            rewrite_gaps(existing_gaps, updated_gaps),
            replace(
                PENDING_MESSAGES,
                union_all(not_due, attempts.filter("outcome = 'waiting'")),
            ),
            *self._settle(attempts.filter("outcome != 'waiting'"), overlaps),
            *requests.records,
            upsert_quarantine_records(
                requests.refused, get_rejected_listings(granules.filter("is_flawed"))
            ),
        ]

    def _new_messages(self, due_items: DataFrame) -> DataFrame:
        """Return the first delivery of each previously unseen message, decoded and with zero attempts."""
        deliveries = due_items.filter(F.col("feed").isin(*_QUEUES)).selectExpr(
            "message_id", "number AS batch_id", "kind", "due_at", "body"
        )
        delivered_ids = deliveries.select("message_id").distinct()
        settled = self.state.read_part(
            SETTLED_MESSAGES,
            lambda df: lookup(df, delivered_ids, SETTLED_MESSAGES.key, "left_semi"),
        )
        known_ids = union_all(settled, self.state.read(PENDING_MESSAGES)).select(
            "message_id"
        )
        new_messages = lookup(
            get_first_deliveries(deliveries), known_ids, ["message_id"], "left_anti"
        )
        return flag_failed_transactions(
            materialize(notifications.decode(new_messages))
        ).withColumn("attempts", F.lit(0))

    def _tried_messages(
        self, waiting: DataFrame, registry: DataFrame, watermark: datetime
    ) -> DataFrame:
        """Return the latest attempt for each due message, keeping the body only for retries and dead letters."""
        attempts = retry_until(waiting, registry, watermark, self.policy).withColumns(
            {
                "is_deletion": F.expr(IS_DELETE),
                "body": F.expr("IF(outcome = 'applied', NULL, body)"),
            }
        )
        return materialize(attempts, split_by=["outcome", "is_deletion"])

    def _listed_granules(
        self, due_items: DataFrame, outcomes: DataFrame, watermark: datetime
    ) -> DataFrame:
        """Return the granules for this update's backfills, plus those on new pages for earlier backfills."""
        backfill_pages = timeline.pages_to_backfill(
            self.pages.filter(F.col("fetched_at") < times.timestamp_literal(watermark)),
            outcomes,
        )
        new_page_ids = (
            due_items.filter("feed = 'pages'")
            .selectExpr("number AS page_id")
            .distinct()
        )
        backfilled_ids = (
            self.state.read(REGISTRATIONS)
            .filter(NEEDS_BACKFILL)
            .select("collection_id")
            .distinct()
        )
        incremental_pages = filter_by_collections(
            with_collection(lookup(self.pages, new_page_ids, ["page_id"], "left_semi")),
            backfilled_ids,
        )
        granules = with_bounds(
            listed_granules(
                union_all(
                    backfill_pages,
                    incremental_pages.withColumn("listed_at", F.col("fetched_at")),
                )
            )
        )
        return materialize(
            granules.withColumn("is_flawed", coverage_error().isNotNull()),
            split_by=["is_flawed"],
        )

    def _settle(self, settled: DataFrame, overlaps: DataFrame) -> list[Change]:
        """Return changes that upsert applied and dead-lettered messages and count deletions overlapping a gap."""
        is_applied_deletion = "is_deletion AND outcome = 'applied'"
        overlap_count = F.expr(
            f"IF({is_applied_deletion}, coalesce(overlapped_gaps, 0), NULL)"
        )
        with_overlaps = lookup(
            settled, materialize(overlaps), ["message_id"], "left"
        ).withColumn("overlapped_gaps", overlap_count)
        overlap_totals = aggregate_overlap_counts(
            with_overlaps.filter(is_applied_deletion), "overlapped_gaps"
        )
        dead_letters = settled.filter("outcome = 'dead_letter'").withColumnRenamed(
            "batch_id", "last_batch_id"
        )
        return [
            upsert(
                SETTLED_MESSAGES,
                with_overlaps.withColumnRenamed("tried_at", "settled_at"),
            ),
            add_counts(self.state, SERVICE_OVERLAPS, overlap_totals),
            *[
                upsert(table, dead_letters.filter(F.col("kind") == kind))
                for kind, table in DEAD_LETTERS.items()
            ],
        ]


def _get_latest_time_per_feed(progress: DataFrame) -> DataFrame:
    return progress.groupBy("feed").agg(F.max("newest").alias("newest"))


def _with_due_time(
    items: DataFrame, last_sent: DataFrame, last_delivery: datetime | None
) -> DataFrame:
    """Add ``due_at``: ``sent_at`` for posts and pages, or the batch delivery time (from ``last_sent``) for messages."""
    with_batch_times = lookup(
        items,
        timeline.batch_times(last_sent.dropna(subset="batch_id")),
        ["batch_id"],
        "left",
    )
    delivery_time = F.greatest(
        "delivered_at", times.timestamp_literal(last_delivery or datetime.min)
    )
    due_at = F.when(F.col("batch_id").isNull(), F.col("sent_at")).otherwise(
        delivery_time
    )
    return with_batch_times.select(*INBOX.columns, due_at.alias("due_at"))
