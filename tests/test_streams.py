"""Streaming jobs under late data, duplicates, restarts, crashes and writes from other jobs."""

import uuid
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from lacuna.jobs import backfill, messages
from lacuna.schemas import (
    COLLECTIONS,
    GRANULE_EVENTS,
    GRANULE_PAGES,
    QUEUE_MESSAGES,
    TOPIC_MESSAGES,
)
from lacuna.storage.state import upsert
from lacuna.streaming import gaps, monitors
from lacuna.streaming.runner import read_stream
from tests.scenarios import (
    ICE,
    SEA,
    count_quarantine_causes,
    make_timestamp,
    event,
    collect_gaps,
    make_queue_message,
    notification,
    page,
    record,
    span,
    seed_store,
)
from tests.support import at, crash_once, frame, collect_row_counts, write_table


class LandingFolder:
    """A landing folder of Parquet files, read as a streaming source."""

    def __init__(self, spark, table, folder):
        self.table, self.folder = table, folder
        self.stream = read_stream(spark, table, str(folder))

    def land(self, *rows):
        write_table(
            self.folder / f"{uuid.uuid4().hex}.parquet", self.table.schema, rows
        )


@pytest.fixture
def feed(spark, tmp_path):
    return lambda table: LandingFolder(spark, table, tmp_path / uuid.uuid4().hex)


def run_gap_maintenance(store, ingests, deletions, **options):
    gaps.maintain_from_queues(
        store, str(ingests.folder), str(deletions.folder), None, **options
    ).awaitTermination()


def test_service_orders_late_batches_and_recovers_from_crash(
    spark, store, feed, monkeypatch
):
    ingests = feed(QUEUE_MESSAGES)
    deletions = feed(QUEUE_MESSAGES)

    def run_and_collect_gaps():
        run_gap_maintenance(store, ingests, deletions)
        return collect_gaps(store)

    seed_store(
        store,
        [
            span("01-01", "01-03"),
            span("01-03", "01-06"),
            span("02-01", "02-02"),
            span("02-02", "02-03"),
        ],
    )
    deletion = make_queue_message("newer", 5, "delete", record("01-02", "01-03"))
    deletions.land(deletion)
    merged_gaps = Counter([span("01-01", "01-06"), span("02-01", "02-03")])
    assert run_and_collect_gaps() == merged_gaps

    ingests.land(make_queue_message("older", 4, "ingest", record("01-01", "01-04")))
    ingests.land(
        make_queue_message("newest", 6, "ingest", record("01-03", "01-03")),
        ("noise", 6, "ingest", None, "ping"),
    )
    crash_once(monkeypatch, after_commit=False)
    with pytest.raises(StreamingQueryException):
        run_and_collect_gaps()
    assert collect_gaps(store) == merged_gaps
    assert run_and_collect_gaps() == Counter(
        [span("01-02", "01-03"), span("01-05", "01-06"), span("02-01", "02-03")]
    )
    assert collect_row_counts(
        store.read(messages.FAILED_DELIVERIES), "cause"
    ) == Counter([("undecodable",)])

    backfill.repair_all(
        store,
        frame(spark, GRANULE_PAGES.schema, [page(1, "SEA", "1.0", ("01-02", "01-02"))]),
    )
    deletions.land(deletion)
    assert run_and_collect_gaps() == Counter(
        [span("01-05", "01-06"), span("02-01", "02-03")]
    )


def test_batch_split_across_files_fails_atomically(store, feed):
    ingests = feed(QUEUE_MESSAGES)
    deletions = feed(QUEUE_MESSAGES)
    seed_store(store, [span("01-01", "01-05")])
    ingests.land(make_queue_message("sibling", 1, "ingest", record("01-01", "01-01")))
    ingests.land(make_queue_message("bad", 1, "ingest", record("02-30", "02-30")))
    run_gap_maintenance(store, ingests, deletions)
    assert collect_gaps(store) == Counter([span("01-01", "01-05")])


def test_service_counts_attempts_and_overlaps_once_after_crash(
    store, feed, monkeypatch
):
    ingests = feed(QUEUE_MESSAGES)
    deletions = feed(QUEUE_MESSAGES)
    seed_store(store, [span("01-01", "01-05")])
    invalid = record("02-30", "02-30")
    valid = record("01-01", "01-01")
    ingests.land(
        make_queue_message("bad", 1, "ingest", invalid),
        make_queue_message("sibling", 1, "ingest", valid),
    )
    deletions.land(
        make_queue_message("on a gap", 1, "delete", record("01-03", "01-03"))
    )
    run_gap_maintenance(store, ingests, deletions)
    assert collect_row_counts(
        store.read(messages.RETRIES), "message_id", "attempts"
    ) == Counter([("bad", 1), ("sibling", 1)])

    ingests.land(
        *[make_queue_message("bad", batch, "ingest", invalid) for batch in (2, 3)],
        make_queue_message("sibling", 4, "ingest", valid),
    )
    deletions.land(make_queue_message("on data", 4, "delete", record("06-01", "06-01")))
    crash_once(monkeypatch, after_commit=True)
    with pytest.raises(StreamingQueryException):
        run_gap_maintenance(store, ingests, deletions)
    run_gap_maintenance(store, ingests, deletions)
    assert store.read(messages.RETRIES).isEmpty()
    assert collect_row_counts(
        store.read(messages.INGEST_DEAD_LETTERS), "message_id", "attempts"
    ) == Counter([("bad", 3)])
    assert collect_row_counts(store.read(messages.SERVICE_OVERLAPS)) == Counter(
        [(SEA, 2, 1, 1)]
    )


def test_redrive_applies_messages_received_before_collection_registration(
    spark, store, feed
):
    ingests = feed(QUEUE_MESSAGES)
    deletions = feed(QUEUE_MESSAGES)
    seed_store(store, [span("01-01", "01-05")], collections=[SEA])
    deletions.land(
        make_queue_message("too early", 1, "delete", record("06-01", "06-01", ICE))
    )
    run_gap_maintenance(store, ingests, deletions, redrive=True)
    store.update(
        lambda _: [
            upsert(
                COLLECTIONS,
                frame(spark, COLLECTIONS.schema, [span("01-01", "12-31", ICE)]),
            )
        ]
    )
    ingests.land(
        *[
            make_queue_message(day, 2, "ingest", record(day, day))
            for day in ("02-30", "01-01")
        ]
    )
    run_gap_maintenance(store, ingests, deletions, redrive=True)
    assert collect_gaps(store) == Counter(
        [span("01-02", "01-05"), span("06-01", "06-02", ICE)]
    )
    for table in (messages.FAILED_DELIVERIES, messages.RETRIES):
        assert collect_row_counts(store.read(table), "message_id") == Counter(
            [("02-30",)]
        )


def test_running_stream_updates_table_after_each_micro_batch(store, feed):
    events = feed(GRANULE_EVENTS)
    seed_store(store, [span("01-01", "01-05")])
    events.land(
        event(1, "ingest", "01-04", "01-04", "09-01"),
        event(2, "ingest", "01-01", "01-01", "09-01", "NEW___1"),
    )
    query = gaps.shrink_by_ingests(store, events.stream, "100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_gaps(store) == Counter([span("01-01", "01-04")])
        late_events = frame(
            store.spark,
            GRANULE_EVENTS.schema,
            [event(3, "ingest", "01-01", "01-01", "01-02")],
        )
        late_events.write.mode("append").parquet(str(events.folder))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_gaps(store) == Counter([span("01-02", "01-04")])
    assert count_quarantine_causes(store) == Counter(["unregistered"])


def test_older_ingest_does_not_override_newer_deletion(store, feed):
    events = feed(GRANULE_EVENTS)
    seed_store(store, collections=[SEA])
    for row in (
        event(1, "delete", "01-02", "01-02", "06-02"),
        event(2, "ingest", "01-01", "01-09", "06-01"),
    ):
        events.land(row)
        gaps.follow_event_log(store, events.stream, None).awaitTermination()
    assert collect_gaps(store) == Counter(
        [span("01-02", "01-03"), (SEA, make_timestamp("01-10"), at("2100-01-01"))]
    )


def test_notifications_apply_in_publish_order_and_fail_independently(store, feed):
    topic = feed(TOPIC_MESSAGES)
    seed_store(store, [span("01-01", "01-05")])
    older = [
        notification(end_day, "06-01", "Create", record("01-01", end_day))
        for end_day in ("01-03", "02-30")
    ]
    for rows in (
        [notification("newer", "06-02", "Delete", record("01-02", "01-02"))],
        older,
    ):
        topic.land(*rows)
        gaps.maintain_from_topic(store, topic.stream, None).awaitTermination()
    assert collect_gaps(store) == Counter(
        [span("01-02", "01-03"), span("01-04", "01-05")]
    )
    assert count_quarantine_causes(store) == Counter(["bad_time"])


def test_backfill_pages_and_live_events_update_same_table(store, feed):
    pages = feed(GRANULE_PAGES)
    events = feed(GRANULE_EVENTS)
    seed_store(store, collections=[SEA])
    events.land(
        event(1, "ingest", "01-03", "01-05", "06-01"),
        event(2, "ingest", "03-09", "03-01", "06-01"),
    )
    for rows in (
        [page(1, "SEA", "1.0", ("01-01", "01-01"))],
        [page(2, "SEA", "1.0", ("01-05", "01-09")), (3, "SEA", "1.0", None, None)],
    ):
        pages.land(*rows)
        gaps.backfill_with_live(
            store, pages.stream, events.stream, None
        ).awaitTermination()
    assert collect_gaps(store) == Counter(
        [span("01-02", "01-03"), (SEA, make_timestamp("01-10"), at("2100-01-01"))]
    )
    assert count_quarantine_causes(store) == Counter(["reversed", "bad_page"])


def test_batch_replayed_after_commit_is_not_counted_twice(store, feed, monkeypatch):
    events = feed(GRANULE_EVENTS)
    seed_store(store, [span("01-01", "01-02"), span("01-03", "01-04")])
    overlapping_deletion = event(1, "delete", "01-01", "01-09", "06-01")
    events.land(overlapping_deletion)
    crash_once(monkeypatch, after_commit=True)
    with pytest.raises(StreamingQueryException):
        monitors.warn_of_deletions(store, events.stream, None).awaitTermination()
    events.land(overlapping_deletion, event(2, "delete", "01-02", "01-02", "06-01"))
    monitors.warn_of_deletions(store, events.stream, None).awaitTermination()
    assert collect_row_counts(store.read(monitors.DELETION_WARNINGS)) == Counter(
        [(SEA, 2, 1, 2)]
    )


def test_late_duplicates_count_as_deliveries_in_their_publish_hour(store, feed):
    topic = feed(TOPIC_MESSAGES)
    first_message = notification("a", "04-02 02:10", "Create", record("01-01", "01-01"))
    late_batch = [
        first_message,
        notification("b", "04-02 02:59:59.9", "Create", record("01-01", "01-01", SEA)),
    ]
    for rows in ([first_message, ("c", make_timestamp("09-01"), "ping")], late_batch):
        topic.land(*rows)
        monitors.count_hourly_traffic(store, topic.stream, None).awaitTermination()
    expected = [
        (make_timestamp("04-02 02:00"), "ingest", 3, 2, 1),
        (make_timestamp("09-01"), "dropped", 1, 1, 0),
    ]
    assert collect_row_counts(store.read(monitors.HOURLY_TRAFFIC)) == Counter(expected)


def test_late_event_shortens_or_retracts_inactivity_period(store, feed):
    events = feed(GRANULE_EVENTS)

    def ingest_and_collect_silences(*arrivals):
        events.land(
            *[event(0, "ingest", "01-01", "01-01", *arrival) for arrival in arrivals]
        )
        monitors.watch_for_silence(store, events.stream, None).awaitTermination()
        return collect_row_counts(store.read(monitors.FEED_SILENCES))

    assert ingest_and_collect_silences(
        ("01-01", SEA), ("01-21", SEA), ("01-10", ICE)
    ) == Counter(
        [(*span("01-01", "01-21"), False), (ICE, make_timestamp("01-10"), None, True)]
    )
    assert ingest_and_collect_silences(("01-08", SEA), ("01-14", ICE)) == Counter(
        [(*span("01-08", "01-21"), False)]
    )
