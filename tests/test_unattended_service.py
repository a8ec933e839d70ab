"""Tests for the service's automatic retries across restarts, crashes and idle feeds."""

import time
import uuid
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from lacuna.jobs import messages
from lacuna.plans.attempts import RetryPolicy
from lacuna.schemas import (
    CATALOG_COLLECTIONS,
    GRANULE_PAGES,
    POST_REQUESTS,
    QUEUE_MESSAGES,
    TOLERANCES,
)
from lacuna.streaming import service
from tests.scenarios import (
    SEA,
    count_quarantine_causes,
    make_timestamp,
    description,
    collect_gaps,
    make_queue_message,
    page,
    make_post_request,
    record,
    span,
    seed_store,
)
from tests.support import crash_once, collect_row_counts, write_table

FEEDS = {
    "ingest": QUEUE_MESSAGES,
    "delete": QUEUE_MESSAGES,
    "posts": POST_REQUESTS,
    "pages": GRANULE_PAGES,
}
LAND = "LAND___1"


class ServiceHarness:
    """Manage the input directories of a service whose catalog lists the unregistered collection ``LAND``."""

    def __init__(self, store, folder):
        self.store, self.folder = store, folder
        write_table(
            folder / "catalog",
            CATALOG_COLLECTIONS.schema,
            [description("LAND", "1", "01-01", "02-01")],
        )

    def land(self, feed, *rows):
        write_table(
            self.folder / feed / f"{uuid.uuid4().hex}.parquet", FEEDS[feed].schema, rows
        )

    def start(self, **options):
        return service.run_service(
            self.store,
            *[str(self.folder / name) for name in (*FEEDS, "catalog")],
            **options,
        )

    def catch_up(self, until=datetime.max):
        self.start(interval=None, landed_until=until).awaitTermination()


@pytest.fixture
def site(store, tmp_path):
    seed_store(store, [span("01-01", "01-03"), span("01-03", "01-10")])
    return ServiceHarness(store, tmp_path)


def time_after_send(offset):
    """Return the timestamp ``offset`` (MM:SS) after the send time of the test messages."""
    return make_timestamp(f"01-01 00:{offset}")


def test_retries_resume_after_stop_and_crash_and_use_registry_as_of_attempt_time(
    site, monkeypatch
):
    invalid_message = make_queue_message("bad", 1, "ingest", record("01-09", "01-02"))
    early_message = make_queue_message(
        "early", 1, "ingest", record("01-01", "01-04", LAND)
    )
    site.land(
        "ingest",
        invalid_message,
        invalid_message,
        early_message,
        make_queue_message("sibling", 1, "ingest", record("01-05", "01-05")),
    )
    site.land(
        "delete", make_queue_message("purge", 2, "delete", record("01-02", "01-12"))
    )
    request = make_post_request(
        1,
        "config",
        collections=[{"short_name": "LAND", "version": "1", "tolerance": 5}],
    )
    site.land("posts", (1, time_after_send("01:00"), *request[2:]))
    site.land("pages", page(1, "LAND", "1", ("01-20", "01-31")))

    site.catch_up(until=time_after_send("00:30"))
    assert collect_row_counts(
        site.store.read(service.PENDING_MESSAGES),
        "message_id",
        "attempts",
        "last_cause",
    ) == Counter(
        [
            ("bad", 1, "reversed"),
            ("early", 1, "unregistered"),
            ("sibling", 1, "sibling"),
        ]
    )
    assert collect_gaps(site.store) == Counter([span("01-01", "01-13")])

    site.land(
        "delete", make_queue_message("purge", 3, "delete", record("03-01", "03-02"))
    )
    crash_once(monkeypatch, after_commit=True)
    with pytest.raises(StreamingQueryException):
        site.catch_up()
    site.catch_up()
    snapshot = site.store.snapshot()
    assert collect_row_counts(snapshot.read(service.SETTLED_MESSAGES)) == Counter(
        [
            (
                "bad",
                "ingest",
                3,
                time_after_send("02:00"),
                "dead_letter",
                "reversed",
                None,
            ),
            ("early", "ingest", 3, time_after_send("02:00"), "applied", None, None),
            ("sibling", "ingest", 2, time_after_send("01:00"), "applied", None, None),
            ("purge", "delete", 1, time_after_send("00:00"), "applied", None, 1),
        ]
    )
    assert collect_gaps(snapshot) == Counter(
        [span("01-01", "01-05"), span("01-06", "01-13"), span("01-05", "01-20", LAND)]
    )
    assert collect_row_counts(
        snapshot.read(messages.INGEST_DEAD_LETTERS), "message_id", "body"
    ) == Counter([("bad", invalid_message[-1])])
    assert collect_row_counts(snapshot.read(messages.SERVICE_OVERLAPS)) == Counter(
        [(SEA, 1, 1, 1)]
    )
    assert collect_row_counts(snapshot.read(TOLERANCES)) == Counter(
        [("LAND", "1", 5, 1)]
    )
    assert all(
        snapshot.read(table).isEmpty()
        for table in (
            service.INBOX,
            service.PENDING_MESSAGES,
            messages.DELETE_DEAD_LETTERS,
        )
    )


def test_malformed_input_is_settled_or_quarantined_and_future_messages_stay_in_inbox(
    site,
):
    message_id, batch, kind, _, body = make_queue_message(
        "undated", 1, "ingest", record("01-01", "01-01")
    )
    site.land(
        "ingest",
        (message_id, batch, kind, None, body),
        ("blank", 2, "ingest", time_after_send("00:00"), None),
    )
    site.land(
        "ingest", make_queue_message("kindless", 3, None, record("01-02", "01-02"))
    )
    message_id, batch, kind, _, body = make_queue_message(
        "later", 4, "delete", record("01-04", "01-04")
    )
    site.land("delete", *[(message_id, batch, kind, make_timestamp("03-01"), body)] * 2)
    site.land(
        "posts",
        make_post_request(
            1, "config", collections=[{"short_name": "LAND", "version": "1"}]
        ),
    )
    site.land(
        "pages",
        page(1, "LAND", "1", ("01-20", "01-31"), ("01-09", "01-02")),
        (2, "LAND", "1", make_timestamp("01-01")),
    )

    site.catch_up(until=make_timestamp("02-01"))
    snapshot = site.store.snapshot()
    assert collect_row_counts(
        snapshot.read(service.SETTLED_MESSAGES),
        "message_id",
        "outcome",
        "overlapped_gaps",
    ) == Counter(
        [
            ("undated", "applied", None),
            ("blank", "dead_letter", None),
            ("kindless", "applied", None),
        ]
    )
    assert collect_row_counts(
        snapshot.read(service.INBOX), "feed", "message_id", "body"
    ) == Counter([("delete", "later", body)])
    assert count_quarantine_causes(snapshot) == Counter(["reversed", "bad_page"])
    assert collect_gaps(snapshot) == Counter(
        [span("01-03", "01-10"), span("01-01", "01-20", LAND)]
    )


def test_pending_message_is_retried_without_new_input(site):
    site.land(
        "delete", ("broken", 1, "delete", datetime.now(UTC).replace(tzinfo=None), None)
    )
    query = site.start(
        interval="1 second", deletion_retry_seconds=8, max_attempts=2, landing_seconds=0
    )
    try:
        deadline = time.monotonic() + 240
        while (
            site.store.read(service.SETTLED_MESSAGES).isEmpty()
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(1)
    finally:
        query.stop()
    dead_letters_df = site.store.read(messages.DELETE_DEAD_LETTERS)
    assert collect_row_counts(
        dead_letters_df, "message_id", "attempts", "last_cause"
    ) == Counter([("broken", 2, "undecodable")])


@pytest.mark.parametrize(
    "setting", ["ingest_seconds", "deletion_seconds", "max_attempts"]
)
def test_retry_policy_requires_positive_values(setting):
    with pytest.raises(ValueError, match="at least 1"):
        RetryPolicy(**{setting: 0})
