"""Tests for notification routing, queue processing and failure handling."""

import json
from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from lacuna.jobs import messages
from lacuna.schemas import COLLECTIONS, GAPS, QUEUE_MESSAGES, TOPIC_MESSAGES
from lacuna.storage.sizes import SMALL_INPUT_SETTING, is_small
from lacuna.storage.state import upsert
from tests.scenarios import (
    ICE,
    SEA,
    collect_gaps,
    make_queue_message,
    notification,
    record,
    span,
    seed_store,
)
from tests.support import (
    frame,
    random_intervals,
    collect_row_counts,
    merge_consecutive_seconds,
    timestamp_at_second,
    count_covered_seconds,
    settings,
)

YEAR = span("01-01", "12-31 23:59:59")

# Each case is (initial gaps, granules as (first day, last day), expected gaps).
INGEST_CASES = {
    "splits a gap": (
        [YEAR],
        [("06-01", "06-30")],
        [span("01-01", "06-01"), span("07-01", "12-31 23:59:59")],
    ),
    "closes a gap": ([span("03-01", "03-31 23:59:59")], [("02-15", "04-15")], []),
    "several granules": (
        [YEAR],
        [("03-01", "03-31"), ("06-01", "06-30"), ("09-01", "09-30")],
        [
            span("01-01", "03-01"),
            span("04-01", "06-01"),
            span("07-01", "09-01"),
            span("10-01", "12-31 23:59:59"),
        ],
    ),
    "overlapping granules": (
        [YEAR],
        [("03-01", "04-15"), ("04-01", "05-15")],
        [span("01-01", "03-01"), span("05-16", "12-31 23:59:59")],
    ),
    "spans two gaps": (
        [span("01-01", "03-31 23:59:59"), span("06-01", "09-30 23:59:59")],
        [("02-01", "07-15")],
        [span("01-01", "02-01"), span("07-16", "09-30 23:59:59")],
    ),
    "merges only the touching gaps it meets": (
        [span("01-01", "02-01"), span("02-01", "03-01"), span("03-01", "04-01")],
        [("01-01", "01-10"), ("02-10", "02-10")],
        [span("01-11", "02-10"), span("02-11", "03-01"), span("03-01", "04-01")],
    ),
}
DELETION_CASES = {
    "opens gaps": (
        [],
        [("06-01", "06-30"), ("09-01", "09-30")],
        [span("06-01", "07-01"), span("09-01", "10-01")],
    ),
    "joins a touching gap but not that gap's neighbour": (
        [span("04-01", "05-01"), span("05-01", "06-01")],
        [("06-01", "06-30")],
        [span("04-01", "05-01"), span("05-01", "07-01")],
    ),
    "joins an overlapping gap": (
        [span("06-01", "06-30 23:59:59")],
        [("06-15", "07-15")],
        [span("06-01", "07-16")],
    ),
    "overlapping deletions": (
        [],
        [("06-01", "06-15"), ("06-10", "06-25"), ("06-20", "07-05")],
        [span("06-01", "07-06")],
    ),
}


@pytest.fixture
def queue(spark):
    return lambda *rows: frame(spark, QUEUE_MESSAGES.schema, rows)


@pytest.mark.parametrize("scenario", [*INGEST_CASES, *DELETION_CASES])
def test_batch_updates_only_its_own_collection(store, queue, scenario):
    kind, job = (
        ("ingest", messages.apply_ingests)
        if scenario in INGEST_CASES
        else ("delete", messages.apply_deletions)
    )
    initial_gaps, granules, expected_gaps = (INGEST_CASES | DELETION_CASES)[scenario]
    unrelated_gap = span("01-01", "12-31", ICE)
    seed_store(store, [unrelated_gap, *initial_gaps])
    state = job(
        store,
        queue(
            *[
                make_queue_message(f"m{n}", 1, kind, record(*days))
                for n, days in enumerate(granules)
            ]
        ),
    )
    assert collect_gaps(state) == Counter([unrelated_gap, *expected_gaps])
    assert (0, *unrelated_gap) in collect_row_counts(state.read(GAPS))


def test_invalid_granule_fails_only_messages_in_same_collection_and_batch(store, queue):
    seed_store(store, [span("01-01", "01-05"), span("01-01", "01-05", ICE)])
    messages_df = queue(
        make_queue_message("bad", 1, "ingest", record("02-30", "02-30")),
        make_queue_message("sibling", 1, "ingest", record("01-01", "01-01")),
        make_queue_message(
            "other collection", 1, "ingest", record("01-01", "01-01", ICE)
        ),
        make_queue_message("other batch", 2, "ingest", record("01-04", "01-04")),
        make_queue_message(
            "stranger", 1, "ingest", record("01-01", "01-01", "NEW___1")
        ),
        ("noise", 1, "ingest", None, "ping"),
    )
    for _ in range(2):
        state = messages.apply_ingests(store, messages_df)
        assert collect_gaps(state) == Counter(
            [span("01-01", "01-04"), span("01-02", "01-05", ICE)]
        )
        failed_df = state.read(messages.FAILED_DELIVERIES)
        expected_causes = {
            "bad": "bad_time",
            "sibling": "sibling",
            "stranger": "unregistered",
            "noise": "undecodable",
        }
        assert collect_row_counts(failed_df, "message_id", "cause") == Counter(
            expected_causes.items()
        )
        assert ("noise", "ping") in collect_row_counts(failed_df, "message_id", "body")


def test_deletions_overlapping_gaps_are_counted_once(store, queue):
    seed_store(store, [span("01-01", "01-02"), span("01-03", "01-04")])
    spanning_granule = record("01-01", "01-09")
    messages_df = queue(
        make_queue_message("a", 1, "delete", spanning_granule),
        make_queue_message("a", 2, "delete", spanning_granule),
        make_queue_message("b", 1, "delete", record("01-04", "01-04")),
    )
    assert collect_row_counts(
        messages.apply_deletions(store, messages_df).read(messages.DELETION_OVERLAPS)
    ) == Counter([(SEA, 2, 1, 2)])


def test_attempts_accumulate_across_runs_and_reruns_are_idempotent(store, queue):
    seed_store(store)
    unregistered_granule = record("01-01", "01-01", "NEW___1")
    initial_attempts_df = queue(
        make_queue_message("lost", 1, "delete", unregistered_granule),
        make_queue_message("lost", 2, "delete", unregistered_granule),
    )
    retries_df = messages.track_retries(store, initial_attempts_df).read(
        messages.RETRIES
    )
    assert collect_row_counts(retries_df, "message_id", "attempts") == Counter(
        [("lost", 2)]
    )
    third_attempt = make_queue_message("lost", 3, "delete", unregistered_granule)
    for messages_df in (
        queue(third_attempt),
        initial_attempts_df,
        queue(third_attempt),
    ):
        state = messages.track_retries(store, messages_df)
        assert collect_row_counts(
            state.read(messages.DEAD_LETTERS["delete"]), "last_cause", "body"
        ) == Counter([("unregistered", third_attempt[-1])])
        assert (
            state.read(messages.RETRIES).isEmpty()
            and state.read(messages.DEAD_LETTERS["ingest"]).isEmpty()
        )


def test_run_preserves_retries_of_other_messages(store, queue):
    seed_store(store)
    valid_granule = record("01-01", "01-01")
    invalid_granule = record("02-30", "02-30")
    messages.track_retries(
        store,
        queue(
            make_queue_message("sibling", 1, "ingest", valid_granule),
            make_queue_message("bad", 1, "ingest", invalid_granule),
        ),
    )
    state = messages.track_retries(
        store, queue(make_queue_message("sibling", 2, "ingest", valid_granule))
    )
    assert collect_row_counts(
        state.read(messages.RETRIES), "message_id", "attempts"
    ) == Counter([("bad", 1)])


def test_small_out_of_order_batches_update_large_table_correctly(spark, store, queue):
    rng = Random(7)
    initial_gaps = [
        (SEA, timestamp_at_second(3 * index), timestamp_at_second(3 * index + 2))
        for index in range(3000)
    ]
    expected = set(count_covered_seconds(initial_gaps))
    batches = []
    for batch_id, kind in enumerate(["delete", "ingest", "delete", "ingest"]):
        coverage_intervals = [
            (SEA, start, end) for _, start, end in random_intervals(rng, 12, span=150)
        ]
        expected = (
            expected | count_covered_seconds(coverage_intervals).keys()
            if kind == "delete"
            else expected - count_covered_seconds(coverage_intervals).keys()
        )
        granules = [
            {
                "collectionId": SEA,
                "beginningDateTime": str(start),
                "endingDateTime": str(end - timedelta(seconds=1)),
            }
            for _, start, end in coverage_intervals
        ]
        batches.append(
            queue(
                *[
                    make_queue_message(f"m{n}", batch_id, kind, granule)
                    for n, granule in enumerate(granules)
                ]
            )
        )

    seed_store(store, initial_gaps)
    with settings(spark, {SMALL_INPUT_SETTING: "40000"}):
        assert not is_small(store.read(GAPS))
        for batch_id in (2, 3, 0, 1, 2):
            messages.apply_queues(store, batches[batch_id])
    assert collect_gaps(store) == merge_consecutive_seconds(expected)


def test_redrive_applies_valid_failed_messages_in_original_order(spark, store, queue):
    seed_store(store, [span("01-01", "01-05")], collections=[SEA])
    messages_df = queue(
        make_queue_message("bad", 1, "ingest", record("02-30", "02-30")),
        make_queue_message("sibling", 1, "ingest", record("01-01", "01-03")),
        make_queue_message("too early", 1, "delete", record("06-01", "06-01", ICE)),
        make_queue_message(
            "stranger", 1, "delete", record("06-01", "06-01", "NEW___1")
        ),
        make_queue_message("newer", 2, "delete", record("01-02", "01-02")),
    )
    new_collections_df = frame(spark, COLLECTIONS.schema, [span("01-01", "12-31", ICE)])
    messages.apply_queues(store, messages_df).commit(
        [upsert(COLLECTIONS, new_collections_df)]
    )
    state = messages.redrive(store)
    assert collect_gaps(state) == Counter(
        [span("01-02", "01-03"), span("01-04", "01-05"), span("06-01", "06-02", ICE)]
    )
    assert collect_row_counts(
        state.read(messages.FAILED_DELIVERIES), "message_id"
    ) == Counter([("bad",), ("stranger",)])


def test_routed_notifications_are_deduplicated_and_can_be_applied(
    spark, store, tmp_path
):
    reprocess_notification = notification(
        "custom", "01-01", "Create", record("01-01", "01-01"), "exec/Reprocess:7"
    )
    other_notifications = [
        notification("usual", "01-01", "Create", record("01-02", "01-02")),
        notification("gone", "01-02", "Delete", record("03-01", "03-01")),
    ]
    topic_df = frame(
        spark,
        TOPIC_MESSAGES.schema,
        [reprocess_notification, reprocess_notification, *other_notifications],
    )
    queue_dirs = [str(tmp_path / name) for name in ("ingest", "delete")]
    for _ in range(2):
        messages.route_to_queues(topic_df, *queue_dirs, workflows=["exec/Reprocess"])
    ingests_df, deletions_df = (
        spark.read.schema(QUEUE_MESSAGES.schema).parquet(queue_dir)
        for queue_dir in queue_dirs
    )
    assert [json.loads(row.body) for row in ingests_df.collect()] == [
        {"Message": reprocess_notification[-1]}
    ]
    assert [row.message_id for row in deletions_df.collect()] == ["gone"]
    seed_store(store, [span("01-01", "01-05")])
    assert collect_gaps(messages.apply_ingests(store, ingests_df)) == Counter(
        [span("01-02", "01-05")]
    )


@pytest.mark.parametrize(
    "small_bytes",
    ["8388608", "40000", "0"],
    ids=["all small", "small update", "all large"],
)
def test_adjacent_gap_merging_is_independent_of_size_threshold(
    spark, store, queue, small_bytes
):
    unrelated_gaps = [
        (ICE, timestamp_at_second(offset), timestamp_at_second(offset + 1))
        for offset in range(3000)
    ]
    adjacent_gaps = [
        span(f"0{month}-0{day}", f"0{month}-0{day + 2}")
        for month in range(1, 6)
        for day in (1, 3)
    ]
    seed_store(store, adjacent_gaps + unrelated_gaps)
    messages_df = queue(
        make_queue_message("first", 1, "delete", record("01-02", "01-02")),
        make_queue_message("last", 1, "ingest", record("05-04", "05-04")),
        make_queue_message("bad", 2, "delete", record("02-30", "02-30")),
        make_queue_message("sibling", 2, "delete", record("03-03", "03-03")),
    )
    common_gaps = [
        *unrelated_gaps,
        span("01-01", "01-05"),
        *adjacent_gaps[2:4],
        *adjacent_gaps[6:9],
        span("05-03", "05-04"),
    ]
    with settings(spark, {SMALL_INPUT_SETTING: small_bytes}):
        assert collect_gaps(messages.apply_queues(store, messages_df)) == Counter(
            [*common_gaps, *adjacent_gaps[4:6]]
        )
        assert collect_gaps(messages.redrive(store)) == Counter(
            [*common_gaps, span("03-01", "03-05")]
        )


def test_each_batch_is_queued_in_a_single_file(spark, tmp_path):
    notifications = [
        notification(f"m{n}", f"01-0{1 + n % 5}", "Create", record("01-01", "01-01"))
        for n in range(200)
    ]
    small_files_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxRecordsPerFile": "3",
    }
    with settings(spark, small_files_conf):
        messages.route_to_queues(
            frame(spark, TOPIC_MESSAGES.schema, notifications),
            f"{tmp_path}/in",
            f"{tmp_path}/out",
        )
    assert (
        len(
            collect_row_counts(
                spark.read.parquet(f"{tmp_path}/in"), "batch_id", "_metadata.file_name"
            )
        )
        == 5
    )
