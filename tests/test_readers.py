"""Malformed input must affect only the record that contains it. All test data is synthetic."""

import json
from collections import Counter

from lacuna import schemas
from lacuna.jobs import backfill, messages, staging, upkeep
from lacuna.sources import notifications
from lacuna.sources.tsv import write_granule_files
from tests.scenarios import (
    ICE,
    SEA,
    make_timestamp,
    description,
    collect_gaps,
    make_queue_message,
    page,
    record,
    span,
    seed_store,
)
from tests.support import INTERVAL_SCHEMA, frame, make_queue_body, collect_row_counts


def test_corrupt_catalog_response_does_not_deregister_collection(spark, store):
    seed_store(store, [span("01-01", "01-02"), span("01-01", "01-02", ICE)])
    responses = [("SEA", "1.0", 0, '{"items": []}}'), ("ICE", "2", 0, '{"items": []}')]
    state = upkeep.deregister(
        store, frame(spark, schemas.CATALOG_COLLECTIONS.schema, responses)
    )
    assert collect_gaps(state) == Counter([span("01-01", "01-02")])


def test_trailing_text_in_envelope_or_payload_is_undecodable(spark):
    *metadata, body = make_queue_message("sound", 1, "ingest", record("01-01", "01-01"))
    bodies = [body, body + " junk}", make_queue_body(json.loads(body)["Message"] * 2)]
    decoded = notifications.decode(
        frame(
            spark, schemas.QUEUE_MESSAGES.schema, [(*metadata, text) for text in bodies]
        )
    )
    assert collect_row_counts(decoded, "collection_id") == Counter(
        [(SEA,), (None,), (None,)]
    )


def test_every_line_is_loaded_or_rejected_including_blank_lines(spark, store, tmp_path):
    write_granule_files(
        frame(
            spark,
            INTERVAL_SCHEMA,
            [("",), (" ",), (" ", make_timestamp("01-01"), make_timestamp("01-02"))],
        ),
        f"{tmp_path}/in",
    )
    (tmp_path / "in" / "more.txt").write_text(
        "\nA\t2000-01-01\nA\t2000-01-01\t2000-01-02\textra\n"
    )
    summary = staging.summarize_load(
        staging.load_granule_files(store, f"{tmp_path}/in")
    )
    assert collect_row_counts(
        summary, "collection_id", "loaded", "rejected"
    ) == Counter([("", 0, 2), (" ", 1, 1), ("A", 0, 2)])


def test_invalid_entry_does_not_fail_its_page_in_queued_backfill(
    spark, store, tmp_path
):
    seed_store(store, [span("03-01", "03-05")])
    pages = frame(
        spark,
        schemas.GRANULE_PAGES.schema,
        [page(1, "SEA", "1.0", ("03-01", "03-01"), ("02-30", "02-30"))],
    )
    state = messages.apply_ingests(
        store, backfill.send_as_messages(store, pages, f"{tmp_path}/queue")
    )
    assert collect_gaps(state) == Counter([span("03-02", "03-05")])
    assert collect_row_counts(
        state.read(messages.FAILED_DELIVERIES), "cause"
    ) == Counter([("bad_time",)])
