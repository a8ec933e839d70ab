"""Tests for user-facing output: gap responses, JSON documents and CSV reports."""

import json
from collections import Counter
from pathlib import Path

import pytest

from lacuna.functions.times import OPEN_END
from lacuna.jobs import responses
from lacuna.schemas import GET_REQUESTS, TOPIC_MESSAGES
from tests.scenarios import (
    SEA,
    count_quarantine_causes,
    make_timestamp,
    get,
    notification,
    record,
    span,
    seed_store,
)
from tests.support import frame, collect_row_counts

NOW = make_timestamp("12-01")


@pytest.fixture
def gets(spark):
    return lambda *rows: frame(spark, GET_REQUESTS.schema, rows)


def test_gap_responses_apply_reason_date_and_tolerance_filters(store, gets):
    reasons = [
        (*span("01-02", "01-03"), "short"),
        (*span("01-05", "01-08"), "long"),
        (*span("02-01", "02-01 00:00:01"), ""),
    ]
    seed_store(
        store,
        [
            span("01-01", "01-10"),
            span("02-01", "02-05"),
            (SEA, make_timestamp("03-01"), OPEN_END),
        ],
        reasons,
        [("SEA", "1.0", 2 * 86_400)],
    )
    short_reason, long_reason, blank_reason = [reason[1:] for reason in reasons]
    ongoing_gap = (make_timestamp("03-01"), NOW, None)
    full_gap = (make_timestamp("01-01"), make_timestamp("01-10"), None)
    expected = {
        get(1, "gaps"): [short_reason, long_reason, blank_reason, ongoing_gap],
        get(2, "gaps", known="TRUE"): [ongoing_gap],
        get(3, "gaps", tolerance="true"): [long_reason, ongoing_gap],
        get(4, "gaps", start="2000-1-3", end="2000-1-5"): [full_gap],
        get(5, "gaps", start="2000-01-05", end="2000-01-05"): [full_gap],
        get(6, "gaps", start="2000-01-06", end="2000-01-06"): [long_reason],
        get(7, "gaps", start="2000-01-10", end="2000-02-01"): [],
        get(8, "gaps", name="NO"): [],
        get(9, "gaps", start="soon"): [],
    }
    responses_df = responses.answer_gaps(store, gets(*expected), NOW)
    assert collect_row_counts(responses_df) == Counter(
        (request[0], *row) for request, rows in expected.items() for row in rows
    )
    assert count_quarantine_causes(store) == Counter(["unregistered", "bad_start"])


def test_reason_lookups_are_not_clipped_and_invalid_requests_are_quarantined(
    store, gets
):
    seed_store(
        store,
        reasons=[
            (*span("01-01", "01-10"), "first"),
            (*span("02-01", "02-10"), "second"),
        ],
    )
    requests_df = gets(
        get(1, "reasons", start="2000-01-09T23:00:00-05:00", end="2000-02-01"),
        get(2, "reasons", start="2000-01-05", end="2000-01-05"),
        get(3, "reasons", start="2000-02-01", end="2000-01-01"),
        get(4, "reasons", end="later"),
        get(5, "reasons", version=""),
    )
    assert collect_row_counts(responses.answer_reasons(store, requests_df)) == Counter(
        [(1, make_timestamp("01-01"), make_timestamp("01-10"), "first")]
    )
    assert count_quarantine_causes(store) == Counter(
        ["bad_range", "bad_end", "missing_name"]
    )
