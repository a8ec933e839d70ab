"""Check queries with no SQL equivalent using brute-force models, exact round trips and error bounds."""

import csv
import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate
from statistics import pvariance

import pytest

from lacuna.jobs import queries as jobs
from lacuna.models import queries as models
from lacuna.plans import queries as plans
from tests.simple_service import (
    ReferenceService,
    collection_id,
    compute_coverage_interval,
    merge_spans,
    parse_int32,
)
from tests.support import read_table, run_reference_sql

MICROSECOND = timedelta(microseconds=1)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def read_unique_ingests(folder):
    return {
        row.event_id: row
        for row in read_table(folder, "granule_events")
        if row.kind == "ingest"
    }.values()


def read_gap_durations(folder):
    bounded_gaps = [
        gap for gap in read_table(folder, "gaps") if gap.end_ts.year != 9999
    ]
    return group_by_key(
        (gap.collection_id, (gap.end_ts - gap.start_ts) // MICROSECOND)
        for gap in bounded_gaps
    )


def sort_requests(requests):
    return sorted(
        requests, key=lambda request: (request.received_at, request.request_id)
    )


def parse_collection_lists(folder):
    for line in sorted(
        read_table(folder, "collection_lists"),
        key=lambda line: (line.list_id, line.line_no),
    ):
        fields = next(csv.reader([line.line_text]))
        if (
            line.line_no == 1
            and fields
            and fields[0].lower() in ("short_name", "shortname", "name")
        ):
            yield line.list_id, line.line_no, "header", None, None, None, False
        elif len(fields) < 2:
            yield line.list_id, line.line_no, "skipped", None, None, None, False
        else:
            name, version, raw_tolerance = [
                field.strip() for field in [*fields, ""][:3]
            ]
            tolerance = parse_int32(raw_tolerance)
            yield line.list_id, line.line_no, "ok", name, version, tolerance, bool(
                raw_tolerance
            ) and tolerance is None


def assert_quantiles(rows, groups):
    assert Counter(tuple(row[:3]) for row in rows) == Counter(
        (*key, len(values)) for key, values in groups.items()
    )
    for row in rows:
        values = sorted(groups[tuple(row[:2])])
        assert row.p50_us <= row.p90_us <= row.p99_us
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            ranks = range(
                bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )


@pytest.mark.parametrize("query", [plans.parse_collection_lists])
def test_collection_list_parsing_matches_csv_module(run):
    assert Counter(map(tuple, run.rows)) == Counter(parse_collection_lists(run.folder))


@pytest.mark.parametrize("query", [jobs.register_from_lists])
def test_onboarding_from_lists(run):
    service = ReferenceService(run.folder)
    for page in read_table(run.folder, "granule_pages"):
        service.land_page(page)
    lines = [line for line in parse_collection_lists(run.folder) if line[2] == "ok"]
    expected = Counter()
    for collection, tolerances in group_by_key(
        (collection_id(*line[3:5]), line[5]) for line in lines
    ).items():
        outcome = service.onboard(collection, forced=True)
        last_tolerance = next(
            (value for value in reversed(tolerances) if value is not None), None
        )
        gap_count = (
            None if outcome == "failed" else len(merge_spans(service.gaps[collection]))
        )
        expected[collection, outcome, len(tolerances), last_tolerance, gap_count] += 1
    assert Counter(map(tuple, run.rows)) == expected


@pytest.mark.parametrize("query", [jobs.add_known_gap_reasons])
def test_adding_reasons_matches_sequential_processing(run):
    service = ReferenceService(run.folder)
    posts = [
        post
        for post in sort_requests(read_table(run.folder, "post_requests"))
        if post.endpoint == "reasons"
    ]
    assert Counter(map(tuple, run.rows)) == Counter(
        (post.request_id, *service.post_reasons(post.body)) for post in posts
    )


@pytest.mark.parametrize("query", [plans.minimal_granule_cover])
def test_minimal_cover_matches_greedy_algorithm(run):
    valid_ingests = [
        (event, span)
        for event in read_unique_ingests(run.folder)
        if (span := compute_coverage_interval(event.start_ts, event.end_ts))
        and span[0] < span[1]
    ]
    expected = Counter()
    for collection, remaining in group_by_key(
        (event.collection_id, (*span, event.event_id)) for event, span in valid_ingests
    ).items():
        covered_until, selected_count = datetime.min, 0
        while remaining := [span for span in remaining if span[1] > covered_until]:
            next_uncovered = max(covered_until, min(remaining)[0])
            start, covered_until, event_id = max(
                (span for span in remaining if span[0] <= next_uncovered),
                key=lambda span: (span[1], -span[2]),
            )
            selected_count += 1
            expected[event_id, collection, selected_count, start, covered_until] += 1
    assert Counter(map(tuple, run.rows)) == expected


@pytest.mark.parametrize("query", [jobs.reason_response_documents])
def test_reason_documents_match_reference_sql(run):
    reference_rows = sorted(
        run_reference_sql(run.folder, jobs.answer_reason_requests),
        key=lambda row: row.start_time,
    )
    expected = group_by_key(
        (
            row.request_id,
            {
                "start_time": row.start_time.isoformat(),
                "end_time": row.end_time.isoformat(),
                "reason": row.reason,
            },
        )
        for row in reference_rows
    )
    assert expected.keys() < {row.request_id for row in run.rows}
    for row in run.rows:
        assert json.loads(row.document) == {"reasons": expected[row.request_id]}
        assert (row.reason_count, row.size_bytes) == (
            len(expected[row.request_id]),
            len(row.document.encode()),
        )


@pytest.mark.parametrize("query", [plans.approx_gap_length_quantiles])
def test_gap_length_quantiles(run):
    lengths = read_gap_durations(run.folder)
    groups = {
        ("collection", collection): values for collection, values in lengths.items()
    }
    assert_quantiles(run.rows, groups | {("archive", ""): sum(lengths.values(), [])})


@pytest.mark.parametrize("query", [plans.approx_ingest_delay])
def test_ingest_delay_quantiles(run):
    delays = group_by_key(
        (
            (event.collection_id, event.received_at.date().replace(day=1)),
            (event.received_at - event.end_ts) // MICROSECOND,
        )
        for event in read_unique_ingests(run.folder)
        if event.end_ts
    )
    assert_quantiles(run.rows, delays)


@pytest.mark.parametrize("query", [plans.approx_distinct_granules])
def test_distinct_granule_estimates(run):
    weeks = group_by_key(
        (
            (
                event.received_at.date() - timedelta(event.received_at.weekday()),
                event.kind,
            ),
            (event.collection_id, event.granule_id),
        )
        for event in read_table(run.folder, "granule_events")
    )
    assert Counter(tuple(row[:3]) for row in run.rows) == Counter(
        (*key, len(rows)) for key, rows in weeks.items()
    )
    for row in run.rows:
        cumulative = [
            granule
            for (week, kind), rows in weeks.items()
            if kind == row.kind and week <= row.week_start
            for granule in rows
        ]
        this_week = weeks[row.week_start, row.kind]
        for estimate, granules in (
            (row.week_granules, this_week),
            (row.granules_to_date, cumulative),
        ):
            exact_count = len(
                {granule for granule in granules if granule[1] is not None}
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@pytest.mark.parametrize("query", [models.suggest_tolerances])
def test_suggested_tolerances_minimize_within_cluster_variance(run):
    def split_cost(lengths, threshold):
        clusters = group_by_key(
            (length < threshold, math.log(length)) for length in lengths
        )
        return sum(
            len(log_lengths) * pvariance(log_lengths)
            for log_lengths in clusters.values()
        )

    splittable = {
        collection: lengths
        for collection, lengths in read_gap_durations(run.folder).items()
        if len(set(lengths)) > 1
    }
    assert sorted(row.collection_id for row in run.rows) == sorted(splittable)
    for row in run.rows:
        lengths = splittable[row.collection_id]
        thresholds = sorted(set(lengths))[1:]
        assert row.threshold_us in thresholds
        assert (row.gap_count, row.short_gaps) == (
            len(lengths),
            sum(length < row.threshold_us for length in lengths),
        )
        assert (
            split_cost(lengths, row.threshold_us)
            <= min(split_cost(lengths, threshold) for threshold in thresholds) + 1e-6
        )
