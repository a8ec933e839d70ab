"""Tests comparing the interval operators with a brute-force, per-second reference implementation."""

from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from lacuna.functions.times import OPEN_END, duration_us
from lacuna.operators import flatten, intervals, overlaps
from tests.support import (
    INTERVAL_SCHEMA,
    at,
    frame,
    merge_labelled_seconds,
    intervals_overlap,
    random_disjoint_intervals,
    random_intervals,
    collect_row_counts,
    merge_consecutive_seconds,
    timestamp_at_second,
    count_covered_seconds,
)

OVERLAPPING_INTERVALS = random_intervals(Random(2), 110)
INTERVALS_WITH_DUPLICATES = OVERLAPPING_INTERVALS + OVERLAPPING_INTERVALS[:1] * 30
OTHER_INTERVALS = sorted(
    set(random_intervals(Random(3), 90) + OVERLAPPING_INTERVALS[:5])
)
BASE_INTERVALS = random_disjoint_intervals(Random(4))
OVERLAY_INTERVALS = random_disjoint_intervals(Random(5))
MATCH_COLUMNS = (
    "collection_id",
    "start_ts",
    "end_ts",
    "match.start_ts",
    "match.end_ts",
)


@pytest.fixture
def build(spark, either_layout):
    return lambda rows: frame(spark, INTERVAL_SCHEMA, rows)


def count_overlapping_pairs(left_rows, right_rows):
    return Counter(
        (*left, *right[1:])
        for left in left_rows
        for right in right_rows
        if intervals_overlap(left, right)
    )


def test_merge(build):
    assert collect_row_counts(
        intervals.merge(build(INTERVALS_WITH_DUPLICATES))
    ) == merge_consecutive_seconds(count_covered_seconds(OVERLAPPING_INTERVALS))


def test_merge_and_count(build):
    expected = Counter(
        (
            *merged,
            sum(intervals_overlap(merged, row) for row in INTERVALS_WITH_DUPLICATES),
        )
        for merged in merge_consecutive_seconds(
            count_covered_seconds(OVERLAPPING_INTERVALS)
        )
    )
    assert (
        collect_row_counts(
            intervals.merge_and_count(build(INTERVALS_WITH_DUPLICATES), "members")
        )
        == expected
    )


def test_compute_coverage_depth(build):
    assert collect_row_counts(
        intervals.compute_coverage_depth(build(INTERVALS_WITH_DUPLICATES))
    ) == merge_labelled_seconds(count_covered_seconds(INTERVALS_WITH_DUPLICATES))


def test_find_exclusive_intervals(spark, either_layout):
    rows = [
        (*row, (-2) ** 63 + index)
        for index, row in enumerate(INTERVALS_WITH_DUPLICATES)
    ]
    depths = count_covered_seconds(rows)
    exclusive_ids = {
        second: row[3]
        for row in rows
        for second in count_covered_seconds([row])
        if depths[second] == 1
    }
    assert collect_row_counts(
        intervals.find_exclusive_intervals(
            frame(spark, f"{INTERVAL_SCHEMA}, id bigint", rows), "id"
        )
    ) == merge_labelled_seconds(exclusive_ids)


def test_classify(build):
    covered_seconds = count_covered_seconds(OVERLAPPING_INTERVALS)
    base_seconds = count_covered_seconds(BASE_INTERVALS)
    layers_df = intervals.union_all(
        intervals.as_layer(build(INTERVALS_WITH_DUPLICATES), "loose"),
        intervals.as_layer(build(BASE_INTERVALS), "base"),
    )
    result_df = intervals.classify(layers_df, F.expr("IF(base, loose, NULL)"), "both")
    assert collect_row_counts(result_df) == merge_labelled_seconds(
        {second: second in covered_seconds for second in base_seconds}
    )


def test_intersect(build):
    assert collect_row_counts(
        intervals.intersect(build(OVERLAPPING_INTERVALS), build(OTHER_INTERVALS))
    ) == merge_consecutive_seconds(
        count_covered_seconds(OVERLAPPING_INTERVALS)
        & count_covered_seconds(OTHER_INTERVALS)
    )


def test_subtract_does_not_merge_adjacent_base_intervals(build):
    removed_seconds = count_covered_seconds(OVERLAPPING_INTERVALS).keys()
    expected = Counter(
        (*remainder, base[1])
        for base in BASE_INTERVALS
        for remainder in merge_consecutive_seconds(
            count_covered_seconds([base]).keys() - removed_seconds
        )
    )
    result_df = intervals.subtract(
        build(BASE_INTERVALS), build(INTERVALS_WITH_DUPLICATES)
    )
    assert (
        collect_row_counts(
            result_df, "collection_id", "start_ts", "end_ts", "base.start_ts"
        )
        == expected
    )


def test_overlay_segments_cover_every_base_interval(build):
    overlay_start_by_second = {
        second: overlay[1]
        for overlay in OVERLAY_INTERVALS
        for second in count_covered_seconds([overlay])
    }
    labels = {
        second: (base[1], overlay_start_by_second.get(second))
        for base in BASE_INTERVALS
        for second in count_covered_seconds([base])
    }
    expected = Counter(
        (*segment[:3], *segment[3]) for segment in merge_labelled_seconds(labels)
    )
    result_df = intervals.overlay(build(BASE_INTERVALS), build(OVERLAY_INTERVALS))
    assert (
        collect_row_counts(
            result_df,
            "collection_id",
            "start_ts",
            "end_ts",
            "base.start_ts",
            "mark.start_ts",
        )
        == expected
    )


def test_clusters_group_overlapping_but_not_adjacent_intervals(build):
    def find_cluster_start(row):
        earlier_overlaps = [
            other
            for other in OVERLAPPING_INTERVALS
            if intervals_overlap(row, other) and other[1] < row[1]
        ]
        return find_cluster_start(min(earlier_overlaps)) if earlier_overlaps else row[1]

    expected = Counter(
        (*row, find_cluster_start(row)) for row in INTERVALS_WITH_DUPLICATES
    )
    assert (
        collect_row_counts(
            intervals.with_cluster(build(INTERVALS_WITH_DUPLICATES), "cluster")
        )
        == expected
    )


@pytest.mark.parametrize("touching", [False, True])
def test_flag_overlaps(build, touching):
    def is_match(left, right):
        return intervals_overlap(left, right) or (
            touching
            and left[0] == right[0]
            and (left[1] == right[2] or left[2] == right[1])
        )

    sparse_intervals = OTHER_INTERVALS[::4]
    expected = Counter(
        (*row, any(is_match(row, other) for other in sparse_intervals))
        for row in OVERLAPPING_INTERVALS
    )
    assert (
        collect_row_counts(
            overlaps.flag_overlaps(
                build(OVERLAPPING_INTERVALS),
                build(sparse_intervals),
                "met",
                touching=touching,
            )
        )
        == expected
    )


def test_count_overlaps(build):
    layers_df = intervals.union_all(
        intervals.as_layer(build(INTERVALS_WITH_DUPLICATES), "loose"),
        intervals.as_layer(build(OVERLAY_INTERVALS), "marks", "2"),
    )
    expected = Counter(
        (
            *row,
            sum(intervals_overlap(row, other) for other in INTERVALS_WITH_DUPLICATES),
            2 * sum(intervals_overlap(row, overlay) for overlay in OVERLAY_INTERVALS),
        )
        for row in OTHER_INTERVALS
    )
    assert (
        collect_row_counts(overlaps.count_overlaps(build(OTHER_INTERVALS), layers_df))
        == expected
    )


def test_join_disjoint(build):
    probes = [*OTHER_INTERVALS, ("hot", at("0001-01-01"), OPEN_END)]
    assert collect_row_counts(
        overlaps.join_disjoint(build(probes), build(BASE_INTERVALS), "match"),
        *MATCH_COLUMNS,
    ) == count_overlapping_pairs(probes, BASE_INTERVALS)


def test_join_overlapping(build):
    distinct_intervals = sorted(set(OVERLAPPING_INTERVALS))
    joined_df = overlaps.join_overlapping(
        build(OTHER_INTERVALS), build(distinct_intervals), "match"
    )
    assert collect_row_counts(joined_df, *MATCH_COLUMNS) == count_overlapping_pairs(
        OTHER_INTERVALS, distinct_intervals
    )


def test_split_by_calendar_treats_end_as_exclusive(spark):
    intervals_df = frame(
        spark, INTERVAL_SCHEMA, [("a", at("2024-02-10 12:00"), at("2024-04-01"))]
    )
    assert collect_row_counts(
        intervals.split_by_calendar(intervals_df, "month", "month")
    ) == Counter(
        [
            ("a", at("2024-02-10 12:00"), at("2024-03-01"), date(2024, 2, 1)),
            ("a", at("2024-03-01"), at("2024-04-01"), date(2024, 3, 1)),
        ]
    )


def test_empty_inputs(build):
    empty_df = build([])
    assert intervals.merge(empty_df).isEmpty()
    assert overlaps.join_disjoint(build(OTHER_INTERVALS), empty_df, "match").isEmpty()
    assert collect_row_counts(
        intervals.select_bounds(intervals.subtract(build(BASE_INTERVALS), empty_df))
    ) == Counter(BASE_INTERVALS)
