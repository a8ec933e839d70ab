"""Tests for the ML models: label correctness, data leakage and performance against baselines on held-out gaps."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.models import causes, closure
from lacuna.models.forest import MODEL_QUALITY
from lacuna.models.queries import HOLD_OUT_FROM
from lacuna.operators.intervals import union_all
from lacuna.schemas import GRANULE_EVENTS
from lacuna.sources.archive import GAPS_STORED_AT, Archive
from tests.scenarios import SEA, make_timestamp, span, seed_store
from tests.simple_service import (
    ReferenceService,
    compute_coverage_interval,
    merge_spans,
)
from tests.support import read_table, collect_row_counts, settings


@pytest.fixture
def archive(spark, data_dir):
    return Archive(spark, str(data_dir / "sf0.1"))


def test_closure_scores_rank_held_out_gaps(archive):
    ingested_spans = defaultdict(list)
    for event in read_table(archive.folder, "granule_events"):
        if event.kind == "ingest" and event.received_at >= GAPS_STORED_AT:
            ingested_spans[event.collection_id].append(
                compute_coverage_interval(event.start_ts, event.end_ts)
            )
    merged_coverage = {
        coll_id: merge_spans(
            interval for interval in spans if interval and interval[0] < interval[1]
        )
        for coll_id, spans in ingested_spans.items()
    }
    expected_labels = Counter(
        (
            gap.gap_id,
            any(
                start <= gap.start_ts and gap.end_ts <= end
                for start, end in merged_coverage.get(gap.collection_id, [])
            ),
            gap.start_ts >= HOLD_OUT_FROM,
        )
        for gap in read_table(archive.folder, "gaps")
    )

    state = closure.predict_closure(
        archive.fork_state(), archive.events, GAPS_STORED_AT, HOLD_OUT_FROM
    )
    scores = state.read(closure.CLOSURE_SCORES).collect()
    assert Counter(tuple(row[:3]) for row in scores) == expected_labels
    assert all(0 <= row.score <= 1 for row in scores)
    negative_class_scores = sorted(
        row.score for row in scores if row.held_out and not row.closed
    )
    auc = mean(
        bisect_left(negative_class_scores, row.score)
        + bisect_right(negative_class_scores, row.score)
        for row in scores
        if row.held_out and row.closed
    ) / (2 * len(negative_class_scores))
    assert auc >= 0.8
    assert state.read(MODEL_QUALITY).first().held_out == pytest.approx(auc)


def test_suggested_causes_beat_majority_class_baseline(archive):
    service = ReferenceService(archive.folder)

    def get_expected_cause(gap):
        reasons = service.reason_rows(gap.collection_id, (gap.start_ts, gap.end_ts))
        max_overlap_reason = min(
            reasons,
            key=lambda reason: (
                max(reason[0], gap.start_ts) - min(reason[1], gap.end_ts),
                reason[0],
            ),
            default=None,
        )
        return (
            max_overlap_reason
            and max_overlap_reason[2].split(":")[0].strip(" ").encode().lower().decode()
            or None
        )

    state = causes.suggest_causes(archive.fork_state(), archive.events, HOLD_OUT_FROM)
    rows = state.read(causes.CAUSE_SUGGESTIONS).collect()
    assert Counter(tuple(row[:2]) for row in rows) == Counter(
        (gap.gap_id, get_expected_cause(gap))
        for gap in read_table(archive.folder, "gaps")
    )
    train_label_counts = Counter(
        row.cause for row in rows if row.cause and not row.held_out
    )
    assert {row.suggested_cause for row in rows} <= train_label_counts.keys()
    held_out_rows = [row for row in rows if row.cause and row.held_out]
    accuracy = mean(row.cause == row.suggested_cause for row in held_out_rows)
    baseline = mean(
        row.cause == train_label_counts.most_common(1)[0][0] for row in held_out_rows
    )
    assert accuracy >= baseline + 0.2
    assert tuple(state.read(MODEL_QUALITY).first()[2:]) == pytest.approx(
        (accuracy, baseline)
    )


def test_held_out_labels_do_not_leak_into_cause_model(spark, data_dir):
    sample = Archive(spark, str(data_dir / "sf0.001"))
    is_held_out = F.col("start_ts") >= times.timestamp_literal(HOLD_OUT_FROM)
    gaps_df = sample.gaps.filter(
        is_held_out | (F.col("end_ts") <= times.timestamp_literal(HOLD_OUT_FROM))
    )
    relabelled_df = sample.reasons.withColumn(
        "reason", F.when(is_held_out, "made-up cause").otherwise(F.col("reason"))
    )
    original_suggestions, relabelled_suggestions = [
        collect_row_counts(
            causes.suggest(gaps_df, reasons_df, sample.events, HOLD_OUT_FROM),
            "gap_id",
            "suggested_cause",
        )
        for reasons_df in (sample.reasons, relabelled_df)
    ]
    assert original_suggestions == relabelled_suggestions


def test_held_out_labels_and_future_events_do_not_leak_into_closure_model(
    spark, data_dir
):
    sample = Archive(spark, str(data_dir / "sf0.001"))
    is_held_out = F.col("start_ts") >= times.timestamp_literal(HOLD_OUT_FROM)
    gaps_df = sample.gaps.filter(
        is_held_out | (F.col("end_ts") <= times.timestamp_literal(HOLD_OUT_FROM))
    )
    # Synthetic future events: an ingest closing each held-out gap and a deletion spanning each remaining gap.
    kind = F.when(is_held_out, "ingest").otherwise("delete").alias("kind")
    future_events_df = gaps_df.select(
        "collection_id",
        "start_ts",
        "end_ts",
        kind,
        times.timestamp_literal(GAPS_STORED_AT).alias("received_at"),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        original_scores_df, perturbed_scores_df = [
            closure.score_gaps(
                gaps_df, sample.reasons, events_df, GAPS_STORED_AT, HOLD_OUT_FROM
            )
            for events_df in (sample.events, union_all(sample.events, future_events_df))
        ]
    assert collect_row_counts(
        original_scores_df, "gap_id", "closed"
    ) != collect_row_counts(perturbed_scores_df, "gap_id", "closed")
    assert collect_row_counts(
        original_scores_df, "gap_id", "score"
    ) == collect_row_counts(perturbed_scores_df, "gap_id", "score")


def test_rarest_of_sixty_causes_can_be_suggested(spark, store):
    examples = (
        [(f"cause {index}", 1) for index in range(59)] * 25
        + [("rarest", 3000)] * 24
        + [(None, 3000)]
    )
    starts = [
        make_timestamp("01-01") + timedelta(hours=hour) for hour in range(len(examples))
    ]
    rows = [
        (SEA, start, start + timedelta(seconds=duration), reason)
        for start, (reason, duration) in zip(starts, examples)
    ]
    seed_store(store, [row[:3] for row in rows], rows[:-1])
    state = causes.suggest_causes(
        store, GRANULE_EVENTS.empty(spark), make_timestamp("12-01")
    )
    assert (
        state.read(causes.CAUSE_SUGGESTIONS)
        .filter("cause IS NULL")
        .first()
        .suggested_cause
        == "rarest"
    )


@pytest.mark.parametrize(
    "hold_out_from, score, suggested",
    [
        (make_timestamp("01-01"), 0.5, None),
        (make_timestamp("02-01"), 0.0, "only cause"),
    ],
)
def test_models_handle_empty_or_single_class_training_data(
    spark, store, hold_out_from, score, suggested
):
    seed_store(
        store,
        [span("01-01", "01-02"), span("03-01", "03-02")],
        [(*span("01-01", "01-02"), "Only cause")],
    )
    events_df = GRANULE_EVENTS.empty(spark)
    scores_df = closure.predict_closure(
        store, events_df, make_timestamp("06-01"), hold_out_from
    ).read(closure.CLOSURE_SCORES)
    assert collect_row_counts(scores_df, "score") == Counter({(score,): 2})
    suggestions_df = causes.suggest_causes(store, events_df, hold_out_from).read(
        causes.CAUSE_SUGGESTIONS
    )
    assert collect_row_counts(suggestions_df, "suggested_cause") == Counter(
        {(suggested,): 2}
    )
