"""Predict which gaps late-arriving granules will close, so that operators can prioritize the rest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.models.features import GAP_FEATURES, with_features
from lacuna.models.forest import MODEL_QUALITY, with_class_probabilities
from lacuna.operators.intervals import subtract
from lacuna.operators.ordered import with_window_columns, total
from lacuna.operators.overlaps import flag_overlaps
from lacuna.schemas import GAPS, REASONS, Table
from lacuna.sources.granules import IS_INGEST, to_coverage_intervals
from lacuna.storage.scratch import materialize
from lacuna.storage.state import Change, Snapshot, StateStore, replace, upsert

CLOSURE_SCORES = Table(
    "closure_scores",
    "gap_id bigint, closed boolean, held_out boolean, score double",
    ("gap_id",),
)


def score_gaps(
    gaps: DataFrame,
    reasons: DataFrame,
    events: DataFrame,
    stored_at: datetime,
    hold_out_from: datetime,
) -> DataFrame:
    """Return each gap's closure probability as of ``stored_at``, and whether it later ``closed``.

    Gaps that start at or after ``hold_out_from`` are marked ``held_out`` and excluded from training.
    """
    before_cutoff = F.col("received_at") < times.timestamp_literal(stored_at)
    late_coverage = to_coverage_intervals(
        events.filter(IS_INGEST).filter(~before_cutoff)
    )
    remaining_gaps = (
        subtract(gaps, late_coverage)
        .selectExpr("base.gap_id", "false AS closed")
        .distinct()
    )
    examples = materialize(
        flag_overlaps(
            with_features(gaps, events.filter(before_cutoff)), reasons, "has_reason"
        )
        .join(remaining_gaps, "gap_id", "left")
        .fillna({"closed": True})
        .withColumn(
            "held_out", F.col("start_ts") >= times.timestamp_literal(hold_out_from)
        )
        .withColumn("label", F.expr("IF(held_out, NULL, int(closed))"))
    )
    scored = with_class_probabilities(
        examples, [*GAP_FEATURES, "has_reason"], class_count=2
    )
    return scored.selectExpr("gap_id", "closed", "held_out", "chances[1] AS score")


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC on held-out gaps. The result is null unless both classes are present."""
    counts_by_score = (
        scores.filter("held_out")
        .groupBy("held_out", "score")
        .agg(
            F.expr("double(count_if(closed)) AS _closed"),
            F.expr("double(count_if(NOT closed)) AS _open"),
        )
    )
    auc_sql = "try_divide(sum(_closed * (_open_so_far - _open / 2)), sum(_closed) * sum(_open))"
    cumulative_counts = with_window_columns(
        counts_by_score, ["held_out"], ["score"], _open_so_far=total("_open")
    )
    return cumulative_counts.selectExpr(
        "'gap_closure' AS model",
        "'area_under_roc' AS metric",
        f"{auc_sql} AS held_out",
        "0.5D AS baseline",
    )


def predict_closure(
    store: StateStore, events: DataFrame, stored_at: datetime, hold_out_from: datetime
) -> Snapshot:
    """Score the stored gaps, and save the scores with their holdout ROC AUC."""

    def build_changes(state: Snapshot) -> list[Change]:
        scores = materialize(
            score_gaps(
                state.read(GAPS), state.read(REASONS), events, stored_at, hold_out_from
            )
        )
        return [
            replace(CLOSURE_SCORES, scores),
            upsert(MODEL_QUALITY, evaluate_holdout(scores)),
        ]

    return store.update(build_changes)
