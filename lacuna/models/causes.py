"""Suggest a cause for every gap, using a model trained on the gaps that operators have explained.

Reasons are free text, so the number of causes is unbounded. A random forest is used only to group similar
gaps into leaves. Predictions come from a table of counts with one row per leaf and cause.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.functions.text import cause_of
from lacuna.models.features import GAP_FEATURES, with_features
from lacuna.models.forest import MODEL_QUALITY, with_leaf_indices
from lacuna.operators.intervals import overlay
from lacuna.operators.lookup import lookup
from lacuna.operators.ordered import with_window_columns, total
from lacuna.schemas import GAPS, REASONS, Table
from lacuna.storage.scratch import materialize
from lacuna.storage.state import Change, Snapshot, StateStore, replace, upsert

CAUSE_SUGGESTIONS = Table(
    "cause_suggestions",
    "gap_id bigint, cause string, held_out boolean, suggested_cause string",
    ("gap_id",),
)

# Number of class labels used to choose tree splits. Causes are assigned round-robin, most frequent first.
_SPLIT_GROUPS = 64


def get_recorded_causes(gaps: DataFrame, reasons: DataFrame) -> DataFrame:
    """Return each explained gap's ``cause``, from the reason with the longest overlap. Empty causes become null."""
    primary_reason = F.min_by("mark.reason", F.struct(-times.duration_us(), "start_ts"))
    explained = overlay(gaps, reasons).filter("mark IS NOT NULL")
    return explained.groupBy("base.gap_id").agg(
        F.nullif(cause_of(primary_reason), F.lit("")).alias("cause")
    )


def suggest(
    gaps: DataFrame, reasons: DataFrame, events: DataFrame, hold_out_from: datetime
) -> DataFrame:
    """Return each gap's recorded ``cause``, its ``suggested_cause`` and the majority-class baseline ``usual_cause``.

    Gaps that start at or after ``hold_out_from`` are marked ``held_out`` and excluded from training.
    """
    examples = materialize(
        with_features(gaps, events)
        .join(get_recorded_causes(gaps, reasons), "gap_id", "left")
        .withColumn(
            "held_out", F.col("start_ts") >= times.timestamp_literal(hold_out_from)
        )
        .withColumn("taught", F.expr("IF(held_out, NULL, cause)"))
    )
    negated_counts = (
        examples.dropna(subset="taught")
        .groupBy("held_out", "taught")
        .agg(F.expr("-count(*) AS _rarity"))
    )
    ranked = materialize(
        with_window_columns(
            negated_counts, ["held_out"], ["_rarity", "taught"], _rank=total("1")
        )
    )
    baseline_cause = F.lit(
        (top_row := ranked.filter("_rank = 1").first()) and top_row.taught
    ).cast("string")
    cause_labels = ranked.selectExpr(
        "taught", f"(_rank - 1) % {_SPLIT_GROUPS} AS label"
    )
    with_leaves = materialize(
        with_leaf_indices(
            lookup(examples, cause_labels, ["taught"], "left"),
            GAP_FEATURES,
            _SPLIT_GROUPS,
        )
    )
    suggestions = lookup(
        with_leaves,
        materialize(_predict_causes_from_leaves(with_leaves)),
        ["leaves"],
        "left",
    )
    return suggestions.select(
        "gap_id",
        "cause",
        "held_out",
        "suggested_cause",
        baseline_cause.alias("usual_cause"),
    )


def _predict_causes_from_leaves(examples: DataFrame) -> DataFrame:
    """For each combination of ``leaves``, predict the cause with the highest sum of per-leaf relative frequencies.

    Only each leaf's most frequent cause is a candidate, so the cost per gap does not grow with the number of causes.
    """
    leaf_keys = ["tree", "leaf"]
    explode_leaves_sql = "posexplode(leaves) AS (tree, leaf)"
    counts = (
        examples.dropna(subset="taught")
        .selectExpr("taught", explode_leaves_sql)
        .groupBy(*leaf_keys, "taught")
        .count()
    )
    counts = materialize(counts)
    top_cause = F.expr("min_by(taught, (-count, taught)) AS top")
    leaf_stats = counts.groupBy(*leaf_keys).agg(
        F.sum("count").alias("cases"), top_cause
    )
    with_stats = lookup(
        examples.select("leaves").distinct().selectExpr("leaves", explode_leaves_sql),
        leaf_stats,
        leaf_keys,
    )
    candidates = with_stats.withColumn(
        "nominees", F.collect_set("top").over(Window.partitionBy("leaves"))
    )
    candidate_counts = lookup(
        candidates.withColumn("taught", F.explode("nominees")),
        counts,
        [*leaf_keys, "taught"],
    )
    scores = candidate_counts.groupBy("leaves", "taught").agg(
        F.expr("sum(CAST(count / cases AS decimal(10, 9))) AS share")
    )
    return scores.groupBy("leaves").agg(
        F.expr("min_by(taught, (-share, taught)) AS suggested_cause")
    )


def evaluate_holdout(suggestions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and the majority-class baseline on held-out gaps with a recorded cause."""
    return suggestions.filter("held_out AND cause IS NOT NULL").selectExpr(
        "'gap_cause' AS model",
        "'accuracy' AS metric",
        "avg(int(cause <=> suggested_cause)) AS held_out",
        "avg(int(cause <=> usual_cause)) AS baseline",
    )


def suggest_causes(
    store: StateStore, events: DataFrame, hold_out_from: datetime
) -> Snapshot:
    """Suggest causes for the stored gaps, and save the suggestions with their holdout accuracy."""

    def build_changes(state: Snapshot) -> list[Change]:
        suggestions = materialize(
            suggest(state.read(GAPS), state.read(REASONS), events, hold_out_from)
        )
        return [
            replace(CAUSE_SUGGESTIONS, suggestions),
            upsert(MODEL_QUALITY, evaluate_holdout(suggestions)),
        ]

    return store.update(build_changes)
