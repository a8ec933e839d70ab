"""Entry points that train and apply each model on the archive tables in a folder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lacuna.models import causes, closure, tolerances
from lacuna.sources.archive import GAPS_STORED_AT, Archive

HOLD_OUT_FROM = datetime(2024, 1, 1)


def suggest_tolerances(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the minimum gap length that indicates a real outage for each collection."""
    return tolerances.compute_otsu_thresholds(Archive(spark, folder).gaps)


def predict_gap_closure(
    spark: SparkSession,
    folder: str,
    stored_at: datetime = GAPS_STORED_AT,
    hold_out_from: datetime = HOLD_OUT_FROM,
) -> DataFrame:
    """Predict the probability that late-arriving granules will close each stored gap."""
    archive = Archive(spark, folder)
    state = closure.predict_closure(
        archive.fork_state(), archive.events, stored_at, hold_out_from
    )
    return state.read(closure.CLOSURE_SCORES)


def suggest_gap_reasons(
    spark: SparkSession, folder: str, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Suggest a likely cause for each stored gap."""
    archive = Archive(spark, folder)
    return causes.suggest_causes(
        archive.fork_state(), archive.events, hold_out_from
    ).read(causes.CAUSE_SUGGESTIONS)
