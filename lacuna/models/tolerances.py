"""Learn a per-collection gap length threshold that separates timing jitter from real outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.intervals import COLLECTION_KEY
from lacuna.operators.ordered import (
    partition_aggregate,
    with_window_columns,
    total,
    next_non_null,
)
from lacuna.plans.triage import get_closed_gaps


def compute_otsu_thresholds(gaps: DataFrame) -> DataFrame:
    """Find the threshold that best splits each collection's log gap lengths into two classes, using Otsu's method.

    Minimizing within-class variance is equivalent to maximizing between-class variance, which can be
    computed for every candidate threshold in one pass with running sums.
    """
    histogram = (
        get_closed_gaps(gaps)
        .groupBy("collection_id", "length_us")
        .agg(F.count("*").alias("_gaps"))
    )
    splits = with_window_columns(
        histogram.withColumn("_logs", F.expr("_gaps * ln(length_us)")),
        COLLECTION_KEY,
        ["length_us"],
        short_gaps=total("_gaps"),
        gap_count=partition_aggregate("sum", "_gaps"),
        _short_logs=total("_logs"),
        _all_logs=partition_aggregate("sum", "_logs"),
        threshold_us=next_non_null("length_us"),
    )
    mean_diff_sql = "(_all_logs - _short_logs) / (gap_count - short_gaps) - _short_logs / short_gaps"
    between_variance_sql = (
        f"pow({mean_diff_sql}, 2) * short_gaps * (gap_count - short_gaps)"
    )
    best_split = F.expr(
        f"max_by(struct(gap_count, threshold_us, short_gaps), struct({between_variance_sql}, threshold_us)) AS _best"
    )
    thresholds = (
        splits.filter("threshold_us IS NOT NULL")
        .groupBy("collection_id")
        .agg(best_split)
    )
    return thresholds.select("collection_id", "_best.*")
