"""Gap triage: latest gaps, longest gaps and the effect of tolerance thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.operators.intervals import BOUND_COLUMNS
from lacuna.operators.overlaps import flag_overlaps
from lacuna.operators.quantiles import approx_quantiles

CANDIDATE_TOLERANCES = (0, 1, 5, 60, 3600, 86400)


def get_closed_gaps(gaps: DataFrame) -> DataFrame:
    """Filter out open-ended gaps and add ``length_us``."""
    return gaps.filter(~times.is_open_ended()).withColumn(
        "length_us", times.duration_us()
    )


def get_latest_gaps(
    collections: DataFrame, gaps: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each collection's latest gap. For an open-ended gap, ``length_us`` is the collection's lag."""
    # Gaps are disjoint, so the maximum start and maximum end belong to the same gap.
    latest = gaps.groupBy("collection_id").agg(
        F.max("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    )
    resolved = collections.join(latest, "collection_id", "left").select(
        "collection_id",
        "start_ts",
        times.resolve_open_end("end_ts", as_of).alias("end_ts"),
        times.is_open_ended().eqNullSafe(True).alias("is_open"),
    )
    return resolved.withColumn("length_us", times.duration_us())


def longest(gaps: DataFrame, reasons: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` longest closed gaps per collection, with a ``has_reason`` flag."""
    # Spark also applies the rank limit before the shuffle, so no task receives all of a collection's gaps.
    rank = F.row_number().over(
        Window.partitionBy("collection_id").orderBy(F.desc("length_us"), "start_ts")
    )
    ranked = (
        get_closed_gaps(gaps)
        .withColumn("gap_rank", rank)
        .filter(F.col("gap_rank") <= top_n)
    )
    top_gaps = ranked.select(
        "collection_id", "gap_rank", "gap_id", *BOUND_COLUMNS, "length_us"
    )
    return flag_overlaps(top_gaps, reasons, "has_reason")


def evaluate_tolerances(
    collections: DataFrame,
    gaps: DataFrame,
    candidates: Sequence[int] = CANDIDATE_TOLERANCES,
) -> DataFrame:
    """Count kept and hidden gaps and sum the hidden duration, per collection and candidate tolerance."""
    tolerance = F.explode(F.lit(list(candidates))).alias("tolerance_seconds")
    durations = gaps.select("collection_id", times.duration_us().alias("_us")).select(
        "*", tolerance
    )
    below_tolerance = f"_us < tolerance_seconds * {times.SECOND_US}L"
    metrics = durations.groupBy("collection_id", "tolerance_seconds").agg(
        F.expr(f"count_if(NOT {below_tolerance}) AS kept_gaps"),
        F.expr(f"count_if({below_tolerance}) AS hidden_gaps"),
        F.expr(f"sum(IF({below_tolerance}, _us, 0)) AS hidden_us"),
    )
    all_pairs = collections.select("collection_id", tolerance)
    return all_pairs.join(
        metrics, ["collection_id", "tolerance_seconds"], "left"
    ).fillna(0)


def compute_length_quantiles(gaps: DataFrame) -> DataFrame:
    """Compute approximate duration quantiles of closed gaps, per collection and for the whole archive."""
    grain_expr = "stack(2, 'collection', collection_id, 'archive', '') AS (grain, _id)"
    durations = (
        get_closed_gaps(gaps)
        .selectExpr("length_us", grain_expr)
        .withColumnRenamed("_id", "collection_id")
    )
    return approx_quantiles(
        durations, ["grain", "collection_id"], "length_us", "gap_count"
    )
