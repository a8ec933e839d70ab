"""Find group members with similar interval sets using a Jaccard similarity join over time.

Only overlapping intervals are paired, and only for members whose total durations are close enough to
meet the threshold. That would still pair all members when the whole group shares one interval, so
prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) defers high-density intervals, as long as they
could not meet the threshold on their own. Deferred intervals are then counted only for the candidate
pairs generated by the other intervals, which keeps the result exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.operators.intervals import BOUND_COLUMNS, clip, as_layer
from lacuna.operators.ordered import partition_aggregate, with_window_columns, total
from lacuna.operators.overlaps import count_overlaps, join_disjoint, join_overlapping
from lacuna.storage.scratch import materialize

# An interval with more overlaps than this is worth deferring until after candidate generation.
DENSITY_THRESHOLD = 64

_PAIR_KEY = ["smaller", "larger"]


def find_similar_members(
    intervals: DataFrame,
    member_col: str,
    keys: Sequence[str],
    min_similarity: Fraction,
    density_threshold: int = DENSITY_THRESHOLD,
) -> DataFrame:
    """Return each key's (``smaller``, ``larger``) member pairs with ``shared_us / either_us >= min_similarity``.

    Each member must belong to a single key and have disjoint intervals.
    """
    # Express the Jaccard threshold as the minimum ratio of a pair's overlap to its summed durations.
    min_overlap_ratio = min_similarity / (1 + min_similarity)

    def meets_threshold_sql(shared_us: str, summed_us: str) -> str:
        return f"CAST({shared_us} AS decimal(20)) * {min_overlap_ratio.denominator} >= ({summed_us}) * {min_overlap_ratio.numerator}BD"

    interval_stats = _with_totals(
        intervals.selectExpr(*keys, f"{member_col} AS _member", *BOUND_COLUMNS), keys
    )
    deferred_expr = f"_crowd > {density_threshold} AND NOT {meets_threshold_sql('_crowded_us', '2 * _total_us')} AS _held_back"
    interval_stats = materialize(
        interval_stats.filter("_crowd > 1").selectExpr("*", deferred_expr)
    )

    pairs = _compute_overlap_duration(
        interval_stats.filter("NOT _held_back"), interval_stats, keys, min_similarity
    )
    if not (deferred := interval_stats.filter("_held_back")).isEmpty():
        deferred_durations = deferred.groupBy(F.col("_member").alias("smaller")).agg(
            F.max("_crowded_us").alias("_rest_us")
        )
        candidate_pairs = pairs.join(deferred_durations, "smaller", "left").filter(
            meets_threshold_sql("shared_us + coalesce(_rest_us, 0)", "_summed_us")
        )
        pairs = _add_remaining_overlap(
            materialize(candidate_pairs), deferred, interval_stats
        )
    similar_pairs = pairs.filter(meets_threshold_sql("shared_us", "_summed_us"))
    return similar_pairs.selectExpr(
        *_PAIR_KEY, "shared_us", "_summed_us - shared_us AS either_us"
    )


def _with_totals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each interval's overlap count ``_crowd`` and its member's total and cumulative duration, densest first."""
    with_counts = count_overlaps(
        intervals, as_layer(intervals, "_crowd", keys=keys), keys
    )
    return with_window_columns(
        with_counts.withColumns(
            {"_us": times.duration_us(), "_rarity": -F.col("_crowd")}
        ),
        [*keys, "_member"],
        ["_rarity", "start_ts"],
        _crowded_us=total("_us"),
        _total_us=partition_aggregate("sum", "_us"),
    )


def _compute_overlap_duration(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], min_similarity: Fraction
) -> DataFrame:
    """Sum the overlap of each member's ``probes`` with each member of larger but comparable total duration.

    A similar member's total is at most ``1 / min_similarity`` times as large, so its bit length is part of the join key.
    """
    columns = [*keys, "_member", "_total_us", *BOUND_COLUMNS]
    bit_length_expr = "length(bin(_total_us))"
    bands = ", ".join(
        f"{bit_length_expr} + {offset}"
        for offset in range((math.ceil(1 / min_similarity) - 1).bit_length() + 1)
    )
    banded_probes = probes.selectExpr(*columns, f"explode(array({bands})) AS _band")
    banded_targets = targets.selectExpr(*columns, f"{bit_length_expr} AS _band")
    overlaps = join_overlapping(
        banded_probes, banded_targets, "other", [*keys, "_band"]
    ).filter("(_total_us, _member) < (other._total_us, other._member)")
    return (
        clip(overlaps, "other.start_ts", "other.end_ts")
        .groupBy(
            F.col("_member").alias("smaller"), F.col("other._member").alias("larger")
        )
        .agg(
            F.sum(times.duration_us()).alias("shared_us"),
            F.expr("max(_total_us + other._total_us) AS _summed_us"),
        )
    )


def _add_remaining_overlap(
    pairs: DataFrame, deferred: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add the overlap between the smaller member's ``deferred`` intervals and the larger member to ``shared_us``."""
    probes = pairs.select(*_PAIR_KEY).join(
        deferred.selectExpr("_member AS smaller", *BOUND_COLUMNS), "smaller"
    )
    overlaps = join_disjoint(
        probes,
        targets.selectExpr("_member AS larger", *BOUND_COLUMNS),
        "other",
        ["larger"],
    )
    remaining_overlap = (
        clip(overlaps, "other.start_ts", "other.end_ts")
        .groupBy(*_PAIR_KEY)
        .agg(F.sum(times.duration_us()).alias("_us"))
    )
    return pairs.join(remaining_overlap, _PAIR_KEY, "left").withColumn(
        "shared_us", F.expr("shared_us + coalesce(_us, 0)")
    )
