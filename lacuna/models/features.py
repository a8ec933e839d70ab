"""Feature engineering for the gap models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import ids, times
from lacuna.operators.intervals import BOUND_COLUMNS, COLLECTION_KEY, as_layer
from lacuna.operators.lookup import lookup
from lacuna.operators.overlaps import count_overlaps
from lacuna.plans.granules import infer_cadence
from lacuna.sources.granules import IS_DELETE, IS_INGEST, to_coverage_intervals

GAP_FEATURES = (
    "length_seconds",
    "length_in_granules",
    "is_open",
    "platform_gaps",
    "ingests_inside",
    "deletes_inside",
)

_NO_CADENCE = -1.0


def with_features(gaps: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``GAP_FEATURES``: length in seconds and granules, an open-ended flag, and overlapping gap and event counts.

    No feature is a date or an id, so they generalize to future gaps and new collections.
    """
    event_flags = f"{IS_INGEST} AS ingests_inside", f"{IS_DELETE} AS deletes_inside"
    event_intervals = to_coverage_intervals(events).selectExpr(
        *COLLECTION_KEY, *BOUND_COLUMNS, *event_flags
    )
    gaps_with_platform = gaps.withColumn("platform", ids.platform_of("collection_id"))
    outages = as_layer(
        gaps_with_platform.filter(~times.is_open_ended()),
        "platform_gaps",
        keys=["platform"],
    )
    with_counts = count_overlaps(
        count_overlaps(gaps_with_platform, event_intervals), outages, ["platform"]
    )
    length_seconds = times.duration_us() / times.SECOND_US
    return lookup(
        with_counts,
        infer_cadence(events).select("collection_id", "cadence_seconds"),
        COLLECTION_KEY,
        "left",
    ).withColumns(
        {
            "length_seconds": length_seconds,
            "length_in_granules": F.coalesce(
                F.round(length_seconds / F.col("cadence_seconds"), 1),
                F.lit(_NO_CADENCE),
            ),
            "is_open": times.is_open_ended(),
        }
    )
