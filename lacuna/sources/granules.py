"""Granule records and their temporal coverage.

A granule's bounds are inclusive. Its *coverage interval* is the half-open interval from its start
to the next whole second after its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.functions.text import first_matching_rule

IS_INGEST = "kind = 'ingest'"
IS_DELETE = "kind = 'delete'"
LOG_ORDER = ("received_at", "event_id")


def has_valid_coverage() -> Column:
    """Check that a granule has both bounds and a non-empty coverage interval."""
    return F.expr("start_ts < end_ts") | (F.col("start_ts") < times.cover_end("end_ts"))


def coverage_error() -> Column:
    """Return a granule's validation error (``bad_time``, ``reversed`` or ``empty``), or null if it is valid."""
    is_reversed = F.col("start_ts") > times.cover_end("end_ts")
    return first_matching_rule(
        bad_time="start_ts IS NULL OR end_ts IS NULL",
        reversed=is_reversed,
        empty=~has_valid_coverage(),
    )


def to_coverage_intervals(granules: DataFrame) -> DataFrame:
    """Return the valid granules, with their coverage interval in ``start_ts`` and ``end_ts``."""
    return granules.filter(has_valid_coverage()).withColumn(
        "end_ts", times.cover_end("end_ts")
    )


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``event_id``, ``collection_id`` and the given columns, and drop duplicate rows."""
    return events.select("event_id", "collection_id", *columns).distinct()


def get_latest_events(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest event for each granule, with any ``aggregates`` computed over all its events.

    Each event with a null granule id is treated as a separate granule.
    """
    latest_event = F.max(F.struct(*LOG_ORDER, "kind", "start_ts", "end_ts")).alias(
        "_last"
    )
    granule_key = [
        "collection_id",
        "granule_id",
        F.expr("IF(granule_id IS NULL, event_id, 0)").alias("_anonymous"),
    ]
    # Spark uses sort-based aggregation here, so a leading hash key avoids most string comparisons.
    grouped = events.groupBy(F.xxhash64(*granule_key).alias("_hash"), *granule_key)
    return (
        grouped.agg(latest_event, *aggregates)
        .select("*", "_last.*")
        .drop("_last", "_hash", "_anonymous")
    )


def get_live_coverage(events: DataFrame) -> DataFrame:
    """Return the coverage intervals of the granules currently in the archive."""
    return to_coverage_intervals(get_latest_events(events).filter(IS_INGEST))
