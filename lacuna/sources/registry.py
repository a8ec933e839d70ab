"""Views of the collection registry and the tolerance table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import ids, times
from lacuna.operators.intervals import COLLECTION_KEY, clip
from lacuna.operators.lookup import flag_key_exists, lookup

NAME_AND_VERSION = ("short_name", "version_id")


def get_extents(collections: DataFrame) -> DataFrame:
    """Return each collection's temporal extent as an interval, replacing a null end with ``OPEN_END``."""
    end = F.coalesce("temporal_extent_end", times.timestamp_literal(times.OPEN_END))
    return collections.select(
        "collection_id",
        F.col("temporal_extent_start").alias("start_ts"),
        end.alias("end_ts"),
    )


def get_monitored_intervals(collections: DataFrame, as_of: datetime) -> DataFrame:
    """Clip each extent at ``as_of`` to get the interval in which data is expected."""
    return clip(get_extents(collections), end=times.timestamp_literal(as_of))


def with_extent(df: DataFrame, extents: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``extent_start`` and ``extent_end`` from ``extents``, which must have one interval per collection."""
    renamed = extents.selectExpr(
        "collection_id", "start_ts AS extent_start", "end_ts AS extent_end"
    )
    return lookup(df, renamed, COLLECTION_KEY, how)


def clip_to_extents(intervals: DataFrame, extents: DataFrame) -> DataFrame:
    """Clip ``intervals`` to their collection's extent. ``extents`` must have one interval per collection."""
    return clip(with_extent(intervals, extents), "extent_start", "extent_end").select(
        *intervals.columns
    )


def flag_registered(df: DataFrame, collections: DataFrame) -> DataFrame:
    """Add a ``registered`` flag indicating whether the row's collection is in ``collections``."""
    return flag_key_exists(df, collections, COLLECTION_KEY, "registered")


def filter_by_collections(df: DataFrame, collections: DataFrame) -> DataFrame:
    """Keep rows whose collection is in ``collections``, which must be unique by ``collection_id``."""
    return lookup(df, collections.select("collection_id"), COLLECTION_KEY, "left_semi")


def with_name_and_version(df: DataFrame) -> DataFrame:
    """Add ``short_name`` and ``version_id`` parsed from ``collection_id``."""
    return df.withColumns(
        {
            "short_name": ids.short_name_of("collection_id"),
            "version_id": ids.version_of("collection_id"),
        }
    )


def with_tolerance(df: DataFrame, tolerances: DataFrame) -> DataFrame:
    """Add ``tolerance`` in seconds by exact match on short name and version, defaulting to 0."""
    renamed = tolerances.selectExpr(
        "shortname AS short_name", "versionid AS version_id", "granulegap AS tolerance"
    )
    return lookup(df, renamed, NAME_AND_VERSION, "left").fillna({"tolerance": 0})
