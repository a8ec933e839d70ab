"""Planning and validation of backfills, which fetch a collection's existing granules from the catalog."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions import ids, times
from lacuna.functions.text import first_matching_rule
from lacuna.operators.intervals import clip, merge_and_count, union_all
from lacuna.sources import notifications
from lacuna.sources.catalog import (
    described_extents,
    listed_granules,
    with_bounds,
    with_collection,
)
from lacuna.sources.granules import IS_INGEST, LOG_ORDER
from lacuna.sources.registry import (
    NAME_AND_VERSION,
    get_extents,
    filter_by_collections,
    with_extent,
)

# Target granule count per time slice. The slice count is capped at the maximum number of concurrent fetches.
GRANULES_PER_SLICE = 20_000
MAX_SLICES = 8
# Refetching this much covered time is cheaper than making a separate request.
WINDOW_MERGE_DISTANCE = timedelta(days=7)


def _slice_width_us(slice_count: Column) -> Column:
    """Return the extent duration in microseconds divided by ``slice_count``, rounded half to even."""
    extent_us = times.micros_between("extent_start", "extent_end").cast("decimal(20)")
    return F.bround(extent_us / slice_count.cast("decimal(4)")).cast("long")


def plan_slices(catalog: DataFrame, as_of: datetime) -> DataFrame:
    """Split each catalog extent into equal slices based on granule count, ending open extents at ``as_of``."""
    is_open_ended = F.col("extent_end") == times.timestamp_literal(times.OPEN_END)
    target_slice_count = F.coalesce("granule_hits", F.lit(0)) / GRANULES_PER_SLICE
    slices = (
        described_extents(catalog)
        .withColumn(
            "extent_end",
            F.when(is_open_ended, times.timestamp_literal(as_of)).otherwise(
                F.col("extent_end")
            ),
        )
        .filter("extent_start < extent_end")
        .withColumn(
            "slice_count",
            F.bround(
                F.greatest(F.lit(1), F.least(target_slice_count, F.lit(MAX_SLICES)))
            ).cast("int"),
        )
        .withColumn("_width", _slice_width_us(F.col("slice_count")))
        .withColumn("slice_no", F.expr("explode(sequence(0, slice_count - 1))"))
    )
    next_start = times.add_micros("extent_start", F.expr("(slice_no + 1) * _width"))
    return slices.select(
        *NAME_AND_VERSION,
        "slice_no",
        "slice_count",
        times.add_micros("extent_start", F.expr("slice_no * _width")).alias(
            "slice_start"
        ),
        F.when(F.expr("slice_no + 1 < slice_count"), next_start)
        .otherwise(F.col("extent_end"))
        .alias("slice_end"),
    )


def count_granules_per_slice(
    collections: DataFrame,
    events: DataFrame,
    as_of: datetime,
    slice_count: int = MAX_SLICES,
) -> DataFrame:
    """Count the granules each backfill slice fetches, in total and excluding those in earlier slices."""
    extents = (
        get_extents(collections)
        .withColumn("end_ts", times.resolve_open_end("end_ts", as_of))
        .filter("start_ts < end_ts")
    )
    granule_offsets = with_extent(
        events.filter(f"{IS_INGEST} AND start_ts <= end_ts"), extents
    ).select(
        "collection_id",
        "event_id",
        times.micros_between("extent_start", "start_ts").alias("_from"),
        times.micros_between("extent_start", "end_ts").alias("_to"),
        times.micros_between("extent_start", "extent_end").alias("_length"),
        _slice_width_us(F.lit(slice_count)).alias("_width"),
    )
    boundaries = [
        *(f"{slice_no} * _width" for slice_no in range(slice_count)),
        "_length",
    ]
    # Encode the slices each granule overlaps as a bitmask, so granules can be aggregated before the explode.
    bit_exprs = [
        f"IF(_to >= {boundaries[bit]} AND _from <= {boundaries[bit + 1]}, {1 << bit}L, 0)"
        for bit in range(slice_count)
    ]
    bitmask_counts = granule_offsets.groupBy(
        "collection_id", F.expr(f"{' + '.join(bit_exprs)} AS _slices")
    ).agg(F.count_distinct("event_id").alias("_events"))
    explode_slices_sql = f"explode(sequence(0, {slice_count - 1})) AS slice_no"
    slices = union_all(bitmask_counts, extents.select("collection_id")).selectExpr(
        "*", explode_slices_sql
    )
    return slices.groupBy("collection_id", "slice_no").agg(
        F.expr("sum(IF(getbit(_slices, slice_no) = 1, _events, 0)) AS fetched"),
        F.expr(
            "sum(IF((_slices & -_slices) = shiftleft(1L, slice_no), _events, 0)) AS first_fetched"
        ),
    )


def plan_backfill_windows(
    gaps: DataFrame, as_of: datetime, merge_distance: timedelta = WINDOW_MERGE_DISTANCE
) -> DataFrame:
    """Return catalog query windows for backfilling ``gaps``, merging gaps within ``merge_distance``."""
    merge_distance_us = merge_distance // timedelta(microseconds=1)
    padded_gaps = clip(gaps, end=times.timestamp_literal(as_of)).withColumn(
        "end_ts", times.add_micros("end_ts", merge_distance_us)
    )
    return merge_and_count(padded_gaps, "gap_count").select(
        "collection_id",
        F.col("start_ts").alias("window_start"),
        times.add_micros("end_ts", -merge_distance_us).alias("window_end"),
        "gap_count",
    )


def get_latest_catalog_granules(pages: DataFrame) -> DataFrame:
    """Deduplicate listed granules, keeping the time bounds of each granule's latest entry."""
    latest_entry = F.max(
        F.struct("fetched_at", "page_id", "entry_no", "time_start", "time_end")
    ).alias("_newest")
    entries = listed_granules(pages).filter("granule_id IS NOT NULL")
    granules = entries.groupBy(*NAME_AND_VERSION, "granule_id").agg(
        latest_entry, F.count("*").alias("times_listed")
    )
    parsed_granules = with_bounds(
        granules.select("*", "_newest.time_start", "_newest.time_end")
    )
    return parsed_granules.select(
        *NAME_AND_VERSION, "granule_id", "start_ts", "end_ts", "times_listed"
    )


def reconcile_granule_counts(catalog: DataFrame, pages: DataFrame) -> DataFrame:
    """Compare each collection's granule count in the catalog with the number actually fetched."""
    fetched_counts = (
        listed_granules(pages)
        .groupBy(*NAME_AND_VERSION)
        .agg(
            F.expr("count_if(entry_no <= 1) AS page_count"),
            F.expr("count_if(bad_page) AS bad_pages"),
            F.expr("count_if(entry_no > 0) AS fetched"),
            F.count_distinct("granule_id").alias("distinct_granules"),
        )
    )
    expected_counts = catalog.selectExpr(*NAME_AND_VERSION, "granule_hits AS expected")
    status = first_matching_rule(
        unknown="expected IS NULL",
        complete="distinct_granules = expected",
        not_started="page_count = 0",
        short="distinct_granules < expected",
        excess="true",
    )
    return (
        expected_counts.join(fetched_counts, list(NAME_AND_VERSION), "full")
        .fillna(0, fetched_counts.columns)
        .withColumn("status", status)
    )


def with_ingest_messages(granules: DataFrame) -> DataFrame:
    """Add an ingest message for each listed granule, built from its raw field values."""
    message_fields = granules.withColumns(
        {
            "message_id": F.coalesce("granule_id", F.lit("")),
            "raw_collection_id": ids.raw_collection_id(*NAME_AND_VERSION),
            "beginning": F.coalesce("time_start", F.lit("")),
            "ending": F.coalesce("time_end", F.lit("")),
        }
    )
    payload = notifications.build_granule_payload(
        "raw_collection_id", "beginning", "ending"
    )
    return message_fields.filter("entry_no > 0").withColumn(
        "body", notifications.wrap_in_envelope(payload)
    )


def find_unannounced_granules(
    pages: DataFrame, events: DataFrame, collections: DataFrame
) -> DataFrame:
    """Find listed granules of registered collections that have no events or whose latest event is a delete."""
    granule_key = ["collection_id", "granule_id"]
    registered_pages = filter_by_collections(with_collection(pages), collections)
    catalog_granules = listed_granules(registered_pages).selectExpr(
        *granule_key, "true AS _listed"
    )
    granule_events = events.select(
        *granule_key, F.struct(*LOG_ORDER, "kind").alias("_event")
    )
    return (
        union_all(catalog_granules, granule_events)
        .filter("granule_id IS NOT NULL")
        .groupBy(*granule_key)
        .agg(F.max("_listed").alias("_listed"), F.max("_event")["kind"].alias("kind"))
        .filter("_listed AND kind IS DISTINCT FROM 'ingest'")
        .selectExpr(
            *granule_key, "IF(kind IS NULL, 'never_seen', 'deleted') AS finding"
        )
    )
