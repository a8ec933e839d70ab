"""Set operations on half-open intervals.

An interval set is a DataFrame with key columns and non-empty ``[start_ts, end_ts)``. It is
*disjoint* if the intervals of a key do not overlap, and *maximal* if they are not adjacent either.

Each operator sorts its input once and runs a sweep line using window functions. None builds pairs
or time bins, so the cost of an interval is independent of its duration.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.operators.flatten import flatten_partitions
from lacuna.operators.ordered import (
    preceding_max,
    last_non_null,
    partition_aggregate,
    with_window_columns,
    with_window_columns_unmaterialized,
    total,
    next_non_null,
)
from lacuna.operators.shards import plan_shard_boundaries
from lacuna.storage.scratch import materialize_if_expensive
from lacuna.storage.sizes import is_small

COLLECTION_KEY = ("collection_id",)
BOUND_COLUMNS = ("start_ts", "end_ts")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def select_bounds(
    intervals: DataFrame, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Select only the key and bound columns."""
    return intervals.selectExpr(*keys, *BOUND_COLUMNS)


def non_key_struct_sql(
    intervals: DataFrame, keys: Sequence[str], struct_col: str
) -> str:
    """Return a SQL expression that packs all non-key columns into ``struct_col``."""
    return f"struct({', '.join(column for column in intervals.columns if column not in keys)}) AS {struct_col}"


def as_layer(
    intervals: DataFrame,
    layer_col: str,
    value: str = "true",
    keys: Sequence[str] = COLLECTION_KEY,
) -> DataFrame:
    """Tag an interval set with ``layer_col`` so that it can be unioned with other layers."""
    return intervals.selectExpr(*keys, *BOUND_COLUMNS, f"{value} AS {layer_col}")


def get_layer_columns(layers: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the columns that identify which layer a row belongs to."""
    return [
        column for column in layers.columns if column not in (*keys, *BOUND_COLUMNS)
    ]


def merge_within_partitions(
    intervals: DataFrame, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Merge the intervals of a large input within each partition, preserving coverage with fewer rows to shuffle."""
    return (
        select_bounds(intervals, keys)
        if is_small(intervals)
        else flatten_partitions(intervals, keys)
    )


def explode_endpoints(intervals: DataFrame) -> DataFrame:
    """Emit one row per endpoint, with its timestamp in ``_at`` and ``_side`` 1 for a start or -1 for an end."""
    endpoints = intervals.selectExpr("*", "explode(array(1, -1)) AS _side")
    return endpoints.selectExpr("*", "IF(_side = 1, start_ts, end_ts) AS _at")


def clip(
    intervals: DataFrame, start: Column | str = "start_ts", end: Column | str = "end_ts"
) -> DataFrame:
    """Clip intervals to ``[start, end)`` and drop those that become empty."""
    clipped = intervals.withColumns(
        {"start_ts": F.greatest("start_ts", start), "end_ts": F.least("end_ts", end)}
    )
    return clipped.filter("start_ts < end_ts")


def split_by_calendar(intervals: DataFrame, unit: str, period_col: str) -> DataFrame:
    """Split intervals by ``day``, ``month`` or ``year``, with each period's start date in ``period_col``."""
    step = F.expr(f"INTERVAL 1 {unit}")
    first_period = times.period_start("start_ts", unit).cast("timestamp_ntz")
    last_period = times.period_start(times.add_micros("end_ts", -1), unit).cast(
        "timestamp_ntz"
    )
    periods = intervals.withColumn(
        period_col, F.explode(F.sequence(first_period, last_period, step))
    )
    return clip(periods, period_col, F.col(period_col) + step).withColumn(
        period_col, F.col(period_col).cast("date")
    )


def merge(intervals: DataFrame, keys: Sequence[str] = COLLECTION_KEY) -> DataFrame:
    """Merge overlapping and adjacent intervals into maximal intervals."""
    return _sweep_by_shard(
        merge_within_partitions(intervals, keys), keys, _merge_groups
    )


def merge_and_count(
    intervals: DataFrame, count_col: str, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Merge like :func:`merge`, adding the number of input rows per merged interval as ``count_col``."""
    windowed = with_window_columns(
        select_bounds(intervals, keys),
        keys,
        ["start_ts"],
        _reach=preceding_max("end_ts"),
        _nth=total("1"),
        _last_end=partition_aggregate("max", "end_ts"),
        _rows=partition_aggregate("sum", "1"),
    )
    # The first row of a merged interval carries the end of the previous one; the last uses the per-key aggregates.
    start_rows = materialize_if_expensive(
        windowed.filter("_reach IS NULL OR _reach < start_ts")
    )
    with_ends = with_window_columns_unmaterialized(
        start_rows,
        keys,
        ["start_ts"],
        _end=next_non_null("_reach"),
        _next=next_non_null("_nth"),
    )
    return with_ends.selectExpr(
        *keys,
        "start_ts",
        "coalesce(_end, _last_end) AS end_ts",
        f"coalesce(_next, _rows + 1) - _nth AS {count_col}",
    )


def classify(
    layers: DataFrame,
    label: Column,
    label_col: str,
    keys: Sequence[str] = COLLECTION_KEY,
) -> DataFrame:
    """Return the maximal intervals over which ``label`` is constant and non-null, with its value in ``label_col``.

    ``label`` references the layers by column name; each is true wherever that layer has coverage.
    The label must be null for time outside all layers.
    """
    layer_cols = get_layer_columns(layers, keys)

    def sweep(segments: DataFrame, group: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*group).orderBy("_at")
        active_flags = {
            layer_col: F.expr(f"sum(IF({layer_col}, _side, 0))").over(window) > 0
            for layer_col in layer_cols
        }
        return (
            explode_endpoints(segments.repartition(*group))
            .withColumns(active_flags)
            .withColumn(label_col, label)
            .withColumn("_before", F.lag(label_col).over(window))
            .filter(f"{label_col} IS DISTINCT FROM _before")
            .select(
                *group,
                F.col("_at").alias("start_ts"),
                F.lead("_at").over(window).alias("end_ts"),
                label_col,
            )
            .filter(f"{label_col} IS NOT NULL")
        )

    return _sweep_by_shard(
        merge_within_partitions(layers, [*keys, *layer_cols]), keys, sweep
    )


def find_intervals_where(
    layers: DataFrame, condition: str, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Return the maximal intervals over which a SQL ``condition`` on the layer columns is true."""
    return classify(
        layers, F.expr(f"IF({condition}, true, NULL)"), "_holds", keys
    ).drop("_holds")


def intersect(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Return the intersection of two interval sets as maximal intervals."""
    layers = union_all(
        as_layer(left, "in_left", keys=keys), as_layer(right, "in_right", keys=keys)
    )
    return find_intervals_where(layers, "in_left AND in_right", keys)


def compute_coverage_depth(
    intervals: DataFrame, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Return the maximal intervals covered by a constant number (``depth``) of input intervals."""
    deltas = (
        explode_endpoints(intervals)
        .groupBy(*keys, "_at")
        .agg(F.sum("_side").alias("_step"))
        .filter("_step != 0")
    )
    windowed = with_window_columns_unmaterialized(
        materialize_if_expensive(deltas),
        keys,
        ["_at"],
        depth=total("_step"),
        end_ts=next_non_null("_at"),
    )
    return windowed.filter("depth > 0").selectExpr(
        *keys, "_at AS start_ts", "end_ts", "depth"
    )


def find_exclusive_intervals(
    intervals: DataFrame, id_col: str, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Return the maximal intervals covered by exactly one input interval, along with its integer ``id_col``."""
    # At depth 1, the running sum of signed IDs equals the ID of the only active interval.
    delta_aggs = F.expr("sum(_side) AS _step"), F.expr(
        f"sum(_side * CAST({id_col} AS decimal(20))) AS _ids"
    )
    deltas = materialize_if_expensive(
        explode_endpoints(intervals).groupBy(*keys, "_at").agg(*delta_aggs)
    )
    windowed = with_window_columns_unmaterialized(
        deltas,
        keys,
        ["_at"],
        _depth=total("_step"),
        _sum=total("_ids"),
        end_ts=next_non_null("_at"),
    )
    return windowed.filter("_depth = 1").selectExpr(
        *keys, "_at AS start_ts", "end_ts", f"bigint(_sum) AS {id_col}"
    )


def subtract(
    bases: DataFrame, removed: DataFrame, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Subtract ``removed`` from each of the disjoint ``bases``.

    Returns one row per maximal remaining segment, with the base's non-key columns in the struct ``base``.
    """
    starts = union_all(
        merge_within_partitions(removed, keys).selectExpr(
            *keys, "start_ts AS _at", "end_ts AS _free_from"
        ),
        bases.selectExpr(
            *keys,
            "start_ts AS _at",
            "start_ts AS _free_from",
            non_key_struct_sql(bases, keys, "_own"),
        ),
    )
    windowed = with_window_columns(
        starts,
        keys,
        ["_at"],
        _reach=preceding_max("_free_from"),
        _next=next_non_null("_at"),
        base=last_non_null("_own"),
    )
    segments = windowed.selectExpr(
        *keys,
        "greatest(_free_from, _reach) AS start_ts",
        "least(base.end_ts, _next) AS end_ts",
        "base",
    )
    return segments.filter("base IS NOT NULL AND start_ts < end_ts")


def overlay(
    bases: DataFrame, marks: DataFrame, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Split ``bases`` at the bounds of ``marks``; each input must be disjoint and cheap to rescan.

    An output segment is the intersection of a base and a mark, or a maximal unmarked part of a base.
    The structs ``base`` and ``mark`` hold their columns. This is a left outer overlap join in one sort.
    """
    starts = union_all(
        marks.selectExpr(
            *keys,
            "start_ts AS _at",
            "false AS _is_base",
            non_key_struct_sql(marks, keys, "_own_mark"),
        ),
        bases.selectExpr(
            *keys,
            "start_ts AS _at",
            "true AS _is_base",
            non_key_struct_sql(bases, keys, "_own_base"),
        ),
    )
    windowed = with_window_columns_unmaterialized(
        starts,
        keys,
        ["_at", "_is_base"],
        base=last_non_null("_own_base"),
        _mark=last_non_null("_own_mark"),
        _next_mark=next_non_null("IF(_is_base, NULL, _at)"),
    )
    candidates = windowed.filter("_at < base.end_ts").selectExpr(
        "*",
        "greatest(_at, _mark.end_ts) AS _unmarked_from",
        "explode(array(true, false)) AS _marked",
    )
    segments = candidates.selectExpr(
        *keys,
        "IF(_marked, _at, _unmarked_from) AS start_ts",
        "least(base.end_ts, IF(_marked, _unmarked_from, _next_mark)) AS end_ts",
        "base",
        "IF(_marked, _mark, NULL) AS mark",
    )
    return segments.filter("start_ts < end_ts")


def with_cluster(
    intervals: DataFrame, cluster_col: str, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Add ``cluster_col``, the start time of each row's cluster of transitively overlapping intervals."""
    with_max_end = with_window_columns(
        intervals, keys, BOUND_COLUMNS, _reach=preceding_max("end_ts")
    )
    cluster_start = last_non_null("IF(_reach > start_ts, NULL, start_ts)")
    return with_window_columns(
        with_max_end, keys, ["start_ts", "_reach"], **{cluster_col: cluster_start}
    ).drop("_reach")


def _merge_groups(intervals: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge intervals within each group; every group must fit in a single task."""
    window = Window.partitionBy(*group).orderBy("start_ts")
    end_cols = {
        "_reach": F.max("end_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "_last_end": F.max("end_ts").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
    }
    start_rows = intervals.withColumns(end_cols).filter(
        "_reach IS NULL OR _reach < start_ts"
    )
    return start_rows.select(
        *group,
        "start_ts",
        F.coalesce(F.lead("_reach").over(window), "_last_end").alias("end_ts"),
    )


def _sweep_by_shard(
    intervals: DataFrame,
    keys: Sequence[str],
    sweep: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Run a ``sweep`` that returns maximal intervals per group, sharding skewed keys by time.

    The input must come from :func:`merge_within_partitions`, so that few intervals cross any shard boundary.
    """
    intervals = materialize_if_expensive(intervals)
    boundaries = plan_shard_boundaries(intervals, keys, "start_ts")
    if not boundaries:
        return sweep(intervals, keys)
    segments = sweep(boundaries.split(intervals), [*keys, "_shard"])
    # Only segments on a shard boundary, at most two per shard, are regrouped and merged across shards.
    regrouped = boundaries.flag_borders(segments).withColumn(
        "_shard", F.expr("IF(on_border, NULL, _shard)")
    )
    return _merge_groups(regrouped, segments.drop(*BOUND_COLUMNS).columns).select(
        *segments.drop("_shard").columns
    )
