"""Overlap checks, counts and joins that avoid a per-key cross join.

Checks and counts need one sort and build no pairs. Joins map each interval to the range of ranks
that it overlaps on the other side, so their cost scales with the output size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.operators.intervals import (
    BOUND_COLUMNS,
    COLLECTION_KEY,
    explode_endpoints,
    as_layer,
    get_layer_columns,
    merge,
    non_key_struct_sql,
    union_all,
    merge_within_partitions,
)
from lacuna.operators.lookup import salted_join
from lacuna.operators.ordered import (
    preceding_max,
    with_tiebreaker,
    partition_aggregate,
    with_window_columns,
    with_window_columns_unmaterialized,
    total,
    next_non_null,
)
from lacuna.operators.shards import Cuts
from lacuna.schemas import BOUND_DAY_COLUMNS
from lacuna.storage.scratch import materialize, materialize_if_expensive
from lacuna.storage.sizes import is_small

# Updates with at most this many keys also push down an IN filter, so the scan can skip other keys' pages.
MAX_PUSHDOWN_KEYS = 256
# Every update pushes down at most this many key ranges, each with its own time range.
_MAX_PUSHDOWN_RANGES = 16

# A probe is shuffled once for each block that it overlaps, and compared with every target in that block.
_RANKS_PER_BLOCK = 256
_BLOCKS_PER_RUN = 8192


def flag_overlaps(
    probes: DataFrame,
    targets: DataFrame,
    flag_col: str,
    keys: Sequence[str] = COLLECTION_KEY,
    touching: bool = False,
) -> DataFrame:
    """Add ``flag_col``, true if any target overlaps the probe; with ``touching``, adjacent targets also count."""
    target_bounds = merge_within_partitions(targets, keys).withColumnRenamed(
        "end_ts", "_other_end"
    )
    windowed = with_window_columns(
        union_all(probes, target_bounds),
        keys,
        ["start_ts"],
        _reach=preceding_max("_other_end"),
        _next_start=next_non_null("IF(_other_end IS NULL, NULL, start_ts)"),
    )
    op = "<=" if touching else "<"
    flag_expr = f"coalesce(start_ts {op} _reach OR _next_start {op} end_ts, false) AS {flag_col}"
    return windowed.filter("_other_end IS NULL").selectExpr(*probes.columns, flag_expr)


def prune_to_overlap_candidates(
    df: DataFrame, updates: DataFrame, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Prune ``df`` to a cheap-to-rescan superset of the rows that overlap or are adjacent to ``updates``.

    This avoids reading and shuffling all of a large table during an update. The update's key and time
    ranges are pushed down, so the scan skips most of a sorted table. If the update is verified to be
    small, its bounds are then broadcast and binary-searched.
    """
    if is_small(df):
        return df
    if not is_small(updates):
        key_bounds = updates.groupBy(*keys).agg(
            F.min("start_ts").alias("_from"), F.max("end_ts").alias("_until")
        )
        return materialize_if_expensive(_filter_by_key_bounds(df, key_bounds, keys[0]))
    boundaries = Cuts.at(explode_endpoints(merge(updates, keys)), keys, "_at")
    key_bounds = boundaries.table.selectExpr(
        *keys, "array_min(_cuts) AS _from", "array_max(_cuts) AS _until"
    )
    df = _filter_by_key_bounds(df, key_bounds, keys[0])
    key_values = [
        value
        for (value,) in boundaries.table.select(keys[0]).take(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(key_values) <= MAX_PUSHDOWN_KEYS and None not in key_values:
        df = df.filter(F.col(keys[0]).isin(key_values))
    indexed = boundaries.locate(
        boundaries.attach(df), "start_ts", "_before", exclusive=True
    )
    # Starts and ends alternate, so an odd number of earlier bounds means that the row starts inside an interval.
    return materialize(
        indexed.filter("_before % 2 = 1 OR get(_cuts, _before) <= end_ts").select(
            *df.columns
        )
    )


def count_overlaps(
    probes: DataFrame, layers: DataFrame, keys: Sequence[str] = COLLECTION_KEY
) -> DataFrame:
    """Add one column per layer with the count or total weight of the intervals overlapping each distinct probe."""
    count_exprs = [
        f"_started_{layer_col} - _ended_{layer_col} AS {layer_col}"
        for layer_col in get_layer_columns(layers, keys)
    ]
    return _with_cumulative_weights(probes, layers, keys).selectExpr(
        *probes.columns, *count_exprs
    )


def join_disjoint(
    probes: DataFrame,
    targets: DataFrame,
    struct_col: str,
    keys: Sequence[str] = COLLECTION_KEY,
) -> DataFrame:
    """Join each distinct probe to the disjoint ``targets`` it overlaps, with the target in ``struct_col``."""
    packed_targets = targets.selectExpr(
        *keys, *BOUND_COLUMNS, non_key_struct_sql(targets, keys, struct_col)
    )
    return _join_by_rank(
        materialize_if_expensive(probes),
        packed_targets,
        struct_col,
        keys,
        distinct=True,
    )


def join_starting_within(
    probes: DataFrame,
    targets: DataFrame,
    struct_col: str,
    keys: Sequence[str] = COLLECTION_KEY,
    strictly: bool = False,
) -> DataFrame:
    """Join each distinct probe to the targets that start within it; ``strictly`` excludes equal start times."""
    end_expr = "start_ts" if strictly else "start_ts + INTERVAL 1 MICROSECOND"
    start_points = targets.selectExpr(
        *keys,
        "start_ts",
        f"{end_expr} AS end_ts",
        non_key_struct_sql(targets, keys, struct_col),
    )
    return _join_by_rank(probes, start_points, struct_col, keys)


def join_overlapping(
    left: DataFrame,
    right: DataFrame,
    struct_col: str,
    keys: Sequence[str] = COLLECTION_KEY,
) -> DataFrame:
    """Join any two sets of distinct rows on interval overlap, with the ``right`` row in ``struct_col``.

    Two intervals overlap exactly when one starts within the other, so this unions the two cases.
    """
    right_starts_first = join_starting_within(right, left, "_left", keys, strictly=True)
    return join_starting_within(left, right, struct_col, keys).unionByName(
        right_starts_first.selectExpr(
            *keys, "_left.*", non_key_struct_sql(right, keys, struct_col)
        )
    )


def join_as_of(
    probes: DataFrame,
    versions: DataFrame,
    struct_col: str,
    keys: Sequence[str] = COLLECTION_KEY,
) -> DataFrame:
    """Join each distinct probe to the overlapping ``versions`` that were valid at its ``asked_at`` time.

    A version is valid over ``[valid_from, valid_until)``; versions valid at the same time must be disjoint.
    The probes, ordered by ``asked_at``, are the leaves of a segment tree. Each version is indexed under
    the few nodes that cover its validity period, and each probe joins only the nodes on its path to the
    root, so neither time dimension needs a post-join filter.
    """
    probes = materialize_if_expensive(probes)
    query_times = probes.selectExpr(
        *keys, "asked_at AS start_ts", "asked_at + INTERVAL 1 MICROSECOND AS end_ts"
    )
    validity_bounds = "valid_from AS start_ts", "valid_until AS end_ts"
    validity_periods = versions.selectExpr(
        *keys, non_key_struct_sql(versions, keys, "_version"), *validity_bounds
    )
    version_nodes = (
        _with_cumulative_weights(
            validity_periods, as_layer(query_times, "rows", keys=keys), keys
        )
        .filter("_ended_rows < _started_rows")
        .selectExpr(
            "*",
            "explode(sequence(0, length(bin(_started_rows - _ended_rows)) - 1)) AS _height",
        )
        .selectExpr(
            "*",
            "-shiftright(-_ended_rows, _height) AS _first",
            "shiftright(_started_rows, _height) AS _stop",
        )
        .filter("_first < _stop")
        .selectExpr(
            "*", "stack(2, _first, _first, _stop, _stop - 1) AS (_border, _node)"
        )
        .filter("_border % 2 = 1")
        .selectExpr(*keys, "_height", "_node", "_version.*")
    )
    order_cols = ["asked_at", *probes.drop(*keys, "asked_at").columns]
    probe_nodes = (
        with_window_columns_unmaterialized(
            probes,
            keys,
            order_cols,
            _nth=total("1"),
            _leaves=partition_aggregate("sum", "1"),
        )
        .selectExpr("*", "explode(sequence(0, length(bin(_leaves)) - 1)) AS _height")
        .selectExpr(
            *probes.columns, "_height", "shiftright(_nth - 1, _height) AS _node"
        )
    )
    pairs = join_disjoint(
        materialize(probe_nodes),
        materialize(version_nodes),
        struct_col,
        [*keys, "_height", "_node"],
    )
    return pairs.drop("_height", "_node")


def _filter_by_key_bounds(df: DataFrame, key_bounds: DataFrame, key: str) -> DataFrame:
    """Filter by key and date ranges, keeping a superset of the rows that intersect their key's time bounds."""
    min_max_aggs = (
        F.min(key),
        F.max(key),
        F.expr("unix_date(date(min(_from)))"),
        F.expr("unix_date(date(max(_until)))"),
    )
    ranges = (
        key_bounds.repartitionByRange(_MAX_PUSHDOWN_RANGES, key)
        .groupBy(F.spark_partition_id())
        .agg(*min_max_aggs)
    )
    bounding_boxes = ranges.dropna().collect()

    def intersects_box(
        days: Sequence[Column], min_key, max_key, min_day, max_day
    ) -> Column:
        return (
            F.col(key).between(min_key, max_key)
            & (days[1] >= min_day)
            & (days[0] <= max_day)
        )

    def has_null_key_or_end(days: Sequence[Column]) -> Column:
        return F.col(key).isNull() | days[1].isNull()

    # Stored day columns enable data skipping and fully filter the rows that have them. Adopted files lack them.
    already_matched = F.lit(False)
    if BOUND_DAY_COLUMNS.keys() <= set(df.columns):
        stored_days = [F.col(name) for name in BOUND_DAY_COLUMNS]
        df = df.filter(
            reduce(
                or_,
                [intersects_box(stored_days, *box) for _, *box in bounding_boxes],
                has_null_key_or_end(stored_days),
            )
        )
        already_matched = ~has_null_key_or_end(stored_days)
    computed_days = [F.expr(day_expr) for day_expr in BOUND_DAY_COLUMNS.values()]
    if not bounding_boxes:
        return df.filter(has_null_key_or_end(computed_days))
    # Loop over an array: inlining the box predicates again generates a method too large for the JVM to compile.
    box_array = F.array(*[F.struct(*map(F.lit, box)) for _, *box in bounding_boxes])
    intersects_any_box = F.exists(
        box_array,
        lambda box: intersects_box(
            computed_days, box.col1, box.col2, box.col3, box.col4
        ),
    )
    # The coalesce stops Catalyst from combining both filters into a predicate that cannot be pushed down.
    return df.filter(
        F.coalesce(
            already_matched | has_null_key_or_end(computed_days) | intersects_any_box,
            F.lit(False),
        )
    )


def _with_cumulative_weights(
    probes: DataFrame, layers: DataFrame, keys: Sequence[str], distinct: bool = False
) -> DataFrame:
    """Add each layer's cumulative weight ``_started_`` before the probe's end and ``_ended_`` by its start.

    Set ``distinct`` if rows are unique and cheap to rescan; a row hash then breaks ties instead of a materialized ID.
    """
    running_totals, probe_aggs = {}, []
    for layer_col in get_layer_columns(layers, keys):
        for total_col, side in (
            (f"_started_{layer_col}", 1),
            (f"_ended_{layer_col}", -1),
        ):
            running_totals[total_col] = total(
                f"IF(_side = {side}, coalesce(bigint({layer_col}), 0), 0)"
            )
            probe_aggs.append(
                F.expr(f"sum(IF(_side = {side}, 0, {total_col})) AS {total_col}")
            )
    combined = union_all(probes.selectExpr("*", "true AS _is_probe"), layers)
    combined = (
        combined.withColumn("_tie", F.xxhash64(*combined.columns))
        if distinct
        else with_tiebreaker(combined)
    )
    # At equal timestamps, probe ends (side -1) sort before updates to the running totals, and probe starts after.
    endpoints = explode_endpoints(combined).selectExpr(
        "*", "IF(_is_probe, _side, 0) AS _turn"
    )
    windowed = with_window_columns_unmaterialized(
        endpoints, keys, ["_at", "_turn", "_tie"], **running_totals
    )
    return windowed.filter("_turn != 0").groupBy(*probes.columns).agg(*probe_aggs)


def _join_by_rank(
    probes: DataFrame,
    targets: DataFrame,
    struct_col: str,
    keys: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Join probes to overlapping targets; no target may be strictly contained in another.

    Ranks are joined in blocks, which distributes a long probe's matches across many tasks. Blocks are
    exploded in batches to avoid building a huge array per probe, and salted if many probes overlap them.
    """
    targets = materialize_if_expensive(targets)
    ranked_targets = with_window_columns_unmaterialized(
        targets, keys, ["start_ts", struct_col], _rank=total("1")
    ).selectExpr(*keys, struct_col, "_rank", f"_rank div {_RANKS_PER_BLOCK} AS _block")
    has_few_probes = is_small(probes)
    matched_probes = _with_cumulative_weights(
        probes, as_layer(targets, "rows", keys=keys), keys, distinct
    ).filter("_ended_rows < _started_rows")
    probe_blocks = (
        (matched_probes if has_few_probes else materialize(matched_probes))
        .selectExpr(
            "*",
            f"(_ended_rows + 1) div {_RANKS_PER_BLOCK} AS _first_block",
            f"_started_rows div {_RANKS_PER_BLOCK} AS _last_block",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_first_block, _last_block, {_BLOCKS_PER_RUN})) AS _run",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_run, least(_run + {_BLOCKS_PER_RUN - 1}, _last_block))) AS _block",
        )
    )
    join_keys = [*keys, "_block"]
    pairs = (
        probe_blocks.join(ranked_targets, join_keys)
        if has_few_probes
        else salted_join(probe_blocks, ranked_targets, join_keys)
    )
    return pairs.filter("_ended_rows < _rank AND _rank <= _started_rows").selectExpr(
        *probes.columns, struct_col
    )
