"""Find a minimum interval cover: the smallest subset of intervals with the same union as the input.

The greedy algorithm is sequential, since each choice depends on where the previous interval ended.
To parallelize it, every candidate's successor is computed up front, and the successor chain is then
traversed by pointer doubling, first within bounded-size blocks and then across blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.functions.text import with_columns_evaluated_once
from lacuna.operators.intervals import BOUND_COLUMNS, COLLECTION_KEY, explode_endpoints
from lacuna.operators.ordered import (
    preceding_max,
    last_non_null,
    with_window_columns,
    with_window_columns_unmaterialized,
    total,
)
from lacuna.storage.scratch import materialize, materialize_if_expensive

CANDIDATES_PER_BLOCK = 32_768

# ``jump`` maps each candidate in a block to the candidate 1, 2, 4, ... steps ahead in the successor chain.
_DOUBLING_STEPS_SQL = "sequence(1, length(bin(size(_nodes))))"
_POINTER_JUMP_SQL = (
    "transform({jump}, nth -> IF(nth < _past, {jump}[nth - _first], nth))"
)
_BLOCK_EXITS_SQL = f"aggregate({_DOUBLING_STEPS_SQL}, _nodes._next, (jump, _) -> {_POINTER_JUMP_SQL.format(jump='jump')})"
_BLOCK_PATH_SQL = f"""aggregate(
    {_DOUBLING_STEPS_SQL},
    struct(_nodes._next AS jump, array(_entry) AS path),
    (so_far, _) -> struct(
        {_POINTER_JUMP_SQL.format(jump="so_far.jump")} AS jump,
        so_far.path || filter(transform(so_far.path, nth -> so_far.jump[nth - _first]), nth -> nth < _past) AS path
    ),
    so_far -> transform(so_far.path, nth -> _nodes[nth - _first])
)"""


def find_minimal_cover(
    intervals: DataFrame,
    id_column: str,
    keys: Sequence[str] = COLLECTION_KEY,
    block_size: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return the intervals of a minimum cover for each key, numbered from 1 in ``pick_no``.

    At the earliest uncovered timestamp, the interval that ends latest is selected. Ties are broken
    by the lowest value of the integer column ``id_column``.
    """
    keys = list(keys)
    blocks = materialize(
        _with_successor(
            materialize_if_expensive(_candidates(intervals, id_column, keys)), keys
        )
        .groupBy(*keys, F.expr(f"_nth div {block_size} AS _block"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("_nth", "_next", id_column, *BOUND_COLUMNS))
            ).alias("_nodes")
        )
        .selectExpr(
            "*", "_nodes[0]._nth AS _first", "_nodes[0]._nth + size(_nodes) AS _past"
        )
    )
    if last_block := blocks.agg(F.max("_block")).first()[0]:
        entries = _find_block_entries(blocks, keys, last_block).selectExpr(
            "*", f"_entry div {block_size} AS _block"
        )
        paths = _with_pick_offsets(
            materialize(
                _trace_block_paths(blocks.join(entries, [*keys, "_block"]), keys)
            ),
            keys,
        )
    else:
        paths = _trace_block_paths(
            blocks.withColumn("_entry", F.col("_first")), keys
        ).selectExpr("*", "0L AS _earlier")
    selected = paths.selectExpr(
        *keys, "_earlier", "posexplode(_path) AS (_offset, _pick)"
    )
    return selected.selectExpr(
        *keys, "_pick.*", "_earlier + _offset + 1 AS pick_no"
    ).drop("_nth", "_next")


def _candidates(intervals: DataFrame, id_column: str, keys: list[str]) -> DataFrame:
    """Drop intervals dominated by one that starts no later. The rest have the same order by start and by end."""
    priority_sql = f"struct(end_ts, ~{id_column} AS inverse)"
    projected = intervals.select(
        *keys, id_column, *BOUND_COLUMNS, (-times.duration_us()).alias("_shortness")
    )
    ranked = with_window_columns(
        projected,
        keys,
        ["start_ts", "_shortness", id_column],
        _to_beat=preceding_max(priority_sql),
    )
    return ranked.filter(f"_to_beat IS NULL OR {priority_sql} > _to_beat").select(
        *keys, id_column, *BOUND_COLUMNS
    )


def _with_successor(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Add each candidate's zero-based index ``_nth`` and the index ``_next`` of its greedy successor."""
    endpoints = with_window_columns_unmaterialized(
        explode_endpoints(candidates).selectExpr("*", "_side = -1 AS _is_end"),
        keys,
        ["_at", "_is_end", "start_ts"],
        _started=total("IF(_is_end, 0, 1)"),
        _ended=total("IF(_is_end, 1, 0)"),
        _reach=last_non_null("IF(_is_end, NULL, end_ts)"),
    )
    successor_sql = "IF(_reach > end_ts, _started - 1, _started) AS _next"
    return endpoints.filter("_is_end").selectExpr(
        *candidates.columns, "_ended - 1 AS _nth", successor_sql
    )


def _trace_block_paths(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Return each block's ``_path``: the candidates on the successor chain starting at its ``_entry``."""
    return with_columns_evaluated_once(blocks, _path=F.expr(_BLOCK_PATH_SQL)).select(
        *keys, "_block", "_path"
    )


def _with_pick_offsets(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_earlier``, the number of candidates selected in preceding blocks."""
    sizes = paths.selectExpr(*keys, "_block", "size(_path) AS _picks")
    running_totals = with_window_columns(
        sizes, keys, ["_block"], _so_far=total("_picks")
    )
    return paths.join(
        running_totals.selectExpr(*keys, "_block", "_so_far - _picks AS _earlier"),
        [*keys, "_block"],
    )


def _find_block_entries(
    blocks: DataFrame, keys: list[str], last_block: int
) -> DataFrame:
    """Find ``_entry``, the index of the first candidate on the successor chain, for each block the chain visits."""
    exits = materialize(
        with_columns_evaluated_once(blocks, _exits=F.expr(_BLOCK_EXITS_SQL)).select(
            *keys, "_first", "_exits"
        )
    )
    possible_entries = exits.selectExpr(
        *keys, "explode(array_union(_exits, array(0L))) AS _entry"
    )
    hops = (
        exits.selectExpr(*keys, "_first", "posexplode(_exits) AS (_offset, _hop)")
        .selectExpr(
            *keys,
            "_first + _offset AS _entry",
            "_hop",
            "_first + _offset = 0 AS _visited",
        )
        .join(possible_entries.distinct(), [*keys, "_entry"], "left_semi")
    )
    for _ in range(last_block.bit_length()):
        hops = materialize(hops)
        reached = hops.filter("_visited").selectExpr(
            *keys, "_hop AS _entry", "true AS _reached"
        )
        next_hops = hops.selectExpr(*keys, "_entry AS _hop", "_hop AS _double_hop")
        hops = (
            hops.join(next_hops, [*keys, "_hop"], "left")
            .join(reached, [*keys, "_entry"], "left")
            .selectExpr(
                *keys,
                "_entry",
                "_double_hop AS _hop",
                "_visited OR _reached IS NOT NULL AS _visited",
            )
        )
    return hops.filter("_visited").select(*keys, "_entry")
