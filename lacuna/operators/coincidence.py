"""Cluster intervals that mostly overlap, without enumerating the overlapping pairs.

Two intervals are *linked* if they overlap for at least half of the longer one. This holds if and only
if the shorter contains the midpoint of the longer and is at least half as long.

Intervals are bucketed into cells by the log2 of their length and by their midpoint. Cells are narrow
enough that all intervals in a cell are linked, so duplicates of an outage collapse into a single node.
An interval covers a prefix or a suffix of each of its few neighboring cells, so a running maximum
per cell determines exactly whether it is linked to an interval in that cell.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.operators.components import connected_components
from lacuna.operators.intervals import union_all
from lacuna.operators.lookup import lookup
from lacuna.operators.ordered import preceding_max, with_window_columns
from lacuna.storage.scratch import materialize


def group_coinciding_intervals(
    intervals: DataFrame, output_column: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``output_column``, a unique id for each connected component of linked intervals within a key."""
    # Double the positions so that midpoints are integers.
    bucketed = (
        intervals.withColumns(
            {
                "_from": 2 * times.epoch_micros("start_ts"),
                "_to": 2 * times.epoch_micros("end_ts"),
            }
        )
        .selectExpr(
            "*", "(_to - _from) div 2 AS _length", "(_from + _to) div 2 AS _middle"
        )
        .selectExpr("*", "length(bin(_length)) - 1 AS _level")
        .selectExpr(
            "*",
            f"{_cell_struct_sql(keys, '_level', 'shiftright(_middle, _level)')} AS node",
        )
    )
    components = materialize(
        connected_components(_find_cross_cell_edges(bucketed, keys))
    )
    labeled = lookup(bucketed, components, ["node"], "left")
    return labeled.select(
        *intervals.columns, F.coalesce("component", "node").alias(output_column)
    )


def _cell_struct_sql(keys: Sequence[str], level_sql: str, position_sql: str) -> str:
    return f"struct({', '.join(keys)}, {level_sql} AS level, {position_sql} AS place)"


def _find_cross_cell_edges(bucketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Probe each neighboring cell, from the side the interval overlaps, for a linked interval at least as long."""
    members = bucketed.selectExpr(
        "node AS other", "_middle", "_length", "explode(array(1, -1)) AS _side"
    ).selectExpr(
        "other",
        "_side",
        "_side * _middle AS _depth",
        "false AS _asks",
        "_length AS _offered",
    )
    probes = (
        bucketed.selectExpr("*", "explode(array(_level, _level + 1)) AS _there")
        .selectExpr(
            "*",
            "posexplode(sequence(shiftright(_from, _there), shiftright(_to, _there))) AS (_nth, _place)",
        )
        .selectExpr(
            "node AS one",
            f"{_cell_struct_sql(keys, '_there', '_place')} AS other",
            "IF(_nth = 0, -1, 1) AS _side",
            "IF(_nth = 0, -_from, _to) AS _depth",
            "true AS _asks",
            "_length",
        )
        .filter("one != other")
    )
    with_extrema = with_window_columns(
        union_all(members, probes),
        ["other", "_side"],
        ["_depth", "_asks"],
        _longest=preceding_max("_offered"),
        _minus_shortest=preceding_max("-_offered"),
    )
    return with_extrema.filter(
        "_asks AND IF(one.level = other.level, _longest >= _length, -_minus_shortest <= 2 * _length)"
    )
