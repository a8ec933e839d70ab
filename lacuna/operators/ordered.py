"""Window functions that handle skewed partition keys.

A standard window sorts all rows of a key in one task. :func:`with_window_columns` splits skewed keys
into shards, evaluates the window within each, and combines the results using one summary row per shard.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.shards import Cuts, broadcast_left_join, plan_shard_boundaries
from lacuna.storage.scratch import materialize
from lacuna.storage.sizes import is_small

_CUMULATIVE_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_PRECEDING_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_UNBOUNDED_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
_LAST_IN_SHARD = "max_by({value}, _position) FILTER (WHERE {value} IS NOT NULL)"
_FIRST_IN_SHARD = "min_by({value}, _position) FILTER (WHERE {value} IS NOT NULL)"


@dataclass(frozen=True)
class WindowFunction:
    """A window function over the SQL expression ``value``, decomposed for evaluation across shards.

    ``over_rows`` is the function itself. ``summary`` aggregates a shard to one value, ``over_shards``
    computes the other shards' contribution, and ``combine`` merges that with the shard-local result.
    """

    value: str
    over_rows: str
    summary: str
    over_shards: str
    combine: str = "coalesce({local}, {carried})"


def total(value: str) -> WindowFunction:
    """Return the running sum of a non-null value, including the current row."""
    sum_sql = "sum({value}) "
    return WindowFunction(
        value,
        sum_sql + _CUMULATIVE_FRAME,
        sum_sql,
        sum_sql + _PRECEDING_FRAME,
        "{local} + coalesce({carried}, 0)",
    )


def preceding_max(value: str) -> WindowFunction:
    """Return the maximum value over the preceding rows."""
    max_sql = "max({value}) "
    return WindowFunction(
        value,
        max_sql + _PRECEDING_FRAME,
        max_sql,
        max_sql + _PRECEDING_FRAME,
        "greatest({local}, {carried})",
    )


def last_non_null(value: str) -> WindowFunction:
    """Return the last non-null value up to and including the current row."""
    last_sql = "last({value}) IGNORE NULLS "
    return WindowFunction(
        value, last_sql + _CUMULATIVE_FRAME, _LAST_IN_SHARD, last_sql + _PRECEDING_FRAME
    )


def previous_non_null(value: str) -> WindowFunction:
    """Return the last non-null value in the preceding rows."""
    last_sql = "last({value}) IGNORE NULLS " + _PRECEDING_FRAME
    return WindowFunction(value, last_sql, _LAST_IN_SHARD, last_sql)


def next_non_null(value: str) -> WindowFunction:
    """Return the first non-null value in the following rows."""
    lead_sql = "lead({value}) IGNORE NULLS OVER ({window})"
    return WindowFunction(value, lead_sql, _FIRST_IN_SHARD, lead_sql)


def partition_aggregate(function: str, value: str) -> WindowFunction:
    """Return the ``sum``, ``min`` or ``max`` over the entire window partition."""
    agg_sql = function + "({value}) "
    return WindowFunction(
        value,
        agg_sql + _UNBOUNDED_FRAME,
        agg_sql,
        agg_sql + _UNBOUNDED_FRAME,
        "coalesce({carried}, {local})",
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: WindowFunction,
) -> DataFrame:
    """Add window ``columns`` partitioned by ``keys`` in ascending ``order``, breaking ties arbitrarily."""
    return with_window_columns_unmaterialized(
        with_tiebreaker(rows), keys, [*order, "_tie"], **columns
    ).drop("_tie")


def with_window_columns_unmaterialized(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: WindowFunction,
) -> DataFrame:
    """Add window columns like :func:`with_window_columns`, without materializing the input first.

    ``rows`` must be cheap to rescan and have few ties in ``order``.
    """
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    if boundaries := plan_shard_boundaries(rows, keys, sort_key):
        windowed = _apply_windows_by_shard(
            rows.selectExpr("*", f"{sort_key} AS _position"), boundaries, order, columns
        )
    else:
        windowed = _apply_windows_by_key(rows, keys, order, columns)
    return windowed.selectExpr(*rows.columns, *columns)


def with_tiebreaker(rows: DataFrame) -> DataFrame:
    """Materialize large input with a unique ID ``_tie``, so that even duplicate rows can be split across shards."""
    if is_small(rows):
        return rows.selectExpr("*", "0L AS _tie")
    return materialize(rows.withColumn("_tie", F.monotonically_increasing_id()))


def _window_spec_sql(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


def _with_window_inputs(
    rows: DataFrame, columns: Mapping[str, WindowFunction]
) -> DataFrame:
    return rows.selectExpr(
        "*",
        *[f"{window_fn.value} AS _in_{name}" for name, window_fn in columns.items()],
    )


def _apply_windows_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, WindowFunction],
) -> DataFrame:
    window = _window_spec_sql(keys, order)
    window_exprs = [
        f"{window_fn.over_rows.format(value=f'_in_{name}', window=window)} AS {name}"
        for name, window_fn in columns.items()
    ]
    return _with_window_inputs(rows, columns).selectExpr("*", *window_exprs)


def _apply_windows_by_shard(
    rows: DataFrame,
    boundaries: Cuts,
    order: Sequence[str],
    columns: Mapping[str, WindowFunction],
) -> DataFrame:
    shard_keys = [*boundaries.keys, "_shard"]
    shard_window = _window_spec_sql(boundaries.keys, ["_shard"])
    summary_aggs = []
    carry_exprs = []
    result_cols = {}
    for name, window_fn in columns.items():
        summary_aggs.append(
            F.expr(window_fn.summary.format(value=f"_in_{name}")).alias(name)
        )
        carry_exprs.append(
            f"{window_fn.over_shards.format(value=name, window=shard_window)} AS _carried_{name}"
        )
        result_cols[name] = F.expr(
            window_fn.combine.format(local=name, carried=f"_carried_{name}")
        )

    sharded = boundaries.locate(boundaries.attach(rows), "_position", "_shard")
    skewed_rows = _with_window_inputs(sharded.filter("_cuts IS NOT NULL"), columns)
    carry_values = (
        skewed_rows.groupBy(*shard_keys)
        .agg(*summary_aggs)
        .selectExpr(*shard_keys, *carry_exprs)
    )
    local_results = _apply_windows_by_key(
        sharded.drop("_cuts", "_position"), shard_keys, order, columns
    )
    return broadcast_left_join(local_results, carry_values, shard_keys).withColumns(
        result_cols
    )
