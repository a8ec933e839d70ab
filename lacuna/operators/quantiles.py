"""Approximate quantiles of 64-bit integers, where every result is a value present in the input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DURATION_QUANTILES = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99}

# A quantile's rank error is at most the group's row count divided by this value.
_ACCURACY = 1000
_MAX_EXACT_DOUBLE_INT = 2**53


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    quantiles: Mapping[str, float] = DURATION_QUANTILES,
) -> DataFrame:
    """Compute each key's exact row count and the named ``quantiles`` of ``value_col`` using mergeable sketches.

    Spark's sketch stores doubles, which lose precision for durations over 285 years. These rare
    results are mapped back to an exact input value.
    """
    keys = list(keys)
    percentiles = F.percentile_approx(
        F.col(value_col).cast("double"), list(quantiles.values()), _ACCURACY
    )
    estimates = df.groupBy(*keys).agg(
        F.count("*").alias(count_col), percentiles.alias("_estimates")
    )
    large_values = (
        df.filter(F.abs(value_col) >= _MAX_EXACT_DOUBLE_INT)
        .groupBy(*keys, F.col(value_col).cast("double").alias("_rounded"))
        .agg(F.min(value_col).alias("_exact"))
    )
    with_exact_values = estimates.selectExpr(
        *keys, count_col, "posexplode(_estimates) AS (_nth, _rounded)"
    ).join(large_values, [*keys, "_rounded"], "left")
    quantile_aggs = [
        F.expr(
            f"max(IF(_nth = {index}, coalesce(_exact, bigint(_rounded)), NULL)) AS {name}"
        )
        for index, name in enumerate(quantiles)
    ]
    return with_exact_values.groupBy(*keys, count_col).agg(*quantile_aggs)
