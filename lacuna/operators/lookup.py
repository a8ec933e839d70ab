"""A many-to-one join that handles skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.shards import get_rows_per_shard
from lacuna.storage.scratch import materialize
from lacuna.storage.sizes import ONE_ROW_PER_KEY, is_plain_scan, is_small

# No key outside the top N by row count can hold more than 1/N of the rows.
_MAX_SALTED_KEYS = 10_000
_FILTERING_JOIN_TYPES = ("left_semi", "left_anti")


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with one row per key; ``how`` is inner or any left join.

    The lookup table is broadcast if it is verified to be small. If only ``df`` is small, the table
    is first filtered to its keys. A table that is still large gets a salted join, which replicates
    only the lookup rows of skewed keys.
    """
    keys = list(keys)
    if not is_small(lookup_df):
        if is_small(df):
            lookup_df = lookup_df.join(
                F.broadcast(df.select(*keys).distinct()), keys, "left_semi"
            )
        if is_plain_scan(lookup_df) or not is_small(
            lookup_df := materialize(lookup_df)
        ):
            return salted_join(df, lookup_df, keys, how)
    return df.join(
        F.broadcast(
            lookup_df
            if how in _FILTERING_JOIN_TYPES
            else lookup_df.alias(ONE_ROW_PER_KEY)
        ),
        keys,
        how,
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the skewed keys of ``df``; ``lookup_df`` must have few rows per key.

    Pass ``key_counts``, with each key's row count in ``_rows``, to avoid an extra pass over ``df``.
    """
    keys = list(keys)
    if key_counts is None:
        key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    if (salt_counts := _compute_salt_counts(key_counts, keys)) is None:
        return df.join(lookup_df, keys, how)
    num_salts = "coalesce(_tasks, 1)"
    salted = df.join(salt_counts, keys, "left").selectExpr(
        *df.columns, f"spark_partition_id() % {num_salts} AS _salt"
    )
    replicated = lookup_df.join(salt_counts, keys, "left").selectExpr(
        *lookup_df.columns, f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true if the row's key exists in ``lookup_df``, whose keys must be unique."""
    joined = lookup(
        df, lookup_df.selectExpr(*keys, f"true AS {flag_col}"), keys, "left"
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def _compute_salt_counts(key_counts: DataFrame, keys: list[str]) -> DataFrame | None:
    spark = key_counts.sparkSession
    large_keys = key_counts.select(*keys, "_rows").filter(
        F.col("_rows") > get_rows_per_shard(spark, 0)
    )
    top_keys = large_keys.orderBy(F.desc("_rows")).limit(_MAX_SALTED_KEYS).toArrow()
    row_counts = top_keys["_rows"].to_numpy()
    rows_per_task = get_rows_per_shard(spark, int(row_counts.sum()))
    if not (skewed_keys := top_keys.filter(row_counts > rows_per_task)):
        return None
    return F.broadcast(
        spark.createDataFrame(skewed_keys).selectExpr(
            *keys, f"int(ceil(_rows / {rows_per_task})) AS _tasks"
        )
    )
