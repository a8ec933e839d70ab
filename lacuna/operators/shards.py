"""Range-partition the rows of skewed keys into shards of similar size.

Shard boundaries are sample quantiles, so they follow the data distribution: a key that is dense in
one week is split within that week, and a small key is not split at all. Boundaries affect only how
work is distributed; results are exact regardless of where they fall.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.functions.text import with_columns_evaluated_once
from lacuna.storage.scratch import materialize
from lacuna.storage.sizes import is_small

ROWS_PER_SHARD_SETTING = "spark.lacuna.rowsPerShard"

# Shard size grows as needed to keep the shard count within this limit, which bounds both the
# sample and the broadcast boundaries regardless of input size.
MAX_SHARDS = 250_000
_DEFAULT_SHARD_ROWS_RANGE = (50_000, 1_000_000)
_SAMPLES_PER_SHARD = 32
_SHARDS_PER_PARTITION = 16
# Splitting a key into fewer shards than this is not worth the overhead.
_MIN_SHARDS = 4


def get_rows_per_shard(spark: SparkSession, row_count: int) -> int:
    """Return the target number of rows per shard for an input of ``row_count`` rows."""
    min_rows, max_rows = _DEFAULT_SHARD_ROWS_RANGE
    even_split_rows = row_count // (
        _SHARDS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    target_rows = int(
        spark.conf.get(
            ROWS_PER_SHARD_SETTING, str(min(max(even_split_rows, min_rows), max_rows))
        )
    )
    return max(target_rows, -(-row_count // MAX_SHARDS))


def broadcast_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast a ``lookup_df`` of bounded size and left-join it using null-safe key equality."""
    right_keys = {key: f"_their_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return df.join(
        F.broadcast(lookup_df.withColumnsRenamed(right_keys)), join_condition, "left"
    ).drop(*right_keys.values())


@dataclass(frozen=True)
class Cuts:
    """Split points for skewed keys. Shard ``n`` runs from boundary ``n - 1`` up to, but excluding, boundary ``n``."""

    table: DataFrame
    keys: Sequence[str]
    longest: int

    @classmethod
    def at(cls, positions: DataFrame, keys: Sequence[str], position_col: str) -> Cuts:
        """Create a boundary at every given position; the caller must bound the number of positions."""
        table = materialize(
            positions.groupBy(*keys).agg(
                F.sort_array(F.collect_set(position_col)).alias("_cuts")
            )
        )
        return cls(table, keys, table.agg(F.max(F.size("_cuts"))).first()[0] or 0)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add ``_cuts``, the sorted array of boundaries for each row's key, or null for an unsharded key."""
        return broadcast_left_join(df, self.table, self.keys)

    def locate(
        self,
        with_boundaries: DataFrame,
        position_col: str,
        shard_col: str,
        exclusive: bool = False,
    ) -> DataFrame:
        """Add the index of the shard containing ``position_col``; an ``exclusive`` end on a boundary gets the earlier shard.

        The binary search is unrolled so that it stays in generated code, which reads the broadcast
        array in place instead of copying it into every row. The result is evaluated only once, because
        Catalyst would otherwise inline it into downstream filters, duplicating the expression at every step.
        """
        op = "<" if exclusive else "<="
        sharded = with_boundaries.withColumn(shard_col, F.lit(0))
        for bit in reversed(range(self.longest.bit_length())):
            step = 1 << bit
            search_expr = f"IF(get(_cuts, {shard_col} | {step - 1}) {op} {position_col}, {shard_col} | {step}, {shard_col})"
            sharded = sharded.withColumn(shard_col, F.expr(search_expr))
        return with_columns_evaluated_once(sharded, **{shard_col: F.col(shard_col)})

    def split(self, intervals: DataFrame) -> DataFrame:
        """Split ``[start_ts, end_ts)`` into one segment per overlapping ``_shard``; boundaries must be timestamps."""
        with_first_shard = self.locate(self.attach(intervals), "start_ts", "_head")
        with_shard_range = self.locate(
            with_first_shard, "end_ts", "_tail", exclusive=True
        )
        segments = with_shard_range.selectExpr(
            *intervals.columns, "explode(sequence(_head, _tail)) AS _shard"
        )
        clipped_bounds = {
            "start_ts": F.expr("greatest(start_ts, get(_cuts, _shard - 1))"),
            "end_ts": F.expr("least(end_ts, get(_cuts, _shard))"),
        }
        return self.attach(segments).withColumns(clipped_bounds).drop("_cuts")

    def flag_borders(self, segments: DataFrame) -> DataFrame:
        """Add ``on_border``, true if an interval starts or ends on a boundary of its ``_shard``."""
        flag_expr = "start_ts <=> get(_cuts, _shard - 1) OR end_ts <=> get(_cuts, _shard) AS on_border"
        return self.attach(segments).selectExpr(*segments.columns, flag_expr)


def plan_shard_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: str
) -> Cuts | None:
    """Choose shard boundaries on the SQL expression ``sort_key``, or return ``None`` if no key is skewed.

    Large input is counted and sampled, so it should be cheap to rescan.
    """
    if is_small(df):
        return None
    row_count = df.count()
    rows_per_shard = get_rows_per_shard(df.sparkSession, row_count)
    if row_count < _MIN_SHARDS * rows_per_shard:
        return None
    stride = min(_SAMPLES_PER_SHARD, rows_per_shard)
    key_window = Window.partitionBy(*keys)
    quantiles = (
        df.selectExpr(*keys, f"{sort_key} AS _cut")
        .sample(stride / rows_per_shard, seed=0)
        .withColumns(
            {
                "_nth": F.row_number().over(key_window.orderBy("_cut")),
                "_sampled": F.count("*").over(key_window),
            }
        )
        .filter(f"_nth % {stride} = 0 AND _sampled >= {_MIN_SHARDS * stride}")
    )
    boundaries = Cuts.at(quantiles, keys, "_cut")
    return boundaries if boundaries.longest else None
