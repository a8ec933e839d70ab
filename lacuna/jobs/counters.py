"""Maintain running counts in the state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.intervals import union_all
from lacuna.operators.lookup import lookup
from lacuna.schemas import Table
from lacuna.storage.scratch import materialize_if_expensive
from lacuna.storage.state import Change, Snapshot, upsert


def add_counts(state: Snapshot, table: Table, batch_counts: DataFrame) -> Change:
    """Return an upsert that adds ``batch_counts`` to the running totals in ``table``."""
    batch_counts = materialize_if_expensive(batch_counts)
    existing_counts = state.read_part(
        table, lambda df: lookup(df, batch_counts, table.key, "left_semi")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in table.columns if name not in table.key
    ]
    return upsert(
        table,
        union_all(existing_counts, batch_counts).groupBy(*table.key).agg(*sum_exprs),
    )
