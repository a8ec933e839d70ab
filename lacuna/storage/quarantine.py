"""A shared quarantine table for rejected input, so that bad records never fail a job or get silently dropped."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from lacuna.schemas import QUARANTINE
from lacuna.storage.state import Change, upsert


def to_quarantine_records(
    df: DataFrame,
    source: str,
    id_columns: Sequence[str],
    payload: str,
    cause: str = "cause",
) -> DataFrame:
    """Convert rows with a non-null ``cause`` to quarantine records. ``payload`` and ``cause`` are SQL expressions."""
    return df.selectExpr(
        f"'{source}' AS source",
        f"concat_ws('/', {', '.join(id_columns)}) AS record_id",
        (
            "collection_id"
            if "collection_id" in df.columns
            else "string(NULL) AS collection_id"
        ),
        f"{cause} AS cause",
        f"{payload} AS payload",
    ).filter("cause IS NOT NULL")


def json_payload_sql(*columns: str) -> str:
    """Return a SQL expression that serializes the given columns as a JSON payload."""
    return (
        f"to_json(struct({', '.join(f'string({name}) AS {name}' for name in columns)}))"
    )


def upsert_quarantine_records(*record_dfs: DataFrame) -> Change:
    """Build a change that deduplicates the records and upserts them into the quarantine table."""
    return upsert(QUARANTINE, reduce(DataFrame.unionByName, record_dfs).distinct())
