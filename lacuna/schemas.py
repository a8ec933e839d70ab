"""Schemas and keys of the tables that jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_TIMESTAMP_TYPE = "timestamp_ntz"
_INTERVAL_DDL = (
    f"collection_id string, start_ts {_TIMESTAMP_TYPE}, end_ts {_TIMESTAMP_TYPE}"
)
_INTERVAL_KEY = ("collection_id", "start_ts", "end_ts")
# Spark does not push timestamp_ntz predicates down to Parquet, so interval bounds are also stored as epoch days.
BOUND_DAY_COLUMNS = {
    "_start_day": "unix_date(date(start_ts))",
    "_end_day": "unix_date(date(end_ts))",
}


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema and primary key columns."""

    name: str
    schema: str
    key: tuple[str, ...]

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def scan_aids(self) -> dict[str, str]:
        """SQL expressions for integer columns stored only for data skipping. Adopted files lack these columns."""
        return BOUND_DAY_COLUMNS if self.key == _INTERVAL_KEY else {}

    @property
    def layout(self) -> tuple[str, ...]:
        """SQL sort expressions for stored rows, enabling data skipping by key and, for intervals, by time."""
        return ("_end_day div 32", *self.key) if self.scan_aids else self.key

    def conform(self, rows: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select and cast columns to match this table's schema, then append any ``extra_exprs``."""
        return rows.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.types.items()
            ],
            *extra_exprs,
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as an empty relation."""
        return self.conform(
            spark.range(1)
            .filter("false")
            .selectExpr(*[f"NULL AS {name}" for name in self.columns])
        )


# Core tables holding the archive's state.
COLLECTIONS = Table(
    "collections",
    f"collection_id string, temporal_extent_start {_TIMESTAMP_TYPE}, temporal_extent_end {_TIMESTAMP_TYPE}",
    ("collection_id",),
)
GAPS = Table("gaps", f"gap_id bigint, {_INTERVAL_DDL}", _INTERVAL_KEY)
REASONS = Table("reasons", f"{_INTERVAL_DDL}, reason string", _INTERVAL_KEY)
TOLERANCES = Table(
    "tolerances",
    "shortname string, versionid string, granulegap int, request_id bigint",
    ("shortname", "versionid"),
)
CORE_TABLES = (COLLECTIONS, GAPS, REASONS, TOLERANCES)

# Input tables. Rows with the same key are duplicates.
GRANULE_EVENTS = Table(
    "granule_events",
    f"event_id bigint, collection_id string, granule_id string, kind string, start_ts {_TIMESTAMP_TYPE}, end_ts {_TIMESTAMP_TYPE}, "
    f"received_at {_TIMESTAMP_TYPE}",
    ("event_id",),
)
TOPIC_MESSAGES = Table(
    "topic_messages",
    f"message_id string, published_at {_TIMESTAMP_TYPE}, payload string",
    ("message_id",),
)
QUEUE_MESSAGES = Table(
    "queue_messages",
    f"message_id string, batch_id bigint, kind string, sent_at {_TIMESTAMP_TYPE}, body string",
    ("batch_id", "message_id"),
)
CATALOG_COLLECTIONS = Table(
    "catalog_collections",
    "short_name string, version_id string, granule_hits bigint, body string",
    ("short_name", "version_id"),
)
GRANULE_PAGES = Table(
    "granule_pages",
    f"page_id bigint, short_name string, version_id string, fetched_at {_TIMESTAMP_TYPE}, body string",
    ("page_id",),
)
POST_REQUESTS = Table(
    "post_requests",
    f"request_id bigint, received_at {_TIMESTAMP_TYPE}, endpoint string, body string",
    ("request_id",),
)
GET_REQUESTS = Table(
    "get_requests",
    f"request_id bigint, received_at {_TIMESTAMP_TYPE}, endpoint string, short_name string, version_id string, "
    "start_date string, end_date string, use_tolerance string, known_gap string, output_format string",
    ("request_id",),
)
COLLECTION_LISTS = Table(
    "collection_lists",
    "list_id bigint, line_no int, line_text string",
    ("list_id", "line_no"),
)

# Input records rejected by a job. Tables written by a single job are declared alongside that job.
QUARANTINE = Table(
    "quarantine",
    "source string, record_id string, collection_id string, cause string, payload string",
    ("source", "record_id", "cause"),
)
