"""Parse, route and serialize granule notifications for the topic and the ingest and delete queues."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions import ids, times
from lacuna.functions.text import with_columns_evaluated_once, with_parsed_json
from lacuna.storage.sizes import repartition_for_parallelism

# The workflows whose completion means that a granule was ingested.
INGEST_WORKFLOWS = ("exec/PublishGranule", "exec/UpdateMetadata")

# Notification record schema, using the producers' field names.
_GRANULE_FIELDS = "granuleId string, collectionId string, beginningDateTime string, endingDateTime string"
_QUEUE_PAYLOAD_SCHEMA = f"record struct<{_GRANULE_FIELDS}>"
_TOPIC_PAYLOAD_SCHEMA = (
    f"event string, record struct<{_GRANULE_FIELDS}, status string, execution string>"
)


def route_notifications(
    topic_messages: DataFrame, workflows: Sequence[str] = INGEST_WORKFLOWS
) -> DataFrame:
    """Add each notification's parsed ``record`` and its destination queue as ``kind`` (null if unrouted)."""
    from_workflow = reduce(
        or_,
        [F.col("_note.record.execution").startswith(name) for name in workflows],
        F.lit(False),
    )
    event = F.col("_note.event")
    queue = F.when(event == "Delete", "delete").when(
        event.isNotNull() & from_workflow, "ingest"
    )
    kind = F.when(F.col("_note.record.status") == "completed", queue)
    parsed = with_parsed_json(
        repartition_for_parallelism(topic_messages),
        "_note",
        "payload",
        _TOPIC_PAYLOAD_SCHEMA,
    )
    return parsed.select(*topic_messages.columns, kind.alias("kind"), "_note.record")


def with_granule_columns(records: DataFrame) -> DataFrame:
    """Flatten ``record`` into typed ``collection_id``, ``granule_id``, ``start_ts`` and ``end_ts`` columns."""
    return with_columns_evaluated_once(
        records,
        collection_id=ids.replace_dots("record.collectionId"),
        granule_id=F.col("record.granuleId"),
        start_ts=times.parse_wall_time("record.beginningDateTime"),
        end_ts=times.parse_wall_time("record.endingDateTime"),
    ).drop("record")


def get_routed_granules(
    topic_messages: DataFrame, workflows: Sequence[str] = INGEST_WORKFLOWS
) -> DataFrame:
    """Return the notifications routed to a queue, with their ``kind`` and typed granule columns."""
    return with_granule_columns(
        route_notifications(topic_messages, workflows).filter("kind IS NOT NULL")
    )


def decode(queue_messages: DataFrame) -> DataFrame:
    """Add granule columns parsed from the double-encoded JSON ``body``. Unparseable values become null."""
    envelopes = with_parsed_json(
        repartition_for_parallelism(queue_messages),
        "_envelope",
        "body",
        "Message string",
    )
    notifications = with_parsed_json(
        envelopes, "_note", "_envelope.Message", _QUEUE_PAYLOAD_SCHEMA
    )
    return with_granule_columns(
        notifications.select(*queue_messages.columns, "_note.record")
    )


def wrap_in_envelope(payload: Column) -> Column:
    """Build a JSON queue message body with ``payload`` in its ``Message`` field."""
    return F.to_json(F.struct(payload.alias("Message")))


def build_granule_payload(
    collection_column: str, start_column: str, end_column: str
) -> Column:
    """Build a JSON granule notification from the given string columns."""
    record = F.struct(
        F.col(start_column).alias("beginningDateTime"),
        F.col(end_column).alias("endingDateTime"),
        F.col(collection_column).alias("collectionId"),
    )
    return F.to_json(F.struct(record.alias("record")))
