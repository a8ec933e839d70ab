"""Validation and processing outcomes for messages from the ingest and deletion queues.

A batch is applied atomically per collection: one invalid granule fails all messages for its
collection in that batch, without affecting any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.functions.text import first_matching_rule
from lacuna.operators.lookup import flag_key_exists
from lacuna.sources import notifications
from lacuna.sources.granules import coverage_error
from lacuna.sources.registry import flag_registered
from lacuna.storage.scratch import materialize

MAX_ATTEMPTS = 3

_TRANSACTION_KEY = ("batch_id", "kind", "collection_id")


def decode_deliveries(messages: DataFrame) -> DataFrame:
    """Decode and deduplicate deliveries, returning typed granule fields and the coverage end time."""
    columns = (
        "batch_id",
        "message_id",
        "kind",
        "collection_id",
        "granule_id",
        "start_ts",
        "end_ts",
    )
    return (
        notifications.decode(messages)
        .select(*columns)
        .distinct()
        .withColumn("cover_end", times.cover_end("end_ts"))
    )


def granule_validation_error() -> Column:
    """Return the validation error for a decoded granule's time bounds, or null. Empty coverage is allowed."""
    return F.nullif(coverage_error(), F.lit("empty"))


def failure_cause(is_registered: Column, spoiled: Column) -> Column:
    """Return the first matching failure cause for a decoded message, or null."""
    collection_error = first_matching_rule(
        undecodable="collection_id IS NULL", unregistered=~is_registered
    )
    return F.coalesce(
        collection_error,
        granule_validation_error(),
        first_matching_rule(sibling=spoiled),
    )


def flag_failed_transactions(
    decoded: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Add a ``spoiled`` flag, true if any granule in the same batch, queue and collection is invalid.

    If given, ``among`` is scanned for invalid granules instead. It should hold the same messages in a
    form that is cheaper to read.
    """
    invalid_messages = (decoded if among is None else among).filter(
        granule_validation_error().isNotNull()
    )
    return flag_key_exists(
        decoded,
        invalid_messages.select(*_TRANSACTION_KEY).distinct(),
        _TRANSACTION_KEY,
        "spoiled",
    )


def validate_messages(messages: DataFrame, collections: DataFrame) -> DataFrame:
    """Decode every row of ``messages`` and add its failure ``cause``, which is null on success.

    The JSON is parsed once and materialized, so the result is cheap to read repeatedly.
    """
    return validate_decoded_messages(
        materialize(notifications.decode(messages)), collections
    )


def validate_decoded_messages(decoded: DataFrame, collections: DataFrame) -> DataFrame:
    """Add the failure ``cause`` to decoded messages. Scans ``decoded`` twice."""
    flagged = flag_failed_transactions(
        flag_registered(decoded, collections), among=decoded
    )
    cause = failure_cause(F.col("registered"), F.col("spoiled"))
    return flagged.withColumn("cause", cause).drop("spoiled", "registered")


def validate_messages_individually(
    decoded: DataFrame, collections: DataFrame
) -> DataFrame:
    """Add the failure ``cause`` to each decoded message, ignoring other messages in its batch."""
    cause = failure_cause(F.col("registered"), spoiled=F.lit(False))
    return (
        flag_registered(decoded, collections)
        .withColumn("cause", cause)
        .drop("registered")
    )


def validate_unbatched_granules(
    granules: DataFrame, collections: DataFrame
) -> DataFrame:
    """Add the failure ``cause`` to granules received outside a batch, validating each independently."""
    collection_error = first_matching_rule(
        undecodable="collection_id IS NULL", unregistered="NOT registered"
    )
    flagged = flag_registered(granules, collections)
    return flagged.withColumn(
        "cause", F.coalesce(collection_error, coverage_error())
    ).drop("registered")


def summarize_batches(messages: DataFrame, collections: DataFrame) -> DataFrame:
    """Count the records, messages, collections and failures in each delivered batch."""
    validated = validate_decoded_messages(
        materialize(notifications.decode(messages).drop("body")), collections
    )
    per_collection = validated.groupBy(*_TRANSACTION_KEY).agg(
        F.expr("count(*) AS _records"),
        F.expr("count(DISTINCT message_id) AS _messages"),
        F.expr("bool_or(cause IS NOT NULL) AS _failed"),
    )
    return per_collection.groupBy("batch_id", "kind").agg(
        F.expr("sum(_records) AS record_count"),
        F.expr("sum(_messages) AS message_count"),
        F.expr("count(collection_id) AS collection_count"),
        F.expr("sum(IF(_failed, _messages, 0)) AS failed_messages"),
        F.expr("count_if(_failed AND collection_id IS NOT NULL) AS failed_collections"),
    )


def get_first_attempts(deliveries: DataFrame) -> DataFrame:
    """Number already deduplicated ``deliveries`` as ``attempts`` and keep the first ``MAX_ATTEMPTS`` per message."""
    attempt_number = F.row_number().over(
        Window.partitionBy("message_id").orderBy("batch_id")
    )
    return deliveries.withColumn("attempts", attempt_number).filter(
        F.col("attempts") <= MAX_ATTEMPTS
    )


def compute_message_outcomes(attempts: DataFrame) -> DataFrame:
    """Classify each message as ``applied``, ``waiting`` (pending a retry) or ``dead_letter``."""
    first_success_or_last_failure = F.expr(
        "struct(cause IS NOT NULL, IF(cause IS NULL, attempts, -attempts))"
    )
    final_attempt = F.min_by(
        F.struct("kind", "attempts", "batch_id", "cause", "body"),
        first_success_or_last_failure,
    )
    outcome = first_matching_rule(
        applied="cause IS NULL",
        dead_letter=F.col("attempts") == MAX_ATTEMPTS,
        waiting="true",
    )
    per_message = (
        attempts.groupBy("message_id")
        .agg(final_attempt.alias("_last"))
        .select("message_id", "_last.*")
    )
    return per_message.withColumn("outcome", outcome).selectExpr(
        "message_id",
        "kind",
        "attempts",
        "batch_id AS last_batch_id",
        "outcome",
        "cause AS last_cause",
        "body",
    )
