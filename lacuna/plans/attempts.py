"""In-service message retries, as an alternative to waiting for queue redelivery.

A *waiting* message is a decoded message with an ``attempts`` count and a next attempt time, ``due_at``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.operators.intervals import COLLECTION_KEY
from lacuna.operators.lookup import lookup
from lacuna.plans.deliveries import MAX_ATTEMPTS, failure_cause
from lacuna.sources.granules import IS_DELETE


@dataclass(frozen=True)
class RetryPolicy:
    """Retry delay for each queue and the maximum total attempts per message."""

    ingest_seconds: int = 60
    deletion_seconds: int = 10
    max_attempts: int = MAX_ATTEMPTS

    def __post_init__(self) -> None:
        if min(self.ingest_seconds, self.deletion_seconds, self.max_attempts) < 1:
            raise ValueError(f"delays and attempts must be at least 1, got {self}")

    def delay_us(self) -> Column:
        """Return the retry delay in microseconds for the row's message ``kind``."""
        seconds = F.when(F.expr(IS_DELETE), self.deletion_seconds).otherwise(
            self.ingest_seconds
        )
        return seconds.cast("long") * times.SECOND_US


def get_first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the row with the lowest ``batch_id`` for each message."""
    first_delivery = F.min(
        F.struct("batch_id", *deliveries.drop("batch_id", "message_id").columns)
    ).alias("_first")
    return (
        deliveries.groupBy("message_id")
        .agg(first_delivery)
        .select("message_id", "_first.*")
    )


def retry_until(
    pending: DataFrame, registry: DataFrame, until: datetime, policy: RetryPolicy
) -> DataFrame:
    """Evaluate all attempts due before ``until`` and return the last result for each attempted message.

    The result includes ``tried_at``, ``last_cause``, the ``outcome`` (``applied``, ``dead_letter`` or
    ``waiting``) and updated ``attempts`` and ``due_at``. A collection counts as registered only if its
    ``registered_at`` precedes the attempt. A batch failure (``spoiled``) affects only the first attempt.
    """

    def evaluate_attempt(attempt_number: Column) -> Column:
        tried_at = times.add_micros(
            "due_at", (attempt_number - F.col("attempts") - 1) * policy.delay_us()
        )
        is_registered = F.coalesce(F.col("registered_at") < tried_at, F.lit(False))
        cause = failure_cause(
            is_registered, spoiled=(attempt_number == 1) & F.col("spoiled")
        )
        return F.struct(
            attempt_number.alias("attempts"),
            tried_at.alias("tried_at"),
            cause.alias("last_cause"),
        )

    attempt_numbers = F.expr(
        f"sequence(attempts + 1, greatest(attempts + 1, {policy.max_attempts}))"
    )
    due_attempts = F.filter(
        F.transform(attempt_numbers, evaluate_attempt),
        lambda attempt: attempt["tried_at"] < times.timestamp_literal(until),
    )
    last_attempt = F.expr(
        "coalesce(get(filter(_made, each -> each.last_cause IS NULL), 0), try_element_at(_made, -1))"
    )
    outcome = (
        F.when(F.col("last_cause").isNull(), "applied")
        .when(F.col("attempts") >= policy.max_attempts, "dead_letter")
        .otherwise("waiting")
    )
    return (
        lookup(
            pending.filter(F.col("due_at") < times.timestamp_literal(until)),
            registry,
            COLLECTION_KEY,
            "left",
        )
        .withColumn("_made", due_attempts)
        .select(
            *pending.drop("attempts", "last_cause", "spoiled").columns,
            F.inline(F.array(last_attempt)),
        )
        .withColumns(
            {
                "outcome": outcome,
                "due_at": times.add_micros("tried_at", policy.delay_us()),
            }
        )
    )
