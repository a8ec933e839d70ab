"""Build responses to gap and reason requests in bulk, as rows or JSON documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import times
from lacuna.plans import answers
from lacuna.schemas import COLLECTIONS, GAPS, GET_REQUESTS, REASONS, TOLERANCES
from lacuna.sources.gets import checked_gap_requests, reason_requests
from lacuna.storage.documents import render_documents
from lacuna.storage.quarantine import upsert_quarantine_records, to_quarantine_records
from lacuna.storage.state import Snapshot, StateStore

# Maximum size of an inline response, and the response body used when no gaps match.
MAX_RESPONSE_BYTES = 6 * 1024 * 1024
NO_GAPS_DOCUMENT = '{"message": "No qualifying time gaps found."}'


def _record_errors(store: StateStore, requests: DataFrame) -> None:
    errors = to_quarantine_records(
        requests,
        GET_REQUESTS.name,
        GET_REQUESTS.key,
        "parameters",
        "nullif(status, 'ok')",
    )
    store.update(lambda _: [upsert_quarantine_records(errors)])


def _get_valid_requests(requests: DataFrame, state: Snapshot) -> DataFrame:
    return answers.with_request_tolerance(
        requests.filter("status = 'ok'"), state.read(TOLERANCES)
    )


def answer_gaps(store: StateStore, gets: DataFrame, as_of: datetime) -> DataFrame:
    """Return rows for valid gap requests. Quarantine invalid ones so errors are not mistaken for "no gaps"."""
    state = store.snapshot()
    requests = checked_gap_requests(gets, state.read(COLLECTIONS))
    _record_errors(store, requests)
    return answers.gap_answers(
        _get_valid_requests(requests, state),
        state.read(GAPS),
        state.read(REASONS),
        as_of,
    ).drop("ongoing")


def answer_reasons(store: StateStore, gets: DataFrame) -> DataFrame:
    """Return rows for valid reason requests and quarantine invalid ones."""
    requests = reason_requests(gets)
    _record_errors(store, requests)
    return answers.reason_answers(requests.filter("status = 'ok'"), store.read(REASONS))


def gap_documents(
    state: Snapshot,
    gets: DataFrame,
    as_of: datetime,
    location: str,
    size_limit: int = MAX_RESPONSE_BYTES,
) -> DataFrame:
    """Render a JSON response per valid gap request, writing those over ``size_limit`` bytes to ``<location>/gaps``."""
    requests = _get_valid_requests(
        checked_gap_requests(gets, state.read(COLLECTIONS)), state
    )
    rows = answers.gap_answers(requests, state.read(GAPS), state.read(REASONS), as_of)
    bounds = [times.render("start_ts"), times.render("end_ts")]
    item_json = F.to_json(
        F.when(F.col("ongoing"), F.array(*bounds)).otherwise(F.array(*bounds, "reason"))
    )
    envelope = {
        "before": F.lit('{"timeGaps":['),
        "after": F.format_string('],"gapTolerance":%s}', "tolerance"),
        "if_empty": F.lit(NO_GAPS_DOCUMENT),
    }
    documents = render_documents(
        requests.withColumns(envelope), rows, item_json, f"{location}/gaps", size_limit
    )
    return documents.join(requests, "request_id").select(
        "request_id",
        F.col("row_count").alias("gap_count"),
        F.col("tolerance").alias("gap_tolerance"),
        times.render("first_start").alias("first_start"),
        times.render("last_end").alias("last_end"),
        "size_bytes",
        "document",
        "file_path",
    )


def reason_documents(
    state: Snapshot,
    gets: DataFrame,
    location: str,
    size_limit: int = MAX_RESPONSE_BYTES,
) -> DataFrame:
    """Render reason responses like :func:`gap_documents`, writing oversized ones to ``<location>/reasons``."""
    requests = reason_requests(gets).filter("status = 'ok'")
    column_mapping = {"start_time": "start_ts", "end_time": "end_ts"}
    rows = answers.reason_answers(requests, state.read(REASONS)).withColumnsRenamed(
        column_mapping
    )
    bounds = [
        F.translate(times.render(bound), " ", "T").alias(name)
        for name, bound in column_mapping.items()
    ]
    envelope = {
        "before": F.lit('{"reasons":['),
        "after": F.lit("]}"),
        "if_empty": F.lit('{"reasons":[]}'),
    }
    item_json = F.to_json(F.struct(*bounds, "reason"))
    documents = render_documents(
        requests.withColumns(envelope),
        rows,
        item_json,
        f"{location}/reasons",
        size_limit,
    )
    return documents.selectExpr(
        "request_id", "row_count AS reason_count", "size_bytes", "document", "file_path"
    )
