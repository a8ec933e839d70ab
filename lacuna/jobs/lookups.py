"""Single-collection queries for interactive use. The collection filter is pushed down to the Parquet scans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.jobs.reports import REPORT_FILES, read_reports
from lacuna.plans import answers
from lacuna.schemas import COLLECTIONS, GAPS, GET_REQUESTS, REASONS, TOLERANCES
from lacuna.sources.gets import checked_gap_requests, reason_requests, report_requests
from lacuna.storage.state import Snapshot


class BadRequest(ValueError):
    """Raised for invalid parameters or an unregistered collection. The message is the request status."""


def time_gaps(
    state: Snapshot,
    short_name: str,
    version: str,
    as_of: datetime,
    start_date: str | None = None,
    end_date: str | None = None,
    use_tolerance: bool = False,
    unknown_only: bool = False,
) -> DataFrame:
    """Return a collection's gaps between two dates, with their reasons, ordered by start time."""
    flags = {"use_tolerance": str(use_tolerance), "known_gap": str(unknown_only)}
    raw_request = _build_request(
        state,
        "gaps",
        short_name,
        version,
        start_date=start_date,
        end_date=end_date,
        **flags,
    )
    request = checked_gap_requests(raw_request, state.read(COLLECTIONS))
    collection_filter = F.col("collection_id") == _get_collection_id(request)
    request = answers.with_request_tolerance(
        request, state.read(TOLERANCES).filter(F.col("shortname") == short_name)
    )
    gaps = answers.gap_answers(
        request,
        state.read(GAPS).filter(collection_filter),
        state.read(REASONS).filter(collection_filter),
        as_of,
    )
    return gaps.select("start_ts", "end_ts", "reason").orderBy("start_ts")


def known_gaps(
    state: Snapshot,
    short_name: str,
    version: str,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Return a collection's recorded gap reasons that overlap an ISO timestamp range, ordered by start time."""
    raw_request = _build_request(
        state, "reasons", short_name, version, start_date=start_date, end_date=end_date
    )
    request = reason_requests(raw_request)
    reasons = state.read(REASONS).filter(
        F.col("collection_id") == _get_collection_id(request)
    )
    return (
        answers.reason_answers(request, reasons)
        .drop("request_id")
        .orderBy("start_time")
    )


def gap_report(reports: Snapshot, short_name: str, version: str) -> DataFrame:
    """Return a collection's latest report, ordered by start time. Only that collection's report file is read."""
    request = report_requests(_build_request(reports, "report", short_name, version))
    report_files = reports.read(REPORT_FILES).filter(
        F.col("collection_id") == _get_collection_id(request)
    )
    if report_files.isEmpty():
        raise BadRequest("not_found")
    return (
        read_reports(reports, report_files).drop("collection_id").orderBy("gap_begin")
    )


def _build_request(
    state: Snapshot,
    endpoint: str,
    short_name: str,
    version: str,
    **parameters: str | None,
) -> DataFrame:
    values = {
        "request_id": 0,
        "endpoint": endpoint,
        "short_name": short_name,
        "version_id": version,
        **parameters,
    }
    request = state.store.spark.range(1).select(
        *[F.lit(values.get(name)).alias(name) for name in GET_REQUESTS.columns]
    )
    return GET_REQUESTS.conform(request)


def _get_collection_id(request: DataFrame) -> str:
    status, collection_id = request.select("status", "collection_id").first()
    if status != "ok":
        raise BadRequest(status)
    return collection_id
