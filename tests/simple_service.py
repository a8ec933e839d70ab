"""Plain-Python reference implementation of the service for tests, processing one message or request at a time."""

import json
import re
from collections import defaultdict
from datetime import datetime, timedelta

from tests.support import read_table

ISO_TIME = re.compile(
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?"
)
SECOND = timedelta(seconds=1)


def get_json_field(text, *path):
    """Return the value at the given path in a JSON string, or None if it is missing or the JSON is invalid."""
    try:
        value = json.loads(text)
        for key in path:
            value = value[key]
        return value
    except (TypeError, ValueError, LookupError):
        return None


def parse_timestamp(text, to_utc=False):
    try:
        timestamp = datetime.fromisoformat(ISO_TIME.fullmatch(text)[0])
    except (TypeError, ValueError):
        return None
    return timestamp.replace(tzinfo=None) - (
        to_utc and timestamp.utcoffset() or timedelta()
    )


def compute_coverage_interval(start, end):
    if start is None or end is None:
        return None
    return start, (
        end.replace(microsecond=0) + SECOND
        if end < datetime.max - SECOND
        else datetime.max
    )


def parse_queue_message(message):
    """Return a queue message's collection ID and coverage interval; each is None if it cannot be parsed."""
    record = get_json_field(get_json_field(message.body, "Message"), "record") or {}
    bounds = parse_timestamp(record.get("beginningDateTime")), parse_timestamp(
        record.get("endingDateTime")
    )
    coll_id = record.get("collectionId")
    return coll_id and coll_id.replace(".", "_"), compute_coverage_interval(*bounds)


def collection_id(short_name, version):
    return f"{short_name}___{version.replace('.', '_')}"


def split_collection_id(coll_id):
    short_name, version = coll_id.rsplit("___", 1)
    return short_name, version.replace("_", ".")


def merge_spans(spans):
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def subtract_span(spans, start, end):
    remainders = [
        remainder
        for low, high in spans
        for remainder in ((low, min(high, start)), (max(low, end), high))
    ]
    return [(low, high) for low, high in remainders if low < high]


def overlaps(left, right):
    return left[0] < right[1] and right[0] < left[1]


def parse_int32(value):
    if isinstance(value, str):
        value = int(value) if re.fullmatch(r" *[+-]?[0-9]+ *", value) else None
    return (
        int(value)
        if type(value) in (int, float) and -(2**31) <= int(value) < 2**31
        else None
    )


class ReferenceService:
    def __init__(self, folder):
        self.gaps = {row.collection_id: [] for row in read_table(folder, "collections")}
        for row in read_table(folder, "gaps"):
            self.gaps[row.collection_id].append((row.start_ts, row.end_ts))
        self.reasons = defaultdict(list)
        for row in read_table(folder, "reasons"):
            self.reasons[row.collection_id].append(
                (row.start_ts, row.end_ts, row.reason)
            )
        self.tolerances = {
            (row.shortname, row.versionid): row.granulegap
            for row in read_table(folder, "tolerances")
        }
        self.catalog = {
            (row.short_name, row.version_id): row.body
            for row in read_table(folder, "catalog_collections")
        }
        self.listed = defaultdict(list)
        self.backfilled = set()

    def land_page(self, page):
        coll_id = f"{page.short_name}___{page.version_id}".replace(".", "_")
        entries = get_json_field(page.body, "feed", "entry") or []
        spans = [
            compute_coverage_interval(
                parse_timestamp(entry.get("time_start")),
                parse_timestamp(entry.get("time_end")),
            )
            for entry in entries
        ]
        spans = merge_spans(span for span in spans if span and span[0] < span[1])
        self.listed[coll_id] += spans
        if coll_id in self.backfilled:
            self.ingest(coll_id, spans)

    def ingest(self, coll_id, spans):
        for span in spans:
            self.gaps[coll_id] = subtract_span(self.gaps[coll_id], *span)

    def onboard(self, coll_id, forced):
        """Register or backfill a collection and return the outcome."""
        outcome = "backfill" if forced else "skip"
        if coll_id not in self.gaps:
            path = ("items", 0, "umm", "TemporalExtents", 0, "RangeDateTimes", 0)
            bounds = (
                get_json_field(self.catalog.get(split_collection_id(coll_id)), *path)
                or {}
            )
            start = parse_timestamp(bounds.get("BeginningDateTime"))
            end = (
                datetime.max
                if bounds.get("EndingDateTime") is None
                else parse_timestamp(bounds["EndingDateTime"])
            )
            if not (start and end and start < end):
                return "failed"
            self.gaps[coll_id], outcome = [(start, end)], "init"
        if outcome != "skip":
            self.backfilled.add(coll_id)
            self.ingest(coll_id, self.listed[coll_id])
        return outcome

    def post_config(self, body):
        entries = get_json_field(body, "collections")
        if entries is None or any(
            None in (entry.get("short_name"), entry.get("version")) for entry in entries
        ):
            return
        for entry in entries:
            collection_key = entry["short_name"], entry["version"]
            if (tolerance := parse_int32(entry.get("tolerance"))) is not None:
                self.tolerances[collection_key] = tolerance
            self.onboard(
                collection_id(*collection_key),
                (get_json_field(body, "backfill") or "").lower() == "force",
            )

    def post_reasons(self, body):
        """Validate and store a request's reasons, returning the outcome and the number added."""
        entries = get_json_field(body, "reasons")
        if entries is None:
            return "bad_request", 0
        new_reasons = []
        for entry in entries:
            if any(
                entry.get(field) is None
                for field in ("shortname", "version", "start_ts", "end_ts", "reason")
            ):
                return "invalid", 0
            coll_id = collection_id(entry["shortname"], entry["version"])
            start = parse_timestamp(entry["start_ts"], to_utc=True)
            end = parse_timestamp(entry["end_ts"], to_utc=True)
            if not (
                start
                and end
                and end - start >= SECOND
                and len(entry["reason"]) <= 255
                and coll_id in self.gaps
            ):
                return "invalid", 0
            new_reasons.append((coll_id, (start, end, entry["reason"])))
        for index, (coll_id, reason) in enumerate(new_reasons):
            prior_reasons = self.reasons[coll_id] + [
                other for other_id, other in new_reasons[:index] if other_id == coll_id
            ]
            if any(overlaps(reason, other) for other in prior_reasons):
                return "conflict", 0
        for coll_id, reason in new_reasons:
            self.reasons[coll_id].append(reason)
        return "added", len(new_reasons)

    def deliver(self, kind, messages):
        spans_by_collection = defaultdict(list)
        for message in messages:
            coll_id, span = parse_queue_message(message)
            spans_by_collection[coll_id].append(span)
        for coll_id, spans in spans_by_collection.items():
            if coll_id in self.gaps and all(
                span and span[0] <= span[1] for span in spans
            ):
                spans = [span for span in spans if span[0] < span[1]]
                if kind == "ingest":
                    self.ingest(coll_id, spans)
                else:
                    self.gaps[coll_id] = merge_spans(self.gaps[coll_id] + spans)

    def reason_rows(self, coll_id, window):
        return [reason for reason in self.reasons[coll_id] if overlaps(reason, window)]

    def gap_rows(
        self,
        coll_id,
        now,
        window=(datetime.min, datetime.max),
        tolerance=0,
        unknown_only=False,
    ):
        reasons, rows = self.reason_rows(coll_id, window), []
        for gap in merge_spans(self.gaps[coll_id]):
            if overlaps(gap, window):
                clipped_reasons = [
                    (max(gap[0], start), min(gap[1], end), text)
                    for start, end, text in reasons
                    if overlaps(gap, (start, end))
                ]
                rows += clipped_reasons or [(*gap, None)]
        rows = sorted(
            row
            for row in rows
            if row[1] - row[0] >= tolerance * SECOND
            and not (unknown_only and row[2] is not None)
        )
        if rows and rows[-1][1].year == 9999:
            rows[-1] = (rows[-1][0], now, None)
        return rows
