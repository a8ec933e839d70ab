"""Input builders for individual test scenarios. All names, messages and requests are synthetic."""

import json
from collections import Counter

from lacuna import schemas
from lacuna.jobs.upkeep import bootstrap
from tests.support import at, frame, make_queue_body, collect_row_counts

SEA, ICE = "SEA___1_0", "ICE___2"


def make_timestamp(text):
    """Parse an ``MM-DD`` string with an optional time as a timestamp in the year 2000."""
    return at(f"2000-{text}")


def span(start, end, collection_id=SEA):
    return collection_id, make_timestamp(start), make_timestamp(end)


def seed_store(store, gaps=(), reasons=(), tolerances=(), collections=(SEA, ICE)):
    """Populate a new store, giving every collection a temporal extent from 2000 to 2100."""
    rows_by_table = {
        schemas.COLLECTIONS: [
            (name, at("2000-01-01"), at("2100-01-01")) for name in collections
        ],
        schemas.GAPS: [(gap_id, *gap) for gap_id, gap in enumerate(gaps)],
        schemas.REASONS: reasons,
        schemas.TOLERANCES: tolerances,
    }
    return bootstrap(
        store,
        {
            table: frame(store.spark, table.schema, rows)
            for table, rows in rows_by_table.items()
        },
    )


def collect_gaps(state):
    return collect_row_counts(
        state.read(schemas.GAPS), "collection_id", "start_ts", "end_ts"
    )


def count_quarantine_causes(state):
    return Counter(row.cause for row in state.read(schemas.QUARANTINE).collect())


def collect_table_contents(state, *extra_tables):
    return [
        collect_row_counts(state.read(table))
        for table in (*schemas.CORE_TABLES, schemas.QUARANTINE, *extra_tables)
    ]


def record(first_day, last_day, collection_id="SEA___1.0"):
    """Build a granule record covering full days from ``first_day`` through ``last_day``."""
    return {
        "collectionId": collection_id,
        "beginningDateTime": f"2000-{first_day}T00:00:00.000Z",
        "endingDateTime": f"2000-{last_day}T23:59:59.000Z",
    }


def make_queue_message(message_id, batch_id, kind, granule):
    return (
        message_id,
        batch_id,
        kind,
        make_timestamp("01-01"),
        make_queue_body(json.dumps({"record": granule})),
    )


def notification(
    name, published_at, event_type, granule, execution="exec/PublishGranule:1"
):
    payload = {
        "event": event_type,
        "record": {**granule, "status": "completed", "execution": execution},
    }
    return name, make_timestamp(published_at), json.dumps(payload)


def event(event_id, kind, first_day, last_day, received_at, collection_id=SEA):
    return (
        event_id,
        collection_id,
        f"G{event_id}",
        kind,
        make_timestamp(first_day),
        make_timestamp(f"{last_day} 23:59:59"),
        make_timestamp(received_at),
    )


def page(page_id, name, version, *date_ranges):
    entries = [
        {
            "id": first,
            "time_start": f"2000-{first}",
            "time_end": f"2000-{last}T23:59:59Z",
        }
        for first, last in date_ranges
    ]
    return (
        page_id,
        name,
        version,
        make_timestamp("01-01"),
        json.dumps({"feed": {"entry": entries}}),
    )


def description(name, version, start, end):
    bounds = {"BeginningDateTime": f"2000-{start}", "EndingDateTime": f"2000-{end}"}
    return (
        name,
        version,
        1,
        json.dumps(
            {"items": [{"umm": {"TemporalExtents": [{"RangeDateTimes": [bounds]}]}}]}
        ),
    )


def make_post_request(request_id, endpoint, **body):
    return request_id, make_timestamp("01-01"), endpoint, json.dumps(body)


def get(
    request_id,
    endpoint,
    name="SEA",
    version="1.0",
    start=None,
    end=None,
    tolerance=None,
    known=None,
    output=None,
):
    return (
        request_id,
        make_timestamp("01-01"),
        endpoint,
        name,
        version,
        start,
        end,
        tolerance,
        known,
        output,
    )
