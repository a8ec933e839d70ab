"""Reference model of the service with automatic retries, processing one update, POST request or page at a time."""

import heapq
from collections import Counter, defaultdict
from datetime import datetime

from tests.simple_service import (
    SECOND,
    ReferenceService,
    parse_queue_message,
    merge_spans,
    overlaps,
)
from tests.support import read_table

UPDATE, PAGE, POST = range(3)
RETRY_DELAYS = {"ingest": 60 * SECOND, "delete": 10 * SECOND}
MAX_ATTEMPTS = 3


class RetryingService(ReferenceService):
    """Replay a directory's feeds to completion, recording each message's final outcome in ``settled``."""

    def __init__(self, folder):
        super().__init__(folder)
        self.settled = Counter()
        self.updates = defaultdict(list)
        pages = {page.page_id: page for page in read_table(folder, "granule_pages")}
        posts = {
            post.request_id: post
            for post in read_table(folder, "post_requests")
            if post.endpoint == "config"
        }
        self.agenda = sorted(
            [(page.fetched_at, PAGE, page_id) for page_id, page in pages.items()]
            + [
                (post.received_at, POST, request_id)
                for request_id, post in posts.items()
            ]
        )
        self.schedule_first_deliveries(
            sorted(read_table(folder, "queue_messages"), key=lambda row: row.batch_id)
        )
        while self.agenda:
            timestamp, event_type, event_id, *_ = event_key = heapq.heappop(self.agenda)
            if event_type == UPDATE:
                self.run_update(timestamp, self.updates.pop(event_key))
            elif event_type == PAGE:
                self.land_page(pages[event_id])
            else:
                self.post_config(posts[event_id].body)

    def gap_table(self):
        return Counter(
            (collection_id, *gap)
            for collection_id, gaps in self.gaps.items()
            for gap in merge_spans(gaps)
        )

    def schedule_first_deliveries(self, deliveries):
        batch_times = {}
        max_sent_at = datetime.min
        first_deliveries = {}
        for row in deliveries:
            batch_times[row.batch_id] = max_sent_at = max(max_sent_at, row.sent_at)
            first_deliveries.setdefault(row.message_id, row)
        for message in first_deliveries.values():
            self.schedule(batch_times[message.batch_id], message, 1)

    def schedule(self, timestamp, message, attempt):
        event_key = timestamp, UPDATE, message.batch_id, message.kind == "delete"
        if event_key not in self.updates:
            heapq.heappush(self.agenda, event_key)
        self.updates[event_key].append((message, attempt))

    def own_cause(self, collection_id, span):
        if collection_id not in self.gaps:
            return "undecodable" if collection_id is None else "unregistered"
        return "bad_time" if not span else "reversed" if span[0] > span[1] else None

    def run_update(self, timestamp, attempts):
        granules = [parse_queue_message(message) for message, _ in attempts]
        failed_collections = {
            collection_id
            for collection_id, span in granules
            if self.own_cause(collection_id, span)
        }
        previous_gaps = {
            collection_id: merge_spans(self.gaps.get(collection_id, []))
            for collection_id in {collection_id for collection_id, _ in granules}
        }
        for (message, attempt), (collection_id, span) in zip(attempts, granules):
            cause = self.own_cause(collection_id, span) or (
                "sibling"
                if attempt == 1 and collection_id in failed_collections
                else None
            )
            last_attempt = message.message_id, message.kind, attempt, timestamp
            spans = [] if cause or span[0] == span[1] else [span]
            if cause and attempt < MAX_ATTEMPTS:
                self.schedule(
                    timestamp + RETRY_DELAYS[message.kind], message, attempt + 1
                )
            elif cause:
                self.settled[*last_attempt, "dead_letter", cause, None] += 1
            elif message.kind == "ingest":
                self.ingest(collection_id, spans)
                self.settled[*last_attempt, "applied", None, None] += 1
            else:
                self.gaps[collection_id] = merge_spans(self.gaps[collection_id] + spans)
                overlap_count = sum(
                    overlaps(gap, deleted_span)
                    for gap in previous_gaps[collection_id]
                    for deleted_span in spans
                )
                self.settled[*last_attempt, "applied", None, overlap_count] += 1
