"""Store the reasons that operators post for known gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lacuna.plans.explanations import resolve_post_requests
from lacuna.schemas import COLLECTIONS, POST_REQUESTS, REASONS, Table
from lacuna.sources.posts import checked_reason_entries
from lacuna.storage.quarantine import upsert_quarantine_records, to_quarantine_records
from lacuna.storage.state import Change, Snapshot, StateStore, upsert

REASON_POSTS = Table(
    "reason_posts", "request_id bigint, outcome string, rows_added int", ("request_id",)
)


def add_reasons(store: StateStore, posts: DataFrame) -> DataFrame:
    """Store the reasons from all accepted requests, and return each request's outcome.

    Idempotent: a previously processed request keeps its outcome and is not applied again.
    """

    def build_changes(state: Snapshot) -> list[Change]:
        new_requests = posts.join(state.read(REASON_POSTS), "request_id", "left_anti")
        outcomes, accepted = resolve_post_requests(
            checked_reason_entries(new_requests, state.read(COLLECTIONS)),
            state.read(REASONS),
        )
        rejected = to_quarantine_records(
            outcomes.join(posts, "request_id"),
            POST_REQUESTS.name,
            POST_REQUESTS.key,
            "body",
        )
        return [
            upsert(REASONS, accepted),
            upsert(REASON_POSTS, outcomes),
            upsert_quarantine_records(rejected),
        ]

    return (
        store.update(build_changes)
        .read(REASON_POSTS)
        .join(posts.select("request_id"), "request_id", "left_semi")
    )
