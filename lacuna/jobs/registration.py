"""Onboard collections from individual requests or uploaded lists.

A new collection is registered with a single gap covering its full temporal extent. The backfill is
a separate commit, so live granules are accepted in the meantime, and a job interrupted between the
two commits completes on rerun.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.functions import ids
from lacuna.jobs.backfill import backfill_collections
from lacuna.jobs.gap_table import add_gaps
from lacuna.plans.registration import NEEDS_BACKFILL, last_tolerances, with_outcome
from lacuna.schemas import (
    COLLECTION_LISTS,
    COLLECTIONS,
    GAPS,
    POST_REQUESTS,
    TOLERANCES,
    Table,
)
from lacuna.sources.lists import parse_lists
from lacuna.sources.posts import ENTRY_ORDER, registration_entries
from lacuna.sources.registry import NAME_AND_VERSION, get_extents, filter_by_collections
from lacuna.storage.quarantine import upsert_quarantine_records, to_quarantine_records
from lacuna.storage.scratch import materialize
from lacuna.storage.state import Change, Snapshot, StateStore, replace, upsert

REGISTRATIONS = Table(
    "registrations",
    "request_id bigint, entry_no int, collection_id string, outcome string, extent_start timestamp_ntz, "
    "extent_end timestamp_ntz",
    ("request_id", "entry_no"),
)
LISTED_COLLECTIONS = Table(
    "listed_collections",
    "collection_id string, outcome string, line_count bigint, last_tolerance int",
    ("collection_id",),
)


class RegistrationResult(NamedTuple):
    """Per-entry outcomes, the state changes that record them (excluding gaps), and the records to quarantine."""

    outcomes: DataFrame
    records: list[Change]
    refused: DataFrame


def _get_new_collections(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("outcome = 'init'").selectExpr(
        "collection_id",
        "extent_start AS temporal_extent_start",
        "extent_end AS temporal_extent_end",
    )


def _seed_gaps(outcomes: DataFrame) -> Change:
    return add_gaps(get_extents(_get_new_collections(outcomes)))


def _get_rejected_entries(entries: DataFrame) -> DataFrame:
    has_invalid_tolerance = "tolerance IS NULL AND tolerance_as_written IS NOT NULL"
    cause = f"CASE WHEN entry_no = 0 THEN 'rejected' WHEN {has_invalid_tolerance} THEN 'bad_tolerance' END"
    return to_quarantine_records(
        entries,
        POST_REQUESTS.name,
        REGISTRATIONS.key,
        "coalesce(body, tolerance_as_written)",
        cause,
    )


def store_tolerances(store: StateStore, posts: DataFrame) -> Snapshot:
    """Upsert only the tolerances from registration requests; the last write wins."""

    def build_changes(_: Snapshot) -> list[Change]:
        entries = materialize(registration_entries(posts))
        return [
            upsert(TOLERANCES, last_tolerances(entries, ENTRY_ORDER)),
            upsert_quarantine_records(_get_rejected_entries(entries)),
        ]

    return store.update(build_changes)


def process_registration_requests(
    state: Snapshot, posts: DataFrame, catalog: DataFrame
) -> RegistrationResult:
    """Compute outcomes and state changes for unprocessed registration requests."""
    entries = materialize(
        registration_entries(
            posts.join(state.read(REGISTRATIONS), "request_id", "left_anti")
        )
    )
    requested = entries.select(*ENTRY_ORDER, "collection_id", "forced")
    outcomes = materialize(
        with_outcome(requested, ENTRY_ORDER, state.read(COLLECTIONS), catalog)
    )
    failed_entries = outcomes.filter("outcome = 'failed'")
    quarantined = to_quarantine_records(
        failed_entries,
        POST_REQUESTS.name,
        REGISTRATIONS.key,
        payload="collection_id",
        cause="outcome",
    )
    changes = [
        upsert(COLLECTIONS, _get_new_collections(outcomes)),
        upsert(REGISTRATIONS, outcomes),
        upsert(TOLERANCES, last_tolerances(entries, ENTRY_ORDER)),
    ]
    return RegistrationResult(
        outcomes, changes, _get_rejected_entries(entries).unionByName(quarantined)
    )


def register(store: StateStore, posts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Register the requested collections, seed their gaps, store their tolerances, and return each entry's outcome.

    Idempotent: a previously processed request keeps its outcome and is not applied again.
    """

    def build_changes(state: Snapshot) -> list[Change]:
        result = process_registration_requests(state, posts, catalog)
        return [
            *result.records,
            _seed_gaps(result.outcomes),
            upsert_quarantine_records(result.refused),
        ]

    return (
        store.update(build_changes)
        .read(REGISTRATIONS)
        .join(posts.select("request_id"), "request_id", "left_semi")
    )


def onboard(
    store: StateStore, posts: DataFrame, catalog: DataFrame, pages: DataFrame
) -> DataFrame:
    """Register the requested collections, backfill those that are new or forced, and return their gaps."""
    backfill_ids = (
        register(store, posts, catalog)
        .filter(NEEDS_BACKFILL)
        .select("collection_id")
        .distinct()
    )
    return filter_by_collections(
        backfill_collections(store, pages, backfill_ids).read(GAPS), backfill_ids
    )


def onboard_lists(
    store: StateStore, lists: DataFrame, catalog: DataFrame, pages: DataFrame
) -> DataFrame:
    """Register or force a backfill for every listed collection, and return each with its outcome and gap count."""

    def build_changes(state: Snapshot) -> list[Change]:
        line_key = COLLECTION_LISTS.key
        lines = materialize(
            parse_lists(lists).withColumn(
                "collection_id", ids.collection_id(*NAME_AND_VERSION)
            )
        )
        requested = (
            lines.filter("status = 'ok'")
            .groupBy("collection_id")
            .agg(
                F.count("*").alias("line_count"),
                F.expr(
                    "max_by(tolerance, (list_id, line_no)) FILTER (WHERE tolerance IS NOT NULL) AS last_tolerance"
                ),
                F.lit(True).alias("forced"),
            )
        )
        outcomes = materialize(
            with_outcome(requested, [], state.read(COLLECTIONS), catalog)
        )
        cause = "CASE WHEN status = 'skipped' THEN status WHEN bad_tolerance THEN 'bad_tolerance' END"
        return [
            upsert(COLLECTIONS, _get_new_collections(outcomes)),
            _seed_gaps(outcomes),
            replace(LISTED_COLLECTIONS, outcomes),
            upsert(
                TOLERANCES,
                last_tolerances(lines, line_key).withColumn("request_id", F.lit(None)),
            ),
            upsert_quarantine_records(
                to_quarantine_records(
                    lines, COLLECTION_LISTS.name, line_key, "line_text", cause
                )
            ),
        ]

    listed = store.update(build_changes).read(LISTED_COLLECTIONS)
    gaps = backfill_collections(store, pages, listed.filter(NEEDS_BACKFILL)).read(GAPS)
    with_gap_counts = listed.join(
        gaps.groupBy("collection_id").count(), "collection_id", "left"
    )
    return with_gap_counts.selectExpr(
        *listed.columns, f"IF({NEEDS_BACKFILL}, coalesce(count, 0), NULL) AS gap_count"
    )
