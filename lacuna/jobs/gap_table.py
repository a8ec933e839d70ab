"""Incremental updates and full rebuilds of the stored gap table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.intervals import merge, union_all
from lacuna.operators.overlaps import flag_overlaps, prune_to_overlap_candidates
from lacuna.operators.precedence import winners
from lacuna.plans.deliveries import validate_unbatched_granules
from lacuna.plans.updates import rebuild_gaps, apply_gap_overrides
from lacuna.schemas import GAPS, GRANULE_EVENTS, Table
from lacuna.sources.granules import IS_DELETE, IS_INGEST
from lacuna.storage.quarantine import (
    json_payload_sql,
    upsert_quarantine_records,
    to_quarantine_records,
)
from lacuna.storage.scratch import materialize
from lacuna.storage.state import (
    Change,
    Snapshot,
    StateStore,
    replace,
    diff_to_change,
    upsert,
)

# Last-write-wins state for each time interval, tracked separately for the queues and the event log.
_DECISION_SCHEMA = (
    "collection_id string, start_ts timestamp_ntz, end_ts timestamp_ntz, "
    "sequence bigint, tiebreak bigint, is_gap boolean"
)
QUEUE_DECISIONS = Table("queue_decisions", _DECISION_SCHEMA, GAPS.key)
EVENT_DECISIONS = Table("event_decisions", _DECISION_SCHEMA, GAPS.key)


def _with_gap_id(gaps: DataFrame) -> DataFrame:
    """Add ``gap_id`` as a hash of the key columns so that ids are deterministic across reruns."""
    return gaps.withColumn("gap_id", F.xxhash64(*GAPS.key))


def replace_gaps(gaps: DataFrame) -> Change:
    """Return a change that overwrites the gap table with ``gaps``."""
    return replace(GAPS, _with_gap_id(gaps))


def add_gaps(gaps: DataFrame) -> Change:
    """Return a change that upserts ``gaps`` into the gap table."""
    return upsert(GAPS, _with_gap_id(gaps))


def rewrite_gaps(before: DataFrame, after: DataFrame) -> Change:
    """Return a change that replaces the stored gaps ``before`` with ``after``. Unchanged gaps keep their rows and ids."""
    return diff_to_change(GAPS, _with_gap_id(before), _with_gap_id(after))


def find_candidate_gaps(state: Snapshot, intervals: DataFrame) -> DataFrame:
    """Return a superset of the stored gaps that overlap or are adjacent to ``intervals``."""
    return state.read_part(GAPS, lambda df: prune_to_overlap_candidates(df, intervals))


def find_overlapping_or_adjacent_gaps(
    state: Snapshot, intervals: DataFrame
) -> DataFrame:
    """Return exactly the stored gaps that overlap or are adjacent to ``intervals``, materialized for reuse."""
    flagged_gaps = flag_overlaps(
        find_candidate_gaps(state, intervals), intervals, "_met", touching=True
    )
    return materialize(flagged_gaps.filter("_met").drop("_met"))


def merge_touching_gaps(state: Snapshot) -> list[Change]:
    """Return the changes that merge all overlapping or adjacent stored gaps."""
    return [rewrite_gaps(state.read(GAPS), merge(state.read(GAPS)))]


def update_gaps(
    state: Snapshot,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame],
    intervals: DataFrame,
) -> Change:
    """Apply ``update_fn(gaps, intervals)`` to candidate gaps. It must preserve gaps that no interval overlaps or adjoins."""
    candidate_gaps = find_candidate_gaps(state, intervals)
    return rewrite_gaps(candidate_gaps, update_fn(candidate_gaps, intervals))


def update_gaps_in_order(
    state: Snapshot, decision_table: Table, changes: DataFrame
) -> list[Change]:
    """Apply coverage intervals with ``kind``, ``sequence`` and ``tiebreak`` columns using last-write-wins semantics.

    Gaps that overlap or are adjacent to the applied intervals are merged. All other gaps are unchanged.
    """
    incoming_decisions = decision_table.conform(
        changes.withColumn("is_gap", F.expr(IS_DELETE))
    )
    existing_decisions = state.read_part(
        decision_table, lambda df: prune_to_overlap_candidates(df, incoming_decisions)
    )
    # An existing decision takes precedence over a duplicate of its source change, so redeliveries are idempotent.
    candidates = union_all(
        existing_decisions.withColumn("stands", F.lit(True)),
        incoming_decisions.withColumn("stands", F.lit(False)),
    )
    resolved_decisions = materialize(
        winners(candidates, ["sequence", "tiebreak", "is_gap", "stands"]),
        split_by=["stands"],
    )
    overrides = resolved_decisions.filter("NOT stands")
    affected_gaps = find_overlapping_or_adjacent_gaps(state, overrides)
    return [
        diff_to_change(decision_table, existing_decisions, resolved_decisions),
        rewrite_gaps(affected_gaps, apply_gap_overrides(affected_gaps, overrides)),
    ]


def get_rejected_events(events: DataFrame, collections: DataFrame) -> DataFrame:
    """Return quarantine records for events with an unregistered collection or no valid coverage interval."""
    validated_events = validate_unbatched_granules(events, collections)
    return to_quarantine_records(
        validated_events,
        GRANULE_EVENTS.name,
        ["event_id"],
        json_payload_sql("kind", "granule_id", "start_ts", "end_ts"),
    )


def rebuild(store: StateStore, collections: DataFrame, events: DataFrame) -> Snapshot:
    """Rebuild the gap table by subtracting all ingested granules from each collection's temporal extent."""
    return store.update(
        lambda _: [
            replace_gaps(rebuild_gaps(collections, events)),
            upsert_quarantine_records(
                get_rejected_events(events.filter(IS_INGEST), collections)
            ),
        ]
    )
