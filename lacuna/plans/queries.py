"""Read-only analytical queries over the archive tables in a folder."""

from __future__ import annotations

from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.plans import (
    backfill,
    coverage,
    deliveries,
    explanations,
    granules,
    history,
    outages,
    triage,
    updates,
)
from lacuna.sources import lists
from lacuna.sources.archive import AS_OF, GAPS_STORED_AT, Archive
from lacuna.sources.granules import IS_DELETE, IS_INGEST, to_coverage_intervals
from lacuna.sources.registry import filter_by_collections


def decode_queue_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each queue delivery into a typed granule record."""
    return deliveries.decode_deliveries(Archive(spark, folder).queue_messages)


def queue_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the records, collections and failures in each delivered batch."""
    archive = Archive(spark, folder)
    return deliveries.summarize_batches(archive.queue_messages, archive.collections)


def catalog_granules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each granule in the catalog pages."""
    return backfill.get_latest_catalog_granules(Archive(spark, folder).pages)


def backfill_slice_plan(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Plan the time slices for fetching each collection's granules."""
    archive = Archive(spark, folder)
    return backfill.plan_slices(archive.catalog, as_of)


def granule_slice_counts(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the granules in eight backfill slices per collection, and the duplicate fetches at slice boundaries."""
    archive = Archive(spark, folder)
    return backfill.count_granules_per_slice(archive.collections, archive.events, as_of)


def gap_backfill_windows(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the time ranges to refetch to fill unknown gaps without a full backfill."""
    return backfill.plan_backfill_windows(unknown_gaps(spark, folder, as_of), as_of)


def backfill_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile backfilled granule counts against the counts reported by the catalog."""
    archive = Archive(spark, folder)
    return backfill.reconcile_granule_counts(archive.catalog, archive.pages)


def missed_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Find catalog granules that are missing from the event log or whose latest event is a deletion."""
    archive = Archive(spark, folder)
    return backfill.find_unannounced_granules(
        archive.pages, archive.events, archive.collections
    )


def parse_collection_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line of the uploaded collection lists into typed columns."""
    return lists.parse_lists(Archive(spark, folder).lists).drop("line_text")


def unregistered_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Find collections that have events but are not registered."""
    archive = Archive(spark, folder)
    return granules.find_unregistered_collections(archive.events, archive.collections)


def subtract_ingested_granules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored gaps after applying all ingest events."""
    archive = Archive(spark, folder)
    return updates.after_ingest(
        archive.gaps, to_coverage_intervals(archive.events.filter(IS_INGEST))
    )


def reopen_deleted_granules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored gaps after applying all deletions in registered collections."""
    archive = Archive(spark, folder)
    deletions = filter_by_collections(
        archive.events.filter(IS_DELETE), archive.collections
    )
    return updates.after_deletion(archive.gaps, to_coverage_intervals(deletions))


def gaps_touched_by_events(spark: SparkSession, folder: str) -> DataFrame:
    """Find the stored gaps that the events would rewrite."""
    archive = Archive(spark, folder)
    return updates.find_affected_gaps(archive.gaps, archive.events)


def deletion_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair deleted granules with the existing gaps they overlap."""
    archive = Archive(spark, folder)
    return updates.find_deletion_overlaps(archive.events, archive.gaps)


def gap_reason_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Join the stored gaps with their overlapping reasons."""
    archive = Archive(spark, folder)
    return explanations.join_gaps_with_reasons(archive.gaps, archive.reasons)


def unknown_gaps(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find reportable gaps that have no overlapping reason."""
    archive = Archive(spark, folder)
    return explanations.find_gaps_without_reason(
        archive.gaps, archive.reasons, archive.tolerances, as_of
    )


def unexplained_gap_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parts of each gap that no reason covers."""
    archive = Archive(spark, folder)
    return explanations.find_unexplained_intervals(archive.gaps, archive.reasons)


def reason_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Identify reasons that no longer overlap a gap or that extend beyond the missing time."""
    archive = Archive(spark, folder)
    return explanations.compute_reason_usage(archive.reasons, archive.gaps)


def downtime_by_cause(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate explained gap time by cause and year."""
    archive = Archive(spark, folder)
    return explanations.summarize_downtime(archive.gaps, archive.reasons, as_of)


def last_gap_per_collection(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest gap for each collection."""
    archive = Archive(spark, folder)
    return triage.get_latest_gaps(archive.collections, archive.gaps, as_of)


def longest_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten longest closed gaps for each collection."""
    archive = Archive(spark, folder)
    return triage.longest(archive.gaps, archive.reasons)


def tolerance_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the gaps that each candidate tolerance would keep or filter out."""
    archive = Archive(spark, folder)
    return triage.evaluate_tolerances(archive.collections, archive.gaps)


def approx_gap_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of gap duration."""
    return triage.compute_length_quantiles(Archive(spark, folder).gaps)


def live_granule_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the granules currently in the archive."""
    return granules.build_inventory(Archive(spark, folder).events)


def audit_granule_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Find ingested granules with an anomalous time range."""
    archive = Archive(spark, folder)
    return granules.find_interval_anomalies(archive.events, archive.collections)


def gap_bounding_granules(spark: SparkSession, folder: str) -> DataFrame:
    """Find the granules immediately before and after each gap."""
    archive = Archive(spark, folder)
    return granules.find_bounding_granules(archive.gaps, archive.events)


def late_granule_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how far out of order each collection's granules arrive."""
    return granules.summarize_late_arrivals(Archive(spark, folder).events)


def infer_granule_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each collection's cadence and estimate the number of missing granules."""
    return granules.infer_cadence(Archive(spark, folder).events)


def approx_distinct_granules(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct granules ingested and deleted per week."""
    return granules.estimate_weekly_distinct_granules(Archive(spark, folder).events)


def approx_ingest_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize granule ingest latency by month."""
    return granules.summarize_ingest_latency(Archive(spark, folder).events)


def false_gaps_after_deletion(spark: SparkSession, folder: str) -> DataFrame:
    """Find intervals that a deletion reopens even though another granule covers them."""
    return history.find_false_gaps(Archive(spark, folder).events)


def gap_table_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect drift between the stored gaps and live granule coverage."""
    archive = Archive(spark, folder)
    return history.detect_drift(archive.collections, archive.gaps, archive.events)


def gap_changes_between_reports(
    spark: SparkSession,
    folder: str,
    first: datetime = datetime(2025, 6, 9),
    second: datetime = datetime(2025, 6, 16),
) -> DataFrame:
    """Return the gap intervals that opened or closed between two report dates."""
    archive = Archive(spark, folder)
    return history.diff_gaps_between_cutoffs(
        archive.collections, archive.events, first, second
    )


def weekly_gap_backlog(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Track the weekly reduction in each collection's missing time."""
    archive = Archive(spark, folder)
    return history.compute_weekly_backlog(archive.collections, archive.events, as_of)


def gap_fill_times(
    spark: SparkSession, folder: str, stored_at: datetime = GAPS_STORED_AT
) -> DataFrame:
    """Compute how much of each stored gap was filled by later granules, and when."""
    archive = Archive(spark, folder)
    return history.compute_fill_times(archive.gaps, archive.events, stored_at)


def merge_granule_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each collection's granule coverage into contiguous intervals."""
    return coverage.merge_ingested_coverage(Archive(spark, folder).events)


def redundant_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how much time is covered by one, two or more granules."""
    return coverage.summarize_redundancy(Archive(spark, folder).events)


def granule_deletion_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the coverage that would be lost by deleting each live granule."""
    return coverage.compute_deletion_impact(Archive(spark, folder).events)


def minimal_granule_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Find the smallest set of granules that preserves each collection's coverage."""
    return coverage.find_essential_granules(Archive(spark, folder).events)


def coverage_timeline(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build each collection's timeline of covered, known-gap and unknown-gap intervals."""
    archive = Archive(spark, folder)
    return coverage.build_timeline(
        archive.collections, archive.gaps, archive.reasons, as_of
    )


def collection_completeness(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute completeness metrics for each collection."""
    archive = Archive(spark, folder)
    return coverage.summarize_completeness(
        archive.collections, archive.gaps, archive.reasons, as_of
    )


def monthly_coverage(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the coverage ratio per collection and month."""
    archive = Archive(spark, folder)
    return coverage.compute_monthly_coverage(archive.collections, archive.gaps, as_of)


def gaps_covered_by_other_versions(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gap intervals covered by another version of the same product."""
    archive = Archive(spark, folder)
    return coverage.find_cross_version_coverage(
        archive.collections, archive.gaps, as_of
    )


def platform_joint_coverage(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the coverage shared by all products of a platform."""
    archive = Archive(spark, folder)
    return coverage.compute_joint_coverage(archive.collections, archive.gaps, as_of)


def concurrent_outages(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the daily peak number of collections with concurrent gaps."""
    archive = Archive(spark, folder)
    return outages.compute_daily_peaks(archive.gaps, as_of)


def shared_outage_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of collections whose gaps frequently overlap."""
    return outages.find_similar_collections(Archive(spark, folder).gaps)


def outage_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group each platform's concurrent gaps into incidents."""
    return outages.group_into_incidents(Archive(spark, folder).gaps)


def reasons_from_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest reasons to post for unexplained gaps, based on explained gaps in the same incident."""
    archive = Archive(spark, folder)
    return outages.infer_reasons_from_incidents(archive.gaps, archive.reasons)
