"""Scalability checks: query plan shape and partition balance under a hot key."""

import re

import pytest
from pyspark.sql import functions as F

from lacuna import schemas
from lacuna.cli import ANALYSES
from lacuna.functions.times import from_epoch_micros
from lacuna.jobs import lookups
from lacuna.jobs import queries as jobs
from lacuna.jobs.gap_table import QUEUE_DECISIONS
from lacuna.operators import intervals, overlaps
from lacuna.operators.lookup import lookup
from lacuna.operators.ordered import with_window_columns, total
from lacuna.operators.shards import ROWS_PER_SHARD_SETTING, Cuts
from lacuna.plans import queries as plans
from lacuna.schemas import REASONS
from lacuna.storage.scratch import materialize
from lacuna.storage.sizes import SMALL_INPUT_SETTING, is_small, has_small_sources
from lacuna.storage.state import MAX_EDITS, StateStore, upsert
from tests.executions import executed_plans
from tests.scenarios import SEA, make_timestamp, get, span, seed_store
from tests.support import at, frame, settings

ROW_COUNT = 90_000
LARGE_COUNT = 2000
DAY_US = 86_400_000_000
PARTITIONS = 16
# Treat small tables as large ones, and disable automatic broadcast joins and partition coalescing.
CLUSTER_LIKE_CONFIG = {
    SMALL_INPUT_SETTING: "0",
    ROWS_PER_SHARD_SETTING: "1000",
    "spark.sql.shuffle.partitions": str(PARTITIONS),
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def compute_collection_bounds(df):
    return df.groupBy("collection_id").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    )


def make_skewed_gaps(spark, duration_us_sql):
    """Generate one gap per day starting in 1970, all in a single collection."""
    return spark.range(LARGE_COUNT).select(
        F.col("id").alias("gap_id"),
        F.lit(SEA).alias("collection_id"),
        from_epoch_micros(F.col("id") * DAY_US).alias("start_ts"),
        from_epoch_micros(F.col("id") * DAY_US + F.expr(duration_us_sql)).alias(
            "end_ts"
        ),
    )


def make_reasons_for_all_but_one_gap(gaps):
    return REASONS.conform(
        gaps.filter("gap_id != 7").withColumn("reason", F.lit("made-up outage"))
    )


@pytest.mark.parametrize(
    "query",
    [query for query in ANALYSES.values() if query.__module__ == plans.__name__],
)
def test_analyses_avoid_cross_joins_single_partitions_and_python_udfs(run, capsys):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython",
        get_query_plan(run.result, capsys),
    )


@pytest.mark.parametrize(
    "job",
    [jobs.apply_deletion_queue, jobs.answer_gap_requests, jobs.add_known_gap_reasons],
)
def test_jobs_avoid_cross_joins_and_python_udfs(spark, data_dir, job):
    with settings(spark, {SMALL_INPUT_SETTING: "0"}), executed_plans(
        spark
    ) as captured_plans:
        job(spark, str(data_dir / "sf0.001")).collect()
    steps = {step for plan in captured_plans for step in plan.steps}
    assert len(captured_plans) > 1 and not steps & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }


def test_hot_key_in_small_file_is_split_across_partitions_by_default(spark):
    duplicates = materialize(
        spark.range(3_000_000).selectExpr("'hot' AS key", "0 AS at")
    )
    assert has_small_sources(duplicates) and not is_small(duplicates)
    partition_sizes = (
        with_window_columns(duplicates, ["key"], ["at"], nth=total("1"))
        .groupBy(F.spark_partition_id())
        .agg(F.count("nth"))
        .collect()
    )
    assert max(size for _, size in partition_sizes) < 1_500_000


def test_large_join_of_small_tables_is_not_broadcast(spark, capsys):
    left, right = (
        spark.range(2500).selectExpr("id div 2500 AS side", f"id AS {name}")
        for name in ("a", "b")
    )
    lookup_df = left.join(right, "side").selectExpr("xxhash64(a, b) AS key", "a")
    assert is_small(left) and not is_small(lookup_df)
    assert "Broadcast" not in get_query_plan(
        lookup(spark.range(2_000_000).selectExpr("id AS key"), lookup_df, ["key"]),
        capsys,
    )


@pytest.mark.parametrize(
    "table", [schemas.GAPS, QUEUE_DECISIONS], ids=lambda table: table.name
)
def test_multi_collection_batch_scan_stays_bounded_as_history_grows(
    spark, tmp_path, table
):
    def make_daily_intervals(first_days_ago, stop_days_ago):
        start_us = F.expr("20000 - id div 1000") * DAY_US
        df = spark.range(1000 * first_days_ago, 1000 * stop_days_ago).select(
            F.expr("'C' || (id % 1000) AS collection_id"),
            from_epoch_micros(start_us).alias("start_ts"),
            from_epoch_micros(start_us + 1000).alias("end_ts"),
        )
        return intervals.union_all(df, table.empty(spark))

    def count_scanned_rows(days):
        state = (
            StateStore(spark, f"{tmp_path}/{days}")
            .snapshot()
            .commit([upsert(table, make_daily_intervals(0, days))])
        )
        for _ in range(MAX_EDITS):
            state = state.commit(
                [upsert(table, make_daily_intervals(5, 6).coalesce(1))]
            )
        assert not state.tables[table.name]["edits"]
        with executed_plans(spark) as captured_plans:
            candidates = state.read_part(
                table,
                lambda stored: overlaps.prune_to_overlap_candidates(
                    stored, make_daily_intervals(0, 1)
                ),
            )
        assert candidates.count() == 1000
        return sum(
            row_count
            for plan in captured_plans
            for columns, row_count in plan.scans
            if table.types.keys() <= set(columns)
        )

    with settings(spark, {SMALL_INPUT_SETTING: "20000"}):
        assert 1000 <= count_scanned_rows(1000) <= 1.5 * count_scanned_rows(100)


def test_small_input_does_not_shuffle_large_lookup_table(spark, capsys):
    lookup_df = spark.range(2_000_000).selectExpr("id AS key", "-id AS value")
    result = lookup(spark.range(3).selectExpr("id AS key"), lookup_df, ["key"])
    assert not is_small(lookup_df) and "hashpartitioning" not in get_query_plan(
        result, capsys
    )
    assert sorted(map(tuple, result.collect())) == [(0, 0), (1, -1), (2, -2)]


def test_filter_on_shard_index_does_not_repeat_binary_search(spark, capsys):
    df = spark.range(200).selectExpr("string(id div 200) AS key", "id AS at")
    boundaries = Cuts.at(df, ["key"], "at")
    odd_shard_rows = (
        boundaries.locate(boundaries.attach(df), "at", "shard")
        .filter("shard % 2 = 1")
        .select("at")
    )
    assert (
        get_query_plan(odd_shard_rows, capsys).count("_cuts#")
        < 4 * boundaries.longest.bit_length()
    )
    assert sorted(row.at for row in odd_shard_rows.collect()) == list(range(0, 200, 2))


def test_single_collection_lookup_pushes_down_filter(spark, store):
    state = seed_store(
        store, [span("01-01", "01-05")], [(*span("01-01", "01-02"), "launch")]
    )
    explain_config = {
        "spark.sql.ui.explainMode": "formatted",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(
        spark, {SMALL_INPUT_SETTING: "1000", **explain_config}
    ), executed_plans(spark) as captured_plans:
        lookups.time_gaps(state, "SEA", "1.0", make_timestamp("12-01")).collect()
    scans = re.findall(
        r"Location: .*/tables/(gaps|reasons)/.*\n(.*)",
        "".join(plan.text for plan in captured_plans),
    )
    assert {table for table, _ in scans} == {"gaps", "reasons"}
    assert all(
        f"EqualTo(collection_id,{SEA})" in pushed_filters for _, pushed_filters in scans
    )


def test_analysis_uses_predicate_pushdown_and_column_pruning(spark, data_dir, capsys):
    plan = get_query_plan(
        plans.infer_granule_cadence(spark, str(data_dir / "sf0.001")), capsys
    )
    assert "EqualTo(kind,ingest)" in plan
    assert (
        "ReadSchema: struct<collection_id:string,kind:string,start_ts:timestamp_ntz>"
        in plan
    )
