"""Sharded window scans and salted lookups match their naive equivalents and stay balanced under skew."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from lacuna.operators import ordered
from lacuna.operators.lookup import flag_key_exists, lookup
from lacuna.operators.shards import (
    MAX_SHARDS,
    ROWS_PER_SHARD_SETTING,
    plan_shard_boundaries,
    get_rows_per_shard,
)
from lacuna.storage.sizes import SMALL_INPUT_SETTING
from tests.support import frame, collect_row_counts, settings


def test_window_columns_match_brute_force(spark, either_layout):
    rng = Random(1)
    keys = rng.choices(["hot", "cold", None], [20, 1, 2], k=300)
    rows = [
        (key, position, rng.choice([None] * 6 + [rng.randrange(99)]))
        for position, key in enumerate(keys)
    ]
    expected = Counter()
    for key, position, value in rows:
        values = [
            (pos, amount)
            for row_key, pos, amount in rows
            if row_key == key and amount is not None
        ]
        before = [amount for pos, amount in values if pos < position]
        prefix = [amount for pos, amount in values if pos <= position]
        after = [amount for pos, amount in values if pos > position]
        running = (
            sum(prefix),
            max(before, default=None),
            [None, *prefix][-1],
            [None, *before][-1],
            [*after, None][0],
        )
        expected[key, position, value, *running, min(prefix + after, default=None)] += 1

    result = ordered.with_window_columns(
        frame(spark, "key string, place int, value int", rows),
        ["key"],
        ["place"],
        total=ordered.total("coalesce(value, 0)"),
        highest=ordered.preceding_max("value"),
        latest=ordered.last_non_null("value"),
        previous=ordered.previous_non_null("value"),
        upcoming=ordered.next_non_null("value"),
        least=ordered.partition_aggregate("min", "value"),
    )
    assert collect_row_counts(result) == expected


def test_running_total_numbers_duplicate_rows_consecutively(spark, sharded):
    duplicates = frame(spark, "key string, place int", [("same", 1)] * 100)
    numbered = ordered.with_window_columns(
        duplicates, ["key"], ["place"], nth=ordered.total("1")
    )
    assert sorted(row.nth for row in numbered.collect()) == list(range(1, 101))


def test_shard_boundaries_balance_skew_and_split_only_hot_keys(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id < 30000, -1, id div 50) AS key", "IF(id < 29000, id, id * id) AS at"
    )
    with settings(spark, {SMALL_INPUT_SETTING: "0", ROWS_PER_SHARD_SETTING: "2000"}):
        boundaries = plan_shard_boundaries(df, ["key"], "at")
    shard_sizes = (
        boundaries.locate(boundaries.attach(df), "at", "shard")
        .groupBy("key", "shard")
        .count()
    )
    assert [row.key for row in boundaries.table.collect()] == [-1]
    assert shard_sizes.agg(F.max("count")).first()[0] < 4000


def test_shard_count_is_bounded(spark):
    row_count = 10**14
    assert row_count / get_rows_per_shard(spark, row_count) <= MAX_SHARDS


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_join(spark, either_layout, how):
    df = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 200 THEN id div 100 WHEN id < 290 THEN id END AS key"
    )
    lookup_df = frame(
        spark, "key bigint, name string", [(0, "hot"), (250, "light"), (999, "unused")]
    )
    assert collect_row_counts(
        lookup(df, lookup_df, ["key"], how)
    ) == collect_row_counts(df.join(lookup_df, ["key"], how))


def test_flag_key_exists_is_false_for_null_key(spark):
    flagged = flag_key_exists(
        frame(spark, "key int", [(1,), (2,), (None,)]),
        frame(spark, "key int", [(1,)]),
        ["key"],
        "known",
    )
    assert collect_row_counts(flagged) == Counter(
        [(1, True), (2, False), (None, False)]
    )
