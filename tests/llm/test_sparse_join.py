"""Test the sparse join, which avoids shuffling rows that cannot match, against a regular join."""

import pytest

from lacuna.llm import sparse_join
from lacuna.storage.sizes import SMALL_INPUT_SETTING
from tests.support import capture_return_values, collect_row_counts, settings


@pytest.fixture
def sides(spark):
    """Yield rows with null and duplicate join keys, and a lookup table of every 100th key that is treated as large."""
    left_df = spark.range(3000).selectExpr(
        "nullif(id % 2000, 7) AS key", "string(id) AS text"
    )
    with settings(spark, {SMALL_INPUT_SETTING: "0"}):
        yield left_df, spark.range(0, 2500, 100).selectExpr(
            "int(id) AS key", "-id AS decision"
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bitmap_false_positives_do_not_change_join_result(sides, how):
    left_df, lookup_df = sides
    joined_df = sparse_join.sparse_lookup(
        left_df, lookup_df, ["key"], how, bitmap_words=1
    )
    assert collect_row_counts(joined_df) == collect_row_counts(
        left_df.join(lookup_df, "key", how)
    )


def test_shuffles_only_rows_that_may_match(sides, monkeypatch):
    shuffled_dfs = capture_return_values(monkeypatch, sparse_join, "lookup")
    assert sparse_join.sparse_lookup(*sides, ["key"], "left").count() == 3000
    assert shuffled_dfs[0].count() < 40
