"""Versioned state, scratch tables and named files."""

from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from lacuna.operators.overlaps import prune_to_overlap_candidates
from lacuna.schemas import GAPS, Table
from lacuna.storage.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_dir,
    run_concurrently,
)
from lacuna.storage.sizes import is_small
from lacuna.storage.state import (
    MAX_EDITS,
    ConcurrentUpdateError,
    StateStore,
    delete,
    replace,
    diff_to_change,
    upsert,
)
from lacuna.storage.task_files import resolve_filesystem
from tests.scenarios import span
from tests.support import frame, collect_row_counts, write_table

STOCK = Table("stock", "item int, amount int", ("item",))
ORDERS = Table("orders", STOCK.schema, STOCK.key)


@pytest.fixture
def stock(spark):
    return lambda *rows: frame(spark, STOCK.schema, rows)


def test_old_versions_stay_readable(store, stock):
    initial = store.update(lambda _: [replace(STOCK, stock((1, 10), (2, 20)))])
    store.update(
        lambda state: [
            diff_to_change(STOCK, state.read(STOCK), stock((2, None), (3, 30)))
        ]
    )
    assert collect_row_counts(store.read(STOCK)) == Counter([(2, None), (3, 30)])
    assert collect_row_counts(store.snapshot(initial.version).read(STOCK)) == Counter(
        [(1, 10), (2, 20)]
    )
    assert store.read(ORDERS).isEmpty()


def test_failed_write_commits_no_tables(store, stock):
    failing_df = (
        stock((1, 10))
        .repartition(1)
        .selectExpr("item", "raise_error('made-up failure') AS amount")
    )
    with pytest.raises(PySparkException):
        store.update(
            lambda _: [upsert(STOCK, stock((1, 10))), upsert(ORDERS, failing_df)]
        )
    assert store.snapshot().version == 0


def test_conflicting_commit_is_rejected(store, stock):
    snapshot = store.snapshot()
    snapshot.commit([upsert(STOCK, stock((1, 10)))])
    with pytest.raises(ConcurrentUpdateError):
        snapshot.commit([upsert(STOCK, stock((1, 99)))])
    assert collect_row_counts(store.read(STOCK)) == Counter([(1, 10)])


def test_update_retries_after_commit_conflict(store, stock):
    def double_amounts(state):
        if state.version == 0:
            state.commit([upsert(STOCK, stock((1, 10)))])
        return [
            upsert(STOCK, state.read(STOCK).selectExpr("item", "2 * amount AS amount"))
        ]

    assert collect_row_counts(store.update(double_amounts).read(STOCK)) == Counter(
        [(1, 20)]
    )


def test_concurrent_updates_in_one_application_are_serialized(spark, store, stock):
    def increment_amounts(state):
        return [
            replace(STOCK, state.read(STOCK).selectExpr("item", "amount + 1 AS amount"))
        ]

    store.update(lambda _: [replace(STOCK, stock((1, 0)))])
    run_concurrently(
        spark, *[lambda: StateStore(spark, store.root).update(increment_amounts)] * 8
    )
    assert collect_row_counts(store.read(STOCK)) == Counter([(1, 8)])


@pytest.mark.parametrize("base_rows", [5, 60_000])
def test_edit_compaction_preserves_table_contents(store, stock, base_rows):
    rng = Random(1)
    expected = {item: item for item in range(base_rows)}
    state = initial = store.update(lambda _: [replace(STOCK, stock(*expected.items()))])
    for step in range(MAX_EDITS + 2):
        rows = dict.fromkeys(rng.sample(range(8), 3), -step)
        state = state.commit(
            [(upsert if step % 2 else delete)(STOCK, stock(*rows.items()).coalesce(1))]
        )
        expected = {
            item: amount for item, amount in expected.items() if item not in rows
        } | (rows if step % 2 else {})
    assert collect_row_counts(state.read(STOCK)) == Counter(expected.items())
    subset = state.read_part(STOCK, lambda df: df.filter("item < 4"))
    assert collect_row_counts(subset) == Counter(
        row for row in expected.items() if row[0] < 4
    )
    assert len(state.tables["stock"]["edits"]) <= 2
    assert (state.tables["stock"]["base"] == initial.tables["stock"]["base"]) == (
        base_rows > 5
    )


def test_partial_read_excludes_rows_deleted_from_adopted_table(
    spark, store, tmp_path, sharded
):
    january = (1, *span("01-01", "01-02"))
    june = (2, *span("06-01", "06-02"))
    write_table(tmp_path / "export.parquet", GAPS.schema, [january, june])
    adopted = store.snapshot().adopt({GAPS: str(tmp_path / "export.parquet")})
    state = adopted.commit([delete(GAPS, frame(spark, GAPS.schema, [june]))])
    subset = state.read_part(
        GAPS,
        lambda stored: prune_to_overlap_candidates(
            stored, frame(spark, GAPS.schema, [january])
        ),
    )
    assert collect_row_counts(subset) == Counter([january])


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, stock):
    outer_df = materialize(stock((1, 1)))
    with scratch_scope(spark):
        scratch_file, *_ = materialize(outer_df).inputFiles()
        assert get_checkpoint_dir(spark).removeprefix("file:") in scratch_file
    assert not Path(scratch_file.removeprefix("file:")).exists()
    assert outer_df.count() == 1


def test_input_of_unknown_size_is_not_small(spark, stock):
    assert is_small(stock((1, 1)))
    assert not is_small(
        stock((1, 1)).union(
            spark.createDataFrame(spark.sparkContext.emptyRDD(), STOCK.schema)
        )
    )


def test_resolve_filesystem_raises_for_missing_local_folder(tmp_path):
    with pytest.raises(FileNotFoundError, match="share"):
        resolve_filesystem(f"file:{tmp_path}/elsewhere")
