"""End-to-end test of a backfill through the ingest queue."""

from collections import Counter

import pytest

from lacuna.jobs import backfill
from lacuna.schemas import GRANULE_PAGES
from tests.scenarios import (
    ICE,
    SEA,
    count_quarantine_causes,
    make_timestamp,
    collect_gaps,
    page,
    span,
    seed_store,
)
from tests.support import crash_once, frame, collect_row_counts

DAY_US = 86_400_000_000


def test_messages_are_counted_once_across_crash_rerun_and_new_pages(
    spark, store, tmp_path, monkeypatch
):
    def run_backfill(*pages):
        return collect_row_counts(
            backfill.send_and_drain(
                store, frame(spark, GRANULE_PAGES.schema, pages), str(tmp_path / "in")
            )
        )

    unrelated_gaps = [span("01-01", "01-02", ICE), span("01-02", "01-03", ICE)]
    seed_store(store, [span("01-01", "01-05"), span("01-05", "01-10"), *unrelated_gaps])
    pages = [
        page(
            1, "SEA", "1.0", ("01-02", "01-02"), ("01-02", "01-02"), ("01-09", "01-03")
        ),
        page(2, "LAND", "1", ("01-01", "01-01")),
        (3, "AIR", "1", make_timestamp("01-01"), None),
    ]
    crash_once(monkeypatch, after_commit=True)
    with pytest.raises(RuntimeError, match="made-up crash"):
        run_backfill(*pages)

    expected_summary = Counter(
        [
            (SEA, 3, 2, 1, 2, DAY_US),
            ("LAND___1", 1, 0, 1, 0, 0),
            ("AIR___1", 0, 0, 0, 0, 0),
        ]
    )
    assert run_backfill(*pages) == run_backfill(*pages) == expected_summary
    assert run_backfill(pages[0], page(4, "SEA", "1.0", ("01-01", "01-01"))) == Counter(
        [(SEA, 4, 3, 1, 1, 2 * DAY_US)]
    )
    assert collect_gaps(store) == Counter([span("01-03", "01-10"), *unrelated_gaps])
    dead_letters = store.read(backfill.BACKFILL_DEAD_LETTERS).filter(
        "body LIKE '%Message%'"
    )
    assert collect_row_counts(dead_letters, "page_id", "entry_no", "cause") == Counter(
        [(1, 3, "reversed"), (2, 1, "unregistered")]
    )
    assert count_quarantine_causes(store) == Counter(["bad_page"])
