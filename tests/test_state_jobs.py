"""Bootstrapping, onboarding, backfilling, auditing and deregistering collections."""

from collections import Counter

import pytest

from lacuna import schemas
from lacuna.jobs import (
    backfill,
    gap_table,
    messages,
    reasons,
    registration,
    staging,
    upkeep,
)
from lacuna.schemas import COLLECTIONS, GAPS, REASONS, TOLERANCES
from lacuna.sources.lists import read_list_files
from lacuna.sources.tsv import write_granule_files
from tests.scenarios import (
    ICE,
    SEA,
    count_quarantine_causes,
    collect_table_contents,
    make_timestamp,
    description,
    event,
    collect_gaps,
    page,
    make_post_request,
    span,
    seed_store,
)
from tests.support import INTERVAL_SCHEMA, at, frame, collect_row_counts, write_table

NEW = "NEW___1_0"


@pytest.fixture
def catalog(spark):
    return frame(
        spark,
        schemas.CATALOG_COLLECTIONS.schema,
        [description("NEW", "1.0", "01-01", "02-01"), ("ICE", "2", 0, '{"items": []}')],
    )


@pytest.fixture
def pages(spark):
    rows = [
        page(1, "NEW", "1.0", ("01-01", "01-10"), ("02-30", "02-30")),
        (2, "NEW", "1.0", make_timestamp("01-01"), "<html>made-up error page</html>"),
        page(3, "SEA", "1.0", ("03-01", "03-01")),
        page(4, "ICE", "2", ("03-01", "03-01")),
    ]
    return frame(spark, schemas.GRANULE_PAGES.schema, rows)


def test_bootstrap_creates_empty_tables_and_loads_only_once(spark, store):
    assert collect_row_counts(
        upkeep.summarize_tables(upkeep.bootstrap(store)), "row_count"
    ) == Counter({(0,): 4})
    loaded = seed_store(store, [span("01-01", "01-02")])
    assert seed_store(store, [span("05-01", "05-02")]).version == loaded.version
    assert collect_gaps(store) == Counter([span("01-01", "01-02")])


def test_bootstrap_drops_legacy_reason_column(store, tmp_path):
    write_table(
        tmp_path / "old.parquet",
        f"{GAPS.schema}, reason string",
        [(7, *span("01-01", "01-02"), "legacy")],
    )
    store.snapshot().adopt({GAPS: str(tmp_path / "old.parquet")})
    state = upkeep.bootstrap(store)
    assert state.stored_columns(GAPS) == GAPS.columns
    assert collect_row_counts(state.read(GAPS)) == Counter(
        [(7, *span("01-01", "01-02"))]
    )


def test_rerun_completes_onboarding_interrupted_after_seeding(
    spark, store, catalog, pages
):
    seed_store(store, [span("03-01", "03-05"), span("03-01", "03-05", ICE)])
    requests = [
        make_post_request(
            1,
            "config",
            collections=[
                {"short_name": "NEW", "version": "1.0", "tolerance": 9.9},
                {"short_name": "NO", "version": "1"},
            ],
        ),
        make_post_request(
            2,
            "config",
            collections=[{"short_name": "SEA", "version": "1.0", "tolerance": "1h"}],
            backfill="Force",
        ),
        make_post_request(
            3, "config", collections=[{"short_name": "ICE", "version": "2"}]
        ),
        make_post_request(
            4, "config", collections=[{"short_name": "ICE", "tolerance": 5}]
        ),
    ]
    posts = frame(spark, schemas.POST_REQUESTS.schema, requests)
    outcomes = collect_row_counts(
        registration.register(store, posts, catalog), "request_id", "outcome"
    )
    assert outcomes == Counter(
        [(1, "init"), (1, "failed"), (2, "backfill"), (3, "skip"), (4, "rejected")]
    )
    assert span("01-01", "02-01", NEW) in collect_gaps(store)

    registration.onboard(store, posts, catalog, pages)
    assert collect_gaps(store) == Counter(
        [
            span("01-11", "02-01", NEW),
            span("03-02", "03-05"),
            span("03-01", "03-05", ICE),
        ]
    )
    assert collect_row_counts(store.read(TOLERANCES)) == Counter([("NEW", "1.0", 9, 1)])
    assert count_quarantine_causes(store) == Counter(
        ["failed", "bad_tolerance", "rejected", "bad_page", "bad_time"]
    )
    before_rerun = collect_table_contents(store)
    registration.onboard(store, posts, catalog, pages)
    assert collect_table_contents(store) == before_rerun


def test_onboarding_from_list_files(spark, store, catalog, pages, tmp_path):
    seed_store(store, [span("03-01", "03-05")])
    (tmp_path / "list.csv").write_bytes(
        "\ufeffshort_name,version\r\nNO,1,ten\r\nNEW,1_0,30\r\nstray\r\n SEA ,1.0\r\n".encode()
    )
    lists = read_list_files(spark, str(tmp_path / "list.csv"))
    result = registration.onboard_lists(store, lists, catalog, pages)
    assert collect_row_counts(result) == Counter(
        [
            ("NO___1", "failed", 1, None, None),
            (NEW, "init", 1, 30, 1),
            (SEA, "backfill", 1, None, 1),
        ]
    )
    assert collect_row_counts(store.read(TOLERANCES)) == Counter(
        [("NEW", "1_0", 30, None)]
    )
    assert count_quarantine_causes(store) == Counter(
        ["skipped", "bad_tolerance", "bad_page", "bad_time"]
    )
    before_rerun = collect_table_contents(store)
    registration.onboard_lists(store, lists, catalog, pages)
    assert collect_table_contents(store) == before_rerun


def test_second_repair_closes_no_gaps(store, pages):
    seed_store(store, [span("03-01", "03-05")])
    closed_per_run = [
        collect_row_counts(
            backfill.repair_all(store, pages).read(backfill.BACKFILL_RESULTS),
            "collection_id",
            "closed_us",
        )
        for _ in range(2)
    ]
    assert closed_per_run == [
        Counter([(SEA, 86_400_000_000), (ICE, 0)]),
        Counter([(SEA, 0), (ICE, 0)]),
    ]


def test_backfill_messages_close_gaps_via_queue(spark, store, pages, tmp_path):
    seed_store(store, [span("03-01", "03-05")])
    for _ in range(2):
        backfill.send_as_messages(store, pages, str(tmp_path / "queue"))
    assert collect_row_counts(store.read(backfill.BACKFILL_SENDS)) == Counter(
        [(NEW, 2, 2), (SEA, 1, 1), (ICE, 1, 1)]
    )
    assert count_quarantine_causes(store) == Counter(["bad_page"])
    queue = spark.read.schema(schemas.QUEUE_MESSAGES.schema).parquet(
        str(tmp_path / "queue")
    )
    assert collect_gaps(messages.apply_ingests(store, queue)) == Counter(
        [span("03-02", "03-05")]
    )


def test_rebuild_replaces_gap_table(spark, store):
    registry = seed_store(store, [span("03-01", "03-05")], collections=[SEA]).read(
        COLLECTIONS
    )
    rows = [
        event(1, "ingest", "01-01", "01-31", "02-01"),
        event(2, "ingest", "05-09", "05-01", "06-01"),
        event(3, "ingest", "01-01", "01-01", "02-01", NEW),
    ]
    for _ in range(2):
        state = gap_table.rebuild(
            store, registry, frame(spark, schemas.GRANULE_EVENTS.schema, rows)
        )
        assert collect_gaps(state) == Counter(
            [(SEA, make_timestamp("02-01"), at("2100-01-01"))]
        )
        assert count_quarantine_causes(state) == Counter(["reversed", "unregistered"])


def test_rejected_post_stores_nothing_and_does_not_block_other_requests(spark, store):
    def make_reason(start, end, short_name="SEA"):
        return {
            "shortname": short_name,
            "version": "1.0",
            "start_ts": f"2000-{start}",
            "end_ts": f"2000-{end}",
            "reason": "test",
        }

    seed_store(store, reasons=[(*span("01-01", "01-03"), "stored")])
    requests = [
        make_post_request(
            1,
            "reasons",
            reasons=[make_reason("01-02", "01-04"), make_reason("02-01", "02-02")],
        ),
        make_post_request(
            2,
            "reasons",
            reasons=[make_reason("01-03", "01-05"), make_reason("02-01", "02-02")],
        ),
        make_post_request(3, "reasons", reasons=[make_reason("01-04", "01-06")]),
        make_post_request(
            4,
            "reasons",
            reasons=[
                make_reason("03-01", "03-02"),
                make_reason("03-01", "03-02", "NO"),
            ],
        ),
    ]
    for _ in range(2):
        outcomes = reasons.add_reasons(
            store, frame(spark, schemas.POST_REQUESTS.schema, requests)
        )
        assert collect_row_counts(outcomes) == Counter(
            [(1, "conflict", 0), (2, "added", 2), (3, "conflict", 0), (4, "invalid", 0)]
        )
        assert collect_row_counts(store.read(REASONS), *REASONS.key) == Counter(
            [span("01-01", "01-03"), span("01-03", "01-05"), span("02-01", "02-02")]
        )
        assert count_quarantine_causes(store) == Counter(conflict=2, unregistered=1)


def test_deregister_deletes_gaps_but_keeps_reasons(store, catalog):
    before = seed_store(
        store,
        [span("01-01", "01-02"), span("01-01", "01-02", ICE)],
        [(*span("01-01", "01-02", ICE), "kept")],
    )
    after = upkeep.deregister(store, catalog)
    assert after.version == before.version + 1
    assert collect_row_counts(upkeep.summarize_removals(before, after)) == Counter(
        [(SEA, False, 0, 1, 0), (ICE, True, 1, 0, 1)]
    )
    assert collect_table_contents(
        upkeep.deregister(store, catalog)
    ) == collect_table_contents(after)


def test_compaction_preserves_rows_and_supersedes_old_folders(store, pages):
    initial = seed_store(store, [span("03-01", "03-05"), span("03-01", "03-05", ICE)])
    repaired = backfill.repair_all(store, pages)
    compacted = upkeep.compact(store)
    assert (
        collect_table_contents(compacted) == collect_table_contents(repaired)
        and not compacted.tables[GAPS.name]["edits"]
    )
    assert upkeep.superseded_folders(store, versions_to_keep=2) == []
    unused_folders = initial.folders_in_use() | set(repaired.tables[GAPS.name]["edits"])
    assert upkeep.superseded_folders(store, versions_to_keep=1) == sorted(
        unused_folders
    )


def test_granule_files_round_trip_and_malformed_lines_are_rejected(
    spark, store, tmp_path
):
    names = [
        SEA,
        "",
        " padded ",
        'say "hi"',
        '"',
        "tab\there",
        "two\r\nlines",
        "back\\t\\134",
        "#é,\x00",
    ]
    valid_rows = [
        (name, at("2024-03-10 02:30:00.000001"), at("0001-01-01")) for name in names
    ] * 2
    write_granule_files(
        frame(
            spark, INTERVAL_SCHEMA, [*valid_rows, (ICE, None, make_timestamp("01-01"))]
        ),
        str(tmp_path / "files"),
    )
    (tmp_path / "files" / "typed.tsv").write_text(
        "only one cell\nA\t2000-01-01\tsoon\n"
    )
    state = staging.load_granule_files(store, str(tmp_path / "files"))
    assert collect_row_counts(state.read(staging.STAGED_GRANULES)) == Counter(
        valid_rows
    )
    assert collect_row_counts(
        state.read(staging.REJECTED_LINES), "cause", "line"
    ) == Counter(
        [
            ("bad_line", "only one cell"),
            ("bad_time", "A\t2000-01-01\tsoon"),
            ("bad_time", f"{ICE}\t\t2000-01-01T00:00:00.000000Z"),
        ]
    )
