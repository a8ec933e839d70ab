"""Test chaining against a quadratic search, alignment against edit distance, and detection of injected passages."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from lacuna.llm import passages as operator
from lacuna.llm.chaining import (
    GAP_COST,
    Fragment,
    align,
    find_best_chains,
    score_chains,
)
from lacuna.llm.contexts import SourceSearch
from lacuna.llm.passages import (
    RepetitionConfig,
    find_repeated_passages,
    remove_repeated_passages,
    winnow,
)
from lacuna.llm.queries import repeated_passages
from lacuna.llm.words import tokenize
from tests.llm.texts import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import read_table, collect_row_counts


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_word_edits(original, interval):
    """Edit one word per interval, cycling through substitution, deletion and insertion."""
    edits = [lambda word: ["changed"], lambda word: [], lambda word: [word, "inserted"]]
    parts = (
        edits[n // interval % 3](word) if n % interval == interval // 2 else [word]
        for n, word in enumerate(original)
    )
    return [word for part in parts for word in part]


def collect_passage_texts(spark, rows):
    texts = dict(rows)
    matches = find_repeated_passages(documents(spark, rows)).collect()
    return Counter(
        (
            doc_id,
            texts[doc_id][start:end],
            source_id,
            texts[source_id][source_start:source_end],
        )
        for doc_id, start, end, source_id, source_start, source_end, *_ in matches
    )


@pytest.mark.parametrize("seed", range(5))
def test_fenwick_tree_scores_match_quadratic_search(seed):
    rng = random.Random(seed)
    endpoints = sorted(rng.sample(range(1500), 200))
    fragments = [
        Fragment(first, last, rng.randint(-60, 60))
        for first, last in zip(endpoints[::2], endpoints[1::2])
    ]
    expected = []
    for first, last, shift in fragments:
        gaps = [
            (first - other.last, first + shift - other.last - other.shift)
            for other in fragments
        ]
        predecessor_scores = [
            score - GAP_COST * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) > 0
        ]
        expected.append(last - first + 5 + max([0, *predecessor_scores]))
    assert score_chains(fragments, 5)[0] == pytest.approx(expected)
    assert (
        sorted(
            fragment for chain in find_best_chains(fragments, 5) for fragment in chain
        )
        == fragments
    )


@pytest.mark.parametrize("every", [3, 6, 12, 25])
def test_alignment_never_overestimates_similarity(every):
    source = generate_words(150, every)
    copy = apply_word_edits(source, every)
    anchors = [
        (pos, source.index(copy[pos]))
        for pos in range(0, len(copy), 11)
        if source.count(copy[pos]) == 1
    ]
    for match in align(copy, source, anchors, 0.8):
        min_edits = edit_distance(
            copy[match.start : match.stop],
            source[match.source_start : match.source_stop],
        )
        assert min_edits <= match.edits and match.similarity >= 0.8


def test_seeds_are_independent_of_other_rows_in_batch():
    doc_indices, positions, hashes = winnow(
        tokenize(
            ["", generate_text(9, 1), generate_text(200, 2), generate_text(30, 3)]
        ),
        RepetitionConfig(),
    )
    _, expected_positions, expected_hashes = winnow(
        tokenize([generate_text(200, 2)]), RepetitionConfig()
    )
    assert (
        positions[doc_indices == 2].tolist(),
        hashes[doc_indices == 2].tolist(),
    ) == (expected_positions.tolist(), expected_hashes.tolist())


def test_finds_character_offsets_of_exact_edited_and_interrupted_passages(spark):
    long_passage = generate_words(600, "long")
    copies = {
        1: (generate_text(50, "just enough"),) * 2,
        2: (" ".join(long_passage), " ".join(apply_word_edits(long_passage, 20))),
        3: (
            generate_text(200, "cut"),
            " ".join(
                [
                    *generate_words(200, "cut")[:100],
                    *generate_words(25, "aside"),
                    *generate_words(200, "cut")[100:],
                ]
            ),
        ),
        4: (
            generate_text(80, "case"),
            generate_text(80, "case").replace("a", "A").replace(" ", ", "),
        ),
        5: (" ".join(["again"] * 90),) * 2,
        6: (generate_text(49, "too short"),) * 2,
    }
    rows = [
        (
            base + n,
            f"😀 {generate_text(250 * n, (base + n) * 7)} {passage} {generate_text(300, (base + n) * 1009)}",
        )
        for n, versions in copies.items()
        for base, passage in zip((0, 100), versions)
    ]
    assert collect_passage_texts(spark, rows) == Counter(
        (100 + n, copies[n][1], n, copies[n][0]) for n in range(1, 6)
    )


def test_finds_reordered_and_duplicated_passages(spark):
    first = generate_text(70, "one")
    second = generate_text(90, "other")
    rows = [
        (1, f"{first} {generate_text(99, 1)} {second}"),
        (2, f"{second} {generate_text(99, 2)} {first} {generate_text(99, 3)} {first}"),
    ]
    assert collect_passage_texts(spark, rows) == Counter(
        {(2, first, 1, first): 2, (2, second, 1, second): 1}
    )


def test_finds_passage_when_earlier_documents_contain_all_its_phrases(spark):
    passage = generate_text(60, "familiar")
    phrases = [
        (n, f"a{n} {' '.join(passage.split()[3 * n : 3 * n + 36])} z{n}")
        for n in range(9)
    ]
    rows = [
        *phrases,
        *[
            (n, f"{generate_text(30, n)} {passage} {generate_text(30, 7 * n)}")
            for n in (20, 21)
        ],
    ]
    assert collect_passage_texts(spark, rows) == Counter([(21, passage, 20, passage)])


def test_finds_passage_despite_earlier_partial_copy_in_source(spark):
    passages = {n: generate_text(52, f"lead {n}") for n in range(20)}
    rows = [
        (n, f"{' '.join(text.split()[:36])} {generate_text(300, n)} {text}")
        for n, text in passages.items()
    ]
    rows += [(100 + n, text) for n, text in passages.items()]
    assert collect_passage_texts(spark, rows) == Counter(
        (100 + n, text, n, text) for n, text in passages.items()
    )


@pytest.mark.parametrize("shard_rows", [8192, 40])
def test_edited_passage_matches_source_when_unrelated_documents_share_seeds(
    spark, monkeypatch, shard_rows
):
    monkeypatch.setattr("lacuna.llm.passages._SHARD_ROWS", shard_rows, raising=False)
    # The edit is synthetic.
    passage = generate_words(60, "familiar")
    source = " ".join(passage)
    copy = " ".join([*passage[:30], "changed", *passage[31:]])
    phrases = [
        (n, f"a{n} {' '.join(passage[n % 9 * 3 : n % 9 * 3 + 36])} z{n}")
        for n in range(99)
    ]
    assert collect_passage_texts(
        spark, [*phrases, (200, source), (201, copy)]
    ) == Counter([(201, copy, 200, source)])


def test_finds_longer_source_despite_earlier_prefix_match(spark):
    full_text = generate_text(400, "whole")
    prefix = generate_text(60, "whole")
    matches = collect_passage_texts(
        spark, [(1, prefix), (2, full_text), (3, full_text)]
    )
    assert matches == Counter(
        [(2, prefix, 1, prefix), (3, prefix, 1, prefix), (3, full_text, 2, full_text)]
    )


def test_finds_all_edited_passages_meeting_similarity_threshold(spark):
    # The edits are synthetic.
    rng, rows, expected = random.Random(1), [], set()
    for n in range(400):
        source = generate_words(rng.choice([50, 60, 75]), f"recall {n}")
        positions = (
            range(4, len(source) - 1, 5)
            if n < 20
            else rng.sample(range(1, len(source) - 1), rng.randint(6, 15))
        )
        copy = list(source)
        for pos in sorted(positions, reverse=True):
            copy[pos : pos + 1] = (
                rng.choice([["changed"], [], ["added", copy[pos]]])
                if n % 2
                else ["changed"]
            )
        rows += [(n, " ".join(source)), (1000 + n, " ".join(copy))]
        if len(copy) >= 50 and 5 * edit_distance(copy, source) <= max(
            len(copy), len(source)
        ):
            expected.add((1000 + n, n))
    matches = collect_passage_texts(spark, rows)
    assert len(expected) > 200
    assert len(
        expected & {(doc_id, source_id) for doc_id, _, source_id, _ in matches}
    ) == len(expected)
    for copy, source in (
        (copy.split(), source.split()) for _, copy, _, source in matches
    ):
        assert len(copy) >= 50 and 5 * edit_distance(copy, source) <= max(
            len(copy), len(source)
        )


def test_finds_periodic_passages_for_any_period(spark):
    passages = {
        period: " ".join((generate_words(period, period) * 60)[:60])
        for period in range(1, 31)
    }
    rows = [
        (base + n, f"a{base + n} {text} z{base + n}")
        for n, text in passages.items()
        for base in (0, 100)
    ]
    matches = collect_passage_texts(spark, rows)
    assert (
        sum((100 + n, text, n, text) in matches for n, text in passages.items())
        == matches.total()
        == len(passages)
    )


def test_finds_and_removes_repeats_within_document(spark):
    passage = generate_text(70, "refrain")
    block = generate_text(300, "block")
    rows = [
        (1, f"{passage} {generate_text(99, 1)} {passage}"),
        (2, " ".join([block] * 3)),
        (3, " ".join(["again"] * 500)),
    ]
    docs_df = documents(spark, rows)
    assert all(
        match.source_end <= match.start
        for match in find_repeated_passages(docs_df).collect()
    )
    cleaned_texts = {
        row.doc_id: " ".join(row.text.split())
        for row in remove_repeated_passages(docs_df).collect()
    }
    assert (cleaned_texts[1], cleaned_texts[2]) == (
        f"{passage} {generate_text(99, 1)}",
        block,
    )
    assert 40 <= len(cleaned_texts[3].split()) <= 50


def test_frequent_passage_is_attributed_only_to_first_document(spark, either_layout):
    common = generate_text(60, "common")
    rows = [(n, f"{generate_text(20, n)} a{n} {common} z{n}") for n in range(150)]
    assert collect_passage_texts(spark, rows) == Counter(
        (n, common, 0, common) for n in range(1, 150)
    )


def test_near_duplicate_text_is_not_replicated_per_seed_in_search_input(
    spark, monkeypatch
):
    # The edits are synthetic.
    original = generate_words(600, "original")
    input_sizes = []
    original_search = operator._search
    rows = [(0, " ".join(original))]
    rows += [
        (n, " ".join([*original[: 5 * n], f"changed{n}", *original[5 * n + 1 :]]))
        for n in range(2, 100)
    ]

    def spy_search(contexts_df, *args, **kwargs):
        size_expr = " + ".join(
            f"length({name})" for name, dtype in contexts_df.dtypes if dtype == "binary"
        )
        input_sizes.append(contexts_df.selectExpr(f"sum({size_expr})").first()[0])
        return original_search(contexts_df, *args, **kwargs)

    monkeypatch.setattr(operator, "_search", spy_search)
    assert collect_passage_texts(spark, rows) == Counter(
        (*row, *rows[0]) for row in rows[1:]
    )
    assert max(input_sizes) < 3 * sum(len(text) for _, text in rows)


@pytest.fixture
def searched(monkeypatch):
    """Capture the slices passed to each search call."""
    calls, original_search = [], operator._search

    def spy_search(slices_df, *args, **kwargs):
        calls.append(collect_row_counts(slices_df, "home", "shards", "doc_id", "place"))
        return original_search(slices_df, *args, **kwargs)

    monkeypatch.setattr(operator, "_search", spy_search)
    return calls


def test_contexts_are_searched_once_and_in_batches(spark, monkeypatch, searched):
    monkeypatch.setattr(operator, "_SMALLEST_WAVE_BYTES", 1, raising=False)
    monkeypatch.setattr(operator, "_WAVE_SHARE", 0.2, raising=False)
    texts = {n: generate_text(300, f"wave {n}") for n in range(30)}
    rows = [(base + n, text) for n, text in texts.items() for base in (0, 100)]
    assert collect_passage_texts(spark, rows) == Counter(
        (100 + n, text, n, text) for n, text in texts.items()
    )
    total_counts = sum(searched, Counter())
    assert set(total_counts.values()) == {1}
    assert max(batch.total() for batch in searched) < 0.6 * total_counts.total()


def test_frequent_passage_copies_are_not_replicated_to_every_shard(
    spark, monkeypatch, searched
):
    monkeypatch.setattr(operator, "_SHARD_ROWS", 10)
    common = generate_text(60, "common")
    rows = [(n, f"a{n} {common} z{n}") for n in range(200)]
    assert collect_passage_texts(spark, rows) == Counter(
        (n, common, 0, common) for n in range(1, 200)
    )
    assert {
        count
        for (_, _, doc_id, _), count in sum(searched, Counter()).items()
        if doc_id >= 10
    } == {1}


def test_sharding_does_not_change_results(spark, monkeypatch):
    # The edits are synthetic.
    line = generate_text(12, "line")
    passage = generate_words(90, "late")
    rows = [
        (n, f"{generate_text(30, n)} {line} {' '.join(passage[n : n + 20])} z{n}")
        for n in range(40)
    ]
    rows += [
        (
            100 + n,
            f"a{n} {line} {' '.join(apply_word_edits(passage, 9 + n))} {'tick tock ' * 4 * n}",
        )
        for n in range(15)
    ]
    unsharded = collect_passage_texts(spark, rows)
    monkeypatch.setattr(operator, "_SHARD_ROWS", 4)
    assert unsharded.total() >= 14 and collect_passage_texts(spark, rows) == unsharded


def build_seed_search(contexts, doc_ids, config=RepetitionConfig()):
    """Build a search over widely spaced occurrences of a single seed."""
    starts = np.arange(len(doc_ids)) * contexts.shape[1]
    limits = (config.context_words, config.min_words, config.similarity)
    return SourceSearch(
        np.ones(len(doc_ids), np.uint64),
        doc_ids,
        starts,
        contexts.ravel(),
        starts,
        *limits,
    )


@pytest.mark.parametrize("similarity", [0.5, 0.6, 0.8, 0.9])
@pytest.mark.parametrize("line_words", [4, 22, 38])
def test_indexed_search_matches_all_pairs_search(line_words, similarity):
    rng = np.random.default_rng(line_words)
    config = RepetitionConfig(similarity=similarity)
    size = 130
    radius = config.context_words
    rows = np.arange(size)
    contexts = rng.integers(2, 3000, (25, 2 * radius), np.uint16)[
        rng.integers(25, size=size)
    ]
    edit_mask = rng.random(contexts.shape) < rng.choice([0, 0.1, 0.3, 1], size)[:, None]
    contexts[edit_mask] = rng.integers(2, 3000, edit_mask.sum())
    contexts[::3, radius + 1 :] = contexts[::3, radius:-1]
    contexts[:, radius : radius + line_words] = np.arange(line_words) + 2
    search = build_seed_search(contexts, rows // 2, config)
    aligned = np.zeros((size, size), bool)
    for source in rows:
        aligned[source + 1 :, source] = search._extents(
            rows[source + 1 :], np.full(size - source - 1, source)
        )[:, 1]
    for group_ids in (rows, search.lead_ins(4)):
        allowed = aligned & (group_ids[:, None] != group_ids)
        expected = np.where(allowed.any(axis=1), allowed.argmax(axis=1), -1)
        assert (
            allowed.any()
            and search.earliest(rows >= 0, group_ids)[0].tolist() == expected.tolist()
        )


def test_search_memory_is_bounded_for_many_duplicates_after_unrelated_seed_match():
    rng = np.random.default_rng(1)
    rows = np.arange(16_000)
    contexts = rng.integers(2, 60_000, (2, 248), np.uint16)[np.minimum(rows, 1)]
    contexts[:, 124:128] = [2, 3, 4, 5]
    tracemalloc.start()
    try:
        sources, _ = build_seed_search(contexts, rows).earliest(rows >= 0, rows)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sources.tolist() == [-1, -1] + [1] * (len(rows) - 2)
    assert peak_bytes < 6 * contexts.nbytes


def test_removes_only_repeated_passages_from_edge_case_rows(spark):
    tail = " ".join(generate_words(90_000, "very long")[-70:])
    rows = [
        *make_edge_case_rows(),
        (0, f"{generate_text(80, 'twice')} {generate_text(70, 'no id')} {tail}", "e"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_repeated_passages(docs_df)
    expected_texts = {
        4: "",
        2**63 - 1: generate_text(90_000, "very long").removesuffix(tail),
    }
    assert cleaned_df.columns == docs_df.columns
    assert collect_row_counts(cleaned_df, "doc_id", "text") == Counter(
        (row[0], expected_texts.get(row[0], row[1])) for row in rows
    )


def test_empty_input_returns_no_passages(no_documents):
    assert find_repeated_passages(no_documents).isEmpty()


def test_query_covers_every_50_gram_seen_in_earlier_document(spark, sample):
    covered = defaultdict(set)
    for passage in repeated_passages(spark, sample).collect():
        covered[passage.doc_id].update(range(passage.start, passage.end))
    first_seen, repeat_count = {}, 0
    for doc in sorted(read_table(sample, "documents"), key=lambda doc: doc.doc_id):
        matches = list(re.finditer(r"[^\W_]+", doc.text))
        words = [match[0].lower() for match in matches]
        for start in range(len(matches) - 49):
            if (
                first_seen.setdefault(
                    hash(tuple(words[start : start + 50])), doc.doc_id
                )
                != doc.doc_id
            ):
                is_periodic = len(set(words[start : start + 50])) < 5
                assert (
                    covered[doc.doc_id]
                    if is_periodic
                    else matches[start + 25].start() in covered[doc.doc_id]
                )
                repeat_count += 1
    assert repeat_count
