"""Tests comparing the containment search with a brute-force check of every document-item pair."""

import re
from collections import Counter

import pytest

from lacuna.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)
from lacuna.llm.queries import benchmark_leaks
from tests.llm.texts import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    generate_words,
)
from tests.support import frame, read_table, collect_row_counts

ITEM_SCHEMA = "item_id bigint, text string"


def extract_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def compute_expected_matches(docs, items):
    shingled_items = [(item_id, extract_shingles(text)) for item_id, text in set(items)]
    return Counter(
        (
            doc_id,
            item_id,
            len(item_shingles & doc_shingles),
            len(item_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in ((row[0], extract_shingles(row[1])) for row in docs)
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(item_shingles & doc_shingles) / len(item_shingles) >= 0.8
    )


@pytest.mark.parametrize("block_bytes", [ContainmentConfig.block_bytes, 6000])
def test_finds_exact_edited_and_split_items_of_varying_size(spark, block_bytes):
    items = [
        (size, generate_text(size, size))
        for size in (5, 6, 9, 14, 21, 36, 37, 70, 150, 400)
    ]
    docs = []
    for size, text in items:
        words = text.split()
        variants = [
            text,
            text.title().replace(" ", ",\n"),
            " ".join([*words[: size // 2], "changed", *words[size // 2 + 1 :]]),
            " ".join(
                [
                    *words[size // 2 :],
                    generate_text(900, "between"),
                    *words[: size // 2],
                ]
            ),
            " ".join(words[: size * 2 // 3]),
        ]
        docs += [
            (
                10 * size + n,
                f"{generate_text(700 + n, n)} {variant} {generate_text(3000, 'after')}",
            )
            for n, variant in enumerate(variants)
        ]
    matches = find_contamination(
        documents(spark, docs),
        frame(spark, ITEM_SCHEMA, items),
        ContainmentConfig(block_bytes=block_bytes),
    )
    assert collect_row_counts(matches) == compute_expected_matches(docs, items)
    assert 2 * len(items) < matches.count() < 4 * len(items)


@pytest.mark.parametrize("block_bytes", [ContainmentConfig.block_bytes, 1500])
def test_handles_edge_case_documents_and_items(spark, awkward, block_bytes):
    duplicate_text = " ".join(generate_words(80, "twice")[:20])
    null_id_text = generate_text(70, "no id")
    long_doc_suffix = " ".join(generate_words(90_000, "very long")[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "it's"),
        (4, duplicate_text),
        (4, duplicate_text),
        (None, null_id_text),
        (6, long_doc_suffix),
    ]
    items.append((6, generate_text(60, "the other")))
    benchmark = with_conflicting_columns(frame(spark, ITEM_SCHEMA, items))
    assert collect_row_counts(
        find_contamination(awkward, benchmark)
    ) == compute_expected_matches(make_edge_case_rows(), items)
    clean_docs = drop_contaminated(
        awkward, benchmark, ContainmentConfig(block_bytes=block_bytes)
    )
    assert clean_docs.columns == awkward.columns
    assert collect_row_counts(clean_docs, "doc_id") == Counter(
        zip([1, 2, 3, None, 5, -(2**63)])
    )


def test_multi_block_benchmark_is_not_collected_to_driver(
    spark, either_layout, monkeypatch
):
    items = [(n, generate_text(10 + n, n)) for n in range(30)]
    docs = [(n, f"{generate_text(50, f'before {n}')} {text}") for n, text in items[::3]]
    benchmark = frame(spark, ITEM_SCHEMA, items)
    collected_columns = []
    original_to_arrow = type(benchmark).toArrow
    monkeypatch.setattr(
        type(benchmark),
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or original_to_arrow(df),
    )
    matches = find_contamination(
        documents(spark, docs), benchmark, ContainmentConfig(block_bytes=8000)
    )
    assert collect_row_counts(matches) == compute_expected_matches(docs, items)
    assert "text" not in collected_columns


def test_empty_corpus_or_benchmark_returns_no_matches(spark, awkward, no_documents):
    assert find_contamination(
        no_documents, frame(spark, ITEM_SCHEMA, [(1, generate_text(9, 1))])
    ).isEmpty()
    assert find_contamination(awkward, frame(spark, ITEM_SCHEMA, [(1, None)])).isEmpty()
    assert (
        drop_contaminated(awkward, frame(spark, ITEM_SCHEMA, [])).count()
        == awkward.count()
    )


def test_benchmark_leaks_matches_brute_force(spark, sample):
    docs = [(doc.doc_id, doc.text) for doc in read_table(sample, "documents")]
    expected = compute_expected_matches(
        docs, [(item.item_id, item.text) for item in read_table(sample, "benchmark")]
    )
    assert expected and collect_row_counts(benchmark_leaks(spark, sample)) == expected
