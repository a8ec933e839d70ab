"""Test piecewise hash fingerprints and their sensitivity to edits."""

from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lacuna.llm.piecewise_hashing import (
    edit_distance,
    fingerprint_documents,
    compute_fingerprints,
    likeness,
)
from tests.llm.texts import make_edge_case_rows, generate_text
from tests.support import collect_row_counts


def fingerprint(text):
    return compute_fingerprints(pa.array([text or ""]))[0]


def compute_similarity(left, right):
    return likeness(fingerprint(left), fingerprint(right))


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
@settings(deadline=None, database=None)
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(prev_row[j + 1], row[-1])
            )
    assert edit_distance(left, right) == row[-1]


@given(st.lists(st.text(max_size=40), max_size=6))
@settings(deadline=None, database=None)
def test_fingerprint_is_independent_of_other_rows_in_batch(texts):
    assert compute_fingerprints(pa.array(texts, pa.string())) == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize("length", [40, 400, 40_000])
def test_similarity_decreases_with_fraction_edited(length):
    text = generate_text(length, "text")
    other = generate_text(length, "other")
    assert compute_similarity(text, text) == 1
    assert 0.85 < compute_similarity(text, "An insertion. " + text) < 1
    assert (
        0.55
        < compute_similarity(text, text[: len(text) * 3 // 4] + other[: len(text) // 4])
        < 0.88
    )
    assert compute_similarity(text, other) == 0


def test_compares_adjacent_but_not_distant_block_sizes():
    text = generate_text(3000, "text")
    full, half, eighth = (fingerprint(text[:size]) for size in (16_000, 8000, 2000))
    assert [int(digest.split(":")[0]) for digest in (full, half, eighth)] == [
        192,
        96,
        24,
    ]
    assert 0.5 < likeness(full, half) == likeness(half, full) < 0.8
    assert likeness(full, eighth) == 0


def test_periodic_text_uses_larger_blocks_to_bound_signature_length():
    digests = [fingerprint(generate_text(2, seed) * 400) for seed in range(100)]
    assert max(len(digest.split(":")[1]) for digest in digests) <= 192


def test_fingerprints_all_edge_case_rows(awkward):
    assert collect_row_counts(
        fingerprint_documents(awkward, versions=["source"])
    ) == Counter(
        (
            doc_id,
            fingerprint(text),
            fingerprint(source),
            compute_similarity(text, source),
        )
        for doc_id, text, source in make_edge_case_rows()
    )
    assert fingerprint(None) == "3::"


def test_empty_input_returns_no_fingerprints(no_documents):
    assert fingerprint_documents(no_documents).isEmpty()
