"""Tests for sequence packing, using a list-based reference implementation and document reconstruction."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from lacuna.llm.packing import OpenBins, assemble_sequences, pack_documents
from lacuna.llm.queries import VOCABULARY_FILE, packed_pieces
from lacuna.llm.tokenizer import Vocabulary
from tests.llm.texts import make_edge_case_rows, documents, get_reference_token_ids
from tests.support import read_table


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(VOCABULARY_FILE, end_id=0)


def split_token_ids(token_ids, max_length):
    boundaries = [
        0,
        *range(
            len(token_ids) % max_length or max_length, len(token_ids) + 1, max_length
        ),
    ]
    return [
        (piece_index, start, tuple(token_ids[start:end]))
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
    ]


def validate_and_group_sequences(pieces, max_length):
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within ``max_length``."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total_length = [
            0,
            *accumulate(piece.length for piece in sequence_pieces),
        ]
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total_length <= max_length
    return sequences


def test_closes_fullest_bin_first():
    bins = OpenBins(capacity=10, limit=2)
    assert [bins.place(length) for length in (6, 8, 7, 2, 4, 1, 1)] == [
        *[(0, 0), (1, 0), (2, 0)],
        *[(2, 7), (0, 6), (2, 9), (3, 0)],
    ]


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_linear_search(limit):
    rng, bins, fill_levels = random.Random(limit), OpenBins(100, limit), []
    for length in rng.choices(range(1, 101), k=3000):
        offset = max((used for used in fill_levels if used + length <= 100), default=0)
        if offset or len(fill_levels) == limit:
            fill_levels.remove(offset or max(fill_levels))
        fill_levels += [offset + length] if offset + length < 100 else []
        assert bins.place(length)[1] == offset


def test_packs_and_assembles_all_edge_case_documents(awkward, vocabulary):
    packed = pack_documents(awkward, vocabulary, sequence_length=256, open_bins=4)
    pieces = packed.collect()
    assert Counter(
        (*piece[:3], tuple(np.frombuffer(piece.ids, "<u4").tolist()))
        for piece in pieces
    ) == Counter(
        (doc_id, *piece)
        for doc_id, text, _ in make_edge_case_rows()
        for piece in split_token_ids(get_reference_token_ids(text, 0), 256)
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == {
        sequence_id: b"".join(piece.ids for piece in sequence_pieces)
        for sequence_id, sequence_pieces in validate_and_group_sequences(
            pieces, 256
        ).items()
    }


def test_splits_only_documents_exceeding_sequence_length(spark, vocabulary):
    docs = documents(
        spark,
        [(token_count, " the" * (token_count - 1)) for token_count in (7, 8, 9, 16)],
    )
    pieces = (
        pack_documents(docs, vocabulary, sequence_length=8)
        .orderBy("doc_id", "piece")
        .collect()
    )
    assert [(piece.doc_id, piece.length) for piece in pieces] == [
        (7, 7),
        (8, 8),
        (9, 1),
        (9, 8),
        (16, 8),
        (16, 8),
    ]


def test_empty_input_returns_no_pieces(no_documents, vocabulary):
    assert pack_documents(no_documents, vocabulary).isEmpty()


def test_packed_pieces_sequence_count_is_near_optimal(spark, sample):
    pieces = packed_pieces(spark, sample).collect()
    total_tokens = sum(
        len(get_reference_token_ids(doc.text, 0))
        for doc in read_table(sample, "documents")
    )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len(validate_and_group_sequences(pieces, 2048)) <= 1.01 * total_tokens / 2048
