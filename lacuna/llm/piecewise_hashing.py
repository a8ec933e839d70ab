"""Document fingerprinting with context-triggered piecewise hashing (Kornblum, DFRWS 2006).

A rolling hash of the last few characters determines piece boundaries, so an edit changes only the
pieces around it. Each piece becomes one symbol of a signature. A fingerprint is ``block:fine:coarse``,
where the pieces of the fine signature are ``block`` characters long on average, and those of the coarse
one twice that. Signatures are never truncated: the block size grows until the whole text fits.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.arrays import hash_segments
from lacuna.llm.batches import map_text_batches, slice_texts_by_bytes
from lacuna.llm.documents import whole_text
from lacuna.llm.words import to_code_points

_ROLLING_WINDOW = 7
_MIN_BLOCK_SIZE = 3
_TARGET_PIECES = 96
_MAX_PIECES = 2 * _TARGET_PIECES
_MIN_COMMON_SUBSTRING = 4
# The Base64 alphabet.
_BASE64_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8
)
# Odd 32-bit multipliers: the golden ratio, and one from MurmurHash3's finaliser.
_ROLLING_BASE, _SCRAMBLER = 0x9E3779B1, 0x85EBCA6B
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{3,}")


def fingerprint_documents(
    docs: DataFrame,
    versions: Sequence[str] = (),
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` and the ``fingerprint`` of each row's ``text``, without a shuffle.

    ``versions`` names additional text columns to compare against ``text``. Each adds ``<name>_fingerprint``,
    and ``near_<name>`` with the similarity score from :func:`likeness`.

    Null is fingerprinted as the empty text, ``3::``, and equal texts have equal fingerprints. Every row is
    kept, even if its id is null or duplicated. Empty input gives an empty result. Other columns are ignored.
    """

    def compute_columns(batch: pa.RecordBatch) -> list:
        fingerprints = compute_fingerprints(batch["text"])
        version_fingerprints = [compute_fingerprints(batch[name]) for name in versions]
        return [
            batch[0],
            fingerprints,
            *version_fingerprints,
            *(
                list(map(likeness, fingerprints, other))
                for other in version_fingerprints
            ),
        ]

    texts = docs.select(
        F.struct(*keep_cols).alias("_kept"), whole_text(), *map(whole_text, versions)
    )
    new_fields = [
        ("fingerprint", "string"),
        *((f"{name}_fingerprint", "string") for name in versions),
    ]
    new_fields += [(f"near_{name}", "double") for name in versions]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in [texts.dtypes[0], *new_fields]
    )
    return map_text_batches(texts, compute_columns, schema).select(
        "_kept.*", *dict(new_fields)
    )


def compute_fingerprints(texts: pa.Array) -> list[str]:
    """Return the fingerprint of each text. Texts must not be null."""
    return [
        fingerprint
        for chunk in slice_texts_by_bytes(texts)
        for fingerprint in _fingerprint_batch(texts[chunk].to_pylist())
    ]


def likeness(one: str, other: str) -> float:
    """Return the similarity of two fingerprints, from 0 to 1.

    Signatures are compared at the smallest common block size, and score 0 if there is none.
    The score is the fraction of symbols that need no insertion or deletion to turn one into the other.
    It is 0 unless they have a short common substring, since unrelated signatures share some symbols too.
    """
    if one == other:
        return 1.0
    left = _signatures_by_block_size(one)
    right = _signatures_by_block_size(other)
    if not (common_sizes := left.keys() & right.keys()):
        return 0.0
    first, second = (
        _REPEATED_CHAR_PATTERN.sub(r"\1\1\1", signatures[min(common_sizes)])
        for signatures in (left, right)
    )
    min_match_len = min(
        max(min(len(first), len(second)) // _MIN_COMMON_SUBSTRING, 1),
        _MIN_COMMON_SUBSTRING,
    )
    if not any(
        first[start : start + min_match_len] in second
        for start in range(len(first) - min_match_len + 1)
    ):
        return 0.0
    return 1 - edit_distance(first, second) / (len(first) + len(second))


def edit_distance(first: str, second: str) -> int:
    """Return the insertion/deletion distance between two strings, using a bit-parallel algorithm (Hyyrö, 2004)."""
    symbol_masks: dict[str, int] = {}
    for position, symbol in enumerate(first):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for symbol in second:
        matches = unmatched & symbol_masks.get(symbol, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return len(second) - len(first) + 2 * (unmatched & full_mask).bit_count()


def _signatures_by_block_size(fingerprint: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _fingerprint_batch(texts: list[str]) -> list[str]:
    codes, offsets = to_code_points(texts, separator="")
    codes, lengths = codes + 1, np.diff(offsets)
    hashes = _rolling_hashes(codes, offsets)
    block_sizes = _MIN_BLOCK_SIZE << np.frexp(
        np.maximum(lengths - 1, 0) // (_MIN_BLOCK_SIZE * _TARGET_PIECES)
    )[1].astype(int)
    while True:
        ends = np.flatnonzero(
            hashes < np.repeat((2**32 // block_sizes).astype(np.uint32), lengths)
        )
        text_idx = np.searchsorted(offsets, ends, side="right") - 1
        too_many_pieces = np.bincount(text_idx, minlength=len(texts)) >= _MAX_PIECES
        if not too_many_pieces.any():
            break
        block_sizes = block_sizes << too_many_pieces
    coarse_ends = ends[hashes[ends] < 2**32 // (2 * block_sizes[text_idx])]
    signatures = _compute_signatures(codes, offsets, ends), _compute_signatures(
        codes, offsets, coarse_ends
    )
    return [
        f"{block_size}:{fine}:{coarse}"
        for block_size, fine, coarse in zip(block_sizes.tolist(), *signatures)
    ]


def _rolling_hashes(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the hash of the window ending at each character, or the uint32 maximum if the window is incomplete."""
    hashes = codes.copy()
    for lag in range(1, _ROLLING_WINDOW):
        hashes[lag:] += codes[:-lag] * pow(_ROLLING_BASE, lag, 2**32)
    hashes = (hashes ^ (hashes >> 15)) * _SCRAMBLER
    incomplete_idx = (offsets[:-1, None] + np.arange(_ROLLING_WINDOW - 1)).ravel()
    hashes[incomplete_idx[incomplete_idx < len(codes)]] = 2**32 - 1
    return hashes


def _compute_signatures(
    codes: np.ndarray, offsets: np.ndarray, ends: np.ndarray
) -> list[str]:
    starts = np.union1d(offsets, ends + 1)[:-1]
    symbols = (
        _BASE64_ALPHABET[hash_segments(codes, starts) % len(_BASE64_ALPHABET)]
        .tobytes()
        .decode()
    )
    return [
        symbols[start:stop]
        for start, stop in pairwise(np.searchsorted(starts, offsets).tolist())
    ]
