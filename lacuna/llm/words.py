"""Vectorized word tokenization and n-gram hashing for a batch of texts, using flat arrays."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lacuna.llm.arrays import (
    HASH_MULTIPLIER,
    changes,
    mix64,
    sizes_to_offsets,
    hash_segments,
)

_BLANK, _LETTER, _SYMBOL = range(3)
_MAX_BMP_CODE_POINT = 0xFFFF


def _classify_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return _LETTER
    return _BLANK if character.isspace() or character == "\0" else _SYMBOL


# Indexed by BMP code point. The last entry covers all higher code points, which are treated as letters.
_CHAR_CLASSES = np.array(
    [*(_classify_char(chr(code)) for code in range(_MAX_BMP_CODE_POINT)), _LETTER],
    np.uint8,
)
_LOWERCASE_TABLE = np.array(
    [ord(chr(code).lower()[0]) for code in range(_MAX_BMP_CODE_POINT + 1)], np.uint16
)


def to_code_points(
    texts: Sequence[str], separator: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each followed by ``separator``, and the text offsets."""
    code_points = np.frombuffer(separator.join([*texts, ""]).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(
        np.array([len(text) + len(separator) for text in texts], np.int64)
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. Word ``i`` is ``lowered[starts[i]:ends[i]]`` and belongs to text ``owners[i]``.

    Text ``t`` begins at code point ``text_offsets[t]`` and at word ``word_offsets[t]``.
    """

    lowered: np.ndarray
    text_offsets: np.ndarray
    word_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    def spelled(self, start: int, count: int) -> tuple[bytes, ...]:
        """Return ``count`` lowercased words from index ``start`` as bytes, for exact comparison."""
        return tuple(
            self.lowered[self.starts[i] : self.ends[i]].tobytes()
            for i in range(start, start + count)
        )

    def hashes_of(self, text_index: int) -> np.ndarray:
        return self.hashes[
            self.word_offsets[text_index] : self.word_offsets[text_index + 1]
        ]

    def span(
        self, text_index: int, start: int, stop: int, base_offset: int = 0
    ) -> tuple[int, int]:
        """Return the code point range of words ``[start, stop)`` within a text, shifted by ``base_offset``."""
        word_offset = self.word_offsets[text_index]
        origin = self.text_offsets[text_index] - base_offset
        return int(self.starts[word_offset + start] - origin), int(
            self.ends[word_offset + stop - 1] - origin
        )


def tokenize(texts: Sequence[str], symbols: bool = False) -> TokenizedTexts:
    """Split texts into lowercased alphanumeric words. With ``symbols``, runs of symbols also count as words."""
    code_points, text_offsets = to_code_points(texts)
    char_classes = _CHAR_CLASSES.take(code_points, mode="clip")
    if not symbols:
        char_classes &= _LETTER
    lowered = np.where(
        code_points > _MAX_BMP_CODE_POINT,
        code_points,
        _LOWERCASE_TABLE.take(code_points, mode="clip"),
    ) * (char_classes != _BLANK)
    boundaries = np.flatnonzero(changes(char_classes))
    word_runs = np.flatnonzero(char_classes[boundaries])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    word_offsets = np.searchsorted(starts, text_offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    return TokenizedTexts(
        lowered,
        text_offsets,
        word_offsets,
        starts,
        ends,
        text_indices,
        hash_segments(lowered, starts),
    )


def hash_ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every word n-gram that lies within a single text."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count]
    for offset in range(1, n):
        ngram_hashes = ngram_hashes * HASH_MULTIPLIER + hashes[offset : offset + count]
    starts = np.flatnonzero(text_indices[:count] == text_indices[n - 1 : n - 1 + count])
    return starts, mix64(ngram_hashes[starts])
