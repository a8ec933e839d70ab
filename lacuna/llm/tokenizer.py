"""Encode text as token ids using a Hugging Face ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from lacuna.llm.arrays import sizes_to_offsets

# Token ids are passed between tasks as packed binary values of this dtype, avoiding one object per id.
TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODER_BATCH_BYTES = 1024 * 1024

_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256

# Lookup tables indexed by byte value: whether the byte always starts a non-whitespace UTF-8 character,
# and its ASCII class (space or newline, letter, or punctuation).
_VISIBLE_BYTE_MASK = np.isin(
    range(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_BLANK, _LETTER, _SIGN = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[list(b" \n")] = _BLANK
_BYTE_CLASSES[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = (
    _LETTER
)
_BYTE_CLASSES[list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")] = _SIGN


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition that is shipped to executors, plus the end-of-document token id.

    ``token_bytes`` holds each token's byte length for a plain byte-level BPE tokenizer, and is None otherwise.
    """

    definition: str
    end_id: int
    token_bytes: np.ndarray | None

    @classmethod
    def load(cls, file_name: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load ``file_name`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
            encoding="utf-8"
        )
        return cls(definition, end_id, _token_byte_lengths(json.loads(definition)))


class Encoder:
    """Tokenizes batches of texts within a task. Special token strings in the input are treated as ordinary text.

    A byte-level tokenizer always starts a new token at a space or newline followed by non-whitespace, and at
    punctuation following a letter. Texts are split into words at these boundaries and each distinct word is
    encoded once, which produces the same ids several times faster. Other tokenizers encode whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Each task has a single core, and every extra tokenizer thread would use additional memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null ``texts``, appending ``end_id`` to each. Return the concatenated ids and per-text counts."""
        is_byte_level = self._vocabulary.token_bytes is not None
        token_ids, offsets = (
            self._encode_by_word(texts)
            if is_byte_level
            else self._encode_whole(texts.to_pylist())
        )
        return (
            np.insert(token_ids, offsets[1:], self._vocabulary.end_id),
            np.diff(offsets) + 1,
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            result.ids
            for result in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        ), sizes_to_offsets(np.fromiter(map(len, encoded), int))

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = _buffers(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = _binary_column(data, word_offsets).dictionary_encode()
        encoded, byte_offsets = _buffers(
            self._encode_distinct(words.dictionary).take(words.indices)
        )
        return (
            encoded.view(TOKEN_ID_DTYPE),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _encode_distinct(self, distinct_words: pa.Array) -> pa.Array:
        cache = self._known
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(cache.get, words))
        if cache_misses := [
            index for index, token_ids in enumerate(encoded) if token_ids is None
        ]:
            for index, token_ids in zip(
                cache_misses, self._encode_new(distinct_words.take(cache_misses))
            ):
                encoded[index] = token_ids
                if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                    cache[words[index]] = token_ids
        if len(cache) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = dict(islice(cache.items(), _WORD_CACHE_SIZE * 3 // 4))
        return pa.array(encoded, pa.large_binary())

    def _encode_new(self, words: pa.Array) -> list[bytes]:
        """Encode uncached words, concatenating them wherever a token boundary is guaranteed.

        The resulting ids are split back into words using the tokens' byte lengths.
        """
        data, offsets = _buffers(words)
        starts = offsets[:-1]
        second_bytes = data.take(starts + 1, mode="clip")
        can_concatenate = (
            (_BYTE_CLASSES[data[starts]] == _BLANK)
            & (np.diff(offsets) > 1)
            & _VISIBLE_BYTE_MASK[second_bytes]
        )
        can_concatenate[::_WORDS_PER_CALL] = False
        joined = data.tobytes()
        boundaries = [*starts[~can_concatenate].tolist(), len(data)]
        token_ids, _ = self._encode_whole(
            [joined[start:end].decode() for start, end in pairwise(boundaries)]
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._vocabulary.token_bytes[token_ids]), offsets
        )
        return (
            id_column(token_ids, token_offsets).to_numpy(zero_copy_only=False).tolist()
        )


def id_column(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between consecutive ``offsets`` into binary values of little-endian unsigned 32-bit integers."""
    return _binary_column(
        np.ascontiguousarray(token_ids, TOKEN_ID_DTYPE),
        offsets * TOKEN_ID_DTYPE.itemsize,
    )


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    whitespace_indices = np.flatnonzero(byte_classes[:-1] == _BLANK)
    is_boundary[whitespace_indices] = _VISIBLE_BYTE_MASK[data[whitespace_indices + 1]]
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _SIGN)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _token_byte_lengths(definition: dict) -> np.ndarray | None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    is_plain_byte_bpe = (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in definition["added_tokens"])
        and model["vocab"].keys() >= set(pre_tokenizers.ByteLevel.alphabet())
    )
    if not is_plain_byte_bpe:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lengths
