"""Pack documents into training sequences with bounded-space online best-fit bin packing (Csirik and Johnson, 2001)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.arrays import sizes_to_offsets, expand_runs
from lacuna.llm.batches import split_batches, estimate_task_count, map_partitions
from lacuna.llm.documents import document_id, whole_text
from lacuna.llm.tokenizer import ENCODER_BATCH_BYTES, Encoder, Vocabulary, id_column
from lacuna.storage.sizes import repartition_for_parallelism

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
_SEQUENCE_BITS = 36


class OpenBins:
    """Tracks up to ``limit`` open bins. Bit ``n`` of the bitset is set if an open bin has exactly ``n`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity = capacity
        self._limit = limit
        self._bitset = 0
        self._by_free_space: dict[int, list[int]] = defaultdict(list)
        self._open = 0
        self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting open bin, and return the bin id and the item's offset.

        If no bin has room, open a new one, first closing the fullest bin if the limit has been reached.
        """
        if fit_mask := self._bitset >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            if self._open == self._limit:
                self._take(_lowest_set_bit(self._bitset))
            bin_id, free_space = self._started, self._capacity
            self._started += 1
        if remaining := free_space - length:
            self._by_free_space[remaining].append(bin_id)
            self._bitset |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take(self, free_space: int) -> int:
        bins = self._by_free_space[free_space]
        if len(bins) == 1:
            self._bitset ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    open_bins: int = 1024,
) -> DataFrame:
    """Encode every document and assign each of its pieces a ``sequence_id`` and an ``offset`` in that sequence.

    Only documents longer than ``sequence_length`` are split, with the remainder in the first piece. Each
    piece has a ``doc_id``, a ``piece`` index, a ``start`` offset in the document, a ``length``, and token
    ``ids`` stored as little-endian unsigned 32-bit integers.

    Each task packs its own partition in a single pass, so a large corpus is not shuffled. Within each
    encoded batch, pieces are placed longest first and never moved. Partitions are sorted by hash,
    which mixes the sources and keeps placement deterministic across task retries.

    A null or empty text encodes to just the end token. Every row is packed, even if its id is null or
    duplicated. Empty input produces empty output. Other columns are ignored.
    """
    if sequence_length < 1 or open_bins < 1:
        raise ValueError("sequence_length and open_bins must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = Encoder(vocabulary)
        bins = OpenBins(sequence_length, open_bins)
        base_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for batch in split_batches(batches, ENCODER_BATCH_BYTES):
            token_ids, token_counts = encoder.encode(batch["text"])
            doc_indices, piece_indices, starts, lengths = _split_into_pieces(
                token_counts, sequence_length
            )
            packing_order = np.argsort(-lengths, kind="stable")
            placements = np.empty((len(lengths), 2), np.int64)
            placements[packing_order] = [
                bins.place(length) for length in lengths[packing_order].tolist()
            ]
            piece_columns = [
                batch["doc_id"].take(doc_indices),
                piece_indices,
                starts,
                lengths,
                id_column(token_ids, sizes_to_offsets(lengths)),
            ]
            yield [
                *piece_columns,
                base_sequence_id + placements[:, 0],
                placements[:, 1],
            ]

    partitioned_docs = repartition_for_parallelism(
        docs.select(document_id(), whole_text())
    ).coalesce(estimate_task_count(docs))
    return map_partitions(
        partitioned_docs.sortWithinPartitions(F.xxhash64("doc_id", "text"), "doc_id"),
        pack_partition,
        _PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's ``length`` and ``ids``, with its pieces' ``doc_ids`` and ``offsets`` in offset order."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _split_into_pieces(token_counts: np.ndarray, limit: int) -> tuple[np.ndarray, ...]:
    piece_counts = -(-token_counts // limit)
    doc_indices, piece_indices = expand_runs(piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * limit
    )
    starts = np.maximum(ends - limit, 0)
    return doc_indices, piece_indices, starts, ends - starts


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1
