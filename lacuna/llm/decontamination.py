"""Detect benchmark contamination with size-partitioned MinHash containment search (Zhu et al., VLDB 2016).

A short item is a small fraction of a long document, so their MinHash values would rarely match. Items are
therefore partitioned by size, and each partition is compared with document windows of that size.
An item's minimum-hash shingle occurs in the document with probability equal to the containment.
If it does, it is also the minimum of its window with probability at least 1/3, since the item has more than half
as many shingles as the window. This bound holds for any document length and determines the number of hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.llm.arrays import changes, mix64, sizes_to_offsets, expand_runs
from lacuna.llm.batches import (
    BATCH_BYTES,
    split_batches,
    rows_to_columns,
    map_partitions,
    map_text_batches,
    slice_texts_by_bytes,
    limit_arrow_batch_size,
)
from lacuna.llm.documents import KEY_TYPE, document_key, whole_text, join_decisions
from lacuna.llm.sparse_join import sparse_lookup
from lacuna.llm.words import hash_ngrams, tokenize
from lacuna.operators.lookup import lookup
from lacuna.storage.scratch import materialize
from lacuna.storage.sizes import repartition_for_parallelism

_MATCH_SCHEMA = f"key {KEY_TYPE}, item_id long, shared_shingles long, item_shingles long, containment double"
_INDEX_BYTES_PER_HASH = 12


@dataclass(frozen=True)
class ContainmentConfig:
    """Match criteria and sizing for the containment search.

    A document contains an item if it has at least a ``threshold`` fraction of the item's distinct shingles of
    ``shingle_words`` words, ignoring case and punctuation. The false negative rate is at most ``miss_probability``.
    A benchmark that fits in one block of about ``block_bytes`` is broadcast. Larger ones are joined to the
    document windows.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    block_bytes: int = 64 * 1024 * 1024

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingle_words must be positive, and threshold and miss_probability between 0 and 1"
            )

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per hash function."""
        num_hashes = math.ceil(
            math.log(self.miss_probability) / math.log(1 - self.threshold / 3)
        )
        return mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with its exact ``containment`` and shingle counts.

    Null and empty texts never match. Neither do items with fewer words than a shingle; lower
    ``shingle_words`` for such benchmarks. Items are deduplicated. Each document row is evaluated on
    its own text, even if its id is null or duplicated. The result is empty if either input is empty.
    Other columns are ignored.
    """
    matches = _find_matches(docs, *_build_item_signatures(benchmark, config), config)
    return matches.select("key.doc_id", *matches.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination`, preserving all columns.

    If the benchmark fits in one block, documents are filtered map-side without a join.
    """
    items, num_blocks = _build_item_signatures(benchmark, config)
    if not num_blocks:
        return docs
    if num_blocks > 1:
        contaminated_keys = materialize(
            _find_matches(docs, items, num_blocks, config).select("key").distinct()
        )
        return join_decisions(docs, contaminated_keys, "left_anti").select("row.*")
    index = ItemIndex(items.toArrow(), config)

    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = np.ones(len(texts), bool)
        for chunk in slice_texts_by_bytes(texts):
            clean_mask[chunk][
                [doc_idx for doc_idx, *_ in index.search(texts[chunk])]
            ] = False
        return pa.array(clean_mask)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(is_clean(whole_text()))


class _Shingles:
    """Shingles for a batch of texts. Text ``t`` covers the range ``offsets[t]:offsets[t + 1]``."""

    def __init__(self, texts: pa.Array, width: int):
        self._width = width
        self._words = tokenize(texts.to_pylist())
        self._firsts, self.hashes = hash_ngrams(
            self._words.hashes, self._words.owners, width
        )
        self.owners = self._words.owners[self._firsts]
        self.offsets = sizes_to_offsets(np.bincount(self.owners, minlength=len(texts)))

    def hashes_of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.offsets[text_idx] : self.offsets[text_idx + 1]]

    def spelled(
        self, text_idx: int, selection: np.ndarray | slice = slice(None)
    ) -> set[tuple]:
        starts = self._firsts[self.offsets[text_idx] : self.offsets[text_idx + 1]][
            selection
        ]
        return {self._words.spelled(start, self._width) for start in starts.tolist()}

    def window_minima(
        self, window_sizes: list[int], config: ContainmentConfig
    ) -> Iterator[tuple]:
        """Yield ``(window_size, hash_idx, text_indices, min_hashes)`` for each window size and hash function.

        Both arrays have one entry per window. ``window_sizes`` must be in ascending order.
        """
        position_in_text = np.arange(len(self.hashes)) - self.offsets[self.owners]
        # Window sizes are powers of two, so each partition's minima can be computed from the previous partition's.
        starts, layouts = np.arange(len(self.hashes)), []
        for window_size in window_sizes:
            merge_offsets = np.flatnonzero(position_in_text[starts] % window_size == 0)
            starts = starts[merge_offsets]
            layouts.append((window_size, merge_offsets, self.owners[starts]))
        for hash_idx, multiplier in enumerate(config.multipliers()):
            min_hashes = self.hashes * multiplier
            for window_size, merge_offsets, text_indices in layouts:
                min_hashes = np.minimum.reduceat(min_hashes, merge_offsets)
                yield window_size, hash_idx, text_indices, min_hashes


@dataclass(frozen=True)
class _Partition:
    """Items whose distinct shingle counts round up to the same power-of-two window size.

    For each hash function, ``minima`` holds the sorted MinHash values and ``items`` the corresponding item indices.
    """

    minima: np.ndarray
    items: np.ndarray


class ItemIndex:
    """MinHash signature index for a block of benchmark items, partitioned by item size."""

    def __init__(self, items: pa.Table, config: ContainmentConfig):
        self._items = items.select(["item_id", "text"])
        self._rule = config
        window_sizes = items["window"].to_numpy()
        signatures = (
            items["signature"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(items), -1)
            .T
        )
        self._partitions = {}
        for window_size in np.unique(window_sizes).tolist():
            item_indices = np.flatnonzero(window_sizes == window_size).astype(np.int32)
            sorted_indices = item_indices[
                np.argsort(signatures[:, item_indices], axis=1)
            ]
            self._partitions[window_size] = _Partition(
                np.take_along_axis(signatures, sorted_indices, axis=1), sorted_indices
            )

    def search(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield ``(doc_idx, item_id, shared_shingles, item_shingles, containment)`` for each match in ``texts``."""
        doc_shingles = _Shingles(texts, self._rule.shingle_words)
        doc_indices, item_indices = np.divmod(
            self._candidates(doc_shingles), len(self._items)
        )
        unique_indices, item_indices = np.unique(item_indices, return_inverse=True)
        return _verify_candidates(
            doc_shingles,
            doc_indices,
            self._items.take(unique_indices),
            item_indices,
            self._rule,
        )

    def _candidates(self, doc_shingles: _Shingles) -> np.ndarray:
        """Return the (document, item) pairs with a MinHash match in any window, each encoded as one integer."""
        encoded_pairs = np.empty(0, np.int64)
        for (
            window_size,
            hash_idx,
            doc_indices,
            min_hashes,
        ) in doc_shingles.window_minima(list(self._partitions), self._rule):
            partition = self._partitions[window_size]
            item_hashes = partition.minima[hash_idx]
            starts = np.searchsorted(item_hashes, min_hashes)
            if len(
                hits := np.flatnonzero(
                    item_hashes.take(starts, mode="clip") == min_hashes
                )
            ):
                hit_indices, run_positions = expand_runs(
                    np.searchsorted(item_hashes, min_hashes[hits], side="right")
                    - starts[hits]
                )
                item_indices = partition.items[hash_idx][
                    starts[hits][hit_indices] + run_positions
                ]
                encoded_pairs = np.union1d(
                    encoded_pairs,
                    doc_indices[hits][hit_indices] * len(self._items) + item_indices,
                )
        return encoded_pairs


def _verify_candidates(
    doc_shingles: _Shingles,
    doc_indices: np.ndarray,
    candidates: pa.Table,
    items: np.ndarray,
    config: ContainmentConfig,
) -> Iterator[tuple]:
    """Yield the candidate pairs whose exact shingle containment meets the threshold.

    Pair ``i`` is document ``doc_indices[i]`` and row ``items[i]`` of ``candidates``.
    """
    item_shingles = _Shingles(candidates["text"], config.shingle_words)
    shingle_sets = [
        item_shingles.spelled(item_idx) for item_idx in range(len(candidates))
    ]
    for doc_idx, item_idx in zip(doc_indices.tolist(), items.tolist()):
        hash_matches = np.flatnonzero(
            np.isin(doc_shingles.hashes_of(doc_idx), item_shingles.hashes_of(item_idx))
        )
        item_size = len(shingle_sets[item_idx])
        if len(hash_matches) / item_size >= config.threshold:
            num_shared = len(
                doc_shingles.spelled(doc_idx, hash_matches) & shingle_sets[item_idx]
            )
            if num_shared / item_size >= config.threshold:
                yield doc_idx, candidates["item_id"][
                    item_idx
                ].as_py(), num_shared, item_size, num_shared / item_size


def _compute_minhash_signatures(
    texts: pa.Array, config: ContainmentConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count and MinHash signature of each text."""
    shingles = _Shingles(texts, config.shingle_words)
    multipliers = config.multipliers()
    sorted_hashes = shingles.hashes[np.lexsort([shingles.hashes, shingles.owners])]
    sizes = np.bincount(
        shingles.owners[changes(shingles.owners, sorted_hashes)], minlength=len(texts)
    )
    signatures = np.zeros((len(multipliers), len(texts)), np.uint64)
    for signature, multiplier in zip(signatures, multipliers):
        signature[sizes > 0] = np.minimum.reduceat(
            shingles.hashes * multiplier, shingles.offsets[:-1][sizes > 0]
        )
    return sizes, signatures


def _build_item_signatures(
    benchmark: DataFrame, config: ContainmentConfig
) -> tuple[DataFrame, int]:
    """Return the deduplicated benchmark items and the number of blocks they occupy.

    Each item gets a surrogate key ``item``, a ``window`` size and a ``signature``. Items without shingles are dropped.
    """

    def add_signatures(batch: pa.RecordBatch) -> list:
        sizes, signatures = _compute_minhash_signatures(batch["text"], config)
        window_sizes = np.where(sizes > 0, 1 << np.frexp(sizes - 1)[1], 0)
        return [*batch.columns, window_sizes, signatures.view(np.int64).T.tolist()]

    distinct_items = benchmark.select(
        F.col("item_id").cast("long"), whole_text()
    ).distinct()
    items = map_text_batches(
        distinct_items,
        add_signatures,
        "item_id long, text string, window int, signature array<long>",
    )
    items = materialize(
        items.filter("window > 0").withColumn("item", F.monotonically_increasing_id())
    )
    item_bytes = F.octet_length("text") + _INDEX_BYTES_PER_HASH * len(
        config.multipliers()
    )
    return items, -(
        -(items.agg(F.sum(item_bytes)).first()[0] or 0) // config.block_bytes
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, num_blocks: int, config: ContainmentConfig
) -> DataFrame:
    if not num_blocks:
        return docs.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    texts = repartition_for_parallelism(docs.select(document_key(), whole_text()))
    if num_blocks == 1:
        return _search_block(texts, ItemIndex(items.toArrow(), config))
    return _search_by_join(texts, items, config)


def _search_block(texts: DataFrame, index: ItemIndex) -> DataFrame:
    return materialize(
        map_text_batches(
            texts,
            lambda batch: _to_keyed_columns(batch, index.search(batch["text"])),
            _MATCH_SCHEMA,
        )
    )


def _search_by_join(
    texts: DataFrame, items: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Join item signatures to per-window MinHash values, then verify each document's candidates in batches."""
    join_keys = ["window", "number", "value"]
    window_sizes = sorted(
        row.window for row in items.select("window").distinct().collect()
    )

    def compute_min_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches):
            for *key_prefix, doc_indices, values in _Shingles(
                batch["text"], config.shingle_words
            ).window_minima(window_sizes, config):
                yield [
                    batch["key"].take(doc_indices),
                    *(np.full(len(doc_indices), part) for part in key_prefix),
                    values.view(np.int64),
                ]

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in split_batches(batches):
            doc_indices = batch["suspects"].value_parent_indices().to_numpy()
            candidates = pa.Table.from_struct_array(batch["suspects"].flatten())
            doc_shingles = _Shingles(batch["text"], config.shingle_words)
            yield _to_keyed_columns(
                batch,
                _verify_candidates(
                    doc_shingles,
                    doc_indices,
                    candidates,
                    np.arange(len(doc_indices)),
                    config,
                ),
            )

    signatures = items.selectExpr(
        "item", "window", "posexplode(signature) AS (number, value)"
    )
    min_hashes = map_partitions(
        texts, compute_min_hashes, f"key {KEY_TYPE}, window int, number int, value long"
    )
    hits = sparse_lookup(
        min_hashes,
        materialize(signatures.select(*join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    pairs = materialize(
        hits.join(signatures, join_keys).select("key", "item").distinct()
    )
    chunk_id = F.expr(
        f"sum(octet_length(text)) OVER (PARTITION BY key ORDER BY item) div {BATCH_BYTES}"
    )
    candidate_items = lookup(
        pairs, items.select("item", "item_id", "text"), ["item"]
    ).withColumn("portion", chunk_id)
    candidate_chunks = candidate_items.groupBy("key", "portion").agg(
        F.collect_list(F.struct("item_id", "text")).alias("suspects")
    )
    candidate_docs = sparse_lookup(
        texts, materialize(pairs.select("key").distinct()), ["key"], "left_semi"
    )
    return materialize(
        map_partitions(
            candidate_docs.join(candidate_chunks, "key"), verify_batches, _MATCH_SCHEMA
        )
    )


def _to_keyed_columns(batch: pa.RecordBatch, matches: Iterator[tuple]) -> list:
    columns = rows_to_columns(matches)
    return columns and [batch["key"].take(list(columns[0])), *columns[1:]]
