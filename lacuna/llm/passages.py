"""Find exact and near-duplicate passages of earlier text using seed, chain and align.

Seeds are the word k-mers of each text. Each occurrence of a seed is matched to the earliest occurrence whose
context is similar enough to form a passage. An unrelated occurrence therefore cannot mask the true source, and
the number of matches grows linearly, not quadratically, with the number of copies. Matches between two
documents are chained, and only the text around each chain is fetched for alignment.

Seeds that first occur close together share a partition key, ``home``, under which all their occurrences are
compared. Each span of a copy is therefore shuffled there once, however many of its seeds need it. Larger corpora
have more seeds that repeat by chance, so the homes are searched in multiple passes with the same disk budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.llm.arrays import (
    HASH_MULTIPLIER,
    changes,
    mix64,
    sizes_to_offsets,
    sort_with_indices,
)
from lacuna.llm.batches import (
    split_batches,
    rows_to_columns,
    map_partitions,
    map_text_batches,
    rows_of,
    slice_texts_by_bytes,
)
from lacuna.llm.buckets import (
    PACKED_SCHEMA,
    pack_buckets,
    iter_buckets,
    colocate_buckets,
    pack,
    columns_to_records,
    unpack,
)
from lacuna.llm.chaining import (
    Alignment,
    Fragment,
    align,
    find_best_chains,
    levenshtein_distance,
)
from lacuna.llm.contexts import ROUNDING_TOLERANCE, SourceSearch, min_shared_ngrams
from lacuna.llm.documents import document_id, document_key, replace_spans, whole_text
from lacuna.llm.sparse_join import sparse_lookup
from lacuna.llm.words import TokenizedTexts, hash_ngrams, tokenize
from lacuna.operators.lookup import lookup, salted_join
from lacuna.storage.scratch import materialize, short_lived_shuffles
from lacuna.storage.sizes import repartition_for_parallelism

_BLOCK_WORDS = 256
_BUCKET_BYTES = 2 * 1024 * 1024
_HOME_WORDS = 128
_HOMES_PER_BUCKET = 64
_SLICE_WORDS = 1024
_SEARCH_BYTES = 4 * 1024 * 1024
_SHARD_ROWS = 8192
_EARLY_SLICES = 1000
# Approximate size of the contexts in one search pass, as a multiple of the total text size.
_WAVE_SHARE = 1
_SMALLEST_WAVE_BYTES = 64 * 1024 * 1024
# The runs of a stretch search for their first source in rounds: one run, then the next few, then the rest.
_ROUND_BOUNDS = (0, 1, 8, math.inf)
_SEED_DTYPE = np.dtype([("seed", "u4"), ("place", "i4"), ("doc_id", "i8")])
_REPEAT_DTYPE = np.dtype(
    [
        ("company", "u4"),
        ("home", "u4"),
        ("shards", "i4"),
        ("place", "i4"),
        ("doc_id", "i8"),
    ]
)
_RUN_DTYPE = np.dtype(
    [
        ("place", "i4"),
        ("last", "i4"),
        ("stretch", "i4"),
        ("home", "u4"),
        ("shards", "i4"),
    ]
)
_QUERY_DTYPE = np.dtype(
    [
        ("place", "i4"),
        ("last", "i4"),
        ("stretch", "i4"),
        ("asking", "?"),
        ("opening", "?"),
    ]
)
_MATCH_DTYPE = np.dtype(
    [
        *_QUERY_DTYPE.descr[:3],
        ("opens", "?"),
        ("source_id", "i8"),
        ("source_place", "i4"),
        ("extent", "i4", (4,)),
    ]
)
_SLICE_SCHEMA = (
    "home long, shards int, doc_id long, place int, runs binary, codes binary"
)
_MATCH_SCHEMA = "doc_id long, matches binary"
_CHAIN_SCHEMA = "doc_id long, source_id long, places array<int>, source_places array<int>, around array<array<int>>"
_PASSAGE_SCHEMA = (
    "doc_id long, start long, end long, source_doc_id long, source_start long, source_end long, "
    "n_words long, similarity double"
)


@dataclass(frozen=True)
class RepetitionConfig:
    """Thresholds for a repeated passage: at least ``min_words`` words, with a ``similarity`` fraction unedited.

    Comparison ignores case and punctuation, and a passage begins and ends with an unedited word.
    Winnowing keeps one k-mer of ``seed_words`` words per ``window`` (Schleimer et al., SIGMOD 2003), so any
    unedited run of ``seed_words + window - 1`` words has a seed in both texts, and one seed is enough.
    Every passage of the default length and similarity has an unedited run of four words.
    """

    min_words: int = 50
    similarity: float = 0.8
    seed_words: int = 4
    window: int = 1

    def __post_init__(self):
        if min(self.seed_words, self.window) < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "seed_words and window must be positive, and similarity above 0 and at most 1"
            )
        if self.min_words < self.seed_words + 3 * (self.window - 1):
            raise ValueError(
                "the window is too wide to find every unedited passage of min_words"
            )

    @property
    def context_words(self) -> int:
        """Context size on each side of a seed. A passage of twice ``min_words`` has a half that also qualifies."""
        return math.ceil((2 * self.min_words - 1) / self.similarity)


def find_repeated_passages(
    docs: DataFrame, rule: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return each passage of a ``doc_id`` that repeats a passage of a smaller or equal ``source_doc_id``.

    ``start``, ``end`` and the source offsets are in code points, with exclusive ends. Each passage also has
    ``n_words`` and ``similarity``, a lower bound on the similarity of the two texts. Passages with different
    sources may overlap. A source in the same document ends before its repeat starts.

    Null and empty texts have no passages. Rows with a null id cannot be referenced and are skipped. Rows
    with the same id are deduplicated, keeping the lexicographically greatest text. Empty input gives an empty
    result. Other columns are ignored.
    """
    return _find_passages(_deduplicate_by_doc_id(docs), rule)


def remove_repeated_passages(
    docs: DataFrame, rule: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, preserving all rows and columns."""
    texts = _deduplicate_by_doc_id(docs)
    spans = (
        _find_passages(texts, rule)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    )
    return replace_spans(
        docs, texts.select("doc_id", document_key()).join(spans, "doc_id"), ""
    )


def winnow(
    words: TokenizedTexts, rule: RepetitionConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, word position and hash of each k-mer with the minimum hash in some window."""
    starts, hashes = hash_ngrams(words.hashes, words.owners, rule.seed_words)
    text_idx = words.owners[starts]
    num_windows = max(len(starts) - rule.window + 1, 0)
    min_hashes = hashes[:num_windows].copy()
    for step in range(1, rule.window):
        np.minimum(min_hashes, hashes[step : step + num_windows], out=min_hashes)
    in_one_text = text_idx[:num_windows] == text_idx[rule.window - 1 :]
    selected = np.zeros(len(hashes), bool)
    for step in range(rule.window):
        selected[step : step + num_windows] |= in_one_text & (
            hashes[step : step + num_windows] == min_hashes
        )
    return (
        text_idx[selected],
        starts[selected] - words.word_offsets[text_idx[selected]],
        hashes[selected],
    )


def _deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    texts = docs.select(document_id(), whole_text()).filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        texts.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return texts
    merged = (
        lookup(texts, duplicate_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    return lookup(texts, duplicate_ids, ["doc_id"], "left_anti").union(
        materialize(merged)
    )


def _find_passages(texts: DataFrame, rule: RepetitionConfig) -> DataFrame:
    def align_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = tokenize(batch["own_text"].to_pylist())
        source = tokenize(batch["text"].to_pylist())
        list_columns = {
            name: _to_nested_lists(batch[name])
            for name in ("places", "source_places", "around")
        }
        for row, chain in enumerate(
            batch.drop_columns(["own_text", "text", "head", *list_columns]).to_pylist()
        ):
            chain |= {name: values[row] for name, values in list_columns.items()}
            for match in _align_chain(
                chain,
                words.hashes_of(row).tolist(),
                source.hashes_of(row).tolist(),
                rule,
            ):
                span = words.span(
                    row, match.start, match.stop, chain["own_origin"]["char"]
                )
                source_span = source.span(
                    row,
                    match.source_start,
                    match.source_stop,
                    chain["source_origin"]["char"],
                )
                yield chain["doc_id"], *span, chain[
                    "source_id"
                ], *source_span, match.stop - match.start, match.similarity

    with short_lived_shuffles(texts.sparkSession):
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        chains = materialize(
            _build_chains(
                _find_matches(
                    materialize(_build_seed_runs(texts, size, rule)), size, rule
                ),
                rule,
            )
        )
    excerpts = _with_excerpts(chains, texts, margin=rule.context_words)
    return map_text_batches(
        excerpts, lambda batch: rows_to_columns(align_batch(batch)), _PASSAGE_SCHEMA
    ).distinct()


def _to_nested_lists(column: pa.Array) -> list:
    """Convert a possibly nested numeric array without nulls to Python lists, much faster than ``to_pylist``."""
    if not pa.types.is_list(column.type):
        return column.to_numpy().tolist()
    values = _to_nested_lists(column.flatten())
    return [
        values[start:stop]
        for start, stop in pairwise(
            sizes_to_offsets(column.value_lengths().to_numpy()).tolist()
        )
    ]


def _align_chain(
    chain: dict, words: list, source: list, rule: RepetitionConfig
) -> list[Alignment]:
    """Align a chain into passages, falling back to its ``around`` passages for seeds the alignment misses."""
    offset = chain["own_origin"]["word"]
    source_offset = chain["source_origin"]["word"]
    anchors = [
        (i - offset, j - source_offset)
        for i, j in zip(chain["places"], chain["source_places"])
    ]
    query, reference = words, source
    if chain["doc_id"] == chain["source_id"]:
        boundary = chain["around"][0][2]
        query, reference = [None] * (boundary - offset) + words[
            boundary - offset :
        ], source[: boundary - source_offset]
    alignments = align(
        query,
        reference,
        [(i, j) for i, j in anchors if j < len(reference)],
        rule.similarity,
    )
    passages = [
        alignment
        for alignment in alignments
        if alignment.stop - alignment.start >= rule.min_words
    ]
    for seed_start, seed_stop, start, stop, source_start, source_stop in chain[
        "around"
    ]:
        if not any(
            p.start <= seed_start - offset and seed_stop - offset <= p.stop
            for p in passages
        ):
            span = (start - offset, stop - offset)
            source_span = (source_start - source_offset, source_stop - source_offset)
            fallback = Alignment(
                *span,
                *source_span,
                levenshtein_distance(words[slice(*span)], source[slice(*source_span)]),
            )
            if fallback.similarity >= rule.similarity:
                passages = [
                    p
                    for p in passages
                    if p.start < fallback.start or p.stop > fallback.stop
                ] + [fallback]
    return passages


def _find_repeated_seeds(
    texts: DataFrame, num_buckets: int, rule: RepetitionConfig
) -> DataFrame:
    """Return the seeds that occur more than once, packed by document bucket.

    Each record has its position, a hash of the relative positions of the other occurrences (``company``), their
    partition key (``home``) and the number of ``shards`` they fill. Hash collisions only add candidates.
    """

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches(batches):
            doc_idx, positions, hashes = winnow(
                tokenize(batch["text"].to_pylist()), rule
            )
            yield (hashes >> 32) % num_buckets, columns_to_records(
                _SEED_DTYPE, hashes, positions, batch["doc_id"].to_numpy()[doc_idx]
            )

    def find_repeats(rows: list[tuple]) -> tuple:
        occurrences = unpack((records for _, records in rows), _SEED_DTYPE)
        seeds, order = sort_with_indices(occurrences["seed"])
        counts = np.diff(np.flatnonzero(changes(seeds)), append=len(seeds))
        order, counts = order[np.repeat(counts > 1, counts)], counts[counts > 1]
        doc_ids = occurrences["doc_id"][order]
        positions = occurrences["place"][order]
        group_starts = sizes_to_offsets(counts)[:-1]
        min_doc_id, min_position = (
            np.minimum.reduceat(column, group_starts) for column in (doc_ids, positions)
        )
        occurrence_hashes = mix64(
            _hash_doc_ids(doc_ids)
            + (positions - np.repeat(min_position, counts)).astype(np.uint64)
        )
        signatures = (
            np.repeat(np.add.reduceat(occurrence_hashes, group_starts), counts)
            + occurrence_hashes
        )
        partition_keys = mix64(
            _hash_doc_ids(min_doc_id) + (min_position // _HOME_WORDS).astype(np.uint64)
        ) % (num_buckets * _HOMES_PER_BUCKET)
        group_columns = (
            np.repeat(column, counts)
            for column in (partition_keys, -(-counts // _SHARD_ROWS))
        )
        return _hash_doc_ids(doc_ids) % num_buckets, columns_to_records(
            _REPEAT_DTYPE, signatures, *group_columns, positions, doc_ids
        )

    seeds = map_partitions(
        repartition_for_parallelism(texts),
        lambda batches: pack_buckets(extract_seeds(batches)),
        PACKED_SCHEMA,
    )
    return map_partitions(
        colocate_buckets(seeds),
        lambda batches: pack_buckets(map(find_repeats, iter_buckets(batches))),
        PACKED_SCHEMA,
    )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.view(np.uint64) + HASH_MULTIPLIER)


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at ``starts`` into an Arrow binary array with one element per segment."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _concat_with_padding(
    parts: Sequence[bytes], kind: np.dtype, margin: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate parts with ``margin`` zeros around each. Also return their start offsets and the end offset."""
    itemsize = np.dtype(kind).itemsize
    values = np.frombuffer(bytes(margin * itemsize).join([b"", *parts, b""]), kind)
    return values, margin + sizes_to_offsets(
        np.fromiter(map(len, parts), int) // itemsize + margin
    )


def _cut(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
    return [
        values[start:stop].tobytes()
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _build_seed_runs(texts: DataFrame, size: int, rule: RepetitionConfig) -> DataFrame:
    """Return the seed ``runs`` and word ``codes`` of each ``doc_id`` with runs, zeroing codes outside their context.

    A run's seeds, from ``place`` to ``last``, are consecutive wherever they occur. Its ``stretch`` is the start
    of the contiguous range of repeated seeds that contains it. ``homes`` counts the distinct partition keys of a
    document's runs, and ``crowded`` flags whether any run is skewed, i.e. too frequent for one shard.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(size // _BUCKET_BYTES, parallelism, min(size >> 16, 1024))
    context_words = rule.context_words

    def encode_words(batch: pa.RecordBatch) -> list:
        words = tokenize(batch["text"].to_pylist())
        doc_ids = batch["doc_id"].to_numpy()
        codes = (words.hashes % 0xFFFE + 2).astype(np.uint16)
        return [
            (_hash_doc_ids(doc_ids) % num_buckets).view(np.int64),
            _to_binary_array(codes, words.word_offsets[:-1]),
            doc_ids,
        ]

    def build_bucket_runs(rows: list[tuple]) -> list:
        seeds = unpack(
            (records for _, records, doc_id in rows if doc_id is None), _REPEAT_DTYPE
        )
        if not len(seeds):
            return []
        doc_ids, words = zip(
            *sorted((doc_id, codes) for _, codes, doc_id in rows if doc_id is not None)
        )
        codes, offsets = _concat_with_padding(words, np.uint16, context_words)
        doc_idx = np.searchsorted(doc_ids, seeds["doc_id"])
        positions, order = sort_with_indices(offsets[doc_idx] + seeds["place"])
        seeds, seed_idx = seeds.take(order), np.arange(len(positions))
        run_starts = np.flatnonzero(changes(positions - seed_idx, seeds["company"]))
        run_ends = np.append(run_starts, len(positions))[1:] - 1
        is_candidate = _dense_seed_mask(positions, len(codes), rule)[
            run_starts
        ] & _anchor_mask(codes, positions[run_starts], rule)
        stretch_starts = np.maximum.accumulate(
            np.where(changes(positions - seed_idx), seed_idx, 0)
        )
        run_starts, run_ends = run_starts[is_candidate], run_ends[is_candidate]
        position_columns = (
            seeds["place"][indices]
            for indices in (run_starts, run_ends, stretch_starts[run_starts])
        )
        runs = columns_to_records(
            _RUN_DTYPE,
            *position_columns,
            seeds["home"][run_starts],
            seeds["shards"][run_starts],
        )
        start_counts, stop_counts = (
            np.bincount(positions[run_starts] + shift, minlength=len(codes))
            for shift in (-context_words, context_words)
        )
        context_codes = codes * (np.cumsum(start_counts - stop_counts) > 0)
        docs_with_runs, doc_starts = np.unique(
            doc_idx[order[run_starts]], return_index=True
        )
        doc_home_pairs = np.sort(doc_idx[order[run_starts]] << 32 | runs["home"])
        home_counts = np.bincount(doc_home_pairs[changes(doc_home_pairs)] >> 32)[
            docs_with_runs
        ]
        contexts = _cut(
            context_codes,
            offsets[docs_with_runs],
            offsets[docs_with_runs + 1] - context_words,
        )
        is_skewed = np.logical_or.reduceat(runs["shards"] > 1, doc_starts)
        return [
            np.take(doc_ids, docs_with_runs),
            pack(runs, doc_starts),
            contexts,
            home_counts,
            is_skewed,
        ]

    words = map_text_batches(texts, encode_words, f"{PACKED_SCHEMA}, doc_id long")
    words_and_seeds = colocate_buckets(
        words.unionByName(
            _find_repeated_seeds(texts, num_buckets, rule), allowMissingColumns=True
        )
    )
    schema = "doc_id long, runs binary, codes binary, homes long, crowded boolean"
    return map_partitions(
        words_and_seeds,
        lambda batches: map(build_bucket_runs, iter_buckets(batches)),
        schema,
    )


def _anchor_mask(
    codes: np.ndarray, starts: np.ndarray, rule: RepetitionConfig
) -> np.ndarray:
    """Flag the anchor seeds. A run of one repeated word is anchored at both ends and once every ``min_words``."""
    boundaries = np.append(np.flatnonzero(changes(codes)), len(codes))
    run_idx = np.searchsorted(boundaries, starts, side="right")
    at_end = starts + rule.seed_words >= boundaries[run_idx]
    return at_end | ((starts - boundaries[run_idx - 1]) % rule.min_words == 0)


def _dense_seed_mask(
    positions: np.ndarray, num_words: int, rule: RepetitionConfig
) -> np.ndarray:
    """Flag the repeated seeds at ``positions`` that lie in a range with enough of them to form a passage."""
    min_seeds = min_shared_ngrams(rule.min_words, rule.seed_words, rule.similarity)
    if rule.window > 1 or min_seeds <= 0:
        return np.ones(len(positions), bool)
    rate = (
        min_shared_ngrams(rule.min_words + 1, rule.seed_words, rule.similarity)
        - min_seeds
    )
    width = rule.min_words - rule.seed_words + 1
    rolling_min = sizes_to_offsets(
        np.bincount(positions, minlength=num_words)
    ) - rate * np.arange(num_words + 1)
    rolling_max = rolling_min.copy()
    for power in range(rule.min_words.bit_length()):
        step = 1 << power
        rolling_min[step:] = np.minimum(rolling_min[step:], rolling_min[:-step])
        rolling_max[:-step] = np.maximum(rolling_max[:-step], rolling_max[step:])
    dense_counts = sizes_to_offsets(
        rolling_max[width:] - rolling_min[:-width]
        >= min_seeds - rate * width - ROUNDING_TOLERANCE
    )
    return dense_counts[positions + 1] > dense_counts[positions + 1 - width]


def _find_matches(docs: DataFrame, size: int, rule: RepetitionConfig) -> DataFrame:
    """Return the packed ``matches`` of each ``doc_id``'s runs, in passes sized for a corpus of ``size`` bytes."""

    def run_pass(nth: int) -> DataFrame:
        slices = _build_slices(
            docs,
            rule,
            lambda runs: (runs["shards"] == 1) & (runs["home"] % num_passes == nth),
        )
        return materialize(
            _search(slices.selectExpr("*", "0 AS cell", "false AS lent"), rule)
        )

    total_homes, has_skew = docs.agg(F.sum("homes"), F.bool_or("crowded")).first()
    context_bytes = (
        (total_homes or 1) * 2 * rule.context_words * np.dtype(np.uint16).itemsize
    )
    num_passes = math.ceil(
        context_bytes / max(_WAVE_SHARE * size, _SMALLEST_WAVE_BYTES)
    )
    match_dfs = [run_pass(pass_idx) for pass_idx in range(num_passes)]
    if has_skew:
        match_dfs.append(
            _search_skewed_seeds(
                _build_slices(
                    docs.filter("crowded"), rule, lambda runs: runs["shards"] > 1
                ),
                rule,
            )
        )
    return reduce(DataFrame.union, match_dfs)


def _build_slices(
    docs: DataFrame,
    rule: RepetitionConfig,
    run_filter: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Group each document's nearby runs that pass ``run_filter`` and share a ``home`` into slices.

    Each slice has its start position (``place``) and the word ``codes`` of its runs' contexts.
    """
    context_words = rule.context_words

    def slice_batch(batch: pa.RecordBatch) -> list:
        runs = unpack(batch["runs"].to_pylist(), _RUN_DTYPE)
        doc_idx = np.repeat(
            np.arange(len(batch)),
            pc.binary_length(batch["runs"]).to_numpy() // _RUN_DTYPE.itemsize,
        )
        if not (selected := np.flatnonzero(run_filter(runs))).size:
            return []
        codes, offsets = _concat_with_padding(
            batch["codes"].to_pylist(), np.uint16, context_words
        )
        runs = runs.take(selected)
        doc_idx = doc_idx[selected]
        runs = runs.take(np.lexsort((runs["shards"], runs["home"], doc_idx)))
        positions = offsets[doc_idx] + runs["place"]
        has_gap = np.diff(positions, prepend=0) > 2 * context_words
        starts = np.flatnonzero(
            has_gap
            | changes(
                doc_idx, runs["home"], runs["shards"], runs["place"] // _SLICE_WORDS
            )
        )
        first_runs = runs.take(starts)
        ends = np.append(starts, len(positions))[1:] - 1
        queries = _to_binary_array(
            columns_to_records(
                _QUERY_DTYPE, runs["place"], runs["last"], runs["stretch"], True, True
            ),
            starts,
        )
        key_columns = (
            first_runs["home"].astype(np.int64),
            first_runs["shards"],
            batch["doc_id"].take(doc_idx[starts]),
            first_runs["place"],
        )
        return [
            *key_columns,
            queries,
            _cut(
                codes,
                positions[starts] - context_words,
                positions[ends] + context_words,
            ),
        ]

    def slice_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield from (
                slice_batch(batch[chunk])
                for chunk in slice_texts_by_bytes(batch["runs"])
            )

    return map_partitions(docs, slice_partition, _SLICE_SCHEMA)


def _search_skewed_seeds(slices: DataFrame, rule: RepetitionConfig) -> DataFrame:
    """Return the matches of skewed seeds, which are hash-partitioned across several shards.

    The earliest slices are first replicated to every shard, because a source among them takes precedence over any
    later one. That resolves copies. Pending slices move to the first shards, which are paired with every other
    shard, one ``cell`` per pair.
    """
    group_keys = ["home", "shards"]
    slices = materialize(slices)
    num_runs = F.length("runs") / _QUERY_DTYPE.itemsize
    shard_hash = F.xxhash64("doc_id", "place")
    num_shards = F.least(F.ceil(F.sum(num_runs) / _SHARD_ROWS), "shards")
    window_spec = Window.partitionBy(*group_keys).orderBy("doc_id", "place")
    # Recount the shards, since not every occurrence of a seed starts a run. Two shards fit into one cell.
    shard_counts = materialize(
        slices.groupBy(*group_keys).agg(
            F.when(num_shards > 2, num_shards).otherwise(1).alias("parts")
        )
    )
    slices_with_counts = lookup(slices, shard_counts, group_keys)
    replicated = (
        slices_with_counts.filter("parts > 1")
        .withColumn("nth", F.row_number().over(window_spec))
        .filter(F.col("nth") <= _EARLY_SLICES)
        .withColumn("before", F.sum(num_runs).over(window_spec) - num_runs)
        .filter(F.col("before") < _SHARD_ROWS)
        .selectExpr(
            *slices.columns, "explode(sequence(0, parts - 1)) AS cell", "true AS lent"
        )
    )
    sharded = slices_with_counts.select(
        *slices.columns,
        F.pmod(shard_hash, "parts").alias("cell"),
        F.lit(False).alias("lent"),
    )
    first_pass = materialize(_search(sharded.union(replicated), rule, keep_slices=True))
    matches = first_pass.select("doc_id", "matches").filter("length(matches) > 0")

    pending_counts = (
        first_pass.filter("waiting").groupBy(*group_keys).agg(num_shards.alias("busy"))
    )
    pending_groups = materialize(
        lookup(pending_counts, shard_counts.filter("parts > 1"), group_keys)
    )
    if pending_groups.isEmpty():
        return matches
    shard_pairs = (
        lookup(first_pass.drop("matches"), pending_groups, group_keys)
        .withColumn("own", F.pmod(shard_hash, F.expr("if(waiting, busy, parts)")))
        .selectExpr(
            "*", "explode(sequence(0, if(own < busy, parts, busy) - 1)) AS other"
        )
        .filter("own != other")
        .selectExpr(
            *slices.columns,
            "least(own, other) * parts + greatest(own, other) AS cell",
            "false AS lent",
        )
    )
    return matches.union(materialize(_search(shard_pairs, rule)))


def _search(
    slices: DataFrame, rule: RepetitionConfig, keep_slices: bool = False
) -> DataFrame:
    """Return the ``matches`` of each slice within its ``cell``. Replicated (``lent``) slices act only as sources.

    ``keep_slices`` also returns the other slices, flagged ``waiting`` if another cell may have an earlier source.
    """

    def search_batch(rows: pa.Table) -> list:
        queries, query_offsets = _concat_with_padding(
            rows["runs"].to_pylist(), _QUERY_DTYPE
        )
        codes, code_offsets = _concat_with_padding(rows["codes"].to_pylist(), np.uint16)
        cell_ids = np.cumsum(_group_starts(rows, cell_keys))
        is_replica = rows["lent"].to_numpy()
        slice_idx = np.repeat(
            np.arange(len(rows), dtype=np.int32), np.diff(query_offsets)
        )
        starts = (code_offsets[:-1] - rows["place"].to_numpy())[slice_idx] + queries[
            "place"
        ]
        seeds = mix64(cell_ids.astype(np.uint64))[slice_idx]
        for step in range(rule.seed_words):
            seeds = seeds * HASH_MULTIPLIER + codes[rule.context_words + step :][starts]
        order = np.argsort(seeds, kind="stable")
        doc_ids = rows["doc_id"].to_numpy()[slice_idx]
        stretch_starts = np.maximum.accumulate(
            changes(cell_ids[slice_idx], doc_ids, queries["stretch"])
            * np.arange(len(queries))
        )
        seeds, doc_ids, starts, stretch_starts, slice_idx = (
            column[order]
            for column in (seeds, doc_ids, starts, stretch_starts, slice_idx)
        )
        positions = queries["place"][order]
        ranks = order - stretch_starts
        needs_source, needs_start = (
            queries[name][order] & ~is_replica[slice_idx]
            for name in ("asking", "opening")
        )
        limits = rule.context_words, rule.min_words, rule.similarity
        source_search = SourceSearch(
            mix64(seeds), doc_ids, positions, codes, starts, *limits
        )
        run_idx, source_idx, extents, is_start = _find_sources(
            source_search, needs_source, needs_start, stretch_starts, ranks, rule
        )
        run_columns = (
            queries[name][order[run_idx]] for name in ("place", "last", "stretch")
        )
        matches = columns_to_records(
            _MATCH_DTYPE,
            *run_columns,
            is_start,
            doc_ids[source_idx],
            positions[source_idx],
            extents[:, :4],
        )
        matched_runs, match_order = sort_with_indices(order[run_idx])
        matches = _to_binary_array(
            matches.take(match_order), np.searchsorted(matched_runs, query_offsets[:-1])
        )
        if not keep_slices:
            matched_slices = np.flatnonzero(pc.binary_length(matches))
            return [
                rows["doc_id"].to_numpy()[matched_slices],
                matches.take(matched_slices),
            ]

        last_replica = np.full(cell_ids[-1] + 1, -1)
        np.maximum.at(last_replica, cell_ids[is_replica], np.flatnonzero(is_replica))
        is_early = (np.arange(len(rows)) <= last_replica[cell_ids])[slice_idx]
        needs_source[run_idx[is_early[source_idx]]] = needs_start[
            run_idx[is_early[source_idx] & is_start]
        ] = False
        needs_start &= ranks <= _first_opened_ranks(
            stretch_starts, ranks, run_idx[is_start]
        )
        queries = queries.copy()
        queries["asking"][order], queries["opening"][order] = (
            needs_source & ~is_early,
            needs_start & ~is_early,
        )
        is_pending = np.logical_or.reduceat(
            queries["asking"] | queries["opening"], query_offsets[:-1]
        )
        key_columns = (
            rows[name].combine_chunks()
            for name in ("home", "shards", "doc_id", "place")
        )
        columns = (
            *key_columns,
            _to_binary_array(queries, query_offsets[:-1]),
            rows["codes"].combine_chunks(),
            matches,
            pa.array(is_pending),
        )
        return [column.filter(~is_replica) for column in columns]

    cell_keys = "home", "shards", "cell"
    grouped = slices.repartition(*cell_keys).sortWithinPartitions(
        *cell_keys, "doc_id", "place", "lent"
    )
    schema = (
        f"{_SLICE_SCHEMA}, matches binary, waiting boolean"
        if keep_slices
        else _MATCH_SCHEMA
    )
    return map_partitions(
        grouped,
        lambda batches: map(search_batch, _rebatch_by_group(batches, cell_keys)),
        schema,
    )


def _group_starts(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    return changes(*(rows[name].to_numpy() for name in keys))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch rows already sorted by ``keys`` into tables of a few megabytes without splitting any group."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if (rows := pa.Table.from_batches(buffered)).nbytes >= _SEARCH_BYTES:
            if last_group_start := np.flatnonzero(_group_starts(rows, keys))[-1]:
                yield rows[:last_group_start]
                buffered = rows[last_group_start:].to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def _find_sources(
    among: SourceSearch,
    needs_source: np.ndarray,
    needs_start: np.ndarray,
    stretch_ids: np.ndarray,
    nth: np.ndarray,
    rule: RepetitionConfig,
) -> tuple[np.ndarray, ...]:
    """Return the matched runs, their sources, the extents, and whether each match starts the shared text.

    Runs flagged in ``needs_source`` get their earliest source. Those in ``needs_start`` also get the earliest source
    whose shared text starts at the run, unless an earlier run of the same stretch already has such a match.
    ``nth`` is each run's rank within its stretch.
    """
    all_runs = np.arange(len(nth), dtype=np.int32)
    prefix_keys = among.lead_ins(rule.seed_words) if rule.window == 1 else all_runs
    results, is_start = [], np.zeros(len(nth), bool)

    def collect_matches(
        query_mask: np.ndarray, exclusion_keys: np.ndarray
    ) -> np.ndarray:
        sources, extents = among.earliest(query_mask, exclusion_keys)
        matched = np.flatnonzero(sources >= 0)
        is_start[matched] = prefix_keys[matched] != prefix_keys[sources[matched]]
        results.append((matched, sources[matched], extents[matched], is_start[matched]))
        return sources >= 0

    needs_start = needs_start & (
        collect_matches(needs_source, all_runs) | ~needs_source
    )
    for low, high in pairwise(_ROUND_BOUNDS):
        collect_matches(
            needs_start
            & (low <= nth)
            & (nth < high)
            & (nth < _first_opened_ranks(stretch_ids, nth, is_start)),
            prefix_keys,
        )
    return tuple(map(np.concatenate, zip(*results)))


def _first_opened_ranks(
    stretch_ids: np.ndarray, nth: np.ndarray, opened: np.ndarray
) -> np.ndarray:
    """For each run, return the minimum rank (``nth``) of its stretch's ``opened`` runs, or the dtype max if none."""
    min_ranks = np.full(len(nth), np.iinfo(nth.dtype).max, nth.dtype)
    np.minimum.at(min_ranks, stretch_ids[opened], nth[opened])
    return min_ranks[stretch_ids]


def _earliest_matches(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the document id and earliest match of each run, sorted by document, source and position.

    Each stretch is kept from its first run that starts shared text (``opens``). For that run, only such matches count.
    """
    matches, offsets = _concat_with_padding(rows["matches"].to_pylist(), _MATCH_DTYPE)
    doc_ids = np.repeat(rows["doc_id"].to_numpy(), np.diff(offsets))
    positions = np.cumsum(changes(doc_ids)) << 32 | matches["place"]
    order = np.lexsort((matches["source_place"], matches["source_id"], positions))
    matches = matches.take(order)
    positions = positions[order]
    first_starts = _first_opened_ranks(
        np.cumsum(changes(doc_ids, matches["stretch"])) - 1, positions, matches["opens"]
    )
    selected = np.flatnonzero(matches["opens"] | (positions > first_starts))
    selected = selected[changes(positions[selected])]
    selected = selected[np.lexsort((matches["source_id"][selected], doc_ids[selected]))]
    return doc_ids[selected], matches.take(selected)


def _build_chains(matches: DataFrame, rule: RepetitionConfig) -> DataFrame:
    """Return each chain's anchors, as ascending ``places`` and ``source_places``, and the passages ``around`` them.

    Each passage holds three start/stop pairs: the seeds it covers, its own words, and its source's words.
    """

    def chain_batch(rows: pa.Table) -> Iterator[tuple]:
        doc_ids, earliest = _earliest_matches(rows)
        match_rows = np.column_stack(
            [earliest[name] for name in ("place", "last", "source_place", "extent")]
        )
        pair_starts = np.flatnonzero(changes(doc_ids, earliest["source_id"]))
        ranges = pairwise([*pair_starts.tolist(), len(doc_ids)])
        for doc_id, source_id, (start, stop) in zip(
            doc_ids[pair_starts].tolist(),
            earliest["source_id"][pair_starts].tolist(),
            ranges,
        ):
            fragment_passages = _build_fragments(match_rows[start:stop].tolist(), rule)
            chains = find_best_chains(list(fragment_passages), rule.seed_words)
            if doc_id == source_id:
                chains = (
                    subchain
                    for chain in chains
                    for subchain in _split_at_self_overlap(chain, fragment_passages)
                )
            for chain in chains:
                if passages := list(filter(None, map(fragment_passages.get, chain))):
                    anchors = [
                        (pos, pos + shift)
                        for first, last, shift in chain
                        for pos in sorted({first, last})
                    ]
                    yield doc_id, source_id, *map(list, zip(*anchors)), passages

    def chain_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            rows_to_columns(chain_batch(rows))
            for rows in _rebatch_by_group(batches, ["doc_id"])
        )

    return map_partitions(
        matches.repartition("doc_id").sortWithinPartitions("doc_id"),
        chain_partition,
        _CHAIN_SCHEMA,
    )


def _build_fragments(
    matches: list[list[int]], rule: RepetitionConfig
) -> dict[Fragment, list[int]]:
    """Map fragments to their passages, merging in later matches that a passage contains (common in periodic text)."""
    fragment_passages, current = {}, None
    for first, last, source_pos, left, right, source_left, source_right in matches:
        if current and last + rule.seed_words <= current[3]:
            current[1] = last + rule.seed_words
            if source_pos - first == next(reversed(fragment_passages)).shift:
                fragment_passages[Fragment(first, last, source_pos - first)] = []
        else:
            span = (first - left, first + right)
            source_span = (source_pos - source_left, source_pos + source_right)
            current = [first, last + rule.seed_words, *span, *source_span]
            fragment_passages[Fragment(first, last, source_pos - first)] = current
    return fragment_passages


def _split_at_self_overlap(
    chain: list[Fragment], fragment_passages: dict[Fragment, list[int]]
) -> Iterator[list[Fragment]]:
    """Split a same-document chain wherever its source overlaps the repeat."""
    subchain, boundary = [], None
    for fragment in chain:
        if fragment_passages[fragment]:
            if (
                boundary is not None
                and fragment_passages[fragment][1] + fragment.shift > boundary
            ):
                yield subchain
                subchain, boundary = [], None
            if boundary is None:
                boundary = fragment_passages[fragment][2]
        subchain.append(fragment)
    yield subchain


def _with_excerpts(chains: DataFrame, texts: DataFrame, margin: int) -> DataFrame:
    """Add each chain's document excerpt (``own_text``), source excerpt (``text``) and their word/character offsets."""
    chains = chains.withColumn("head", F.expr("array(places[0], source_places[0])"))

    def build_block_requests(id_col: str, positions_col: str) -> DataFrame:
        first_block = f"greatest({positions_col}[0] - {margin}, 0) div {_BLOCK_WORDS}"
        last_block = f"(element_at({positions_col}, -1) + {margin}) div {_BLOCK_WORDS}"
        blocks = f"explode(sequence({first_block}, {last_block})) AS block"
        return chains.selectExpr(
            "doc_id",
            "source_id",
            "head",
            f"{id_col} AS holder",
            f"'{id_col}' AS side",
            blocks,
        )

    def extract_blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
        words = tokenize(batch["text"].to_pylist())
        for row, (doc_id, text, blocks) in enumerate(rows_of(batch)):
            starts = words.starts[
                words.word_offsets[row] : words.word_offsets[row + 1] : _BLOCK_WORDS
            ]
            boundaries = [*(starts - words.text_offsets[row]).tolist(), len(text)]
            for block in blocks:
                if block < len(starts):
                    yield doc_id, block, boundaries[block], text[
                        boundaries[block] : boundaries[block + 1]
                    ]

    def build_excerpt_aggs(id_col: str, text_col: str, origin_col: str) -> list:
        side_filter = f"FILTER (WHERE side = '{id_col}')"
        return [
            F.expr(
                f"array_join(sort_array(collect_list(struct(block, piece)) {side_filter}).piece, '') AS {text_col}"
            ),
            F.expr(
                f"named_struct('word', min(block * {_BLOCK_WORDS}) {side_filter}, 'char', min(char) {side_filter}) AS {origin_col}"
            ),
        ]

    block_requests = build_block_requests("doc_id", "places").union(
        build_block_requests("source_id", "source_places")
    )
    blocks_by_doc = block_requests.groupBy(F.col("holder").alias("doc_id")).agg(
        F.collect_set("block").alias("blocks")
    )
    requested_docs = sparse_lookup(
        repartition_for_parallelism(texts),
        materialize(blocks_by_doc),
        ["doc_id"],
        "inner",
    )
    text_blocks = map_text_batches(
        requested_docs,
        lambda batch: rows_to_columns(extract_blocks(batch)),
        "holder long, block long, char long, piece string",
    )
    excerpts = (
        salted_join(block_requests, text_blocks, ["holder", "block"])
        .groupBy("doc_id", "source_id", "head")
        .agg(
            *build_excerpt_aggs("doc_id", "own_text", "own_origin"),
            *build_excerpt_aggs("source_id", "text", "source_origin"),
        )
    )
    return chains.join(excerpts, ["doc_id", "source_id", "head"])
