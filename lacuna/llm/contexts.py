"""For each occurrence of a seed, find the earliest occurrence whose context shares a similar passage with it.

A context is a row of 16-bit word codes, centered on the seed's first word and zero-padded outside the document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, product, zip_longest

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lacuna.llm.arrays import (
    HASH_MULTIPLIER,
    changes,
    mix64,
    sizes_to_offsets,
    slice_by_size,
    expand_runs,
)

ROUNDING_TOLERANCE = 1e-4

_OCCURRENCES_PER_BATCH = 65_536
_PAIRS_PER_BATCH = 65_536
_WORDS_PER_BATCH = 65_536
_CONTEXTS_PER_BATCH = 512
_TABLES_PER_BATCH = 128
_LOOKUPS_PER_BATCH = 200_000
_SCREEN_BATCH_SIZE = 256
_INDEX_BATCH_SIZE = 1024
_INDEX_THRESHOLD = 64
# Indexing an occurrence costs about as much as comparing this many pairs.
_PAIRS_PER_INDEXED = 3
_UNREACHABLE = 10_000
# Below this many columns, a single ufunc.accumulate pass is faster than one vectorized call per row.
_NARROW_WIDTH = 32


def min_shared_ngrams(num_words: int, n: int, similarity: float) -> float:
    """Return a lower bound on the n-grams a passage of ``num_words`` shares with its source (Ukkonen, 1992)."""
    loss_rate = max(n, (n - 1) / similarity) * (1 - similarity)
    return num_words * (1 - loss_rate) - n + 1 - ROUNDING_TOLERANCE


class SourceSearch:
    """Search occurrences sorted by seed, document and position. Their contexts begin at ``starts`` in ``codes``."""

    def __init__(
        self,
        seeds: np.ndarray,
        docs: np.ndarray,
        positions: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        radius: int,
        min_words: int,
        similarity: float,
    ):
        self._seeds = seeds
        self._docs = docs
        self._places = positions
        self._starts = starts
        self._reach = radius
        self._min_words = min_words
        self._similarity = similarity
        self._contexts = sliding_window_view(codes, 2 * radius)
        self._band = min(
            int(
                (2 * min_words - 1) * (1 - similarity) / similarity + ROUNDING_TOLERANCE
            ),
            radius,
        )
        # Minimum n-gram overlap between a passage and its source, for the two largest n with a positive bound.
        min_overlaps = [
            (n, math.ceil(min_shared_ngrams(min_words, n, similarity)))
            for n in (3, 2, 1)
        ]
        self._needed = dict(
            [(n, max(count, 1)) for n, count in min_overlaps if count > 0 or n == 1][:2]
        )
        self._ngrams = {
            n: sliding_window_view(_ngram_hashes(codes, n), 2 * radius - n + 1)
            for n in self._needed
        }

    def lead_ins(self, seed_words: int) -> np.ndarray:
        """Return group IDs that are equal for occurrences that also share the seed starting one word earlier.

        An occurrence gets a unique ID if that earlier seed is missing or consists of a single repeated word.
        """
        words = self._contexts[self._starts, self._reach - 1 : self._reach + seed_words]
        ungrouped = (words[:, 0] == 0) | (words[:, :-1] == words[:, :1]).all(axis=1)
        return np.where(
            ungrouped, -1 - np.arange(len(words), dtype=np.int32), words[:, 0]
        )

    def earliest(
        self, is_query: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query occurrence's earliest source in a different group (-1 if none) and the match extent.

        An extent holds the word counts before the seed and from its start onward, the same two counts for the
        source, and the edit count.
        """
        sources = np.full(len(self._docs), -1, np.int32)
        extents = np.zeros((len(self._docs), 5), np.int32)
        duplicates, canonical = self._twins(np.flatnonzero(is_query))
        deferred = np.zeros(len(is_query), bool)
        deferred[duplicates] = True
        self._find(is_query & ~deferred, groups, sources, extents)
        reusable = (sources[canonical] >= 0) & (
            self._docs[sources[canonical]] != self._docs[canonical]
        )
        duplicates = duplicates[reusable]
        canonical = canonical[reusable]
        sources[duplicates], extents[duplicates], deferred[duplicates] = (
            sources[canonical],
            extents[canonical],
            False,
        )
        self._find(deferred, groups, sources, extents)
        return sources, extents

    def _twins(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of frequent seeds that exactly duplicate an earlier context, and each one's canonical row.

        Duplicates can reuse the canonical row's source if it is in another document. The canonical row is taken from
        the second document containing the context, since that row has a source in the first.
        """
        _, sizes = self._groups(rows)
        rows = rows[np.repeat(sizes >= _INDEX_THRESHOLD, sizes)]
        weights = mix64(np.arange(self._reach, dtype=np.uint64)).astype(np.uint32) | 1
        keys = self._seeds[rows]
        for batch in _iter_mask_indices(np.ones(len(rows), bool), _CONTEXTS_PER_BATCH):
            keys[batch] += np.einsum(
                "ij,j",
                self._contexts[self._starts[rows[batch]]].view(np.uint32),
                weights,
            )
        order = np.argsort(keys, kind="stable")
        rows, is_new = rows[order], changes(keys[order], self._seeds[rows[order]])
        for batch in _iter_mask_indices(~is_new, _CONTEXTS_PER_BATCH):
            is_new[batch] = np.not_equal(
                *(self._contexts[self._starts[rows[i]]] for i in (batch, batch - 1))
            ).any(axis=1)
        doc_ranks = np.cumsum(is_new | changes(self._docs[rows]))
        canonical = np.searchsorted(
            doc_ranks, np.maximum.accumulate(doc_ranks * is_new) + 1
        )
        is_duplicate = canonical < np.arange(len(rows))
        return rows[is_duplicate], rows[canonical[is_duplicate]]

    def _find(
        self,
        is_query: np.ndarray,
        groups: np.ndarray,
        sources: np.ndarray,
        extents: np.ndarray,
    ) -> None:
        """Fill ``sources`` and ``extents`` in place for the query rows, processing seeds in bounded batches."""

        def verify(
            rows: np.ndarray,
            candidates: np.ndarray,
            starts: np.ndarray,
            stops: np.ndarray,
        ) -> None:
            block_size = 2
            while (pending := (starts < stops) & (sources[rows] < 0)).any():
                rows = rows[pending]
                starts = starts[pending]
                stops = stops[pending]
                counts = np.minimum(stops - starts, block_size)
                for batch in slice_by_size(counts, _PAIRS_PER_BATCH):
                    run, offset = expand_runs(counts[batch])
                    query = rows[batch][run]
                    candidate = candidates[starts[batch][run] + offset]
                    cross_group = groups[query] != groups[candidate]
                    query = query[cross_group]
                    candidate = candidate[cross_group]
                    pair_extents = self._extents(query, candidate)
                    hits = np.flatnonzero(pair_extents[:, 1])
                    hits = hits[changes(query[hits])]
                    sources[query[hits]], extents[query[hits]] = (
                        candidate[hits],
                        pair_extents[hits],
                    )
                starts = starts + block_size
                block_size = min(4 * block_size, 256)

        def search_pairwise(rows: np.ndarray) -> np.ndarray:
            """Compare pairs while that is cheaper than indexing. Return a mask of unmatched rows with candidates left."""
            seed_starts, sizes = self._groups(rows)
            first_in_seed = np.repeat(seed_starts, sizes)
            # Rows in the same group as their seed's first occurrence scan a list containing only the other groups.
            cross_group = groups[rows] != groups[rows[first_in_seed]]
            candidates = np.append(rows, rows[cross_group])
            offsets = len(rows) + sizes_to_offsets(cross_group)
            starts = np.where(cross_group, first_in_seed, offsets[first_in_seed])
            stops = (
                np.where(cross_group, np.arange(len(rows)), offsets[:-1])
                * is_query[rows]
            )
            verify(rows, candidates, starts, np.minimum(starts + 1, stops))
            remaining = np.maximum(stops - starts - 1, 0) * (sources[rows] < 0)
            scan_all = (
                np.add.reduceat(remaining, seed_starts) <= _PAIRS_PER_INDEXED * sizes
            )
            budgets = sizes // (
                _PAIRS_PER_INDEXED * np.add.reduceat(remaining > 0, seed_starts) + 1
            )
            counts = np.minimum(
                remaining, np.repeat(np.where(scan_all, sizes, budgets), sizes)
            )
            verify(rows, candidates, starts + 1, starts + 1 + counts)
            return (counts < remaining) & (sources[rows] < 0)

        def search_remaining(rows: np.ndarray, min_sources: np.ndarray) -> None:
            offsets, sizes = self._groups(rows)
            starts = np.maximum(
                np.searchsorted(rows, min_sources), np.repeat(offsets, sizes)
            )
            stops = np.arange(len(rows))
            verify(rows, rows, starts, np.minimum(starts + 1, stops))
            remaining = np.maximum(stops - starts - 1, 0) * (sources[rows] < 0)
            indexed = (sizes >= _INDEX_THRESHOLD) & (
                np.add.reduceat(remaining, offsets) > _PAIRS_PER_INDEXED * sizes
            )
            verify(rows, rows, starts + 1, stops * ~np.repeat(indexed, sizes))
            slices = list(
                map(
                    slice,
                    offsets[indexed].tolist(),
                    (offsets + sizes)[indexed].tolist(),
                )
            )
            for batch in slice_by_size(sizes[indexed], _INDEX_BATCH_SIZE):
                iterators = [
                    self._candidates(
                        rows[s], remaining[s] > 0, groups[rows[s]], sources
                    )
                    for s in slices[batch]
                ]
                for pair_batches in zip_longest(*iterators):
                    queries, candidates = map(
                        np.concatenate, zip(*filter(None, pair_batches))
                    )
                    query_starts = np.flatnonzero(changes(queries))
                    verify(
                        queries[query_starts],
                        candidates,
                        query_starts,
                        np.append(query_starts, len(queries))[1:],
                    )

        unresolved = np.zeros(len(is_query), bool)
        for rows in self._whole_seeds(
            np.arange(len(is_query)), is_query, _OCCURRENCES_PER_BATCH
        ):
            unresolved[rows] = search_pairwise(rows)
            chunks = self._whole_seeds(rows, unresolved, _SCREEN_BATCH_SIZE)
            screened = [
                self._screen(chunk, unresolved[chunk], groups[chunk])
                for chunk in chunks
            ]
            if any(len(eligible_rows) for eligible_rows, _ in screened):
                search_remaining(*map(np.concatenate, zip(*screened)))

    def _groups(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and row count of each seed in the sorted ``rows``."""
        starts = np.flatnonzero(changes(self._seeds[rows]))
        return starts, np.diff(starts, append=len(rows))

    def _whole_seeds(
        self, rows: np.ndarray, is_query: np.ndarray, batch_size: int
    ) -> Iterator[np.ndarray]:
        """Yield each seed's ``rows`` through its last query, in batches of about ``batch_size`` that keep seeds intact."""
        if (queries := np.flatnonzero(is_query[rows])).size:
            starts, _ = self._groups(rows)
            last_queries = queries[np.roll(changes(self._seeds[rows[queries]]), -1)]
            starts = starts[np.searchsorted(starts, last_queries, side="right") - 1]
            for batch in slice_by_size(last_queries + 1 - starts, batch_size):
                run, offset = expand_runs(last_queries[batch] + 1 - starts[batch])
                yield rows[starts[batch][run] + offset]

    def _postings(
        self, rows: np.ndarray, n: int, pending: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build posting lists for the n-grams a ``pending`` row shares with others on the same side of the seed.

        Return parallel arrays of token IDs and indices into ``rows``, with indices ascending within each token.
        """
        bits = len(rows).bit_length()
        keys = self._ngrams[n][self._starts[rows]]
        keys += self._seeds[rows, None].astype(np.uint32)
        keys[:, self._reach :] += HASH_MULTIPLIER >> 32
        keys = keys.astype(
            np.uint32 if len(rows) < 2 * _SCREEN_BATCH_SIZE else np.uint64, copy=False
        )
        keys <<= bits
        keys |= np.arange(len(rows), dtype=keys.dtype)[:, None]
        keys, mask = keys.ravel(), (1 << bits) - 1
        keys.sort()
        start_flags, postings = [], []
        for part in np.split(
            keys,
            np.searchsorted(
                keys, keys[_LOOKUPS_PER_BATCH::_LOOKUPS_PER_BATCH] >> bits << bits
            ),
        ):
            same_ngram = np.zeros(len(part) + 1, bool)
            same_ngram[1:-1] = (part[1:] ^ part[:-1]) <= mask
            shared = np.flatnonzero(same_ngram[1:] | same_ngram[:-1])
            is_new = ~same_ngram[shared]
            row_ids = (part[shared] & mask).astype(np.int32)
            tokens = np.cumsum(is_new)
            queried = np.zeros(len(shared) + 1, bool)
            queried[tokens * pending.take(row_ids)] = True
            selected = queried[tokens]
            is_new = is_new[selected]
            row_ids = row_ids[selected]
            tokens = tokens[selected]
            # Number the repeats within a context so an n-gram counts only as often as both contexts contain it.
            is_first = changes(row_ids) | is_new
            repeats = np.flatnonzero(~is_first)
            repeat_rank = expand_runs(np.bincount(np.cumsum(is_first[repeats - 1])))[1]
            repeat_keys = np.sort(
                (tokens[repeats] * 2 * self._reach + repeat_rank) << bits
                | row_ids[repeats]
            )
            start_flags += [is_new[is_first], changes(repeat_keys >> bits)]
            postings += [row_ids[is_first], (repeat_keys & mask).astype(np.int32)]
        return np.cumsum(
            np.concatenate(start_flags), dtype=np.int32
        ) - 1, np.concatenate(postings)

    def _screen(
        self, rows: np.ndarray, pending: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter to rows that share enough n-grams with all other rows of their seed combined.

        Also return each row's earliest possible source: the first row by which enough of its n-grams have occurred,
        or the row itself if there is none.
        """
        size, (n, min_overlap) = len(rows), max(self._needed.items())
        tokens, row_ids = self._postings(rows, n, pending)
        eligible = np.bincount(row_ids, minlength=size) >= min_overlap
        min_sources = np.arange(size)
        if (eligible & pending).any():
            first_rows = row_ids[changes(tokens)]
            cross_group = groups.take(row_ids) != groups.take(first_rows).take(tokens)
            first_cross_group_rows = np.full(len(first_rows), size, np.int32)
            np.minimum.at(
                first_cross_group_rows, tokens[cross_group], row_ids[cross_group]
            )
            candidates = np.where(
                cross_group,
                first_rows.take(tokens),
                first_cross_group_rows.take(tokens),
            )
            is_earlier = (candidates < row_ids) & (eligible & pending).take(row_ids)
            pairs = (
                row_ids[is_earlier].astype(np.min_scalar_type(-size * size - size))
                * size
                + candidates[is_earlier]
            )
            pairs.sort()
            bounds = np.searchsorted(
                pairs, np.arange(size + 1, dtype=pairs.dtype) * size
            )
            meets_overlap = np.diff(bounds) >= min_overlap
            min_sources[meets_overlap] = (
                pairs[bounds[:-1][meets_overlap] + min_overlap - 1] % size
            )
        return rows[eligible], rows[min_sources[eligible]]

    def _candidates(
        self,
        rows: np.ndarray,
        pending: np.ndarray,
        groups: np.ndarray,
        sources: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the candidate pairs of one seed that may share enough n-grams.

        Rows containing a long common sequence fall back to shorter n-grams, which can distinguish them.
        """
        for n, min_overlap in self._needed.items():
            if not pending.any():
                return
            tokens, row_ids = self._postings(rows, n, pending)
            frequent = (np.bincount(tokens) > math.isqrt(len(rows)))[tokens]
            deferred = (
                np.bincount(row_ids[frequent], minlength=len(rows)) >= min_overlap
            ) & (n > min(self._needed))
            yield from self._look_up(
                rows, pending & ~deferred, groups, sources, tokens, row_ids, min_overlap
            )
            pending = pending & deferred

    def _look_up(
        self,
        rows: np.ndarray,
        pending: np.ndarray,
        groups: np.ndarray,
        sources: np.ndarray,
        tokens: np.ndarray,
        row_ids: np.ndarray,
        min_overlap: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Probe the inverted index for pairs that may share ``min_overlap`` tokens.

        The most frequent tokens are assumed to be shared and are not looked up. Earlier occurrences are searched
        in blocks of increasing size, each only for the rows that have no match in ``sources`` yet.
        """
        if not pending.any() or not len(tokens):
            return
        size = len(rows)
        num_tokens = int(tokens[-1]) + 1
        from_query = pending[row_ids]
        query_tokens = tokens[from_query][
            np.argsort(
                row_ids[from_query].astype(np.min_scalar_type(size)), kind="stable"
            )
        ]
        bounds = sizes_to_offsets(np.bincount(row_ids[from_query], minlength=size))
        group_ids, counts = np.unique(groups, return_counts=True)
        dominant = groups == group_ids[counts.argmax()]
        mask_pairs = (
            [(dominant, ~dominant), (~dominant, True)]
            if 4 * counts.max() > size
            else [(True, True)]
        )
        blocks = pairwise(
            [
                0,
                *(
                    _INDEX_THRESHOLD << power
                    for power in range(0, size.bit_length(), 3)
                ),
            ]
        )
        for (low, high), (query_mask, candidate_mask) in product(blocks, mask_pairs):
            unmatched = np.flatnonzero(
                pending & query_mask & (sources[rows] < 0) & (np.arange(size) > low)
            )
            is_candidate = (
                candidate_mask & (np.arange(size) >= low) & (np.arange(size) < high)
            )
            if not len(unmatched) or not is_candidate.any():
                continue
            in_block = is_candidate[row_ids]
            postings = row_ids[in_block]
            freqs = np.bincount(tokens[in_block], minlength=num_tokens)
            starts = sizes_to_offsets(freqs)
            max_freq = np.count_nonzero(is_candidate) // 2 + 8
            buffer = []
            for queries in (
                unmatched[batch]
                for batch in slice_by_size(
                    np.diff(bounds)[unmatched], _LOOKUPS_PER_BATCH
                )
            ):
                query_ids, offset = expand_runs(bounds[queries + 1] - bounds[queries])
                probes = query_tokens[bounds[queries][query_ids] + offset]
                frequent = np.flatnonzero(freqs[probes] > max_freq)
                frequent = frequent[
                    expand_runs(np.bincount(query_ids[frequent]))[1] < min_overlap - 1
                ]
                min_hits = min_overlap - np.bincount(
                    query_ids[frequent], minlength=len(queries)
                )
                needs_lookup = freqs[probes] > 0
                needs_lookup[frequent] = False
                query_ids = query_ids[needs_lookup]
                probes = probes[needs_lookup]
                for chunk in slice_by_size(
                    np.bincount(query_ids, freqs[probes], len(queries)).astype(int),
                    _LOOKUPS_PER_BATCH,
                ):
                    batch = slice(
                        *np.searchsorted(query_ids, [chunk.start, chunk.stop])
                    )
                    run, offset = expand_runs(freqs[probes[batch]])
                    pairs = np.sort(
                        (query_ids[batch] * size)[run]
                        + postings[starts[probes[batch]][run] + offset]
                    )
                    pair_starts = np.flatnonzero(changes(pairs))
                    query, candidate = np.divmod(pairs[pair_starts], size)
                    valid = (
                        np.diff(pair_starts, append=len(pairs)) >= min_hits[query]
                    ) & (candidate < queries[query])
                    buffer.append(
                        rows[np.stack([queries[query[valid]], candidate[valid]])]
                    )
                    # Free temporaries before yielding: many seeds' generators are suspended here at the same time.
                    del run, offset, pairs, pair_starts, query, candidate, valid
                    if sum(array.size for array in buffer) >= _PAIRS_PER_BATCH:
                        yield tuple(np.hstack(buffer))
                        buffer = []
            if buffer:
                yield tuple(np.hstack(buffer))

    def _facing(
        self, rows: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return both contexts of each pair, with the source padded with ones so that padding never matches."""
        source = self._contexts[self._starts[candidates]]
        source |= source == 0
        return self._contexts[self._starts[rows]], source

    def _extents(self, rows: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return the extent of a matching passage through the seed for each pair, or zeros if there is none.

        Within a single document, the source passage must end before its duplicate starts.
        """
        extents = np.zeros((len(rows), 5), np.int32)
        radius = self._reach
        max_len = np.where(
            self._docs[rows] == self._docs[sources],
            self._places[rows] - self._places[sources],
            2 * radius,
        )
        viable = max_len >= self._min_words * self._similarity - ROUNDING_TOLERANCE
        uncertain = np.zeros(len(rows), bool)

        def extend_ungapped(pairs: np.ndarray, equal: np.ndarray) -> None:
            fwd, fwd_edits = self._without_gaps(equal[:, radius:], max_len[pairs])
            bwd, bwd_edits = self._without_gaps(
                equal[:, radius - 1 :: -1], max_len[pairs] - fwd
            )
            matched = (bwd + fwd >= self._min_words) & (fwd > 0)
            extents[pairs[matched]] = np.stack(
                [bwd, fwd, bwd, fwd, bwd_edits + fwd_edits], axis=1
            )[matched]

        for pairs in _iter_mask_indices(viable, _CONTEXTS_PER_BATCH):
            equal = np.equal(*self._facing(rows[pairs], sources[pairs]))
            right = equal[:, radius : radius + self._min_words]
            left = equal[:, radius + 1 - self._min_words : radius + 1]
            likely = right[:, -1] & (right.mean(axis=1) >= self._similarity) | left.all(
                axis=1
            )
            uncertain[pairs] = ~likely
            if likely.any():
                extend_ungapped(pairs[likely], equal[likely])
        for pairs in _iter_mask_indices(uncertain, _CONTEXTS_PER_BATCH):
            viable[pairs] = self._share_enough(rows[pairs], sources[pairs])
        for pairs in _iter_mask_indices(uncertain & viable, _CONTEXTS_PER_BATCH):
            query, source = self._facing(rows[pairs], sources[pairs])
            viable[pairs] = likely = self._may_align(query, source)
            extend_ungapped(pairs[likely], query[likely] == source[likely])
        resolved = np.maximum.accumulate(np.where(extents[:, 1], rows, -1)) == rows
        for pairs in _iter_mask_indices(viable & ~resolved, _TABLES_PER_BATCH):
            query, source = self._facing(rows[pairs], sources[pairs])
            extents[pairs] = self._with_gaps(query.T, source.T, max_len[pairs])
        return extents

    def _share_enough(self, rows: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Check whether each pair meets the minimum n-gram overlap within the alignment band."""
        n, min_overlap = min(self._needed.items())
        query, source = (
            self._ngrams[n][self._starts[side]].astype(np.uint16).ravel()
            for side in (rows, candidates)
        )
        source = np.pad(source, self._band)
        matched = np.zeros(len(query), bool)
        for shift in range(2 * self._band + 1):
            matched |= query == source[shift : shift + len(query)]
        return matched.reshape(len(rows), -1).sum(axis=1, dtype=np.int32) >= min_overlap

    def _may_align(self, query: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Check whether a span through the seed can meet the similarity threshold, using a lower bound on its edits.

        A word with no match in the band counts as one edit, as do two adjacent words that match but not as a bigram.
        """
        query, source = (
            query.T.copy(),
            np.pad(
                source, [(0, 0), (self._band, self._band)], constant_values=1
            ).T.copy(),
        )
        word_hits = np.zeros(query.shape, bool)
        bigram_hits = np.zeros(query[1:].shape, bool)
        for shift in range(2 * self._band + 1):
            equal = query == source[shift : shift + len(query)]
            word_hits |= equal
            bigram_hits |= equal[1:] & equal[:-1]
        breaks = word_hits[1:] & word_hits[:-1] & ~bigram_hits
        radius = self._reach
        max_words = 2 * self._min_words - 1

        def score(matched: np.ndarray, is_break: np.ndarray) -> np.ndarray:
            scores = np.zeros((max_words + 1, query.shape[1]), np.float32)
            scores[1:] = matched[:max_words] - np.float32(self._similarity) * (
                is_break[:max_words] + np.float32(1)
            )
            _accumulate(np.add, scores)
            scores[1:] -= ~matched[:max_words] * np.float32(_UNREACHABLE)
            return scores

        fwd = score(word_hits[radius:], breaks[radius - 1 :])
        bwd = score(word_hits[radius - 1 :: -1], breaks[radius - 1 :: -1])
        fwd += breaks[radius - 1]
        _accumulate(np.maximum, fwd[::-1])
        return (
            bwd + fwd[np.maximum(self._min_words - np.arange(max_words + 1), 1)]
        ).max(axis=0) >= -ROUNDING_TOLERANCE

    def _without_gaps(
        self, equal: np.ndarray, max_len: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and edit count of the best ungapped (substitution-only) extension."""
        lengths = np.arange(self._reach + 1)
        match_counts = np.zeros((len(equal), self._reach + 1), np.int32)
        np.cumsum(equal, axis=1, dtype=np.int32, out=match_counts[:, 1:])
        scores = match_counts - self._similarity * lengths
        capped = np.flatnonzero(max_len < self._reach)
        scores[capped] = np.where(lengths <= max_len[capped, None], scores[capped], -1)
        best = scores.argmax(axis=1)
        return best, best - match_counts[np.arange(len(best)), best]

    def _with_gaps(
        self, query: np.ndarray, source: np.ndarray, max_len: np.ndarray
    ) -> np.ndarray:
        """Return the extent of the best gapped alignment for each pair, or zeros if there is none.

        Similarity is normalized by the longer side, so endpoints are selected once for each side's length.
        """
        radius = self._reach
        edit_rate = np.float32(1 - self._similarity)
        all_ends = self._ends(
            *(
                np.hstack([words[radius - 1 :: -1], words[radius:]])
                for words in (query, source)
            )
        )
        ends = np.hsplit(all_ends, [np.searchsorted(all_ends[0], len(max_len))])
        ends[1][0] -= len(max_len)
        extents = np.zeros((len(max_len), 5), np.int32)
        for side in (2, 1):
            scores = [edit_rate * end[side] - end[3] for end in ends]
            maxima = [
                np.maximum.reduceat(score, np.flatnonzero(changes(end[0])))
                for score, end in zip(scores, ends)
            ]
            bwd, fwd = (
                end[
                    :,
                    (score + max_score[end[0]] >= -ROUNDING_TOLERANCE)
                    & (extents[end[0], 1] == 0),
                ]
                for end, score, max_score in zip(ends, scores, maxima[::-1])
            )
            bwd = bwd[
                :,
                self._promising(
                    bwd,
                    fwd,
                    [edit_rate * end[side] - end[3] for end in (bwd, fwd)],
                    max_len,
                ),
            ]
            keys = fwd[0] * 2 * radius + fwd[1]
            starts = np.searchsorted(
                keys, bwd[0] * 2 * radius + np.maximum(self._min_words - bwd[1], 1)
            )
            run, offset = expand_runs(
                np.searchsorted(keys, (bwd[0] + 1) * 2 * radius) - starts
            )
            pair = bwd[0][run]
            fwd_index = starts[run] + offset
            score = (edit_rate * bwd[side] - bwd[3])[run] + (
                edit_rate * fwd[side] - fwd[3]
            )[fwd_index]
            score[bwd[2][run] + fwd[2][fwd_index] > max_len[pair]] = -1
            max_score = np.full(len(max_len), -ROUNDING_TOLERANCE)
            np.maximum.at(max_score, pair, score)
            best = np.flatnonzero(score == max_score[pair])
            best = best[changes(pair[best])]
            left = bwd[:, run[best]]
            right = fwd[:, fwd_index[best]]
            extents[pair[best]] = np.stack(
                [left[1], right[1], left[2], right[2], left[3] + right[3]], axis=1
            )
        return extents

    def _promising(
        self,
        bwd: np.ndarray,
        fwd: np.ndarray,
        scores: list[np.ndarray],
        max_len: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the backward endpoints that can belong to a pair's best passage.

        When ``max_len`` does not constrain the pair, only the highest-scoring endpoints qualify.
        """
        best_fwd = np.full((len(max_len), 2 * self._min_words), -np.inf)
        np.maximum.at(best_fwd.ravel(), fwd[0] * best_fwd.shape[1] + fwd[1], scores[1])
        best_fwd = np.maximum.accumulate(best_fwd[:, ::-1], axis=1)[:, ::-1]
        upper_bound = (
            scores[0] + best_fwd[bwd[0], np.maximum(self._min_words - bwd[1], 1)]
        )
        cutoff = np.full(len(max_len), -ROUNDING_TOLERANCE)
        unconstrained = max_len[bwd[0]] >= 2 * self._reach
        np.maximum.at(cutoff, bwd[0][unconstrained], upper_bound[unconstrained])
        return upper_bound >= cutoff[bwd[0]]

    def _ends(self, query: np.ndarray, source: np.ndarray) -> np.ndarray:
        """Compute extension endpoints by banded edit distance, as (pair, length, source length, edits) columns.

        The result includes the empty extension and the best extensions that end on matching words.
        """
        band = self._band
        max_words = 2 * self._min_words - 1
        num_pairs = query.shape[1]
        padded = np.ones((len(source) + 2 * band, num_pairs), np.uint16)
        padded[band : band + len(source)] = source
        windows = sliding_window_view(padded, 2 * band + 1, axis=0)[
            :max_words
        ].transpose(0, 2, 1)
        mismatches = np.not_equal(
            np.ascontiguousarray(query[:max_words])[:, None], windows, order="C"
        )
        shifts = np.arange(-band, band + 1, dtype=np.int16)[:, None]
        table = np.empty(
            (max_words + 1, 2 * band + 1, num_pairs),
            np.min_scalar_type(max_words + 5 * band + 4),
        )
        # Bias each diagonal by one more than the next, so that skipping source words becomes a running minimum.
        bias = np.repeat((band - shifts).astype(table.dtype), num_pairs, axis=1)
        table[0] = np.where(shifts < 0, band + 1, shifts) + bias
        for num_rows, (prev_row, row, mismatch) in enumerate(
            zip(table, table[1:], mismatches.view(np.uint8)), 1
        ):
            np.add(prev_row, mismatch, out=row)
            np.minimum(row[:-1], prev_row[1:] + 2, out=row[:-1])
            if num_pairs < _NARROW_WIDTH:
                np.minimum.accumulate(row, out=row)
            else:
                for step in (1 << power for power in range((2 * band).bit_length())):
                    row[step:] = np.minimum(row[step:], row[:-step])
            if num_rows % 8 == 0 and (row - bias).min() > band:
                break
        table = table[:num_rows] - bias
        table |= mismatches[:num_rows] * table.dtype.type(np.iinfo(table.dtype).max)
        np.minimum(table, band + 1, out=table)
        # Repetitive text has an endpoint in every cell, so first prune those that cannot be best under either score.
        bonus = np.floor((1 - self._similarity) * (shifts + band) + ROUNDING_TOLERANCE)
        adjusted = table + (bonus[-1] - bonus).astype(table.dtype)
        viable = table <= band
        adjusted |= ~viable * table.dtype.type(np.iinfo(table.dtype).max)
        viable &= (table == table.min(axis=1, keepdims=True)) | (
            adjusted == adjusted.min(axis=1, keepdims=True)
        )
        pos, shift, pair = np.unravel_index(np.flatnonzero(viable), viable.shape)
        edits = table[pos, shift, pair].astype(float)
        is_best = np.zeros(len(pair), bool)
        for score in (-edits, (1 - self._similarity) * shift - edits):
            max_score = np.full(num_pairs * max_words, -np.inf)
            np.maximum.at(max_score, pair * max_words + pos, score)
            is_best |= score == max_score[pair * max_words + pos]
        pos = pos[is_best]
        shift = shift[is_best]
        pair = pair[is_best]
        empty = np.stack([np.arange(num_pairs), *np.zeros((3, num_pairs), int)])
        ends = np.hstack(
            [
                empty,
                np.stack(
                    [pair, pos + 1, pos + 1 + shift - band, table[pos, shift, pair]]
                ),
            ]
        )
        return ends[:, np.argsort(ends[0], kind="stable")]


def _ngram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """Return a 32-bit hash of the n-gram starting at each position. Each padding position counts as a distinct word."""
    hashes = np.zeros(len(codes) - n + 1, np.uint32)
    for start in range(0, len(hashes), _WORDS_PER_BATCH):
        batch = hashes[start : start + _WORDS_PER_BATCH]
        words = codes[start : start + len(batch) + n - 1]
        words = words + (words == 0) * (
            np.arange(len(words), dtype=np.uint32) + (start + (1 << 16))
        )
        for offset in range(n):
            batch += words[offset : offset + len(batch)]
            batch *= HASH_MULTIPLIER >> 32
            batch ^= batch >> 15
    return hashes


def _iter_mask_indices(mask: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Iterate over the indices where ``mask`` is true, in batches of up to ``batch_size``."""
    indices = np.flatnonzero(mask)
    return (
        indices[start : start + batch_size]
        for start in range(0, len(indices), batch_size)
    )


def _accumulate(operation: np.ufunc, table: np.ndarray) -> None:
    """Apply ``operation`` cumulatively down the rows of ``table``, in place."""
    if table.shape[1] < _NARROW_WIDTH:
        operation.accumulate(table, out=table)
    else:
        for prev_row, row in pairwise(table):
            operation(row, prev_row, out=row)
