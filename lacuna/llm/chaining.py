"""Collinear chaining of seed matches between two word sequences, and alignment along a chain."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Penalty per word that a chain skips in either sequence; each covered word scores 1.
GAP_COST = 0.1
# Maximum gap in words. Chains are split at longer gaps, and alignments never span them.
MAX_GAP = 50

# An extension stops once its score drops this many edits below the best score so far.
_X_DROP_EDITS = 8


class Fragment(NamedTuple):
    """Nearby seeds on one diagonal, starting at words ``first`` to ``last`` and offset by ``shift`` in the source."""

    first: int
    last: int
    shift: int


class Alignment(NamedTuple):
    """A word span ``[start, stop)`` that matches a source span within ``edits`` single-word edits."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int

    @property
    def similarity(self) -> float:
        return 1 - self.edits / max(
            self.stop - self.start, self.source_stop - self.source_start
        )


class PrefixMaximum:
    """A Fenwick tree for querying the maximum entry before a position."""

    def __init__(self, size: int):
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, pos: int, entry: tuple[float, int]) -> None:
        node = pos + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], entry)
            node += node & -node

    def before(self, pos: int) -> tuple[float, int]:
        best = self._tree[0]
        while pos:
            best = max(best, self._tree[pos])
            pos &= pos - 1
        return best


def score_chains(
    fragments: Sequence[Fragment], seed_words: int
) -> tuple[list[float], list[int]]:
    """Return the score of the best chain ending at each fragment, and that fragment's predecessor (-1 if none).

    Fragments must be in ascending order. The gap cost is linear, so it splits into one term per fragment. The best
    predecessor is then a prefix maximum over source positions, for O(n log n) overall (Abouelhoda and Ohlebusch, 2005).
    The tree is updated and queried lazily, only when the best fragment so far ends too late to be the predecessor.
    """
    source_ends = sorted({fragment.last + fragment.shift for fragment in fragments})
    tree = PrefixMaximum(len(source_ends))
    scores = []
    predecessors = []
    best = (-math.inf, -1)
    best_end = -math.inf
    pending = []
    for index, (first, last, shift) in enumerate(fragments):
        prefix_score, predecessor = best
        if best_end >= first + shift:
            while pending:
                end, entry = pending.pop()
                tree.offer(bisect_left(source_ends, end), entry)
            prefix_score, predecessor = tree.before(
                bisect_left(source_ends, first + shift)
            )
        prefix_score -= GAP_COST * (2 * first + shift)
        scores.append(last - first + seed_words + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else -1)
        entry = scores[-1] + GAP_COST * (2 * last + shift), index
        pending.append((last + shift, entry))
        if entry > best:
            best, best_end = entry, last + shift
    return scores, predecessors


def find_best_chains(
    fragments: Sequence[Fragment], seed_words: int
) -> Iterator[list[Fragment]]:
    """Partition the fragments into collinear chains, yielding the highest-scoring chain first."""
    scores, predecessors = score_chains(fragments, seed_words)
    unused = set(range(len(fragments)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain: list[Fragment] = []
        while index in unused and (
            not chain or _gap_length(fragments[index], chain[-1]) <= MAX_GAP
        ):
            unused.remove(index)
            chain.append(fragments[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    words: Sequence,
    source: Sequence,
    anchors: Sequence[tuple[int, int]],
    similarity: float,
) -> list[Alignment]:
    """Align two sequences along a chain's ``anchors``, returning spans that each meet the ``similarity`` threshold.

    Each anchor is extended in both directions. Adjacent alignments are merged if the result still meets
    the threshold with every word in the gap counted as an edit.
    """
    spans: list[Alignment] = []
    for pos, source_pos in anchors:
        stop, source_stop = (spans[-1].stop, spans[-1].source_stop) if spans else (0, 0)
        if pos < stop or source_pos < source_stop or words[pos] != source[source_pos]:
            continue
        bwd = _extend(
            words,
            source,
            pos - 1,
            source_pos - 1,
            -1,
            pos - stop,
            source_pos - source_stop,
            similarity,
        )
        fwd = _extend(
            words,
            source,
            pos,
            source_pos,
            1,
            len(words) - pos,
            len(source) - source_pos,
            similarity,
        )
        spans.append(
            Alignment(
                pos - bwd[0],
                pos + fwd[0],
                source_pos - bwd[1],
                source_pos + fwd[1],
                bwd[2] + fwd[2],
            )
        )
        while (
            len(spans) > 1
            and (merged := _merge_alignments(*spans[-2:]))
            and merged.similarity >= similarity
        ):
            spans[-2:] = [merged]
    return spans


def levenshtein_distance(words: Sequence, source: Sequence) -> int:
    """Return the edit distance between two sequences using the bit-parallel algorithm (Myers, 1999)."""
    match_masks: dict = {}
    for pos, word in enumerate(words):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    full_mask = (1 << len(words)) - 1
    vert_pos, vert_neg = full_mask, 0
    for word in source:
        equal = match_masks.get(word, 0) | vert_neg
        diag_zero = ((equal & vert_pos) + vert_pos ^ vert_pos) | equal
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(source) + vert_pos.bit_count() - vert_neg.bit_count()


def _gap_length(earlier: Fragment, later: Fragment) -> int:
    return later.first - earlier.last + max(later.shift - earlier.shift, 0)


def _merge_alignments(earlier: Alignment, later: Alignment) -> Alignment | None:
    gap = max(later.start - earlier.stop, later.source_start - earlier.source_stop)
    if gap > MAX_GAP:
        return None
    edits = earlier.edits + gap + later.edits
    return Alignment(
        earlier.start, later.stop, earlier.source_start, later.source_stop, edits
    )


def _extend(
    words: Sequence,
    source: Sequence,
    pos: int,
    source_pos: int,
    step: int,
    max_words: int,
    max_source_words: int,
    similarity: float,
) -> tuple[int, int, int]:
    """Return the length, source length and edit count of the best extension (greedy X-drop; Zhang et al., 2000).

    ``frontier`` maps each diagonal to the longest extension reachable with the current number of edits.
    """
    best, best_score = (0, 0, 0), -math.inf
    frontier = {0: 0}
    edits = 0
    max_edit_rate = 1 - similarity
    while frontier:
        next_frontier: dict[int, int] = {}
        for diagonal, length in frontier.items():
            limit = (
                max_words
                if max_words < max_source_words + diagonal
                else max_source_words + diagonal
            )
            if length > limit:
                continue
            while (
                length < limit
                and words[pos + step * length]
                == source[source_pos + step * (length - diagonal)]
            ):
                length += 1
            score = (
                max_edit_rate * (length - diagonal if diagonal > 0 else length) - edits
            )
            if score > best_score:
                best = (length, length - diagonal, edits)
                best_score = score
            if score > best_score - _X_DROP_EDITS and length < limit:
                if length >= next_frontier.get(diagonal, -1):
                    next_frontier[diagonal] = length + 1
                if length >= next_frontier.get(diagonal + 1, -1):
                    next_frontier[diagonal + 1] = length + 1
                if length > next_frontier.get(diagonal - 1, -1):
                    next_frontier[diagonal - 1] = length
        frontier, edits = next_frontier, edits + 1
    return best
