"""Locally consistent parsing of a word sequence by recompression (Jeż, 2016).

Two steps alternate: run compression merges runs of one symbol, and pair compression merges a "left"
symbol with the "right" symbol after it. A symbol's name is a hash of its children's names, and its
side is derived from that hash. Every task therefore computes the same hashes without a shared
dictionary, and identical passages get identical symbols except near their boundaries.

Each symbol carries its *context*: the span of words sufficient to guarantee that it is formed. A
window's *anchor* is the longest symbol whose context is short and lies inside the window. It
depends on nothing outside the window, so identical windows have the same anchor at any position.

Likewise, the highest-level symbols whose contexts lie inside a span form its *decomposition*. Two
spans are equal if and only if their decompositions are, and hashing a decomposition pairwise from
left to right gives the span's *top symbol*.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clickrank.llm.hashing import HASH_BASE, mix64

# A longer context allows rarer anchors, but each fits fewer windows, so more anchors are needed.
MAX_CONTEXT_WORDS = 14
_NUM_PHASES = 12
_SLAB_WINDOWS = 2**17
# Seeds for the high and low halves of a top symbol's hash.
_HASH_HALVES = np.array([1, 2], np.uint64)


class Level(NamedTuple):
    """One level of the parse, where symbol ``i`` covers words ``edges[i]`` to ``edges[i + 1]``."""

    names: np.ndarray
    edges: np.ndarray
    context_start: np.ndarray
    context_end: np.ndarray


class Parse:
    """The symbols at all levels for a sequence of word hashes, in creation order."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        # Index of the highest-level symbol starting at each word.
        self._highest = np.zeros(len(word_hashes), np.intp)
        steps, num_symbols = [], 0
        for level, created in iter_levels(word_hashes):
            start = level.edges[created]
            end = level.edges[created + 1]
            context = level.context_start[created], level.context_end[created]
            steps.append(
                (level.names[created], end - start, self._highest[start], *context)
            )
            self._highest[start] = np.arange(num_symbols, num_symbols + len(created))
            num_symbols += len(created)
        columns = map(np.concatenate, zip(*steps))
        self._names, self._lengths, self._first_parts, self._from, self._to = columns

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor hash and whether the window starts a new segment.

        A segment is a run of consecutive windows anchored at the same position. All windows within
        a segment are distinct.
        """
        max_context = min(MAX_CONTEXT_WORDS, window // 2 + 1)
        num_words = len(self._highest)
        start, end = self._from, self._to
        eligible = np.flatnonzero(
            (end - start <= max_context) & (start >= 0) & (end <= num_words)
        )
        hashes = self._names[eligible]
        lengths = self._lengths[eligible].astype(np.uint64)

        # Rank by length, hash, then creation order, which agree across all copies of a window.
        rank = (
            lengths << 60 | hashes >> 36 << 32 | np.arange(len(hashes), dtype=np.uint64)
        )
        # A symbol fits in `width` to `2 * width` windows, so two ranges of that width cover them.
        width = window - max_context + 1
        best_rank = np.zeros(num_words + window, np.uint64)
        np.maximum.at(best_rank, end[eligible], rank)
        np.maximum.at(best_rank, start[eligible] + max_context, rank)
        maxima = _sliding_maxima(best_rank, width)[
            max_context : max_context + num_words - window + 1
        ]
        anchor_idx = (maxima & 0xFFFFFFFF).view(np.int64)
        return hashes[anchor_idx], np.diff(anchor_idx, prepend=-1) != 0

    def spell(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Decompose spans, yielding the unfinished spans' indices and their next symbol hashes."""
        span_idx, pos = np.arange(len(starts)), starts
        while len(span_idx):
            symbols = self._highest[pos]
            outside = np.flatnonzero(
                (self._from[symbols] < starts) | (self._to[symbols] > ends)
            )
            while len(outside):
                symbols[outside] = children = self._first_parts[symbols[outside]]
                outside = outside[
                    (self._from[children] < starts[outside])
                    | (self._to[children] > ends[outside])
                ]
            yield span_idx, self._names[symbols]
            pos = pos + self._lengths[symbols]
            active = np.flatnonzero(pos < ends)
            span_idx = span_idx[active]
            pos = pos[active]
            starts = starts[active]
            ends = ends[active]

    def top_symbols(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each span's 128-bit top symbol hash, as one row of high and one of low halves."""
        halves = np.repeat(_HASH_HALVES[:, None], len(starts), axis=1)
        for span_idx, hashes in self.spell(starts, ends):
            for half in halves:
                half[span_idx] = _hash_pairs(half[span_idx], hashes)
        return halves


def iter_parses(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> Iterator[tuple[slice, int, Parse]]:
    """Yield bounded-size parses covering the windows at ``starts``, which must be ascending.

    Each item is the slice of ``starts`` covered, the offset of the first word, and the parse.
    """
    for offset in range(0, len(word_hashes) - window + 1, _SLAB_WINDOWS):
        chunk = slice(*np.searchsorted(starts, [offset, offset + _SLAB_WINDOWS]))
        if chunk.start < chunk.stop:
            yield chunk, offset, Parse(
                word_hashes[offset : offset + _SLAB_WINDOWS + window - 1]
            )


def iter_levels(word_hashes: np.ndarray) -> Iterator[tuple[Level, np.ndarray]]:
    """Yield each level of the parse with the indices of its newly created symbols."""
    edges = np.arange(len(word_hashes) + 1, dtype=np.int32)
    level = Level(word_hashes, edges, edges[:-1], edges[1:])
    yield level, np.arange(len(word_hashes))
    for phase in range(_NUM_PHASES):
        level, created = _compress_runs(level, word_hashes)
        yield level, created
        level, created = _compress_pairs(level, phase)
        yield level, created


def _compress_runs(level: Level, word_hashes: np.ndarray) -> tuple[Level, np.ndarray]:
    is_boundary = np.concatenate([[True], level.names[1:] != level.names[:-1], [True]])
    bounds = np.flatnonzero(is_boundary)
    first_idx = bounds[:-1]
    edges = level.edges[bounds]
    start, end = edges[:-1], edges[1:]
    # One word on each side usually delimits a run. Otherwise, include the neighbour's full context.
    context_start = np.minimum(level.context_start[first_idx], start - 1)
    context_end = np.maximum(level.context_end[first_idx], end + 1)
    before = word_hashes.take(edges - 1, mode="clip")
    after = word_hashes.take(edges, mode="clip")
    left = np.flatnonzero(before[:-1] == before[1:])
    right = np.flatnonzero(after[:-1] == after[1:])
    members = np.flatnonzero(~is_boundary)
    run_idx = np.concatenate([left, right, np.searchsorted(first_idx, members) - 1])
    dependencies = np.concatenate([first_idx[left] - 1, bounds[right + 1], members])
    np.minimum.at(
        context_start, run_idx, level.context_start.take(dependencies, mode="clip")
    )
    np.maximum.at(
        context_end, run_idx, level.context_end.take(dependencies, mode="clip")
    )

    hashes = level.names[first_idx]
    run_lengths = np.diff(bounds)
    created = np.flatnonzero(run_lengths > 1)
    hashes[created] = mix64(hashes[created] + run_lengths[created].astype(np.uint64))
    return Level(hashes, edges, context_start, context_end), created


def _compress_pairs(level: Level, phase: int) -> tuple[Level, np.ndarray]:
    is_left = level.names & 2**phase != 0
    is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
    bounds = np.flatnonzero(np.append(True, ~is_pair_start))
    first_idx = bounds[:-1]
    # Pairing depends only on a symbol's candidate partner, which is unknown at the sequence ends.
    neighbour_idx = first_idx + 2 * is_left[first_idx]
    sentinels = np.int32([-1]), level.edges[-1:] + 1
    starts = np.concatenate([sentinels[0], level.context_start, sentinels[0]])
    ends = np.concatenate([sentinels[1], level.context_end, sentinels[1]])
    context_start = np.minimum(level.context_start[first_idx], starts[neighbour_idx])
    context_end = np.maximum(level.context_end[first_idx], ends[neighbour_idx])

    hashes = level.names[first_idx]
    created = np.flatnonzero(is_pair_start[first_idx])
    hashes[created] = _hash_pairs(hashes[created], level.names[first_idx[created] + 1])
    return Level(hashes, level.edges[bounds], context_start, context_end), created


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * HASH_BASE + right)


def _sliding_maxima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.maximum(values[:-step], values[step:])
        covered = covered + step
    return values
