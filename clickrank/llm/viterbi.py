"""Batched Viterbi segmentation of words into pieces.

Words of equal length are processed together, one character per step. At each position, the hashes
of all substrings ending there are looked up in the sorted piece keys, and a vectorised argmax
selects each word's backpointer.

For a unigram model, the best path has the highest total score. BPE scores only rank merges, so
maximising their sum would not reproduce the segmentation the model was trained with. However, a
sequence is the BPE encoding if and only if every adjacent pair of pieces encodes to that same pair
(Berglund and van der Merwe, 2023). Masking all other transitions leaves the BPE encoding as the
only path.
"""

from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np

from clickrank.llm.hashing import HASH_BASE
from clickrank.llm.key_index import KeyIndex
from clickrank.plans.batches import iter_slices

_EXACT_LENGTHS = 32
_BATCH_LENGTHS = 2**12
_BATCH_CELLS = 2**16
_MEMO_BITS = 20


class PieceLattice:
    """Segmentation lattice over a vocabulary. Each piece is identified by its index in ``pieces``."""

    def __init__(
        self, pieces: Sequence[str], scores: Sequence[float], is_bpe: bool
    ) -> None:
        self.hashes = np.array([_hash_piece(piece) for piece in pieces], np.uint64)
        self.keys = KeyIndex(self.hashes)
        self.scores = np.array([*scores, -np.inf])
        self.lengths = np.array([*map(len, pieces), 1])
        self._merges = _BpeMerges(pieces, self) if is_bpe else None

    def has_characters(self, code_points: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the code points that are in the vocabulary."""
        return (
            self.keys.find((code_points.astype(np.uint64) + 1) * HASH_BASE)
            != self.keys.absent
        )

    def segment(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Segment the words delimited by ``offsets``, returning the piece ending at each position, or -1.

        Every character of a multi-character word must be in the vocabulary. A single
        out-of-vocabulary character yields ``keys.absent``.
        """
        piece_at_end = np.full(len(code_points), -1, np.int32)
        lengths = np.diff(offsets)
        # Long words are too rare to fill a batch per length, so pad them to a power of two.
        padded_lengths = np.where(
            lengths > _EXACT_LENGTHS, 2 ** np.frexp(lengths)[1], lengths
        )
        for padded_len in np.flatnonzero(
            np.bincount(padded_lengths[padded_lengths <= _BATCH_LENGTHS])
        ):
            bucket, char_idx = (
                np.flatnonzero(padded_lengths == padded_len),
                np.arange(padded_len)[:, None],
            )
            for words in (
                bucket[batch]
                for batch in iter_slices(len(bucket), _BATCH_CELLS // padded_len)
            ):
                positions = offsets[words] + char_idx
                in_word = char_idx < lengths[words]
                backpointers = self._best_last_pieces(
                    code_points[np.where(in_word, positions, positions[0])]
                )
                piece_at_end[positions[in_word]] = self._trace(
                    backpointers, lengths[words]
                )[in_word]
        for word in np.flatnonzero(padded_lengths > _BATCH_LENGTHS):
            span = slice(offsets[word], offsets[word + 1])
            self._segment_alone(code_points[span], piece_at_end[span])
        return piece_at_end

    def _best_last_pieces(self, code_points: np.ndarray) -> np.ndarray:
        """Compute backpointers, one word per column. Row ``i`` is for the prefix of length ``i``."""
        length, num_words = code_points.shape
        max_piece_len = self.lengths.max()
        word_idx = np.arange(num_words)
        best_scores = np.zeros((length + 1, num_words))
        backpointers = np.zeros((length + 1, num_words), np.int32)
        hashes = np.zeros((length, num_words), np.uint64)
        for end in range(1, length + 1):
            starts = slice(max(end - max_piece_len, 0), end)
            hashes[starts] = (hashes[starts] + code_points[end - 1] + 1) * HASH_BASE
            candidates = self.keys.find(hashes[starts])
            path_scores = best_scores[starts] + self.scores.take(candidates)
            if self._merges:
                edges = np.flatnonzero(path_scores > -np.inf)
                edges = edges if starts.start else edges[edges >= num_words]
                is_invalid = self._merges.would_merge(
                    backpointers[starts].take(edges), candidates.take(edges)
                )
                path_scores.put(edges[is_invalid], -np.inf)
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_idx, word_idx],
                candidates[best_idx, word_idx],
            )
        return backpointers

    def _trace(self, backpointers: np.ndarray, ends: np.ndarray) -> np.ndarray:
        best_path = np.full_like(backpointers, -1)
        word_idx = np.arange(backpointers.shape[1])
        while len(word_idx):
            best_path[ends, word_idx] = pieces = backpointers[ends, word_idx]
            ends = ends - self.lengths[pieces]
            word_idx = word_idx[ends > 0]
            ends = ends[ends > 0]
        return best_path[1:]

    def _segment_alone(self, code_points: np.ndarray, out: np.ndarray) -> None:
        """Segment one word of thousands of characters into ``out``, batching only the hash lookups."""

        @lru_cache(_BATCH_CELLS)
        def is_invalid_transition(left: int, right: int) -> bool:
            return self._merges.would_merge(np.array([left]), np.array([right]))[0]

        best_scores = array("d", [0] + [-np.inf] * len(code_points))
        backpointers = array("i", [0] * (len(code_points) + 1))
        for start, end, piece, score in self._occurrences(code_points):
            if best_scores[start] + score > best_scores[end]:
                if not (
                    self._merges
                    and start
                    and is_invalid_transition(backpointers[start], piece)
                ):
                    best_scores[end], backpointers[end] = (
                        best_scores[start] + score,
                        piece,
                    )
        end = len(code_points)
        while end:
            out[end - 1] = backpointers[end]
            end -= self.lengths[backpointers[end]]

    def _occurrences(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (start, end, piece index, score) for every piece match in a word, ordered by start."""
        max_piece_len = self.lengths.max()
        for batch in iter_slices(len(code_points), _BATCH_LENGTHS):
            positions = np.arange(batch.start, batch.stop)[:, None] + np.arange(
                max_piece_len
            )
            hashes = (
                code_points.take(positions, mode="clip").astype(np.uint64) + 1
            ) * HASH_BASE
            for length in range(1, max_piece_len):
                hashes[:, length] += hashes[:, length - 1] * HASH_BASE
            candidates = self.keys.find(hashes)
            hits = np.nonzero(
                (candidates != self.keys.absent) & (positions < len(code_points))
            )
            fields = (
                hits[0] + batch.start,
                positions[hits] + 1,
                candidates[hits],
                self.scores[candidates[hits]],
            )
            yield from zip(*(field.tolist() for field in fields))


class _BpeMerges:
    """The BPE merge sequence of each piece, used to check which pieces can be adjacent.

    ``_first[piece, step]`` and ``_last[piece, step]`` are the piece's first and last symbols before
    merge number ``step``, and ``_next[piece, step]`` is that merge's score.
    """

    def __init__(self, pieces: Sequence[str], lattice: PieceLattice) -> None:
        self._hashes = lattice.hashes
        self._keys = lattice.keys
        self._scores = lattice.scores
        self._shifts = HASH_BASE ** lattice.lengths.astype(np.uint64)
        shape = (len(pieces), lattice.lengths.max())
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._next = np.full(shape, -np.inf, np.float32)
        self._memo: np.ndarray | None = None
        piece_to_idx = {piece: piece_idx for piece_idx, piece in enumerate(pieces)}
        piece_to_score = dict(zip(pieces, lattice.scores.tolist()))
        for piece_idx, piece in enumerate(pieces):
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_idx, step] = piece_to_idx[symbols[0]]
                self._last[piece_idx, step] = piece_to_idx[symbols[-1]]
                merge_scores = [
                    piece_to_score.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                pos, self._next[piece_idx, step] = (
                    merge_scores.index(best_score),
                    best_score,
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) > 1:
                lattice.scores[piece_idx] = -np.inf

    def would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE would merge across each pair's boundary. Recent results are cached."""
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1)
        pair_keys = left.astype(np.int64) << 31 | right
        slots = (pair_keys.view(np.uint64) * HASH_BASE >> 64 - _MEMO_BITS).view(
            np.int64
        )
        entries = self._memo.take(slots)
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            entries[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._memo[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by score, leftmost first on ties, to detect cross-boundary merges."""
        merged = np.zeros(len(left), bool)
        pair_idx = np.arange(len(left))
        left, right = (
            side.astype(np.intp) * self._next.shape[1] for side in (left, right)
        )
        while len(pair_idx):
            left_symbol = self._last.take(left)
            right_symbol = self._first.take(right)
            merged_hash = (
                self._hashes[left_symbol] * self._shifts[right_symbol]
                + self._hashes[right_symbol]
            )
            boundary_score = self._scores[self._keys.find(merged_hash)]
            left_score = self._next.take(left)
            right_score = self._next.take(right)
            merged[pair_idx] = crosses = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            active = ~crosses & (np.maximum(left_score, right_score) > -np.inf)
            left, right = left + (left_score >= right_score), right + (
                left_score < right_score
            )
            pair_idx, left, right = pair_idx[active], left[active], right[active]
        return merged


def _hash_piece(piece: str) -> int:
    value, base = 0, int(HASH_BASE)
    for character in piece:
        value = (value + ord(character) + 1) * base % 2**64
    return value
