"""Word shingling and MinHash signatures for test items and document blocks."""

import math
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.llm.hashing import ngram_hashes, mix64
from clickrank.llm.texts import WHITESPACE_TO_SPACE, WordSpans, lengths_to_offsets
from clickrank.plans.batches import element_positions

# Shingles shared by more than this many items may be excluded from their signatures.
SMALL_ITEM_COUNT = 8

_PUNCTUATION_TO_SPACE = WHITESPACE_TO_SPACE.translate(
    bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
)


class MinHash:
    """A hash family sized to miss an item at ``threshold`` with at most ``false_negative_rate``.

    The bound holds if at most ``excluded_fraction`` of the item's shingles are excluded from its
    signature.
    """

    def __init__(
        self, threshold: float, excluded_fraction: float, false_negative_rate: float
    ) -> None:
        # Worst case: the document contains every excluded shingle.
        min_containment = (threshold - excluded_fraction) / (1 - excluded_fraction)
        n_hashes = math.ceil(
            math.log(false_negative_rate) / math.log(1 - min_containment / 3)
        )
        self._factors = mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)) | 1
        self._inverses = np.array(
            [pow(f, -1, 2**64) for f in self._factors.tolist()], np.uint64
        )

    def signatures(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute signatures with a row per hash function and a column per ``hashes`` segment."""
        if len(starts) * np.diff(starts, append=len(hashes)).max(initial=0) >= 2 * len(
            hashes
        ):
            return np.stack(
                [np.minimum.reduceat(hashes * f, starts) for f in self._factors]
            )
        padded = _to_padded_columns(hashes, starts)
        return np.stack([(padded * factor).min(axis=0) for factor in self._factors])

    def of_blocks(
        self, hashes: np.ndarray, counts: np.ndarray, sizes: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield block signatures and per-text block counts for ascending :func:`block_sizes`.

        A larger block's signature is the element-wise minimum of its sub-blocks' signatures.
        """
        values, prev_size = hashes, 1
        for size in sizes:
            step = size // prev_size
            block_counts = -(-counts // step)
            starts = np.repeat(
                lengths_to_offsets(counts)[:-1], block_counts
            ) + step * element_positions(block_counts)
            if prev_size == 1:
                values = self.signatures(values, starts)
            else:
                values = _to_padded_columns(values, starts).min(axis=-2)
            counts, prev_size = block_counts, size
            yield values, block_counts

    def least_shingles(self, signatures: np.ndarray) -> np.ndarray:
        """Map each signature value back to the shingle hash that produced it."""
        return signatures * self._inverses[:, None]


def block_sizes(shingle_counts: np.ndarray) -> np.ndarray:
    """Return each item's size class: the smallest power of two greater than its shingle count."""
    return 2 ** np.frexp(shingle_counts)[1]


def normalize_words(texts: pa.Array) -> WordSpans:
    """Tokenize texts into lowercase words without punctuation, each followed by one space."""
    non_ascii_symbol_pattern = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), non_ascii_symbol_pattern, " "
    )
    return WordSpans.folded(normalized, _PUNCTUATION_TO_SPACE)


def shingle_hashes(
    words: WordSpans, word_hashes: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count of each text."""
    counts = np.maximum(words.counts - shingle_size + 1, 0)
    return ngram_hashes(word_hashes, shingle_size)[words.first_words(counts)], counts


def _to_padded_columns(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Arrange last-axis segments as equal-length columns, padding each with its last value."""
    lengths = np.diff(starts, append=values.shape[-1])
    offsets = np.minimum(np.arange(lengths.max(initial=1))[:, None], lengths - 1)
    return values.take(starts + offsets, axis=-1)
