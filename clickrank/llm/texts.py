"""Represent a chunk of texts as flat arrays of bytes, code points or words.

Each representation has a ``bounds`` array of offsets: the elements of text ``i`` run from
``bounds[i]`` to ``bounds[i + 1]``.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.llm.hashing import xxh64

# Words are delimited by ASCII whitespace: space and U+0009 to U+000D.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
SPACE = ord(" ")

_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


def pad_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Prepend ``before`` and append ``after`` to every text."""
    return pc.binary_join_element_wise(before, texts.cast(pa.string()), after, "")


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all string or binary values, and their offsets."""
    values = values.cast(pa.binary())
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.intp)
    return content[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at the element offsets in ``bounds`` into an Arrow binary array."""
    offsets = (bounds * data.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, and each text's offsets."""
    data, _ = flatten_bytes(texts)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive slices to offsets, starting at zero."""
    return np.cumulative_sum(lengths, dtype=np.intp, include_initial=True)


def count_set_bits(
    byte_planes: Iterable[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Count how many masks have each bit set, within consecutive groups of the given ``lengths``.

    ``byte_planes[j]`` holds byte ``j`` of every mask. The result has one row per group and one
    column per bit.
    """
    num_bins = 256 * len(lengths)
    bin_offsets = np.repeat(np.arange(0, num_bins, 256), lengths)
    histograms = (
        np.bincount(bin_offsets + plane, minlength=num_bins).reshape(-1, 256)
        for plane in byte_planes
    )
    return np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])


@dataclass(frozen=True)
class WordSpans:
    """The words in a chunk of texts, stored as byte spans of ``data``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts into words, preserving the original whitespace."""
        data, text_bounds = flatten_bytes(pad_texts(texts, after=" "))
        starts, ends = _find_word_boundaries(
            np.frombuffer(data.translate(WHITESPACE_TO_SPACE), np.uint8) != SPACE
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_bounds))

    @classmethod
    def folded(cls, texts: pa.Array, translation: bytes = WHITESPACE_TO_SPACE) -> Self:
        """Apply a byte translation table, split on spaces, and keep one space after each word."""
        data, text_bounds = flatten_bytes(pad_texts(texts, after=" "))
        content = np.frombuffer(data.translate(translation), np.uint8)
        keep_mask = content != SPACE
        starts, ends = _find_word_boundaries(keep_mask)
        keep_mask[ends] = True
        word_offsets = lengths_to_offsets(ends - starts + 1)
        bounds = np.searchsorted(starts, text_bounds)
        return cls(
            content[keep_mask].tobytes(),
            word_offsets[:-1],
            word_offsets[1:] - 1,
            bounds,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return xxh64(self.data, self.starts, self.ends)

    def first_words(self, counts: np.ndarray) -> np.ndarray:
        """Return the indices of the first ``counts[i]`` words of each text ``i``."""
        return concat_ranges(self.bounds[:-1], counts)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def _find_word_boundaries(in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    return bounds[::2].copy(), bounds[1::2].copy()
