"""Exact term counts for a chunk of texts. Terms are compared by their bytes, without hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.llm.texts import (
    SPACE,
    lengths_to_offsets,
    split_bytes,
    flatten_bytes,
    pad_texts,
)
from clickrank.plans import batches

# Longer texts are split on whitespace into chunks of about this size to bound working memory.
SLAB_BYTES = 2**21


@dataclass(frozen=True)
class TermCounts:
    """Each text's distinct terms, as ascending ``codes`` into the ``vocabulary``, and their counts.

    The entries for text ``i`` run from ``bounds[i]`` to ``bounds[i + 1]``. ``totals[i]`` is its
    total term count, including repeated and out-of-vocabulary terms.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation: bytes, vocabulary: pa.Array | None = None
    ) -> Self:
        """Translate bytes, split on spaces and count terms, limited to ``vocabulary`` if given."""
        data, text_bounds = flatten_bytes(pad_texts(texts, after=" "))
        known_terms = (
            pa.array([], pa.large_binary()) if vocabulary is None else vocabulary
        )
        totals = np.zeros(len(texts), np.int64)
        partial_counts = []
        for terms, starts in _iter_term_chunks(data.translate(translation)):
            terms_per_text = np.diff(np.searchsorted(starts, text_bounds))
            totals += terms_per_text
            if vocabulary is None:
                encoded = pc.dictionary_encode(pa.concat_arrays([known_terms, terms]))
                codes = encoded.indices[len(known_terms) :].to_numpy()
                known_terms = encoded.dictionary
            else:
                codes = batches.find_indices(terms, known_terms)
            packed_keys = batches.parent_indices(terms_per_text) << 32 | codes
            partial_counts.append(
                np.unique(packed_keys[codes != batches.NOT_FOUND], return_counts=True)
            )
        packed_keys, counts = partial_counts[0]
        if len(partial_counts) > 1:
            packed_keys, counts = map(np.concatenate, zip(*partial_counts))
            packed_keys, inverse = np.unique(packed_keys, return_inverse=True)
            counts = np.bincount(inverse, counts, len(packed_keys)).astype(np.int64)
        bounds = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << 32)
        return cls(known_terms, packed_keys & 0xFFFFFFFF, counts, bounds, totals)


def _iter_term_chunks(data: bytes) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the terms and their start offsets, one chunk at a time. ``data`` must end in a space."""
    start = 0
    while start < len(data):
        end = data.index(b" ", min(start + SLAB_BYTES, len(data) - 1)) + 1
        content = np.frombuffer(data, np.uint8, end - start, start)
        in_term = content != SPACE
        bounds = np.flatnonzero(np.diff(in_term, prepend=False))
        yield split_bytes(
            content[in_term], lengths_to_offsets(bounds[1::2] - bounds[::2])
        ), start + bounds[::2]
        start = end
