"""Vectorized lookup of 64-bit hashes in a sorted key array."""

import numpy as np


class KeyIndex:
    """A sorted index of distinct, uniformly distributed keys, bucketed by their leading bits.

    The bucket directory points to within one or two positions of a key, avoiding a binary search.
    """

    def __init__(self, keys: np.ndarray) -> None:
        sort_order = np.argsort(keys)
        prefix_bits = len(keys).bit_length() + 2
        self.absent = len(keys)
        self._shift = 64 - prefix_bits
        self._keys = np.append(keys[sort_order], np.uint64(2**64 - 1))
        self._places = np.append(sort_order, self.absent).astype(np.int32)
        bucket_starts = np.arange(2**prefix_bits, dtype=np.uint64) << self._shift
        self._directory = np.searchsorted(self._keys, bucket_starts).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's original key index, or :attr:`absent` (``len(keys)``) if missing."""
        queries = hashes.ravel()
        pos = self._directory.take((queries >> self._shift).view(np.int64)).astype(
            np.intp
        )
        probed = self._keys.take(pos)
        pending = np.flatnonzero(probed < queries)
        while len(pending):
            pos[pending] += 1
            probed[pending] = self._keys[pos[pending]]
            pending = pending[probed[pending] < queries[pending]]
        return np.where(probed == queries, self._places.take(pos), self.absent).reshape(
            hashes.shape
        )
