"""Vectorized 64-bit hashing of byte spans and n-grams."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification, and the seed that Spark's xxhash64 uses.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)
_SEED = 42
_STRIPE_BYTES = 32

# Base for polynomial hashes. It is odd, so multiplication by it is invertible modulo 2**64.
HASH_BASE = np.uint64(0xD1342543DE82EF95)


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the XXH64 of each span of ``data``, matching Spark's ``xxhash64`` read as unsigned.

    Hashing is vectorized for spans shorter than a stripe, which covers nearly all words and
    shingles.
    """
    lanes = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    state = lengths.astype(np.uint64) + (_P5 + np.uint64(_SEED))
    for offset in (0, 8, 16):
        rows = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(lanes[starts[rows] + offset] * _P2, 31) * _P1
        state[rows] = _rotate_left(state[rows] ^ lane, 27) * _P1 + _P4
    tails = lanes[ends - (lengths & 7)]
    rows = np.flatnonzero(lengths & 4 != 0)
    state[rows] = (
        _rotate_left(state[rows] ^ (tails[rows] & 0xFFFFFFFF) * _P1, 23) * _P2 + _P3
    )
    tails[rows] >>= 32
    for byte_index in range(3):
        rows = np.flatnonzero(lengths & 3 > byte_index)
        state[rows] = (
            _rotate_left(state[rows] ^ (tails[rows] >> 8 * byte_index & 0xFF) * _P5, 11)
            * _P1
        )
    hashes = mix64(state)
    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    spans = zip(starts[rows].tolist(), ends[rows].tolist())
    hashes[rows] = [
        xxhash.xxh64_intdigest(data[start:end], _SEED) for start, end in spans
    ]
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the XXH64 avalanche, a bijection in which each output bit depends on all input bits."""
    values = (values ^ values >> 33) * _P2
    values = (values ^ values >> 29) * _P3
    return values ^ values >> 32


def ngram_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` consecutive values."""
    num_ngrams = max(len(values) - length + 1, 0)
    state = values[:num_ngrams].astype(np.uint64)
    for offset in range(1, length):
        state *= HASH_BASE
        state += values[offset : offset + num_ngrams]
    return mix64(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
