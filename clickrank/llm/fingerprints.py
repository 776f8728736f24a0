"""Fuzzy-hash fingerprints for estimating document similarity without the original text.

Implements context-triggered piecewise hashing (Kornblum, Identifying Almost Identical Files Using
Context Triggered Piecewise Hashing, 2006). A text is split wherever a rolling hash of its last 16
bytes is a multiple of the *block size*, and each piece is hashed to one symbol. Split points
depend only on nearby bytes, so an edit changes the symbols of the affected pieces and leaves the
rest unchanged.

The format is ``block size:signature:signature at twice the block size:checksum``. The block size
is chosen to suit the text length, and the signatures always cover the whole text.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    greatest,
    isnull,
    length,
    levenshtein,
    lit,
    sequence,
    split_part,
    substring,
    when,
)

from clickrank.llm.hashing import HASH_BASE, mix64, xxh64
from clickrank.llm.kernels import CHUNK_BYTES, apply_kernel, sanitize_text
from clickrank.llm.texts import split_bytes, flatten_bytes, pad_texts
from clickrank.plans import batches
from clickrank.plans.frames import column, unique_column_name, union

# Target pieces per text. The block size is adjusted if it yields under half or over twice as many.
TARGET_PIECES = 64
# Without a common substring of this length, any similarity between signatures is coincidental.
MIN_COMMON_SUBSTRING = 4

# With a shorter window, a few common words would trigger most of the splits in a long text.
_WINDOW_BYTES = 16
_NUM_LEVELS = 33
_CHECKSUM_LENGTH = 6
# The 64 symbols of Base64.
_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", into: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint of up to about 270 characters for each text, without a shuffle.

    Fingerprints depend only on the text, so identical texts and duplicate rows get the same one.
    Null text is treated as empty and has empty signatures. Texts are never truncated, and hashing
    one takes a few times its size in memory. An existing ``into`` column is replaced, and all
    others are preserved. Empty input produces empty output.
    """
    temp_col = unique_column_name("fingerprint", docs)
    fingerprinted = apply_kernel(
        docs,
        lambda texts: [_compute_fingerprints(texts)],
        f"{temp_col} string",
        sanitize_text(text_col),
    )
    return fingerprinted.withColumn(into, col(temp_col)).drop(temp_col)


def fingerprint_similarity(
    left: Column, right: Column, min_common_length: int = MIN_COMMON_SUBSTRING
) -> Column:
    """Return a similarity from 0 to 1 that approximates the fraction of pieces the texts share.

    Signatures with the same block size are compared by edit distance, and the best score is used.
    Only identical fingerprints score 1. The result is 0 if the block sizes differ by more than a
    factor of two or the signatures share no substring of ``min_common_length`` symbols, and null if
    either fingerprint is null.
    """
    (left_size, left_fine, left_coarse), (right_size, right_fine, right_coarse) = (
        _fields(left),
        _fields(right),
    )

    def score_signatures(left_sig: Column, right_sig: Column) -> Column:
        starts = sequence(lit(1), length(left_sig) - min_common_length + 1)
        has_common_substring = exists(
            starts,
            lambda start: right_sig.contains(
                substring(left_sig, start, min_common_length)
            ),
        )
        # The checksums differ, so count them as one extra mismatched symbol.
        distance = levenshtein(left_sig, right_sig)
        max_length = greatest(length(left_sig), length(right_sig))
        similarity = 1 - (distance + 1) / (max_length + 1)
        return when(
            (length(left_sig) >= min_common_length) & has_common_substring, similarity
        ).otherwise(0.0)

    best_score = greatest(
        score_signatures(left_fine, right_fine),
        score_signatures(left_coarse, right_coarse),
    )
    return (
        when(left == right, 1.0)
        .when(left_size == right_size, best_score)
        .when(left_size == 2 * right_size, score_signatures(left_fine, right_coarse))
        .when(2 * left_size == right_size, score_signatures(left_coarse, right_fine))
        .when(left != right, 0.0)
    )


def compare_versions(
    before: DataFrame,
    after: DataFrame,
    id_col: str = "doc_id",
    fingerprint: str = "fingerprint",
) -> DataFrame:
    """Classify how each ``doc_id`` changed between two fingerprinted versions of a corpus.

    ``change`` is ``added``, ``removed``, ``unchanged``, ``edited`` (positive
    :func:`fingerprint_similarity`) or ``replaced`` (zero similarity). Duplicate rows count once,
    but an id with multiple fingerprints in one version is ``ambiguous``. The ``likeness`` column is
    null unless each version has exactly one fingerprint. Null is a valid id, rows with a null
    fingerprint are treated as absent, and other columns are ignored. Empty inputs produce no rows.

    No text is read, and map-side aggregation leaves one row per id per task for the only shuffle.
    """
    versions = {"before": before, "after": after}
    combined = union(
        df.select(column(id_col).alias("doc_id"), column(fingerprint).alias(version))
        for version, df in versions.items()
    )
    by_id = combined.dropna(how="all", subset=list(versions)).groupBy("doc_id")
    is_ambiguous = (F.min("before") != F.max("before")) | (
        F.min("after") != F.max("after")
    )
    paired = by_id.agg(
        *(F.min(version).alias(version) for version in versions),
        is_ambiguous.alias("several"),
    )
    similarity = when(col("several"), None).otherwise(
        fingerprint_similarity(col("before"), col("after"))
    )
    change = (
        when(col("several"), "ambiguous")
        .when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .when(col("likeness") == 1, "unchanged")
        .when(col("likeness") > 0, "edited")
        .otherwise("replaced")
    )
    return paired.withColumn("likeness", similarity).select(
        "doc_id", change.alias("change"), "likeness"
    )


def _fields(fingerprint: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        split_part(fingerprint, lit(":"), lit(i)) for i in (1, 2, 3)
    )
    return block_size.try_cast("long"), fine, coarse


def _compute_fingerprints(texts: pa.Array) -> pa.Array:
    # Left-pad each text with zeros so the rolling window never overlaps the previous text.
    data, offsets = flatten_bytes(pad_texts(texts, before="\0" * _WINDOW_BYTES))
    starts = offsets[:-1] + _WINDOW_BYTES
    ends = offsets[1:]
    trigger_levels, split_counts = _compute_trigger_levels(data, starts, ends)
    block_levels = _select_block_level(
        ends - starts, pieces=split_counts + (ends > starts)[:, None]
    )
    fine_triggers = np.flatnonzero(
        trigger_levels >= np.repeat(block_levels, np.diff(offsets))
    )
    coarse_triggers = fine_triggers[
        trigger_levels[fine_triggers]
        > block_levels[np.searchsorted(ends, fine_triggers, "right")]
    ]
    signatures = (
        _signatures(data, starts, ends, triggers + 1)
        for triggers in (fine_triggers, coarse_triggers)
    )
    checksums = xxh64(data, starts, ends)[:, None] >> 6 * np.arange(
        _CHECKSUM_LENGTH, dtype=np.uint64
    )
    checksums = _encode_signatures(
        checksums.ravel(), _CHECKSUM_LENGTH * np.arange(len(offsets))
    )
    block_sizes = pa.array(1 << block_levels.astype(np.int64)).cast(pa.string())
    return pc.binary_join_element_wise(block_sizes, *signatures, checksums, ":")


def _compute_trigger_levels(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each byte's trigger level and, per text, the number of bytes at or above each level.

    Level k triggers a split for block sizes up to 2 ** k. The rolling window spans two 64-bit
    words, each advancing one byte at a time. Bytes outside a text and the last byte of each text
    cannot trigger a split and have level -1.
    """
    words = np.ndarray(
        len(data) + 8, "<u8", bytes(_WINDOW_BYTES - 1) + data, strides=(1,)
    )
    first_half, second_half = words[:-8], words[8:]
    levels = np.empty(len(data), np.int8)
    histogram = np.zeros((len(ends), _NUM_LEVELS + 1), np.int64)
    for chunk in batches.iter_slices(len(data), CHUNK_BYTES // 8):
        hashes = mix64(~first_half[chunk] * HASH_BASE + second_half[chunk]).astype(
            np.uint32
        )
        trailing_zeros = np.bitwise_count(~hashes & hashes - 1).view(np.int8)
        first_text, last_text = np.searchsorted(
            ends, [chunk.start, chunk.stop - 1], "right"
        )
        text_slice = slice(first_text, last_text + 1)
        text_indices = batches.parent_indices(
            np.diff(ends[text_slice].clip(max=chunk.stop), prepend=chunk.start)
        )
        positions = np.arange(chunk.start, chunk.stop)
        can_split = (positions >= starts[text_slice][text_indices]) & (
            positions < ends[text_slice][text_indices] - 1
        )
        levels[chunk] = np.where(can_split, trailing_zeros, -1)
        bin_counts = np.bincount(
            text_indices * histogram.shape[1] + levels[chunk] + 1,
            minlength=histogram[text_slice].size,
        )
        histogram[text_slice] += bin_counts.reshape(-1, histogram.shape[1])
    return levels, np.cumsum(histogram[:, :0:-1], axis=1)[:, ::-1]


def _select_block_level(lengths: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Choose a level by text length, lowering it for too few ``pieces`` or raising it for too many."""
    initial_level = (TARGET_PIECES << np.arange(_NUM_LEVELS) < lengths[:, None]).sum(1)
    max_level = (pieces >= TARGET_PIECES // 2).sum(1) - 1
    min_level = (pieces > 2 * TARGET_PIECES).sum(1)
    return np.maximum(np.minimum(initial_level, max_level), min_level).astype(np.int8)


def _signatures(
    data: bytes, starts: np.ndarray, ends: np.ndarray, split_points: np.ndarray
) -> pa.Array:
    """Split each text at ``split_points`` and return its signature, with one symbol per piece."""
    is_nonempty = ends > starts
    piece_starts, piece_ends = (
        np.sort(np.concatenate([bounds[is_nonempty], split_points]))
        for bounds in (starts, ends)
    )
    offsets = np.append(np.searchsorted(piece_starts, starts), len(piece_starts))
    return _encode_signatures(xxh64(data, piece_starts, piece_ends), offsets)


def _encode_signatures(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return split_bytes(_BASE64_ALPHABET[hashes % len(_BASE64_ALPHABET)], offsets).cast(
        pa.string()
    )
