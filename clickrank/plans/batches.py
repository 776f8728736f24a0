"""Vectorised conversions between Arrow columns and NumPy arrays within a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowValues = pa.Array | pa.ChunkedArray

# Sentinel row index for a missing key.
NOT_FOUND = -1

# Just below the upper limit of glibc's dynamic mmap threshold.
_REUSED_BLOCK_BYTES = 31 * 2**20


def enable_memory_reuse() -> None:
    """Reduce page faults in tasks that repeatedly allocate and free large arrays.

    glibc returns such arrays to the OS immediately, until freeing a larger block raises its mmap
    threshold. It then retains up to twice that size for reuse. The block allocated here is never
    accessed, so it costs nothing, even with allocators where it has no effect.
    """
    np.empty(_REUSED_BLOCK_BYTES, np.uint8)


def iter_slices(num_rows: int, size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``size`` rows that cover ``num_rows`` rows."""
    return (
        slice(start, min(start + size, num_rows)) for start in range(0, num_rows, size)
    )


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``size`` rows; only the last may be smaller."""
    pending, rows_needed = [], size
    for batch in batches:
        while len(batch) >= rows_needed:
            yield pa.concat_batches([*pending, batch[:rows_needed]])
            batch = batch[rows_needed:]
            pending = []
            rows_needed = size
        if len(batch):
            pending = [*pending, batch]
            rows_needed = rows_needed - len(batch)
    if pending:
        yield pa.concat_batches(pending)


def whole(values: ArrowValues) -> pa.Array:
    """Return a column as one contiguous array, combining chunks if needed."""
    if not isinstance(values, pa.ChunkedArray):
        return values
    return values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()


def unnest(lists: ArrowValues) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    lists = whole(lists)
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy()


def nest(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from flattened values and list lengths; the inverse of :func:`unnest`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each flattened element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def element_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each flattened element within its parent list."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def to_padded_matrix(
    values: np.ndarray, lengths: np.ndarray, width: int, fill_value: int
) -> np.ndarray:
    """Convert flattened lists to matrix rows, truncating or padding each to ``width``."""
    matrix = np.full((len(lengths), width), fill_value, dtype=values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values[
        element_positions(lengths) < width
    ]
    return matrix


def to_matrix(vectors: ArrowValues, width: int) -> np.ndarray:
    """Convert a column of vectors to a matrix. Every vector must have ``width`` values."""
    values, lengths = unnest(vectors)
    if (lengths != width).any():
        raise ValueError(
            f"expected vectors of {width} values, found {np.unique(lengths)}"
        )
    return values.to_numpy().reshape(len(lengths), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a column of vectors."""
    return nest(pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into a binary value, which Spark transfers much faster than an array."""
    offsets = pa.array(
        np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize, pa.int32()
    )
    data = pa.py_buffer(np.ascontiguousarray(matrix).ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), [None, offsets.buffers()[1], data]
    )


def unpack_rows(rows: ArrowValues, dtype: np.dtype) -> np.ndarray:
    """Unpack binary rows into a matrix; the inverse of :func:`pack_rows`.

    Requires at least one row. The result is a view and must not be modified.
    """
    rows = whole(rows).cast(pa.binary())
    _, offsets, data = rows.buffers()
    start, end = np.frombuffer(offsets, np.int32, len(rows) + 1, 4 * rows.offset)[
        [0, -1]
    ]
    return np.frombuffer(data[start:end], dtype).reshape(len(rows), -1)


def find_indices(keys: ArrowValues, value_set: ArrowValues) -> np.ndarray:
    """Return each key's index in ``value_set``, or :data:`NOT_FOUND` if it is null or missing."""
    value_set = whole(value_set).cast(keys.type)
    return (
        whole(pc.index_in(keys, value_set, skip_nulls=True))
        .fill_null(NOT_FOUND)
        .to_numpy()
    )


def deduplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of a matrix and the inverse indices that reconstruct it."""
    inverse = pack_rows(matrix).dictionary_encode().indices.to_numpy()
    unique_indices = np.zeros(inverse.max(initial=-1) + 1, dtype=np.intp)
    unique_indices[inverse] = np.arange(len(matrix))
    return matrix[unique_indices], inverse


def factorize_indices(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unique indices and their inverse like ``np.unique``, sorting only distinct values."""
    unique_indices = np.sort(pa.array(indices.ravel()).unique().to_numpy())
    # Reserve an extra trailing slot for NOT_FOUND (-1) to index.
    positions = np.empty(unique_indices.max(initial=0) + 2, np.intp)
    positions[unique_indices] = np.arange(len(unique_indices))
    return unique_indices, positions.take(indices)


def scatter_add(totals: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Apply ``totals[indices] += rows``, accumulating duplicates; faster than ``np.add.at``."""
    order = np.argsort(indices, kind="stable")
    unique_indices, starts, counts = np.unique(
        indices[order], return_index=True, return_counts=True
    )
    for count in np.unique(counts):
        mask = counts == count
        updates = rows[order[starts[mask] + np.arange(count)[:, None]]]
        totals[unique_indices[mask]] += updates[0] if count == 1 else updates.sum(0)


def segment_sum(
    segment_ids: np.ndarray, rows: np.ndarray, num_segments: int
) -> np.ndarray:
    """Sum ``rows`` by segment id into a matrix with ``num_segments`` rows."""
    totals = np.zeros((num_segments, rows.shape[1]), rows.dtype)
    scatter_add(totals, segment_ids, rows)
    return totals
