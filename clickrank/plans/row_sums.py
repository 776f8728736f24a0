"""Map-side aggregation of tensor rows, so that each row is shuffled once per task."""

import mmap
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickrank.plans import batches
from clickrank.plans.frames import get_shuffle_partitions

ROW_SUMS_SCHEMA = "tensor string, row_no bigint, value binary"

# Maximum number of row sums that a task memory-maps at a time.
ROWS_PER_WINDOW = 2**14


class RowUpdate(NamedTuple):
    """Double-precision ``values`` to add to distinct rows of a tensor."""

    tensor: str
    row_nos: np.ndarray
    values: np.ndarray


def sum_terms(results: Iterable[Iterable[RowUpdate]]) -> Iterator[pa.RecordBatch]:
    """Sum a task's updates in anonymous temporary files and yield :data:`ROW_SUMS_SCHEMA` batches."""
    with ExitStack() as stack:
        accumulators: dict[str, _TensorAccumulator] = {}
        for tensor, row_nos, values in chain.from_iterable(results):
            if tensor not in accumulators:
                accumulators[tensor] = _TensorAccumulator(
                    stack.enter_context(tempfile.TemporaryFile()), values.shape[1]
                )
            accumulators[tensor].add(row_nos, values)
        for tensor, accumulator in accumulators.items():
            for row_nos, values in accumulator:
                columns = [
                    pa.repeat(tensor, len(values)),
                    pa.array(row_nos),
                    batches.pack_rows(values),
                ]
                yield pa.record_batch(columns, ["tensor", "row_no", "value"])


def merge_partial_sums(partial_sums_df: DataFrame) -> DataFrame:
    """Merge per-task sums (:data:`ROW_SUMS_SCHEMA`) into one row per ``tensor`` and ``row_no``."""

    def iter_row_updates(batch: pa.RecordBatch) -> Iterator[RowUpdate]:
        for tensor in batch["tensor"].unique().to_pylist():
            tensor_batch = batch.filter(pc.equal(batch["tensor"], tensor))
            row_nos, segment_ids = np.unique(
                tensor_batch["row_no"].to_numpy(), return_inverse=True
            )
            values = batches.unpack_rows(tensor_batch["value"], np.float64)
            yield RowUpdate(
                tensor, row_nos, batches.segment_sum(segment_ids, values, len(row_nos))
            )

    partitioned_df = partial_sums_df.repartition(
        get_shuffle_partitions(partial_sums_df.sparkSession), "row_no", "tensor"
    )
    return partitioned_df.mapInArrow(
        lambda stream: sum_terms(map(iter_row_updates, stream)), ROW_SUMS_SCHEMA
    )


class _TensorAccumulator:
    """File-backed row sums for one tensor. A row is assigned the next free slot on its first update."""

    def __init__(self, file: IO[bytes], width: int) -> None:
        self._file = file
        self._row_bytes = width * np.dtype(np.float64).itemsize
        self._row_nos = self._slots = np.zeros(0, np.int64)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        row_nos = self._row_nos[np.argsort(self._slots)]
        for window in batches.iter_slices(len(row_nos), ROWS_PER_WINDOW):
            yield row_nos[window], self._mapped(window).copy()

    def add(self, row_nos: np.ndarray, values: np.ndarray) -> None:
        slots = self._slots_of(row_nos)
        order = np.argsort(slots)
        slots = slots[order]
        for window in batches.iter_slices(len(self._slots), ROWS_PER_WINDOW):
            start, end = np.searchsorted(slots, [window.start, window.stop])
            if start < end:
                self._mapped(window)[slots[start:end] - window.start] += values[
                    order[start:end]
                ]

    def _slots_of(self, row_nos: np.ndarray) -> np.ndarray:
        start, end = (
            np.searchsorted(self._row_nos, row_nos, side) for side in ("left", "right")
        )
        if len(new_row_nos := np.sort(row_nos[start == end])):
            insert_indices = np.searchsorted(self._row_nos, new_row_nos)
            self._slots = np.insert(
                self._slots,
                insert_indices,
                len(self._slots) + np.arange(len(new_row_nos)),
            )
            self._row_nos = np.insert(self._row_nos, insert_indices, new_row_nos)
            self._file.write(bytes(len(new_row_nos) * self._row_bytes))
            self._file.flush()
        return self._slots[np.searchsorted(self._row_nos, row_nos)]

    def _mapped(self, window: slice) -> np.ndarray:
        start = window.start * self._row_bytes
        end = window.stop * self._row_bytes
        alignment_offset = start % mmap.ALLOCATIONGRANULARITY
        buffer = mmap.mmap(
            self._file.fileno(),
            alignment_offset + end - start,
            offset=start - alignment_offset,
        )
        return np.frombuffer(buffer, offset=alignment_offset).reshape(
            window.stop - window.start, -1
        )
