"""Spill rows to a task's local disk to keep its memory usage bounded."""

import mmap
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class Spool:
    """Record batches of one schema in an anonymous temporary file that is deleted on context exit."""

    def __init__(self) -> None:
        self._file = tempfile.TemporaryFile()
        self._extents: list[tuple[int, int]] = []
        self._first_rows = [0]
        self._schema = pa.schema([])

    def __enter__(self) -> "Spool":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._file.close()

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        for start, size in self._extents:
            self._file.seek(start)
            yield pa.ipc.read_record_batch(
                pa.py_buffer(self._file.read(size)), self._schema
            )

    def add(self, batch: pa.RecordBatch) -> None:
        """Append a batch."""
        self._schema = batch.schema
        if len(batch):
            end = sum(self._extents[-1]) if self._extents else 0
            start = self._file.seek(end + -end % mmap.ALLOCATIONGRANULARITY)
            self._extents.append((start, self._file.write(batch.serialize())))
            self._first_rows.append(self._first_rows[-1] + len(batch))
            self._file.flush()

    def take(self, row_indices: np.ndarray) -> pa.Table:
        """Return the rows at the given ascending indices, memory-mapping one batch at a time."""
        chunks = []
        split_points = np.searchsorted(row_indices, self._first_rows[1:])
        for (start, size), first_row, indices in zip(
            self._extents, self._first_rows, np.split(row_indices, split_points)
        ):
            if len(indices):
                buffer = mmap.mmap(
                    self._file.fileno(), size, offset=start, access=mmap.ACCESS_READ
                )
                batch = pa.ipc.read_record_batch(pa.py_buffer(buffer), self._schema)
                chunks.append(batch.take(indices - first_row))
        return pa.Table.from_batches(chunks, self._schema)
