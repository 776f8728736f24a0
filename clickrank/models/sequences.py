"""Deduplicate, pad and chunk a batch's title or history sequences for an encoder.

The layout depends only on the samples, so models that process the same batch share it.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from clickrank.plans.batches import NOT_FOUND

# Maximum padding positions per chunk. More padding would cost as much as an extra chunk.
_MAX_GAPS = 48


class Sequences:
    """Sequences of row indices into an input matrix, with a per-position attention mask.

    The encoder has no positional encoding, so identical entries in a sequence (repeated clicks,
    padding) are deduplicated and counted. This gives the same result and saves most of the work.
    """

    def __init__(
        self, count: int, seq_ids: np.ndarray, rows: np.ndarray, visible: np.ndarray
    ):
        stride = 2 * (int(rows.max(initial=0)) + 1)
        packed, self.counts = np.unique(
            seq_ids * stride + 2 * rows + visible, return_counts=True
        )
        self.rows, self.visible = np.divmod(packed % stride, 2)
        self.lengths = np.bincount(packed // stride, minlength=count)
        self.attended = np.flatnonzero(np.bincount(packed[self.visible == 1] // stride))
        self._chunks: dict[int, list[Chunk]] = {}

    @classmethod
    def from_grid(cls, grid: np.ndarray, seen: np.ndarray | None = None) -> "Sequences":
        """Build one sequence per row of ``grid``, skipping ``NOT_FOUND`` entries.

        If ``seen`` is given, only the first ``seen[i]`` positions of row ``i`` are unmasked.
        """
        seq_ids, positions = np.nonzero(grid != NOT_FOUND)
        visible = (
            np.ones(len(seq_ids), bool) if seen is None else positions < seen[seq_ids]
        )
        return cls(len(grid), seq_ids, grid[seq_ids, positions], visible)

    def chunks(self, chunk_size: int) -> list["Chunk"]:
        """Return cached chunks of about ``chunk_size`` positions, longest sequences first.

        Fully masked sequences are excluded.
        """
        if chunk_size not in self._chunks:
            self._chunks[chunk_size] = list(self._cut(chunk_size))
        return self._chunks[chunk_size]

    def _cut(self, chunk_size: int) -> Iterator["Chunk"]:
        offsets = np.cumsum(self.lengths) - self.lengths
        log_counts = np.log(self.counts)
        pending = self.attended[np.argsort(-self.lengths[self.attended], kind="stable")]
        is_new = np.ones(self.rows.max(initial=0) + 1, bool)
        while len(pending):
            max_len = self.lengths[pending[0]]
            padding = np.cumsum(
                max_len - self.lengths[pending[: max(1, chunk_size // max_len)]]
            )
            seq_ids, pending = np.split(
                pending, [np.count_nonzero(padding <= _MAX_GAPS)]
            )
            is_valid = np.arange(max_len) < self.lengths[seq_ids, None]
            indices = offsets[seq_ids, None] + np.arange(max_len) * is_valid
            log_queries = np.where(is_valid, log_counts[indices], -np.inf)
            log_keys = np.where(self.visible[indices], log_queries, -np.inf)
            rows = self.rows[indices]
            yield Chunk(seq_ids, rows, log_queries, log_keys, is_new[rows])
            is_new[rows] = False


class Chunk:
    """A group of sequences (``members``) stored as a padded matrix of input indices (``rows``).

    ``log_queries`` and ``log_keys`` hold each position's log count, or ``-inf`` where it is masked.
    ``is_new`` marks positions whose input row does not appear in an earlier chunk.
    """

    def __init__(
        self,
        members: np.ndarray,
        rows: np.ndarray,
        log_queries: np.ndarray,
        log_keys: np.ndarray,
        is_new: np.ndarray,
    ) -> None:
        self.members = members
        self.rows = rows
        self.is_new = is_new
        self.log_queries = log_queries
        self.log_keys = log_keys

    def hand_back(self, gradients: np.ndarray, totals: np.ndarray) -> None:
        """Scatter-add per-position ``gradients`` into per-row ``totals``. Call in chunk order.

        ``totals`` may be uninitialised. ``gradients`` is modified in place and must have one extra
        trailing row, which is used as zero padding.
        """
        buckets, (new_rows, new_positions), (existing_rows, existing_positions) = (
            self._routes
        )
        gradients[-1] = 0
        for positions in buckets:
            gradients[positions[0]] = gradients[positions].sum(0)
        totals[new_rows] = gradients[new_positions]
        totals[existing_rows] += gradients[existing_positions]

    @cached_property
    def _routes(self) -> tuple:
        """Scatter-add indices for :meth:`hand_back`.

        Contains matrices of positions that share an input row, bucketed by occurrence count, then
        a (rows, first positions) pair for new rows and another for rows seen in earlier chunks.
        """
        rows = self.rows.ravel()
        valid_positions = np.flatnonzero(self.log_queries > -np.inf)
        positions = valid_positions[np.argsort(rows[valid_positions], kind="stable")]
        offsets = np.flatnonzero(np.diff(rows[positions], prepend=NOT_FOUND))
        counts = np.diff(offsets, append=len(positions))
        bucket_ids, buckets = np.frexp(counts - 1)[1], []
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)[1:]) + 1:
            in_bucket = bucket_ids == bucket_id
            occurrence = np.arange(counts[in_bucket].max())[:, None]
            bucket_positions = positions.take(
                offsets[in_bucket] + occurrence, mode="clip"
            )
            buckets.append(
                np.where(occurrence < counts[in_bucket], bucket_positions, NOT_FOUND)
            )
        first_pos = positions[offsets]
        is_new = self.is_new.ravel()[first_pos]
        return (
            buckets,
            (rows[first_pos[is_new]], first_pos[is_new]),
            (rows[first_pos[~is_new]], first_pos[~is_new]),
        )
