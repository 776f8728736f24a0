"""Provide each task with the vectors that its rows reference.

Joining a vector onto every reference would duplicate a hot key's vector millions of times and skew
its rows into one task. Here rows are not exploded, and each task receives a vector at most once.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.functions.arrays import NORM_EPSILON
from clickrank.plans import batches
from clickrank.plans.blocks import (
    ExpandFn,
    CombineFn,
    ParseFn,
    SideInput,
    as_they_are,
    broadcast_rows,
    map_blocks,
)
from clickrank.plans.frames import spread
from clickrank.plans.sizes import get_broadcast_limit, measure_table_size

# Approximate limit on vector memory per task, even if every reference is to a distinct vector.
BLOCK_BYTES = 256 * 2**20
_SCOPE_SEPARATOR = "/"
# Small enough for the vectors of one chunk of pairs to fit in the CPU cache.
_PAIRS_PER_STEP = 512
_ROWS_PER_CALL = 10_000


def scoped_key(scope: Column, key: Column) -> Column:
    """Build a composite key for an ID that is unique only within a scope, such as a split."""
    return concat(scope, lit(_SCOPE_SEPARATOR), key)


@dataclass(frozen=True)
class LocalVectors:
    """The subset of a vector table held in one task's memory."""

    keys: pa.Array
    matrix: np.ndarray

    def find(self, keys: pa.Array, scope: pa.Array | str | None = None) -> np.ndarray:
        """Return the matrix row index of each key, or ``NOT_FOUND``."""
        if scope is not None:
            keys = pc.binary_join_element_wise(scope, keys, _SCOPE_SEPARATOR)
        return batches.find_indices(keys, self.keys)

    def in_use(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct vectors indexed by ``rows`` as float64, and the remapped indices."""
        # The extra last element is a sentinel slot for the NOT_FOUND index.
        used_mask = np.zeros(len(self.matrix) + 1, bool)
        used_mask[rows] = True
        index_map = np.append(np.cumsum(used_mask[:-1]) - 1, batches.NOT_FOUND)
        return (
            self.matrix[used_mask[:-1]].astype(np.float64, copy=False),
            index_map[rows],
        )


def pair_scores(
    score: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> pa.Array:
    """Apply ``score`` to each pair of matrix rows; null where either index is ``NOT_FOUND``."""
    null_mask = (left_indices == batches.NOT_FOUND) | (
        right_indices == batches.NOT_FOUND
    )
    valid_pairs = np.flatnonzero(~null_mask)
    scores = np.zeros(len(null_mask))
    for chunk in batches.iter_slices(len(valid_pairs), _PAIRS_PER_STEP):
        pairs = valid_pairs[chunk]
        scores[pairs] = score(left[left_indices[pairs]], right[right_indices[pairs]])
    return pa.array(scores, mask=null_mask)


def pair_cosine_scores(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> pa.Array:
    """Compute :func:`pair_scores` using cosine similarity."""
    return pair_scores(
        np.vecdot, l2_normalize(left), left_indices, l2_normalize(right), right_indices
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm plus epsilon, so dot products are cosine similarities."""
    return vectors / (np.sqrt(np.vecdot(vectors, vectors))[:, None] + NORM_EPSILON)


Kernel = Callable[[pa.RecordBatch, LocalVectors], Sequence[pa.Array]]


class VectorStep(NamedTuple):
    """A computation on the vectors of a ``table``.

    ``needs`` is the array of keys that a row references. ``kernel`` takes a batch of rows and
    returns the columns declared by the DDL schema ``adds``. ``near`` names a locality column: rows
    with the same value in it reference mostly the same keys.
    """

    table: "VectorTable"
    needs: Column
    kernel: Kernel
    adds: str
    near: str | None = None


class VectorTable:
    """A table of ``key`` and ``vec`` with one row per key and ``width`` values per vector.

    A table within the broadcast limit is broadcast, which avoids shuffling the input rows.
    Otherwise the rows are partitioned into evenly sized blocks, and a join provides each block with
    only the vectors it needs.

    A table may store a compact representation instead of ``vec`` to reduce shuffle size. Each block
    then calls ``expand`` to convert a batch of compact rows into ``key`` and ``vec``. Such a table
    is broadcast only by an explicit call to :meth:`broadcast_compact`.
    """

    def __init__(
        self, table: DataFrame, width: int, expand: ExpandFn | None = None
    ) -> None:
        self.table = table if expand else table.select("key", "vec")
        self.width = width
        self.expand = expand
        self.size = measure_table_size(self.table)
        self.everywhere: Broadcast | None = None
        self.compact: Broadcast | None = None
        if not expand and self.size.bytes <= get_broadcast_limit(table.sparkSession):
            vectors = _to_keys_and_matrix(self.table.toArrow(), width)
            self.everywhere = table.sparkSession.sparkContext.broadcast(vectors)

    def broadcast_compact(self) -> None:
        """Broadcast the compact rows to avoid shuffling them, if they fit the broadcast limit."""
        if self.size.bytes <= get_broadcast_limit(self.table.sparkSession):
            self.compact = broadcast_rows(self.table)

    def apply(
        self,
        rows: DataFrame,
        needs: Column,
        kernel: Kernel,
        keep: Sequence[str],
        added_schema: str,
        rows_per_call: int = _ROWS_PER_CALL,
        near: str | None = None,
    ) -> DataFrame:
        """Run :func:`apply_steps` with a single :class:`VectorStep`."""
        return apply_steps(
            rows,
            [VectorStep(self, needs, kernel, added_schema, near)],
            keep,
            rows_per_call,
        )

    def fold(
        self,
        rows: DataFrame,
        key: str,
        needs: Column,
        kernel: Callable[[pa.RecordBatch, LocalVectors], object],
        fold: CombineFn,
        schema: str,
        rows_per_call: int = _ROWS_PER_CALL,
    ) -> DataFrame:
        """Aggregate the ``kernel`` results with ``fold``, using about one task per core.

        The rows are partitioned by their unique ``key`` and may be read more than once.
        """
        broadcast = self.everywhere
        width = self.width
        output_schema = StructType.fromDDL(schema)

        def process_batch(
            batch: pa.RecordBatch, side_tables: Sequence[pa.Table] = ()
        ) -> object:
            vectors = (
                broadcast.value
                if broadcast
                else _to_keys_and_matrix(side_tables[0], width)
            )
            return kernel(batch, LocalVectors(*vectors))

        def process_partition(
            batch_iter: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches.enable_memory_reuse()
            return fold(map(process_batch, batches.rebatch(batch_iter, rows_per_call)))

        if broadcast:
            num_partitions = rows.sparkSession.sparkContext.defaultParallelism
            return rows.repartition(num_partitions, key).mapInArrow(
                process_partition, output_schema
            )
        limits = {"rows_per_call": rows_per_call, "bytes_per_call": BLOCK_BYTES}
        return map_blocks(
            rows,
            key,
            [_supply(self, needs)],
            process_batch,
            output_schema,
            fold=fold,
            **limits,
        )


def apply_steps(
    rows: DataFrame,
    steps: Sequence[VectorStep],
    keep: Sequence[str],
    rows_per_call: int = _ROWS_PER_CALL,
    key: str | None = None,
    parse: ParseFn = as_they_are,
) -> DataFrame:
    """Apply the steps in a single pass and return the ``keep`` columns plus the added columns.

    If several steps add a column with the same name, the last one takes precedence.

    If any table is too large to broadcast, the rows are read more than once. Pass their unique
    ``key`` when rereading is cheap, as for a scan; otherwise they are materialized first. ``parse``
    runs after any shuffle and before the steps. Input from a few small files is repartitioned by
    ``key`` to use all cores.
    """
    names_by_step = [StructType.fromDDL(step.adds).names for step in steps]
    added_fields = {
        field.name: field for step in steps for field in StructType.fromDDL(step.adds)
    }
    parsed_df = parse(rows)
    schema = StructType(
        [*(parsed_df.schema[name] for name in keep), *added_fields.values()]
    )
    arrow_schema = to_arrow_schema(schema)
    kernels = [step.kernel for step in steps]
    sources = [(step.table.everywhere, step.table.width) for step in steps]

    def process_batch(
        batch: pa.RecordBatch, side_tables: Sequence[pa.Table] = ()
    ) -> pa.RecordBatch:
        columns = {name: batch[name] for name in keep}
        table_iter = iter(side_tables)
        for output_names, kernel, (broadcast, width) in zip(
            names_by_step, kernels, sources
        ):
            vectors = (
                broadcast.value
                if broadcast
                else _to_keys_and_matrix(next(table_iter), width)
            )
            columns.update(zip(output_names, kernel(batch, LocalVectors(*vectors))))
        return pa.record_batch(list(columns.values()), schema=arrow_schema)

    def process_partition(
        batch_iter: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches.enable_memory_reuse()
        return map(process_batch, batches.rebatch(batch_iter, rows_per_call))

    def repartition_if_needed(df: DataFrame) -> DataFrame:
        return spread(df, key) if key else df

    non_broadcast_steps = (step for step in steps if step.table.everywhere is None)
    side_inputs = [
        _supply(step.table, step.needs, step.near) for step in non_broadcast_steps
    ]
    if not side_inputs:
        return parse(repartition_if_needed(rows)).mapInArrow(process_partition, schema)
    limits = {"rows_per_call": rows_per_call, "bytes_per_call": BLOCK_BYTES}
    return map_blocks(
        rows,
        key,
        side_inputs,
        process_batch,
        schema,
        parse=parse,
        spread=repartition_if_needed,
        **limits,
    )


def _supply(vectors: VectorTable, needs: Column, near: str | None = None) -> SideInput:
    num_rows = vectors.size.rows
    row_bytes = vectors.width * np.dtype(np.float64).itemsize
    compact_bytes = vectors.size.bytes // max(num_rows, 1)
    return SideInput(
        vectors.table,
        needs,
        num_rows,
        row_bytes,
        near,
        vectors.expand,
        vectors.compact,
        compact_bytes,
    )


def _to_keys_and_matrix(table: pa.Table, width: int) -> tuple[pa.Array, np.ndarray]:
    return batches.whole(table["key"]), batches.to_matrix(table["vec"], width)
