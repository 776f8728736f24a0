"""Join rows that each reference many keys with tables that are too large to broadcast.

Rows are partitioned into balanced *blocks* without being exploded, and a join sends each block the
table rows it references. A table row is shuffled once per block that references it, so the block
count must not grow with the row count. There is one block per core instead. A large block spills to
its task's local disk and is processed in batches, each of which loads only its own table rows.

A table that only becomes large when a task expands it needs no join. It is broadcast in its compact
form, and each block selects and expands the rows it references. For any other table, the hot rows
(those referenced by the most blocks) are broadcast the same way, as many as fit, and only the rest
are joined.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import reduce
from itertools import accumulate
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    explode_outer,
    floor,
    from_json,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.functions.draws import uniform
from clickrank.plans import batches
from clickrank.plans.frames import union, fill_null_arrays
from clickrank.plans.lineage import checkpoint_table, materialize_parquet
from clickrank.plans.sizes import get_broadcast_limit
from clickrank.plans.spool import Spool

# Maximum side input bytes per block. Only larger tables require more blocks than cores.
SPOOL_BYTES = 8 * 2**30
# Minimum size counted per side input row, which bounds the number of keys a task holds in memory.
_MIN_ROW_BYTES = 512
# A batch's table rows are held once as read from disk, once combined, and twice by the batch function.
_COPIES_PER_CALL = 4
_NEIGHBORHOODS = 1024
_BLOCKS_PER_MASK = 64
_ROWS_PER_EXPANSION = 10_000
# Fraction of the broadcast limit available to a joined table's hot rows.
_HOT_KEY_FRACTION = 1 / 2
# Number of hash buckets used to break ties between keys referenced by equally many blocks.
_TIE_STEPS = 256
# Sentinel side input index that marks the block's main input rows.
_OWN = -1

ExpandFn = Callable[[pa.RecordBatch], pa.RecordBatch]
ParseFn = Callable[[DataFrame], DataFrame]
BatchFn = Callable[[pa.RecordBatch, Sequence[pa.Table]], Any]
CombineFn = Callable[[Iterator], Iterator[pa.RecordBatch]]


class SideInput(NamedTuple):
    """A lookup ``table`` of ``size`` rows, unique by ``key``; ``needs`` is each input row's key array.

    A task may ``expand`` the table's rows on arrival, after which each takes about ``row_bytes``.
    Input rows with the same value in the ``near`` column reference mostly the same keys, so they are
    co-located in the same blocks. If ``everywhere`` holds the result of :func:`broadcast_rows`, the
    table is not shuffled. ``compact_bytes`` is the approximate unexpanded row size, if different.
    """

    table: DataFrame
    needs: Column
    size: int
    row_bytes: int
    near: str | None = None
    expand: ExpandFn | None = None
    everywhere: Broadcast | None = None
    compact_bytes: int | None = None


def broadcast_rows(df: DataFrame) -> Broadcast:
    """Broadcast a table for blocks to look up by ``key``. It must fit the broadcast limit."""
    arrow_table = df.withColumn("_hash", _hash(col("key"))).toArrow().combine_chunks()
    return df.sparkSession.sparkContext.broadcast(arrow_table)


def as_they_are(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged (the identity :data:`ParseFn`)."""
    return rows


def map_blocks(
    rows: DataFrame,
    key: str | None,
    side_inputs: Sequence[SideInput],
    batch_fn: BatchFn,
    schema: StructType,
    *,
    rows_per_call: int,
    bytes_per_call: int,
    parse: ParseFn = as_they_are,
    spread: ParseFn = as_they_are,
    fold: CombineFn = iter,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of rows and the side input rows it references.

    The rows are read more than once. Pass their unique ``key`` if rereading is cheap, as for a scan;
    otherwise they are checkpointed first. ``parse`` adds or replaces columns after the shuffle, so
    rows are shuffled in their compact form. ``fold`` combines a block's results into the output.
    ``spread`` repartitions the rows across cores for the passes that only read their lookup keys.
    """
    if key is None:
        rows = checkpoint_table(rows.withColumn("_row", monotonically_increasing_id()))
        key = "_row"
    cores = rows.sparkSession.sparkContext.defaultParallelism
    position, key_counts = _compute_row_placement(parse(spread(rows)), key, side_inputs)
    row_costs = [max(side.row_bytes, _MIN_ROW_BYTES) for side in side_inputs]
    fits_spool = np.dot([side.size for side in side_inputs], row_costs) <= SPOOL_BYTES
    num_blocks = (
        cores
        if fits_spool
        else max(cores, math.ceil(key_counts @ row_costs / SPOOL_BYTES))
    )
    block_id = least(floor(position * num_blocks), lit(num_blocks - 1)).cast("int")
    assigned_df = rows.withColumn("_block", block_id)
    broadcasts = {
        i: side.everywhere for i, side in enumerate(side_inputs) if side.everywhere
    }
    joined_ids = [
        side_id for side_id in range(len(side_inputs)) if side_id not in broadcasts
    ]
    row_bytes = [side.row_bytes for side in side_inputs]
    is_small = not broadcasts and key_counts @ row_bytes <= num_blocks * bytes_per_call
    parsed_df = parse(spread(rows)).withColumn("_block", block_id)
    side_dfs = []
    # Side inputs on the same table share its replicated rows, tagged with the first one's index.
    canonical_ids = {
        i: min(j for j in joined_ids if _is_same_table(side_inputs[j], side_inputs[i]))
        for i in joined_ids
    }
    for side_id in sorted(set(canonical_ids.values())):
        shared_ids = [i for i in joined_ids if canonical_ids[i] == side_id]
        merged_input = side_inputs[side_id]._replace(
            needs=_union_lookup_keys([side_inputs[i] for i in shared_ids])
        )
        replicated_df, hot_broadcast = _supplied(
            parsed_df, num_blocks, side_id, merged_input, is_small
        )
        side_dfs.append(replicated_df)
        if hot_broadcast:
            broadcasts |= dict.fromkeys(shared_ids, hot_broadcast)
    side_specs = [(side.table.columns, side.expand) for side in side_inputs]

    def extract_side_rows(batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
        names, expand = side_specs[number]
        side_rows = batch.select(
            [f"_{canonical_ids[number]}_{i}" for i in range(len(names))]
        )
        side_rows = side_rows.rename_columns(names).filter(
            pc.equal(batch["_supply"], canonical_ids[number])
        )
        return expand(side_rows) if expand else side_rows

    def process_in_memory(block: pa.Table, side_rows: pa.Table) -> pa.Table:
        side_batches = side_rows.to_batches() or [
            pa.RecordBatch.from_pylist([], side_rows.schema)
        ]
        tables = [
            pa.Table.from_batches(
                [extract_side_rows(chunk, side_id) for chunk in side_batches]
            ).combine_chunks()
            for side_id in range(len(side_specs))
        ]
        input_batches = batches.rebatch(block.to_batches(), rows_per_call)
        return pa.Table.from_batches(
            fold(batch_fn(batch, tables) for batch in input_batches), arrow_schema
        )

    def process_with_spill(
        stream: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches.enable_memory_reuse()
        with ExitStack() as stack:
            block, *spools = (
                stack.enter_context(Spool()) for _ in range(len(side_specs) + 1)
            )
            hashes = [[np.zeros(0, np.int64)] for _ in side_specs]
            for batch in stream:
                block.add(batch.filter(pc.equal(batch["_supply"], _OWN)))
                for side_id, canonical_id in canonical_ids.items():
                    spools[side_id].add(extract_side_rows(batch, side_id))
                    key_hashes = batch[f"_hash_{canonical_id}"].filter(
                        pc.equal(batch["_supply"], canonical_id)
                    )
                    hashes[side_id].append(key_hashes.to_numpy())
            for side_id, broadcast in broadcasts.items():
                names, expand = side_specs[side_id]
                for chunk in _select_referenced_rows(
                    broadcast.value, (spilled[f"_needs_{side_id}"] for spilled in block)
                ):
                    spools[side_id].add(
                        expand(chunk.select(names)) if expand else chunk.select(names)
                    )
                    hashes[side_id].append(chunk["_hash"].to_numpy())
            indexes = [
                _HashIndex(np.concatenate(hash_chunks)) for hash_chunks in hashes
            ]
            max_bytes = bytes_per_call // _COPIES_PER_CALL
            for batch in _split_into_batches(
                block, row_bytes, rows_per_call, max_bytes
            ):
                matches = (
                    index.find(batch[f"_needs_{i}"]) for i, index in enumerate(indexes)
                )
                tables = (
                    spool.take(row_indices).combine_chunks()
                    for spool, row_indices in zip(spools, matches)
                )
                yield batch_fn(batch, list(tables))

    if is_small:
        arrow_schema = to_arrow_schema(schema)
        left = parse(assigned_df.repartitionById(num_blocks, "_block")).groupBy(
            "_block"
        )
        right = fill_null_arrays(union(side_dfs)).repartitionById(num_blocks, "_block")
        return left.cogroup(right.groupBy("_block")).applyInArrow(
            process_in_memory, schema
        )
    combined_df = union([assigned_df.withColumn("_supply", lit(_OWN)), *side_dfs])
    lookup_hash_cols = {
        f"_needs_{i}": transform(side.needs, _hash)
        for i, side in enumerate(side_inputs)
    }
    key_hash_cols = {
        f"_hash_{side_id}": _hash(
            col(f"_{side_id}_{side_inputs[side_id].table.columns.index('key')}")
        )
        for side_id in canonical_ids.values()
    }
    combined_df = parse(combined_df.repartitionById(num_blocks, "_block")).withColumns(
        lookup_hash_cols | key_hash_cols
    )
    combined_df = fill_null_arrays(combined_df, col("_supply") != _OWN)
    return combined_df.mapInArrow(
        lambda stream: fold(process_with_spill(stream)), schema
    )


def _compute_row_placement(
    rows: DataFrame, key: str, side_inputs: Sequence[SideInput]
) -> tuple[Column, np.ndarray]:
    """Return each row's position between 0 and 1, and the total key references per side input.

    Rows with the same ``near`` values share a range proportional to their share of the work. A rare
    user therefore lands in one block, while a hot user or a whole split spans as many as it fills.
    """
    locality_cols = sorted({side.near for side in side_inputs if side.near})
    bucket = pmod(xxhash64(lit(0), *locality_cols), lit(_NEIGHBORHOODS)).cast("int")
    count_exprs = (
        F.sum(coalesce(array_size(side.needs), lit(0)) + 1) for side in side_inputs
    )
    key_counts = np.zeros((_NEIGHBORHOODS, len(side_inputs)))
    for bucket_id, *counts in (
        rows.groupBy(bucket.alias("_home")).agg(*count_exprs).collect()
    ):
        key_counts[bucket_id] = counts
    widths = (key_counts.sum(1) / max(key_counts.sum(), 1)).tolist()
    start, width = (
        get(from_json(lit(json.dumps(values)), "array<double>"), bucket)
        for values in ([0.0, *accumulate(widths)], widths)
    )
    return start + uniform(col(key)) * width, key_counts.sum(0)


def _is_same_table(one: SideInput, other: SideInput) -> bool:
    is_equal = one.table.columns == other.table.columns and one.table.sameSemantics(
        other.table
    )
    return is_equal or one.table is other.table


def _union_lookup_keys(side_inputs: Sequence[SideInput]) -> Column:
    return reduce(array_union, (coalesce(side.needs, array()) for side in side_inputs))


def _supplied(
    dealt: DataFrame, count: int, number: int, supply: SideInput, is_small: bool
) -> tuple[DataFrame, Broadcast | None]:
    """Return table rows replicated per referencing block, and any hot rows broadcast instead.

    A key's blocks are stored as a bitmask. Small jobs replicate too few rows to justify a broadcast.
    """
    bit_index = col("_block") % _BLOCKS_PER_MASK
    block_keys_df = dealt.select("_block", explode_outer(supply.needs).alias("key"))
    key_masks_df = block_keys_df.groupBy(
        "key", (col("_block") - bit_index).alias("_first")
    ).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
            "_mask"
        )
    )
    lookup_df, hot_broadcast = supply.table, None
    limit = get_broadcast_limit(dealt.sparkSession)
    row_bytes = supply.compact_bytes or supply.row_bytes
    if not is_small and 0 < limit < count * supply.size * row_bytes:
        key_masks_df = materialize_parquet(key_masks_df, "wanted")
        hot_keys_df = _find_hot_keys(
            key_masks_df, limit * _HOT_KEY_FRACTION / row_bytes
        )
        if hot_keys_df is not None:
            hot_broadcast = broadcast_rows(
                fill_null_arrays(lookup_df.join(hot_keys_df, "key", "left_semi"))
            )
            key_masks_df, lookup_df = (
                df.join(hot_keys_df, "key", "left_anti")
                for df in (key_masks_df, lookup_df)
            )
    bits = explode(lit(list(range(min(count, _BLOCKS_PER_MASK)))))
    replicated_df = key_masks_df.join(lookup_df, "key").withColumn("_bit", bits)
    replicated_df = replicated_df.where(bit_get("_mask", "_bit") == 1).select(
        (col("_first") + col("_bit")).alias("_block"),
        lit(number).alias("_supply"),
        *(
            col(name).alias(f"_{number}_{i}")
            for i, name in enumerate(supply.table.columns)
        ),
    )
    return replicated_df, hot_broadcast


def _find_hot_keys(key_masks_df: DataFrame, max_keys: float) -> DataFrame | None:
    """Return up to ``max_keys`` keys shared by the most blocks (at least two), or None."""
    block_count = bit_count("_mask")
    rank = block_count * _TIE_STEPS + pmod(_hash(col("key")), lit(_TIE_STEPS))
    rank_counts = sorted(
        key_masks_df.where(block_count > 1).groupBy(rank).count().collect(),
        reverse=True,
    )
    cutoff = np.searchsorted(
        np.cumsum([num_keys for _, num_keys in rank_counts]), max_keys, "right"
    )
    if not cutoff:
        return None
    return F.broadcast(
        key_masks_df.where(rank >= rank_counts[cutoff - 1][0]).select("key")
    )


def _select_referenced_rows(
    table: pa.Table, needs: Iterable[pa.Array]
) -> Iterator[pa.RecordBatch]:
    """Yield the broadcast table rows whose key hash appears in ``needs``, in at least one batch."""
    index = _HashIndex(table["_hash"].to_numpy())
    is_referenced = np.zeros(len(table), bool)
    for hash_lists in needs:
        is_referenced[index.find(hash_lists)] = True
    row_indices = np.flatnonzero(is_referenced)
    yield pa.RecordBatch.from_pylist([], table.schema)
    for batch_slice in batches.iter_slices(len(row_indices), _ROWS_PER_EXPANSION):
        yield from table.take(row_indices[batch_slice]).to_batches()


def _split_into_batches(
    block: Iterable[pa.RecordBatch],
    row_bytes: Sequence[int],
    max_rows: int,
    max_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield batches whose side input rows fit in ``max_bytes``, unless a single row needs more."""
    for batch in batches.rebatch(block, max_rows):
        lengths = (
            batches.unnest(batch[f"_needs_{i}"])[1] for i in range(len(row_bytes))
        )
        cumulative_bytes = np.cumsum(np.append(0, np.dot(row_bytes, list(lengths))))
        start = 0
        while start < len(batch):
            end = max(
                start + 1,
                np.searchsorted(
                    cumulative_bytes, cumulative_bytes[start] + max_bytes, "right"
                )
                - 1,
            )
            yield batch[start:end]
            start = end


def _hash(key: Column) -> Column:
    return xxhash64(key.cast("string"))


class _HashIndex:
    """An index for looking up table rows by key hash without a full scan.

    Hash collisions return every matching row. The batch function resolves them by comparing keys.
    """

    def __init__(self, hashes: np.ndarray) -> None:
        self._places = np.argsort(hashes)
        self._hashes = hashes[self._places]

    def find(self, needs: pa.Array) -> np.ndarray:
        """Return the sorted indices of the rows whose hash appears in any list in ``needs``."""
        lookup_hashes = np.sort(needs.flatten().unique().to_numpy())
        start, end = (
            np.searchsorted(self._hashes, lookup_hashes, side)
            for side in ("left", "right")
        )
        return np.sort(
            self._places[
                np.repeat(start, end - start) + batches.element_positions(end - start)
            ]
        )
