"""Join a lookup table of any size to a large fact table, handling key skew."""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from clickrank.plans import batches
from clickrank.plans.blocks import ParseFn, SideInput, as_they_are, map_blocks
from clickrank.plans.frames import (
    column,
    get_shuffle_partitions,
    create_local_df,
    unique_column_name,
)
from clickrank.plans.lineage import checkpoint_table
from clickrank.plans.sizes import get_broadcast_limit, measure_table_size

# A key with more rows than this is hot, and is split into salt buckets of about this size.
ROWS_PER_SLICE = 20_000
# Only the hottest keys are salted. Any other key holds under 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
# Maximum bytes of lookup rows that a task loads for one batch.
GATHERED_BYTES = 64 * 2**20
_ROWS_PER_CALL = 10_000
_SAMPLE_FRACTION = 0.01
_MAX_IN_LIST_KEYS = 1000


class Lookup:
    """A lookup table with one row per key, measured once and reusable across joins.

    A table within the broadcast limit is broadcast. A larger one is shuffled, with hot keys salted
    across several tasks. ``pinned=True`` checkpoints an expensive table to avoid recomputing it.
    """

    def __init__(
        self, df: DataFrame, join_keys: Sequence[str], *, pinned: bool = False
    ) -> None:
        self.table = checkpoint_table(df) if pinned else df
        self.keys = list(join_keys)
        self.size = measure_table_size(self.table)
        self.is_broadcast = self.size.bytes <= get_broadcast_limit(df.sparkSession)

    def join(
        self, facts: DataFrame, how: str = "left", *, probe: DataFrame | None = None
    ) -> DataFrame:
        """Join ``facts`` with the lookup table. See :func:`salted_join` for the arguments."""
        if self.is_broadcast:
            return facts.join(broadcast(self.table), self.keys, how)
        return salted_join(facts, self.table, self.keys, how, probe=probe)

    def gather(
        self,
        rows: DataFrame,
        key: str,
        lookup_keys: Column,
        keep: Sequence[str],
        parse: ParseFn = as_they_are,
    ) -> DataFrame:
        """Return the ``keep`` columns and a ``found`` array of the non-key columns for each lookup key.

        ``lookup_keys`` is an array of values of the first key column; any other key columns come from
        the input row. Unmatched keys yield null. Unlike a :meth:`join` with a large table, this does
        not shuffle a row per lookup key. See :func:`map_blocks` for ``key`` and ``parse``.
        """
        first_key, *scope_cols = map(col, self.keys)

        def build_composite_key(value: Column) -> Column:
            prefix = (
                part
                for scope in scope_cols
                for part in (length(scope), lit(":"), scope)
            )
            return concat(*prefix, value) if scope_cols else value

        def with_keys(df: DataFrame) -> DataFrame:
            keys = (
                transform(lookup_keys, build_composite_key)
                if scope_cols
                else lookup_keys
            )
            return parse(df).withColumn("_keys", keys)

        value_schema = self.table.drop(*self.keys).schema.toNullable()
        passthrough_schema = parse(rows).select(*keep).schema
        schema = StructType(
            [*passthrough_schema, StructField("found", ArrayType(value_schema))]
        )
        arrow_schema = to_arrow_schema(schema)

        def enrich_batch(
            batch: pa.RecordBatch, side_tables: Sequence[pa.Table]
        ) -> pa.RecordBatch:
            (keys, lengths), [table] = batches.unnest(batch["_keys"]), side_tables
            table_keys, *columns = map(batches.whole, table.columns)
            row_indices = pc.index_in(keys, table_keys, skip_nulls=True)
            matches = pa.StructArray.from_arrays(columns, value_schema.names).take(
                row_indices
            )
            columns = [*batch.select(keep).columns, batches.nest(matches, lengths)]
            return pa.record_batch(columns, schema=arrow_schema)

        lookup_df = self.table.select(
            build_composite_key(first_key).alias("key"), *value_schema.names
        )
        row_bytes = self.size.bytes // max(self.size.rows, 1)
        locality_col = [*self.keys, None][1]
        side_input = SideInput(
            lookup_df, col("_keys"), self.size.rows, row_bytes, locality_col
        )
        batch_limits = {
            "rows_per_call": _ROWS_PER_CALL,
            "bytes_per_call": GATHERED_BYTES,
        }
        return map_blocks(
            rows,
            key,
            [side_input],
            enrich_batch,
            schema,
            parse=with_keys,
            **batch_limits,
        )


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a stored table so that predicate pushdown can skip data with no key in ``keys_df``.

    Keys must be integers. A small key set becomes an IN list. A large one becomes a min/max range,
    so rows with other keys may remain and the caller must still join.
    """
    distinct_keys_df = keys_df.select(key).dropna().distinct()
    key_literals = [
        str(value) for (value,) in distinct_keys_df.take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(key_literals) > _MAX_IN_LIST_KEYS:
        return df.where(
            col(key).between(*distinct_keys_df.agg(F.min(key), F.max(key)).first())
        )
    return df.where(
        f"{key} IN ({', '.join(key_literals)})" if key_literals else "false"
    )


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Sample rows for hot key detection."""
    return rows.sample(_SAMPLE_FRACTION, seed=0)


def salted_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, left_semi or left_anti shuffle join, salting hot keys.

    Hot keys are detected using :func:`sample_for_skew` on ``facts``. If those are expensive to compute
    twice, pass a ``probe`` sampled from a cheaper source. It affects partitioning, never the result.
    """
    join_keys = list(join_keys)
    num_salts_col, salt_col = (
        unique_column_name(name, facts, lookup_df) for name in ("slices", "salt")
    )
    hot_keys_df = broadcast(
        _find_hot_keys(
            sample_for_skew(facts) if probe is None else probe, join_keys, num_salts_col
        )
    )
    num_salts = coalesce(num_salts_col, lit(1))
    row_hash = xxhash64(*_hashable_columns(facts))
    # Null keys never match, so their rows can go to any partition.
    has_null_key = array_contains(array(*(isnull(key) for key in join_keys)), True)
    salted_df = facts.join(hot_keys_df, join_keys, "left").withColumn(
        salt_col, when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts))
    )
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop(num_salts_col)
        .join(replicated_df.drop(num_salts_col), [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def _find_hot_keys(probe: DataFrame, join_keys: list[str], into: str) -> DataFrame:
    """Return the salt count for each hot key, collected eagerly because both join sides must agree."""
    num_salts = ceil(col("count") / (_SAMPLE_FRACTION * ROWS_PER_SLICE))
    max_salts = 4 * get_shuffle_partitions(probe.sparkSession)
    key_counts_df = (
        probe.groupBy(*join_keys).count().where(num_salts > 1).orderBy(desc("count"))
    )
    hot_keys_df = key_counts_df.limit(MAX_HOT_KEYS).select(
        *join_keys, least(num_salts, lit(max_salts)).alias(into)
    )
    return create_local_df(
        probe.sparkSession, hot_keys_df.collect(), hot_keys_df.schema.toDDL()
    )


def _hashable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns except those containing maps or variants, which Spark cannot hash."""
    return [
        column(name)
        for name, dtype in rows.dtypes
        if not re.search("map<|variant", dtype)
    ]
