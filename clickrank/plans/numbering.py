"""Assign consecutive row numbers without sorting a whole table in one task.

Rows are split into ordered partitions and ranked within each. Only the partition sizes are
collected, to compute each partition's starting offset.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from clickrank.plans.frames import get_shuffle_partitions
from clickrank.plans.lineage import checkpoint_table

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
ROW_INDEX_BITS = 33


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return monotonically_increasing_id() % 2**ROW_INDEX_BITS


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str, within: str | None = None
) -> DataFrame:
    """Number rows from 0 by the ``order`` columns, which must have no ties.

    ``within`` names a low-cardinality column, such as a split; each group is numbered separately.
    """
    sort_cols = [within, *order] if within else order
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    # Range boundaries come from a sample, so checkpoint the partitions before counting their rows.
    ranked_df = checkpoint_table(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_rank": row_index_in_partition()}
        )
    )
    return _shift(ranked_df, output_col, col(within) if within else lit(""))


def number_by_hash(
    df: DataFrame, order: Sequence[str], output_col: str, within: str, num_groups: int
) -> DataFrame:
    """Number rows like :func:`number_rows` when the first ``order`` column is a 64-bit hash.

    The hash's top bits give balanced partitions, so no sampling or checkpoint is needed. ``within``
    names a column of integers in ``range(num_groups)``.
    """
    partitions_per_group = math.ceil(
        get_shuffle_partitions(df.sparkSession) / num_groups
    )
    top_bits = shiftright(order[0], 32) + 2**31
    partition_id = col(within) * partitions_per_group + shiftright(
        top_bits * partitions_per_group, 32
    )
    assigned_df = df.withColumn("_slice", partition_id.cast("int"))
    sorted_df = assigned_df.repartitionById(
        num_groups * partitions_per_group, "_slice"
    ).sortWithinPartitions(*order)
    partition_sizes = dict(assigned_df.groupBy("_slice").count().collect())
    offsets = []
    for first_partition in range(
        0, num_groups * partitions_per_group, partitions_per_group
    ):
        offsets += accumulate(
            (
                partition_sizes.get(first_partition + i, 0)
                for i in range(partitions_per_group - 1)
            ),
            initial=0,
        )
    return sorted_df.withColumn(
        output_col, _slice_offset(offsets) + row_index_in_partition()
    ).drop("_slice")


def _slice_offset(offsets: list[int]) -> Column:
    return get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_slice")


def _shift(ranked_df: DataFrame, output_col: str, group_col: Column) -> DataFrame:
    """Offset each rank by the row count of earlier partitions, minus that of earlier groups."""
    partition_sizes: Counter = Counter()
    group_sizes: Counter = Counter()
    for partition_id, group_value, size in (
        ranked_df.groupBy("_slice", group_col).count().collect()
    ):
        partition_sizes[partition_id] += size
        group_sizes[group_value] += size
    offsets = [
        0,
        *accumulate(partition_sizes[i] for i in range(max(partition_sizes, default=0))),
    ]
    row_number = _slice_offset(offsets) + col("_rank")
    for group_value, size in group_sizes.items():
        row_number -= when(group_col > group_value, size).otherwise(0)
    return ranked_df.withColumn(output_col, row_number).drop("_slice", "_rank")
