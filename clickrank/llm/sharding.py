"""Shard balancing with longest-processing-time scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned to the least loaded shard in descending order of
size. The maximum and minimum shard loads then differ by at most the size of the largest group.

Equal-sized groups are interchangeable, so the heap operates on a histogram of sizes and produces
the same loads as scheduling each group individually. The groups themselves stay distributed. A
total size of ``n`` allows fewer than ``sqrt(2 n)`` distinct sizes, processed in bounded batches.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    desc,
    get,
    greatest,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from clickrank.plans.frames import column, create_local_df, unique_column_name
from clickrank.plans.lineage import new_temp_dir, materialize_parquet
from clickrank.plans.lookup import Lookup, salted_join
from clickrank.plans.numbering import number_rows
from clickrank.sources import folders

_SIZES_PER_BATCH = 50_000
_PLAN_SCHEMA = "size long, ends array<bigint>, shards array<int>"


def schedule_groups(
    rows: DataFrame, num_shards: int, group_col: str, size_col: str
) -> DataFrame:
    """Add or replace a zero-based ``shard`` column, assigning one shard per ``group_col`` value.

    Null keys form their own group, and a null or negative size counts as zero. Ties in load go to
    the lowest shard number, and the result is independent of the input partitioning.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    key_col = unique_column_name("group", rows)
    keyed = rows.withColumn(key_col, struct(column(group_col).alias("value")))
    size = F.sum(greatest(column(size_col).cast("long"), lit(0))).alias("size")
    groups = materialize_parquet(keyed.groupBy(key_col).agg(size), "shard-groups")
    ranked = number_rows(
        groups.withColumn("descending", -col("size")), ["descending", key_col], "rank"
    )
    shard_idx = F.size(F.filter("ends", lambda end: end <= col("rank")))
    with_plan = Lookup(_build_shard_plan(groups, num_shards), ["size"]).join(
        ranked, "inner"
    )
    assignments = with_plan.select(key_col, get("shards", shard_idx).alias("shard"))
    return salted_join(keyed.drop("shard"), assignments, [key_col], "inner").drop(
        key_col
    )


def assign_shards(
    docs: DataFrame, num_shards: int, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return a shard manifest with each row's id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Identical texts get adjacent slots in the same shard. The size is the text's UTF-8 byte length
    plus one, and null text is treated as empty. Slots are contiguous from 0 within each shard;
    duplicate rows and rows with a null id each get their own. Some shards are empty if there are
    fewer groups than shards. The text itself is never shuffled.
    """
    content = coalesce(column(text_col).cast("binary"), lit(b""))
    metadata_cols = _content_size(content), crc32(content), _content_digest(content)
    metadata = docs.select(column(id_col), *metadata_cols).toDF(
        "id", "size", "text_crc32", "digest"
    )
    sharded = schedule_groups(
        materialize_parquet(metadata, "shard-rows"), num_shards, "digest", "size"
    )
    numbered = number_rows(
        materialize_parquet(sharded, "shard-places"), ["shard", "digest", "id"], "place"
    )
    shard_offsets = numbered.groupBy("shard").agg(F.min("place").alias("first"))
    slot = (col("place") - col("first")).alias("slot")
    with_offsets = Lookup(shard_offsets, ["shard"]).join(numbered, "inner")
    return with_offsets.select(
        col("id").alias(id_col), "size", "text_crc32", "shard", slot
    )


def write_shards(
    docs: DataFrame, folder: str, num_shards: int, *, text_col: str = "text"
) -> None:
    """Write a new Parquet table partitioned by ``shard``, assigned as in :func:`assign_shards`."""
    content = coalesce(column(text_col).cast("binary"), lit(b""))
    digest_col = unique_column_name("digest", docs)
    size_col = unique_column_name("size", docs)
    with_metadata = docs.withColumns(
        {digest_col: _content_digest(content), size_col: _content_size(content)}
    )
    sharded = schedule_groups(with_metadata, num_shards, digest_col, size_col).drop(
        digest_col, size_col
    )
    sharded.write.partitionBy("shard").parquet(folder)


def assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Counter:
    """Assign equal-sized groups to a heap of (load, shard) and return the group count per shard.

    Shards within one group of the minimum load are filled round-robin until they reach the next
    shard's load, so those rounds are applied in a single step. The heap is updated in place.
    """
    if size == 0:
        return Counter({heap[0][1]: num_groups})
    counts: Counter = Counter()
    while num_groups:
        least_loaded = [heapq.heappop(heap)]
        threshold = (least_loaded[0][0] + size, least_loaded[0][1])
        while heap and len(least_loaded) < num_groups and heap[0] < threshold:
            least_loaded.append(heapq.heappop(heap))
        rounds = num_groups // len(least_loaded)
        if heap:
            rounds = min(rounds, max((heap[0][0] - least_loaded[-1][0]) // size, 1))
        for load, shard in least_loaded:
            heapq.heappush(heap, (load + rounds * size, shard))
            counts[shard] += rounds
        num_groups -= rounds * len(least_loaded)
    return counts


def _build_shard_plan(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return the assigned ``shards`` and their exclusive global end ranks for each group size."""
    spark = groups.sparkSession
    histogram = groups.groupBy("size").count().orderBy(desc("size"))
    entries = _iter_plan_entries(
        histogram.toLocalIterator(prefetchPartitions=True), num_shards
    )
    plan_dir = new_temp_dir(spark, "shard-plan")
    batch_paths = []
    while batch := list(islice(entries, _SIZES_PER_BATCH)):
        batch_paths.append(folders.join(plan_dir, len(batch_paths)))
        create_local_df(spark, batch, _PLAN_SCHEMA).write.parquet(batch_paths[-1])
    return folders.read_table(spark, _PLAN_SCHEMA, *batch_paths)


def _iter_plan_entries(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[tuple]:
    heap, rank_offset = [(0, shard) for shard in range(num_shards)], 0
    for size, num_groups in histogram:
        counts = assign_to_least_loaded(heap, size, num_groups)
        yield size, [rank_offset + end for end in accumulate(counts.values())], list(
            counts
        )
        rank_offset += num_groups


def _content_size(content: Column) -> Column:
    return length(content).cast("long") + 1


def _content_digest(content: Column) -> Column:
    return unhex(sha2(content, 256))
