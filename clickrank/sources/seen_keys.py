"""An exact, append-only set of integer keys, optimised for small membership lookups.

Each increment hashes its keys into a number of buckets proportional to its key count. A bucket is
stored as one row, with a Bloom filter and the keys in separate columns. A lookup prunes in three
stages: it selects the increments whose min/max range covers the key, reads only the Bloom filter of
the key's bucket, and reads that bucket's keys only on a possible match. New keys that increase over
time therefore need almost no I/O, and other new keys read at most two bytes per stored key.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitmap_construct_agg,
    col,
    collect_list,
    conv,
    count,
    explode,
    getbit,
    lit,
    pmod,
    posexplode,
    shiftright,
    substring,
    when,
    xxhash64,
)

from clickrank.plans.lineage import ScratchSpace
from clickrank.plans.lookup import prune_by_keys
from clickrank.sources import folders
from clickrank.sources.increments import COMPACTION_THRESHOLD, AppendTable, Increment

# Spark's bitmap size. With 16 bits per key and 6 hashes, the false positive rate is about 0.1%.
_BLOOM_FILTER_BITS = 2**15
KEYS_PER_BUCKET = _BLOOM_FILTER_BITS // 16
_NUM_HASHES = 6
_BUCKETS_PER_FILE = 2**11
_BUCKET_SCHEMA = "bucket bigint, filter binary, keys array<bigint>"


class SeenKeys(AppendTable):
    """An append-only table with a single ``key`` column. Null keys are never stored."""

    def __init__(
        self, spark: SparkSession, path: str, compact_after: int = COMPACTION_THRESHOLD
    ) -> None:
        super().__init__(spark, path, "key bigint", compact_after)

    def among(
        self, keys: DataFrame, scratch: ScratchSpace, upto: int | None = None
    ) -> DataFrame:
        """Return the distinct ``keys`` already stored, optionally as of increment ``upto``.

        The result is materialised in ``scratch``.
        """
        increments = [
            increment for increment in self._live(upto) if increment.facts["buckets"]
        ]
        if not increments:
            return keys.limit(0)
        candidates = scratch.write("suspects", self._suspects(keys, increments))
        buckets = prune_by_keys(self._buckets(increments), candidates, "bucket")
        candidate_buckets = buckets.join(candidates, "bucket", "left_semi")
        matches = candidate_buckets.select(explode("keys").alias("key")).join(
            candidates, "key", "left_semi"
        )
        return scratch.write("held", matches.distinct())

    def _suspects(self, keys: DataFrame, increments: list[Increment]) -> DataFrame:
        """Pair each ``key`` with every ``bucket`` whose Bloom filter reports a possible match."""

        def bucket_if_in_range(increment: Increment) -> Column:
            in_range = col("key").between(
                increment.facts["least"], increment.facts["greatest"]
            )
            return when(
                in_range, _bucket_id(increment.number, increment.facts["buckets"])
            )

        def is_bit_set(bit: Column) -> Column:
            byte = substring("filter", shiftright(bit, 3).cast("int") + 1, 1)
            return (
                getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        lookups = keys.withColumn(
            "bucket",
            explode(array_compact(array(*map(bucket_if_in_range, increments)))),
        )
        bloom_filters = prune_by_keys(
            self._buckets(increments), lookups, "bucket"
        ).drop("keys")
        might_contain = reduce(and_, map(is_bit_set, _bloom_bit_positions()))
        return (
            lookups.join(bloom_filters, "bucket").filter(might_contain).drop("filter")
        )

    def _write(self, rows: DataFrame, number: int) -> dict:
        keys = rows.dropna()
        num_keys, min_key, max_key = keys.agg(
            count("*"), F.min("key"), F.max("key")
        ).first()
        num_buckets = math.ceil(num_keys / KEYS_PER_BUCKET)
        bucketed = keys.withColumn("bucket", _bucket_id(number, max(num_buckets, 1)))
        # Each file holds a sorted, contiguous bucket range so selective scans can skip the rest.
        file_id = (col("bucket") % 2**32 / _BUCKETS_PER_FILE).cast("int")
        num_files = math.ceil(max(num_buckets, 1) / _BUCKETS_PER_FILE)
        probes = posexplode(array(*_bloom_bit_positions())).alias("probe", "bit")
        bits = (
            bucketed.withColumn("file", file_id)
            .repartitionById(num_files, "file")
            .select("*", probes)
        )
        buckets = bits.groupBy("file", "bucket").agg(
            bitmap_construct_agg("bit").alias("filter"),
            collect_list(when(col("probe") == 0, col("key"))).alias("keys"),
        )
        folders.write_table(
            buckets.drop("file").sortWithinPartitions("bucket"), self._folder(number)
        )
        return {"buckets": num_buckets, "least": min_key, "greatest": max_key}

    def _read(self, increments: list[Increment]) -> DataFrame:
        return self._buckets(increments).select(explode("keys").alias("key"))

    def _buckets(self, increments: list[Increment]) -> DataFrame:
        paths = (self._folder(increment.number) for increment in increments)
        return folders.read_table(self.spark, _BUCKET_SCHEMA, *paths)


def _bucket_id(increment_no: int, buckets: int) -> Column:
    """Return the key's hash bucket ID, which is unique across increments."""
    return pmod(xxhash64("key"), lit(buckets)) + (increment_no << 32)


def _bloom_bit_positions() -> list[Column]:
    return [
        pmod(xxhash64("key", lit(salt)), lit(_BLOOM_FILTER_BITS))
        for salt in range(_NUM_HASHES)
    ]
