"""Utilities for combining DataFrames and running actions."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import product
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, bit_xor, coalesce, col, lit, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.sources import folders

T = TypeVar("T")

# An input below this size may have too few row groups to use all cores.
_SMALL_INPUT_BYTES = 256 * 2**20
_SMALL_INPUT_FILES = 64
_MIN_BYTES_PER_TASK = 64 * 2**10


def union(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def fill_null_arrays(df: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Replace null arrays with empty ones; Spark converts a run of nulls to Arrow in quadratic time."""
    array_cols = (name for name, dtype in df.dtypes if dtype.startswith("array"))
    empty_array = when(lit(condition), array())
    return df.withColumns(
        {name: coalesce(column(name), empty_array) for name in array_cols}
    )


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(base_name: str, *tables: DataFrame) -> str:
    """Return a temporary column name that none of the tables uses."""
    existing_names = {name.lower() for df in tables for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame that is embedded in the query plan and needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, spark_schema), spark_schema)


def to_arrow_table(rows: Iterable[Sequence], spark_schema: StructType) -> pa.Table:
    """Convert a small number of rows to an Arrow table matching the given Spark schema."""
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_label_combinations(
    spark: SparkSession, **columns: Iterable[str]
) -> DataFrame:
    """Return the Cartesian product of a few labels. Union it in to keep a report's empty groups."""
    schema = ", ".join(f"{name} string" for name in columns)
    return create_local_df(spark, product(*columns.values()), schema)


def content_digest(df: DataFrame) -> int:
    """Compute a 64-bit fingerprint of distinct rows, independent of order and partitioning."""
    [(digest,)] = df.agg(bit_xor(xxhash64(*df.columns))).collect()
    return digest or 0


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or its default parallelism if that is larger."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that the session has not already set."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across the cores, by ``keys`` if given, when the input is a few small files.

    Use this for work that costs much more than its input size suggests, which Spark would run in one
    or two tasks. A large input already has enough partitions and is not shuffled.
    """
    spark = df.sparkSession
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) <= _SMALL_INPUT_FILES:
        return df
    input_bytes = sum(folders.file_bytes(spark, uri) for uri in files)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, input_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and input_bytes < _SMALL_INPUT_BYTES
        else df
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], max_workers: int = 8
) -> list[T]:
    """Run independent actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


class OnceCache:
    """A thread-safe cache. The first thread to request a key computes it while the others wait."""

    def __init__(self) -> None:
        self._locks: dict[Hashable, Lock] = {}
        self._results: dict[Hashable, object] = {}

    def get(self, key: Hashable, compute: Callable[[], T]) -> T:
        """Return the cached result for ``key``, calling ``compute`` on a cache miss."""
        with self._locks.setdefault(key, Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]
