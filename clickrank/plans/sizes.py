"""Measure a table's size to decide whether it can be broadcast."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_LIMIT_KEY = "spark.clickrank.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

_SLOT_BYTES = 8


@dataclass(frozen=True)
class TableSize:
    """A table's row count and in-memory size in bytes."""

    rows: int
    bytes: int


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or a negative value if broadcasts are disabled."""
    if configured := spark.conf.get(BROADCAST_LIMIT_KEY, None):
        return int(configured)
    is_disabled = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return -1 if is_disabled else DEFAULT_BROADCAST_BYTES


def measure_table_size(df: DataFrame) -> TableSize:
    """Sum the sizes of a table's values, since file sizes and plan estimates can be far too low."""
    row_bytes = (
        sum(_estimate_bytes(col(field.name), field.dataType) for field in df.schema)
        + _SLOT_BYTES
    )
    [(row_count, total_bytes)] = df.agg(count("*"), F.sum(row_bytes)).collect()
    return TableSize(row_count, total_bytes or 0)


def _estimate_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(dtype, StructType):
        payload_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif not isinstance(dtype, ArrayType):
        return lit(_SLOT_BYTES)
    elif isinstance(
        dtype.elementType, StringType | BinaryType | StructType | ArrayType
    ):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda acc, element: acc + _estimate_bytes(element, dtype.elementType),
        )
    else:
        payload_bytes = array_size(value) * _SLOT_BYTES
    return coalesce(payload_bytes, lit(0)) + 2 * _SLOT_BYTES
