"""Apply NumPy kernels to text columns in size-bounded chunks."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.plans.frames import column, unique_column_name

# Small enough for a kernel's working arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18

Kernel = Callable[..., Sequence[pa.Array | np.ndarray | list]]


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def text_digest(col_name: str) -> Column:
    """Return the SHA-256 digest of the sanitized text, for use as a fixed-size join key."""
    return unhex(sha2(sanitize_text(col_name), 256))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its class, which executors may not have installed."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def chunks(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes or list elements, never splitting a row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy() + 1
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(values)])
    )


def apply_kernel(
    df: DataFrame,
    kernel: Kernel,
    output_ddl: str,
    *inputs: Column,
    chunk: int = CHUNK_BYTES
) -> DataFrame:
    """Add or replace the columns in ``output_ddl`` with the kernel's output, without a shuffle.

    ``kernel`` receives one Arrow array per input, split into :func:`chunks` based on the first
    input, and returns the values of each output field. Other columns never leave the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def run_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk_slice in chunks(columns[0], chunk):
                results = kernel(*(values[chunk_slice] for values in columns))
                arrays = [
                    pa.array(r, field.type)
                    for r, field in zip(results, arrow_fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not rerun the UDF for each filter on its output.
    kernel_udf = arrow_udf(run_kernel, schema).asNondeterministic()
    tmp_col = unique_column_name("result", df)
    result_df = df.withColumn(tmp_col, kernel_udf(*inputs))
    return result_df.withColumns(
        {name: col(tmp_col)[name] for name in schema.names}
    ).drop(tmp_col)
