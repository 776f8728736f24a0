"""Dense layer weights, stored as rows of ``tensor``, ``row_no`` and ``vec``."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from clickrank.operators.embeddings import uniform_vector
from clickrank.plans import batches
from clickrank.plans.frames import create_local_df


class UnknownModelError(LookupError):
    """Raised when no fully written model exists for a name and version."""


class TensorSpec(NamedTuple):
    """A tensor's shape and the bound for its uniform initialisation."""

    rows: int
    columns: int
    bound: float


def init_tensors(
    spark: SparkSession, specs: Mapping[str, TensorSpec], seed: int
) -> DataFrame:
    """Initialise dense tensors with seeded uniform random values."""
    specs_df = create_local_df(
        spark,
        ((name, *spec) for name, spec in specs.items()),
        "tensor string, rows int, columns int, bound double",
    )
    rows_df = specs_df.withColumn("row_no", explode(sequence(lit(0), col("rows") - 1)))
    vec = uniform_vector(
        col("columns"), col("bound"), seed, col("tensor"), col("row_no")
    )
    return rows_df.select("tensor", "row_no", vec.alias("vec"))


def collect_tensors(
    weights_df: DataFrame, names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Collect the named dense tensors to the driver as NumPy matrices.

    Their size depends on the model width, not on the data volume.
    """
    arrow_table = (
        weights_df.filter(col("tensor").isin(*names)).toArrow().sort_by("row_no")
    )
    tensors = {}
    for name in names:
        vectors = arrow_table.filter(pc.field("tensor") == name)["vec"]
        if len(vectors):
            tensors[name] = batches.to_matrix(vectors, len(vectors[0])).astype(
                np.float64
            )
    if tensors and (missing := set(names) - set(tensors)):
        raise ValueError(f"the model lacks the tensors {sorted(missing)}")
    return tensors


def to_keyed_rows(weights_df: DataFrame) -> DataFrame:
    """Cast ``row_no`` to a string ``row_key``, matching the key format of id embeddings."""
    return weights_df.select(
        "tensor", col("row_no").cast("string").alias("row_key"), "vec"
    )


def to_numbered_rows(params_df: DataFrame) -> DataFrame:
    """Cast ``row_key`` back to an integer ``row_no``, reversing :func:`to_keyed_rows`."""
    return params_df.select(
        "tensor", col("row_key").try_cast("int").alias("row_no"), "vec"
    )
