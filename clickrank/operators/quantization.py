"""Symmetric 8-bit quantisation of vector tables, with one scale per tensor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, rint, transform, when, zip_with

from clickrank.functions.arrays import max_abs
from clickrank.plans.lookup import Lookup

MAX_QUANTIZED_VALUE = 127


def fit_scales(vectors: DataFrame, tensor_col: str) -> DataFrame:
    """Compute the ``scale`` that maps each tensor's maximum absolute value to 127."""
    max_magnitude = F.max(max_abs(col("vec")))
    scale = when(max_magnitude > 0, max_magnitude / MAX_QUANTIZED_VALUE).otherwise(1.0)
    return vectors.groupBy(tensor_col).agg(scale.alias("scale"))


def quantize(vectors: DataFrame, scales: Lookup) -> DataFrame:
    """Quantise ``vec`` to ``codes``, rounding half to even; add ``scale`` and row ``max_error``."""
    scale = col("scale")
    codes = transform("vec", lambda value: rint(value / scale).cast("tinyint"))
    errors = zip_with("vec", "codes", lambda value, code: F.abs(value - code * scale))
    quantized = scales.join(vectors, "inner").withColumn("codes", codes)
    return quantized.withColumn("max_error", array_max(errors))


def dequantize() -> Column:
    """Reconstruct the approximate vector from a row's ``codes`` and ``scale``."""
    return transform("codes", lambda code: code * col("scale"))
