"""Padding, truncation and vector arithmetic for array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    greatest,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from clickrank.shape import PAD_ID, SampleShape

# Added to each L2 norm in a cosine similarity, so that a zero vector scores 0.
NORM_EPSILON = 1e-8


def pad(values: Column, length: int, fill_value: Column) -> Column:
    """Truncate or right-pad an array to ``length`` elements. Null is treated as empty."""
    padded = concat(coalesce(values, array()), array_repeat(fill_value, length))
    return when(size(values) == length, values).otherwise(F.slice(padded, 1, length))


def pad_title(token_ids: Column, shape: SampleShape) -> Column:
    """Truncate or pad a title's token ids to ``shape.title_len``."""
    return pad(token_ids, shape.title_len, lit(PAD_ID))


def pad_history(titles: Column, shape: SampleShape) -> Column:
    """Truncate or pad an array of padded titles to ``shape.hist_slots``, using all-PAD titles."""
    return pad(titles, shape.hist_slots, array_repeat(lit(PAD_ID), shape.title_len))


def last(values: Column, length: int) -> Column:
    """Return the last ``length`` elements, or the whole array if it is shorter."""
    return F.slice(values, greatest(size(values) - length + 1, lit(1)), length)


def collect_in_order(order_col: str, *fields: str, where: Column) -> Column:
    """Collect exploded rows matching ``where`` into an array of structs sorted by ``order_col``."""
    return sort_array(collect_list(when(where, struct(order_col, *fields))))


def total(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array, accumulating in the given SQL type."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def position_weighted_sum(values: Column) -> Column:
    """Compute an order-sensitive checksum: the sum of each value times its 1-based position."""
    return total(
        transform(values, lambda value, index: value.cast("long") * (index + 1))
    )


def l2_normalize(vector: Column) -> Column:
    """Divide a vector by its L2 norm plus :data:`NORM_EPSILON`.

    The dot product of two normalized vectors is their cosine similarity.
    """
    squared_norm = aggregate(
        vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    norms = array_repeat(sqrt(squared_norm) + NORM_EPSILON, size(vector))
    return zip_with(vector, norms, lambda value, norm: value / norm)


def max_abs(vector: Column) -> Column:
    """Return the maximum absolute value in a vector."""
    return greatest(array_max(vector), -array_min(vector)).cast("double")
