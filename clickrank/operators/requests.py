"""Validate and pad the ``candidate_tokens`` and ``history_tokens`` of scoring requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    array_remove,
    col,
    concat,
    exists,
    flatten,
    least,
    lit,
    size,
    transform,
    when,
)

from clickrank.functions.arrays import pad, pad_history, pad_title
from clickrank.shape import PAD_ID, TITLE_LEN, SampleShape

STATUS_OK = "ok"
TOKEN_COLUMNS = ("candidate_tokens", "history_tokens")
# Vocabulary size of the deployed models, used as the default when a job does not specify one.
SERVED_VOCAB_SIZE = 16_000


def with_validation_status(
    requests: DataFrame, vocab_size: int, title_len: int = TITLE_LEN
) -> DataFrame:
    """Add a ``status`` column with :data:`STATUS_OK` or the request's first validation failure."""
    candidate, history = map(col, TOKEN_COLUMNS)
    tokens = concat(candidate, flatten(history))
    # For an absent value, array_contains returns null exactly when the array is or contains null.
    has_null = array_contains(array_remove(tokens, PAD_ID), PAD_ID).isNull()
    titles = concat(array(candidate), history)

    def has_unknown_token(title: Column) -> Column:
        truncated = F.slice(title, 1, title_len)
        return (array_min(truncated) < 0) | (array_max(truncated) >= vocab_size)

    # This check supports codegen and lets most requests skip the slower per-title check.
    any_out_of_range = (array_min(tokens) < 0) | (array_max(tokens) >= vocab_size)
    return requests.withColumn(
        "status",
        when(has_null, "missing")
        .when(
            (size(history) == 0) | exists(titles, lambda title: size(title) == 0),
            "empty",
        )
        .when(exists(history, lambda title: size(title) != size(history[0])), "ragged")
        .when(any_out_of_range & exists(titles, has_unknown_token), "unknown_token")
        .otherwise(STATUS_OK),
    )


def build_model_inputs(
    requests: DataFrame, shape: SampleShape = SampleShape()
) -> DataFrame:
    """Convert valid requests to padded ``cand`` and ``hist``, with each title's unpadded length."""
    candidate, history = map(col, TOKEN_COLUMNS)

    def count_tokens(title: Column) -> Column:
        return least(size(array_remove(title, PAD_ID)), lit(shape.title_len))

    truncated_history = F.slice(history, 1, shape.hist_slots)
    history_cols = {
        "hist": transform(truncated_history, lambda title: pad_title(title, shape)),
        "hist_lens": transform(truncated_history, count_tokens),
    }
    return requests.withColumns(history_cols).select(
        "request_id",
        pad_title(candidate, shape).alias("cand"),
        pad_history(col("hist"), shape).alias("hist"),
        count_tokens(candidate).alias("cand_len"),
        pad(col("hist_lens"), shape.hist_slots, lit(0)).alias("hist_lens"),
    )
