"""Deterministic per-epoch shuffling and batching of training rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, posexplode

from clickrank.functions.draws import hash_keys
from clickrank.plans.numbering import number_by_hash


def assign_batches(
    df: DataFrame,
    key_cols: Sequence[str],
    epochs: Iterable[int],
    shards: int,
    batch_size: int,
    seed: int,
) -> DataFrame:
    """Assign each row a shuffled position (``place``), ``shard`` and ``batch_no`` per ``epoch``.

    Rows are assigned to shards round-robin. No row is dropped or duplicated, so only the last batch
    of a shard may be partial. ``key_cols`` must uniquely identify a row.
    """
    if min(shards, batch_size) < 1:
        raise ValueError("shards and batch_size must be positive")
    epochs = list(epochs)
    epoch_df = df.select("*", posexplode(lit(epochs)).alias("pass_no", "epoch"))
    hashed_df = epoch_df.withColumn(
        "draw", hash_keys(seed, col("epoch"), *map(col, key_cols))
    )
    return number_by_hash(
        hashed_df, ["draw", *key_cols], "place", "pass_no", len(epochs)
    ).select(
        "epoch",
        *df.columns,
        "place",
        (col("place") % shards).cast("int").alias("shard"),
        expr(f"place div {shards * batch_size}").alias("batch_no"),
    )
