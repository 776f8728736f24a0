"""Initialise embedding tables and compute cosine similarity between embeddings."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    isnotnull,
    lit,
    sequence,
    size,
    transform,
)

from clickrank.functions import draws
from clickrank.plans.vector_table import (
    LocalVectors,
    VectorTable,
    pair_cosine_scores,
    scoped_key,
)

# Limit the precision so that values stay within the bound after casting to float32.
_SINGLE_PRECISION_BITS = 22
_PAIRS_PER_CALL = 2**18


def xavier_bound(num_rows: int, num_cols: int) -> float:
    """Return the Xavier-uniform initialisation bound for a matrix of the given shape."""
    return math.sqrt(6 / (num_rows + num_cols))


def uniform_vector(
    width: Column | int, bound: Column | float, *keys: draws.Key
) -> Column:
    """Generate ``width`` uniform values between ``-bound`` and ``bound``, seeded only by ``keys``."""

    def sample_element(position: Column) -> Column:
        sample = draws.uniform(*keys, position, bits=_SINGLE_PRECISION_BITS)
        return ((2 * sample - 1) * bound).cast("float")

    return transform(sequence(lit(1), lit(width)), sample_element)


def word_embeddings(
    spark: SparkSession, vocab_size: int, width: int, seed: int
) -> DataFrame:
    """Initialise a Xavier-uniform ``vec`` for each ``token_id``, including the padding id."""
    bound = xavier_bound(vocab_size, width)
    return spark.range(vocab_size).select(
        col("id").cast("int").alias("token_id"),
        lit(bound).alias("bound"),
        uniform_vector(width, bound, seed, col("id")).alias("vec"),
    )


def id_embeddings(dictionaries_df: DataFrame, width: int, seed: int) -> DataFrame:
    """Add a standard normal ``vec`` to each dictionary row, seeded by its ``kind`` and ``idx``."""
    row_seed = draws.hash_keys(seed, col("kind"), col("idx"))
    vec = transform(
        array_repeat(row_seed, width),
        lambda key, pos: draws.normal(key, pos).cast("float"),
    )
    # Repartition first: the embeddings are much larger than the dictionary and need more tasks.
    num_partitions = dictionaries_df.sparkSession.sparkContext.defaultParallelism
    return dictionaries_df.repartition(num_partitions, "kind", "idx").withColumn(
        "vec", vec
    )


def build_id_vector_table(id_vectors_df: DataFrame, width: int) -> VectorTable:
    """Build a lookup table of user and item embeddings, keyed by ``kind`` and ``owner_id``."""
    key = scoped_key(col("kind"), col("owner_id"))
    return VectorTable(id_vectors_df.withColumn("key", key), width)


def add_cosine_scores(pairs_df: DataFrame, id_vectors_df: DataFrame) -> DataFrame:
    """Add the user-item cosine similarity as ``score``, dropping pairs with a missing embedding."""

    def score_batch(batch: pa.RecordBatch, vectors: LocalVectors) -> list[pa.Array]:
        users = vectors.in_use(vectors.find(batch["user_id"], "user"))
        items = vectors.in_use(vectors.find(batch["item_id"], "item"))
        return [pair_cosine_scores(*users, *items)]

    [(width,)] = id_vectors_df.select(size("vec")).take(1) or [(1,)]
    lookup_keys = array(
        *(scoped_key(lit(kind), col(f"{kind}_id")) for kind in ("user", "item"))
    )
    scored_df = build_id_vector_table(id_vectors_df, width).apply(
        pairs_df,
        lookup_keys,
        score_batch,
        pairs_df.columns,
        "score double",
        _PAIRS_PER_CALL,
        near="user_id",
    )
    return scored_df.filter(isnotnull("score"))
