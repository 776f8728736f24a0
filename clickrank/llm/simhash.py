"""Near-duplicate detection by SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``radius`` share a variant within half the radius (rounded
up) of both. Each distinct fingerprint is exploded into that Hamming ball of variants, and shuffling
by variant co-locates all similar pairs. Each variant receives at most one ball of fingerprints (65
for a radius of 2), regardless of how many duplicates the corpus contains.
"""

import string
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    from_json,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from clickrank.llm.components import connected_components
from clickrank.llm.hashing import xxh64
from clickrank.llm.kernels import apply_kernel, sanitize_text
from clickrank.llm.texts import WHITESPACE_TO_SPACE, WordSpans, count_set_bits
from clickrank.plans.frames import column, get_shuffle_partitions, unique_column_name
from clickrank.plans.lineage import materialize_parquet
from clickrank.plans.lookup import Lookup, salted_join

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2

_LOWER_CASE_TABLE = WHITESPACE_TO_SPACE.translate(
    bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
)


def with_fingerprints(
    docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, text_col: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bitwise majority of a text's XXH64 shingle hashes.

    ASCII letters are lowercased, and a shingle's words are joined by spaces. Every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words is a single shingle, and a null
    or blank text has fingerprint zero.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return apply_kernel(docs, kernel, "fingerprint long", sanitize_text(text_col))


def near_duplicate_components(
    docs: DataFrame,
    *,
    radius: int = HAMMING_RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its component).

    Fingerprints are connected when they differ in at most ``radius`` bits. Null and blank texts are
    connected through their zero fingerprint. Duplicate input rows are preserved. Rows with a null
    id are connected like any other, and ``component_id`` is null if all ids in the component are.
    All other columns are dropped.
    """
    hashed = with_fingerprints(docs, shingle_words=shingle_words, text_col=text_col)
    fingerprints = materialize_parquet(
        hashed.select(column(id_col).alias("id"), "fingerprint"), "fingerprints"
    )
    min_ids = fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = connected_components(link_similar_fingerprints(fingerprints, radius)).toDF(
        "fingerprint", "root"
    )
    component_ids = (
        roots.join(min_ids, "fingerprint")
        .groupBy("root")
        .agg(F.min("first_id").alias("name"))
    )
    labels = min_ids.join(
        salted_join(roots, component_ids, ["root"]), "fingerprint", "left"
    ).select("fingerprint", coalesce("name", "first_id").alias("component_id"))
    labelled = salted_join(fingerprints, labels, ["fingerprint"])
    return labelled.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    radius: int = HAMMING_RADIUS,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Null ids sort last. Rows that share an id are each matched on their own text, with ties broken
    by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = unique_column_name("row", docs)
    doc_id = column(id_col)
    id_is_null = doc_id.isNull().alias("unnamed")
    text_hash = xxhash64(sanitize_text(text_col)).alias("text")
    keyed = docs.withColumn(key_col, struct(id_is_null, doc_id.alias("id"), text_hash))
    components = near_duplicate_components(
        keyed,
        radius=radius,
        shingle_words=shingle_words,
        id_col=key_col,
        text_col=text_col,
    )
    key_stats = components.groupBy(key_col).agg(
        bool_or(col(key_col) == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    duplicates = materialize_parquet(
        key_stats.filter("NOT stays OR rows > 1"), "duplicate-rows"
    )
    deduped = Lookup(duplicates.select(key_col), [key_col]).join(keyed, "left_anti")
    tied_keys = duplicates.filter("stays")
    if not tied_keys.isEmpty():
        tied_rows = Lookup(tied_keys.select(key_col), [key_col]).join(
            keyed, "left_semi"
        )
        deduped = deduped.union(tied_rows.dropDuplicates([key_col]))
    return deduped.drop(key_col)


def link_similar_fingerprints(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return distinct ``(high, low)`` edges connecting all fingerprints within ``radius`` bits.

    A fingerprint within ``radius // 2`` of a variant is within ``radius`` of every fingerprint that
    shares the variant. The smallest such fingerprint is the hub and is linked to the others, which
    connects them without enumerating all pairs.
    """
    if not 0 <= radius <= 6:
        raise ValueError(f"the radius must be from 0 to 6 bits, not {radius}")
    fingerprint = col("fingerprint")
    hub = col("hub")
    # Set the partition count explicitly, since Spark would size partitions before the explode.
    # Partition by a hash: a repartition by the fingerprint itself would be dropped as redundant.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct = (
        fingerprints.select(fingerprint)
        .distinct()
        .repartition(num_partitions, xxhash64(fingerprint))
    )
    masks = from_json(lit(str(_hamming_ball_masks((radius + 1) // 2))), "array<bigint>")
    variants = distinct.select(fingerprint, explode(masks).alias("flip")).select(
        fingerprint.bitwiseXOR(col("flip")).alias("variant"), "flip"
    )
    original = col("variant").bitwiseXOR(col("flip"))
    hub_candidate = when(bit_count("flip") <= radius // 2, original)
    with_hubs = variants.select(
        original.alias("fingerprint"),
        F.min(hub_candidate).over(Window.partitionBy("variant")).alias("hub"),
    )
    edges = with_hubs.filter(fingerprint != hub).select(
        greatest(fingerprint, hub).alias("high"), least(fingerprint, hub).alias("low")
    )
    return edges.distinct().filter(
        bit_count(col("high").bitwiseXOR(col("low"))) <= radius
    )


def _hamming_ball_masks(radius: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``radius`` bits set."""
    bits = [*(2**i for i in range(63)), -(2**63)]
    return [
        sum(subset) for size in range(radius + 1) for subset in combinations(bits, size)
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    words = WordSpans.folded(texts, _LOWER_CASE_TABLE)
    shingle_lengths = np.clip(words.counts, 1, shingle_words)
    shingle_counts = words.counts - shingle_lengths + 1
    first_word = words.first_words(shingle_counts)
    last_word = first_word + np.repeat(shingle_lengths - 1, shingle_counts)
    hashes = xxh64(words.data, words.starts[first_word], words.ends[last_word])
    bit_counts = count_set_bits(
        hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T, shingle_counts
    )
    majority = np.packbits(
        2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return (majority.view("<i8").ravel(),)
