"""Join-based search for :mod:`~clickrank.llm.decontamination`, for any number of benchmark items.

1. Materialize the item shingles and signatures as tables. Only a bounded-size Bloom filter of the
   shingles is broadcast.
2. Scan the documents once, keeping the shingles that pass the filter. Tag each with a bitmask of
   the size classes in which it is its block's minimum under some hash function.
3. Join the tagged shingles to the signatures of their size classes to generate candidate pairs.
4. Verify candidates by joining their shingles to the retained document shingles on the actual
   words. The filter has no false negatives, so this is exact and does not reread the texts.

An undersized Bloom filter produces more false positives but does not change the results.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    sort_array,
    struct,
)

from clickrank.llm.hashing import ngram_hashes
from clickrank.llm.kernels import apply_kernel, chunks, broadcast_model
from clickrank.llm.minhash import (
    SMALL_ITEM_COUNT,
    MinHash,
    block_sizes,
    normalize_words,
    shingle_hashes,
)
from clickrank.llm.texts import (
    WordSpans,
    lengths_to_offsets,
    split_bytes,
    concat_ranges,
)
from clickrank.plans.batches import from_matrix, parent_indices, unnest
from clickrank.plans.frames import get_shuffle_partitions
from clickrank.plans.lineage import ScratchSpace
from clickrank.plans.lookup import Lookup, sample_for_skew, salted_join

# Maximum Bloom filter size. At two bytes per shingle, the false positive rate is 1 in 200.
FILTER_BYTES = 32 * 2**20

_BYTES_PER_SHINGLE = 2
# Offsets of the four 6-bit hash fields that each select a bit in a 64-bit filter cell.
_BIT_OFFSETS = (0, 6, 12, 18)
_ALL_CLASSES = -1
_ITEM_SHINGLE_SCHEMA = "item long, length int, gram long, shingle binary"
_TEXT_SHINGLE_SCHEMA = "digest binary, classes long, gram long, shingle binary"


class ItemTables:
    """Shingle and signature tables for distinct items, stored in ``scratch`` like all results."""

    def __init__(
        self,
        items: DataFrame,
        scratch: ScratchSpace,
        threshold: float,
        shingle_words: int,
        miss_probability: float,
    ) -> None:
        self._scratch = scratch
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._minhash = MinHash(threshold, threshold / 2, miss_probability)
        repartitioned = items.repartition(
            get_shuffle_partitions(items.sparkSession), "item_id", "text"
        )
        indexed_items = repartitioned.withColumn("item", monotonically_increasing_id())
        self._items = scratch.write("items", indexed_items)
        kernel = partial(_generate_item_shingles, shingle_words=shingle_words)
        shingles = self._items.select("item", "text").mapInArrow(
            kernel, _ITEM_SHINGLE_SCHEMA
        )
        self._shingles = scratch.write("item-shingles", shingles.distinct())
        self._signatures = scratch.write("signatures", self._sign())

    def sift(self, texts: DataFrame) -> DataFrame:
        """Return the distinct shingles of ``(digest, text)`` rows that pass the Bloom filter."""
        [lengths] = self._shingles.agg(collect_set("length")).first()
        [sizes] = self._signatures.agg(collect_set("size")).first()
        kernel = partial(
            _generate_text_shingles,
            known=broadcast_model(
                texts.sparkSession, _ShingleBloomFilter(self._shingles)
            ),
            lengths=lengths,
            shingle_words=self._shingle_words,
            minhash=self._minhash,
            sizes=sorted(sizes),
        )
        grouped = texts.mapInArrow(kernel, _TEXT_SHINGLE_SCHEMA).groupBy(
            "digest", "gram", "shingle"
        )
        return self._scratch.write(
            "sifted", grouped.agg(bit_or("classes").alias("classes"))
        )

    def candidates(self, text_shingles: DataFrame) -> DataFrame:
        """Return the distinct ``(digest, item)`` pairs that share a minimum-hash shingle."""
        min_shingles = text_shingles.filter("classes != 0").drop("shingle")
        joined = salted_join(min_shingles, self._signatures, ["gram"], "inner")
        pairs = joined.filter("classes & size != 0").select("digest", "item")
        return self._scratch.write("candidates", pairs.distinct())

    def matches(self, texts: DataFrame) -> DataFrame:
        """Return ``digest``, ``item_id`` and exact ``containment`` for each item found in a text."""
        text_shingles = self.sift(texts)
        candidates = self.candidates(text_shingles)
        item_shingles = self._shingles.select("item", "shingle")
        candidate_shingles = salted_join(candidates, item_shingles, ["item"], "inner")
        present_shingles = text_shingles.select(
            "digest", "shingle", lit(True).alias("held")
        )
        skew_sample = sample_for_skew(candidates).join(item_shingles, "item")
        joined = salted_join(
            candidate_shingles,
            present_shingles,
            ["digest", "shingle"],
            probe=skew_sample,
        )
        containment = (count("held") / count("*")).alias("containment")
        pairs = joined.groupBy("digest", "item").agg(containment)
        verified = self._scratch.write(
            "found", pairs.filter(F.col("containment") >= self._threshold)
        )
        return (
            Lookup(self._items.drop("text"), ["item"])
            .join(verified, "inner")
            .drop("item")
        )

    def _sign(self) -> DataFrame:
        """Build signatures: a row per ``item`` and minimum-hash shingle, with its ``size`` class."""
        gram_counts = self._shingles.groupBy("gram").agg(count("*").alias("sharers"))
        common_grams = self._scratch.write(
            "shared", gram_counts.filter(F.col("sharers") > SMALL_ITEM_COUNT)
        )
        item_grams = Lookup(common_grams, ["gram"]).join(
            self._shingles.select("item", "gram")
        )
        rarest_first = sort_array(collect_list(struct("sharers", "gram")))["gram"]
        num_dropped = least(count("sharers"), floor(count("*") * self._threshold / 2))
        retained_grams = F.slice(
            rarest_first, 1, (count("*") - num_dropped).cast("int")
        )
        distinctive_grams = item_grams.groupBy("item").agg(
            retained_grams.alias("grams")
        )
        kernel = partial(_compute_signatures, minhash=self._minhash)
        signatures = apply_kernel(
            distinctive_grams, kernel, "least array<long>, size long", F.col("grams")
        )
        return signatures.select(
            "item", "size", explode(array_distinct("least")).alias("gram")
        )


class _ShingleBloomFilter:
    """A blocked Bloom filter over a table's ``gram`` hashes, capped at :data:`FILTER_BYTES`."""

    def __init__(self, shingles: DataFrame) -> None:
        target_bits = (_BYTES_PER_SHINGLE * shingles.count() // 8).bit_length()
        index_bits = max(min(target_bits, (FILTER_BYTES // 8).bit_length() - 1), 1)
        self._shift = 64 - index_bits
        self._cells = np.zeros(2**index_bits, np.uint64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(gram, {offset}) & 63))"
            for offset in _BIT_OFFSETS
        )
        by_cell = shingles.groupBy(shiftrightunsigned("gram", self._shift))
        cell_indices, masks = (
            col.to_numpy() for col in by_cell.agg(bit_or(expr(mask_sql))).toArrow()
        )
        self._cells[cell_indices] = masks.view(np.uint64)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the table."""
        cells = self._cells.take((hashes >> self._shift).view(np.int64))
        hits = np.arange(len(hashes))
        for offset in _BIT_OFFSETS:
            hits = hits[cells[hits] >> (hashes[hits] >> offset & 63) & 1 == 1]
        return hits


def _generate_item_shingles(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for rows in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        words = normalize_words(rows["text"])
        word_hashes = words.hashes()
        lengths = np.minimum(words.counts, shingle_words)
        for length in np.setdiff1d(lengths, [0]).tolist():
            counts = np.where(lengths == length, words.counts - length + 1, 0)
            word_indices = words.first_words(counts)
            yield pa.record_batch(
                {
                    "item": rows["item"].take(parent_indices(counts)),
                    "length": np.full(len(word_indices), length, np.int32),
                    "gram": ngram_hashes(word_hashes, length)[word_indices].view(
                        np.int64
                    ),
                    "shingle": _extract_shingle_bytes(words, word_indices, length),
                }
            )


def _compute_signatures(
    grams: pa.Array, minhash: MinHash
) -> tuple[pa.Array, np.ndarray]:
    hashes, counts = unnest(grams)
    signatures = minhash.signatures(
        hashes.to_numpy().view(np.uint64), lengths_to_offsets(counts)[:-1]
    )
    return from_matrix(
        minhash.least_shingles(signatures).view(np.int64).T
    ), block_sizes(counts)


def _generate_text_shingles(
    batches: Iterator[pa.RecordBatch],
    known: Broadcast,
    lengths: Sequence[int],
    shingle_words: int,
    minhash: MinHash,
    sizes: Sequence[int],
) -> Iterator[pa.RecordBatch]:
    for rows in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        words = normalize_words(rows["text"])
        word_hashes = words.hashes()
        for length in lengths:
            hashes, counts = shingle_hashes(words, word_hashes, length)
            hits = known.value.passing(hashes)
            if not len(hits):
                continue
            row_indices = parent_indices(counts)[hits]
            positions = hits - lengths_to_offsets(counts)[row_indices]
            class_masks = np.full(
                len(hits), 0 if length == shingle_words else _ALL_CLASSES
            )
            if length == shingle_words:
                for size, (signatures, block_counts) in zip(
                    sizes, minhash.of_blocks(hashes, counts, sizes)
                ):
                    hit_signatures = signatures[
                        :,
                        lengths_to_offsets(block_counts)[row_indices]
                        + positions // size,
                    ]
                    class_masks |= size * (
                        minhash.least_shingles(hit_signatures) == hashes[hits]
                    ).any(axis=0)
            yield pa.record_batch(
                {
                    "digest": rows["digest"].take(row_indices),
                    "classes": class_masks,
                    "gram": hashes[hits].view(np.int64),
                    "shingle": _extract_shingle_bytes(
                        words, words.bounds[row_indices] + positions, length
                    ),
                }
            )


def _extract_shingle_bytes(
    words: WordSpans, word_indices: np.ndarray, length: int
) -> pa.Array:
    """Return the bytes of the shingles that start at ``word_indices``."""
    starts = words.starts[word_indices]
    sizes = words.ends[word_indices + length - 1] - starts
    content = np.frombuffer(words.data, np.uint8)[concat_ranges(starts, sizes)]
    return split_bytes(content, lengths_to_offsets(sizes)).cast(pa.binary())
