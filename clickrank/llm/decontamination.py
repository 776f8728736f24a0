"""Find benchmark items in training documents using size-partitioned MinHash containment search.

An item matches a document that contains at least ``threshold`` of the item's distinct shingles.
Their Jaccard similarity may still be tiny, so one MinHash signature per document would miss the
match. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, here in powers of
two. Each partition is probed with the signatures of document blocks of a matching size.

Under one hash function, a matching item's minimum-hash shingle is in the document with probability
at least ``threshold``. A block has at most twice as many shingles as the item, so that shingle is
then also its block's minimum with probability at least 1/3. This bound holds for documents of any
length, even if the item's shingles are scattered, and determines the number of hash functions.
Candidates are verified against the actual words.

A shingle shared by many items, such as a question stem, would make all of them candidates. Up to
``threshold / 2`` of an item's shingles are therefore dropped from its signature, most common
first, and extra hash functions keep the false negative probability unchanged.

An item shorter than a shingle is treated as a single shorter shingle and looked up at every word
position in a text.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    forall,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from clickrank.llm.containment_join import ItemTables
from clickrank.llm.hashing import ngram_hashes
from clickrank.llm.kernels import (
    apply_kernel,
    broadcast_model,
    text_digest,
    sanitize_text,
)
from clickrank.llm.key_index import KeyIndex
from clickrank.llm.minhash import (
    SMALL_ITEM_COUNT,
    MinHash,
    block_sizes,
    normalize_words,
    shingle_hashes,
)
from clickrank.llm.texts import WordSpans, lengths_to_offsets, concat_ranges
from clickrank.plans.batches import parent_indices, element_positions, whole
from clickrank.plans.frames import column, unique_column_name
from clickrank.plans.lineage import ScratchSpace, materialize_parquet
from clickrank.plans.lookup import Lookup

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MISS_PROBABILITY = 1e-6
# Broadcast threshold for the total item text size. Larger item sets use the join-based search.
BYTES_PER_PASS = 8 * 2**20
# An item shorter than a shingle is a common phrase if it occurs in over this fraction of the texts.
COMMON_ITEM_FRACTION = 1e-4

_COMMON_ITEM_TEXT_THRESHOLD = 3
_MATCHES_TYPE_TEMPLATE = "array<struct<item_id: {}, containment: double>>"


def with_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    *,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    miss_probability: float = MISS_PROBABILITY,
    pass_bytes: int = BYTES_PER_PASS,
    text_col: str = "text",
    into: str = "matches",
) -> DataFrame:
    """Add or replace column ``into`` with the ``(item_id, containment)`` of each matching item.

    ``items`` must have ``item_id`` and ``text`` columns. Case and punctuation are ignored. An item
    with fewer than ``shingle_words`` words matches texts that contain all its words consecutively.
    Texts and items with no words, including nulls, match nothing. Duplicate items count once;
    duplicate documents each get a result. An item at the threshold is missed with probability at
    most ``miss_probability``, and there are no false positives.

    Items totaling up to ``pass_bytes`` are broadcast, so the search needs no shuffle. Larger item
    sets use joins, which read the texts twice: once to search and once to attach the matches.
    Texts are never truncated, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    items = materialize_parquet(
        items.select("item_id", sanitize_text("text").alias("text")).distinct(),
        "test-items",
    )
    # Apply a minimum size per item, since a short item's signature is larger than its text.
    [(total_bytes,)] = items.agg(
        F.sum(greatest(octet_length("text"), lit(256)))
    ).collect()
    matches_type = _MATCHES_TYPE_TEMPLATE.format(
        items.schema["item_id"].dataType.simpleString()
    )
    digest_col = unique_column_name("digest", docs)
    matches_col = unique_column_name("found", docs)
    if (total_bytes or 0) <= pass_bytes:
        index = ItemIndex(items.toArrow(), threshold, shingle_words, miss_probability)
        kernel = partial(_search_index, index=broadcast_model(docs.sparkSession, index))
        with_matches = apply_kernel(
            docs, kernel, f"{matches_col} {matches_type}", sanitize_text(text_col)
        )
        return with_matches.withColumn(into, sort_array(matches_col)).drop(matches_col)

    scratch = ScratchSpace(docs.sparkSession)
    texts = docs.select(
        text_digest(text_col).alias("digest"), sanitize_text(text_col).alias("text")
    )
    pairs = ItemTables(
        items, scratch, threshold, shingle_words, miss_probability
    ).matches(texts)
    sorted_matches = sort_array(collect_list(struct("item_id", "containment")))
    by_digest = materialize_parquet(
        pairs.groupBy("digest").agg(sorted_matches).toDF(digest_col, matches_col),
        "matches",
    )
    scratch.release()
    joined = Lookup(by_digest, [digest_col]).join(
        docs.withColumn(digest_col, text_digest(text_col))
    )
    return joined.withColumn(
        into, coalesce(matches_col, array().cast(matches_type))
    ).drop(digest_col, matches_col)


def find_common_items(
    docs: DataFrame,
    items: DataFrame,
    *,
    common_share: float = COMMON_ITEM_FRACTION,
    **options,
) -> DataFrame:
    """Return items too common to indicate contamination, such as "yes", with a ``texts`` count.

    An item is common if it is shorter than a shingle and occurs in more than ``common_share`` of
    the distinct texts, and in more than three. Documents are read only if some item is that short.
    """
    short_items = _with_word_count(items.select("item_id", "text"), "text", "words")
    shingle_words = options.get("shingle_words", SHINGLE_WORDS)
    short_items = materialize_parquet(
        short_items.filter(col("words").between(1, shingle_words - 1)).distinct(),
        "short-items",
    )
    if short_items.isEmpty():
        return short_items.withColumn("texts", lit(0).cast("long"))
    text_col = options.pop("text_col", "text")
    texts = docs.select(sanitize_text(text_col).alias("text"))
    with_matches = with_benchmark_matches(
        texts, short_items.withColumn("item_id", col("text")), **options
    )
    text_matches = with_matches.select(
        xxhash64("text").alias("holder"), "matches.item_id"
    ).distinct()
    text_matches = materialize_parquet(text_matches, "short-matches")
    counts = (
        text_matches.select(explode("item_id").alias("text")).groupBy("text").count()
    )
    common_counts = counts.filter(
        col("count")
        > max(common_share * text_matches.count(), _COMMON_ITEM_TEXT_THRESHOLD)
    )
    return materialize_parquet(
        short_items.join(common_counts.toDF("text", "texts"), "text"), "common-items"
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    common_share: float = COMMON_ITEM_FRACTION,
    **options,
) -> DataFrame:
    """Drop rows in which :func:`with_benchmark_matches` finds an item, leaving the rest unchanged.

    An item from :func:`find_common_items` counts only if it makes up over half of the text's words.
    """
    matches_col = unique_column_name("matches", docs)
    word_count_col = unique_column_name("words", docs)
    common_items = find_common_items(docs, items, common_share=common_share, **options)
    if common_items.isEmpty():
        with_matches = with_benchmark_matches(docs, items, into=matches_col, **options)
        return with_matches.filter(F.size(column(matches_col)) == 0).drop(matches_col)
    # Reuse item_id to carry the minimum text length, in words, at which a match is ignored.
    word_limits = common_items.select(
        "text", (2 * col("words")).alias("item_id")
    ).distinct()
    items_with_limits = items.select("text").join(word_limits, "text", "left")
    docs_with_counts = _with_word_count(
        docs, options.get("text_col", "text"), word_count_col
    )
    with_matches = with_benchmark_matches(
        docs_with_counts, items_with_limits, into=matches_col, **options
    )
    is_clean = forall(
        col(matches_col)["item_id"], lambda min_words: col(word_count_col) >= min_words
    )
    return with_matches.filter(is_clean).drop(matches_col, word_count_col)


class ItemIndex:
    """An in-memory MinHash index of benchmark items, with an inverted index per size class.

    Items shorter than a shingle are indexed by length, using a single hash of all their words.
    """

    def __init__(
        self,
        items: pa.Table,
        threshold: float,
        shingle_words: int,
        miss_probability: float,
    ) -> None:
        self._threshold = threshold
        self._shingle_words = shingle_words
        self._ids = items["item_id"].to_pylist()
        self._words = normalize_words(whole(items["text"]))

        word_hashes = self._words.hashes()
        hashes, counts = shingle_hashes(self._words, word_hashes, shingle_words)
        hashes, counts, dropped_fraction = _select_distinctive_shingles(
            hashes, counts, threshold / 2
        )
        self._minhash = MinHash(threshold, dropped_fraction, miss_probability)
        nonempty_indices = np.flatnonzero(counts)
        signatures = self._minhash.signatures(
            hashes, lengths_to_offsets(counts)[nonempty_indices]
        )
        sizes = block_sizes(counts[nonempty_indices])
        self._classes = {
            int(size): _Postings(
                signatures[:, sizes == size], nonempty_indices[sizes == size]
            )
            for size in np.unique(sizes)
        }

        self._lengths = np.minimum(self._words.counts, shingle_words)
        self._short = {}
        for length in np.setdiff1d(self._lengths, [0, shingle_words]).tolist():
            item_indices = np.flatnonzero(self._lengths == length)
            hashes = ngram_hashes(word_hashes, length)[self._words.bounds[item_indices]]
            self._short[length] = _Postings(hashes[None], item_indices)

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the id and exact containment of the items that match each text."""
        words = normalize_words(texts)
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, items in self.candidates(words).items():
            lengths = {item: self._lengths[item] for item in items}
            text_shingles = {
                length: _shingles(words, row, length)
                for length in set(lengths.values())
            }
            for item, length in lengths.items():
                item_shingles = _shingles(self._words, item, length)
                if (
                    containment := len(item_shingles & text_shingles[length])
                    / len(item_shingles)
                ) >= self._threshold:
                    matches[row].append((self._ids[item], containment))
        return matches

    def candidates(self, words: WordSpans) -> dict[int, set[int]]:
        """Map each text to the items that share a hash value with one of its blocks or n-grams."""
        items_by_text = defaultdict(set)
        for postings, signatures, block_counts in self._probes(words):
            block_indices, item_indices = postings.probe(signatures)
            for packed_pair in np.unique(
                parent_indices(block_counts)[block_indices] << 32 | item_indices
            ).tolist():
                items_by_text[packed_pair >> 32].add(packed_pair & 0xFFFFFFFF)
        return items_by_text

    def _probes(
        self, words: WordSpans
    ) -> Iterator[tuple["_Postings", np.ndarray, np.ndarray]]:
        """Yield each inverted index with the block signatures to probe and per-text block counts.

        For short items, every n-gram of the item's length is a block.
        """
        word_hashes = words.hashes()
        for length, postings in self._short.items():
            hashes, counts = shingle_hashes(words, word_hashes, length)
            yield postings, hashes[None], counts
        hashes, counts = shingle_hashes(words, word_hashes, self._shingle_words)
        by_size = self._minhash.of_blocks(hashes, counts, self._classes)
        for postings, (signatures, block_counts) in zip(
            self._classes.values(), by_size
        ):
            yield postings, signatures, block_counts


class _Postings:
    """An inverted index from MinHash value to the items of one size class."""

    def __init__(self, signatures: np.ndarray, items: np.ndarray) -> None:
        # Swap bytes because MinHash values are small, so only their low bytes are uniform.
        values = signatures.byteswap().ravel()
        keys, counts = np.unique(values, return_counts=True)
        self._index = KeyIndex(keys)
        self._bounds = lengths_to_offsets(counts)
        self._items = np.tile(items, len(signatures))[np.argsort(values)]

    def probe(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the signature column index and item index of every hash match."""
        keys = self._index.find(signatures.byteswap()).ravel()
        hits = np.flatnonzero(keys != self._index.absent)
        starts = self._bounds[keys[hits]]
        counts = self._bounds[keys[hits] + 1] - starts
        return (
            np.repeat(hits % signatures.shape[1], counts),
            self._items[concat_ranges(starts, counts)],
        )


def _select_distinctive_shingles(
    hashes: np.ndarray, counts: np.ndarray, max_drop_fraction: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Deduplicate each item's shingles and drop the most common ones.

    Returns the remaining hashes, their count per item, and the largest fraction dropped.
    """
    unique_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    item_indices, hash_indices = np.divmod(
        np.unique(parent_indices(counts) << 32 | hash_indices), 2**32
    )
    frequencies = np.bincount(hash_indices)[hash_indices]
    sizes = np.bincount(item_indices, minlength=len(counts))
    order = np.lexsort((-frequencies, item_indices))
    keep_mask = (frequencies[order] <= SMALL_ITEM_COUNT) | (
        element_positions(sizes) + 1 > max_drop_fraction * sizes[item_indices]
    )
    counts = np.bincount(item_indices[keep_mask], minlength=len(counts))
    dropped_fraction = ((sizes - counts) / np.maximum(sizes, 1)).max(initial=0)
    return unique_hashes[hash_indices[order][keep_mask]], counts, dropped_fraction


def _with_word_count(df: DataFrame, text_col: str, into: str) -> DataFrame:
    schema = f"{into} long"
    return apply_kernel(
        df,
        lambda texts: [normalize_words(texts).counts],
        schema,
        sanitize_text(text_col),
    )


def _shingles(words: WordSpans, row: int, length: int) -> set[tuple[bytes, ...]]:
    first = words.bounds[row]
    last = words.bounds[row + 1] - 1
    tokens = words.data[words.starts[first] : words.ends[last]].split(b" ")
    return set(zip(*(tokens[offset:] for offset in range(length))))


def _search_index(texts: pa.Array, index: Broadcast) -> tuple[list]:
    return (index.value.search(texts),)
