"""Retrieve the top-k documents for each query item using an exact integer variant of BM25.

A document's score depends only on its bag of words (term frequencies over the items' vocabulary)
and its length factor. Documents that match on both form an equivalence class, whether they are
duplicates or differ only in out-of-vocabulary words. Each class is scored once and then expanded
to its members in ID order.

Terms are never used as shuffle keys, so a term that occurs in every document causes no skew.
"""

import math
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from clickrank.llm.kernels import apply_kernel, broadcast_model, sanitize_text
from clickrank.llm.terms import TermCounts
from clickrank.llm.texts import (
    lengths_to_offsets,
    split_bytes,
    flatten_bytes,
    concat_ranges,
)
from clickrank.plans import batches
from clickrank.plans.frames import column, run_concurrently
from clickrank.plans.lineage import ScratchSpace, materialize_parquet
from clickrank.plans.sizes import measure_table_size

TOP_K = 10
# Items are processed in blocks of roughly this size to bound the broadcast size.
BLOCK_BYTES = 2**21
# Blocks share one document scan as long as their combined vocabulary fits in this size.
VOCABULARY_BYTES = 2**23

# Terms are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_BAG_COLUMNS = ("terms", "counts")
_TEXT_BYTES_PER_CALL = 2**20
_SCORES_PER_STEP = 2**16
_MIN_CLASSES_PER_STEP = 16
_MAX_BUFFERED_STEPS = 64
# Terms in more than this fraction of items are scored by matrix product; the rest use postings.
_DENSITY_THRESHOLD = 1 / 32
# Upper bound of the saturated term frequency.
_SATURATION_LIMIT = 10**6


@dataclass(frozen=True)
class BM25Scoring:
    """BM25 parameters, with ``b`` in hundredths and ``k1`` in tenths.

    Given N documents with at least one term and L terms in total, a document with n terms has
    length factor ``m = 100 - b + b n N div L``. A term with document frequency df has weight
    ``floor(1000 ln((2 N + 2) / (2 df + 1)))``. Each occurrence of the term in an item adds that
    weight times ``10 ** 9 tf div (1000 tf + k1 m)``, where tf is its frequency in the document.
    """

    b: int = 75
    k1: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.b <= 100 or self.k1 < 0:
            raise ValueError(
                f"b must lie between 0 and 100 and k1 must not be negative in {self}"
            )

    def length_factor(self, length: str, documents: int, total_terms: int) -> Column:
        """Compute ``m`` from a length column. Uses decimals as the product may overflow 64 bits."""
        product = f"CAST({length} AS DECIMAL(18)) * {self.b * documents}BD"
        return expr(f"{100 - self.b} + {product} div {max(total_terms, 1)}BD")

    def saturation(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Apply BM25 term frequency saturation with the given document length factors."""
        return (
            1000
            * _SATURATION_LIMIT
            * counts
            // (1000 * counts + self.k1 * length_factors)
        )


def top_documents(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP_K,
    *,
    scoring: BM25Scoring = BM25Scoring(),
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return each item's ``top`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Ranks start at 1. Only positive scores are returned, and ties are broken by ascending ID, nulls
    last. Null or empty texts have no terms and never match; long texts are not truncated.
    Duplicate documents are each counted and returned. Items are deduplicated on ID and text, so
    items with different texts are ranked separately even if their IDs are equal or null. Other
    columns are ignored. If either input is empty, the result is empty.

    Documents are scanned and grouped into classes once per :data:`VOCABULARY_BYTES` of distinct
    item terms, regardless of the number of items.
    """
    if top < 1:
        raise ValueError(f"top must be positive, got {top}")
    docs = docs.select(
        column(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    items = items.select(
        column(item_id).alias("item_id"), sanitize_text(item_text).alias("text")
    )
    items = materialize_parquet(items.distinct(), "items")
    n_blocks = max(math.ceil(measure_table_size(items).bytes / BLOCK_BYTES), 1)
    block_expr = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    spark = docs.sparkSession
    results = ScratchSpace(docs.sparkSession)

    @lru_cache(maxsize=1)
    def load_block(block_id: int) -> pa.Table:
        return items.filter(block_expr == block_id).toArrow()

    for block_ids, vocabulary in _plan_passes(map(load_block, range(n_blocks))):
        scratch = ScratchSpace(spark)
        classes, weights = _classes_and_weights(docs, vocabulary, top, scoring, scratch)
        if len(block_ids) > 1:
            classes = scratch.write("classes", classes)
            scratch.release("bags")
        for block_id in block_ids:
            block_items = load_block(block_id)
            write_result = partial(results.write, str(block_id))
            index = _ItemIndex(_count_item_terms(block_items, vocabulary), weights)
            block_result = _search_block(
                classes, block_items, index, top, scoring, write_result
            )
        scratch.release()
    return results.read(block_result.schema, *map(str, range(n_blocks)))


def group_identical_bags(bags: DataFrame, top: int) -> DataFrame:
    """Group by bag and ``length_factor``, keeping each group's ``top`` smallest IDs as members.

    Rows are grouped by both a hash and the values, so hash collisions cannot merge classes. Members
    beyond ``top`` can never appear in a result, so each task drops them before the shuffle,
    regardless of class size.
    """
    key_cols = ("length_factor", *_BAG_COLUMNS)
    id_window = Window.partitionBy("hash", *key_cols).orderBy(asc_nulls_last("doc_id"))
    ranked = bags.withColumn("hash", xxhash64(*key_cols)).withColumn(
        "place", row_number().over(id_window)
    )
    members = sort_array(collect_list(struct("place", "doc_id")))["doc_id"]
    classes = ranked.filter(col("place") <= top).groupBy("hash", *key_cols)
    return classes.agg(members.alias("members")).drop("hash")


def _count_item_terms(
    items: pa.Table, vocabulary: pa.Array | None = None
) -> TermCounts:
    """Count terms per item, appending a blank sentinel item to avoid empty arrays downstream."""
    return TermCounts.of(
        pa.array([*items["text"].to_pylist(), ""]), _NORMALIZATION_TABLE, vocabulary
    )


def _plan_passes(blocks: Iterable[pa.Table]) -> Iterator[tuple[list[int], pa.Array]]:
    """Yield the block IDs and combined vocabulary for each pass over the documents."""
    block_ids = []
    vocabulary = pa.array([], pa.large_binary())
    for block_id, items in enumerate(blocks):
        block_vocabulary = _count_item_terms(items).vocabulary
        merged_vocabulary = pa.concat_arrays([vocabulary, block_vocabulary]).unique()
        if block_ids and merged_vocabulary.nbytes > VOCABULARY_BYTES:
            yield block_ids, vocabulary
            block_ids = []
            merged_vocabulary = block_vocabulary
        block_ids = [*block_ids, block_id]
        vocabulary = merged_vocabulary
    yield block_ids, vocabulary


def _classes_and_weights(
    docs: DataFrame,
    vocabulary: pa.Array,
    top: int,
    scoring: BM25Scoring,
    scratch: ScratchSpace,
) -> tuple[DataFrame, np.ndarray]:
    """Compute classes (see :func:`group_identical_bags`) and IDF weights in one document scan."""
    spark = docs.sparkSession
    vocab_broadcast = broadcast_model(docs.sparkSession, vocabulary)
    kernel = partial(_encode_bags, vocab_broadcast)
    fields = "length long, terms binary, counts binary"
    # Each call rehashes the vocabulary, so chunks must be large enough to amortize that cost.
    chunk_bytes = max(_TEXT_BYTES_PER_CALL, vocabulary.nbytes)
    bags = apply_kernel(docs, kernel, fields, col("text"), chunk=chunk_bytes)
    bags = scratch.write("bags", bags.drop("text"))
    vocab_broadcast.destroy()
    (n_docs, total_terms), doc_frequencies = run_concurrently(
        spark,
        bags.agg(count_if(col("length") > 0), F.sum("length")).first,
        lambda: _count_document_frequencies(bags, len(vocabulary)),
    )
    matching_bags = bags.filter(F.length("terms") > 0).withColumn(
        "length_factor", scoring.length_factor("length", n_docs, total_terms or 0)
    )
    return group_identical_bags(matching_bags, top), _weights(doc_frequencies, n_docs)


def _search_block(
    classes: DataFrame,
    items: pa.Table,
    index: "_ItemIndex",
    top: int,
    scoring: BM25Scoring,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Score the classes against one block of items and materialize the result with ``keep``."""
    spark = classes.sparkSession
    index_broadcast = broadcast_model(classes.sparkSession, index)
    id_type = classes.schema["members"].dataType.elementType.simpleString()
    candidates = classes.mapInArrow(
        partial(_score_partition, index_broadcast, scoring, top),
        f"item long, score long, doc_id {id_type}",
    )
    score_window = Window.partitionBy("item").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    ranked = candidates.withColumn("rank", row_number().over(score_window))
    item_ids = pa.table(
        {"item": np.arange(len(items)), "item_id": batches.whole(items["item_id"])}
    )
    top_docs = ranked.filter(col("rank") <= top).join(
        broadcast(spark.createDataFrame(item_ids)), "item"
    )
    result = keep(top_docs.select("item_id", "rank", "doc_id", "score"))
    index_broadcast.destroy()
    return result


def _encode_bags(vocabulary: Broadcast, texts: pa.Array) -> list:
    term_counts = TermCounts.of(texts, _NORMALIZATION_TABLE, vocabulary.value)
    arrays = (
        term_counts.codes.astype(_code_dtype(len(vocabulary.value))),
        term_counts.counts.astype("<u4"),
    )
    return [
        term_counts.totals,
        *(split_bytes(array, term_counts.bounds).cast(pa.binary()) for array in arrays),
    ]


def _code_dtype(vocabulary_size: int) -> str:
    return "<u2" if vocabulary_size <= 2**16 else "<u4"


def _unpack_binary(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat integer array and per-row element counts."""
    data, offsets = flatten_bytes(values)
    return (
        np.frombuffer(data, dtype).astype(np.int64),
        np.diff(offsets) // np.dtype(dtype).itemsize,
    )


def _count_document_frequencies(bags: DataFrame, size: int) -> np.ndarray:
    """Compute the document frequency of each of the ``size`` terms, pre-aggregating per task."""

    def count_partition(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size, np.int64)
        for batch in stream:
            totals += np.bincount(
                _unpack_binary(batch["terms"], _code_dtype(size))[0], minlength=size
            )
        seen_terms = np.flatnonzero(totals)
        yield pa.record_batch({"term": seen_terms, "documents": totals[seen_terms]})

    partial_counts = bags.select("terms").mapInArrow(
        count_partition, "term long, documents long"
    )
    terms, doc_counts = (
        partial_counts.groupBy("term").sum("documents").toArrow().columns
    )
    doc_frequencies = np.zeros(size, np.int64)
    doc_frequencies[terms.to_numpy()] = doc_counts.to_numpy()
    return doc_frequencies


def _weights(doc_frequencies: np.ndarray, documents: int) -> np.ndarray:
    ratios = (
        (2 * documents + 2) / (2 * frequency + 1)
        for frequency in doc_frequencies.tolist()
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


class _ItemIndex:
    """Per-item term weights: a dense matrix for common terms and posting lists for rare ones."""

    def __init__(self, item_terms: TermCounts, weights: np.ndarray) -> None:
        self.items = len(item_terms.totals)
        self.terms = len(weights)
        item_idx = batches.parent_indices(np.diff(item_terms.bounds))
        term_weights = item_terms.counts * weights[item_terms.codes]
        items_per_term = np.bincount(item_terms.codes, minlength=self.terms)
        is_common = items_per_term > max(_DENSITY_THRESHOLD * self.items, 1)
        # Rare terms map to the last matrix row, which is all zeros.
        self._row = np.where(is_common, np.cumsum(is_common) - 1, -1)
        fits_float64 = (
            _SATURATION_LIMIT * np.bincount(item_idx, term_weights).max(initial=0)
            < 2**53
        )
        self._matrix = np.zeros(
            (is_common.sum() + 1, self.items), "f8" if fits_float64 else "i8"
        )
        dense_mask = is_common[item_terms.codes]
        self._matrix[self._row[item_terms.codes[dense_mask]], item_idx[dense_mask]] = (
            term_weights[dense_mask]
        )
        posting_order = np.flatnonzero(~dense_mask)[
            np.argsort(item_terms.codes[~dense_mask])
        ]
        self._item = item_idx[posting_order]
        self._worth = term_weights[posting_order]
        self._postings = np.where(is_common, 0, items_per_term)
        self._first_posting = lengths_to_offsets(self._postings)

    def scores(
        self, terms: np.ndarray, saturated_tf: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the (bags, items) score matrix from terms and their saturated frequencies."""
        bag_idx = batches.parent_indices(lengths)
        dense = np.zeros((len(lengths), len(self._matrix)), self._matrix.dtype)
        dense[bag_idx, self._row[terms]] = saturated_tf
        scores = (dense @ self._matrix).astype(np.int64)
        posting_counts = self._postings[terms]
        postings = concat_ranges(self._first_posting[terms], posting_counts)
        flat_idx = (
            np.repeat(bag_idx * self.items, posting_counts) + self._item[postings]
        )
        np.add.at(
            scores.ravel(),
            flat_idx,
            np.repeat(saturated_tf, posting_counts) * self._worth[postings],
        )
        return scores


def _score_partition(
    shared: Broadcast, scoring: BM25Scoring, top: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score a partition's classes against all items and yield each item's ``top`` documents."""
    index: _ItemIndex = shared.value
    min_scores = np.ones(index.items, np.int64)
    buffer = []
    batch_size = max(_SCORES_PER_STEP // index.items, _MIN_CLASSES_PER_STEP)
    for classes in batches.rebatch(stream, batch_size):
        terms, lengths = _unpack_binary(classes["terms"], _code_dtype(index.terms))
        length_factors = np.repeat(classes["length_factor"].to_numpy(), lengths)
        saturated_tf = scoring.saturation(
            _unpack_binary(classes["counts"], "<u4")[0], length_factors
        )
        scores = index.scores(terms, saturated_tf, lengths)
        class_idx, item_idx = np.nonzero(scores >= min_scores)
        doc_ids, member_counts = batches.unnest(classes["members"].take(class_idx))
        candidate_cols = (
            np.repeat(array, member_counts)
            for array in (item_idx, scores[class_idx, item_idx])
        )
        buffer.append(
            pa.record_batch([*candidate_cols, doc_ids], ["item", "score", "doc_id"])
        )
        if (
            len(buffer) > _MAX_BUFFERED_STEPS
            or sum(map(len, buffer)) > 2 * top * index.items
        ):
            buffer = [_select_top_k(buffer, top, min_scores)]
    if buffer:
        yield _select_top_k(buffer, top, min_scores)


def _select_top_k(
    buffer: list[pa.RecordBatch], top: int, min_scores: np.ndarray
) -> pa.RecordBatch:
    """Return each item's ``top`` rows.

    For items with at least ``top`` rows, update ``min_scores`` in place to the lowest score kept.
    """
    sort_keys = [
        ("item", "ascending"),
        ("score", "descending"),
        ("doc_id", "ascending"),
    ]
    rows = pa.concat_batches(buffer).sort_by(sort_keys)
    item_idx = rows["item"].to_numpy()
    ranks = batches.element_positions(np.bincount(item_idx))
    min_scores[item_idx[ranks == top - 1]] = rows["score"].to_numpy()[ranks == top - 1]
    return rows.filter(ranks < top)
