"""Exact substring deduplication: remove all passages repeated in the corpus (Lee et al., 2022).

Comparing all windows would shuffle one row per word. Instead:

1. Recompression assigns each window an anchor symbol. A *segment* of about a dozen consecutive
   windows shares an anchor and is emitted as a single row.
2. Anchors are counted across the corpus. A window whose anchor occurs once is unique. If all
   segments that share an anchor are identical, all their windows are duplicates.
3. Windows are compared individually only where an anchor's segments differ, such as at the
   boundaries of a shared passage, and only for one copy of each distinct segment.

Segments and windows are compared by the 128-bit hashes of their top symbols. Every count is
partially aggregated before its shuffle, so a passage can occur in any fraction of the documents. A
*dense group* (a hot key of rows with the same id and text) is processed without shuffling its rows,
since all its windows are duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from clickrank.llm.kernels import apply_kernel, chunks, sanitize_text
from clickrank.llm.recompression import iter_parses
from clickrank.llm.texts import (
    WordSpans,
    lengths_to_offsets,
    split_bytes,
    concat_ranges,
)
from clickrank.plans.batches import nest, parent_indices, unnest
from clickrank.plans.frames import column, create_local_df, unique_column_name, union
from clickrank.plans.lineage import ScratchSpace
from clickrank.plans.lookup import MAX_HOT_KEYS, salted_join

WINDOW_WORDS = 35
# Word count above which rows with the same id and text are a dense group. Never affects results.
CROWD_WORDS = 2**20

# Rows are keyed by a 96-bit hash of their id and text, so ids may be null or duplicated.
_ROW_KEY = ["row_hash", "id_hash"]
_SYMBOL_KEY = ["high", "low"]
_SEGMENT_SCHEMA = "row_hash long, id_hash int, start int, windows int, anchor long, high long, low long"
_WINDOW_SCHEMA = (
    "row_hash long, id_hash int, start int, copies long, high long, low long"
)
_RESULT_SCHEMA = "kept_text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    keep_spacing: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Adds or replaces ``kept_text``, ``n_words``, ``n_removed`` and ``removed`` (the removed ranges
    as word offsets). Each remaining word keeps its trailing whitespace, or a single space if
    ``keep_spacing`` is false, and the result is trimmed. All occurrences are removed, including
    those within one document and in duplicate rows, and windows are compared on the original input.
    No words are removed from a text shorter than a window, and null text is treated as empty. Ids
    are only used to distribute the work and may be null. Very long texts are parsed in chunks but
    evaluated in full. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    keys = [unique_column_name(name, docs) for name in _ROW_KEY]
    doc_id = column(id_col)
    keyed = docs.withColumns(
        dict(zip(keys, [xxhash64(doc_id, column(text_col)), F.hash(doc_id)]))
    )
    texts = keyed.select(*keys, sanitize_text(text_col)).toDF(*_ROW_KEY, "text")
    shared_segments, dense_groups = _find_shared_and_dense_segments(texts, window)
    segments_col = unique_column_name("listed", keyed)
    dense_docs = None
    if dense_groups is not None:
        dense_groups = broadcast(dense_groups.toDF(*keys, segments_col))
        keyed, dense_docs = keyed.join(dense_groups, keys, "left_anti"), keyed.join(
            dense_groups, keys
        )

    # Both joins reuse this shuffle of the texts, provided that they select the same columns.
    partitioned = keyed.repartition(*keys)
    other_cols = [column(name) for name in docs.columns if name != text_col]
    ambiguous_segments = _select_ambiguous_segments(shared_segments).toDF(
        *keys, segments_col
    )
    required_cols = [*keys, sanitize_text(text_col).alias("text"), segments_col]
    candidates = partitioned.join(ambiguous_segments, keys).select(
        *required_cols, struct(*other_cols).alias("others")
    )
    if dense_docs is not None:
        distinct_dense_docs = dense_docs.select(*required_cols[:-1]).distinct()
        candidates = union(
            [candidates, distinct_dense_docs.join(ambiguous_segments, keys)]
        )
    unique_windows = _find_unique_windows(
        candidates.toDF(*_ROW_KEY, "text", "stretches", "others"), window
    )

    findings = shared_segments.select(*_ROW_KEY, "start", "windows").unionByName(
        unique_windows
    )
    findings_by_row = findings.groupBy(*_ROW_KEY).agg(
        collect_set(struct("start", "windows"))
    )
    annotated = partitioned.join(
        findings_by_row.toDF(*keys, segments_col), keys, "left"
    )
    annotated = annotated if dense_docs is None else annotated.union(dense_docs)
    kernel = partial(_cut, window=window, keep_spacing=keep_spacing)
    return apply_kernel(
        annotated, kernel, _RESULT_SCHEMA, sanitize_text(text_col), col(segments_col)
    ).drop(*keys, segments_col)


def _find_shared_and_dense_segments(
    texts: DataFrame, window: int
) -> tuple[DataFrame, DataFrame | None]:
    """Run :func:`_find_shared_segments` and :func:`_find_dense_groups` on one scan of the texts."""
    scratch = ScratchSpace(texts.sparkSession)
    parsed = texts.mapInArrow(
        partial(_generate_segments, window=window), _SEGMENT_SCHEMA
    )
    # The partition id lets the salted join distinguish otherwise identical rows.
    segments = scratch.write(
        "stretches", parsed.withColumn("task", spark_partition_id())
    )
    shared_segments = scratch.write(
        "shared", _find_shared_segments(segments.filter("windows > 0"))
    )
    dense_groups = _find_dense_groups(segments, window)
    scratch.release("stretches")
    return shared_segments, dense_groups


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Return segments that share an anchor, flagging whether that anchor's segments ``differ``."""
    # Half the hash is enough here, since a false match needs all segments of an anchor to collide.
    anchor_stats = segments.groupBy("anchor").agg(
        count("*").alias("uses"), (F.min("high") != F.max("high")).alias("differ")
    )
    joined = salted_join(
        segments, anchor_stats.filter("uses > 1").drop("uses"), ["anchor"], "inner"
    )
    return joined.drop("anchor", "task")


def _find_dense_groups(segments: DataFrame, window: int) -> DataFrame | None:
    """Return the largest dense groups, each with one segment covering all its windows, or None."""
    num_copies = col("copies")
    num_windows = col("windows")
    groups = segments.groupBy(*_ROW_KEY).agg(
        count_if(col("start") == 0).alias("copies"),
        F.max(col("start") + num_windows).alias("windows"),
    )
    num_words = num_copies * (num_windows + window)
    ranked = groups.filter((num_copies > 1) & (num_words > CROWD_WORDS)).orderBy(
        num_words.desc()
    )
    if not (dense_groups := ranked.take(MAX_HOT_KEYS)):
        return None
    full_segment = when(
        num_windows > 0, array(struct(lit(0).alias("start"), num_windows))
    )
    return create_local_df(
        segments.sparkSession, dense_groups, groups.schema.toDDL()
    ).select(*_ROW_KEY, full_segment)


def _select_ambiguous_segments(shared_segments: DataFrame) -> DataFrame:
    """Select one copy of each segment that needs window-level comparison, grouped by row key."""
    distinct = (
        shared_segments.filter("differ")
        .groupBy(*_SYMBOL_KEY)
        .agg(
            count("*").alias("copies"),
            F.min(struct(*_ROW_KEY, "start", "windows")).alias("example"),
        )
    )
    representatives = distinct.select("example.*", "copies")
    return representatives.groupBy(*_ROW_KEY).agg(
        collect_list(struct("start", "windows", "copies"))
    )


def _find_unique_windows(candidates: DataFrame, window: int) -> DataFrame:
    """Return the candidate windows that occur only once, encoded as segments with zero windows."""
    windows = candidates.mapInArrow(
        partial(_generate_windows, window=window), _WINDOW_SCHEMA
    )
    location_aggs = (F.min(name).alias(name) for name in [*_ROW_KEY, "start"])
    counts = windows.groupBy(*_SYMBOL_KEY).agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    return counts.filter("copies = 1").select(
        *_ROW_KEY, "start", lit(0).alias("windows")
    )


def _generate_segments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's segments. A text shorter than a window gets one with zero windows."""
    for rows in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        words = WordSpans.of(rows["text"])
        counts = np.maximum(words.counts - window + 1, 0)
        window_starts = words.first_words(counts)
        parent_rows = parent_indices(counts)
        for chunk, offset, parse in iter_parses(words.hashes(), window_starts, window):
            (anchors, is_start), pos, row_idx = (
                parse.anchors(window),
                window_starts[chunk] - offset,
                parent_rows[chunk],
            )
            first_idx = np.flatnonzero(
                is_start[pos] | (np.diff(row_idx, prepend=-1) != 0)
            )
            pos, row_idx, num_windows = (
                pos[first_idx],
                row_idx[first_idx],
                np.diff(first_idx, append=len(pos)),
            )
            high, low = parse.top_symbols(pos, pos + num_windows + window - 1).view(
                np.int64
            )
            hashes = {"anchor": anchors[pos].view(np.int64), "high": high, "low": low}
            start = pos + offset - words.bounds[row_idx]
            yield _build_keyed_batch(
                rows, row_idx, start, windows=num_windows.astype(np.int32), **hashes
            )
        short_idx = np.flatnonzero(counts == 0)
        hashes = dict.fromkeys(["anchor", *_SYMBOL_KEY], counts[short_idx])
        yield _build_keyed_batch(
            rows,
            short_idx,
            counts[short_idx],
            windows=counts[short_idx].astype(np.int32),
            **hashes,
        )


def _generate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the windows of each row's listed segments, reparsing only those segments' words."""
    for rows in (batch[chunk] for batch in batches for chunk in chunks(batch["text"])):
        words = WordSpans.of(rows["text"])
        segments, segments_per_row = unnest(rows["stretches"])
        segment_starts, num_windows, copies = (
            field.to_numpy() for field in segments.flatten()
        )
        parent_rows = parent_indices(segments_per_row)
        lengths = num_windows + window - 1
        word_hashes = words.hashes()[
            concat_ranges(words.bounds[parent_rows] + segment_starts, lengths)
        ]
        window_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], num_windows)
        start = concat_ranges(segment_starts, num_windows)
        row_idx = np.repeat(parent_rows, num_windows)
        copies = np.repeat(copies, num_windows)
        for chunk, offset, parse in iter_parses(word_hashes, window_starts, window):
            pos = window_starts[chunk] - offset
            high, low = parse.top_symbols(pos, pos + window).view(np.int64)
            yield _build_keyed_batch(
                rows,
                row_idx[chunk],
                start[chunk],
                copies=copies[chunk],
                high=high,
                low=low,
            )


def _build_keyed_batch(
    rows: pa.RecordBatch, row_idx: np.ndarray, start: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    keys = {name: rows[name].take(row_idx) for name in _ROW_KEY}
    return pa.record_batch(keys | {"start": start.astype(np.int32)} | columns)


def _cut(texts: pa.Array, findings: pa.Array, window: int, keep_spacing: bool) -> tuple:
    words = WordSpans.of(texts) if keep_spacing else WordSpans.folded(texts)
    removal_mask = _compute_coverage_mask(words, findings, window)
    is_run_start = np.diff(removal_mask, prepend=False)
    is_run_start[words.bounds[:-1][words.counts > 0]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_ends = np.append(run_starts, len(removal_mask))[1:]
    row_idx = np.searchsorted(words.bounds, run_starts, "right") - 1
    is_removed = removal_mask[run_starts]

    def count_per_text(
        run_mask: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_idx[run_mask], weights, len(texts)).astype(np.int64)

    content = np.frombuffer(words.data, np.uint8)
    kept_runs = split_bytes(
        content, np.append(words.starts[run_starts], len(content))
    ).filter(~is_removed)
    kept_text = pc.binary_join(
        nest(kept_runs.cast(pa.string()), count_per_text(~is_removed)), ""
    )
    starts, ends = (
        (pos - words.bounds[row_idx])[is_removed].astype(np.int32)
        for pos in (run_starts, run_ends)
    )
    removed = nest(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        count_per_text(is_removed),
    )
    return (
        pc.ascii_rtrim_whitespace(kept_text),
        words.counts,
        count_per_text(is_removed, ends - starts),
        removed,
    )


def _compute_coverage_mask(
    words: WordSpans, findings: pa.Array, window: int
) -> np.ndarray:
    """Return a mask of the words covered by shared segments' windows, excluding unique windows."""
    segments, segments_per_row = unnest(findings)
    starts, num_windows = (field.to_numpy() for field in segments.flatten())
    starts = starts + np.repeat(words.bounds[:-1], segments_per_row)
    window_starts = concat_ranges(starts, num_windows)
    window_ends = np.zeros(len(words.starts), np.intp)
    window_ends[window_starts] = window_starts + window
    window_ends[starts[num_windows == 0]] = 0
    return np.maximum.accumulate(window_ends) > np.arange(len(window_ends))
