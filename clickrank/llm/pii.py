"""Detect PII using bootstrapped contextual extraction (based on Agichtein and Gravano, 2000).

Identifiers with a verifiable format serve as seeds. Their surrounding words become patterns, such
as ``call <id>``, and the patterns and the distinct values they match form a bipartite graph over
the corpus. Each iteration scores patterns by the confidence of their values, and values by the
patterns trusted so far. This discovers identifiers that format checks miss, such as phone numbers
without a country code, which in turn reveal more patterns. Nothing is added for identifiers that
have no characteristic context.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import count
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    lit,
    log1p,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.llm.identifiers import (
    MIN_DISTINCTIVE_LENGTH,
    PREFILTER_PATTERN,
    Span,
    contexts,
    sort_spans,
    mask_spans,
    find_identifiers,
    is_on_word_boundaries,
)
from clickrank.llm.kernels import (
    Kernel,
    apply_kernel,
    chunks,
    broadcast_model,
    text_digest,
    sanitize_text,
)
from clickrank.plans.frames import (
    column,
    content_digest,
    create_local_df,
    unique_column_name,
    union,
)
from clickrank.plans.lineage import ScratchSpace
from clickrank.plans.lookup import Lookup, salted_join
from clickrank.plans.sizes import measure_table_size

MIN_CONFIDENCE = 0.8
# Approximate size of the user-supplied seeds matched in each pass over the texts.
SEED_BYTES = 16 * 2**20

# Values of unknown kind penalize a pattern less than ordinary words or values of another kind.
_UNKNOWN_WEIGHT = 0.25
# Smoothing prior: the initial miss count, so a few chance matches cannot make a pattern trusted.
_PRIOR_MISSES = 2

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_MENTION_SCHEMA = "text binary, start int, end int, value string, kind string, pattern string, misses long"
_PATTERN_SCHEMA = "pattern string, kind string, confidence double"

# Yields (span, pattern, misses) for a text's mentions; pattern and misses may both be None.
_MentionExtractor = Callable[[str], Iterable[tuple[Span, str | None, int | None]]]


@dataclass(frozen=True)
class PiiModel:
    """A PII model bootstrapped from a corpus, to be applied to that same corpus.

    ``patterns`` lists each trusted ``pattern`` with its ``kind`` and ``confidence``.
    ``discoveries`` holds the ``spans`` that format checks miss, keyed by ``text`` digest.
    """

    patterns: DataFrame
    discoveries: DataFrame

    @classmethod
    def bootstrap(
        cls,
        docs: DataFrame,
        *,
        seeds: DataFrame | None = None,
        min_confidence: float = MIN_CONFIDENCE,
        iterations: int | None = None,
        text_col: str = "text",
    ) -> Self:
        """Fit a model on all of ``docs``. Duplicate texts and values add no evidence.

        ``seeds`` optionally supplies more known identifiers by ``kind`` and ``value``, such as
        customer numbers or usernames. They are matched exactly on word boundaries, regardless of
        format. Values are hashed before anything is stored or shuffled.

        A value discovered by trusted patterns is detected throughout the corpus. Values too short
        to be distinctive are detected only next to a trusted pattern. Texts are never truncated,
        and empty input produces an empty model.

        Iteration continues until the trusted patterns and their kinds converge. To avoid silently
        missing identifiers, a ``RuntimeError`` is raised if they cycle or are still changing in
        the last of the allowed ``iterations``.
        """
        scratch = ScratchSpace(docs.sparkSession)
        texts = docs.select(sanitize_text(text_col).alias("text"))
        mentions = scratch.write(
            "mentions", _extract_all_mentions(texts, seeds, scratch)
        )
        seed_values = (
            mentions.dropna(subset="kind")
            .groupBy("value")
            .agg(F.min("kind").alias("kind"))
        )
        values = seed_values = seed_values.withColumn("confidence", lit(1.0))

        edges = scratch.write(
            "edges", _build_pruned_edges(mentions, scratch, min_confidence)
        )
        patterns = create_local_df(docs.sparkSession, [], _PATTERN_SCHEMA)
        short_span_dfs = []
        if not edges.isEmpty():
            patterns, values = _iterate_until_converged(
                edges, seed_values, scratch, min_confidence, iterations
            )
            short_span_dfs = (
                []
                if patterns.isEmpty()
                else [_find_short_candidates(texts, patterns, scratch)]
            )

        unlabeled_mentions = mentions.where("kind IS NULL").select(
            "text", "start", "end", "value"
        )
        matched_mentions = salted_join(unlabeled_mentions, values, ["value"], "inner")
        spans = union(
            [matched_mentions, mentions.where("pattern IS NULL"), *short_span_dfs]
        )
        spans = spans.select("text", *Span._fields)
        by_text = (
            spans.distinct().groupBy("text").agg(collect_list(struct(*Span._fields)))
        )
        return cls(
            patterns, scratch.write("discoveries", by_text.toDF("text", "spans"))
        )

    def find(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add or replace ``base_spans`` (format matches) and ``spans`` (including discoveries).

        Both list ``(kind, start, end)`` with code point offsets, sorted by start, and are empty
        for null texts. Duplicate rows are each annotated.
        """
        return self._annotate(
            docs,
            _list_spans_kernel,
            f"base_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}",
            text_col,
        )

    def redact(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Replace each PII span with a tag such as ``[EMAIL]``, preserving other data and nulls."""
        redacted_col = unique_column_name("redacted", docs)
        annotated = self._annotate(
            docs, _mask_spans_kernel, f"{redacted_col} string", text_col
        )
        return annotated.withColumn(
            text_col, coalesce(redacted_col, column(text_col))
        ).drop(redacted_col)

    def _annotate(
        self, docs: DataFrame, kernel: Kernel, fields: str, text_col: str
    ) -> DataFrame:
        digest_col = unique_column_name("digest", docs)
        discovered_col = unique_column_name("discovered", docs)
        span_lookup = Lookup(
            self.discoveries.toDF(digest_col, discovered_col), [digest_col]
        )
        joined = span_lookup.join(docs.withColumn(digest_col, text_digest(text_col)))
        annotated = apply_kernel(
            joined, kernel, fields, sanitize_text(text_col), col(discovered_col)
        )
        return annotated.drop(digest_col, discovered_col)


def _extract_all_mentions(
    texts: DataFrame, seeds: DataFrame | None, scratch: ScratchSpace
) -> DataFrame:
    """Extract all mentions with their patterns, plus a null-pattern row per ``seeds`` match."""
    if seeds is None:
        return _extract_mentions(texts, contexts)
    seeds = (
        seeds.select("kind", col("value").cast("string")).dropna().where("value != ''")
    )
    n_blocks = max(math.ceil(measure_table_size(seeds).bytes / SEED_BYTES), 1)
    mention_dfs = []
    for block_id in range(n_blocks):
        block = seeds.where(pmod(xxhash64("value"), lit(n_blocks)) == block_id)
        automaton = ahocorasick.Automaton()
        for kind, value in sorted(block.toLocalIterator(), reverse=True):
            automaton.add_word(value, (kind, len(value)))
        automaton.make_automaton()
        seed_broadcast = broadcast_model(texts.sparkSession, automaton)
        extractor = (
            partial(_extract_seeded_contexts, seed_broadcast)
            if len(automaton)
            else contexts
        )
        mention_dfs.append(
            scratch.write(
                f"mentions-{block_id}", _extract_mentions(texts, extractor, telltale="")
            )
        )
        seed_broadcast.destroy()
    return union(mention_dfs)


def _extract_seeded_contexts(
    seeds: Broadcast, text: str
) -> Iterator[tuple[Span, str | None, int | None]]:
    matches = (
        Span(kind, last_idx + 1 - length, last_idx + 1)
        for last_idx, (kind, length) in seeds.value.iter(text)
    )
    seed_spans = [
        span for span in matches if is_on_word_boundaries(text, span.start, span.end)
    ]
    base_offsets = {span[1:] for span in find_identifiers(text)} if seed_spans else ()
    seed_spans = [span for span in seed_spans if span[1:] not in base_offsets]
    yield from ((span, None, None) for span in seed_spans)
    yield from contexts(text, seed_spans)


def _find_short_candidates(
    texts: DataFrame, patterns: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Find short candidates that match a trusted pattern and label them with its kind."""

    def extract_short_contexts(text: str) -> Iterator[tuple[Span, str, int]]:
        for span, pattern, misses in contexts(text, least_length=1):
            if not span.kind and span.end - span.start < MIN_DISTINCTIVE_LENGTH:
                yield span, pattern, misses

    short_mentions = scratch.write(
        "short", _extract_mentions(texts, extract_short_contexts).drop("kind", "value")
    )
    by_span = (
        Lookup(patterns, ["pattern"])
        .join(short_mentions, "inner")
        .groupBy("text", "start", "end")
    )
    return by_span.agg(F.max(struct("confidence", "kind"))["kind"].alias("kind"))


def _extract_mentions(
    texts: DataFrame, lister: _MentionExtractor, telltale: str = PREFILTER_PATTERN
) -> DataFrame:
    schema = StructType.fromDDL(_MENTION_SCHEMA)
    kernel = partial(
        _extract_mention_batches, lister, telltale, to_arrow_schema(schema)
    )
    return texts.mapInArrow(kernel, schema).withColumn("value", xxhash64("value"))


def _build_pruned_edges(
    mentions: DataFrame, scratch: ScratchSpace, min_confidence: float
) -> DataFrame:
    """Build the pattern-value edges, pruning patterns that can never reach ``min_confidence``.

    A pattern's maximum confidence assumes that all of its values are seeds.
    """
    by_pair = mentions.where("pattern IS NOT NULL").groupBy("pattern", "value")
    pairs = scratch.write("pairs", by_pair.agg(F.max("misses").alias("misses")))
    totals = pairs.groupBy("pattern").agg(
        F.count("*").alias("fillers"), (F.sum("misses") + _PRIOR_MISSES).alias("misses")
    )
    max_confidence = col("fillers") / (col("fillers") + col("misses"))
    candidate_patterns = totals.where(max_confidence >= min_confidence)
    return salted_join(pairs.drop("misses"), candidate_patterns, ["pattern"], "inner")


def _iterate_until_converged(
    edges: DataFrame,
    seeds: DataFrame,
    scratch: ScratchSpace,
    min_confidence: float,
    max_iterations: int | None,
) -> tuple[DataFrame, DataFrame]:
    """Rescore patterns and values until the trusted patterns converge, then return both."""
    values = seeds
    trusted_digest = content_digest(seeds.limit(0))
    seen_states = set()
    for iteration in count() if max_iterations is None else range(max_iterations):
        scored = _score_patterns(edges, values).where(
            col("confidence") >= min_confidence
        )
        patterns = scratch.write(f"patterns-{iteration}", scored)
        prev_digest = trusted_digest
        trusted_digest = content_digest(patterns.select("pattern", "kind"))
        if trusted_digest == prev_digest:
            return patterns, values
        # Confidences are rounded, so a run that never converges must revisit an earlier state.
        if (state := content_digest(patterns)) in seen_states:
            raise RuntimeError(
                f"the trusted patterns go round in a cycle by iteration {iteration + 1}"
            )
        seen_states.add(state)
        values = scratch.write(
            f"values-{iteration}", _score_values(edges, patterns, seeds)
        )
        if iteration:
            scratch.release(f"patterns-{iteration - 1}")
            scratch.release(f"values-{iteration - 1}")
    raise RuntimeError(
        f"the trusted patterns still change after {max_iterations} iterations"
    )


def _score_patterns(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Return each pattern's most likely kind, with its fraction of the evidence as confidence."""
    labeled_edges = salted_join(edges, values, ["value"], "inner")
    by_kind = labeled_edges.groupBy("pattern", "fillers", "misses", "kind").agg(
        F.sum(col("confidence").cast("decimal(20, 6)")).alias("support")
    )
    by_pattern = by_kind.groupBy("pattern", "fillers", "misses").agg(
        F.max(struct("support", "kind")).alias("best"), F.sum("support").alias("known")
    )
    unknown = col("fillers") - col("known")
    evidence = col("known") + _UNKNOWN_WEIGHT * unknown + col("misses")
    confidence = (col("best.support") / evidence).alias("confidence")
    return by_pattern.select("pattern", "best.kind", confidence)


def _score_values(edges: DataFrame, patterns: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each value's most likely kind, scored by a noisy-OR over its trusted patterns."""
    votes = salted_join(edges, patterns, ["pattern"], "inner").groupBy("value", "kind")
    confidence = F.round(1 - exp(F.sum(log1p(-col("confidence")))), 6)
    predictions = votes.agg(confidence.alias("confidence")).withColumn(
        "is_seed", lit(False)
    )
    best = F.max(struct("is_seed", "confidence", "kind")).alias("best")
    by_value = predictions.unionByName(seeds.withColumn("is_seed", lit(True))).groupBy(
        "value"
    )
    return by_value.agg(best).select("value", "best.kind", "best.confidence")


def _iter_selected_texts(texts: pa.Array, mask: pa.Array) -> Iterator[tuple[int, str]]:
    row_indices = np.flatnonzero(mask)
    return zip(row_indices.tolist(), texts.take(row_indices).to_pylist())


def _extract_mention_batches(
    lister: _MentionExtractor,
    telltale: str,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            texts, mentions = batch["text"][chunk], []
            for _, text in _iter_selected_texts(
                texts, pc.match_substring_regex(texts, telltale)
            ):
                digest = sha256(text.encode()).digest()
                mentions += [
                    (digest, start, end, text[start:end], kind, pattern, misses)
                    for (kind, start, end), pattern, misses in lister(text)
                ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(mentions, pa.struct(schema))
            )


def _iter_text_spans(
    texts: pa.Array, discovered: pa.Array
) -> Iterator[tuple[int, str, list, list]]:
    candidate_mask = pc.or_(
        pc.match_substring_regex(texts, PREFILTER_PATTERN), discovered.is_valid()
    )
    for row_idx, text in _iter_selected_texts(texts, candidate_mask):
        base_spans = find_identifiers(text)
        discovered_spans = (Span(**span) for span in discovered[row_idx].as_py() or ())
        yield row_idx, text, base_spans, sort_spans([*base_spans, *discovered_spans])


def _list_spans_kernel(texts: pa.Array, discovered: pa.Array) -> tuple[list, list]:
    base_spans = [[]] * len(texts)
    spans = [[]] * len(texts)
    for row_idx, _, row_base_spans, row_spans in _iter_text_spans(texts, discovered):
        base_spans[row_idx], spans[row_idx] = row_base_spans, row_spans
    return base_spans, spans


def _mask_spans_kernel(texts: pa.Array, discovered: pa.Array) -> tuple[list]:
    redacted = [None] * len(texts)
    for row_idx, text, _, spans in _iter_text_spans(texts, discovered):
        redacted[row_idx] = mask_spans(text, spans) if spans else None
    return (redacted,)
