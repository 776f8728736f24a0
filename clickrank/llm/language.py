"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are interleaved with one bit per language in each slot, so ANDing an n-gram's slots gives a bitmask
of the languages that contain it. A language's score is the fraction of a text's n-grams found in
its filter, corrected for the filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    percentile,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from clickrank.functions.draws import uniform
from clickrank.llm.hashing import ngram_hashes
from clickrank.llm.kernels import apply_kernel, chunks, broadcast_model, sanitize_text
from clickrank.llm.texts import (
    SPACE,
    count_set_bits,
    to_code_points,
    pad_texts,
    concat_ranges,
)
from clickrank.plans.batches import iter_slices
from clickrank.plans.frames import (
    column,
    get_shuffle_partitions,
    create_local_df,
    unique_column_name,
    run_concurrently,
)
from clickrank.plans.lineage import materialize_parquet
from clickrank.plans.lookup import Lookup

UNDETERMINED = "und"
MIN_SCORE = 0.4
DOCUMENTS_PER_LANGUAGE = 5_000
# Maximum combined size of all language filters, which bounds the broadcast size.
MODEL_BYTES = 128 * 2**20

# Bigrams cover scripts with large alphabets; 4-grams distinguish related languages.
_NGRAM_LENGTHS = (2, 4)
# An n-gram over this many times more frequent in another language is treated as a quotation from it.
_MAX_FOREIGN_RATIO = 10
# A language's threshold is set well below a low quantile of its held-out scores.
_THRESHOLD_QUANTILE = 0.05
_THRESHOLD_MARGIN = 2 / 3
_MIN_SLOTS = 2**19
_SLOTS_PER_WORD = 64
_SLOTS_PER_NGRAM = 10
_NUM_PROBES = 2
_PROBE_BITS = 64 // _NUM_PROBES
_COUNTING_BYTES = 2**21


@dataclass(frozen=True)
class LanguageBloomFilters:
    """A language classifier backed by one Bloom filter per language.

    ``planes[j][slot]`` holds the slot's bits for languages ``8 j`` to ``8 j + 7``. Each plane's
    length is a power of two, sized for the language in it with the most n-grams. ``thresholds``
    holds the minimum score for a text to be recognized as each language.
    """

    languages: list[str]
    planes: Sequence[np.ndarray]
    false_positive_rates: np.ndarray
    thresholds: np.ndarray | float = MIN_SCORE

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
        model_bytes: int = MODEL_BYTES,
        text_col: str = "text",
        language_col: str = "lang",
    ) -> Self:
        """Fit each language's n-gram filter and score threshold on labelled rows.

        Samples about ``documents_per_language`` distinct texts per language by text hash, or all
        of them if there are fewer. Unlabelled rows and languages whose texts contain no letters
        are ignored. Texts are never truncated, and empty input gives a model with no languages.

        The number of languages and n-grams is not capped. If the filters would exceed
        ``model_bytes``, the largest get fewer slots. They still hold every n-gram, but have a
        higher false positive rate to correct for.
        """
        labelled = docs.select(
            column(language_col).cast("string").alias("lang"),
            sanitize_text(text_col).alias("text"),
        ).filter(col("lang").isNotNull())
        agg_exprs = F.count("*").alias("rows"), count_distinct(xxhash64("text"))
        language_stats = (
            labelled.groupBy("lang").agg(*agg_exprs).orderBy(desc("rows"), "lang")
        )
        text_counts = language_stats.drop("rows").collect()
        fractions = create_local_df(
            docs.sparkSession,
            [
                (lang, i, documents_per_language / n)
                for i, (lang, n) in enumerate(text_counts)
            ],
            "lang string, language int, share double",
        )
        draw = uniform(col("text"))
        sample = (
            Lookup(fractions, ["lang"])
            .join(labelled, "inner")
            .filter(draw < col("share"))
        )
        deduped = sample.select("language", "text").distinct()
        deduped = deduped.repartition(
            get_shuffle_partitions(docs.sparkSession), "language", "text"
        )
        sample = materialize_parquet(deduped, "language-sample")
        profiles = materialize_parquet(_build_ngram_profiles(sample), "language-grams")
        ngram_counts = dict(sorted(profiles.groupBy("language").count().collect()))
        names = [text_counts[lang_id]["lang"] for lang_id in ngram_counts]
        # Leave-one-out scoring: a held-out text would match only n-grams shared with another text.
        loo_model = cls(
            names,
            *_build_bloom_filters(
                profiles.filter("is_shared"), ngram_counts, model_bytes
            ),
        )
        thresholds = _calibrate_thresholds(
            loo_model.predict(sample), dict(zip(ngram_counts, names))
        )
        return cls(
            names,
            *_build_bloom_filters(profiles, ngram_counts, model_bytes),
            thresholds,
        )

    def predict(
        self, docs: DataFrame, *, text_col: str = "text", prefix: str = ""
    ) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns, prefixed by ``prefix``.

        Predicts ``und`` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties are broken by labelled row count (descending), then by language name.
        Duplicate rows are each scored.
        """
        bc_model = broadcast_model(docs.sparkSession, self)
        output_ddl = f"{prefix}lang_pred string, {prefix}score double"
        return apply_kernel(
            docs,
            lambda texts: bc_model.value.judge(texts),
            output_ddl,
            sanitize_text(text_col),
        )

    def keep_recognized(
        self, docs: DataFrame, *, min_score: float | None = None, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows whose text meets the threshold of at least one language in the model.

        Rows are returned unchanged. ``min_score`` overrides all per-language thresholds. A model
        with no languages cannot score texts, so it drops only those with no letters.
        """
        if not self.languages:
            return docs.filter(sanitize_text(text_col).rlike(r"\p{L}"))
        bc_model = broadcast_model(docs.sparkSession, self)
        flag_col = unique_column_name("known", docs)
        thresholds = self.thresholds if min_score is None else min_score

        def is_recognized(texts: pa.Array) -> tuple[np.ndarray]:
            scores, ngram_counts = bc_model.value.coverage(texts)
            return ((ngram_counts > 0) & (scores.clip(0, 1) >= thresholds).any(axis=1),)

        flagged = apply_kernel(
            docs, is_recognized, f"{flag_col} boolean", sanitize_text(text_col)
        )
        return flagged.filter(col(flag_col)).drop(flag_col)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text in a chunk."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores, ngram_counts = self.coverage(texts)
        lang = np.array(self.languages)[scores.argmax(axis=1)]
        score = scores.max(axis=1).clip(0, 1)
        return np.where(ngram_counts > 0, lang, UNDETERMINED), np.where(
            ngram_counts > 0, score, 0
        )

    def coverage(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated n-gram coverage per language, and its n-gram count."""
        hits = np.zeros((len(texts), len(self.languages)))
        ngram_counts = np.zeros(len(texts))
        for hashes, counts in _iter_ngram_hashes(texts):
            masks = (_lookup_language_masks(plane, hashes) for plane in self.planes)
            hits += count_set_bits(masks, counts)[:, : len(self.languages)]
            ngram_counts += counts
        # Scale up the observed misses, since false positives make some absent n-grams count as hits.
        misses = (ngram_counts[:, None] - hits) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        return 1 - misses / np.maximum(ngram_counts, 1)[:, None], ngram_counts


def _build_ngram_profiles(sample: DataFrame) -> DataFrame:
    """Return each language's n-grams, excluding those much more frequent in another language.

    ``is_shared`` marks n-grams that occur in more than one text of the language.
    """
    texts = sample.withColumn("owner", xxhash64("text"))
    schema = "language int, gram long, uses long, first long, last long"
    by_ngram = texts.mapInArrow(_count_ngrams, schema).groupBy("language", "gram")
    is_shared = (F.min("first") != F.max("last")).alias("is_shared")
    counts = materialize_parquet(
        by_ngram.agg(F.sum("uses").alias("uses"), is_shared), "language-counts"
    )
    totals = counts.groupBy("language").agg(F.sum("uses").alias("total"))
    rate = col("uses") / col("total")
    rates = Lookup(totals, ["language"]).join(counts, "inner").withColumn("rate", rate)
    with_max_rate = rates.withColumn(
        "highest", F.max("rate").over(Window.partitionBy("gram"))
    )
    native_ngrams = with_max_rate.filter(
        col("rate") * _MAX_FOREIGN_RATIO >= col("highest")
    )
    return native_ngrams.select("language", "gram", "is_shared")


def _compute_plane_sizes(ngram_counts: list[int], model_bytes: int) -> list[int]:
    """Return a power-of-two slot count per plane, halving the largest to fit ``model_bytes``."""
    target_slots = (max(_MIN_SLOTS, _SLOTS_PER_NGRAM * count) for count in ngram_counts)
    slots = np.array(
        [2 ** min((n - 1).bit_length(), _PROBE_BITS) for n in target_slots], int
    )
    while slots.sum() > model_bytes:
        if slots.max() == _SLOTS_PER_WORD:
            raise ValueError(
                f"{model_bytes} bytes cannot hold {len(ngram_counts)} planes of filters"
            )
        slots = slots.clip(max=slots.max() // 2)
    return slots.tolist()


def _build_bloom_filters(
    profiles: DataFrame, ngram_counts: dict[int, int], model_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return filter planes sized for ``ngram_counts``, and each language's false positive rate."""
    lang_ids = list(ngram_counts)
    groups = [lang_ids[group] for group in iter_slices(len(lang_ids), 8)]
    sizes = _compute_plane_sizes(
        [max(map(ngram_counts.get, ids)) for ids in groups], model_bytes
    )
    tasks = (
        partial(_build_filter_bits, profiles, *plane) for plane in zip(groups, sizes)
    )
    planes, false_positive_rates = [], []
    for slots, packed_filters in zip(
        sizes, run_concurrently(profiles.sparkSession, *tasks)
    ):
        plane = np.zeros(slots, np.uint8)
        for bit_index, packed in enumerate(packed_filters):
            bits = np.unpackbits(packed, bitorder="little")
            false_positive_rates.append(bits.mean() ** _NUM_PROBES)
            plane |= bits << bit_index
        planes.append(plane)
    return planes, np.array(false_positive_rates)


def _build_filter_bits(
    profiles: DataFrame, numbers: list[int], slots: int
) -> np.ndarray:
    """Return one row of packed filter bits for each language id in ``numbers``.

    Bits are set on the executors, so n-grams are never collected to the driver.
    """
    probes = (
        shiftrightunsigned("gram", probe * _PROBE_BITS) for probe in range(_NUM_PROBES)
    )
    slot = explode(array(*(probe.bitwiseAND(slots - 1) for probe in probes)))
    occupied = profiles.filter(col("language").isin(numbers)).select(
        "language", slot.alias("slot")
    )
    by_word = occupied.groupBy("language", shiftright("slot", 6).cast("int"))
    words = by_word.agg(expr("bit_or(shiftleft(1L, int(slot % 64)))")).toArrow()
    lang_ids, word_indices, word_bits = (values.to_numpy() for values in words)
    packed = np.zeros((len(numbers), slots // _SLOTS_PER_WORD), "<i8")
    packed[np.searchsorted(numbers, lang_ids), word_indices] = word_bits
    return packed.view(np.uint8)


def _calibrate_thresholds(predictions: DataFrame, names: dict[int, str]) -> np.ndarray:
    """Compute each language's threshold from its held-out scores, capped at ``MIN_SCORE``.

    The threshold is lowered for languages that score near or below ``MIN_SCORE``. This happens
    with large alphabets, where no sample covers most n-grams. Texts predicted as another language
    or as undetermined may be mislabelled, so they are excluded.
    """
    by_outcome = predictions.filter("score > 0").groupBy("language", "lang_pred")
    rows = by_outcome.agg(percentile("score", _THRESHOLD_QUANTILE)).collect()
    quantiles = {
        lang_id: score for lang_id, pred, score in rows if names.get(lang_id) == pred
    }
    return np.array(
        [
            min(MIN_SCORE, _THRESHOLD_MARGIN * quantiles.get(lang_id, 1))
            for lang_id in names
        ]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts with the min (``first``) and max (``last``) source text hash."""
    aggs = [("owner", "count"), ("owner", "min"), ("owner", "max")]
    aliases = {"owner_count": "uses", "owner_min": "first", "owner_max": "last"}
    for batch in batches:
        for lang_id in batch["language"].unique():
            lang_batch = batch.filter(pc.equal(batch["language"], lang_id))
            for chunk_slice in chunks(lang_batch["text"], _COUNTING_BYTES):
                for hashes, counts in _iter_ngram_hashes(
                    lang_batch["text"][chunk_slice]
                ):
                    text_hashes = np.repeat(
                        lang_batch["owner"][chunk_slice].to_numpy(), counts
                    )
                    occurrences = pa.table(
                        {"gram": hashes.view(np.int64), "owner": text_hashes}
                    )
                    ngram_stats = occurrences.group_by(
                        "gram", use_threads=False
                    ).aggregate(aggs)
                    ngram_stats = ngram_stats.select(["gram", *aliases]).rename_columns(
                        aliases
                    )
                    lang_ids = pa.repeat(lang_id, len(ngram_stats))
                    yield from ngram_stats.add_column(
                        0, "language", lang_ids
                    ).to_batches()


def _iter_ngram_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-gram hashes in size-bounded chunks, with each chunk's n-gram count per text.

    Texts are lowercased and padded with spaces, and each run of non-letters collapses to one space.
    """
    codes, offsets = to_code_points(pad_texts(pc.utf8_lower(texts), " ", " "))
    is_letter = np.bincount(codes) > 0
    is_letter[is_letter] = [chr(code).isalpha() for code in np.flatnonzero(is_letter)]
    letter_mask = is_letter.take(codes)
    keep_mask = letter_mask | np.roll(letter_mask, 1)
    keep_mask[offsets[:-1]] = True
    indices = np.flatnonzero(keep_mask)
    codes = np.where(letter_mask, codes, SPACE)[indices]
    offsets = np.searchsorted(indices, offsets)
    for length, chunk_slice in product(
        _NGRAM_LENGTHS, iter_slices(len(codes), _COUNTING_BYTES)
    ):
        chunk_codes = codes[chunk_slice.start : chunk_slice.stop + length - 1]
        chunk_offsets = np.clip(offsets - chunk_slice.start, 0, len(chunk_codes))
        counts = np.maximum(np.diff(chunk_offsets) - length + 1, 0)
        yield ngram_hashes(chunk_codes, length)[
            concat_ranges(chunk_offsets[:-1], counts)
        ], counts


def _lookup_language_masks(plane: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = (
        hashes >> probe * _PROBE_BITS & len(plane) - 1 for probe in range(_NUM_PROBES)
    )
    return reduce(
        np.bitwise_and, (plane.take(indices.view(np.int64)) for indices in slots)
    )
