"""Filter URLs with allow/block rules, falling back to a character language model likelihood ratio.

URLs labelled by the rules train two byte-level variable-order Markov models with Witten-Bell
smoothing (Witten and Bell, 1991). An unmatched URL is scored by the difference between its
per-byte log-likelihoods under the two models. Platt scaling (Platt, 1999), fitted on held-out
hosts, converts the score to the probability that the URL belongs to the blocked class.

The models are not pruned. The most frequent n-grams are broadcast and the rest are joined.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exp,
    explode,
    expr,
    isnotnull,
    least,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from clickrank.llm.frequent import most_frequent_ngrams
from clickrank.llm.hashing import mix64
from clickrank.llm.kernels import apply_kernel, chunks, broadcast_model, sanitize_text
from clickrank.llm.key_index import KeyIndex
from clickrank.llm.texts import (
    lengths_to_offsets,
    flatten_bytes,
    pad_texts,
    concat_ranges,
)
from clickrank.plans.batches import nest
from clickrank.plans.frames import (
    column,
    get_shuffle_partitions,
    create_local_df,
    unique_column_name,
)
from clickrank.plans.lineage import materialize_parquet
from clickrank.plans.lookup import Lookup, sample_for_skew, salted_join

NGRAM_ORDER = 5
# Number of n-grams and contexts to broadcast. Affects performance only, not scores.
MAX_MODEL_NGRAMS = 500_000
BLOCK_THRESHOLD = 0.5
# Rule lists up to this size are inlined as one expression; larger ones are joined. Verdicts are the same.
MAX_INLINE_RULES = 32

_VERDICTS = ("allow", "block")
# This bit is never set in a packed n-gram, so context keys and n-gram keys can share a table.
_CONTEXT_FLAG = 2**62
_HOLDOUT_MODULUS = 5
_SCORE_DIGITS = 3
_NEWTON_STEPS = 100


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @classmethod
    def parse(cls, line: str) -> Self:
        """Parse a line such as ``block example.com/ads/``."""
        verdict, _, name = line.strip().partition(" ")
        host, slash, path = name.strip().partition("/")
        if verdict not in _VERDICTS or not host:
            raise ValueError(
                f"expected 'allow HOST/PATH' or 'block HOST/PATH', got {line!r}"
            )
        return cls(verdict, host.lower(), slash + path)

    @property
    def name(self) -> str:
        """The concatenated host and path."""
        return self.host + self.path


# A sequence of rules or, for rule sets of any size, a DataFrame with one column per Rule field.
Rules = Sequence[Rule] | DataFrame


def apply_rules(pages: DataFrame, rules: Rules, *, url_col: str = "url") -> DataFrame:
    """Add or replace ``host``, ``path``, the longest matching ``rule``, and its ``verdict``.

    The host follows the first ``://`` and is lowercased (ASCII only). Host and path are empty if
    the URL is null or has no ``://``. Block rules win ties on length. If no rule matches, ``rule``
    and ``verdict`` are null. In a rules DataFrame, rows with a null host or an invalid verdict are
    ignored, and a null path matches every path. Duplicate rules have no effect, duplicate pages
    are preserved, and empty input gives empty output.
    """
    host, path = (
        regexp_extract(sanitize_text(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.withColumns({"host": host, "path": path})
    if not isinstance(rules, DataFrame) and len(rules) > MAX_INLINE_RULES:
        rules = create_local_df(
            pages.sparkSession, rules, "verdict string, host string, path string"
        )
    if isinstance(rules, DataFrame):
        return _join_rules(parsed, rules)
    dotted_host = concat(lit("."), "host")
    best_match = when(lit(False), _rule_result(None, None))
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule), reverse=True):
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        best_match = best_match.when(is_match, _rule_result(rule.name, rule.verdict))
    return parsed.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def classify_urls(
    pages: DataFrame,
    rules: Rules,
    *,
    block_above: float = BLOCK_THRESHOLD,
    order: int = NGRAM_ORDER,
    model_grams: int = MAX_MODEL_NGRAMS,
    url_col: str = "url",
) -> DataFrame:
    """Run :func:`apply_rules`, falling back to a :class:`UrlClassifier` for unmatched URLs.

    The classifier is trained on all rule-matched URLs, with the matched text masked so that it does
    not simply memorise the rules. Its output columns are also added. If the training data has fewer
    than two classes, all unmatched URLs are allowed.
    """
    urls = pages.select(column(url_col).alias("url"))
    examples = apply_rules(urls, rules).select(
        _mask_rule_match().alias("url"), "verdict"
    )
    classifier = UrlClassifier.fit(examples, order=order, model_grams=model_grams)
    scored = apply_rules(
        classifier.score(pages, url_col=url_col), rules, url_col=url_col
    )
    prediction = when(col("block_chance") > block_above, "block").otherwise("allow")
    return scored.withColumn("verdict", coalesce("verdict", prediction))


class NgramProbabilities:
    """Lookup table of each model's direct (per n-gram) and escape (per context) probabilities."""

    def __init__(self, entries: pa.Table) -> None:
        keys, row_idx = np.unique(
            entries["gram"].to_numpy().view(np.uint64), return_index=True
        )
        probs = np.column_stack([entries[verdict] for verdict in _VERDICTS])
        self._index = KeyIndex(mix64(keys))
        self._values = np.vstack([probs[row_idx], np.zeros(2)])

    def lacks(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys missing from the table."""
        return self._index.find(mix64(keys)) == self._index.absent

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        """Return probabilities of shape (keys, models), using ``default`` for missing keys."""
        row_idx = self._index.find(mix64(keys))
        return np.where(
            (row_idx == self._index.absent)[:, None],
            default,
            self._values.take(row_idx, axis=0),
        )


@dataclass(frozen=True)
class MarkovModelPair:
    """Markov models of allowed and blocked URLs, stored as two columns over a shared set of n-grams.

    ``stored`` holds all entries, or is None if ``frequent`` already contains them all.
    """

    frequent: NgramProbabilities
    stored: DataFrame | None
    order: int

    @classmethod
    def fit(cls, counts: DataFrame, order: int, model_grams: int) -> Self:
        """Convert counts to probabilities and collect about ``model_grams`` of the most frequent entries."""
        count_cols = {verdict: col(f"{verdict}_uses") for verdict in _VERDICTS}
        context = shiftright("gram", 8) + _CONTEXT_FLAG
        direct_cols, escape_cols = [], []
        for verdict, count in count_cols.items():
            # Witten-Bell: each distinct next byte (at most 256 per context) adds one count for unseen bytes.
            denominator = F.sum(count + least(count, lit(1)))
            direct_prob = try_divide(
                count, denominator.over(Window.partitionBy("context"))
            )
            direct_cols.append(coalesce(direct_prob, lit(0.0)).alias(verdict))
            escape_prob = try_divide(count_if(count > 0), denominator)
            escape_cols.append(coalesce(escape_prob, lit(1.0)).alias(verdict))
        counts = counts.withColumns(
            {"uses": sum(count_cols.values()), "context": context}
        )
        contexts = counts.groupBy("context").agg(F.sum("uses"), *escape_cols)
        entries = materialize_parquet(
            counts.select("gram", "uses", *direct_cols).union(contexts), "url-chances"
        )
        if entries.count() <= model_grams:
            return cls(NgramProbabilities(entries.drop("uses").toArrow()), None, order)
        frequent = most_frequent_ngrams(
            entries.withColumn("model", lit(0)), model_grams, "model"
        )
        collected = NgramProbabilities(frequent.select("gram", *_VERDICTS).toArrow())
        return cls(collected, entries.drop("uses"), order)

    def with_ratio(self, pages: DataFrame, url_col: str) -> DataFrame:
        """Add or replace ``log_ratio``, which is positive for URLs more likely under the block model."""
        frequent = broadcast_model(pages.sparkSession, self.frequent)
        kernel = partial(_log_likelihood_ratios, frequent=frequent, order=self.order)
        if self.stored is None:
            return apply_kernel(
                pages, kernel, "log_ratio double", _normalize_url(url_col)
            )
        key_col, ratio_col = (
            unique_column_name(name, pages) for name in ("spelling", "ratio")
        )
        urls = pages.select(_normalize_url(url_col).alias("url")).distinct()
        enriched = self._with_rare_entries(urls, frequent)
        scored = apply_kernel(
            enriched, kernel, f"{ratio_col} double", col("url"), col("rare")
        )
        ratios = materialize_parquet(
            scored.select(col("url").alias(key_col), ratio_col), "url-ratios"
        )
        joined = Lookup(ratios, [key_col]).join(
            pages.withColumn(key_col, _normalize_url(url_col))
        )
        return joined.withColumn("log_ratio", col(ratio_col)).drop(key_col, ratio_col)

    def _with_rare_entries(self, urls: DataFrame, frequent: Broadcast) -> DataFrame:
        """Add a ``rare`` column with the non-broadcast model entries needed to score each ``url``."""
        partitioned = urls.repartition(get_shuffle_partitions(urls.sparkSession), "url")
        urls = materialize_parquet(
            partitioned.withColumn("number", monotonically_increasing_id()),
            "url-spellings",
        )
        kernel = partial(_find_rare_keys, frequent=frequent, order=self.order)

        def explode_rare_keys(df: DataFrame) -> DataFrame:
            with_keys = apply_kernel(df, kernel, "keys array<long>", col("url"))
            return with_keys.select(
                "number", explode(array_distinct("keys")).alias("gram")
            )

        skew_sample = explode_rare_keys(sample_for_skew(urls))
        matched = salted_join(
            explode_rare_keys(urls), self.stored, ["gram"], "inner", probe=skew_sample
        )
        entries = collect_list(struct("gram", *_VERDICTS)).alias("rare")
        return urls.join(matched.groupBy("number").agg(entries), "number", "left")


@dataclass(frozen=True)
class UrlClassifier:
    """A pair of Markov models and a logistic ``curve`` (slope, intercept) calibrating their log ratio."""

    models: MarkovModelPair
    curve: tuple[float, float] | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        *,
        order: int = NGRAM_ORDER,
        model_grams: int = MAX_MODEL_NGRAMS,
    ) -> Self:
        """Train on all distinct (``url``, ``verdict``) rows whose verdict is allow or block.

        Contexts are up to ``order`` bytes long, and about ``model_grams`` n-grams are broadcast.
        Calibration holds out 20% of hosts and scores them with models trained on the rest. If either
        split would be missing a class, 20% of URLs are held out instead.
        """
        if not 0 <= order <= 6:
            raise ValueError(f"the order must be from 0 to 6, not {order}")
        labelled = examples.filter(col("verdict").isin(*_VERDICTS))
        deduped = labelled.select(
            _normalize_url("url").alias("spelling"), "verdict"
        ).distinct()
        deduped = materialize_parquet(deduped, "url-examples")
        host_holdout, url_holdout = (
            pmod(xxhash64(key), lit(_HOLDOUT_MODULUS)) == 0
            for key in (substring_index("spelling", "/", 1), "spelling")
        )
        split_labels = deduped.select(host_holdout, "verdict").distinct().collect()
        deduped = deduped.withColumn(
            "held_out", host_holdout if len(split_labels) == 4 else url_holdout
        )
        counts = materialize_parquet(_count_ngrams(deduped, order), "url-grams")

        def fit_models(ngram_counts: DataFrame) -> MarkovModelPair:
            sums = (
                F.sum(f"{verdict}_uses").alias(f"{verdict}_uses")
                for verdict in _VERDICTS
            )
            return MarkovModelPair.fit(
                ngram_counts.groupBy("gram").agg(*sums), order, model_grams
            )

        holdout = deduped.filter("held_out").withColumn(
            "url", concat(lit("://"), "spelling")
        )
        scored = fit_models(counts.filter("NOT held_out")).with_ratio(holdout, "url")
        num_classes = len({row.verdict for row in split_labels})
        return cls(fit_models(counts), _calibrate(scored) if num_classes == 2 else None)

    def score(self, pages: DataFrame, *, url_col: str = "url") -> DataFrame:
        """Add or replace ``log_ratio`` and ``block_chance``. Null URLs are scored as empty strings.

        ``block_chance`` is null unless the training data contained both classes.
        """
        scored = self.models.with_ratio(pages, url_col)
        if self.curve is None:
            return scored.withColumn("block_chance", lit(None).cast("double"))
        slope, intercept = self.curve
        allow_odds = exp(-slope * col("log_ratio") - intercept)
        return scored.withColumn("block_chance", 1 / (1 + allow_odds))


def _join_rules(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Match each distinct (host, path) to its longest rule by joining on host suffix and path prefix.

    Only the prefix lengths used by a suffix's rules are tried. Every join is many-to-one, so the
    cost per address is bounded by its path length, even for a host with a million rules.
    """
    valid_rules = rules.filter(col("verdict").isin(*_VERDICTS) & isnotnull("host"))
    keys = (col("host").alias("suffix"), coalesce("path", lit("")).alias("prefix"))
    rule_table = materialize_parquet(
        valid_rules.groupBy(*keys).agg(F.max("verdict").alias("verdict")), "url-rules"
    )
    prefix_lengths = rule_table.groupBy("suffix").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    [max_labels] = rule_table.agg(F.max(size(split("suffix", r"\.")))).first()

    addresses = materialize_parquet(
        parsed.select("host", "path").distinct(), "url-addresses"
    )
    num_labels = least(size(split("host", r"\.")), lit(max_labels or 1))
    suffixes = addresses.withColumn("labels", explode(sequence(lit(1), num_labels)))
    suffixes = suffixes.withColumn(
        "suffix", expr("substring_index(host, '.', -labels)")
    )
    host_matches = Lookup(prefix_lengths, ["suffix"]).join(suffixes, "inner")
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = explode(transform(valid_lengths, lambda length: left("path", length)))
    candidates = host_matches.select("host", "path", "suffix", prefixes.alias("prefix"))
    matches = Lookup(rule_table, ["suffix", "prefix"]).join(candidates, "inner")

    rule_name = concat("suffix", "prefix")
    match_col = unique_column_name("chosen", parsed)
    priority = struct(
        F.length(rule_name).alias("length"),
        "verdict",
        "suffix",
        rule_name.alias("rule"),
    )
    best_matches = materialize_parquet(
        matches.groupBy("host", "path").agg(F.max(priority).alias(match_col)),
        "url-fits",
    )
    joined = Lookup(best_matches, ["host", "path"]).join(parsed)
    result_cols = {field: col(match_col)[field] for field in ("rule", "verdict")}
    return (
        joined.select(*map(column, parsed.columns), match_col)
        .withColumns(result_cols)
        .drop(match_col)
    )


def _mask_rule_match() -> Column:
    """Replace the host suffix and path prefix of ``url`` that its rule matched with a slash."""
    suffix_len = F.length(substring_index("rule", "/", 1))
    after_host = regexp_extract(sanitize_text("url"), "(?s)://[^/?#]*(.*)", 1)
    remainder = substr(after_host, F.length("rule") - suffix_len + 1)
    return concat(
        lit("://"), left("host", F.length("host") - suffix_len), lit("/"), remainder
    )


def _rule_result(name: str | None, verdict: str | None) -> Column:
    return struct(lit(name), lit(verdict)).cast("struct<rule: string, verdict: string>")


def _normalize_url(url_col: str) -> Column:
    """Lowercase the URL and strip its scheme to produce the model input."""
    return regexp_replace(lower(sanitize_text(url_col)), "^[a-z0-9+.-]*://", "")


def _extract_ngrams(urls: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the packed n-grams for each context length, and the number of positions per URL.

    Each n-gram packs a byte or end marker together with its context and the context length.
    """
    data, offsets = flatten_bytes(pad_texts(urls, "\x02" * order, "\x03"))
    byte_values = np.frombuffer(data, np.uint8).astype(np.uint64)
    lengths = np.diff(offsets) - order
    positions = concat_ranges(offsets[:-1] + order, lengths)
    grams_by_order = [byte_values[positions]]
    for lag in range(1, order + 1):
        grams_by_order.append(
            grams_by_order[-1] + (byte_values[positions - lag] << 8 * lag) + 2**56
        )
    return grams_by_order, lengths


def _to_context_keys(grams: np.ndarray) -> np.ndarray:
    return grams >> 8 | _CONTEXT_FLAG


def _find_rare_keys(
    urls: pa.Array, *, frequent: Broadcast, order: int
) -> tuple[pa.Array]:
    """Return each URL's n-gram and context keys that are missing from the broadcast table."""
    grams_by_order, lengths = _extract_ngrams(urls, order)
    key_arrays = [*grams_by_order, *map(_to_context_keys, grams_by_order)]
    is_rare = np.column_stack([frequent.value.lacks(keys) for keys in key_arrays])
    counts = np.add.reduceat(is_rare.sum(axis=1), lengths_to_offsets(lengths)[:-1])
    return (
        nest(pa.array(np.column_stack(key_arrays)[is_rare].view(np.int64)), counts),
    )


def _log_likelihood_ratios(
    urls: pa.Array, rare: pa.Array | None = None, *, frequent: Broadcast, order: int
) -> np.ndarray:
    """Return each URL's mean per-byte log-likelihood ratio (block model minus allow model)."""
    tables = [frequent.value]
    if rare is not None:
        tables.append(NgramProbabilities(pa.Table.from_struct_array(rare.flatten())))
    grams_by_order, lengths = _extract_ngrams(urls, order)
    probs = np.full(2, 1 / 256)
    for grams in grams_by_order:
        # Interpolate with the next shorter context, weighted by the escape probability.
        direct, escape = 0.0, 1.0
        for table in tables:
            direct = table.get(grams, direct)
            escape = table.get(_to_context_keys(grams), escape)
        probs = direct + escape * probs
    return np.diff(
        np.add.reduceat(np.log(probs), lengths_to_offsets(lengths)[:-1])
        / lengths[:, None]
    ).T


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    schema = "held_out boolean, verdict string, gram long, uses long"
    partial_counts = examples.mapInArrow(
        partial(_count_partition_ngrams, order=order), schema
    )
    indicators = {
        verdict: (col("verdict") == verdict).cast("long") for verdict in _VERDICTS
    }
    sums = (
        F.sum(indicators[verdict] * col("uses")).alias(f"{verdict}_uses")
        for verdict in _VERDICTS
    )
    return partial_counts.groupBy("held_out", "gram").agg(*sums)


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(["held_out", "verdict"], use_threads=False)
        for group in groups.aggregate([("spelling", "list")]).to_struct_array():
            urls = group["spelling_list"].values
            for chunk in chunks(urls):
                packed = np.concatenate(_extract_ngrams(urls[chunk], order)[0]).view(
                    np.int64
                )
                grams, counts = pa.array(packed).value_counts().flatten()
                key_cols = {
                    name: pa.repeat(group[name], len(grams)) for name in groups.keys
                }
                yield pa.record_batch(key_cols | {"gram": grams, "uses": counts})


def _calibrate(scored: DataFrame) -> tuple[float, float]:
    """Fit a logistic regression on binned log ratios, weakly regularised towards slope 1, intercept 0."""
    bins = scored.groupBy(F.round("log_ratio", _SCORE_DIGITS))
    histogram = bins.agg(F.count("*"), count_if(col("verdict") == "block")).toArrow()
    ratios, url_counts, block_counts = (
        v.to_numpy() for v in histogram.sort_by(histogram.column_names[0])
    )
    features = np.column_stack([ratios, np.ones(len(ratios))])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(features @ coefs / 2)
        gradient = features.T @ (url_counts * probs - block_counts) + coefs - prior
        hessian = (features.T * url_counts * probs * (1 - probs)) @ features + np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient)
    return float(coefs[0]), float(coefs[1])
