"""Rule-based quality filtering as a short-circuit cascade, using only built-in Spark functions.

A document is dropped at the first rule it fails, and the remaining rules are skipped. Ordering
rules by rejection rate per unit cost minimizes the expected work (Hellerstein and Stonebraker,
1993), so both are estimated on a sample. Rule order affects cost, never which documents are kept.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clickrank.plans.frames import column, unique_column_name
from clickrank.plans.lineage import materialize_parquet

SAMPLE_DOCUMENTS = 1_000
REPEAT_WINDOW = 8

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_MIN_SECONDS = 0.005


@dataclass(frozen=True)
class TextMetrics:
    """Quality metrics computed from a text and its words, so the text is tokenized only once."""

    content: Column
    words: Column

    @property
    def n_words(self) -> Column:
        """The number of words."""
        return size(self.words).cast("long")

    @property
    def word_chars(self) -> Column:
        """The total number of code points across all words."""
        return length(concat_ws("", self.words)).cast("long")

    @property
    def n_symbols(self) -> Column:
        """The number of symbols typical of code, tables and decorative markup."""
        return self.matches("[#*$%&|<>]")

    @property
    def lines(self) -> Column:
        """The non-blank lines."""
        return F.filter(split(self.content, "\n"), lambda line: _trim_line(line) != "")

    @property
    def n_lines(self) -> Column:
        """The number of non-blank lines."""
        return size(self.lines).cast("long")

    @property
    def n_dup_lines(self) -> Column:
        """The number of non-blank lines that duplicate an earlier line."""
        return _let(self.lines, _count_duplicates).cast("long")

    @property
    def n_repeat_words(self) -> Column:
        """The number of words covered by repeated n-grams of length :data:`REPEAT_WINDOW`."""
        starts = sequence(lit(1), size(self.words) - REPEAT_WINDOW + 1)

        def get_ngram(start: Column) -> Column:
            return F.slice(self.words, start, REPEAT_WINDOW)

        # Hashes rule out repeats for most texts, so n-gram strings are built only for the rest.
        hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
        ngrams = transform(
            starts,
            lambda start: struct(
                concat_ws(" ", get_ngram(start)).alias("words"), start.alias("at")
            ),
        )
        return (
            when(self.n_words <= REPEAT_WINDOW, 0)
            .when(_let(hashes, _count_duplicates) == 0, 0)
            .otherwise(
                _let(
                    _let(sort_array(ngrams), _find_repeated_window_starts),
                    _count_covered_words,
                )
            )
        )

    def matches(self, pattern: str) -> Column:
        """Count the matches of a regular expression in the text."""
        return regexp_count(self.content, lit(pattern)).cast("long")


class Rule(NamedTuple):
    """A named predicate for rejecting a text."""

    name: str
    rejects: Callable[[TextMetrics], Column]


def too_short(n_words: Column) -> Column:
    """Check whether a text has fewer than 20 words."""
    return n_words < 20


def is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    """Check whether repeated n-grams cover more than 30% of the words."""
    return 100 * n_repeat_words > 30 * n_words


BASE_RULES = (
    Rule("too_short", lambda metrics: too_short(metrics.n_words)),
    Rule(
        "repeated_words",
        lambda metrics: is_too_repetitive(metrics.n_repeat_words, metrics.n_words),
    ),
)

# Based on Rae et al. (2021), excluding the English-specific rules.
STYLE_RULES = (
    Rule("symbols", lambda metrics: 10 * metrics.n_symbols > metrics.n_words),
    Rule(
        "word_length",
        lambda metrics: ~metrics.word_chars.between(
            3 * metrics.n_words, 10 * metrics.n_words
        ),
    ),
    Rule(
        "repeated_lines",
        lambda metrics: (metrics.n_dup_lines > 2)
        & (10 * metrics.n_dup_lines > 3 * metrics.n_lines),
    ),
    Rule(
        "words_without_letters",
        lambda metrics: 10
        * metrics.matches(
            rf"(?<!{_WORD_CHAR_PATTERN})[^\p{{L}}\x20\x09-\x0D]++(?!{_WORD_CHAR_PATTERN})"
        )
        > 3 * metrics.n_words,
    ),
    Rule(
        "capitals", lambda metrics: 2 * metrics.matches(r"\p{Lu}") > metrics.word_chars
    ),
    Rule(
        "bullet_lines",
        lambda metrics: 10 * metrics.matches(r"(?md)^[ \t]*+[•‣▪*-]")
        > 9 * metrics.n_lines,
    ),
    Rule(
        "cut_off_lines",
        lambda metrics: 10 * metrics.matches(r"(?md)(…|\.\.\.)\r?$")
        > 3 * metrics.n_lines,
    ),
)


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and runtime in seconds, measured on a sample."""

    rule: Rule
    rejected: float
    seconds: float


@dataclass(frozen=True)
class RuleCascade:
    """Rules and their estimates, in evaluation order."""

    estimates: Sequence[RuleEstimate]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = BASE_RULES + STYLE_RULES,
        *,
        sample_documents: int = SAMPLE_DOCUMENTS,
        text_col: str = "text",
    ) -> Self:
        """Estimate rule costs and rejection rates on about ``sample_documents`` random rows."""
        texts = docs.select(column(text_col).alias("text"))
        fraction = min(sample_documents / max(texts.count(), 1), 1.0)
        sample, metrics = with_words(
            materialize_parquet(texts.sample(fraction, seed=0), "quality-sample"),
            "text",
        )

        def benchmark(*conditions: Column) -> tuple[list[float], float]:
            stats = sample.agg(
                F.max(metrics.n_words), *(avg(c.cast("int")) for c in conditions)
            )
            start_time = time.perf_counter()
            [(_, *rates)] = stats.collect()
            return [rate or 0.0 for rate in rates], time.perf_counter() - start_time

        conditions = [rule.rejects(metrics) for rule in rules]
        # Compute rejection rates first so that per-rule timings exclude warm-up.
        rejection_rates, _ = benchmark(*conditions)
        _, overhead = benchmark()
        costs = [
            max(benchmark(condition)[1] - overhead, _MIN_SECONDS)
            for condition in conditions
        ]
        return cls.ordered(list(map(RuleEstimate, rules, rejection_rates, costs)))

    @classmethod
    def ordered(cls, estimates: Sequence[RuleEstimate]) -> Self:
        """Sort by descending rejections per second; break ties by lower cost, then input order."""
        return cls(
            sorted(estimates, key=lambda e: (-e.rejected / e.seconds, e.seconds))
        )

    def first_failure(self, metrics: TextMetrics) -> Column:
        """Return the name of the first rule that rejects the text, or null if none does."""
        failure = when(lit(False), "")
        for rule, _, _ in self.estimates:
            failure = failure.when(rule.rejects(metrics), rule.name)
        return failure

    def judge(
        self, docs: DataFrame, *, text_col: str = "text", into: str = "failed"
    ) -> DataFrame:
        """Add or replace the column ``into`` with the :meth:`first_failure` of each row.

        Null texts are treated as empty, so they fail only the minimum word count rule. Duplicate
        rows are each evaluated.
        """
        content = _content(text_col)
        failure = _let(
            _words(content),
            lambda words: self.first_failure(TextMetrics(content, words)),
        )
        return docs.withColumn(into, failure)

    def keep(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Return the rows that pass every rule, unchanged."""
        failed_col = unique_column_name("failed", docs)
        return (
            self.judge(docs, text_col=text_col, into=failed_col)
            .filter(isnull(failed_col))
            .drop(failed_col)
        )


def with_words(docs: DataFrame, text_col: str) -> tuple[DataFrame, TextMetrics]:
    """Return ``docs`` with a temporary words column, and a :class:`TextMetrics` backed by it."""
    content = _content(text_col)
    words_col = unique_column_name("words", docs)
    # Unlike a projected column, a generator's output is never inlined into higher-order functions.
    return docs.withColumn(words_col, explode(array(_words(content)))), TextMetrics(
        content, col(words_col)
    )


def _content(text_col: str) -> Column:
    return coalesce(column(text_col).cast("string"), lit(""))


def _words(content: Column) -> Column:
    for whitespace in "\t\n\v\f\r":
        content = replace(content, lit(whitespace), lit(" "))
    return array_remove(split(content, " "), "")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return get(transform(array(value), lambda bound_value: body(bound_value)), 0)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _find_repeated_window_starts(ordered: Column) -> Column:
    def is_duplicate(ngram: Column, idx: Column) -> Column:
        prev_words, next_words = (
            get(ordered, idx + offset)["words"] for offset in (-1, 1)
        )
        return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

    return sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    covered_counts = transform(
        starts,
        lambda start, idx: least(get(starts, idx + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(
        covered_counts, lit(0).cast("long"), lambda acc, count: acc + count
    )
