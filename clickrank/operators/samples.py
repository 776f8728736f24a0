"""Training samples for the attention model: a candidate title, a click history and a label.

A denormalised sample takes 6 kB, nearly all of it titles duplicated across samples. Samples are
therefore built, stored and shuffled as two tables: log lines that reference articles by number,
and one row of tokens per article. :meth:`Samples.dense` joins them into the denormalised form.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from clickrank.functions import arrays
from clickrank.functions.elements import item_of, parse_label
from clickrank.operators.catalogue import (
    ARTICLE_KEY,
    assign_article_numbers,
    tokenize_articles,
    encode_words,
)
from clickrank.operators.impressions import (
    LINE_KEY,
    ImpressionFilter,
    parse_id_list,
    explode_article_ids,
    normalize_lists,
)
from clickrank.plans.frames import spread
from clickrank.plans.lookup import Lookup, sample_for_skew
from clickrank.shape import SampleShape
from clickrank.sources.schemas import LIST_FIELDS

SAMPLE_LINES_SCHEMA = (
    "line_no bigint, split string, history array<bigint>, "
    "samples array<struct<pos: int, article: bigint, label: int>>"
)
ARTICLE_TOKENS_SCHEMA = "id string, split string, article bigint, tokens array<int>"
# A task sorts one row per article reference in its lines. This many lines fit without spilling.
LINES_PER_TASK = 2**14


@dataclass(frozen=True)
class Samples:
    """Sample lines and the article tokens they reference.

    See :data:`SAMPLE_LINES_SCHEMA` and :data:`ARTICLE_TOKENS_SCHEMA`.
    """

    lines: DataFrame
    articles: DataFrame
    shape: SampleShape

    def dense(self) -> DataFrame:
        """Return one row per sample, with ``cand`` and ``hist`` padded to their full shape."""
        clicked_titles = transform(
            "clicks.tokens", lambda tokens: arrays.pad_title(tokens, self.shape)
        )
        hist = arrays.pad_history(clicked_titles, self.shape)
        return self._join_titles({"tokens": col("tokens")}, {"hist": hist})

    def digests(
        self, *, fingerprints: bool = False, beside: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per sample, with the history reduced to its length and a checksum.

        ``hist_sum`` is the sum of ``token id * slot * position``, so two builds can be compared row
        by row. The optional ``fingerprint`` is a hash of the sample's padded ``cand`` and ``hist``.
        ``beside`` names extra array columns of ``lines``, one value per sample, to pass through.
        """
        hist_sum = arrays.position_weighted_sum(col("clicks.checksum"))
        title_cols = {"checksum": arrays.position_weighted_sum(col("tokens"))}
        history_cols = {"hist_len": size("clicks"), "hist_sum": hist_sum}
        if not fingerprints:
            return self._join_titles(title_cols, history_cols, beside)
        hashes = transform(
            "clicks.tokens",
            lambda title, slot: when(size(title) > 0, xxhash64(slot, title)),
        )
        history_cols["fingerprint"] = aggregate(
            hashes,
            lit(None).cast("long"),
            lambda acc, x: coalesce(acc.bitwiseXOR(x), acc, x),
        )
        samples = self._join_titles(
            {**title_cols, "tokens": col("tokens")}, history_cols, beside
        )
        return samples.withColumn("fingerprint", xxhash64("cand", "fingerprint"))

    def totals(self) -> DataFrame:
        """Return the sample count, positive count and token id sums for each split."""
        samples = self._join_titles(
            {"total": arrays.total(col("tokens"))},
            {"hist_total": arrays.total(col("clicks.total"))},
        )
        return samples.groupBy("split").agg(
            count("*").alias("samples"),
            count_if(col("label") == 1).alias("positives"),
            F.sum(arrays.total(col("cand"))).alias("cand_total"),
            coalesce(F.sum("hist_total"), lit(0)).alias("hist_total"),
        )

    def _join_titles(
        self,
        title_cols: dict[str, Column],
        history_cols: dict[str, Column],
        beside: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per sample, with its candidate's tokens and ``history_cols``.

        ``history_cols`` are computed from the line's ``clicks``, an array of structs that hold
        the ``title_cols`` of each clicked article.
        """
        fields = dict.fromkeys(("article", "tokens", *title_cols))
        titles = Lookup(
            self.articles.withColumns(title_cols).select(*fields), ["article"]
        )
        if titles.is_broadcast:
            lines = _join_titles_broadcast(self.lines, titles, list(title_cols), beside)
        else:
            lines = _join_titles_shuffle(self.lines, titles, beside)
        cand = arrays.pad_title(col("tokens"), self.shape).alias("cand")
        samples = lines.withColumns(history_cols).select(
            *LINE_KEY, *history_cols, inline("shown")
        )
        return samples.select(
            "line_no", "pos", "split", "label", cand, *history_cols, *beside
        )


def _join_titles_broadcast(
    lines: DataFrame, titles: Lookup, click_fields: Sequence[str], beside: Sequence[str]
) -> DataFrame:
    """Build each line's ``clicks`` and ``shown`` arrays with one broadcast join to ``titles``."""
    article_refs = posexplode(concat("history", "samples.article")).alias(
        "place", "article"
    )
    sample_idx = col("place") - size("history")
    exploded = _repartition_by_line(lines).select("*", article_refs)
    exploded = exploded.select(
        *LINE_KEY,
        "article",
        when(sample_idx < 0, col("place")).alias("slot"),
        *(get("samples", sample_idx)[field].alias(field) for field in ("pos", "label")),
        *(get(name, sample_idx).alias(name) for name in beside),
    )
    clicks = arrays.collect_in_order("slot", *click_fields, where=isnotnull("slot"))
    impressions = collect_list(
        when(isnull("slot"), struct("pos", "label", "tokens", *beside))
    )
    by_line = titles.join(exploded).groupBy(*LINE_KEY)
    return by_line.agg(clicks.alias("clicks"), impressions.alias("shown"))


def _join_titles_shuffle(
    lines: DataFrame, titles: Lookup, beside: Sequence[str]
) -> DataFrame:
    """Shuffle variant of :func:`_join_titles_broadcast` for a catalogue too large to broadcast."""
    keep_cols = (*LINE_KEY, "history", "samples", *beside)
    history_len = size("history")

    def build_impression(sample: Column, sample_idx: Column) -> Column:
        return struct(
            *(sample[field].alias(field) for field in ("pos", "label")),
            get("found", history_len + sample_idx)["tokens"].alias("tokens"),
            *(get(name, sample_idx).alias(name) for name in beside),
        )

    lookup_keys = concat("history", "samples.article")
    clicks = F.slice("found", 1, history_len)
    return titles.gather(
        lines.select(*keep_cols), "line_no", lookup_keys, keep_cols
    ).select(
        *LINE_KEY,
        clicks.alias("clicks"),
        transform("samples", build_impression).alias("shown"),
    )


def build_article_index(news: DataFrame) -> Lookup:
    """Build a lookup from article id to ``article`` number, for joining onto a log."""
    return Lookup(assign_article_numbers(news), ARTICLE_KEY)


def build_article_tokens(
    news: DataFrame, vocabulary: DataFrame, title_len: int
) -> DataFrame:
    """Encode a catalogue as :data:`ARTICLE_TOKENS_SCHEMA`, dropping out-of-vocabulary words."""
    words = tokenize_articles(
        news.withColumn("article", col("line_no")), title_len, "article"
    )
    return encode_words(words, Lookup(vocabulary, ["token"])).drop("tokens_in_place")


def sample_lines(
    log: DataFrame,
    index: Lookup,
    slots: int,
    shown: ImpressionFilter = ImpressionFilter.LABELLED,
) -> DataFrame:
    """Convert a log to :data:`SAMPLE_LINES_SCHEMA`, dropping articles missing from ``index``."""
    if not index.is_broadcast:
        return _build_sample_lines_shuffle(log, index, slots, shown)
    in_history = col("in_history")
    history = arrays.collect_in_order("pos", "article", where=in_history)["article"]
    samples = arrays.collect_in_order("pos", "article", "label", where=~in_history)
    return (
        index.join(explode_article_ids(_repartition_by_line(log), shown), "inner")
        .groupBy(*LINE_KEY)
        .agg(F.slice(history, 1, slots).alias("history"), samples.alias("samples"))
        .filter(size("samples") > 0)
    )


def _build_sample_lines_shuffle(
    log: DataFrame, index: Lookup, slots: int, shown: ImpressionFilter
) -> DataFrame:
    """Shuffle variant of :func:`sample_lines` for a catalogue too large to broadcast."""
    keep_cols = (*LINE_KEY, *LIST_FIELDS)
    history_len = size("history")

    def build_sample(element: Column, pos: Column) -> Column:
        article = get("found", history_len + pos)["article"]
        fields = (
            pos.alias("pos"),
            article.alias("article"),
            parse_label(element).alias("label"),
        )
        return when(shown.takes(element) & article.isNotNull(), struct(*fields))

    lookup_keys = concat("history", transform("impressions", item_of))
    history = F.slice(array_compact(F.slice("found.article", 1, history_len)), 1, slots)
    samples = array_compact(transform("impressions", build_sample))
    # Add "samples" first: in a single select, the lambda's "history" would resolve to the new alias.
    return (
        index.gather(
            log.select(*keep_cols), "line_no", lookup_keys, keep_cols, normalize_lists
        )
        .withColumn("samples", samples)
        .select(*LINE_KEY, history.alias("history"), "samples")
        .filter(size("samples") > 0)
    )


def count_samples(lines: DataFrame) -> int:
    """Return the total number of elements in the ``samples`` arrays of ``lines``."""
    [(num_samples,)] = lines.agg(F.sum(array_size("samples.label"))).collect()
    return num_samples or 0


def resolve_histories(
    log: DataFrame,
    catalogue: Lookup,
    slots: int,
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Drop unknown ids from each line's history, then keep its first or last ``slots`` clicks.

    ``clicks`` is an array of structs, oldest first, with ``id`` and the catalogue's non-key columns.
    ``dropped_unknown`` counts the unmatched ids and ``dropped_known`` the truncated clicks.
    """
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', got {keep!r}")
    lines = _resolve_known_clicks(log, catalogue)
    known_clicks = col("known")
    truncated_history = (
        F.slice(known_clicks, 1, slots)
        if keep == "first"
        else arrays.last(known_clicks, slots)
    )
    return lines.select(
        *LINE_KEY,
        truncated_history.alias("clicks"),
        (col("ids") - size(known_clicks)).cast("int").alias("dropped_unknown"),
        greatest(size(known_clicks) - slots, lit(0)).alias("dropped_known"),
    )


def _resolve_known_clicks(log: DataFrame, catalogue: Lookup) -> DataFrame:
    """Return each line's history length (``ids``) and ordered catalogue matches (``known``)."""
    fields = [name for name in catalogue.table.columns if name not in ARTICLE_KEY]
    if catalogue.is_broadcast:
        history = posexplode_outer(parse_id_list(log, "history")).alias("place", "id")
        matched_clicks = arrays.collect_in_order(
            "place", "id", *fields, where=isnotnull(fields[0])
        )
        return (
            catalogue.join(_repartition_by_line(log).select(*LINE_KEY, history))
            .groupBy(*LINE_KEY)
            .agg(matched_clicks.alias("known"), count("id").alias("ids"))
        )

    def build_click(article: Column, pos: Column) -> Column:
        article_cols = (article[name].alias(name) for name in fields)
        click = struct(
            pos.alias("place"), get("history", pos).alias("id"), *article_cols
        )
        return when(article[fields[0]].isNotNull(), click)

    keep_cols = (*LINE_KEY, "history")
    parse = partial(normalize_lists, names=["history"])
    lines = catalogue.gather(
        log.select(*keep_cols), "line_no", col("history"), keep_cols, parse
    )
    known_clicks = array_compact(transform("found", build_click))
    return lines.select(
        *LINE_KEY, known_clicks.alias("known"), size("history").alias("ids")
    )


def _repartition_by_line(log: DataFrame) -> DataFrame:
    """Repartition by ``line_no`` before a broadcast join to avoid shuffling the joined rows.

    The partition count is set explicitly because Spark would base it on the size of the compact
    input, which the join makes many times larger.
    """
    num_partitions = math.ceil(log.count() / LINES_PER_TASK)
    if num_partitions <= 1:
        return spread(log.repartition("line_no"), "line_no")
    return log.repartition(
        max(num_partitions, log.sparkSession.sparkContext.defaultParallelism), "line_no"
    )
