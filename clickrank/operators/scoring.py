"""Score and rank the impressions in log lines with one or more models."""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clickrank.functions.elements import item_of
from clickrank.functions.scores import quantize_score
from clickrank.operators.impressions import (
    ImpressionFilter,
    parse_item_fields,
    normalize_lists,
)
from clickrank.plans.vector_table import VectorStep, apply_steps
from clickrank.sources.schemas import LIST_FIELDS


class Scorer(Protocol):
    """A model that scores log lines from their ``inputs`` columns and ``item_ids``."""

    inputs: Sequence[str]

    def step(self, output_col: str) -> VectorStep:
        """Return a step that adds ``output_col``, with a score or null for each of ``item_ids``."""


def score_lines(
    log: DataFrame, scorers: Mapping[str, Scorer], *keep_cols: str
) -> DataFrame:
    """Return one row per line, with an ``impressions`` array and aligned scores from each scorer.

    All models score a line in the same task, so comparing them needs no extra pass or join.
    """
    passthrough_cols = list(dict.fromkeys(("line_no", *keep_cols, "impressions")))
    input_cols = (column for scorer in scorers.values() for column in scorer.inputs)
    lines = log.select(*dict.fromkeys((*passthrough_cols, *input_cols)))
    list_cols = [name for name in LIST_FIELDS if name in lines.columns]

    def parse(df: DataFrame) -> DataFrame:
        item_ids = transform("impressions", item_of)
        return normalize_lists(df, list_cols).withColumn("item_ids", item_ids)

    steps = [scorer.step(name) for name, scorer in scorers.items()]
    return apply_steps(lines, steps, passthrough_cols, key="line_no", parse=parse)


def score_impressions(
    log: DataFrame,
    scorers: Mapping[str, Scorer],
    *keep_cols: str,
    shown: ImpressionFilter = ImpressionFilter.LABELLED
) -> DataFrame:
    """Return one row per impression, with ``pos``, ``item_id``, ``label`` and each model's score."""
    lines = score_lines(shown.lines(log), scorers, *keep_cols)
    element = col("element")
    exploded = lines.select("*", posexplode("impressions").alias("pos", "element"))
    return exploded.filter(shown.takes(element)).select(
        *(name for name in lines.columns if name not in ("impressions", *scorers)),
        *parse_item_fields(element, col("pos")),
        *(get(name, "pos").alias(name) for name in scorers),
    )


def sort_by_score(shown: ImpressionFilter) -> Column:
    """Stable-sort a line's impressions by descending score, with unscored impressions last.

    Each is a struct with ``pos``, ``item_id``, ``label``, ``score`` and a ``standing`` sort key
    that is equal for ties.
    """

    def build_entry(element: Column, pos: Column) -> Column:
        score = get("score", pos)
        entry = struct(
            coalesce(0.0 - quantize_score(score), lit(float("inf"))).alias("standing"),
            *parse_item_fields(element, pos),
            score.alias("score"),
        )
        return when(shown.takes(element), entry)

    return sort_array(array_compact(transform("impressions", build_entry)))


def rank_impressions(log: DataFrame, scorer: Scorer, *keep_cols: str) -> DataFrame:
    """Return each line's ``ranked_ids``, its number of ``scored`` items and its ``top_score``."""
    lines = score_lines(log, {"score": scorer}, *keep_cols).withColumn(
        "ranking", sort_by_score(ImpressionFilter.ANY)
    )
    return lines.select(
        "line_no",
        *keep_cols,
        col("ranking.item_id").alias("ranked_ids"),
        size(array_compact("ranking.score")).alias("scored"),
        get("ranking.score", 0).alias("top_score"),
    )
