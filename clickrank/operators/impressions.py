"""Parse and explode the impression lists of log lines."""

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from clickrank.functions import elements
from clickrank.functions.scores import is_binary
from clickrank.functions.text import pieces
from clickrank.sources.schemas import LIST_FIELDS, UNLABELLED_SPLIT

LINE_KEY = ("line_no", "split")


class ImpressionFilter(Enum):
    """Selects which elements of an impression list a job processes."""

    BINARY = auto()
    LABELLED = auto()
    ANY = auto()

    def takes(self, element: Column) -> Column:
        """Return whether ``element`` passes the filter.

        BINARY accepts labels 0 and 1, LABELLED any integer label, and ANY also unlabelled ids.
        """
        if self is ImpressionFilter.ANY:
            return elements.is_candidate(element)
        if self is ImpressionFilter.LABELLED:
            return elements.is_labelled(element)
        return elements.is_labelled(element) & is_binary(elements.parse_label(element))

    def lines(self, log: DataFrame) -> DataFrame:
        """Drop log lines that clearly have no matching element, without splitting their lists."""
        return (
            log
            if self is ImpressionFilter.ANY
            else log.filter(concat_ws("", "impressions").contains("-"))
        )


def parse_id_list(log: DataFrame, col_name: str) -> Column:
    """Parse a list column stored as a string, array or scalar into an array of non-empty strings."""
    data_type = log.schema[col_name].dataType
    if isinstance(data_type, StringType):
        return pieces(col(col_name))
    values = col(col_name) if isinstance(data_type, ArrayType) else array(col_name)
    strings = coalesce(values.cast("array<string>"), array())
    return F.filter(strings, lambda value: value != "")


def normalize_lists(log: DataFrame, names: Sequence[str] = LIST_FIELDS) -> DataFrame:
    """Convert the given list columns to string arrays with :func:`parse_id_list`."""
    return log.withColumns({name: parse_id_list(log, name) for name in names})


def explode_elements(log: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``impressions`` into ``pos`` and ``element``, including malformed elements."""
    return log.select(
        *keep_cols,
        posexplode(parse_id_list(log, "impressions")).alias("pos", "element"),
    )


def explode_impressions(
    log: DataFrame, *keep_cols: str, shown: ImpressionFilter = ImpressionFilter.LABELLED
) -> DataFrame:
    """Return one row per impression, with ``keep_cols``, ``pos``, ``item_id`` and ``label``."""
    element = col("element")
    filtered = explode_elements(shown.lines(log), *keep_cols).filter(
        shown.takes(element)
    )
    return filtered.select(*keep_cols, *parse_item_fields(element, col("pos")))


def parse_impressions(log: DataFrame, shown: ImpressionFilter) -> Column:
    """Parse impressions like :func:`explode_impressions`, but into one struct array per line."""
    items = transform(
        parse_id_list(log, "impressions"),
        lambda element, pos: when(
            shown.takes(element), struct(*parse_item_fields(element, pos))
        ),
    )
    return array_compact(items)


def find_rejected_elements(log: DataFrame) -> DataFrame:
    """Return the elements whose required label is missing or invalid, with the ``reason``."""
    element = col("element")
    label_withheld = (col("split") == UNLABELLED_SPLIT) & elements.is_unlabelled(
        element
    )
    return (
        explode_elements(log, *LINE_KEY)
        .filter(~label_withheld & ~elements.is_labelled(element))
        .select(
            "line_no",
            "pos",
            "split",
            "element",
            elements.rejection_reason(element).alias("reason"),
        )
    )


def explode_article_ids(log: DataFrame, shown: ImpressionFilter) -> DataFrame:
    """Explode history and impression article ids in one pass; ``in_history`` marks the source."""
    normalized = normalize_lists(log.select(*LINE_KEY, *LIST_FIELDS))
    exploded = normalized.select(
        *LINE_KEY, size("history").alias("clicks"), concat(*LIST_FIELDS).alias("both")
    ).select(*LINE_KEY, "clicks", posexplode_outer("both").alias("place", "element"))
    element = col("element")
    position = col("place")
    history_len = col("clicks")
    in_history = position < history_len
    return exploded.filter(in_history | shown.takes(element)).select(
        *LINE_KEY,
        in_history.alias("in_history"),
        when(in_history, position).otherwise(position - history_len).alias("pos"),
        when(in_history, element).otherwise(elements.item_of(element)).alias("id"),
        when(~in_history, elements.parse_label(element)).alias("label"),
    )


def parse_item_fields(element: Column, pos: Column) -> list[Column]:
    """Return ``pos``, ``item_id`` and ``label`` columns for a labelled or unlabelled element."""
    return [
        pos.alias("pos"),
        elements.item_of(element).alias("item_id"),
        elements.parse_label(element).alias("label"),
    ]
