"""Audit what each filter in a cleaning pipeline removes, for every possible filter order.

The corpus is scanned once and aggregated to a count per *mask*, the bitmask of filters that a
document fails. In any order, a document is removed at the first step whose filter is in its mask.
Orders with a common prefix have consecutive lexicographic ranks, computed from the Lehmer code, so
a mask's removals cover a few rank intervals. These form a difference array: the mask's count is
added at the start of each interval and subtracted at its end, and a cumulative sum over the ranks
gives the totals for every order.
"""

import json
import string
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    create_map,
    from_json,
    get,
    lit,
    posexplode,
    raise_error,
    row_number,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from clickrank.llm.kernels import apply_kernel, text_digest, sanitize_text
from clickrank.llm.terms import TermCounts
from clickrank.llm.texts import WHITESPACE_TO_SPACE, flatten_bytes
from clickrank.plans.frames import column, create_local_df, unique_column_name, union
from clickrank.plans.lineage import materialize_parquet
from clickrank.plans.lookup import Lookup

# Limits the broadcast size: seven filters have 5,040 orders and about 36,000 intervals.
MAX_FILTERS = 7
SYMBOLS = b"#$%&*|"

_CELL_COLUMNS = ("filter_order", "filter", "documents", "fails", "unique_fails")
_RESULT_COLUMNS = frozenset(
    "part filter_order step kept removed redundant unique_fails shapley filter".split()
)
_TEXT_STATS_SCHEMA = (
    "n_words long, n_distinct long, n_chars long, n_capitals long, n_symbols long"
)


def standard_filters() -> dict[str, Column]:
    """Return failure conditions for five common filters on :func:`compute_text_stats` columns."""
    word_count = col("n_words")
    return {
        "A": word_count < 200,
        "B": 100 * col("n_distinct") < 50 * word_count,
        "C": 100 * col("n_capitals") > 3 * col("n_chars"),
        "D": col("n_symbols") > 0,
        "E": col("is_copy"),
    }


def compute_text_stats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace the text column with the statistics that filters use, scanning the texts once.

    Adds ``n_words``, ``n_distinct`` (distinct words), ``n_chars`` (code points), ``n_capitals`` (A
    to Z), ``n_symbols`` (see :data:`SYMBOLS`) and ``is_copy`` (a smaller id has the same text).
    Rows that tie for a text's smallest id or have a null id are not flagged as duplicates. Null
    text is treated as empty, and statistics are exact for texts of any length. Existing columns
    with these names are replaced, and the rest are preserved. Empty input produces empty output.
    """
    row_id_col, digest_col, min_id_col = (
        unique_column_name(name, docs) for name in ("id", "digest", "first")
    )
    keyed = docs.withColumns(
        {row_id_col: column(id_col), digest_col: text_digest(text_col)}
    )
    stats = materialize_parquet(
        apply_kernel(
            keyed, _text_stats_kernel, _TEXT_STATS_SCHEMA, sanitize_text(text_col)
        ).drop(column(text_col)),
        "measures",
    )
    id_ranges = stats.groupBy(digest_col).agg(
        F.min(row_id_col).alias(min_id_col), F.max(row_id_col).alias(row_id_col)
    )
    duplicates = materialize_parquet(
        id_ranges.filter(col(min_id_col) < col(row_id_col)).drop(row_id_col), "copied"
    )
    is_duplicate = coalesce(col(min_id_col) < col(row_id_col), lit(False))
    flagged = (
        Lookup(duplicates, [digest_col]).join(stats).withColumn("is_copy", is_duplicate)
    )
    return flagged.drop(row_id_col, digest_col, min_id_col)


def audit_filter_orders(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Count documents per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``filters`` maps names to failure conditions, and ``filter_order`` is those names joined by
    ``separator``. The count columns are:

    - ``kept`` and ``removed``: remaining after the step, and removed by it;
    - ``redundant``: failing the step's ``filter``, but removed earlier;
    - ``unique_fails``: failing that filter and no other;
    - one per entry in ``losses``: removed at the step and matching the entry's condition;
    - ``shapley``: the filter's ``removed`` summed over all orders. Divide by the number of orders
      to get the filter's Shapley value.

    Null conditions are false, a null part becomes the empty string, and duplicate rows all count.
    Other columns of ``docs`` are ignored. Empty input has no parts and produces no rows.
    """
    names, losses = list(filters), dict(losses or {})
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(
            f"an audit of all orders takes 1 to {MAX_FILTERS} filters, not {names}"
        )
    if conflicts := _RESULT_COLUMNS.intersection(map(str.lower, losses)):
        raise ValueError(
            f"a loss cannot be called {sorted(conflicts)}, as columns of the audit are"
        )
    loss_cols = {name: f"loss_{i}" for i, name in enumerate(losses)}
    metrics = {
        "removed": lit(True),
        **{loss_cols[name]: losses[name] for name in losses},
    }
    mask = sum(when(filters[name], 1 << i).otherwise(0) for i, name in enumerate(names))
    part = coalesce(lit(part).cast("string"), lit(""))
    mask_counts = docs.groupBy(part.alias("part"), mask.alias("mask")).agg(
        *(count_if(condition).alias(name) for name, condition in metrics.items())
    )
    mask_counts = materialize_parquet(mask_counts, "masks")
    deltas = _build_difference_arrays(mask_counts, len(names), list(metrics))
    cells = (
        union([_build_audit_grid(mask_counts, names, separator), deltas])
        .groupBy("part", "rank", "step")
        .agg(
            *(F.max(name).alias(name) for name in _CELL_COLUMNS),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics),
        )
    )
    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    return cells.withColumns(
        {name: F.sum(name).over(rank_window) for name in metrics}
    ).select(
        "part",
        "filter_order",
        "step",
        (col("documents") - F.sum("removed").over(step_window)).alias("kept"),
        "removed",
        (col("fails") - col("removed")).alias("redundant"),
        "unique_fails",
        *(col(loss_col).alias(name) for name, loss_col in loss_cols.items()),
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
        "filter",
    )


def rank_orders_by_cost(audit: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the ``cost`` over all parts and 1-based rank (``place``) of each ``filter_order``.

    Every order keeps the same documents, but a filter incurs its unit cost in ``costs`` only for
    documents that reach it. Ties are broken by order name. A missing cost raises an error, and an
    empty audit produces no rows. Ranking runs in one task with a row per order, so at most 5,040.
    """
    cost_map = create_map(
        *(lit(value) for name in costs for value in (name, float(costs[name])))
    )
    missing_cost_error = raise_error(
        concat(lit("no cost is given for the filter "), "filter")
    )
    unit_cost = coalesce(try_element_at(cost_map, "filter"), missing_cost_error)
    input_count = F.sum(col("kept") + col("removed")).alias("reached")
    steps = audit.groupBy("filter_order", "filter").agg(input_count)
    # Sum in ascending order so that equal-cost orders tie exactly in floating point.
    step_costs = sort_array(collect_list(unit_cost * col("reached")))
    total_cost = aggregate(step_costs, lit(0.0), lambda acc, x: acc + x).alias("cost")
    cost_rank = row_number().over(Window.orderBy("cost", "filter_order"))
    return steps.groupBy("filter_order").agg(total_cost).withColumn("place", cost_rank)


def lehmer_rank(prefix: Sequence[int], num_filters: int) -> int:
    """Return the lexicographic rank of the first filter order that starts with ``prefix``."""
    digits = (
        i - sum(used < i for used in prefix[:step]) for step, i in enumerate(prefix)
    )
    return sum(
        digit * factorial(num_filters - 1 - step) for step, digit in enumerate(digits)
    )


def removal_intervals(mask: int, num_filters: int) -> Iterator[tuple[int, range]]:
    """Yield ``(step, ranks)`` for the orders that remove a document with ``mask`` at that step."""
    failed = [i for i in range(num_filters) if mask >> i & 1]
    passed = [i for i in range(num_filters) if i not in failed]
    for step in range(1, len(passed) + 2):
        for prefix in permutations(passed, step - 1):
            for failed_filter in failed:
                start_rank = lehmer_rank((*prefix, failed_filter), num_filters)
                yield step, range(
                    start_rank, start_rank + factorial(num_filters - step)
                )


def _build_difference_arrays(
    mask_counts: DataFrame, num_filters: int, metric_cols: Sequence[str]
) -> DataFrame:
    """Return the metric deltas at each interval endpoint, keyed by part, rank and step."""
    endpoints = (
        (mask, step, rank, sign)
        for mask in range(2**num_filters)
        for step, ranks in removal_intervals(mask, num_filters)
        for rank, sign in ((ranks.start, 1), (ranks.stop, -1))
        if rank < factorial(num_filters)
    )
    endpoints = create_local_df(
        mask_counts.sparkSession, endpoints, "mask int, step int, rank int, sign int"
    )
    deltas = ((col("sign") * col(name)).alias(name) for name in metric_cols)
    return mask_counts.join(broadcast(endpoints), "mask").select(
        "part", "rank", "step", *deltas
    )


def _build_audit_grid(
    mask_counts: DataFrame, names: Sequence[str], separator: str
) -> DataFrame:
    """Return a row per part, rank and step, with the values that do not depend on earlier steps."""

    def count_documents(condition: Column) -> Column:
        return F.sum(when(condition, col("removed")).otherwise(0))

    mask = col("mask")
    filter_stats = (
        struct(
            lit(name).alias("filter"),
            count_documents(mask.bitwiseAND(1 << i) != 0).alias("fails"),
            count_documents(mask == 1 << i).alias("unique_fails"),
        )
        for i, name in enumerate(names)
    )
    part_stats = mask_counts.groupBy("part").agg(
        F.sum("removed").alias("documents"), array(*filter_stats).alias("facts")
    )
    orders_json = json.dumps(list(permutations(range(len(names)))))
    ranked_orders = posexplode(from_json(lit(orders_json), "array<array<int>>")).alias(
        "rank", "order"
    )
    order_stats = part_stats.select("*", ranked_orders).withColumn(
        "facts", transform("order", lambda i: get("facts", i))
    )
    steps = order_stats.select(
        "*",
        array_join("facts.filter", separator).alias("filter_order"),
        posexplode("facts").alias("place", "own"),
    ).withColumn("step", col("place") + 1)
    return steps.select("part", "rank", "step", "filter_order", "documents", "own.*")


def _text_stats_kernel(texts: pa.Array) -> list:
    term_counts, (data, offsets) = TermCounts.of(
        texts, WHITESPACE_TO_SPACE
    ), flatten_bytes(texts)
    content = np.frombuffer(data, np.uint8)

    def count_characters(characters: bytes) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters))
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask[content]), offsets))

    char_counts = pc.utf8_length(texts).to_numpy()
    uppercase_counts = count_characters(string.ascii_uppercase.encode())
    return [
        term_counts.totals,
        np.diff(term_counts.bounds),
        char_counts,
        uppercase_counts,
        count_characters(SYMBOLS),
    ]
