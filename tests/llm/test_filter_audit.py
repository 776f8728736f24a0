"""Test the filter audit against a brute-force simulation of every filter order."""

import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, lit

from clickrank.llm import jobs, jobs_sql, terms
from clickrank.llm.filter_audit import (
    audit_filter_orders,
    lehmer_rank,
    compute_text_stats,
    rank_orders_by_cost,
    removal_intervals,
)
from clickrank.plans.frames import create_local_df
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    read_table_records,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_clashing_columns,
    split_words,
)

MEASURES = ["n_words", "n_distinct", "n_chars", "n_capitals", "n_symbols"]


def compute_measures(text):
    text, words = text or "", split_words(text)
    capitals, symbols = (
        len(re.findall(pattern, text)) for pattern in ("[A-Z]", "[#$%&*|]")
    )
    return len(words), len(set(words)), len(text), capitals, symbols


def simulate_filter_orders(group_key, docs, names):
    """Return the expected audit rows for ``docs``, a list of (failed filters, loss flags) pairs."""
    audit_rows, total_removed = [], Counter()
    for order in permutations(names):
        remaining, already_removed = docs, []
        for step, name in enumerate(order, 1):
            removed = [doc for doc in remaining if name in doc[0]]
            remaining = [doc for doc in remaining if name not in doc[0]]
            redundant = sum(name in failed for failed, _ in already_removed)
            unique = sum(failed == {name} for failed, _ in docs)
            losses = (
                sum(loss_flags[i] for _, loss_flags in removed)
                for i in range(len(docs[0][1]))
            )
            counts = (len(remaining), len(removed), redundant, unique, *losses)
            audit_rows.append((name, (group_key, "".join(order), step, *counts)))
            already_removed += removed
            total_removed[name] += len(removed)
    return [(*row, total_removed[name], name) for name, row in audit_rows]


def test_job_matches_brute_force_simulation(spark, corpus_dir):
    labels = {row["doc_id"]: row for row in read_table_records(corpus_dir, "labels")}
    docs_by_lang, seen = {}, set()
    for row in sorted(
        read_table_records(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        text, label = row["text"] or "", labels.get(row["doc_id"], {})
        words, distinct, chars, capitals, symbols = compute_measures(text)
        failure_flags = (
            words < 200,
            2 * distinct < words,
            100 * capitals > 3 * chars,
            symbols > 0,
        )
        failed = {
            name
            for name, has_failed in zip("ABCDE", (*failure_flags, text in seen))
            if has_failed
        }
        seen.add(text)
        loss_flags = (label.get("quality") == 1, label.get("toxic") == 1)
        docs_by_lang.setdefault(row["lang"] or "", []).append((failed, loss_flags))
    expected = [
        audit_row
        for group in docs_by_lang.items()
        for audit_row in simulate_filter_orders(*group, "ABCDE")
    ]
    audit = jobs.audit_filters(spark, corpus_dir)
    assert len(expected) == 600 * len(docs_by_lang)
    assert_rows(audit, expected)
    assert_matches_sql(audit, corpus_dir, jobs_sql.FILTER_ORDER_COUNTS)
    assert "NestedLoop" not in get_query_plan(
        audit
    ) and "Cartesian" not in get_query_plan(audit)


def test_job_matches_sql_with_broadcast_disabled(spark, odd_dir, without_broadcasts):
    assert_matches_sql(
        jobs.audit_filters(spark, odd_dir), odd_dir, jobs_sql.FILTER_ORDER_COUNTS
    )


@pytest.mark.parametrize("count", [1, 3, 5])
def test_removal_intervals_cover_each_order_once_at_first_failing_step(count):
    orders = list(permutations(range(count)))
    assert [lehmer_rank(order, count) for order in orders] == list(range(len(orders)))
    assert not list(removal_intervals(0, count))
    for mask in range(1, 2**count):
        covered = [
            (rank, step)
            for step, ranks in removal_intervals(mask, count)
            for rank in ranks
        ]
        steps = ([mask >> bit & 1 for bit in order].index(1) + 1 for order in orders)
        assert sorted(covered) == list(enumerate(steps))


def test_audits_custom_filters_with_nulls_duplicates_and_clashing_columns(spark):
    numbers = [*range(30), 6, 6, None]
    docs = add_clashing_columns(create_local_df(spark, zip(numbers), "n int"))
    divisors = {"x": 2, "a": 3, "m": 5}
    filters = {name: col("n") % divisor == 0 for name, divisor in divisors.items()}
    filter_results = [
        (
            {name for name in divisors if n is not None and n % divisors[name] == 0},
            [(n or 0) > 9],
        )
        for n in numbers
    ]
    audit = audit_filter_orders(docs, filters, losses={"large": col("n") > 9})
    assert_rows(audit, simulate_filter_orders("", filter_results, "xam"))


def test_loss_names_may_clash_with_intermediate_but_not_output_columns(spark):
    filters = {"e": col("id") % 2 == 0}
    is_large = col("id") > 5
    losses = dict.fromkeys(["rank", "sign", "a.b"], is_large)
    audit = audit_filter_orders(spark.range(10), filters, losses=losses)
    assert audit.columns[7:10] == list(losses)
    assert_rows(audit, [("", "e", 1, 5, 5, 0, 5, 2, 2, 2, 5, "e")])
    with pytest.raises(ValueError, match="cannot be called"):
        audit_filter_orders(spark.range(10), filters, losses={"Removed": is_large})


def test_order_cost_weights_each_filter_by_its_input_row_count(spark):
    divisors = {"a": 2, "b": 4, "c": 3}
    costs = {"a": 5, "b": 1, "c": 1}

    def compute_cost(order):
        remaining, total = range(60), 0
        for name in order:
            total, remaining = total + costs[name] * len(remaining), [
                n for n in remaining if n % divisors[name]
            ]
        return float(total)

    ranked = sorted(
        (compute_cost(order), "".join(order)) for order in permutations(divisors)
    )
    filters = {name: col("id") % divisor == 0 for name, divisor in divisors.items()}
    audit = audit_filter_orders(spark.range(60), filters, col("id") % 7)
    expected = [(order, total, rank) for rank, (total, order) in enumerate(ranked, 1)]
    assert_rows(rank_orders_by_cost(audit, costs), expected)
    assert rank_orders_by_cost(audit.limit(0), costs).isEmpty()


def test_text_stats_are_exact_across_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(terms, "SLAB_BYTES", 50)
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 3000), "A|b #1 $ % & * < > a A"]
    stats_df = compute_text_stats(add_clashing_columns(make_documents(spark, texts)))
    assert "text" not in stats_df.columns and "a.b" in stats_df.columns
    expected = [
        (doc_id, *compute_measures(text), "_first") for doc_id, text in enumerate(texts)
    ]
    assert_rows(stats_df.select("doc_id", *MEASURES, "_first"), expected)


def test_flags_duplicate_only_if_same_text_has_smaller_id(spark):
    cases = [
        (1, "a", False),
        (1, "a", False),
        (2, "a", True),
        (2, "a", True),
        (None, "a", False),
    ]
    cases += [(3, None, False), (4, "", True)]
    cases += [(None, "b", False), (5, "b", False), (6, "B", False)]
    docs = create_local_df(spark, cases, "doc_id long, text string, expected boolean")
    assert compute_text_stats(docs).filter("is_copy = expected").count() == len(cases)


def test_handles_empty_input_and_rejects_too_many_filters(spark, empty_dir):
    assert jobs.audit_filters(spark, empty_dir).count() == 0
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit_filter_orders(spark.range(1), dict.fromkeys("abcdefgh", lit(True)))
