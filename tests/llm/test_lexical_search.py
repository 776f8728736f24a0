"""Test BM25 search against brute-force scoring of all item-document pairs."""

import math
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from clickrank.llm import jobs, jobs_sql, lexical_search, terms
from clickrank.llm.lexical_search import (
    BM25Scoring,
    group_identical_bags,
    top_documents,
)
from clickrank.plans.frames import create_local_df
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    read_table_records,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, add_clashing_columns

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def count_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force_bm25(docs, items, top_k=10, b=75, k1=8):
    bags = [(doc_id, bag) for doc_id, text in docs if (bag := count_terms(text))]
    num_docs = len(bags)
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freqs = Counter(term for _, bag in bags for term in bag)
    ratios = {term: (2 * num_docs + 2) / (2 * n + 1) for term, n in doc_freqs.items()}
    idf = {term: math.floor(1000 * math.log(ratio)) for term, ratio in ratios.items()}
    length_norms = [
        100 - b + b * bag.total() * num_docs // total_terms for _, bag in bags
    ]
    results = []
    for item_id, text in set(items):
        query_terms, scored = count_terms(text), []
        for (doc_id, bag), norm in zip(bags, length_norms):
            tf_weights = {
                t: 10**9 * bag[t] // (1000 * bag[t] + k1 * norm)
                for t in query_terms
                if t in bag
            }
            term_scores = (
                query_terms[term] * idf[term] * tf_weights[term] for term in tf_weights
            )
            scored.append(
                (-sum(term_scores), math.inf if doc_id is None else doc_id, doc_id)
            )
        top_hits = enumerate(sorted(entry for entry in scored if entry[0])[:top_k], 1)
        results += [
            (item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in top_hits
        ]
    return results


def search(spark, docs, items, *args, **kwargs):
    docs = create_local_df(spark, docs, DOCS).repartition(3)
    items = create_local_df(spark, items, ITEMS)
    return top_documents(
        add_clashing_columns(docs), add_clashing_columns(items), *args, **kwargs
    )


def test_job_matches_brute_force_bm25(spark, corpus_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_table_records(corpus_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_table_records(corpus_dir, "benchmark")
    ]
    result_df = jobs.rank_documents(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows(result_df, brute_force_bm25(docs, items))
    assert_matches_sql(result_df, corpus_dir, jobs_sql.BEST_MATCHING_DOCUMENTS)


def test_ties_break_by_doc_id_within_and_across_bag_groups(spark):
    texts = [
        "red fox x",
        "red fox y",
        "fox, RED z",
        "red hen x",
        "red red",
        "blue",
        None,
    ]
    docs = [(40 - i, texts[i % len(texts)]) for i in range(70)]
    docs += [
        (None, "red red red"),
        (7, "red red red"),
        (7, "red red red"),
        (2**62 + 1, "owl"),
    ]
    items = [
        (1, "red"),
        (1, "red"),
        (1, "hen fox fox"),
        (None, "Owl!"),
        (3, "unheard"),
        (4, None),
    ]
    assert_rows(search(spark, docs, items, 25), brute_force_bm25(docs, items, 25))


def test_matches_brute_force_with_small_batches_and_custom_scoring(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(lexical_search, "_SCORES_PER_STEP", 1)
    monkeypatch.setattr(terms, "SLAB_BYTES", 300)
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(i % 150, 5 + i) for i in range(200))]
        )
    )
    items = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(i, 12) for i in range(40))])
    )
    result_df = search(spark, docs, items, 3, scoring=BM25Scoring(b=100, k1=12))
    assert_rows(result_df, brute_force_bm25(docs, items, 3, b=100, k1=12))


@pytest.mark.parametrize("vocabulary_bytes", [lexical_search.VOCABULARY_BYTES, 1])
def test_blocks_share_one_scan_when_vocabulary_fits(
    spark, monkeypatch, vocabulary_bytes
):
    weights_spy = Mock(wraps=lexical_search._classes_and_weights)
    search_spy = Mock(wraps=lexical_search._search_block)
    monkeypatch.setattr(lexical_search, "_classes_and_weights", weights_spy)
    monkeypatch.setattr(lexical_search, "_search_block", search_spy)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 1500)
    monkeypatch.setattr(lexical_search, "VOCABULARY_BYTES", vocabulary_bytes)
    docs = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(i % 20, 30) for i in range(90))])
    )
    items = list(enumerate([None, *(generate_text(i, 8) for i in range(30))]))
    assert_rows(search(spark, docs, items, 3), brute_force_bm25(docs, items, 3))
    assert search_spy.call_count > 1
    assert weights_spy.call_count == (
        search_spy.call_count if vocabulary_bytes == 1 else 1
    )


def test_scores_beyond_double_precision_are_exact(spark):
    docs = [(0, "a " * 999), *((doc_id, "b " * 999) for doc_id in range(1, 700))]
    items = [(0, "a " * 1_500_001), (1, "a")]
    expected = brute_force_bm25(docs, items)
    assert max(score for *_, score in expected) > 2**53
    assert_rows(search(spark, docs, items), expected)


def test_bag_grouping_handles_hash_collisions_and_limits_before_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: length(cols[1]))
    bags = [(doc_id, 25, b"a", b"1") for doc_id in range(50, 0, -1)]
    bags += [(60, 26, b"a", b"1"), (61, 25, b"b", b"1"), (62, 25, b"a", b"2")]
    bags_df = create_local_df(
        spark, bags, "doc_id long, length_factor long, terms binary, counts binary"
    )
    groups_df = group_identical_bags(bags_df, top=3)
    assert sorted(row.members for row in groups_df.collect()) == [
        [1, 2, 3],
        [60],
        [61],
        [62],
    ]
    plan = get_query_plan(group_identical_bags(bags_df, top=3))
    assert "Partial" in plan and len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_returns_no_rows_when_either_input_has_no_terms(spark, docs, items):
    assert search(spark, docs, items).count() == 0
