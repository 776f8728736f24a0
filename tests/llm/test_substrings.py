"""Recompression is consistent, and substring deduplication matches a brute-force window count."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, get, lit, spark_partition_id

from clickrank.llm import jobs, jobs_sql, recompression, substrings
from clickrank.llm.hashing import ngram_hashes, mix64
from clickrank.llm.substrings import remove_repeated_passages
from clickrank.plans.frames import create_local_df
from tests.helpers import assert_matches_sql, assert_rows, get_query_plan
from tests.llm.corpora import make_documents, add_clashing_columns, split_words


def hash_words(words):
    return mix64(np.array(words, np.uint64) + 1)


def collect_anchors(words, window):
    chunks = recompression.iter_parses(
        hash_words(words), np.arange(len(words) - window + 1), window
    )
    results = [
        (np.zeros(0, np.uint64), np.zeros(0, bool)),
        *(p.anchors(window) for *_, p in chunks),
    ]
    return tuple(map(np.concatenate, zip(*results)))


def generate_repetitive_words(seed, vocab_size):
    rng = random.Random(seed)
    blocks = [
        rng.choices(range(vocab_size), k=rng.choice([1, 2, 3, 7, 60])) for _ in range(6)
    ]
    return [word for _ in range(30) for word in rng.choice(blocks) * rng.randint(1, 4)]


def reference_dedup_words(texts, window):
    tokenized = [split_words(text) for text in texts]
    windows = [
        list(zip(*(words[offset:] for offset in range(window)))) for words in tokenized
    ]
    counts = Counter(passage for passages in windows for passage in passages)
    for words, passages in zip(tokenized, windows):
        starts = (
            start for start, passage in enumerate(passages) if counts[passage] > 1
        )
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in removed_indices]


def test_cut_repeated_passages_matches_sql(spark, corpus_dir):
    deduped_df = jobs.cut_repeated_passages(spark, corpus_dir)
    assert_matches_sql(deduped_df, corpus_dir, jobs_sql.TEXTS_WITHOUT_REPEATED_PASSAGES)


@settings(max_examples=150, deadline=None)
@given(st.integers(), st.integers(1, 5), st.sampled_from([1, 2, 3, 8, 20, 35, 50]))
def test_equal_windows_share_an_anchor_but_never_a_segment(seed, vocab_size, window):
    words = generate_repetitive_words(seed, vocab_size)
    anchors, is_segment_start = collect_anchors(words, window)
    passages = [tuple(words[start : start + window]) for start in range(len(anchors))]
    assert len(set(zip(passages, anchors))) == len(set(passages))
    assert len(set(zip(passages, np.cumsum(is_segment_start)))) == len(passages)


@settings(max_examples=150, deadline=None)
@given(
    st.integers(),
    st.sampled_from([1, 2, 3, 5, 500]),
    st.sampled_from([1, 2, 8, 35, 69]),
)
def test_spans_share_a_top_symbol_iff_equal(seed, vocab_size, length):
    words = generate_repetitive_words(seed, vocab_size)
    starts = np.arange(len(words) - length + 1)
    symbols = list(
        zip(
            *recompression.Parse(hash_words(words)).top_symbols(starts, starts + length)
        )
    )
    spans = [tuple(words[start : start + length]) for start in starts]
    assert len(set(zip(spans, symbols))) == len(set(spans)) == len(set(symbols))


def test_long_span_is_encoded_with_few_symbols():
    parse = recompression.Parse(
        hash_words(random.Random(0).choices(range(500), k=3000))
    )
    assert len(list(parse.spell(np.array([500]), np.array([2500])))) < 200


def test_rolling_hash_collisions_are_not_treated_as_duplicates(spark):
    # The Thue-Morse sequence and its complement collide modulo 2 ** 64 under any odd base.
    bits = [i.bit_count() % 2 for i in range(2048)]
    padding = list(range(2, 300))
    colliding_pair = [
        [*padding, *(bit ^ flip for bit in bits), *padding] for flip in (0, 1)
    ]
    window = len(colliding_pair[0])
    assert ngram_hashes(hash_words(colliding_pair[0]), window) == ngram_hashes(
        hash_words(colliding_pair[1]), window
    )
    texts = [
        " ".join(map(str, words)) for words in (*colliding_pair, colliding_pair[0])
    ]
    deduped_df = remove_repeated_passages(make_documents(spark, texts), window=window)
    assert_rows(
        deduped_df.select("doc_id", "n_removed"), [(0, window), (1, 0), (2, window)]
    )


def test_heavily_duplicated_texts_with_null_ids_do_not_skew_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(substrings, "CROWD_WORDS", 100)
    texts = ["a b c d e", "a b", None] * 80 + [
        "x b c d y",
        "p q r s",
        "p q r s",
        "u v w",
    ]
    text_col = get(array(*map(lit, texts)), col("id").cast("int")).alias("text")
    docs = spark.range(len(texts), numPartitions=4).select(text_col)
    docs = add_clashing_columns(docs.withColumn("doc_id", lit(None).cast("long")))
    deduped_df = remove_repeated_passages(docs, window=3)
    assert deduped_df.columns[: len(docs.columns)] == docs.columns
    actual = deduped_df.select("text", "kept_text", spark_partition_id()).collect()
    expected = zip(texts, map(" ".join, reference_dedup_words(texts, 3)))
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert max(Counter(actual).values()) <= 21


def test_anchors_are_sparse_and_independent_of_chunk_size(monkeypatch):
    words = random.Random(0).choices(range(500), k=20_000)
    anchors, is_segment_start = collect_anchors(words, 35)
    assert is_segment_start.mean() < 0.12
    assert len(set(anchors)) > 0.99 * is_segment_start.sum()
    monkeypatch.setattr(recompression, "_SLAB_WINDOWS", 999)
    assert (collect_anchors(words, 35)[0] == anchors).all()


@pytest.mark.parametrize("window", [1, 12, 35])
def test_edited_and_periodic_texts_match_reference_with_null_and_duplicate_ids(
    spark, window
):
    rng = random.Random(window)
    original = rng.choices("abc", k=300)
    texts = [None, "q " * window, "r " * (window + 1), "s t u " * 40, "lone"]
    for _ in range(40):
        excerpt = original[rng.randrange(250) :][: rng.randint(30, 120)]
        texts.append(" ".join(word if rng.random() > 0.03 else "d" for word in excerpt))
    input_rows = [(rng.choice([None, 1, 2]), text) for text in texts]
    input_rows += input_rows[-2:]
    docs = add_clashing_columns(
        create_local_df(spark, input_rows, "doc_id long, text string")
    )
    deduped_df = remove_repeated_passages(docs, window=window)
    assert deduped_df.columns[: len(docs.columns)] == docs.columns
    expected = [
        (doc_id, text, " ".join(kept_words), len(split_words(text)) - len(kept_words))
        for (doc_id, text), kept_words in zip(
            input_rows, reference_dedup_words([t for _, t in input_rows], window)
        )
    ]
    assert_rows(deduped_df.select("doc_id", "text", "kept_text", "n_removed"), expected)


def test_preserves_whitespace_reports_removed_ranges_and_shuffles_texts_once(spark):
    docs = make_documents(spark, [" one\n\ntwo  a b c\tthree\nfour ", "a\nb\nc"])
    deduped_df = remove_repeated_passages(docs, window=3)
    assert sorted((row.kept_text, row.removed) for row in deduped_df.collect()) == [
        ("", [(0, 3)]),
        ("one\n\ntwo  three\nfour", [(2, 5)]),
    ]
    assert "ReusedExchange" in get_query_plan(deduped_df)
