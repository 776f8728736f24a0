"""Test the helpers shared by multiple operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from clickrank.llm.frequent import most_frequent_ngrams
from clickrank.llm.hashing import xxh64
from clickrank.llm.kernels import chunks
from clickrank.llm.key_index import KeyIndex
from tests.helpers import rows


def test_xxh64_matches_xxhash_across_span_lengths():
    data = random.Random(0).randbytes(200)
    lengths = np.arange(100)
    expected = [xxhash.xxh64_intdigest(data[size : 2 * size], 42) for size in lengths]
    assert xxh64(data, lengths, 2 * lengths).tolist() == expected


def test_key_index_finds_clustered_and_boundary_keys():
    keys = np.array([2**64 - 1, 7, 0, 5, 6], np.uint64)
    index = KeyIndex(keys)
    assert index.find(np.append(keys, np.uint64([4, 2**63]))).tolist() == [
        0,
        1,
        2,
        3,
        4,
        5,
        5,
    ]
    assert KeyIndex(keys[:0]).find(keys).tolist() == [0] * 5


def test_chunks_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["a", None, "b" * 50, "c", ""])
    assert list(chunks(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert list(chunks(texts[:0])) == []


def test_keeps_most_frequent_ngrams_and_fills_limit_with_ties(spark):
    counts = spark.range(20_050).selectExpr(
        "int(id >= 20000) AS model", "id AS gram", "if(id < 100, 5L, 1L) AS uses"
    )
    top_by_model = most_frequent_ngrams(counts, 1000, "model").groupBy("model")
    actual = sorted(
        rows(top_by_model.agg(count("*"), count_if(col("uses") == 5), F.min("rate")))
    )
    assert actual == [
        (0, pytest.approx(1000, abs=100), 100, 1 / 20_400),
        (1, 50, 0, 1 / 50),
    ]
