"""Test piecewise fingerprints against a byte-by-byte reference, and similarity under edits."""

import base64
import random
from itertools import pairwise, product

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col

from clickrank.llm import jobs
from clickrank.llm.fingerprints import (
    compare_versions,
    fingerprint_similarity,
    with_fingerprints,
)
from clickrank.llm.hashing import HASH_BASE, mix64
from clickrank.plans.frames import create_local_df
from tests.helpers import assert_rows, get_query_plan, read_table_records, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_clashing_columns,
)


def base64_char(value):
    return base64.b64encode(bytes([value % 64 << 2])).decode()[0]


def fingerprint(text):
    data = (text or "").encode()
    window = 0
    windows = []
    for byte in data[:-1]:
        window = window >> 8 | byte << 120
        windows.append((~window * int(HASH_BASE) + (window >> 64)) % 2**64)
    hashes = mix64(np.array(windows, np.uint64)).tolist()

    def compute_signature(block_size):
        boundaries = [
            offset for offset, value in enumerate(hashes, 1) if value % block_size == 0
        ]
        chunks = (
            data[start:end] for start, end in pairwise([0, *boundaries, len(data)])
        )
        return "".join(
            base64_char(xxhash.xxh64_intdigest(chunk, 42)) for chunk in chunks if chunk
        )

    block_size = 1
    while 64 * block_size < len(data):
        block_size *= 2
    while block_size > 1 and len(compute_signature(block_size)) < 32:
        block_size //= 2
    while len(compute_signature(block_size)) > 128:
        block_size *= 2
    checksum = "".join(
        base64_char(xxhash.xxh64_intdigest(data, 42) >> 6 * i) for i in range(6)
    )
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}:{checksum}"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def reference_similarity(left, right):
    def parse_signatures(encoded):
        block_size, fine, coarse, _ = encoded.split(":")
        return {int(block_size): fine, 2 * int(block_size): coarse}

    left_sigs = parse_signatures(left)
    right_sigs = parse_signatures(right)
    pairs = [
        (left_sigs[size], right_sigs[size])
        for size in left_sigs.keys() & right_sigs.keys()
    ]
    scores = (
        1 - (edit_distance(a, b) + 1) / (max(len(a), len(b)) + 1)
        for a, b in pairs
        if any(a[start : start + 4] in b for start in range(len(a) - 3))
    )
    return 1.0 if left == right else max(scores, default=0.0)


def score_fingerprint_pairs(spark, pairs):
    indexed_pairs = ((i, *pair) for i, pair in enumerate(pairs))
    df = create_local_df(spark, indexed_pairs, "no int, a string, b string")
    for column in "ab":
        df = with_fingerprints(df, column, into=column)
    scored_df = df.select("no", fingerprint_similarity(col("a"), col("b")))
    return [score for _, score in sorted(rows(scored_df))]


def test_job_matches_reference_fingerprints(spark, odd_dir):
    expected = [
        (row["doc_id"], fingerprint(row["text"]))
        for row in read_table_records(odd_dir, "documents")
    ]
    assert_rows(jobs.fingerprint_documents(spark, odd_dir), expected)
    assert max(len(encoded) for _, encoded in expected) < 280


def test_similarity_uses_edit_distance_at_shared_block_sizes(spark):
    text = generate_text("base", 900)
    texts = [
        *EDGE_CASE_TEXTS,
        *(text[:end] for end in (20, 24, 900, 1700, 2100, 3900, 4200, None)),
    ]
    texts += [text[:3000] + generate_text("other", 400), text[3000:] + text[:3000]]
    fingerprints = {text: fingerprint(text) for text in texts}
    pairs = list(product(texts, repeat=2))
    expected = [
        reference_similarity(fingerprints[a], fingerprints[b]) for a, b in pairs
    ]
    assert score_fingerprint_pairs(spark, pairs) == pytest.approx(expected)
    sizes_differ = [
        fingerprints[a].split(":")[0] != fingerprints[b].split(":")[0] for a, b in pairs
    ]
    assert any(score > 0.3 for score, differ in zip(expected, sizes_differ) if differ)


def test_similarity_decreases_with_edited_fraction(spark):
    rng, pairs = random.Random(0), []
    for seed in range(40):
        text = generate_text(seed, rng.choice([60, 400, 3000]))
        other = generate_text(-1 - seed, 4000)[: len(text)]
        middle = len(text) // 2
        edits = [
            f"{text[:middle]}new{text[middle:]}",
            text[:middle] + other[middle:],
            other,
        ]
        pairs += [(text, edit) for edit in edits]
    small_edit, half_replaced, unrelated = np.reshape(
        score_fingerprint_pairs(spark, pairs), (-1, 3)
    ).T
    assert 0.75 < small_edit.min() and small_edit.max() < 1
    assert 0.2 < half_replaced.min() and 0.4 < half_replaced.mean() < 0.6
    assert not unrelated.any()


def test_edits_at_start_and_end_of_long_text_score_similarly(spark):
    text = generate_text("long", 150_000)
    edit_length = len(text) // 5
    other = generate_text("other", 30_000)
    pairs = [
        (text, other + text[edit_length:]),
        (text, text[:-edit_length] + other),
        (text, text + "."),
    ]
    start_score, end_score, last_byte_score = score_fingerprint_pairs(spark, pairs)
    assert (
        0.6 < start_score < 0.95
        and 0.6 < end_score < 0.95
        and 0.9 < last_byte_score < 1
    )


def test_compare_versions_classifies_changes_by_id(spark):
    text = generate_text("base", 300)
    old, edited, other = map(
        fingerprint, (text, f"{text} more", generate_text("other", 300))
    )
    before = [
        (1, old),
        (2, old),
        (3, old),
        (4, old),
        (6, old),
        (6, other),
        (None, old),
        (7, None),
    ]
    after = [
        *[(1, old)] * 50,
        (2, edited),
        (3, other),
        (4, None),
        (5, old),
        (6, old),
        (None, old),
    ]
    before, after = (
        add_clashing_columns(
            create_local_df(spark, input_rows, "doc_id long, after string")
        )
        for input_rows in (before, after)
    )
    expected = [
        (1, "unchanged", 1.0),
        (2, "edited", reference_similarity(old, edited)),
        (3, "replaced", 0.0),
        (4, "removed", None),
        (5, "added", None),
        (6, "ambiguous", None),
        (None, "unchanged", 1.0),
    ]
    assert_rows(compare_versions(before, after, fingerprint="after"), expected)
    assert compare_versions(before.limit(0), after.limit(0)).isEmpty()


def test_similarity_handles_null_and_malformed_fingerprints(spark):
    pairs = [(None, fingerprint("")), ("not one", fingerprint(""))]
    df = create_local_df(spark, pairs, "a string, b string")
    assert rows(df.select(fingerprint_similarity(col("a"), col("b")))) == [
        (None,),
        (0.0,),
    ]


def test_preserves_other_columns_and_duplicate_rows_without_shuffle(spark, empty_dir):
    docs = add_clashing_columns(make_documents(spark, ["same text", None]))
    docs = docs.union(docs)
    result_df = with_fingerprints(docs)
    assert result_df.columns == docs.columns
    expected = [(fingerprint(text), "_fingerprint") for text in ("same text", "")] * 2
    assert_rows(result_df.select("fingerprint", "_fingerprint"), expected)
    empty_df = jobs.fingerprint_documents(spark, empty_dir)
    assert empty_df.count() == 0 and "Exchange" not in get_query_plan(empty_df)
