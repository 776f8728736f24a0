"""Test benchmark decontamination against a brute-force comparison of all item-document pairs."""

import random
import re

import pyarrow as pa
import pytest

from clickrank.llm import containment_join, jobs
from clickrank.llm.decontamination import (
    BYTES_PER_PASS,
    ItemIndex,
    find_common_items,
    drop_contaminated,
    with_benchmark_matches,
)
from clickrank.llm.kernels import text_digest
from clickrank.llm.texts import WordSpans
from clickrank.plans.frames import create_local_df
from clickrank.plans.lineage import ScratchSpace
from tests.helpers import assert_rows, get_query_plan, read_table_records
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(text, lengths):
    words = reference_tokenize(text)
    return {
        ngram
        for size in lengths
        for ngram in zip(*(words[offset:] for offset in range(size)))
    }


def reference_containment(texts, items, threshold=0.8):
    ngrams_by_item = {
        item_id: shingles(text, [min(len(reference_tokenize(text)), 5)])
        for item_id, text in items
    }
    for doc_ngrams in (shingles(text, range(1, 6)) for text in texts):
        scores = (
            (item_id, len(ngrams & doc_ngrams) / len(ngrams))
            for item_id, ngrams in ngrams_by_item.items()
            if ngrams
        )
        yield sorted(match for match in scores if match[1] >= threshold)


def test_job_flags_documents_containing_benchmark_items(spark, corpus_dir):
    docs = read_table_records(corpus_dir, "documents")
    items = [
        (item["item_id"], item["text"])
        for item in read_table_records(corpus_dir, "benchmark")
    ]
    expected = [
        (
            doc["doc_id"],
            bool(matches),
            max(dict(matches).values(), default=0.0),
            list(dict(matches)),
        )
        for doc, matches in zip(
            docs, reference_containment([doc["text"] for doc in docs], items)
        )
    ]
    assert any(row[1] for row in expected)
    assert_rows(jobs.find_benchmark_items(spark, corpus_dir), expected)


@pytest.mark.parametrize("pass_bytes", [30_000, BYTES_PER_PASS])
def test_join_and_broadcast_find_truncated_and_split_items(spark, pass_bytes):
    rng = random.Random(0)
    items = [
        (i, generate_text(i, rng.choice([5, 6, 9, 20, 40, 150, 600])))
        for i in range(60)
    ]
    texts = list(EDGE_CASE_TEXTS)
    for item_id, item in items * 3:
        words = item.split()
        words = words[: round(len(words) * rng.uniform(0.7, 1.1))]
        words.insert(rng.choice([0, len(words) // 2]), generate_text(rng.random(), 300))
        texts.append(
            f"{generate_text(1000 + item_id, 1500)} «{', '.join(words).upper()}»"
        )
    result_df = with_benchmark_matches(
        make_documents(spark, texts),
        create_local_df(spark, items, ITEMS_SCHEMA),
        pass_bytes=pass_bytes,
    )
    matches = [
        list(map(tuple, row.matches)) for row in result_df.orderBy("doc_id").collect()
    ]
    assert matches == list(reference_containment(texts, items))
    assert 40 < sum(map(bool, matches)) < 150


def test_candidates_exclude_unrelated_documents():
    items = pa.table(
        {"item_id": range(50), "text": [generate_text(i, 10 + i) for i in range(50)]}
    )
    texts = pa.array(
        [*(generate_text(100 + i, 400) for i in range(30)), generate_text(7, 900)]
    )
    assert ItemIndex(items, 0.8, 5, 1e-6).candidates(WordSpans.folded(texts)) == {
        30: {7}
    }


def test_drop_contaminated_preserves_clean_rows_and_columns_without_shuffle(spark):
    item = generate_text(0, 12)
    input_rows = [
        (1, item),
        (None, f"see {item}"),
        (2, None),
        (3, "clean"),
        (3, "clean"),
    ]
    docs = add_clashing_columns(
        create_local_df(spark, input_rows, "doc_id long, text string")
    )
    clean_df = drop_contaminated(
        docs, create_local_df(spark, [(None, item)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert "Exchange" not in get_query_plan(clean_df)
    assert_rows(
        clean_df.select("doc_id", "matches"),
        [(2, "matches"), (3, "matches"), (3, "matches")],
    )
    assert drop_contaminated(
        docs, create_local_df(spark, [], ITEMS_SCHEMA)
    ).count() == len(input_rows)


def test_items_shorter_than_shingle_match_as_whole_phrases(spark):
    # Synthetic items and documents.
    short_items = ["Zebra", "red fox", "one two three", "who wrote this book"]
    short_items += ["天是蓝的，草是绿的。", "?!", None]
    cases = [
        ("zebra", [0]),
        (
            f"{generate_text(1, 900)} RED, fox! Who wrote this book? {generate_text(2, 900)}",
            [1, 3],
        ),
        ("one two three", [2]),
        ("他说：天是蓝的，草是绿的。对吗", [4]),
        ("zebras, fox red, who wrote that book, one two", []),
        ("three", []),
        ("?!", []),
        (None, []),
    ]
    docs = make_documents(
        spark, [*(text for text, _ in cases), f"zebra {generate_text(3, 20)}"]
    )
    for items, last_doc_matches in (
        (short_items, [0]),
        ([*short_items, generate_text(3, 20)], [0, 7]),
    ):
        result_df = with_benchmark_matches(
            docs, create_local_df(spark, enumerate(items), ITEMS_SCHEMA)
        )
        matches = [
            list(map(tuple, row.matches))
            for row in result_df.orderBy("doc_id").collect()
        ]
        assert matches == [
            [(item_id, 1.0) for item_id in ids]
            for ids in (*dict(cases).values(), last_doc_matches)
        ]


def test_common_item_is_reported_but_only_drops_documents_it_covers(spark):
    clean = [*(f"the {generate_text(i, 20)}" for i in range(30)), "the end", None]
    contaminated = [
        "The!",
        f"a rare zebra {generate_text(0, 20)}",
        f"the {generate_text(99, 30)}",
    ]
    docs = add_clashing_columns(make_documents(spark, clean + contaminated))
    items = create_local_df(
        spark,
        enumerate(["the", "rare zebra", generate_text(99, 12), None]),
        ITEMS_SCHEMA,
    )
    assert_rows(find_common_items(docs, items).select("item_id", "texts"), [(0, 33)])
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), list(enumerate(clean)))


def make_shared_prefix_questions():
    prefix = "which of the following is true"
    items = [(i, f"{prefix} {generate_text(i, 8 + i % 9)}") for i in range(2000)]
    texts = [
        f"{generate_text(-1 - i, 9)} {prefix} {generate_text(-100 - i, 9)}"
        for i in range(50)
    ]
    texts += [
        f"{generate_text(-200, 90)} {text.rsplit(' ', 2)[0]}" for _, text in items[:50]
    ]
    return items, texts


def test_shared_prefix_produces_few_candidates():
    items, texts = make_shared_prefix_questions()
    index = ItemIndex(pa.table(list(zip(*items)), ["item_id", "text"]), 0.8, 5, 1e-6)
    candidates = index.candidates(WordSpans.folded(pa.array(texts)))
    assert sum(map(len, candidates.values())) < 0.005 * len(texts) * len(items)
    assert index.search(pa.array(texts)) == list(reference_containment(texts, items))


def test_containment_join_prunes_shingles_and_produces_few_candidates(spark):
    items, texts = make_shared_prefix_questions()
    unrelated = " ".join(map(str, range(100_000)))
    docs = make_documents(spark, [*texts, unrelated]).select(
        text_digest("text").alias("digest"), "text"
    )
    items_df = create_local_df(spark, items, ITEMS_SCHEMA)
    tables = containment_join.ItemTables(items_df, ScratchSpace(spark), 0.8, 5, 1e-6)
    filtered_df = tables.sift(docs)
    assert filtered_df.filter("string(shingle) RLIKE '^[0-9]'").count() < 1000
    assert (
        50 <= tables.candidates(filtered_df).count() < 0.005 * len(texts) * len(items)
    )


def test_containment_join_scans_once_and_is_exact_with_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(containment_join, "FILTER_BYTES", 16)
    items = [
        *((i, generate_text(i, 1 + i)) for i in range(30)),
        (30, None),
        (31, "?"),
        (32, "a " * 9),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(-1 - i, 40)} {generate_text(i, 20)}" for i in range(30)),
    ] * 2
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = make_documents(spark, texts)
    docs = add_clashing_columns(docs.mapInArrow(count_rows, docs.schema))
    result_df = with_benchmark_matches(
        docs, create_local_df(spark, items * 2, ITEMS_SCHEMA), pass_bytes=1
    )
    assert (rows_read.value, result_df.columns) == (len(texts), docs.columns)
    matches = [
        list(map(tuple, row.matches)) for row in result_df.orderBy("doc_id").collect()
    ]
    assert matches == list(reference_containment(texts, items))
    assert sum(map(bool, matches)) >= 40


def test_containment_join_returns_no_rows_for_null_item_and_empty_corpus(spark):
    items = create_local_df(spark, [(1, None)], ITEMS_SCHEMA)
    assert with_benchmark_matches(
        make_documents(spark, []), items, pass_bytes=1
    ).isEmpty()
