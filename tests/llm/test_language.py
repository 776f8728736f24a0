"""Test that language identification is accurate on held-out documents and uses only their text."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickrank.llm import jobs, language
from clickrank.llm.language import LanguageBloomFilters
from clickrank.plans.frames import create_local_df
from tests.helpers import assert_rows, read_table_records, rows
from tests.llm.corpora import make_documents, generate_text, add_clashing_columns


def is_held_out(doc):
    return zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2


def generate_ideographic_texts(num_texts, first=0x4E00):
    """Generate texts without spaces from 50,000 Zipf-distributed words over 3,500 characters."""
    rng = np.random.default_rng(0)
    spellings = zip(
        first + rng.integers(0, 3500, (50_000, 3)), rng.integers(1, 4, 50_000)
    )
    words = np.array(
        ["".join(map(chr, code_points[:length])) for code_points, length in spellings]
    )
    weights = 1 / np.arange(1, len(words) + 1)
    return list(
        map("".join, rng.choice(words, (num_texts, 300), p=weights / weights.sum()))
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = {
        row[0]: row[1:] for row in rows(jobs.identify_languages(spark, medium_dir))
    }
    docs = read_table_records(medium_dir, "documents")
    assert [predictions[doc["doc_id"]][0] for doc in docs] == list(
        map(is_held_out, docs)
    )
    is_correct = [
        predictions[doc["doc_id"]][1] == doc["lang"] for doc in docs if is_held_out(doc)
    ]
    assert np.mean(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_and_only_texts_without_letters_are_undetermined(
    spark, odd_dir, tmp_path
):
    docs = read_table_records(odd_dir, "documents")
    predictions = sorted(rows(jobs.identify_languages(spark, odd_dir)))
    for doc, (_, _, predicted, score) in zip(docs, predictions, strict=True):
        assert (predicted == "und") == (not any(map(str.isalpha, doc["text"] or "")))
        assert 0 <= score <= (predicted != "und")
    relabelled = [doc | {"lang": "zz"} if is_held_out(doc) else doc for doc in docs]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    assert_rows(jobs.identify_languages(spark, str(tmp_path)), predictions)


def test_supports_more_than_eight_languages_and_drops_unknown_scripts(spark):
    def generate_script_text(script_id, seed):
        chars = (
            chr(0x4E00 + 200 * script_id + ord(c)) if c != " " else c
            for c in generate_text(seed, 80)
        )
        return "".join(chars)

    labelled_rows = [
        (f"l{i}", generate_script_text(i, seed)) for i in range(11) for seed in range(5)
    ]
    train_df = create_local_df(
        spark,
        [*labelled_rows, ("digits", "123"), (None, "x")],
        "lang string, text string",
    )
    filters = LanguageBloomFilters.fit(add_clashing_columns(train_df))
    docs = add_clashing_columns(
        make_documents(
            spark, [*(generate_script_text(i, 99) for i in range(12)), None, "42"]
        )
    )
    predictions = (
        filters.predict(docs).filter("doc_id < 11").select("doc_id", "lang_pred")
    )
    assert_rows(predictions, [(i, f"l{i}") for i in range(11)])
    recognized_df = filters.keep_recognized(docs)
    assert recognized_df.columns == docs.columns
    assert_rows(
        recognized_df.select("doc_id", "score"), [(i, "score") for i in range(11)]
    )


def test_score_corrects_for_bloom_filter_false_positives():
    planes = (np.random.default_rng(0).random((1, 2**19)) < 0.8).astype(np.uint8)
    text = "".join(map(chr, np.random.default_rng(1).integers(0x4E00, 0x9000, 20_000)))
    _, [score] = LanguageBloomFilters(["noise"], planes, np.array([0.8**2])).judge(
        pa.array([text])
    )
    assert score == pytest.approx(0, abs=0.03)


def test_scores_are_independent_of_chunk_size(monkeypatch):
    planes = np.random.default_rng(0).integers(0, 4, (1, 2**19), np.uint8)
    filters = LanguageBloomFilters(["one", "other"], planes, np.zeros(2))
    texts = pa.array(["", generate_text(0, 900), "a", generate_text(1, 40)])
    expected = filters.judge(texts)
    monkeypatch.setattr(language, "_COUNTING_BYTES", 97)
    np.testing.assert_equal(filters.judge(texts), expected)


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = create_local_df(
        spark, [(None, "words"), (None, "1")], "lang string, text string"
    )
    filters = LanguageBloomFilters.fit(docs)
    assert_rows(
        filters.predict(docs), [(None, "words", "und", 0.0), (None, "1", "und", 0.0)]
    )
    assert_rows(filters.keep_recognized(docs), [(None, "words")])


def test_bloom_filter_is_sized_to_hold_large_ngram_vocabulary(spark):
    texts = generate_ideographic_texts(1000)
    assert (
        len({text[i : i + 4] for text in texts for i in range(len(text) - 3)}) > 400_000
    )
    docs = create_local_df(
        spark, [("zz", text) for text in texts], "lang string, text string"
    )
    filters = LanguageBloomFilters.fit(docs)
    assert filters.keep_recognized(docs).count() == len(texts)
    assert filters.judge(pa.array(texts))[1].min() == 1
    assert filters.false_positive_rates.max() < 0.04


def test_per_language_thresholds_retain_unseen_texts(spark):
    labelled_rows = [("zz", text) for text in generate_ideographic_texts(1000)]
    labelled_rows += [("aa", generate_text(seed, 100)) for seed in range(100)]
    # Synthetic texts written entirely or mostly in a script absent from the labelled data.
    unknown_texts = generate_ideographic_texts(20, first=0xAC00)
    unlabelled_rows = [
        (None, text)
        for text in (*unknown_texts, f"{generate_text(0, 30)} {unknown_texts[0]}")
    ]
    docs = create_local_df(
        spark, labelled_rows + unlabelled_rows, "lang string, text string"
    )
    filters = LanguageBloomFilters.fit(docs, documents_per_language=300)
    assert_rows(filters.keep_recognized(docs), labelled_rows)
    thresholds = dict(zip(filters.languages, filters.thresholds))
    assert 0 < thresholds["zz"] < thresholds["aa"] == language.MIN_SCORE
    assert filters.keep_recognized(docs, min_score=0).count() == docs.count()


def test_duplicates_do_not_dominate_training_sample(spark):
    texts = generate_ideographic_texts(50)
    labelled_rows = [("zz", text) for text in texts + ["copy"] * 20_000]
    docs = create_local_df(spark, labelled_rows, "lang string, text string")
    _, scores = LanguageBloomFilters.fit(docs, documents_per_language=51).judge(
        pa.array(texts)
    )
    assert np.count_nonzero(scores == 1) == len(texts)


def test_many_languages_fit_model_size_limit_and_ties_break_by_name(spark):
    code_points_by_lang = np.random.default_rng(0).integers(0x4E00, 0x9000, (300, 60))
    labelled_rows = [
        (f"l{i:03}", "".join(map(chr, code_points)))
        for i, code_points in enumerate(code_points_by_lang)
    ]
    docs = create_local_df(
        spark,
        [*labelled_rows, ("l299b", labelled_rows[-1][1])],
        "lang string, text string",
    )
    filters = LanguageBloomFilters.fit(docs, model_bytes=2**17)
    assert len(filters.languages) == 301 and sum(map(len, filters.planes)) <= 2**17
    labels, texts = zip(*labelled_rows)
    predicted, scores = filters.judge(pa.array(texts))
    assert tuple(predicted) == labels and scores.min() == 1
