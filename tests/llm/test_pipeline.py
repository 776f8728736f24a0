"""Each stage's output feeds the next stage, and every job handles empty tables."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from clickrank import cli
from clickrank.llm import jobs
from clickrank.plans.frames import create_local_df
from clickrank.plans.lineage import materialize_parquet
from tests.helpers import assert_rows, read_table_records, rows
from tests.llm.corpora import generate_text, add_clashing_columns


def test_each_stage_only_affects_its_target_documents(spark, odd_dir):
    clean_texts = {doc_id: generate_text(1000 + doc_id, 150) for doc_id in range(10)}
    dirty_texts = {
        20: None,
        21: "1234 5678",
        30: clean_texts[0].upper(),
        40: f"{generate_text(40, 70)} {read_table_records(odd_dir, 'benchmark')[0]['text']}",
        # Synthetic email address.
        50: f"{generate_text(50, 70)} kim@mail.example",
    }
    texts = [*clean_texts.items(), *dirty_texts.items(), (1, clean_texts[1])]
    input_rows = [(doc_id, text, "aa" if doc_id else None, 0) for doc_id, text in texts]
    docs = add_clashing_columns(
        create_local_df(
            spark, input_rows, "doc_id long, text string, lang string, n_chars long"
        )
    )
    expected_ids_by_stage = {
        "language_id": [*clean_texts, 1, 30, 40, 50],
        "near_dedup": [*clean_texts, 40, 50],
        "decontamination": [*clean_texts, 50],
        "pii": [*clean_texts, 50],
    }
    schema = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_parquet(stage(spark, docs, odd_dir), "stage")
        assert docs.dtypes == schema
        assert_rows(
            docs.select("doc_id"), [(doc_id,) for doc_id in expected_ids_by_stage[name]]
        )
    expected_texts = clean_texts | {50: f"{generate_text(50, 70)} [EMAIL]"}
    assert_rows(
        docs.select("text", "n_chars"),
        [(text, len(text)) for text in expected_texts.values()],
    )


def test_pipeline_token_ids_decode_to_cleaned_texts(spark, odd_dir, model_file):
    processor = SentencePieceProcessor(model_file=str(model_file))
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_records(odd_dir, "documents")
    }
    encoded = rows(corpus_pipeline.run(spark, odd_dir).select("doc_id", "ids"))
    decoded = {doc_id: processor.decode(ids) for doc_id, ids in encoded}
    assert set(list(texts)[-60:]) <= set(decoded)
    assert len(set(decoded.values())) == len(encoded)
    [redacted_text] = (
        text for doc_id, text in decoded.items() if text != texts[doc_id]
    )
    assert "[EMAIL]" in redacted_text and "@" not in redacted_text


@pytest.mark.parametrize(
    "job", [*cli.discover_jobs([jobs]).values(), corpus_pipeline.run]
)
def test_empty_tables_produce_empty_results(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
