"""Token IDs and decoded texts match the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clickrank.llm import jobs
from clickrank.llm.tokenizer import PieceTokenizer
from clickrank.plans.frames import create_local_df
from tests.helpers import assert_rows, get_query_plan, read_table_records
from tests.llm.corpora import EDGE_CASE_TEXTS, add_clashing_columns

FRAGMENTS = [
    *"aeinst .=-\n▁é漢😀",
    "    ",
    "the",
    "ing",
    "tion",
    "====",
    "при",
    "<s>",
    "\x00",
]


@pytest.fixture(scope="module")
def both(model_file):
    model_proto = model_file.read_bytes()
    return PieceTokenizer(model_proto), SentencePieceProcessor(model_proto=model_proto)


def build_unigram_model(pieces):
    """Serialize a model with default settings from (text, score, piece type) tuples."""

    def serialize_piece(text, score, piece_type):
        body = b"\x0a%c%s\x15%s\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(body), body)

    return b"".join(
        serialize_piece(text.encode(), score, piece_type)
        for text, score, piece_type in pieces
    )


def test_encode_pieces_matches_sentencepiece(spark, corpus_dir, both):
    docs = read_table_records(corpus_dir, "documents")
    encoded = both[1].encode([doc["text"] or "" for doc in docs], num_threads=1)
    expected = [(doc["doc_id"], ids, len(ids), True) for doc, ids in zip(docs, encoded)]
    assert_rows(jobs.encode_pieces(spark, corpus_dir), expected)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_encoding_arbitrary_text_matches_sentencepiece(both, texts):
    tokenizer, reference = both
    assert tokenizer.encode_chunk(pa.array(texts)).to_pylist() == list(
        map(reference.encode, texts)
    )


def test_encoding_random_piece_sequences_matches_sentencepiece(both):
    tokenizer, reference = both
    rng = random.Random(0)
    pieces = [
        reference.id_to_piece(piece_id)
        for piece_id in range(259, reference.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=4)) for _ in range(20_000)]
    texts += [text.replace("▁", "") for text in texts] + [
        " " * count + "a" for count in range(70)
    ]
    assert tokenizer.encode_chunk(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


def test_encoding_very_long_words_matches_sentencepiece(both):
    tokenizer, reference = both
    letters = "".join(random.Random(0).choices("aeinst", k=8000))
    texts = [
        "a" * 300_001,
        " " * 50_000,
        "ha" * 9000,
        *(letters[:size] for size in (33, 700, 8000)),
    ]
    assert tokenizer.encode_chunk(pa.array(texts)).to_pylist() == reference.encode(
        texts, num_threads=1
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 31_999)), min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(both, id_lists):
    tokenizer, reference = both
    decoded = tokenizer.decode_chunk(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        reference.decode(ids) if ids else "" for ids in id_lists
    ]


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(0)
    pieces = {"".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(60)}
    pieces = [*"▁abc", *sorted(pieces), *(f"▁{text}" for text in sorted(pieces)[::3])]
    scored_pieces = [(text, -rng.randint(1, 4000) / 256, 1) for text in pieces]
    model_proto = build_unigram_model(
        [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *scored_pieces]
    )
    input_texts = ["".join(rng.choices("aaabbbccc xy", k=size)) for size in range(300)]
    input_texts += ["".join(rng.choices("abc", k=size)) for size in (100, 4500)]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(
        input_texts, num_threads=1
    )
    assert (
        PieceTokenizer(model_proto).encode_chunk(pa.array(input_texts)).to_pylist()
        == expected
    )


def test_rejects_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        PieceTokenizer(
            build_unigram_model([("<unk>", 0, 2), ("a", -1, 1), ("<x>", 0, 4)])
        )


def test_columns_round_trip_without_a_shuffle(spark, both):
    texts = [(text,) for text in EDGE_CASE_TEXTS * 2]
    docs = add_clashing_columns(create_local_df(spark, texts, "text string")).coalesce(
        2
    )
    decoded_df = both[0].decode(both[0].encode(docs))
    assert "Exchange" not in get_query_plan(decoded_df)
    assert_rows(
        decoded_df.select("text", "decoded"), [(text, text or "") for (text,) in texts]
    )
    invalid_ids_df = create_local_df(
        spark, [(None,), ([None, -1, 10**6],)], "ids array<int>"
    )
    assert_rows(both[0].decode(invalid_ids_df).select("decoded"), [("",), (" ⁇ " * 3,)])
