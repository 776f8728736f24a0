"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from clickrank.plans.frames import create_local_df

SYLLABLES = {
    "aa": "ka lo mi tu re sha vo ne pi gu ya do".split(),
    "bb": "brü sch ter ung eck wal orf zig ßen äl".split(),
    "cc": "ло ми ра ту ве ша ни ко да жу".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "two words",
    "12345 678",
    "no\u00a0break\u2003spaces\x1cstay \x00 in words",
    "ÀÉÎ İß ǅ 😀😀 𝒳 漢字かな",
    "<s> literal </s> <unk> tags",
    "la " * 200,
    "tick tock " * 90,
    "z" * 3000,
    "line\nline\n \n\nline\r\nline\r\n",
]

# Names the operators use for intermediate and output columns.
CLASHING_COLUMNS = """id count size shard slot rank place first fingerprint component_id digest spans value
kind pattern language share score lang_pred host path verdict start anchor ids words matches payload
_result _salt _slices _digest _found _listed _row_hash _words _group _size _failed _fingerprint
_id _first part mask step removed n_words is_copy item terms counts length hash members""".split()


def generate_text(seed, num_words, language="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts):
    return create_local_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def add_clashing_columns(df):
    extra_columns = {name: lit(name) for name in CLASHING_COLUMNS}
    return df.withColumns(extra_columns | {"a.b": create_map(lit(1), lit(2))})


def write_edge_case_tables(output_dir: Path) -> str:
    """Write Parquet tables that mix edge cases with typical rows, and return the directory."""
    passage = generate_text("passage", 60)
    item = generate_text("item", 25)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        long_text,
        f"{long_text} and one more",
        f"{generate_text(1, 40)} {passage}\n{generate_text(2, 40)}",
        f"{passage}\t{generate_text(3, 50)}",
        f"{generate_text(4, 80)} {item} {generate_text(5, 80)}",
        f"😀 {generate_text(6, 30)} kim@mail.example 4111 1111 1111 1111 10.0.0.1 {generate_text(7, 30)}",
    ]
    languages = [None, *["aa"] * (len(texts) - 1)]
    for i in range(60):
        languages.append(list(SYLLABLES)[i % 3])
        texts.append(generate_text(100 + i, 120, languages[-1]))
    urls = [
        None,
        "",
        "no scheme",
        "http://",
        "HTTP://WWW.Example.COM/en/É?a#b",
        "a://b\r\nc/ d",
    ]
    urls += [
        f"https://site{i % 3}.example.{tld}/{i}"
        for i in range(9)
        for tld in ("com", "org")
    ]
    urls += [f"https://bad.example.net/es/{i % 5}" for i in range(10)]
    tables = {
        "documents": {
            "doc_id": [7 * i - 20 for i in range(len(texts))],
            "text": texts,
            "lang": languages,
            "source": [None, *["web"] * (len(texts) - 1)],
            "n_chars": [None if text is None else len(text) for text in texts],
        },
        "benchmark": {"item_id": [0, 0, 1, 2], "text": [item, item, None, "two words"]},
        "labels": {
            "doc_id": [-20, -13, 78, 113, 120, 5],
            "quality": [1, None, 1, 0, 1, 1],
            "toxic": [None, 1, 1, 1, 0, 1],
        },
        "pages": {
            "page_id": range(-3, len(urls) - 3),
            "url": urls,
            "html": texts[: len(urls)],
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)
