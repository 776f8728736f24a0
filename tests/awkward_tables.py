"""A tiny dataset in which nearly every row is an edge case.

All of it is synthetic test data, including the corrupted lines and malformed JSON.
"""

import math
import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import read_table_records

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BEYOND_32_BITS = 2**40


def write(output_dir: Path, models_from: Path) -> str:
    """Write the edge-case tables, reusing the stored models and schemas in ``models_from``."""
    for name in ("model_words", "model_weights", "model_files"):
        shutil.copyfile(models_from / f"{name}.parquet", output_dir / f"{name}.parquet")
    words = [row["token"] for row in read_table_records(output_dir, "model_words")]
    tables = {
        "news": _add_line_numbers(_make_news_rows(words)),
        "behaviors": _add_line_numbers(_make_behavior_rows()),
        "delivery_lines": _add_line_numbers(_make_delivery_rows(words)),
        "entity_lines": _add_line_numbers((line,) for line in _make_entity_lines()),
        "score_requests": _make_request_rows(),
        "id_vectors": _make_id_vector_rows(),
        "batch_outputs": _make_batch_output_rows(),
        "run_metrics": _make_run_metric_rows(),
        "trials": _add_line_numbers(_make_trial_rows()),
    }
    for name, rows in tables.items():
        schema = pq.read_schema(models_from / f"{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _add_line_numbers(rows):
    """Prepend sparse line numbers past 32 bits and reverse the rows to expose file-order reliance."""
    return [(i * i * 2**27 + i, *row) for i, row in enumerate(rows, 1)][::-1]


def format_entity_mentions(*ids):
    return (
        "[" + ", ".join(f'{{"Label": "x", "EntityId": "{id_}"}}' for id_ in ids) + "]"
    )


def _make_news_rows(words):
    articles = [
        ("N1", "sport", "to be replaced", format_entity_mentions("E9"), None),
        (
            "N2",
            "money",
            " ".join(words[:45]),
            format_entity_mentions("E1", "E1"),
            format_entity_mentions("E2", "E1", "E7"),
        ),
        (
            "N3",
            None,
            None,
            format_entity_mentions("E1")[:-4],
            format_entity_mentions("E3"),
        ),
        (
            "N4",
            "",
            f" {NBSP} ",
            '{"EntityId": "E1"}',
            format_entity_mentions("E2") + " trailing",
        ),
        (
            "N1",
            "sport",
            f"{words[1].upper()}{WIDE_SPACE}{words[2]}\x1f{words[1]}",
            "[]",
            "[3]",
        ),
        (None, "sport", "only without an id", None, None),
        (
            "n1",
            "Sport",
            f'"{words[3]} \\ <pad> null',
            '[{"EntityId": "E1"}, null]',
            "null",
        ),
        (
            "7",
            "money",
            f"ΟΔΟΣ İzmir Été, {words[4]}",
            '[{"Ref": "E1"}, {"EntityId": null}]',
            "",
        ),
        (
            "N10",
            "money",
            f"{words[5]} {words[6]}",
            "[{'EntityId': 'E1'}]",
            '[{"EntityId": 5}]',
        ),
        ("N11", "money", f"{words[5]} {words[6]}", format_entity_mentions("e1"), None),
        ("N12", "money", f"{words[6]}\t{words[5]}\r\nunheard-of", None, None),
        ("", "money", words[7], None, None),
        ("N\N{GRINNING FACE}", "money", words[8], None, None),
        ("N\N{FULLWIDTH DIGIT ONE}", "money", words[8], None, None),
        (None, None, None, None, None),
    ]
    articles_by_split = {
        "train": articles,
        "dev": [
            *articles[1:],
            ("N20", "new", f"novel {words[9]} fresh novel", None, None),
        ],
        "test": [
            *articles,
            *((f"N3{n}", "new", words[50 + n], None, None) for n in range(6)),
        ],
    }
    for split, rows in articles_by_split.items():
        for id_, category, title, title_entities, abstract_entities in rows:
            yield split, id_, category, None, title, None, None, title_entities, abstract_entities


def _make_behavior_rows():
    unicode_impressions = "N\N{GRINNING FACE}-1 N\N{FULLWIDTH DIGIT ONE}-0"
    rows = [
        ("U2", "2/23/2024 9:05:58 PM", "N99 N2 N1 N10", "N10-1 N1-0 N99-0 N11-0"),
        ("U10", "2/23/2024 12:00:00 AM", None, f"N2-0{NBSP}N1-1  n1-0 "),
        (
            "U2",
            "02/23/2024 09:59:59 PM",
            "N1 N1",
            "N2-1 N2-1 N1 N1-x N1--1 N1- N1-1.0 N1-0-1",
        ),
        (
            "U1",
            "2/30/2024 9:15:00 AM",
            "N3 N4",
            "N3-0 N4-01 N2-+1 N2-2 -1 7-0 N2-1234567890",
        ),
        ("U7", "3/10/2024 2:30:00 AM", "N1", None),
        (None, "3/10/2024 2:30:00 AM", " ", "N1-1 N77-0 N2-\N{ARABIC-INDIC DIGIT ONE}"),
        (
            "u2",
            "2/23/2024 0:15:00 AM",
            "N98 " * 60 + "N10 N2 " * 30 + "N11",
            f"N12-0 {unicode_impressions}",
        ),
        ("U2 ", "2/23/2024 12:10:00 pm", "N99", "N20-1 N2-0"),
        (
            "U1",
            "2/22/2024 12:30:00 PM",
            f"N2{NBSP}N10",
            " ".join(["N1-1 N2-1 N10-0"] * 30),
        ),
        ("U1", "2/21/2024 1:00:00 AM", "N2-1", "N11-1 N10 N11 N12 N30 N55"),
        ("U3", "unknown", "N1 N2 N3 N4 n1 7 N10 N11 N12 N30 N31 N32", ""),
    ]
    for split in ("train", "dev", "test"):
        for i, row in enumerate([*rows, rows[0]]):
            yield split, str(i % 7) if i else None, *row
        yield split, None, None, None, None, None
    yield "dev", "9", "U0", None, "N20", "N20-0 N21-1"


def _make_delivery_rows(words):
    def format_article(*fields):
        return "\t".join([*fields, *[""] * (8 - len(fields))])

    news_lines = [
        format_article("N10", "money", "", f"{words[5].upper()}  {words[6]}"),
        format_article("N50", "new", "", "first draft") + "\r",
        format_article("N50", "new", "", f'"{words[11]}'),
        format_article(
            "N11",
            "money",
            "",
            f"{words[5]} {words[6]}",
            "",
            "",
            format_entity_mentions("e1"),
        ),
        format_article("", "new", "", "no id"),
        "N2\tshort",
        format_article("N12", "null", "", f"{words[5]} {words[6]} unheard-of")
        + "\tsurplus",
        *("", "\r", " \t \t\r", NBSP),
    ]
    behavior_lines = [
        *("1\tU1\tnow\t N1  N2\tN1-1 \r", "1\tU1\tnow\t\tN1-1"),
        *("\tU2\t\t\t", "2", "3\tU3\t\ta\tb\tc", "\t"),
    ]
    for split in ("train", "dev"):
        yield from ((split, "news.tsv", line) for line in news_lines)
        yield from (
            (split, "behaviors.tsv", line)
            for line in [*behavior_lines, behavior_lines[0]]
        )


def _make_entity_lines():
    def format_line(id_, start, count=100, separator="\t"):
        return separator.join([id_, *(f"{start + i / 8}" for i in range(count))])

    return [
        format_line("E1", 5),
        format_line("E1", -3) + "\t",
        "E1 0,25 1",
        f"  {format_line('E2', 1, separator=NBSP)} ",
        format_line("E3", 2, count=40),
        *(
            "",
            " \t",
            "E4",
            "E5 1e-3 +2. .5 -1E+2",
            "E6 NaN",
            "E6 1e999",
            "E6 1d",
            "E6 0x10",
        ),
    ]


def _make_request_rows():
    title = [5, 6, 7]
    payloads = [
        (title, [title]),
        ([9, 0, 8, 0], [[0, 0, 0], [1, 0, 2], [1, 0, 2]]),
        ([0], [[0]]),
        ([0] * 29 + [3, 4, 99_999], [[n, n + 1] for n in range(1, 61)]),
        (list(range(1, 51)), [list(range(100, 130)) + [-4] * 20]),
        (title + [0] * 27, [title + [0] * 27] + [[0] * 30] * 49),
        *(
            (None, [title]),
            (title, None),
            ([1, None], [[]]),
            (title, [None]),
            (title, [[None]]),
        ),
        *(([], [title]), (title, []), (title, [title, []])),
        *(
            ([-1], [title, [1]]),
            ([16_000], [title]),
            (title, [[1, -1]]),
            ([15_999], [title]),
        ),
    ]
    timestamps = [None, datetime(2024, 3, 10, 2, 30), datetime(2024, 2, 22)]
    rows = [
        (BEYOND_32_BITS + n, timestamps[n % 3], *payload)
        for n, payload in enumerate(payloads)
    ]
    return rows + rows[::4]


def _make_id_vector_rows():
    rng = np.random.default_rng(0)
    owner_ids = {
        "user": ["U1", "U2", "u2", "U5", "N1"],
        "item": ["N1", "N2", "N10", "N99", "", "U1"],
    }
    rows = [
        (id_, kind, rng.normal(size=64).tolist())
        for kind in owner_ids
        for id_ in owner_ids[kind]
    ]
    return [
        *rows,
        ("N11", "item", [0.0] * 64),
        ("U10", "user", [127.0, 0.5, 1.5, -2.5] * 16),
    ]


def _make_batch_output_rows():
    extreme_rows = [(900, 0), (-900, 1), (1e-40, 0)]
    valid_rows = [(-1, 0), (0.0, 0), (-0.0, 1), (0.5, 0), (1, 1), (1, 1), *extreme_rows]
    invalid_rows = [
        (None, 1),
        (math.nan, 0),
        (math.inf, 1),
        (-math.inf, 0),
        (0.3, None),
        (0.3, 2),
    ]
    return [
        *(
            ("a", "train", 0, n % 2, n // 4, *row)
            for n, row in enumerate(valid_rows + invalid_rows)
        ),
        *(("a", "val", 0, 1, 0, logit, 1) for logit in (0.1, 0.2)),
        *(("b", "val", 3, 0, 0, *row) for row in invalid_rows),
    ]


def _make_run_metric_rows():
    entries = [
        ("a", "batch_loss", 0, 0.9),
        ("a", "train_loss", 0, 0.8),
        ("a", "val_auc", 0, 0.6),
        ("a", "val_auc", 1, 0.7),
        ("a", "train_loss", 1, math.nan),
        ("a", "train_loss", 1, 0.5),
        ("a", "val_auc", 9_000, 0.65),
        ("a", "val_loss", BEYOND_32_BITS, None),
        ("a", "batch_loss", 1, math.nan),
        ("a", "val_auc", 0, 0.7),
        ("b", "val_auc", -1, -0.5),
        ("b", "val_auc", None, math.nan),
        ("c", "Val_Auc", 0, 0.99),
        ("c", "train_loss", None, None),
        ("d", "val_auc", 2, 0.7),
    ]
    timestamps = [datetime(2024, 3, 10, 2, 30), None, datetime(2024, 2, 22)]
    rows = _add_line_numbers(
        (*entry, timestamps[n % 3]) for n, entry in enumerate(entries)
    )
    return rows + rows[::2]


def _make_trial_rows():
    return [
        ("one", 3, "a", 128, 8, 0.001, 64, 0, None),
        ("one", 1, "d", None, 0, None, None, 0, None),
        ("one", 0, "a", 128, 12, 0.001, 64, 0, None),
        ("one", 7, "a", 128, 0, 0.001, 64, None, None),
        ("One", 0, "a", -128, 12, 0.001, 64, 137, None),
        ("One", 1, "b", 256, 4, 0.001, 64, 0, None),
        ("One", 2, "c", 256, 4, 0.001, 64, 0, None),
        ("One", 3, None, 256, 4, 0.001, 64, 0, None),
    ]
