"""Test PII detection against reference regexes, and context-based detection of values they miss.

All addresses and numbers are synthetic.
"""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickrank.llm import jobs, pii
from clickrank.llm.identifiers import (
    KINDS,
    Span,
    contexts,
    mask_spans,
    find_identifiers,
)
from clickrank.llm.pii import PiiModel
from clickrank.plans.frames import create_local_df
from tests.helpers import assert_rows, read_table_records, rows
from tests.llm.corpora import make_documents, generate_text, add_clashing_columns

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, match):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
    luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
    return {
        "email": True,
        "ip": kind == "ip" and max(map(int, match.split("."))) <= 255,
        "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    matches = [
        (kind, m)
        for kind, regex in PII_PATTERNS.items()
        for m in re.finditer(regex, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def test_job_matches_reference_spans(spark, corpus_dir):
    expected = []
    for doc in read_table_records(corpus_dir, "documents"):
        spans = reference_spans(doc["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized_spans, 0))
    assert_rows(jobs.find_personal_data(spark, corpus_dir), expected)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"@.-_+ (a0é", "1.2", "256", "b.c", "+1", "4111111111111111"])
    )
)
def test_find_identifiers_matches_reference_regexes(parts):
    assert find_identifiers("".join(parts)) == reference_spans("".join(parts))


def test_scans_long_repetitive_input_in_linear_time():
    start_time = time.process_time()
    for unit in ("a", "1", "1 ", "a@", "1.", "+1("):
        list(contexts(unit * 100_000 + "x"))
    assert time.process_time() - start_time < 20


def test_bootstrap_learns_new_patterns_from_discovered_values(spark):
    local_numbers = [f"555-01{i:02}" for i in range(20)]
    texts = [
        f"{generate_text(i, 9)} please call +1 202 555 02{i:02} {generate_text(i + 50, 9)}"
        for i in range(50)
    ]
    texts += [
        f"{generate_text(value, 9)} please call {value}, {generate_text(value * 2, 9)}"
        for value in local_numbers
    ]
    texts += [
        f"{generate_text(value * 3, 9)} Fax: {value} {generate_text(value * 4, 9)}"
        for value in local_numbers
    ]
    texts += ["new fax (030) 99 88 77.", "order 555-7777 shipped", "fax me", None]
    docs = add_clashing_columns(make_documents(spark, texts))

    model = PiiModel.bootstrap(docs)
    learned_patterns = set(rows(model.patterns.select("pattern", "kind")))
    assert learned_patterns == {
        (f"{prefix} <id>", "phone") for prefix in ("call", "please call", "fax")
    }
    redacted = model.redact(docs)
    assert redacted.columns == docs.columns
    results = [text for _, text in sorted(rows(redacted.select("doc_id", "text")))]
    assert results[-4:] == [
        "new fax [PHONE].",
        "order 555-7777 shipped",
        "fax me",
        None,
    ]
    assert all(
        text.count("[PHONE]") == 1 and "555" not in text for text in results[:-4]
    )


def test_bootstrap_runs_to_convergence_or_raises_at_iteration_limit(spark):
    # Synthetic account numbers. Each context is shared by two consecutive generations of values.
    sizes = [72, 60, 48, 36, 24, 12, 1]
    values = [
        [f"K-{generation}{i:04}" for i in range(size)]
        for generation, size in enumerate(sizes)
    ]
    texts = [
        f"a{context} b{context} {value} c{context} d{context}"
        for context, current_values, next_values in zip("uvwxyz", values, values[1:])
        for value in current_values + next_values
    ]
    docs = make_documents(spark, texts)
    seed_rows = [("account", value) for value in values[0]]
    seeds = create_local_df(spark, seed_rows, "kind string, value string")
    redacted = PiiModel.bootstrap(docs, seeds=seeds).redact(docs)
    assert redacted.filter("contains(text, '[ACCOUNT]')").count() == len(texts)
    with pytest.raises(RuntimeError, match="still change"):
        PiiModel.bootstrap(docs, seeds=seeds, iterations=1)


def test_bootstrap_learns_new_kind_from_seeds_and_ignores_duplicates_and_common_words(
    spark,
):
    seed_values = [f"K-{i:05}" for i in range(12)]
    texts = [
        f"{generate_text(value, 5)} customer {value} {generate_text(value * 2, 5)}"
        for value in seed_values
    ]
    texts += [
        f"the cat saw the u{i}@mail.example {generate_text(i, 2)} the end"
        for i in range(30)
    ]
    texts += ["server 10.0.0.1"] * 30 + [
        "customer K-77777",
        "server 2024-01",
        "the 2024-02",
    ]
    docs = make_documents(spark, texts)
    seeds = create_local_df(
        spark,
        [("account", value) for value in seed_values],
        "kind string, value string",
    )
    results = PiiModel.bootstrap(docs, seeds=seeds).find(docs).orderBy("doc_id").tail(3)
    assert [row.spans for row in results] == [[("account", 9, 16)], [], []]


def test_mask_spans_merges_overlapping_spans():
    spans = [Span("phone", 1, 5), Span("card", 2, 7), Span("ip", 8, 9)]
    assert mask_spans("0123456789", spans) == "0[PHONE]7[IP]9"


def test_redacts_seeds_of_any_format_and_short_values_in_learned_contexts(
    spark, monkeypatch
):
    monkeypatch.setattr(pii, "SEED_BYTES", 700)
    accounts = [f"K-{i:05}" for i in range(12)]
    cases = {
        "see 48213, not 148213": "see [ACCOUNT], not 148213",
        "😀 janedoe wrote to janedoes": "😀 [ACCOUNT] wrote to janedoes",
        "plate AB 123456": "plate [ACCOUNT]",
        "customer 42 paid": "customer [ACCOUNT] paid",
        "42 is a number": "42 is a number",
        "at 10.0.0.1": "at [IP]",
    }
    texts = [
        *cases,
        *(
            f"{generate_text(account, 5)} customer {account} {generate_text(account * 2, 5)}"
            for account in accounts
        ),
    ]
    seed_values = ["48213", "janedoe", "AB 123456", "10.0.0.1", "", None, *accounts]
    seed_rows = [("account", value) for value in seed_values]
    seeds = create_local_df(spark, seed_rows, "kind string, value string")
    docs = make_documents(spark, texts)
    redacted = dict(rows(PiiModel.bootstrap(docs, seeds=seeds).redact(docs)))
    assert [redacted.pop(doc_id) for doc_id in range(len(cases))] == list(
        cases.values()
    )
    assert all("customer [ACCOUNT]" in text for text in redacted.values())
