"""Check column expressions against Python reference implementations on arbitrary text."""

import sys
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from clickrank.functions import arrays, text
from clickrank.operators.impressions import (
    ImpressionFilter,
    normalize_lists,
    explode_impressions,
)
from clickrank.plans.frames import create_local_df
from tests import brute_force
from tests.helpers import rows

# Each example runs a Spark job, so use a few examples with many values each.
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
WHITE_SPACE = [char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()]


def nullable_lists(elements):
    return st.lists(st.none() | elements, min_size=40, max_size=80)


def texts_from_parts(*parts):
    return st.lists(st.sampled_from(parts), max_size=14).map("".join)


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_df(spark, ((value,) for value in values), f"value {data_type}")
    return [result for (result,) in rows(df.select(expression(col("value"))))]


def test_whitespace_splitting_matches_python(spark):
    values = [f"a{chr(code)}b" for code in range(0x3100)] + [
        "a\N{ZERO WIDTH NO-BREAK SPACE}b"
    ]
    assert evaluate(spark, text.pieces, values) == [value.split() for value in values]


@few_examples
@given(
    nullable_lists(
        texts_from_parts(
            *"aZİIΣσÉß'.ǅЖ中", "\N{DESERET CAPITAL LETTER BEE}", *WHITE_SPACE[::4]
        )
    )
)
def test_title_words(spark, titles):
    expected = [(title or "").lower().split()[:3] for title in titles]
    assert evaluate(spark, lambda title: text.title_words(title, 3), titles) == expected


@few_examples
@given(
    nullable_lists(
        texts_from_parts("N1", "-", "-0", "-1", "+", "7", "00000", "x", " ", " ", "\n")
    )
)
def test_explodes_impressions_from_strings_and_arrays(spark, impression_lists):
    log_df = create_local_df(
        spark, enumerate(impression_lists), "line_no bigint, impressions string"
    )
    expected = [
        (line_no, *item)
        for line_no, impressions in enumerate(impression_lists)
        for item in brute_force.candidates({"impressions": impressions})
    ]
    assert (
        rows(explode_impressions(log_df, "line_no", shown=ImpressionFilter.ANY))
        == expected
    )
    normalized_df = normalize_lists(log_df, ["impressions"])
    labelled = [item for item in expected if item[-1] is not None]
    assert rows(explode_impressions(normalized_df, "line_no")) == labelled


def test_normalizes_arrays_and_scalars_to_string_arrays(spark):
    records = [(["a b", "", None, "c"], 7), (None, None)]
    log_df = create_local_df(spark, records, "history array<string>, impressions int")
    assert rows(normalize_lists(log_df)) == [(["a b", "c"], ["7"]), ([], [])]


@few_examples
@given(nullable_lists(st.lists(st.integers(0, 9), max_size=6)))
def test_padding(spark, lists):
    padded = evaluate(
        spark, lambda values: arrays.pad(values, 3, lit(0)), lists, "array<int>"
    )
    assert padded == [((values or []) + [0] * 3)[:3] for values in lists]


def test_parses_only_valid_timestamps_in_log_format(spark):
    valid_timestamps = {
        "2/29/2024 12:05:58 AM": datetime(2024, 2, 29, 0, 5, 58),
        "03/10/2024 02:30:00 AM": datetime(2024, 3, 10, 2, 30),
        "12/31/2024 12:00:00 PM": datetime(2024, 12, 31, 12),
    }
    invalid_timestamps = [
        *(
            "2/29/2023 1:00:00 AM",
            "13/1/2024 1:00:00 AM",
            "1/1/2024 0:00:00 AM",
            "",
            None,
        ),
        *(
            "1/1/2024 1:00:60 AM",
            "1/1/2024 1:00:00 am",
            "1/1/2024 1:00:00 AM\n",
            "2024-01-01",
        ),
    ]
    expected = valid_timestamps | dict.fromkeys(invalid_timestamps)
    assert evaluate(spark, text.log_time, expected) == list(expected.values())
