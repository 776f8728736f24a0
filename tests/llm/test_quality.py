"""Tests for quality metrics, verdicts and the ordered, short-circuiting, UDF-free rule cascade."""

import re

from pyspark.sql.functions import assert_true

from clickrank.llm import jobs, jobs_sql
from clickrank.llm.quality import (
    BASE_RULES,
    STYLE_RULES,
    RuleCascade,
    RuleEstimate,
    Rule,
    with_words,
)
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    read_table_records,
    rows,
)
from tests.llm.corpora import make_documents, generate_text, add_clashing_columns


def test_judge_quality_matches_sql_without_python_udfs(spark, corpus_dir):
    verdicts_df = jobs.judge_quality(spark, corpus_dir, sample_documents=30)
    assert not re.search("Python|Pandas|Arrow|RDD", get_query_plan(verdicts_df))
    assert_matches_sql(verdicts_df, corpus_dir, jobs_sql.QUALITY_VERDICTS)


def test_verdicts_agree_with_quality_labels(spark, medium_dir):
    verdicts_df = jobs.judge_quality(spark, medium_dir, sample_documents=30).where(
        "n_words >= 20"
    )
    verdicts = dict(rows(verdicts_df.select("doc_id", "kept")))
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        labelled_ids = (
            row["doc_id"]
            for row in read_table_records(medium_dir, "labels")
            if row["quality"] == quality
        )
        matches = [
            verdicts[doc_id] == quality for doc_id in labelled_ids if doc_id in verdicts
        ]
        assert sum(matches) >= min_recall * len(matches)


def test_metrics_match_hand_computed_values(spark):
    eight_words = "a b c d e f g h"
    cases = {
        None: (0, 0, 0, 0, 0),
        "é😀\u00a0x\t<#>": (2, 7, 3, 0, 0),
        "a\n \n \na\na \na": (4, 4, 0, 2, 0),
        "x " * 8: (8, 8, 0, 0, 0),
        "x " * 9: (9, 9, 0, 0, 9),
        f"{eight_words} i 1 {eight_words}\ni 2 {eight_words[:-1]}": (27, 27, 0, 0, 18),
    }
    docs, text = with_words(make_documents(spark, cases), "text")
    metrics = (
        text.n_words,
        text.word_chars,
        text.n_symbols,
        text.n_dup_lines,
        text.n_repeat_words,
    )
    assert_rows(
        docs.select("text", *metrics), [(key, *value) for key, value in cases.items()]
    )


def test_each_rule_rejects_its_case_and_filtering_is_order_independent(spark):
    words = generate_text(0, 60).split()
    cases = {
        " ".join(words): None,
        None: "too_short",
        " ".join(words[:12] * 3): "repeated_words",
        "## ".join(words): "symbols",
        " ".join(word * 4 for word in words): "word_length",
        "\nagain\n".join(words): "repeated_lines",
        " 2024 ".join(words): "words_without_letters",
        " ".join(words).upper(): "capitals",
        "\n•".join(words): "bullet_lines",
        "...\n".join(words): "cut_off_lines",
    }
    docs = add_clashing_columns(make_documents(spark, cases))
    estimates = [RuleEstimate(rule, 0, 1) for rule in BASE_RULES + STYLE_RULES]
    assert_rows(
        RuleCascade(estimates).judge(docs).select("text", "failed"), cases.items()
    )
    filtered_df = RuleCascade(estimates[::-1]).keep(docs)
    assert filtered_df.columns == docs.columns
    assert rows(filtered_df.select("doc_id")) == [(0,)]


def test_cascade_orders_rules_by_rejections_per_cost_and_short_circuits(spark):
    docs = make_documents(spark, ["a", "b c", "d e f", "g"])
    noop_rule = Rule("never", lambda text: text.n_words < 0)
    single_word_rule = Rule("single", lambda text: text.n_words == 1)
    estimates = RuleCascade.fit(docs, [noop_rule, single_word_rule]).estimates
    assert [(estimate.rule, estimate.rejected) for estimate in estimates] == [
        (single_word_rule, 0.5),
        (noop_rule, 0),
    ]

    raising_rule = Rule("trap", lambda text: assert_true(text.n_words > 1).isNotNull())
    cascade = RuleCascade.ordered(
        [RuleEstimate(raising_rule, 0.9, 10), RuleEstimate(single_word_rule, 0.5, 1)]
    )
    assert cascade.keep(docs).count() == 2
