"""URLs are classified by rules, falling back to Markov models that match the reference formulas."""

import math
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from clickrank.llm import jobs
from clickrank.llm.urls import (
    Rule,
    UrlClassifier,
    _calibrate,
    apply_rules,
    classify_urls,
)
from clickrank.plans.frames import create_local_df
from tests.helpers import assert_rows, read_table_records, rows
from tests.llm.corpora import generate_text, add_clashing_columns

RULES = list(map(Rule.parse, jobs.URL_RULES))


def iter_byte_contexts(url, order):
    data = b"\x02" * order + url.encode() + b"\x03"
    for i in range(order, len(data)):
        yield data[i], [data[i - length : i] for length in range(order + 1)]


def mean_log_likelihood(url, examples, order):
    transition_counts = defaultdict(Counter)
    for byte, contexts in (
        event for example in examples for event in iter_byte_contexts(example, order)
    ):
        for context in contexts:
            transition_counts[context][byte] += 1
    log_probs = []
    for byte, contexts in iter_byte_contexts(url, order):
        prob = 1 / 256
        for counts in filter(
            None, (transition_counts[context] for context in contexts)
        ):
            prob = (counts[byte] + len(counts) * prob) / (counts.total() + len(counts))
        log_probs.append(math.log(prob))
    return np.mean(log_probs)


def reference_match_rules(url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: (len(rule.name), rule), default=None
    )
    return host, path, best_rule and best_rule.name, best_rule and best_rule.verdict


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (None, "", "", None, None),
        ("example.com/en/", "", "", None, None),
        ("http://example.com", "example.com", "", None, None),
        ("http://com/", "com", "/", "com/", "allow"),
        ("http://telecom/", "telecom", "/", None, None),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        (
            "http://M.Example.com/en/A?b/c",
            "m.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "x://É.www.example.com/en/#",
            "É.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("a://b.net/fr/\nc://d.com/", "b.net", "/fr/\nc://d.com/", "net/fr/", "block"),
        ("a://b.net:80/fr/", "b.net:80", "/fr/", None, None),
        ("a://b.net?/es/", "b.net", "", None, None),
    ]
    pages = create_local_df(spark, [case[:1] for case in cases], "url string")
    assert_rows(apply_rules(pages, RULES), cases)
    with pytest.raises(ValueError, match="expected"):
        Rule.parse("permit com/")


def test_joined_rules_match_inline_rules_including_ties(spark, without_broadcasts):
    rules = [*RULES * 2, Rule("allow", "a.org", "/x"), Rule("block", "org", "/x/y")]
    rules += [Rule("allow", "b.org", ""), Rule("block", "b.org", "")]
    hosts = [
        "com",
        "telecom",
        "WWW.Example.com",
        "é.example.com",
        "a.org",
        "b.org",
        ".net",
        "",
    ]
    urls = [
        f"a://{host}{path}"
        for host, path in product(hosts, ["", "/en/", "/fr/?", "/x/y/z"])
    ]
    urls += [None, "com/", urls[1]]
    pages = add_clashing_columns(create_local_df(spark, zip(urls), "url string"))
    inline_df = apply_rules(pages, rules)
    joined_df = apply_rules(pages, rules * 3)
    assert joined_df.columns == inline_df.columns
    for result_df in (inline_df, joined_df):
        expected = [(url, *reference_match_rules(url, rules)) for url in urls]
        assert_rows(
            result_df.select("url", "host", "path", "rule", "verdict"), expected
        )


def test_applies_large_rule_table_with_skewed_host(spark):
    host_expr = "if(id % 3 = 0, 'hot.example', concat('h', id, '.example'))"
    fields = (
        "'block' AS verdict",
        f"{host_expr} AS host",
        "concat('/', id, '/') AS path",
    )
    rules = spark.range(100_000).selectExpr(*fields)
    pages = spark.range(95_000, 105_000).selectExpr(
        f"concat('a://w.', {host_expr}, '/', id, '/x') url"
    )
    verdict_counts = apply_rules(pages, rules).groupBy("verdict").count()
    assert_rows(verdict_counts, [("block", 5000), (None, 5000)])


def test_rule_matched_url_parts_are_excluded_from_training(spark):
    urls = ["a://news.good/en/one?q", "a://win.bad/fr/two", "a://bad/en/"]
    rules = [Rule("allow", "good", "/en/"), Rule("block", "bad", "/fr/")]
    unmatched_df = classify_urls(
        create_local_df(spark, zip(urls), "url string"), rules
    ).filter("rule IS NULL")
    block_score, allow_score = (
        mean_log_likelihood("bad/en/", [u], 5) for u in ("win./two", "news./one?q")
    )
    assert_rows(unmatched_df.select("log_ratio"), [(block_score - allow_score,)])


def test_filter_urls_classifies_every_page_without_overriding_rules(spark, corpus_dir):
    classified_pages = jobs.filter_urls(spark, corpus_dir).collect()
    assert len(classified_pages) == len(read_table_records(corpus_dir, "pages"))
    verdict_by_rule = {rule.name: rule.verdict for rule in RULES}
    urls = {
        row["page_id"]: row["url"] for row in read_table_records(corpus_dir, "pages")
    }
    for page in classified_pages:
        assert (page.host, page.path, page.rule) == reference_match_rules(
            urls[page.page_id], RULES
        )[:3]
        assert page.verdict == verdict_by_rule.get(
            page.rule, ["allow", "block"][page.block_chance > 0.5]
        )


def test_log_ratio_matches_smoothed_reference_models(spark):
    allowed = ["news.org/a", "news.org/é", "wiki.org/"]
    blocked = ["win.bet/1", "win.bet/22"]
    input_rows = [
        *((url, "allow") for url in allowed * 2),
        *((url, "block") for url in blocked),
    ]
    examples = create_local_df(
        spark, [*input_rows, ("x", None)], "url string, verdict string"
    )
    urls = ["news.org/b", "win.bet/3", "", "漢"]
    pages = create_local_df(spark, [(url,) for url in urls], "url string")
    expected = [
        (
            url,
            mean_log_likelihood(url, blocked, 3) - mean_log_likelihood(url, allowed, 3),
        )
        for url in urls
    ]
    scored_df = UrlClassifier.fit(examples, order=3).score(pages)
    assert_rows(scored_df.select("url", "log_ratio"), expected)


def test_pruned_model_generalizes_to_unseen_hosts(spark):
    def make_url(seed, language, tld):
        return f"https://{generate_text(seed, 1, language)}.{tld}/{generate_text(seed + 500, 1, language)}"

    input_rows = [(make_url(i, "aa", "good"), "allow") for i in range(1, 300)]
    input_rows += [(make_url(i, "bb", "bad"), "block") for i in range(1, 300)]
    input_rows += [(make_url(i, "aa", "org"), "allow") for i in range(300, 350)]
    input_rows += [(make_url(i, "bb", "org"), "block") for i in range(300, 350)]
    pages = add_clashing_columns(
        create_local_df(spark, input_rows, "url string, truth string")
    )
    rules = [Rule("allow", "good", "/"), Rule("block", "bad", "/")]
    unmatched_df = classify_urls(pages, rules, model_grams=2000).filter("rule IS NULL")
    assert rows(
        unmatched_df.selectExpr("count(*)", "count_if(verdict = truth) >= 97")
    ) == [(100, True)]
    assert classify_urls(pages, rules[:1]).filter("verdict = 'block'").isEmpty()


def test_ngrams_over_broadcast_limit_still_contribute_to_scores(
    spark, without_broadcasts
):
    # Synthetic URLs.
    allowed = [
        f"{generate_text(i, 1)}.org/{generate_text(i + 50, 1)}" for i in range(20)
    ]
    blocked = [f"{generate_text(i, 1, 'bb')}.bet/{i}" for i in range(20)]
    input_rows = [
        *((url, "allow") for url in allowed),
        *((url, "block") for url in blocked),
    ]
    examples = create_local_df(spark, input_rows, "url string, verdict string")
    urls = [*allowed[:3] * 2, *blocked[:3], "kalo.bet/7", "la" * 300, "漢", "", None]
    pages = add_clashing_columns(
        create_local_df(spark, [(url,) for url in urls], "url string")
    )

    def reference_log_ratio(url):
        return mean_log_likelihood(url, blocked, 5) - mean_log_likelihood(
            url, allowed, 5
        )

    scored_df = UrlClassifier.fit(examples, model_grams=50).score(pages)
    assert scored_df.columns == [*pages.columns, "log_ratio", "block_chance"]
    assert_rows(
        scored_df.select("url", "log_ratio"),
        [(url, reference_log_ratio(url or "")) for url in urls],
    )


def test_calibration_fits_at_least_as_well_as_grid_search(spark):
    rng = np.random.default_rng(0)
    log_ratios = rng.normal(size=200).round(1)
    is_blocked = rng.random(200) < 1 / (1 + np.exp(0.5 - 2 * log_ratios))
    input_rows = zip(
        log_ratios.tolist(), np.where(is_blocked, "block", "allow").tolist()
    )
    fitted_params = _calibrate(
        create_local_df(spark, input_rows, "log_ratio double, verdict string")
    )

    def compute_loss(params):
        slope, intercept = params
        logits = slope * log_ratios + intercept
        l2_penalty = ((slope - 1) ** 2 + intercept**2) / 2
        return (np.logaddexp(0, logits) - is_blocked * logits).sum() + l2_penalty

    best_grid_params = min(
        product(np.arange(0, 4, 0.02), np.arange(-2, 2, 0.02)), key=compute_loss
    )
    assert compute_loss(fitted_params) <= compute_loss(best_grid_params)
    assert fitted_params == pytest.approx(best_grid_params, abs=0.02)
