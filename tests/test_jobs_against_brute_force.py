"""Check jobs that apply a model against row-by-row brute-force reference implementations."""

import math
from collections import defaultdict

import numpy as np
import onnxruntime
import pytest

from clickrank.jobs import evaluation, requests_sql, vectors
from tests import brute_force
from tests.helpers import assert_rows, read_table_records, rows, run_sql


def load_valid_requests(data_dir):
    _, statuses = run_sql(data_dir, requests_sql.REQUEST_STATUSES)
    valid_ids = {request_id for request_id, status, _ in statuses if status == "ok"}
    return {
        row["request_id"]: (row["candidate_tokens"], row["history_tokens"])
        for row in read_table_records(data_dir, "score_requests")
        if row["request_id"] in valid_ids
    }


def expected_attention_scores(data_dir):
    scored = brute_force.attention(data_dir).scored
    return [
        row[1:] for row in scored if row.label is not None and row.score is not None
    ]


def expected_request_scores(data_dir):
    weights = brute_force.tensors(data_dir, "attention", 2)
    scores = {
        row["request_id"]: None
        for row in read_table_records(data_dir, "score_requests")
    }
    for request_id, tokens in load_valid_requests(data_dir).items():
        scores[request_id] = brute_force.score_request(weights, *tokens)
    return scores.items()


def expected_recommendations(data_dir, k=10):
    model = brute_force.attention(data_dir)
    items = {
        id_: vec for (split, id_), vec in model.articles.items() if split == "test"
    }
    lines = (line for line in brute_force.lines(data_dir) if line["split"] == "test")
    latest_by_user = {
        line["user_id"]: line for line in lines if line["user_id"] is not None
    }
    return {
        user_id: brute_force.top_k_items(
            model.users[line["line_no"]], items, set((line["history"] or "").split()), k
        )
        for user_id, line in latest_by_user.items()
    }


def test_article_vectors(spark, data_dir):
    articles = brute_force.attention(data_dir).articles
    expected = [(*key, vec.tolist()) for key, vec in articles.items()]
    assert_rows(vectors.encode_articles(spark, data_dir), expected)


def test_history_vectors(spark, data_dir):
    model = brute_force.attention(data_dir)
    expected = [
        (line_no, model.hist_len[line_no], vec.tolist())
        for line_no, vec in model.users.items()
    ]
    assert_rows(vectors.encode_histories(spark, data_dir), expected)


def test_refresh_encodes_only_changed_titles_and_is_idempotent(
    spark, data_dir, tmp_path
):
    model = brute_force.attention(data_dir)
    old_titles = {
        key: row["title"] for key, row in brute_force.load_catalogue(data_dir).items()
    }
    new_titles = dict(old_titles)
    for line in brute_force.lines(data_dir, "delivery_lines"):
        text = line["raw_line"].removesuffix("\r")
        id_, _, _, title, *_ = text.split("\t") + [""] * 3
        if line["file_name"] == "news.tsv" and id_ and text.strip("\t "):
            new_titles[line["split"], id_] = title

    def is_changed(key):
        split_words = brute_force.words_of
        return key not in old_titles or split_words(old_titles[key]) != split_words(
            new_titles[key]
        )

    expected = [
        (*key, is_changed(key), model.encode(title).tolist())
        for key, title in new_titles.items()
    ]
    assert_rows(vectors.refresh_article_vectors(spark, data_dir, tmp_path), expected)
    unchanged = [(split, id_, False, vec) for split, id_, _, vec in expected]
    assert_rows(vectors.refresh_article_vectors(spark, data_dir, tmp_path), unchanged)


def expected_evaluation(data_dir):
    scored_by_model = {
        ("attention", v): brute_force.attention(data_dir, v).scored for v in (1, 2)
    }
    scored_by_model["two_tower", 1] = brute_force.two_tower_scored(data_dir)
    expected = []
    for key, scored in scored_by_model.items():
        dev = brute_force.samples(scored, "dev")
        unscored_count = sum(
            row.split == "dev" and row.label in (0, 1) for row in scored
        ) - len(dev)
        counts = (len(dev), sum(row.label for row in dev), unscored_count)
        expected.append(
            (*key, *counts, brute_force.mean_loss(dev), brute_force.auroc(dev))
        )
    return expected


def test_model_evaluation(spark, data_dir):
    assert_rows(
        evaluation.evaluate_models(spark, data_dir), expected_evaluation(data_dir)
    )


def test_evaluates_multiple_models_without_broadcasts(
    spark, awkward_dir, without_broadcasts
):
    assert_rows(
        evaluation.evaluate_models(spark, awkward_dir), expected_evaluation(awkward_dir)
    )


def test_segment_evaluation(spark, data_dir):
    model = brute_force.attention(data_dir)
    articles = brute_force.load_catalogue(data_dir)
    segments = defaultdict(list)
    for row in model.samples("dev"):
        category = articles["dev", row.item_id]["category"]
        hist_len = model.hist_len[row.line_no]
        segments["category", "(none)" if category is None else category].append(row)
        bucket = ["0", "1-9", "10-49", "50"][
            (hist_len > 0) + (hist_len > 9) + (hist_len > 49)
        ]
        segments["history", bucket].append(row)
    expected = []
    for key, samples in segments.items():
        counts = (len(samples), sum(row.label for row in samples))
        expected.append(
            (*key, *counts, brute_force.mean_loss(samples), brute_force.auroc(samples))
        )
    assert_rows(evaluation.evaluate_by_segment(spark, data_dir), expected)


def test_ranking_metrics(spark, data_dir):
    def compute_dcg(ranks, cutoff):
        return sum(1 / math.log2(rank + 1) for rank in ranks if rank <= cutoff)

    def compute_metrics(samples):
        ranked = sorted(samples, key=lambda row: (-round(row.score, 6), row.pos))
        ranks = [rank for rank, row in enumerate(ranked, 1) if row.label]
        ndcg = (
            compute_dcg(ranks, k) / compute_dcg(range(1, len(ranks) + 1), k)
            for k in (5, 10)
        )
        return brute_force.auroc(samples), np.mean([1 / rank for rank in ranks]), *ndcg

    expected = []
    for version in (1, 2):
        samples_by_line = defaultdict(list)
        for row in brute_force.attention(data_dir, version).samples("dev"):
            samples_by_line[row.line_no].append(row)
        metrics = [
            compute_metrics(group)
            for group in samples_by_line.values()
            if len({r.label for r in group}) == 2
        ]
        expected.append((version, len(metrics), *np.mean(metrics, axis=0).tolist()))
    assert_rows(evaluation.ranking_metrics(spark, data_dir), expected)


def test_quantization_drift(spark, data_dir):
    model = brute_force.attention(data_dir)
    full_precision = model.samples("dev")
    quantized = brute_force.AttentionReference(
        data_dir, brute_force.quantize_weights(model.weights)
    ).samples("dev")
    abs_errors = [abs(a.score - b.score) for a, b in zip(full_precision, quantized)]
    aurocs = map(brute_force.auroc, (full_precision, quantized))
    expected = [
        (
            len(full_precision),
            sum(abs_errors) / len(abs_errors),
            max(abs_errors),
            *aurocs,
        )
    ]
    assert_rows(evaluation.quantized_score_drift(spark, data_dir), expected)


def test_calibration_converges_to_zero_gradient(spark, data_dir):
    fits = evaluation.calibrate_scores(spark, data_dir).collect()
    assert [fit.model_version for fit in fits] == [1, 2]
    for fit in fits:
        dev = brute_force.attention(data_dir, fit.model_version).samples("dev")
        calibrated = [
            row._replace(score=fit.slope * row.score + fit.intercept) for row in dev
        ]
        residuals = np.array(
            [brute_force.sigmoid(row.score) - row.label for row in calibrated]
        )
        assert fit.samples == len(dev)
        assert fit.loss_before == pytest.approx(brute_force.mean_loss(dev), abs=1e-10)
        assert fit.loss_after == pytest.approx(
            brute_force.mean_loss(calibrated), abs=1e-10
        )
        assert abs(residuals.mean()) < 1e-10
        assert abs(np.mean(residuals * [row.score for row in dev])) < 1e-10
