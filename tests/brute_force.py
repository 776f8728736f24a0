"""Row-by-row reference implementations of the models and metrics, with no optimizations."""

import math
import re
from collections import defaultdict
from functools import cache
from typing import NamedTuple

import numpy as np

from tests.helpers import read_table_records

HEADS, TITLE_LEN, SLOTS = 8, 30, 50


class ScoredSample(NamedTuple):
    split: str
    line_no: int
    pos: int
    item_id: str
    label: int | None
    score: float | None


@cache
def tensors(data_dir, name, version):
    rows_by_tensor = defaultdict(dict)
    for row in read_table_records(data_dir, "model_weights"):
        if (row["model_name"], row["model_version"]) == (name, version):
            rows_by_tensor[row["tensor"]][row["row_no"]] = row["vec"]
    return {
        tensor: np.array([rows[n] for n in range(len(rows))])
        for tensor, rows in rows_by_tensor.items()
    }


def quantize_weights(weights):
    scales = {name: np.abs(matrix).max() / 127 or 1 for name, matrix in weights.items()}
    return {
        name: np.rint(matrix / scales[name]) * scales[name]
        for name, matrix in weights.items()
    }


@cache
def lines(data_dir, table="behaviors"):
    return sorted(read_table_records(data_dir, table), key=lambda row: row["line_no"])


def load_catalogue(data_dir):
    rows_with_id = (row for row in lines(data_dir, "news") if row["id"] is not None)
    return {(row["split"], row["id"]): row for row in rows_with_id}


def words_of(title):
    return (title or "").lower().split()[:TITLE_LEN]


def candidates(line):
    for pos, impression in enumerate((line["impressions"] or "").split()):
        if match := re.fullmatch(r"([^-]*)(?:-(\+?[0-9]{1,9}))?", impression):
            yield pos, match[1], int(match[2]) if match[2] else None


def softmax(logits):
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def encode(weights, name, inputs, valid_len, heads=HEADS):
    q, k, v = (
        inputs @ weights[f"{name}_w{p}"].T + weights[f"{name}_b{p}"] for p in "qkv"
    )
    context = np.zeros_like(q)
    if valid_len:
        q, k, v = (
            proj.reshape(len(inputs), heads, -1).swapaxes(0, 1) for proj in (q, k, v)
        )
        attn_weights = softmax(
            q @ k[:, :valid_len].swapaxes(1, 2) / math.sqrt(q.shape[2])
        )
        context = np.hstack(list(attn_weights @ v[:, :valid_len]))
    hidden = context @ weights[f"{name}_wo"].T + weights[f"{name}_bo"]
    return softmax(hidden @ weights[f"{name}_pool"][0]) @ hidden


def encode_title(weights, tokens, heads=HEADS):
    valid_len = min(sum(token != 0 for token in tokens), TITLE_LEN)
    return encode(
        weights, "title", weights["word"][tokens[:TITLE_LEN]], valid_len, heads
    )


def cosine_similarity(u, v):
    return float(u @ v / ((math.sqrt(u @ u) + 1e-8) * (math.sqrt(v @ v) + 1e-8)))


def score_request(weights, candidate, history, heads=HEADS):
    clicked = np.array([encode_title(weights, title, heads) for title in history])
    user = encode(weights, "user", clicked, len(clicked), heads)
    return cosine_similarity(user, encode_title(weights, candidate, heads))


class AttentionReference:
    """Reference article vectors, user vectors and scores for an entire dataset."""

    def __init__(self, data_dir, weights):
        self.weights = weights
        self.vocabulary = _vocabulary(data_dir)
        self.articles = {
            key: self.encode(row["title"])
            for key, row in load_catalogue(data_dir).items()
        }
        self.users = {}
        self.hist_len = {}
        self.scored = []
        for line in lines(data_dir):
            split, line_no = line["split"], line["line_no"]
            keys = [(split, id_) for id_ in (line["history"] or "").split()]
            clicked = [self.articles[key] for key in keys if key in self.articles][
                :SLOTS
            ]
            padded_history = np.array(
                clicked + [weights["title_bo"][0]] * (SLOTS - len(clicked))
            )
            user = encode(weights, "user", padded_history, SLOTS)
            self.users[line_no], self.hist_len[line_no] = user, len(clicked)
            for pos, id_, label in candidates(line):
                article = self.articles.get((split, id_))
                score = None if article is None else cosine_similarity(user, article)
                self.scored.append(ScoredSample(split, line_no, pos, id_, label, score))

    def encode(self, title):
        tokens = [
            self.vocabulary[word] for word in words_of(title) if word in self.vocabulary
        ]
        return encode_title(self.weights, tokens + [0] * (TITLE_LEN - len(tokens)))

    def samples(self, split):
        return samples(self.scored, split)


@cache
def attention(data_dir, version=2):
    return AttentionReference(data_dir, tensors(data_dir, "attention", version))


def id_vectors(data_dir):
    return {
        (r["kind"], r["owner_id"]): np.array(r["vec"])
        for r in read_table_records(data_dir, "id_vectors")
    }


@cache
def two_tower_scored(data_dir):
    weights = tensors(data_dir, "two_tower", 1)
    vectors = id_vectors(data_dir)
    scored = []
    for line in lines(data_dir):
        for pos, id_, label in candidates(line):
            keys, score = [("user", line["user_id"]), ("item", id_)], None
            if all(key in vectors for key in keys):
                features = np.hstack([vectors[key] for key in keys])
                hidden = weights["w1"] @ features + weights["b1"][0]
                score = float(
                    weights["w2"][0] @ np.maximum(hidden, 0) + weights["b2"][0, 0]
                )
            scored.append(
                ScoredSample(line["split"], line["line_no"], pos, id_, label, score)
            )
    return scored


def samples(scored, split):
    return [
        r
        for r in scored
        if r.split == split and r.label in (0, 1) and r.score is not None
    ]


def sigmoid(score):
    return None if score is None else 1 / (1 + math.exp(-score))


def mean_loss(rows):
    return float(
        np.mean([np.logaddexp(0, row.score) - row.label * row.score for row in rows])
    )


def auroc(rows):
    negative, positive = (
        np.array([round(row.score, 6) for row in rows if row.label == label])
        for label in (0, 1)
    )
    if not len(positive) or not len(negative):
        return None
    return float(
        np.mean([np.mean(np.sign(score - negative) + 1) / 2 for score in positive])
    )


def top_k_items(query, items, excluded, k=10):
    """Return ``(rank_no, id, score)`` for the top ``k`` items by cosine similarity to ``query``."""
    scores = [
        (id_, cosine_similarity(query, item))
        for id_, item in items.items()
        if id_ not in excluded
    ]
    scores.sort(key=lambda pair: (-round(pair[1], 6), pair[0]))
    return [(rank_no, *pair) for rank_no, pair in enumerate(scores[:k], start=1)]


def adam_step(params, m, v, gradient, step, lr):
    m = 0.9 * m + 0.1 * gradient
    v = 0.999 * v + 0.001 * gradient**2
    update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return params - lr * update, m, v


def train_two_tower(data_dir, steps, lr):
    """Run full-batch Adam on the train split; return all parameter rows and pre-update losses."""
    params = {**tensors(data_dir, "two_tower", 1), **id_vectors(data_dir)}
    user_by_line = {line["line_no"]: line["user_id"] for line in lines(data_dir)}
    train_samples = samples(two_tower_scored(data_dir), "train")
    moments = dict.fromkeys(params, (0, 0))
    losses = []
    for step in range(1, steps + 1):
        gradient = {key: np.zeros_like(value) for key, value in params.items()}
        scored = []
        for row in train_samples:
            user = ("user", user_by_line[row.line_no])
            item = ("item", row.item_id)
            features = np.hstack([params[user], params[item]])
            hidden = np.maximum(params["w1"] @ features + params["b1"][0], 0)
            scored.append(
                row._replace(score=params["w2"][0] @ hidden + params["b2"][0, 0])
            )
            d_logit = (sigmoid(scored[-1].score) - row.label) / len(train_samples)
            d_hidden = d_logit * params["w2"][0] * (hidden > 0)
            d_user, d_item = np.split(d_hidden @ params["w1"], 2)
            sample_grads = {
                "w1": np.outer(d_hidden, features),
                "b1": d_hidden,
                "w2": d_logit * hidden,
            }
            for key, grad in {
                **sample_grads,
                "b2": d_logit,
                user: d_user,
                item: d_item,
            }.items():
                gradient[key] += grad
        losses.append(mean_loss(scored))
        for key, value in params.items():
            params[key], *moments[key] = adam_step(
                value, *moments[key], gradient[key], step, lr
            )
    embedding_rows = [
        (*key, value.tolist())
        for key, value in params.items()
        if isinstance(key, tuple)
    ]
    dense_rows = [
        (tensor, str(row_no), row.tolist())
        for tensor in ("w1", "b1", "w2", "b2")
        for row_no, row in enumerate(params[tensor])
    ]
    return dense_rows + embedding_rows, losses


@cache
def _vocabulary(data_dir):
    return {
        row["token"]: row["row_no"]
        for row in read_table_records(data_dir, "model_words")
    }
