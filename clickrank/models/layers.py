"""The arithmetic that a task applies to one batch of rows, with its derivatives."""

from collections.abc import Mapping

import numpy as np

from clickrank.functions.arrays import NORM_EPSILON
from clickrank.models.sequences import Chunk, Sequences

Weights = Mapping[str, np.ndarray]

# Sequences are attended in chunks of about this size, which keeps them in the CPU cache.
_CHUNK_BYTES = 2**21


class AttentionEncoder:
    """Multi-head self-attention, then attention pooling: one ``output`` row per sequence.

    Everything after the attention weights is linear. So an input row gets its query and key once
    however often it occurs, and the value and output layers are applied after pooling instead of at
    every position. The key bias cancels in the softmax. A sequence with nothing visible gives the
    output bias.
    """

    def __init__(
        self,
        weights: Weights,
        name: str,
        heads: int,
        inputs: np.ndarray,
        sequences: Sequences,
        for_training: bool = False,
    ) -> None:
        width = inputs.shape[1]
        self._name = name
        self._inputs = inputs
        self._sequences = sequences
        self._heads = heads
        self._width = width
        self._scale = (heads / width) ** 0.5
        self._wo = weights[f"{name}_wo"]
        self._pool = weights[f"{name}_pool"]
        self._wv = weights[f"{name}_wv"].reshape(heads, width // heads, width)
        self._direction = (self._pool @ self._wo).reshape(heads, 1, width // heads)
        # A row's salience is what it adds, per head, to the pooling logit of a position attending.
        salience = (self._direction @ self._wv)[:, 0]
        self._projection = np.vstack(
            [weights[f"{name}_wq"], weights[f"{name}_wk"], salience]
        )
        # Per input row: itself, its query, its key and its saliences.
        self._features = np.empty((len(inputs), 3 * width + heads), inputs.dtype)
        self._features[:, :width] = inputs
        np.matmul(inputs, self._projection.T, out=self._features[:, width:])
        self._features[:, width : 2 * width] += weights[f"{name}_bq"]
        self._pooled = np.zeros((len(sequences.lengths), width), inputs.dtype)
        self._tape = []
        for chunk in sequences.chunks(_CHUNK_BYTES // (3 * width * inputs.itemsize)):
            record = self._attend(chunk)
            if for_training:
                self._tape.append(record)
        self._pooled[sequences.attended] += weights[f"{name}_bv"]
        self.output = self._pooled @ self._wo.T + weights[f"{name}_bo"]

    def backward(
        self, d_output: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """The gradients of the inputs and of this encoder's tensors, given that of ``output``."""
        width, d_pooled = self._width, d_output @ self._wo
        d_features = np.empty_like(self._features)
        d_wv = np.zeros_like(self._wv)
        unused = np.ones(len(d_features), bool)
        for chunk, *record in self._tape:
            chunk.hand_back(
                self._attend_backward(d_pooled, d_wv, chunk, *record), d_features
            )
            unused[chunk.rows] = False
        d_features[unused] = 0
        d_direct, d_projected = np.hsplit(d_features, [width])
        d_wq, d_wk, d_salience = np.vsplit(
            d_projected.T @ self._inputs, [width, 2 * width]
        )
        d_wv += self._direction.mT * d_salience[:, None]
        d_direction = (self._wv @ d_salience[..., None]).reshape(1, width)
        gradients = {
            "wq": d_wq,
            "wk": d_wk,
            "wv": d_wv.reshape(width, width),
            "wo": np.vstack([d_output, self._pool]).T
            @ np.vstack([self._pooled, d_direction]),
            "bq": d_projected[:, :width].sum(0, keepdims=True),
            "bk": np.zeros_like(self._pool),
            "bv": d_pooled[self._sequences.attended].sum(0, keepdims=True),
            "bo": d_output.sum(0, keepdims=True),
            "pool": d_direction @ self._wo.T,
        }
        d_inputs = d_projected @ self._projection
        d_inputs += d_direct
        return d_inputs, {
            f"{self._name}_{part}": value for part, value in gradients.items()
        }

    def _parts(self, features: np.ndarray) -> tuple[np.ndarray, ...]:
        """Views of a chunk's inputs and, by head, of its queries, keys and saliences."""
        width = self._width
        both = features[..., width : 3 * width].reshape(
            *features.shape[:2], 2, self._heads, -1
        )
        queries, keys = both.transpose(2, 0, 3, 1, 4)
        return (
            features[..., :width],
            queries,
            keys,
            features[..., 3 * width :].mT[..., None],
        )

    def _attend(self, chunk: Chunk) -> tuple:
        """Pool one chunk. Axes are sequence, head, key position and query position."""
        inputs, queries, keys, salience = self._parts(self._features[chunk.rows])
        count, heads, length, _ = keys.shape
        # With keys outermost in memory, the softmax over them runs on long contiguous stretches.
        attention = np.empty((length, count, heads, length), keys.dtype).transpose(
            1, 2, 0, 3
        )
        np.matmul(keys, queries.mT, out=attention)
        attention *= self._scale
        attention += chunk.log_keys[:, None, :, None].astype(keys.dtype)
        _softmax_in_place(attention, axis=2)
        salience = salience.copy()
        logits = salience.mT @ attention
        pooling = logits.sum(1, keepdims=True)
        pooling += chunk.log_queries[:, None, None]
        _softmax_in_place(pooling, axis=3)
        shares = (attention @ pooling.mT)[..., 0]
        mixed = (shares @ inputs).swapaxes(0, 1)
        self._pooled[chunk.members] = (
            (mixed @ self._wv.mT).swapaxes(0, 1).reshape(count, -1)
        )
        return chunk, attention, salience, logits, pooling, shares

    def _attend_backward(
        self, d_pooled, d_wv, chunk, attention, salience, logits, pooling, shares
    ) -> np.ndarray:
        """Add one chunk's part to ``d_wv``, and return the gradient of its positions' features."""
        features = self._features[chunk.rows]
        inputs, queries, keys, _ = self._parts(features)
        d_values = (
            d_pooled[chunk.members]
            .reshape(len(features), self._heads, -1)
            .swapaxes(0, 1)
        )
        d_wv += d_values.mT @ (shares @ inputs).swapaxes(0, 1)
        d_mixed = (d_values @ self._wv).swapaxes(0, 1)
        d_shares = (d_mixed @ inputs.mT)[..., None]
        d_weighted = d_shares.mT @ attention
        d_pooling = d_weighted.sum(1, keepdims=True)
        d_logits = pooling * (d_pooling - (pooling * d_pooling).sum(3, keepdims=True))
        per_key = np.concatenate([d_shares, salience], axis=3)
        per_query = np.concatenate([pooling, d_logits], axis=2) * self._scale
        d_affinity = np.matmul(per_key, per_query, out=np.empty_like(attention))
        d_affinity -= (d_weighted * pooling + logits * d_logits) * self._scale
        d_affinity *= attention

        d_features = np.empty((chunk.rows.size + 1, features.shape[2]), features.dtype)
        d_inputs, d_queries, d_keys, d_salience = self._parts(
            d_features[:-1].reshape(features.shape)
        )
        np.matmul(shares.mT, d_mixed, out=d_inputs)
        np.matmul(d_affinity.mT, keys, out=d_queries)
        np.matmul(d_affinity, queries, out=d_keys)
        d_salience[:] = attention @ d_logits.mT
        return d_features


def l2_normalize_backward(vectors: np.ndarray, d_unit: np.ndarray) -> np.ndarray:
    """The gradient of ``vectors``, given that of the same vectors at unit length."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    floored = length + NORM_EPSILON
    along = np.vecdot(vectors / floored, d_unit)[:, None]
    return (d_unit - along * vectors / np.where(length > 0, length, 1)) / floored


def project_to_hidden(weights: Weights, kind: str, vectors: np.ndarray) -> np.ndarray:
    """What user or item vectors add to the two-tower's hidden layer; users carry the bias."""
    for_users, for_items = np.hsplit(weights["w1"], 2)
    return (
        vectors @ for_users.T + weights["b1"]
        if kind == "user"
        else vectors @ for_items.T
    )


def _softmax_in_place(values: np.ndarray, axis: int) -> None:
    values -= values.max(axis, keepdims=True)
    np.exp(values, out=values)
    # Weights far below rounding error would become subnormal, which slows every later product.
    values *= values > np.finfo(values.dtype).eps ** 1.25
    values *= 1 / values.sum(axis, keepdims=True)
