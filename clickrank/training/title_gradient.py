"""Compute the attention model's exact gradient with one backward pass per title.

With the weights fixed, backpropagation can be split at the article vectors. The behavior log yields
the gradients of the user encoder and of each article vector. The latter are summed by article before
being backpropagated through the title encoder, regardless of how many samples reference the article.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    size,
)

from clickrank.models.attention import WORD_TENSOR, AttentionModel
from clickrank.models.layers import AttentionEncoder, Weights, l2_normalize_backward
from clickrank.models.sequences import Sequences
from clickrank.plans import batches
from clickrank.plans.batches import NOT_FOUND, segment_sum
from clickrank.plans.frames import union
from clickrank.plans.lineage import materialize_parquet
from clickrank.plans.row_sums import (
    ROW_SUMS_SCHEMA,
    RowUpdate,
    merge_partial_sums,
    sum_terms,
)
from clickrank.plans.vector_table import LocalVectors, l2_normalize
from clickrank.shape import PAD_ID
from clickrank.training.examples import TitleExamples
from clickrank.training.losses import Loss

# Article vectors are treated as an intermediate tensor between the two encoders.
_ARTICLE_TENSOR = "article"
_ROWS_PER_CALL = 2048
_HISTORIES_PER_CHUNK = 256


def compute_title_gradient(
    model: AttentionModel, examples: TitleExamples, loss: Loss
) -> DataFrame:
    """Return the gradient of the mean loss over all samples as ``row_key``, ``tensor``, ``vec``."""
    dense = model.dense
    heads = model.heads
    shape = model.shape
    num_samples = max(examples.count, 1)

    def backprop_users(
        batch: pa.RecordBatch, articles: LocalVectors
    ) -> Iterator[RowUpdate]:
        return _backprop_user_encoder(
            dense.value, heads, shape.hist_slots, loss, articles, batch
        )

    def backprop_titles(
        batch: pa.RecordBatch, words: LocalVectors
    ) -> Iterator[RowUpdate]:
        return _backprop_title_encoder(
            dense.value, heads, shape.title_len, words, batch
        )

    def average_gradients(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batch_iter):
            mean = batches.from_matrix(
                batches.unpack_rows(batch["value"], np.float64) / num_samples
            )
            yield batch.drop_columns("value").append_column("mean", mean)

    fold_args = (sum_terms, ROW_SUMS_SCHEMA, _ROWS_PER_CALL)
    titles = examples.articles.select(col("article").alias("key"), "tokens")
    lines = examples.lines.select(
        "line_no", "history", "samples.article", "samples.label"
    )
    articles = model.title_vectors(titles)
    article_keys = concat("history", "article")
    behavior_grads = merge_partial_sums(
        articles.fold(lines, "line_no", article_keys, backprop_users, *fold_args)
    )
    behavior_grads = materialize_parquet(behavior_grads, "gradient")
    is_article = col("tensor") == _ARTICLE_TENSOR

    article_grads = behavior_grads.filter(is_article).select(
        col("row_no").alias("key"), "value"
    )
    tokens = array_append("tokens", PAD_ID).cast("array<long>")
    title_grads = model.words.fold(
        article_grads.join(titles, "key"), "key", tokens, backprop_titles, *fold_args
    )
    total_grads = merge_partial_sums(
        union([behavior_grads.filter(~is_article), title_grads])
    )
    mean_grads = total_grads.mapInArrow(
        average_gradients, "tensor string, row_no bigint, mean array<double>"
    )
    vec = coalesce("mean", array_repeat(lit(0.0), size("vec"))).alias("vec")
    return model.weights.join(mean_grads, ["tensor", "row_no"], "left").select(
        col("row_no").cast("string").alias("row_key"), "tensor", vec
    )


def _backprop_user_encoder(
    weights: Weights,
    heads: int,
    slots: int,
    loss: Loss,
    articles: LocalVectors,
    batch: pa.RecordBatch,
) -> Iterator[RowUpdate]:
    """Yield gradients of the batch's summed loss w.r.t. the user encoder and article vectors."""
    (clicked, click_counts), (shown, shown_counts) = map(
        batches.unnest, (batch["history"], batch["article"])
    )
    article_rows, inverse = np.unique(
        articles.find(pa.concat_arrays([clicked, shown])), return_inverse=True
    )
    clicked, shown = np.split(inverse, [len(clicked)])
    padded, line_to_history = batches.deduplicate_rows(
        batches.to_padded_matrix(clicked, click_counts, slots, NOT_FOUND)
    )
    # Batch histories of similar length together so that the encoder's chunks are densely packed.
    order = np.argsort((padded != NOT_FOUND).sum(1), kind="stable")
    padded = padded[order]
    sample_to_history = np.repeat(np.argsort(order)[line_to_history], shown_counts)
    labels = batch["label"].flatten().to_numpy()
    # Padding (NOT_FOUND) indexes the last row: an empty title, whose vector is the output bias.
    vectors = np.vstack([articles.matrix[article_rows], weights["title_bo"]])
    d_vectors = np.zeros_like(vectors)
    for chunk in batches.iter_slices(len(padded), _HISTORIES_PER_CHUNK):
        input_rows, local_idx = np.unique(padded[chunk], return_inverse=True)
        histories = Sequences.from_grid(local_idx)
        encoder = AttentionEncoder(
            weights, "user", heads, vectors[input_rows], histories, for_training=True
        )
        sample_idx = np.flatnonzero(
            (sample_to_history >= chunk.start) & (sample_to_history < chunk.stop)
        )
        user_idx = sample_to_history[sample_idx] - chunk.start
        candidate_rows, candidate_idx = np.unique(
            shown[sample_idx], return_inverse=True
        )
        user = l2_normalize(encoder.output)[user_idx]
        candidate = l2_normalize(vectors[candidate_rows])[candidate_idx]
        d_logits = loss(np.vecdot(user, candidate), labels[sample_idx])[1][:, None]
        d_users = segment_sum(user_idx, d_logits * candidate, len(encoder.output))
        d_inputs, gradients = encoder.backward(
            l2_normalize_backward(encoder.output, d_users)
        )
        d_vectors[input_rows] += d_inputs
        d_candidates = segment_sum(candidate_idx, d_logits * user, len(candidate_rows))
        d_vectors[candidate_rows] += l2_normalize_backward(
            vectors[candidate_rows], d_candidates
        )
        yield from _to_dense_terms(gradients)
    yield RowUpdate(
        _ARTICLE_TENSOR, articles.keys.take(article_rows).to_numpy(), d_vectors[:-1]
    )
    yield from _to_dense_terms({"title_bo": d_vectors[-1:]})


def _backprop_title_encoder(
    weights: Weights,
    heads: int,
    title_len: int,
    words: LocalVectors,
    batch: pa.RecordBatch,
) -> Iterator[RowUpdate]:
    """Yield title encoder and word embedding gradients from the article gradients in ``value``."""
    tokens, lengths = batches.unnest(batch["tokens"])
    padded = batches.to_padded_matrix(tokens.to_numpy(), lengths, title_len, PAD_ID)
    token_ids, inverse = np.unique(padded, return_inverse=True)
    inputs = words.matrix[words.find(pa.array(token_ids))].astype(np.float64)
    sequences = Sequences.from_grid(inverse, seen=lengths)
    encoder = AttentionEncoder(
        weights, "title", heads, inputs, sequences, for_training=True
    )
    d_words, gradients = encoder.backward(
        batches.unpack_rows(batch["value"], np.float64)
    )
    yield RowUpdate(
        WORD_TENSOR, token_ids[token_ids != PAD_ID], d_words[token_ids != PAD_ID]
    )
    yield from _to_dense_terms(gradients)


def _to_dense_terms(gradients: Weights) -> Iterator[RowUpdate]:
    return (
        RowUpdate(name, np.arange(len(values)), values)
        for name, values in gradients.items()
    )
