"""The attention model (Wu et al., Neural News Recommendation with Multi-Head Self-Attention, 2019).

A title encoder maps words to an article vector, a user encoder maps the vectors of clicked
articles to a user vector, and the score is their cosine similarity. When scoring a log, each
article is encoded once per job (or once per log block for a large catalogue) rather than once for
every sample that references it.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    col,
    concat,
    flatten,
    lit,
    transform,
)

from clickrank.models.layers import AttentionEncoder, Weights
from clickrank.models.sequences import Sequences
from clickrank.models.tensors import (
    TensorSpec,
    collect_tensors,
    init_tensors,
    to_keyed_rows,
    to_numbered_rows,
)
from clickrank.operators.catalogue import ARTICLE_KEY, tokenize_articles, encode_words
from clickrank.operators.embeddings import word_embeddings, xavier_bound
from clickrank.operators.impressions import normalize_lists
from clickrank.operators.requests import (
    STATUS_OK,
    TOKEN_COLUMNS,
    with_validation_status,
)
from clickrank.plans import batches
from clickrank.plans.batches import NOT_FOUND
from clickrank.plans.frames import (
    OnceCache,
    content_digest,
    spread,
    run_concurrently,
    union,
)
from clickrank.plans.lineage import checkpoint_table, materialize_parquet
from clickrank.plans.lookup import Lookup
from clickrank.plans.numbering import number_rows
from clickrank.plans.sizes import get_broadcast_limit
from clickrank.plans.vector_table import (
    VectorStep,
    LocalVectors,
    VectorTable,
    apply_steps,
    pair_cosine_scores,
    scoped_key,
)
from clickrank.shape import PAD_ID, SampleShape

DEFAULT_HEADS = 8
WORD_TENSOR = "word"
DENSE_TENSORS = tuple(
    f"{encoder}_{suffix}"
    for encoder in ("title", "user")
    for suffix in ("wq", "wk", "wv", "wo", "bq", "bk", "bv", "bo", "pool")
)

# Batch size for wide rows, each of which expands to thousands of values.
_WIDE_ROWS = 2048
# Bounds memory use: the user encoder holds five vectors per article in a chunk's histories.
_HISTORIES_PER_STEP = 512


def validate_heads(width: int, heads: int) -> None:
    """Raise ValueError unless both values are positive and ``width`` is divisible by ``heads``."""
    if min(width, heads) < 1 or width % heads:
        raise ValueError(f"width {width} is not a positive multiple of {heads} heads")


@dataclass(frozen=True)
class AttentionModel:
    """Model with ``weights`` keyed by ``tensor`` and ``row_no``, and a token-to-row ``vocabulary``.

    Set ``known_width`` to avoid collecting the weights to infer the embedding dimension.
    """

    kind: ClassVar[str] = "attention"

    weights: DataFrame
    vocabulary: DataFrame
    heads: int = DEFAULT_HEADS
    shape: SampleShape = SampleShape()
    known_width: int | None = None

    @classmethod
    def untrained(
        cls,
        vocabulary: DataFrame,
        width: int,
        heads: int,
        shape: SampleShape,
        seed: int,
    ) -> "AttentionModel":
        """Initialize a model with seeded random weights and zero biases."""
        validate_heads(width, heads)
        spark = vocabulary.sparkSession
        projection_spec = TensorSpec(width, width, xavier_bound(3 * width, width))
        specs_by_suffix = {
            **dict.fromkeys(("wq", "wk", "wv"), projection_spec),
            **dict.fromkeys(("bq", "bk", "bv", "bo"), TensorSpec(1, width, 0.0)),
            "wo": TensorSpec(width, width, width**-0.5),
            "pool": TensorSpec(1, width, xavier_bound(1, width)),
        }
        tensor_specs = {
            name: specs_by_suffix[name.partition("_")[2]] for name in DENSE_TENSORS
        }
        embeddings_df = word_embeddings(
            spark, vocabulary.count() + 1, width, seed
        ).select(
            lit(WORD_TENSOR).alias("tensor"), col("token_id").alias("row_no"), "vec"
        )
        weights_df = embeddings_df.union(init_tensors(spark, tensor_specs, seed))
        return cls(weights_df, vocabulary, heads, shape, width)

    def grown(self, vocabulary: DataFrame, seed: int) -> "AttentionModel":
        """Return a model with an embedding appended for each new ``token``, in ``token_id`` order.

        Existing rows are unchanged. New rows are initialized as in a fresh table of the new size.
        """
        spark = vocabulary.sparkSession
        new_tokens_df = vocabulary.join(
            self.vocabulary.select("token"), "token", "left_anti"
        )
        ranked_df, old_size = run_concurrently(
            spark,
            lambda: number_rows(new_tokens_df, ["token_id"], "rank"),
            self.weights.filter(col("tensor") == WORD_TENSOR).count,
        )
        added_vocab_df = ranked_df.select(
            "token", (col("rank") + old_size).cast("int").alias("token_id")
        )
        embeddings_df = word_embeddings(
            spark, old_size + added_vocab_df.count(), self.width, seed
        )
        added_weights_df = embeddings_df.filter(col("token_id") >= old_size).select(
            lit(WORD_TENSOR).alias("tensor"), col("token_id").alias("row_no"), "vec"
        )
        return replace(
            self,
            weights=union([self.weights, added_weights_df]),
            vocabulary=union([self.vocabulary, added_vocab_df]),
        )

    @cached_property
    def dense(self) -> Broadcast:
        """A broadcast of both encoders' tensors, keyed by name."""
        tensors = collect_tensors(self.weights, DENSE_TENSORS)
        return self.weights.sparkSession.sparkContext.broadcast(tensors)

    @cached_property
    def width(self) -> int:
        """The embedding dimension of word, article and user vectors."""
        width = self.known_width or self.dense.value["title_bo"].shape[1]
        validate_heads(width, self.heads)
        return width

    @cached_property
    def words(self) -> VectorTable:
        """The word embedding table, keyed by token id."""
        embeddings_df = self.weights.filter(col("tensor") == WORD_TENSOR)
        return VectorTable(
            embeddings_df.withColumn("key", col("row_no").cast("long")), self.width
        )

    @property
    def vocab_size(self) -> int:
        """The number of word embeddings, including the padding token."""
        return self.words.size.rows

    def fingerprint(self) -> int:
        """Return a 64-bit hash of the weights, vocabulary, head count and sample shape."""
        settings = lit(repr((self.heads, self.shape)))
        return content_digest(
            union([self.weights, self.vocabulary]).withColumn("settings", settings)
        )

    def parameters(self) -> DataFrame:
        """Return all model parameters as ``tensor``, ``row_key`` and ``vec`` columns."""
        return to_keyed_rows(self.weights)

    def with_parameters(self, parameters: DataFrame) -> "AttentionModel":
        """Return a copy of the model with its :meth:`parameters` replaced."""
        return replace(self, weights=to_numbered_rows(parameters))

    def tokenize(self, articles: DataFrame) -> DataFrame:
        """Map each article's ``words`` to ``tokens`` using this model's vocabulary."""
        vocab_lookup, _ = run_concurrently(
            articles.sparkSession,
            lambda: Lookup(self.vocabulary, ["token"]),
            lambda: self.words,
        )
        return encode_words(articles, vocab_lookup).select(*ARTICLE_KEY, "tokens")

    def word_vectors(self, articles: DataFrame) -> DataFrame:
        """Return each article's padded token ids (``row_nos``) and embeddings (``vectors``)."""
        title_len = self.shape.title_len

        def lookup_embeddings(
            batch: pa.RecordBatch, embeddings: LocalVectors
        ) -> list[pa.Array]:
            tokens = pa.array(
                _to_token_matrix(batch["tokens"], title_len, PAD_ID).ravel()
            )
            vectors = batches.from_matrix(
                embeddings.matrix[embeddings.find(tokens)].astype(np.float32)
            )
            lengths = np.full(len(batch), title_len)
            return [batches.nest(tokens, lengths), batches.nest(vectors, lengths)]

        titles_df = self.tokenize(articles)
        output_schema = "row_nos array<int>, vectors array<array<float>>"
        return self.words.apply(
            titles_df,
            _title_lookup_keys(),
            lookup_embeddings,
            ARTICLE_KEY,
            output_schema,
            _WIDE_ROWS,
        )

    def encode_articles(self, articles: DataFrame) -> DataFrame:
        """Encode each article's ``words`` as ``vec`` and count its ``known_words``."""
        return self.encode_titles(self.tokenize(articles))

    def encode_titles(
        self, titles: DataFrame, key_cols: Sequence[str] = ARTICLE_KEY
    ) -> DataFrame:
        """Encode articles that already have a ``tokens`` column. See :meth:`encode_articles`."""
        titles = titles.withColumn("known_words", F.size("tokens"))
        weights_bc = self.dense
        heads = self.heads
        title_len = self.shape.title_len

        def encode_batch(
            batch: pa.RecordBatch, embeddings: LocalVectors
        ) -> list[pa.Array]:
            return [
                _compute_title_vectors(
                    weights_bc.value, heads, title_len, embeddings, batch["tokens"]
                )
            ]

        keep_cols = (*key_cols, "known_words")
        return self.words.apply(
            titles, _title_lookup_keys(), encode_batch, keep_cols, "vec array<double>"
        )

    def title_vectors(self, titles: DataFrame) -> VectorTable:
        """Build a vector lookup table from materialized titles with ``key`` and ``tokens``."""
        num_titles = titles.count()
        if _should_encode_in_task(self, num_titles):
            return _build_lazy_title_table(self, titles, num_titles)
        return VectorTable(
            checkpoint_table(self.encode_titles(titles, ["key"])), self.width
        )

    def score_requests(self, requests: DataFrame, *keep_cols: str) -> DataFrame:
        """Compute ``status`` and ``score`` for raw token requests without padding them."""
        weights_bc = self.dense
        heads = self.heads
        title_len = self.shape.title_len

        def score_batch(
            batch: pa.RecordBatch, embeddings: LocalVectors
        ) -> list[pa.Array]:
            is_valid = pc.equal(batch["status"], STATUS_OK).to_numpy(
                zero_copy_only=False
            )
            scores = np.zeros(len(batch))
            scores[is_valid] = _score_token_requests(
                weights_bc.value, heads, title_len, embeddings, batch.filter(is_valid)
            )
            return [pa.array(scores, mask=~is_valid)]

        validated_df = with_validation_status(
            requests.select(*keep_cols, *TOKEN_COLUMNS), self.vocab_size, title_len
        )
        lookup_keys = array_union("candidate_tokens", flatten("history_tokens"))
        keep_cols = (*keep_cols, "status")
        return self.words.apply(
            validated_df,
            lookup_keys,
            score_batch,
            keep_cols,
            "score double",
            _WIDE_ROWS,
        )

    def scorer(
        self, news: DataFrame, cache: OnceCache | None = None
    ) -> "AttentionScorer":
        """Encode a catalogue and return a scorer for log rows.

        Models scoring the same ``news`` can share a ``cache``. A large catalogue is then
        tokenized only once per vocabulary and title length.
        """
        articles_df = tokenize_articles(news, self.shape.title_len)
        return AttentionScorer(self, articles_df, news.count(), cache)


class AttentionScorer:
    """Scores log rows against a catalogue of at most ``size`` articles with a ``words`` column.

    A title's tokens are a tenth the size of its vector. If the article vectors exceed the broadcast
    limit but the word embeddings fit, each log block receives tokens and encodes them locally.
    The tokens are also broadcast if ``size`` full-length titles fit alongside the embeddings.
    """

    inputs = ("split", "history")

    def __init__(
        self,
        model: AttentionModel,
        articles: DataFrame,
        size: int,
        cache: OnceCache | None = None,
    ) -> None:
        self.model, self._words = model, articles
        self._titles: DataFrame | None = None
        key = scoped_key(col("split"), col("id")).alias("key")
        if _should_encode_in_task(model, size):
            self._titles = _get_tokenized_titles(model, articles, cache)
            self._vectors = _build_lazy_title_table(
                model, self._titles.select(key, "tokens"), size
            )
        else:
            self._vectors = VectorTable(self.articles.select(key, "vec"), model.width)

    @cached_property
    def articles(self) -> DataFrame:
        """The encoded catalogue, as returned by :meth:`AttentionModel.encode_articles`."""
        if self._titles is None:
            return checkpoint_table(self.model.encode_articles(self._words))
        return checkpoint_table(
            self.model.encode_titles(spread(self._titles, *ARTICLE_KEY))
        )

    def encode_histories(
        self, log: DataFrame, key_col: str, *keep_cols: str
    ) -> DataFrame:
        """Compute the user ``vec`` and ``hist_len`` (clicks used). ``key_col`` must be unique."""
        weights_bc = self.model.dense
        heads = self.model.heads
        slots = self.model.shape.hist_slots

        def encode_batch(
            batch: pa.RecordBatch, article_vectors: LocalVectors
        ) -> list[pa.Array]:
            user_vectors, hist_len = _encode_users(
                weights_bc.value, heads, slots, article_vectors, batch
            )
            return [hist_len, batches.from_matrix(user_vectors)]

        histories_df = log.select(*dict.fromkeys((key_col, *keep_cols, *self.inputs)))
        lookup_keys = _article_lookup_keys(col("history"))
        step = VectorStep(
            self._vectors,
            lookup_keys,
            encode_batch,
            "hist_len int, vec array<double>",
            "split",
        )
        parse = partial(normalize_lists, names=["history"])
        return apply_steps(
            histories_df, [step], (key_col, *keep_cols), key=key_col, parse=parse
        )

    def step(self, output_col: str) -> VectorStep:
        """Build a step that adds ``hist_len`` and scores ``item_ids`` (null for unknown ids)."""
        weights_bc = self.model.dense
        heads = self.model.heads
        slots = self.model.shape.hist_slots

        def score_batch(
            batch: pa.RecordBatch, article_vectors: LocalVectors
        ) -> list[pa.Array]:
            user_vectors, hist_len = _encode_users(
                weights_bc.value, heads, slots, article_vectors, batch
            )
            item_ids, lengths = batches.unnest(batch["item_ids"])
            parent_idx = batches.parent_indices(lengths)
            candidates = article_vectors.in_use(
                article_vectors.find(item_ids, batch["split"].take(parent_idx))
            )
            return [
                hist_len,
                batches.nest(
                    pair_cosine_scores(user_vectors, parent_idx, *candidates), lengths
                ),
            ]

        lookup_keys = _article_lookup_keys(concat("history", "item_ids"))
        return VectorStep(
            self._vectors,
            lookup_keys,
            score_batch,
            f"hist_len int, {output_col} array<double>",
            "split",
        )


def _should_encode_in_task(model: AttentionModel, size: int) -> bool:
    """Return whether ``size`` article vectors exceed the broadcast limit but word vectors fit."""
    broadcast_limit = get_broadcast_limit(model.weights.sparkSession)
    vector_bytes = size * model.width * np.dtype(np.float64).itemsize
    return vector_bytes > broadcast_limit and model.words.everywhere is not None


def _get_tokenized_titles(
    model: AttentionModel, articles: DataFrame, cache: OnceCache | None
) -> DataFrame:
    def tokenize() -> DataFrame:
        return materialize_parquet(model.tokenize(articles), "titles")

    if cache is None:
        return tokenize()
    return cache.get(
        (content_digest(model.vocabulary), model.shape.title_len), tokenize
    )


def _build_lazy_title_table(
    model: AttentionModel, titles: DataFrame, size: int
) -> VectorTable:
    """Build a table that lazily encodes ``tokens`` by ``key``. Requires broadcast word vectors."""
    weights_bc = model.dense
    heads = model.heads
    title_len = model.shape.title_len
    embeddings_bc = model.words.everywhere

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        embeddings = LocalVectors(*embeddings_bc.value)
        vectors = _compute_title_vectors(
            weights_bc.value, heads, title_len, embeddings, batch["tokens"]
        )
        return pa.record_batch({"key": batch["key"], "vec": vectors})

    table = VectorTable(titles, model.width, encode_batch)
    token_bytes = size * title_len * np.dtype(np.int32).itemsize
    if model.words.size.bytes + token_bytes <= get_broadcast_limit(titles.sparkSession):
        table.broadcast_compact()
    return table


def _title_lookup_keys() -> Column:
    return array_append("tokens", PAD_ID).cast("array<long>")


def _article_lookup_keys(ids: Column) -> Column:
    return transform(ids, lambda item_id: scoped_key(col("split"), item_id))


def _to_token_matrix(titles: pa.Array, title_len: int, pad_value: int) -> np.ndarray:
    tokens, lengths = batches.unnest(titles)
    return batches.to_padded_matrix(tokens.to_numpy(), lengths, title_len, pad_value)


def _compute_title_vectors(
    weights: Weights,
    heads: int,
    title_len: int,
    embeddings: LocalVectors,
    titles: pa.Array,
) -> pa.Array:
    """Encode each unpadded token list as a title vector."""
    if not len(titles):
        return pa.array([], pa.list_(pa.float64()))
    token_matrix = _to_token_matrix(titles, title_len, PAD_ID)
    valid_lengths = batches.unnest(titles)[1]
    vectors, inverse_idx = _encode_titles(
        weights, heads, embeddings, token_matrix, valid_lengths
    )
    return batches.from_matrix(vectors[inverse_idx])


def _encode_titles(
    weights: Weights,
    heads: int,
    embeddings: LocalVectors,
    token_matrix: np.ndarray,
    valid_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the distinct titles, returning their vectors and each input row's index into them."""
    unique_titles, inverse_idx = batches.deduplicate_rows(
        np.column_stack([token_matrix, valid_lengths])
    )
    tokens = unique_titles[:, :-1]
    inputs, input_idx = embeddings.in_use(embeddings.find(pa.array(tokens.ravel())))
    sequences = Sequences.from_grid(
        input_idx.reshape(tokens.shape), seen=unique_titles[:, -1]
    )
    return (
        AttentionEncoder(weights, "title", heads, inputs, sequences).output,
        inverse_idx,
    )


def _encode_users(
    weights: Weights,
    heads: int,
    slots: int,
    article_vectors: LocalVectors,
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, pa.Array]:
    """Return each row's user vector and filled slot count, encoding duplicate histories once."""
    article_ids, lengths = batches.unnest(batch["history"])
    parent_idx = batches.parent_indices(lengths)
    vector_idx = article_vectors.find(article_ids, batch["split"].take(parent_idx))
    known_counts = np.bincount(
        parent_idx[vector_idx != NOT_FOUND], minlength=len(batch)
    )
    unique_histories, inverse_idx = batches.deduplicate_rows(
        batches.to_padded_matrix(
            vector_idx[vector_idx != NOT_FOUND], known_counts, slots, NOT_FOUND
        )
    )
    user_vectors = np.empty((len(unique_histories), article_vectors.matrix.shape[1]))
    for chunk in batches.iter_slices(len(unique_histories), _HISTORIES_PER_STEP):
        clicked_vectors, input_idx = article_vectors.in_use(unique_histories[chunk])
        # Unused slots are padded with an empty title, which encodes to the title output bias.
        inputs = np.vstack([clicked_vectors, weights["title_bo"]])
        sequences = Sequences.from_grid(
            np.where(input_idx == NOT_FOUND, len(clicked_vectors), input_idx)
        )
        user_vectors[chunk] = AttentionEncoder(
            weights, "user", heads, inputs, sequences
        ).output
    return user_vectors[inverse_idx], pa.array(
        np.minimum(known_counts, slots), pa.int32()
    )


def _score_token_requests(
    weights: Weights,
    heads: int,
    title_len: int,
    embeddings: LocalVectors,
    requests: pa.RecordBatch,
) -> np.ndarray:
    num_requests = len(requests)
    clicked_titles, history_lengths = batches.unnest(requests["history_tokens"])
    titles = pa.concat_arrays(
        [requests["candidate_tokens"].cast(clicked_titles.type), clicked_titles]
    )
    tokens, lengths = batches.unnest(titles)
    non_pad_counts = np.bincount(
        batches.parent_indices(lengths)[tokens.to_numpy() != PAD_ID],
        minlength=len(titles),
    )
    token_matrix = _to_token_matrix(titles, title_len, NOT_FOUND)
    vectors, inverse_idx = _encode_titles(
        weights, heads, embeddings, token_matrix, np.minimum(non_pad_counts, title_len)
    )
    histories = Sequences(
        num_requests,
        batches.parent_indices(history_lengths),
        inverse_idx[num_requests:],
        np.ones(len(clicked_titles), bool),
    )
    user_vectors = AttentionEncoder(weights, "user", heads, vectors, histories).output
    return pair_cosine_scores(
        user_vectors, np.arange(num_requests), vectors, inverse_idx[:num_requests]
    ).to_numpy()
