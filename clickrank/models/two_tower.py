"""Two-tower model over learned id embeddings: ``w2 @ relu(w1 @ [user; item] + b1) + b2``."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, lit, transform, xxhash64

from clickrank.models.layers import project_to_hidden
from clickrank.models.tensors import (
    TensorSpec,
    collect_tensors,
    init_tensors,
    to_keyed_rows,
    to_numbered_rows,
)
from clickrank.operators.embeddings import build_id_vector_table, id_embeddings
from clickrank.plans import batches
from clickrank.plans.frames import OnceCache
from clickrank.plans.vector_table import (
    VectorStep,
    LocalVectors,
    VectorTable,
    pair_scores,
    scoped_key,
)

HIDDEN_UNITS = 128
DENSE_TENSORS = ("w1", "b1", "w2", "b2")


@dataclass(frozen=True)
class TwoTowerModel:
    """Dense ``weights`` plus ``id_vectors``, with one embedding per ``kind`` and ``owner_id``.

    ``dictionaries`` holds the id-to-index mappings used to initialise the model, if available.
    """

    kind: ClassVar[str] = "two_tower"

    weights: DataFrame
    id_vectors: DataFrame
    dictionaries: DataFrame | None = None

    @classmethod
    def untrained(
        cls, dictionaries_df: DataFrame, width: int, seed: int
    ) -> "TwoTowerModel":
        """Initialise a model with seeded random weights for the given users and items."""
        hidden_bound = (2 * width) ** -0.5
        output_bound = HIDDEN_UNITS**-0.5
        specs = {
            "w1": TensorSpec(HIDDEN_UNITS, 2 * width, hidden_bound),
            "b1": TensorSpec(1, HIDDEN_UNITS, hidden_bound),
            "w2": TensorSpec(1, HIDDEN_UNITS, output_bound),
            "b2": TensorSpec(1, 1, output_bound),
        }
        vectors_df = id_embeddings(dictionaries_df, width, seed)
        return cls(
            init_tensors(dictionaries_df.sparkSession, specs, seed),
            vectors_df.select(col("entry").alias("owner_id"), "kind", "vec"),
            dictionaries_df,
        )

    def grown(self, ids_df: DataFrame, seed: int) -> "TwoTowerModel":
        """Return a model with seeded random embeddings added for new ``(kind, owner_id)`` pairs."""
        new_df = ids_df.join(self.id_vectors, ["kind", "owner_id"], "left_anti")
        vectors_df = id_embeddings(
            new_df.withColumn("idx", xxhash64("owner_id")), self.width, seed
        )
        return TwoTowerModel(
            self.weights, self.id_vectors.unionByName(vectors_df.drop("idx"))
        )

    @cached_property
    def dense(self) -> Broadcast:
        """A broadcast of both dense layers' tensors, keyed by name."""
        tensors = collect_tensors(self.weights, DENSE_TENSORS)
        return self.weights.sparkSession.sparkContext.broadcast(tensors)

    @cached_property
    def width(self) -> int:
        """The dimension of the user and item embeddings."""
        return self.dense.value["w1"].shape[1] // 2

    def parameters(self) -> DataFrame:
        """Return all model parameters as rows of ``tensor``, ``row_key`` and ``vec``."""
        return to_keyed_rows(self.weights).union(
            self.id_vectors.select("kind", "owner_id", "vec")
        )

    def with_parameters(self, params_df: DataFrame) -> "TwoTowerModel":
        """Return a copy of the model with its :meth:`parameters` replaced."""
        is_dense = col("tensor").isin(*DENSE_TENSORS)
        vectors_df = params_df.filter(~is_dense).select("row_key", "tensor", "vec")
        return replace(
            self,
            weights=to_numbered_rows(params_df.filter(is_dense)),
            id_vectors=vectors_df.toDF("owner_id", "kind", "vec"),
        )

    def scorer(
        self, news: DataFrame | None = None, cache: OnceCache | None = None
    ) -> "TwoTowerScorer":
        """Build a scorer for log records. This model does not use ``news`` or ``cache``."""
        return TwoTowerScorer(
            self.dense, build_id_vector_table(self.id_vectors, self.width)
        )


@dataclass(frozen=True)
class TwoTowerScorer:
    """Score user-item pairs using broadcast dense weights and an embedding lookup table."""

    inputs: ClassVar[tuple[str, ...]] = ("user_id",)

    dense: Broadcast
    vectors: VectorTable

    def step(self, output_col: str) -> VectorStep:
        """Build a step that writes a logit for each of the ``item_ids`` to ``output_col``.

        The logit is null if the user or item has no embedding. The first layer is the sum of a user
        and an item projection, so its matrix products run once per distinct id instead of per pair.
        """
        dense = self.dense

        def compute_logits(
            user_hidden: np.ndarray, item_hidden: np.ndarray
        ) -> np.ndarray:
            hidden = np.maximum(user_hidden + item_hidden, 0)
            return hidden @ dense.value["w2"][0] + dense.value["b2"][0]

        def score_batch(batch: pa.RecordBatch, vectors: LocalVectors) -> list[pa.Array]:
            item_ids, lengths = batches.unnest(batch["item_ids"])
            users, user_rows = vectors.in_use(vectors.find(batch["user_id"], "user"))
            items, item_rows = vectors.in_use(vectors.find(item_ids, "item"))
            users = project_to_hidden(dense.value, "user", users)
            items = project_to_hidden(dense.value, "item", items)
            scores = pair_scores(
                compute_logits, users, np.repeat(user_rows, lengths), items, item_rows
            )
            return [batches.nest(scores, lengths)]

        item_keys = transform(
            "item_ids", lambda item_id: scoped_key(lit("item"), item_id)
        )
        lookup_keys = array_append(item_keys, scoped_key(lit("user"), col("user_id")))
        return VectorStep(
            self.vectors,
            lookup_keys,
            score_batch,
            f"{output_col} array<double>",
            "user_id",
        )
