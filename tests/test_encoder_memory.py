"""The user encoder's peak memory usage does not grow with catalogue size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickrank.models import attention
from clickrank.plans import batches
from clickrank.plans.vector_table import LocalVectors


def measure_peak_bytes(num_articles):
    rng = np.random.default_rng(0)
    ids = pa.array(np.arange(num_articles)).cast("string")
    weights = {
        name: rng.normal(size=(64 if name[-2] == "w" else 1, 64)) / 8
        for name in attention.DENSE_TENSORS
    }
    local_vectors = LocalVectors(
        pc.binary_join_element_wise("dev", ids, "/"),
        rng.normal(size=(num_articles, 64)),
    )
    histories = batches.nest(
        ids.take(rng.integers(0, num_articles, 50_000)), np.full(5000, 10)
    )
    batch = pa.record_batch({"split": pa.repeat("dev", 5000), "history": histories})
    tracemalloc.start()
    try:
        attention._encode_users(weights, 8, 50, local_vectors, batch)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_scale_with_article_count():
    assert measure_peak_bytes(100_000) < 1.5 * measure_peak_bytes(10_000)
