"""Batch layout sorts only the distinct titles and words, not every occurrence."""

import numpy as np
import pytest

from clickrank.plans import batches


@pytest.mark.parametrize("shape", [(0, 30), (1, 1), (400, 30)])
def test_factorize_indices_sorts_only_distinct_values(shape, monkeypatch):
    indices = np.random.default_rng(0).choice([batches.NOT_FOUND, 0, 7, 8, 5000], shape)
    expected = np.unique(indices, return_inverse=True)
    sorted_sizes = []
    original_sort = np.sort
    monkeypatch.setattr(
        np,
        "sort",
        lambda values: sorted_sizes.append(len(values)) or original_sort(values),
    )
    uniques, codes = batches.factorize_indices(indices)
    assert np.array_equal(uniques, expected[0]) and np.array_equal(codes, expected[1])
    assert sorted_sizes == [len(uniques)]
