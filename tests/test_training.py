"""Tests for gradient and update correctness, training convergence and run logging."""

import threading
import time

import numpy as np
import pytest
from clickrank.training.optimizer import combine_worker_updates
from tests.helpers import rows


def get_sample_keys(samples):
    return sorted((row.line_no, row.pos, row.label) for row in samples)


def get_padding_vector(model):
    return model.weights.filter("tensor = 'word' AND row_no = 0").first().vec


def test_sums_small_or_orthogonal_updates_and_averages_large_identical_updates():
    updates = np.array(
        [[[3, 0], [0, 3]], [[3, 3], [3, 3]], [[0.1, 0.1], [0.1, 0.1]], [[0, 0]] * 2]
    )
    mean_square_sums = np.square(updates).mean(axis=2).sum(axis=1, keepdims=True)
    combined = combine_worker_updates(
        updates.sum(axis=1), mean_square_sums, safe_size=1
    )
    assert combined == pytest.approx(np.array([[3, 3], [3, 3], [0.2, 0.2], [0, 0]]))
