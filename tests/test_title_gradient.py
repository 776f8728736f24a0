"""The attention model backpropagates through each title once, however tables are distributed."""

import numpy as np
import pyarrow as pa
import pytest
from clickrank.plans import batches, row_sums
from tests.helpers import rows


def test_sums_row_updates_across_windows(monkeypatch):
    monkeypatch.setattr(row_sums, "ROWS_PER_WINDOW", 70)
    rng = np.random.default_rng(0)
    expected = np.zeros((500, 3))
    updates = []
    for count in (0, 200, 1, 300, 500):
        row_nos = rng.permutation(500)[:count]
        values = rng.normal(size=(count, 3))
        expected[row_nos] += values
        updates.append(row_sums.RowUpdate("t", row_nos + 2**40, values))
    actual = pa.Table.from_batches(row_sums.sum_terms([updates])).sort_by("row_no")
    assert actual["row_no"].to_pylist() == list(range(2**40, 2**40 + 500))
    np.testing.assert_array_equal(
        batches.unpack_rows(actual["value"], np.float64), expected
    )
