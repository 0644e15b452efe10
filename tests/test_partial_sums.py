"""Tests for aggregating the per-task partial sums of a training pass."""

import tracemalloc

import numpy as np

from creditloom.learning import blocks


def test_merging_partial_sums_uses_constant_memory():
    partial_sum = np.zeros((100, 1000))
    partial_sum[3, 5] = 2
    task_results = [blocks._to_sparse([partial_sum])] * blocks.FAN_IN
    tracemalloc.start()
    try:
        (total,) = blocks._sum_sparse(*task_results)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(total, blocks.FAN_IN * partial_sum)
    assert peak_bytes < 2 * partial_sum.nbytes
