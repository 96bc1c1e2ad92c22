import tracemalloc

import numpy as np
import pytest

from respframe.models.network import arithmetic
from respframe.models.network.arithmetic import (
    Bags,
    Batch,
    ParameterLayout,
    accumulate_gradient,
)


@pytest.mark.parametrize(
    ("pooling", "pool"), [("mean", np.mean), ("sum", np.sum), ("max", np.max)]
)
def test_pools_variable_length_bags(pooling, pool):
    embeddings = np.random.default_rng(0).integers(-99, 99, (6, 5)).astype(np.float32)
    bag_indices = [[3], [0, 1, 5], [2, 4], [1], [5, 5], [0, 1, 2, 3, 4, 5, 0, 1, 2, 2]]
    bags = Bags(
        np.arange(len(bag_indices)),
        np.concatenate(bag_indices),
        np.cumsum([0, *map(len, bag_indices)]),
    )
    expected = np.array([pool(embeddings[indices], axis=0) for indices in bag_indices])
    np.testing.assert_array_equal(
        arithmetic._pool(embeddings, bags, pooling), expected, strict=True
    )


def test_backward_pass_reuses_activation_buffers():
    rng = np.random.default_rng(0)
    layout = ParameterLayout(2, (64, 64))
    n_rows = 4_096
    param_matrix = rng.normal(size=(layout.n_dense_rows + 8, 2))
    bags = [
        Bags(np.arange(n_rows) % 2, np.array([start, start + 1]), np.arange(3))
        for start in (0, 2, 4, 6)
    ]
    batch = Batch(bags, rng.normal(size=(n_rows, 2)))
    targets = rng.normal(size=n_rows)
    gradient = np.zeros_like(param_matrix)
    tracemalloc.start()
    try:
        accumulate_gradient(
            layout.view(gradient), layout.view(param_matrix), batch, targets, "mean"
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * n_rows * sum(layout.hidden) * param_matrix.itemsize
