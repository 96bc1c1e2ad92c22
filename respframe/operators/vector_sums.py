"""Merge per-task partial aggregates of wide vectors into element-wise sums or weighted means by key."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from respframe.functions.arrow import from_packed, to_lists, to_matrix, to_packed

_CHUNK_ROWS = 128
_MERGE_THRESHOLD_BYTES = 64 << 20


def sum_by_index(matrix: np.ndarray, index: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of `matrix` grouped by `index`, which must contain every value in `range(n_groups)`.

    Chunks of sorted rows are multiplied by indicator matrices, which is several times faster than NumPy's scatter-add.
    """
    if n_groups <= _CHUNK_ROWS:
        return _indicator_matrix(index, n_groups, matrix.dtype) @ matrix
    sums = np.zeros((n_groups, matrix.shape[1]), matrix.dtype)
    order = np.argsort(index, kind="stable")
    for start in range(0, len(order), _CHUNK_ROWS):
        chunk = order[start : start + _CHUNK_ROWS]
        group_ids = index[chunk]
        low, high = group_ids[0], group_ids[-1] + 1
        sums[low:high] += (
            _indicator_matrix(group_ids - low, high - low, matrix.dtype) @ matrix[chunk]
        )
    return sums


def _indicator_matrix(index: np.ndarray, n_groups: int, dtype: np.dtype) -> np.ndarray:
    indicator = np.zeros((n_groups, len(index)), dtype)
    indicator[index, np.arange(len(index))] = 1
    return indicator


def sum_vectors(
    partial_df: DataFrame,
    width: int,
    n_partitions: int | None = None,
    finalize: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Sum the `vector` column per `key`, or compute the mean weighted by `mass` if that column is present.

    The input has one row per key from each upstream task. Each reducer keeps only one running sum per key. The optional
    `finalize` callback runs in the reducer on the results and their total weights, avoiding another round trip to Python.
    Vectors can be arrays or bytes produced by `to_packed`; the output uses the same format as the input.
    """
    is_mean = "mass" in partial_df.columns
    schema = partial_df.select("key", "vector").schema
    vector_type = dict(partial_df.dtypes)["vector"]
    dtype = np.float32 if vector_type in ("array<float>", "binary") else np.float64
    deserialize, serialize = (
        (from_packed, to_packed) if vector_type == "binary" else (to_matrix, to_lists)
    )

    def merge_partials(
        partials: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, index = np.unique(
            np.concatenate([keys for keys, _ in partials]), return_inverse=True
        )
        return keys, sum_by_index(
            np.concatenate([sums for _, sums in partials]), index, len(keys)
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = []
        for batch in batches:
            # The last column accumulates the total weight.
            sums = np.ones((len(batch), width + 1))
            sums[:, :-1] = deserialize(batch["vector"], width)
            if is_mean:
                sums *= batch["mass"].to_numpy()[:, None]
            partials.append((batch["key"].to_numpy(), sums))
            if (
                sum(pending.nbytes for _, pending in partials[1:])
                > _MERGE_THRESHOLD_BYTES
            ):
                partials = [merge_partials(partials)]
        if partials:
            keys, sums = merge_partials(partials)
            vectors = sums[:, :-1] / sums[:, -1:] if is_mean else sums[:, :-1]
            if finalize:
                vectors = finalize(vectors, sums[:, -1])
            yield pa.record_batch(
                {"key": keys, "vector": serialize(vectors.astype(dtype))}
            )

    shuffled = (
        partial_df.repartition(n_partitions, "key")
        if n_partitions
        else partial_df.repartition("key")
    )
    return shuffled.mapInArrow(reduce_partition, schema)
