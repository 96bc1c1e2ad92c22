import numpy as np
import pyarrow as pa

from respframe.functions.arrow import from_packed, to_lists, to_matrix, to_packed
from respframe.operators.vector_sums import sum_vectors


def test_packed_vectors_round_trip_through_sliced_and_chunked_arrays():
    matrix = np.random.default_rng(0).random((9, 6), np.float32)[:, ::2]
    packed = to_packed(matrix)
    np.testing.assert_array_equal(from_packed(packed[2:7], 3), matrix[2:7])
    np.testing.assert_array_equal(
        from_packed(pa.chunked_array([packed[:4], packed[4:]]), 3), matrix
    )


def test_packed_vectors_have_the_same_weighted_means_as_lists(spark):
    matrix = np.random.default_rng(0).random((60, 5), np.float32)

    def compute_weighted_means(vectors):
        partial_aggregates = pa.table(
            {"key": np.arange(60) % 7, "mass": np.arange(1, 61), "vector": vectors}
        )
        return (
            sum_vectors(spark.createDataFrame(partial_aggregates), 5, 2)
            .toArrow()
            .sort_by("key")["vector"]
        )

    np.testing.assert_array_equal(
        from_packed(compute_weighted_means(to_packed(matrix)), 5),
        to_matrix(compute_weighted_means(to_lists(matrix)), 5),
    )
