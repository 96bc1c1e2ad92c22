import numpy as np
import pyarrow as pa
import pytest
from respframe.plans import training
from tests.comparison import connect, to_sorted_tuples

ENTRIES_SCHEMA = "symbol string, dimension long, value double"


def standardise_columns(matrix):
    return (matrix - matrix.mean(0)) / np.where(
        np.ptp(matrix, axis=0) > 0, matrix.std(0), 1
    )


def exact_pca_scores(matrix, n_components):
    left_vectors, singular_values, _ = np.linalg.svd(
        standardise_columns(matrix), full_matrices=False
    )
    scores = (left_vectors * singular_values)[:, :n_components]
    return scores * np.sign(scores[np.abs(scores).argmax(0), range(n_components)])


def as_matrix(embeddings_df):
    return np.array(
        [vector for _, vector in to_sorted_tuples(embeddings_df, "symbol", "vector")]
    )


def assert_captures_pca_variance(scores, matrix):
    exact_scores = exact_pca_scores(matrix, scores.shape[1])
    np.testing.assert_allclose(scores.var(0), exact_scores.var(0), rtol=1e-4)
    np.testing.assert_allclose(scores.mean(0) / scores.std(0), 0, atol=1e-5)
    np.testing.assert_allclose(
        np.corrcoef(scores.T), np.eye(scores.shape[1]), atol=1e-4
    )
    assert np.sum(
        (np.linalg.qr(scores)[0].T @ standardise_columns(matrix)) ** 2
    ) >= 0.9999 * np.sum(exact_scores**2)


def test_regression_on_unreduced_gene_sets_predicts_held_out_rows(spark, data_dir):
    predictions = training.train_on_gene_sets(spark, data_dir).toPandas()
    assert predictions.row_id.is_unique and set(predictions.split) == {"val", "test"}
    assert (
        np.isfinite(predictions.prediction).all()
        and predictions.prediction.corr(predictions.value) > 0.1
    )
