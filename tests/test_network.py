import json
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from respframe.models.network import weights
from respframe.models.network.arithmetic import (
    Bags,
    Batch,
    ParameterLayout,
    accumulate_gradient,
)
from respframe.models.network.weights import Network
from respframe.plans import scoring, scoring_sql, training
from respframe.plans.inputs import modelling_rows, filter_splits, load_saved_network
from respframe.plans.inputs_sql import MODELLING
from respframe.session import materialize
from tests.comparison import assert_same_rows, run_sql

TINY_NETWORK = {
    "embedding_dim": 4,
    "hidden_dim": 8,
    "batch_size": 100,
    "workers": 2,
    "sync_steps": 12,
    "dropout": 0.1,
}
TINY_NETWORK["outer_momentum"] = 0.3


@pytest.fixture(scope="module")
def folds(spark, data_dir):
    df = materialize(modelling_rows(spark, data_dir))
    return filter_splits(df, "train"), filter_splits(df, "val")


def assert_same_weights(model, other_model):
    assert_same_rows(
        model.network.table.toArrow(),
        other_model.network.table.toArrow(),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("pooling", ["mean", "sum", "max"])
@pytest.mark.parametrize(
    ("hidden", "dropout"), [((), 0.0), ((5, 4), 0.0), ((6, 6), 0.3)]
)
def test_gradients_match_finite_differences(pooling, hidden, dropout):
    rng = np.random.default_rng(0)
    layout = ParameterLayout(3, hidden)
    param_matrix = rng.normal(0, 0.5, (layout.n_dense_rows + 9, 3))
    singleton_bags = [
        Bags(rng.permutation(12) % 2, np.array([start, start + 1]), np.arange(3))
        for start in (0, 2, 7)
    ]
    multi_symbol_bags = Bags(
        rng.permutation(12) % 3, np.array([4, 5, 6, 5, 6, 4]), np.array([0, 1, 4, 6])
    )
    batch = Batch(
        [*singleton_bags[:2], multi_symbol_bags, singleton_bags[2]],
        rng.normal(size=(12, 2)),
    )
    targets = rng.normal(size=12)

    def compute_loss(parameters, gradient):
        dropout_rng = np.random.default_rng(1)
        return accumulate_gradient(
            layout.view(gradient),
            layout.view(parameters),
            batch,
            targets,
            pooling,
            dropout,
            dropout_rng,
        )

    gradient = np.zeros_like(param_matrix)
    scratch = np.zeros_like(param_matrix)
    compute_loss(param_matrix, gradient)
    steps = np.eye(param_matrix.size).reshape(-1, *param_matrix.shape) * 1e-6
    numerical_gradient = [
        (
            compute_loss(param_matrix + step, scratch)
            - compute_loss(param_matrix - step, scratch)
        )
        / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(gradient.ravel(), numerical_gradient, atol=1e-5)


@pytest.mark.parametrize(
    ("kept", "message"),
    [
        ("layer != 'time_h'", "lacks the layers"),
        ("layer != 'dense_0' OR row_no != 3", "gaps"),
        ("layer != 'dense_0' OR row_no < 8", "shape"),
    ],
)
def test_restore_rejects_missing_or_malformed_layers(spark, data_dir, kept, message):
    with pytest.raises(ValueError, match=message):
        Network.restore(load_saved_network(spark, data_dir).table.where(kept))


def test_strict_scoring_fails_on_unknown_symbols(spark, data_dir, folds):
    with pytest.raises(ValueError, match="outside the vocabulary"):
        scoring.score_rows(
            folds[1].withColumn("context", F.lit("new")),
            load_saved_network(spark, data_dir),
            strict=True,
        )


def test_scores_match_reference_when_networks_exceed_broadcast_limit(
    spark, data_dir, duck, monkeypatch
):
    monkeypatch.setattr(weights, "MAX_BROADCAST_BYTES", 0)
    scores = scoring.ensemble_scores(spark, data_dir).toArrow()
    assert_same_rows(scores, run_sql(duck, scoring_sql.ENSEMBLE_PREDICTIONS))


def test_fine_tuning_matches_reference_gradient_descent(spark, data_dir, duck):
    forward_ctes = scoring_sql.forward_pass("modelling", scoring_sql.PRODUCTION_NETWORK)
    query = f"WITH {MODELLING}, {forward_ctes} SELECT split, value, signal FROM signal_0 JOIN modelling USING (row_id)"
    table = run_sql(duck, query)
    features = np.array(table["signal"].to_pylist())
    targets = np.array(table["value"])
    split = np.array(table["split"])
    weight_rows = load_saved_network(spark, data_dir).table.orderBy("row_no").collect()
    layers = [
        np.array(
            [
                [*row.weights, row.bias]
                for row in weight_rows
                if row.layer == f"dense_{i}"
            ]
        )
        for i in range(3)
    ]
    velocities = [np.zeros_like(layer) for layer in layers]
    expected = []

    for epoch in range(11):
        activations, layer_inputs = features, []
        for i, layer in enumerate(layers):
            layer_inputs.append(
                np.column_stack(
                    [
                        np.maximum(activations, 0) if i else activations,
                        np.ones(len(targets)),
                    ]
                )
            )
            activations = layer_inputs[-1] @ layer.T
        error = activations[:, 0] - targets
        metrics = {
            f"{name}_rmse": np.sqrt(np.mean(error[split == name] ** 2))
            for name in ("train", "val")
        }
        expected.append({"epoch": epoch} | metrics)
        delta = (2 * error * (split == "train") / np.sum(split == "train"))[:, None]
        for layer, velocity, layer_input in reversed(
            list(zip(layers, velocities, layer_inputs))
        ):
            velocity[:] = 0.9 * velocity + delta.T @ layer_input
            delta = (delta @ layer * (layer_input > 0))[:, :-1]
            layer -= 0.002 * 0.97**epoch * velocity

    assert_same_rows(
        training.fine_tune_saved_model(spark, data_dir).toArrow(),
        pa.Table.from_pylist(expected),
    )


def test_identical_inputs_get_identical_predictions_across_batches(
    spark, data_dir, folds
):
    duplicated_df = (
        folds[1]
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(9))))
        .repartition(7)
    )
    scored_df = scoring.score_rows(duplicated_df, load_saved_network(spark, data_dir))
    assert (
        scored_df.groupBy("row_id")
        .agg(F.count_distinct("prediction").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        == 1
    )


def test_bags_take_selects_batch_without_sorting(monkeypatch):
    monkeypatch.setattr(
        np, "unique", lambda *_, **__: pytest.fail("the batch was sorted")
    )
    bags = Bags(
        np.array([3, 0, 1, 3, 2]),
        np.array([7, 8, 9, 5, 4, 4]),
        np.array([0, 1, 3, 4, 6]),
    )
    assert [part.tolist() for part in bags.take(np.array([0, 2, 3]))] == [
        [1, 0, 1],
        [8, 9, 4, 4],
        [0, 2, 4],
    ]
