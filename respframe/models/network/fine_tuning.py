"""Fine-tune a trained network's dense layers on new data, keeping its symbol embeddings and projections frozen."""

import math
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.functions.arrow import to_matrix
from respframe.functions.vectors import zeros
from respframe.models.network.blocks import PackedRows, Packer, parameter_key
from respframe.models.network.optimizers import OPTIMIZERS
from respframe.models.network.state import State
from respframe.models.network.tasks import DenseGradientOfBlock, MeasureBlock
from respframe.models.network.weights import Network, dense_weight_rows
from respframe.operators.vector_sums import sum_vectors
from respframe.reporting import log_metrics
from respframe.schema import DEFAULT_SEED, SYMBOL_KINDS
from respframe.session import materialize, run_concurrently, temporary_folder

_BLOCK_ROWS = 500_000


def fine_tune(
    network: Network,
    train: DataFrame,
    val: DataFrame,
    epochs: int = 10,
    optimizer_name: str = "SGD",
    learning_rate: float = 0.002,
    learning_rate_decay: float = 0.97,
) -> tuple[Network, list[dict[str, Any]]]:
    """Return a fine-tuned copy of `network` and its train and val RMSE before tuning (epoch 0) and after each epoch.

    Each epoch is one full-batch gradient step on the mean squared error. Tasks sum the gradient in double precision,
    so the result doesn't depend on the cluster size.
    """
    optimizer = OPTIMIZERS.get(optimizer_name)
    spark = train.sparkSession
    layout = network.layout
    state = _build_frozen_state(network)
    dense = network.dense_matrix()
    moment1 = np.zeros_like(dense)
    moment2 = np.zeros_like(dense)
    history = []
    n_workers = spark.sparkContext.defaultParallelism
    packer = Packer(
        network.vocabulary, layout, network.sizes, n_workers, _BLOCK_ROWS, DEFAULT_SEED
    )

    with temporary_folder(spark, "blocks") as temp_dir:
        encoded = packer.encode_all([train, val], temp_dir)
        train_blocks, val_blocks = (
            packer.pack(split, f"{temp_dir}/{i}") for i, split in enumerate(encoded)
        )
        for epoch in range(epochs + 1):
            task = DenseGradientOfBlock(layout, network.pooling, dense.copy())
            jobs = [
                lambda: _mean_gradient(state, train_blocks, task),
                lambda: _rmse(state, val_blocks, task),
            ]
            (train_rmse, gradient), val_rmse = run_concurrently(
                spark, lambda job: job(), jobs, at_once=2
            )
            history.append(
                {"epoch": epoch, "train_rmse": train_rmse, "val_rmse": val_rmse}
            )
            log_metrics("Fine-tuning epoch", history[-1])
            if epoch < epochs:
                optimizer(
                    dense,
                    moment1,
                    moment2,
                    gradient,
                    learning_rate * learning_rate_decay**epoch,
                    epoch + 1,
                )

    embeddings = network.table.where(F.col("layer").isin(*SYMBOL_KINDS))
    tuned_weights = embeddings.unionByName(
        spark.createDataFrame(dense_weight_rows(dense, layout))
    )
    return Network.restore(materialize(tuned_weights), network.pooling), history


def _build_frozen_state(network: Network) -> State:
    """Build a state with the symbol embeddings. Its dense rows are placeholders; tasks supply the current values."""
    layout = network.layout
    embeddings = network.table.where(F.col("layer").isin(*SYMBOL_KINDS))
    embeddings = embeddings.select(
        parameter_key(layout, network.sizes, "layer", "row_no"), "weights"
    )
    dense_keys = embeddings.sparkSession.range(layout.n_dense_rows, numPartitions=1)
    placeholders = dense_keys.select("id", zeros(layout.width, "float"))
    n_keys = layout.n_dense_rows + sum(network.sizes.values())
    return State.of(
        placeholders.union(embeddings).toDF("key", "vector"), n_keys, layout.width
    )


def _mean_gradient(
    state: State, blocks: PackedRows, task: DenseGradientOfBlock
) -> tuple[float | None, np.ndarray]:
    if not blocks.n_rows:
        return None, np.zeros_like(task.dense)
    width = task.layout.width
    sums = (
        sum_vectors(
            state.map_blocks(blocks.read(), task, task.SCHEMA, np.float64), width
        )
        .toArrow()
        .sort_by("key")
    )
    means = to_matrix(sums["vector"], width) / blocks.n_rows
    gradient = means[1:]
    gradient_view = task.layout.view(gradient)
    gradient_view.slopes[:] = gradient_view.intercepts[:] = 0
    return math.sqrt(means[0, 0]), gradient


def _rmse(state: State, blocks: PackedRows, task: DenseGradientOfBlock) -> float | None:
    if not blocks.n_rows:
        return None
    eval_task = MeasureBlock(task.layout, task.pooling)
    errors = state.map_blocks(
        blocks.read(),
        lambda block, rows: eval_task(block, task.weights(rows)),
        eval_task.SCHEMA,
        np.float64,
    )
    return math.sqrt(errors.agg(F.sum("sum_sq")).first()[0] / blocks.n_rows)
