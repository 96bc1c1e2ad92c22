"""Trained networks stored as tables, with one record per weight matrix row.

The `dataset`, `context`, `perturbation` and `readout` layers store one embedding per symbol and also serve as
vocabularies. `log_dose` and `time_h` project a scalar to a vector, and `dense_0`, `dense_1`, ... form the MLP.
"""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from respframe.functions.arrow import to_lists, to_matrix
from respframe.models.network.arithmetic import ParameterLayout
from respframe.operators.vocabulary import CONTROL_CODE, Vocabulary
from respframe.schema import COVARIATES, SYMBOL_KINDS
from respframe.session import collect_metadata

WEIGHT_COLUMNS = ("layer", "row_no", "symbol", "weights", "bias")
# Broadcast threshold for parameters. Above this size, symbol embeddings stay in a table and are joined instead.
MAX_BROADCAST_BYTES = 256 << 20
_BYTES_PER_SYMBOL_ENTRY = 100


def fits_broadcast(n_bytes: int) -> bool:
    return n_bytes <= MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class Network:
    """A network's weight table, layer shapes and estimated memory footprint in a task."""

    table: DataFrame
    layout: ParameterLayout
    sizes: Mapping[str, int]
    n_bytes: int
    pooling: str = "mean"

    @classmethod
    def restore(cls, table: DataFrame, pooling: str = "mean") -> "Network":
        """Restore a network from `table`. Raise `ValueError` if layers are missing or have incompatible shapes."""
        return cls._from_shapes(table, _collect_layer_shapes(table), pooling)

    @classmethod
    def restore_trial(
        cls, model_weights: DataFrame, model: str, trial: int
    ) -> "Network":
        return cls.restore(_filter_trial(model_weights, model, trial))

    @classmethod
    def restore_all(cls, model_weights: DataFrame) -> dict[tuple[str, int], "Network"]:
        """Restore all networks in `model_weights`, keyed and sorted by its `model` and `trial` columns."""
        shapes = defaultdict(list)
        for shape in _collect_layer_shapes(model_weights, "model", "trial"):
            shapes[shape.model, shape.trial].append(shape)
        return {
            key: cls._from_shapes(
                _filter_trial(model_weights, *key), shapes[key], "mean"
            )
            for key in sorted(shapes)
        }

    @classmethod
    def _from_shapes(
        cls, table: DataFrame, shapes: list[Row], pooling: str
    ) -> "Network":
        actual = {shape.layer: (shape.n_rows, shape.n_columns) for shape in shapes}
        dense_layers = [
            f"dense_{i}"
            for i in range(max(1, sum(layer.startswith("dense_") for layer in actual)))
        ]
        if missing := [
            layer
            for layer in (*SYMBOL_KINDS, *COVARIATES, *dense_layers)
            if layer not in actual
        ]:
            raise ValueError(f"the network lacks the layers {missing}")
        if ragged := [shape.layer for shape in shapes if not shape.is_regular]:
            raise ValueError(
                f"the layers {ragged} have gaps or rows of different lengths"
            )

        layout = ParameterLayout(
            actual["readout"][1], tuple(actual[layer][0] for layer in dense_layers[:-1])
        )
        expected = {kind: (actual[kind][0], layout.width) for kind in SYMBOL_KINDS}
        expected |= dict.fromkeys(COVARIATES, (layout.width, 1)) | dict(
            zip(dense_layers, layout.dense_shapes[2::2])
        )
        for layer, shape in expected.items():
            if actual[layer] != shape:
                raise ValueError(
                    f"layer {layer} has the shape {actual[layer]}, but the others need {shape}"
                )
        sizes = {kind: actual[kind][0] for kind in SYMBOL_KINDS}
        return cls(
            table.select(*WEIGHT_COLUMNS),
            layout,
            sizes,
            sum(shape.n_bytes for shape in shapes),
            pooling,
        )

    @cached_property
    def vocabulary(self) -> Vocabulary:
        symbols = self.table.where(F.col("layer").isin(*SYMBOL_KINDS))
        return Vocabulary(
            symbols.select(
                F.col("layer").alias("kind"), "symbol", F.col("row_no").alias("code")
            )
        )

    def vectors(self, kind: str) -> DataFrame:
        """Return the (symbol, vector) rows of one embedding layer."""
        return self.table.where(F.col("layer") == kind).select(
            "symbol", F.col("weights").alias("vector")
        )

    def control_vector(self) -> Column:
        is_control = (F.col("layer") == "perturbation") & (
            F.col("row_no") == CONTROL_CODE
        )
        return self.table.where(is_control).select("weights").scalar()

    def dense_matrix(self) -> np.ndarray:
        """Collect the non-embedding parameters to the driver. Their size depends on the architecture, not the data."""
        return parameter_matrix(
            self.table.where(~F.col("layer").isin(*SYMBOL_KINDS)).toArrow(), self.layout
        )


def layer_rows(rows: pa.Table, layer: str) -> pa.Table:
    return rows.filter(pc.equal(rows["layer"], layer)).sort_by("row_no")


def parameter_matrix(rows: pa.Table, layout: ParameterLayout) -> np.ndarray:
    """Convert weight rows to a float64 matrix with the given layout, including any symbol embeddings in `rows`."""
    matrix = np.zeros((layout.n_dense_rows, layout.width))
    for layer, weights, bias in _dense_layers(matrix, layout):
        stored = layer_rows(rows, layer)
        weights[:], bias[:] = (
            to_matrix(stored["weights"], weights.shape[1]),
            stored["bias"].to_numpy(),
        )
    return np.vstack(
        [
            matrix,
            *[
                to_matrix(layer_rows(rows, kind)["weights"], layout.width)
                for kind in SYMBOL_KINDS
            ],
        ]
    )


def dense_weight_rows(matrix: np.ndarray, layout: ParameterLayout) -> pa.Table:
    """Convert the non-embedding layers of `matrix` back to weight rows (the inverse of `parameter_matrix`)."""
    return pa.concat_tables(
        pa.table(
            [
                [layer] * len(bias),
                np.arange(len(bias)),
                [""] * len(bias),
                to_lists(weights),
                bias,
            ],
            WEIGHT_COLUMNS,
        )
        for layer, weights, bias in _dense_layers(
            np.ascontiguousarray(matrix, np.float32), layout
        )
    )


def _dense_layers(
    matrix: np.ndarray, layout: ParameterLayout
) -> list[tuple[str, np.ndarray, np.ndarray]]:
    view = layout.view(matrix)
    projections = [
        (layer, view.slopes[i][:, None], view.intercepts[i])
        for i, layer in enumerate(COVARIATES)
    ]
    return projections + [
        (f"dense_{i}", *layer) for i, layer in enumerate(zip(view.weights, view.biases))
    ]


def _filter_trial(model_weights: DataFrame, model: str, trial: int) -> DataFrame:
    return model_weights.where((F.col("model") == model) & (F.col("trial") == trial))


def _collect_layer_shapes(table: DataFrame, *key_columns: str) -> list[Row]:
    length, n_rows = F.size("weights"), F.count("*")
    is_regular = (
        (F.min(length) == F.max(length))
        & (F.min("row_no") == 0)
        & (F.max("row_no") == n_rows - 1)
    )
    shapes = table.groupBy(*key_columns, "layer").agg(
        n_rows.alias("n_rows"),
        F.max(length).alias("n_columns"),
        is_regular.alias("is_regular"),
        F.sum(8 * length + F.octet_length("symbol") + _BYTES_PER_SYMBOL_ENTRY).alias(
            "n_bytes"
        ),
    )
    return collect_metadata(shapes, "network layers")
