"""The network's forward and backward pass over one batch. This is the numpy code that tasks run.

The first dense layer is linear in the six input vectors. Each distinct symbol of a batch is therefore multiplied
with its part of that layer once, instead of once per row, which saves most of the arithmetic.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from respframe.operators.vector_sums import sum_by_index

N_SYMBOLIC, N_NUMERIC = 4, 2


class Parameters(NamedTuple):
    symbols: np.ndarray
    slopes: np.ndarray
    intercepts: np.ndarray
    weights: list[np.ndarray]
    biases: list[np.ndarray]


class ParameterLayout(NamedTuple):
    """All parameters as rows of `width` numbers: first the dense ones, flattened, then one row per symbol."""

    width: int
    hidden: tuple[int, ...]

    @property
    def dense_shapes(self) -> list[tuple[int, ...]]:
        sizes = [(N_SYMBOLIC + N_NUMERIC) * self.width, *self.hidden, 1]
        layers = [
            shape
            for n_in, n_out in zip(sizes, sizes[1:])
            for shape in ((n_out, n_in), (n_out,))
        ]
        return [(N_NUMERIC, self.width), (N_NUMERIC, self.width), *layers]

    @property
    def n_dense_rows(self) -> int:
        return math.ceil(sum(map(math.prod, self.dense_shapes)) / self.width)

    def view(self, matrix: np.ndarray) -> Parameters:
        """The parts of a contiguous matrix in this layout. Writing to them changes the matrix."""
        ends = np.cumsum([math.prod(shape) for shape in self.dense_shapes])
        parts = [
            part.reshape(shape)
            for part, shape in zip(
                np.split(matrix.reshape(-1), ends), self.dense_shapes
            )
        ]
        return Parameters(
            matrix[self.n_dense_rows :], parts[0], parts[1], parts[2::2], parts[3::2]
        )


class Bags(NamedTuple):
    """One symbolic input. Row i has bag `of_row[i]`, and bag b holds `members[offsets[b]:offsets[b + 1]]`."""

    of_row: np.ndarray
    members: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Bags":
        used, of_row = _unique_with_inverse(self.of_row[rows])
        sizes = self.offsets[used + 1] - self.offsets[used]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        picks = np.arange(offsets[-1]) + np.repeat(
            self.offsets[used] - offsets[:-1], sizes
        )
        return Bags(of_row, self.members[picks], offsets)


class Batch(NamedTuple):
    """Dataset, context, perturbation and readout as bags; log dose and time as two columns of numbers."""

    bags: list[Bags]
    numbers: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Batch":
        return Batch([bags.take(rows) for bags in self.bags], self.numbers[rows])


@dataclass
class BatchGradient:
    """A batch's sum of squared errors and its gradient. `symbols` pairs the symbol rows that it used with theirs."""

    sum_sq: float
    symbols: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    slopes: list[np.ndarray] = field(default_factory=list)
    intercepts: list[np.ndarray] = field(default_factory=list)
    input_parts: list[np.ndarray] = field(default_factory=list)
    later_weights: list[np.ndarray] = field(default_factory=list)
    biases: list[np.ndarray] = field(default_factory=list)

    def add_to(self, total: Parameters) -> float:
        """Add the gradient to `total`, and return the sum of squared errors."""
        sums = [
            *total.slopes,
            *total.intercepts,
            *_split_input_weights(total),
            *total.weights[1:],
            *total.biases,
        ]
        terms = [
            *self.slopes,
            *self.intercepts,
            *self.input_parts,
            *self.later_weights,
            *self.biases,
        ]
        for part, term in zip(sums, terms, strict=True):
            part += term
        for rows, term in self.symbols:
            total.symbols[rows] += term
        return self.sum_sq


def names_to_bags(names: pa.Array, is_combined: bool) -> Bags:
    """The bags of a column of names, with the members still as an Arrow array of texts."""
    encoded = names.dictionary_encode()
    of_row = encoded.indices.to_numpy()
    distinct = encoded.dictionary
    if not is_combined:
        return Bags(of_row, distinct, np.arange(len(distinct) + 1))
    pieces = pc.split_pattern(distinct, "+")
    return Bags(of_row, pieces.values, pieces.offsets.to_numpy())


def predict(parameters: Parameters, batch: Batch, pooling: str) -> np.ndarray:
    pooled = [_pool(parameters.symbols, bags, pooling) for bags in batch.bags]
    return _forward_remaining_layers(
        parameters, _forward_first_layer(parameters, batch, pooled)
    )[0]


def predict_from_features(parameters: Parameters, features: np.ndarray) -> np.ndarray:
    return _forward_remaining_layers(
        parameters, features @ parameters.weights[0].T + parameters.biases[0]
    )[0]


def accumulate_gradient(
    gradient: Parameters,
    parameters: Parameters,
    batch: Batch,
    truth: np.ndarray,
    pooling: str,
    dropout: float = 0.0,
    rng: np.random.Generator | None = None,
) -> float:
    """Add the gradient of the batch's sum of squared errors to `gradient`, and return that sum.

    If `gradient` has no rows for the symbols, their vectors count as frozen.
    """
    draws = sample_dropout_bits(parameters, len(truth), dropout, rng)
    return batch_gradient(
        parameters, batch, truth, pooling, dropout, draws, len(gradient.symbols) > 0
    ).add_to(gradient)


def sample_dropout_bits(
    parameters: Parameters, n_rows: int, dropout: float, rng: np.random.Generator | None
) -> list[np.ndarray]:
    """For each hidden layer, 16 random bits per activation. Without dropout there are none."""
    sizes = [n_rows * len(bias) for bias in parameters.biases[:-1]] if dropout else []
    return [
        rng.bit_generator.random_raw(size // 4 + 1)
        .view(np.uint16)[:size]
        .reshape(n_rows, -1)
        for size in sizes
    ]


def batch_gradient(
    parameters: Parameters,
    batch: Batch,
    truth: np.ndarray,
    pooling: str,
    dropout: float,
    draws: Sequence[np.ndarray],
    with_symbols: bool = True,
) -> BatchGradient:
    """The batch's sum of squared errors and its gradient. Nothing is changed, so threads may share the parameters."""
    pooled = [_pool(parameters.symbols, bags, pooling) for bags in batch.bags]
    prediction, hidden = _forward_remaining_layers(
        parameters, _forward_first_layer(parameters, batch, pooled), dropout, draws
    )
    error = prediction - truth
    delta = 2 * error[:, None]
    found = BatchGradient(float(error @ error))
    for layer in range(len(hidden), 0, -1):
        activations = hidden[layer - 1]
        weights = _apply_dropout_scaling(parameters.weights[layer], dropout)
        found.later_weights.insert(
            0, _apply_dropout_scaling(delta.T @ activations, dropout)
        )
        found.biases.insert(0, delta.sum(axis=0))
        is_active = activations > 0
        # The activations are done with, and their memory is still in the processor's cache.
        delta = (np.multiply if len(weights) == 1 else np.matmul)(
            delta, weights, out=activations
        )
        delta *= is_active

    parts = _split_input_weights(parameters)
    for bags, vectors, part in zip(batch.bags, pooled, parts):
        per_bag = sum_by_index(delta, bags.of_row, len(vectors))
        found.input_parts.append(per_bag.T @ vectors)
        if with_symbols:
            found.symbols.append(
                _member_gradients(
                    parameters.symbols, bags, vectors, per_bag @ part, pooling
                )
            )

    total = delta.sum(axis=0)
    weighted = batch.numbers.T @ delta
    found.biases.insert(0, total)
    for of_number, slope, shift, part in zip(
        weighted, parameters.slopes, parameters.intercepts, parts[N_SYMBOLIC:]
    ):
        found.input_parts.append(np.outer(of_number, slope) + np.outer(total, shift))
        found.slopes.append(of_number @ part)
        found.intercepts.append(total @ part)
    return found


def _unique_with_inverse(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order and each code's place among them. A block's codes are small, so no sort is needed."""
    is_used = np.zeros(codes.max(initial=0) + 1, bool)
    is_used[codes] = True
    used = np.flatnonzero(is_used)
    places = np.empty(len(is_used), np.intp)
    places[used] = np.arange(len(used))
    return used, places[codes]


def _apply_dropout_scaling(numbers: np.ndarray, dropout: float) -> np.ndarray:
    return numbers / (1 - dropout) if dropout else numbers


def _split_input_weights(parameters: Parameters) -> list[np.ndarray]:
    weights = parameters.weights[0]
    width = parameters.slopes.shape[1]
    return [
        weights[:, start : start + width] for start in range(0, weights.shape[1], width)
    ]


def _pool(symbols: np.ndarray, bags: Bags, pooling: str) -> np.ndarray:
    starts = bags.offsets[:-1]
    sizes = np.diff(bags.offsets)
    pooled = symbols.take(bags.members[starts], axis=0)
    if len(pooled) == len(bags.members):
        return pooled
    # `reduceat` starts a loop for every number of every bag, so it gets only those that one operation can't pool.
    combine = np.maximum if pooling == "max" else np.add
    pairs = np.flatnonzero(sizes == 2)
    is_long = sizes > 2
    pooled[pairs] = combine(pooled[pairs], symbols[bags.members[starts[pairs] + 1]])
    if is_long.any():
        members = bags.members[np.repeat(is_long, sizes)]
        lengths = sizes[is_long]
        pooled[is_long] = combine.reduceat(
            symbols[members], np.cumsum(lengths) - lengths
        )
    if pooling == "mean":
        pooled /= sizes.astype(pooled.dtype)[:, None]
    return pooled


def _member_gradients(
    symbols: np.ndarray,
    bags: Bags,
    pooled: np.ndarray,
    of_pooled: np.ndarray,
    pooling: str,
) -> tuple[np.ndarray, np.ndarray]:
    used, index = _unique_with_inverse(bags.members)
    if len(used) == len(bags.members) == len(pooled):
        # Every bag is one symbol of its own, so there is nothing to share out or add up.
        return bags.members, of_pooled
    sizes = np.diff(bags.offsets)
    if pooling == "mean":
        of_pooled /= sizes.astype(of_pooled.dtype)[:, None]
    of_members = np.repeat(of_pooled, sizes, axis=0)
    if pooling == "max":
        is_largest = (symbols[bags.members] == np.repeat(pooled, sizes, axis=0)).astype(
            symbols.dtype
        )
        of_members *= is_largest / np.repeat(
            np.add.reduceat(is_largest, bags.offsets[:-1]), sizes, axis=0
        )
    return used, sum_by_index(of_members, index, len(used))


def _forward_first_layer(
    parameters: Parameters, batch: Batch, pooled: list[np.ndarray]
) -> np.ndarray:
    parts = _split_input_weights(parameters)
    numeric = parts[N_SYMBOLIC:]
    signal = batch.numbers @ np.stack(
        [part @ slope for part, slope in zip(numeric, parameters.slopes)]
    )
    signal += parameters.biases[0] + sum(
        part @ shift for part, shift in zip(numeric, parameters.intercepts)
    )
    for bags, vectors, part in zip(batch.bags, pooled, parts):
        signal += (vectors @ part.T).take(bags.of_row, axis=0)
    return signal


def _forward_remaining_layers(
    parameters: Parameters,
    signal: np.ndarray,
    dropout: float = 0.0,
    draws: Sequence[np.ndarray] = (),
) -> tuple[np.ndarray, list[np.ndarray]]:
    """The predictions from the first layer's output, and the activations of the hidden layers."""
    hidden = []
    for weights, bias in zip(parameters.weights[1:], parameters.biases[1:]):
        # Numpy's vectorised loop takes a row of zeros, but not a single one.
        np.maximum(signal, np.zeros(signal.shape[1], signal.dtype), out=signal)
        if dropout:
            signal *= draws[len(hidden)] >= int(dropout * 2**16)
        hidden.append(signal)
        signal = signal @ _apply_dropout_scaling(weights.T, dropout)
        signal += bias
    return signal[:, 0], hidden
