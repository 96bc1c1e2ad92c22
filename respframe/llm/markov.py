"""Character-level Markov models that distinguish random strings from ordinary identifiers by log-likelihood ratio."""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.llm.texts import decode_texts, map_texts
from respframe.session import materialize

ALPHABET = string.ascii_letters + string.digits + "+/_-="
# Shorter tokens carry too little signal to classify reliably.
MIN_LENGTH = 16
_START, _OTHER = len(ALPHABET), len(ALPHABET) + 1
_N_SYMBOLS = len(ALPHABET) + 2
_SYMBOL_TABLE = np.array(
    [
        ALPHABET.index(chr(code)) if chr(code) in ALPHABET else _OTHER
        for code in range(128)
    ]
)
# Weight of the next lower-order estimate, expressed as a pseudocount.
_SMOOTHING = 50.0
_EXACT_LIMIT = 100_000


def _encode_trigrams(tokens: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's token index and the code of the trigram ending at that character."""
    lengths = np.array([len(token) for token in tokens], np.int64)
    symbols = _SYMBOL_TABLE[
        np.frombuffer("".join(tokens).encode("ascii", "replace"), np.uint8)
    ]
    positions = np.arange(len(symbols)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    first, second = (
        np.where(positions >= lag, np.roll(symbols, lag), _START) for lag in (2, 1)
    )
    return (
        np.repeat(np.arange(len(tokens)), lengths),
        (first * _N_SYMBOLS + second) * _N_SYMBOLS + symbols,
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _N_SYMBOLS**3, np.int64)
    for batch in batches:
        rows, trigrams = _encode_trigrams(decode_texts(batch["token"]))
        counts += np.bincount(
            np.asarray(batch["is_random"])[rows] * _N_SYMBOLS**3 + trigrams,
            minlength=len(counts),
        )
    nonzero_cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return log P(character | previous two), smoothing each order toward the one below and unigrams toward uniform."""
    estimate = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        estimate = (ngram_counts + _SMOOTHING * estimate) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    return np.log(estimate).ravel()


@dataclass(frozen=True)
class RandomnessModel:
    """Two second-order Markov models, stored as one fixed-size table of log(P random / P ordinary).

    A token is classified as random if its `log_ratio` is at least `threshold`.
    """

    log_ratios: np.ndarray
    threshold: float = math.inf

    @classmethod
    def fit(
        cls, samples: DataFrame, recall: float = 0.985, max_fpr: float = 0.001
    ) -> "RandomnessModel":
        """Train on 80% of `samples` (token, is_random) and calibrate the threshold on the held-out 20%.

        The threshold is the highest that achieves `recall` on held-out random tokens, raised if needed to keep the
        false positive rate within `max_fpr`. Calibration uses only tokens of at least `MIN_LENGTH` characters. Rows
        with nulls are dropped. If either class has no held-out samples, the model classifies nothing as random.
        """
        labelled = samples.select(
            F.col("token").cast("binary"), F.col("is_random").cast("boolean")
        ).dropna()
        labelled = materialize(labelled)
        is_held_out = F.pmod(F.xxhash64("token"), 5) == 0
        partial_counts = labelled.where(~is_held_out).mapInArrow(
            _count_trigrams, "cell long, n long"
        )
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((2, _N_SYMBOLS, _N_SYMBOLS, _N_SYMBOLS))
        counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
        ordinary_log_probs, random_log_probs = map(_log_probabilities, counts)
        model = cls((random_log_probs - ordinary_log_probs).astype(np.float32))

        ratio = map_texts(
            lambda tokens: model.log_ratio(decode_texts(tokens)), "token", "double"
        ).alias("ratio")
        scored = labelled.where(is_held_out & (F.length("token") >= MIN_LENGTH)).select(
            "is_random", ratio
        )
        bounds = scored.agg(
            F.percentile_approx(
                F.when(F.col("is_random"), F.col("ratio")), 1 - recall, _EXACT_LIMIT
            ),
            F.percentile_approx(
                F.when(~F.col("is_random"), F.col("ratio")), 1 - max_fpr, _EXACT_LIMIT
            ),
        ).first()
        return (
            model
            if None in bounds
            else replace(model, threshold=math.ceil(100 * max(bounds)) / 100)
        )

    def log_ratio(self, tokens: Sequence[str]) -> np.ndarray:
        """Return each token's log-likelihood ratio in nats per character. Positive values favor the random model."""
        rows, trigrams = _encode_trigrams(tokens)
        lengths = np.bincount(rows, minlength=len(tokens))
        return np.bincount(rows, self.log_ratios[trigrams], len(tokens)) / np.maximum(
            lengths, 1
        )
