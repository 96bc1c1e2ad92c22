"""Euclidean p-stable locality-sensitive hashing (LSH) of unit vectors (Datar, Immorlica, Indyk and Mirrokni, 2004)."""

import math
from dataclasses import dataclass

import numpy as np

SKETCH_WORDS = 3
_SKETCH_BITS = 64 * SKETCH_WORDS
_MIN_PROJECTIONS = 6
_WIDTH_IN_RADII = 4.0


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points `distance` apart collide under one quantised Gaussian projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )


def _sketch_tolerance(min_cosine: float, false_negative_rate: float) -> int:
    """Return the sketch Hamming distance that pairs at `min_cosine` exceed with probability <= `false_negative_rate`."""
    p_flip = math.acos(min_cosine) / math.pi
    p_tail = 0.0
    for bits in range(_SKETCH_BITS, 0, -1):
        p_tail += (
            math.comb(_SKETCH_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (_SKETCH_BITS - bits)
        )
        if p_tail > false_negative_rate:
            return bits
    return 1


def _round_to_grid(values: np.ndarray) -> np.ndarray:
    """Round to multiples of 2^-20 so that dot products are exact and reproducible across machines and batches."""
    return np.round(values * 2**20) / 2**20


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters: `n_tables` hash tables, each keyed by `n_projections` random projections binned by `width`.

    A vector's *sketch* holds the sign bits of additional projections. Candidate pairs whose sketches differ in more
    than `sketch_tolerance` bits are too far apart to be worth an exact comparison.
    """

    n_tables: int
    n_projections: int
    width: float
    sketch_tolerance: int
    seed: int

    @classmethod
    def tuned(
        cls,
        n_vectors: int,
        min_cosine: float,
        recall: float,
        seed: int,
        n_collisions: int = 256,
    ) -> "HashFamily":
        """Return a family in which a pair at exactly `min_cosine` is a candidate with probability at least `recall`.

        The key length grows with `n_vectors` so that each vector collides with about `n_collisions` unrelated vectors
        per table. Tables are added to compensate, which keeps recall independent of the dataset size.
        """
        if not (0 < min_cosine <= 1 and 0 < recall < 1):
            raise ValueError(
                "min_cosine must be above 0 and at most 1, and recall between 0 and 1"
            )
        radius = max(math.sqrt(2 - 2 * min_cosine), 0.01)
        width = _WIDTH_IN_RADII * radius
        key_length = math.log(n_collisions / max(n_vectors, 1)) / math.log(
            _collision_probability(math.sqrt(2), width)
        )
        n_projections = max(_MIN_PROJECTIONS, math.ceil(key_length))
        recall_per_table = _collision_probability(radius, width) ** n_projections
        # Allocate 90% of the false negative budget to the tables and 10% to the sketches.
        n_tables = math.ceil(
            math.log(0.9 * (1 - recall)) / math.log1p(-recall_per_table)
        )
        return cls(
            n_tables,
            n_projections,
            width,
            _sketch_tolerance(min_cosine, 0.1 * (1 - recall)),
            seed,
        )


class Projector:
    """Applies a hash family's random projections to vectors of a fixed dimension."""

    def __init__(self, family: HashFamily, n_dims: int):
        rng = np.random.default_rng([family.seed, n_dims])
        self._shape = (family.n_tables, family.n_projections)
        self._width = family.width
        self._directions = _round_to_grid(
            rng.standard_normal((n_dims, math.prod(self._shape)))
        )
        self._shifts = rng.random(math.prod(self._shape))
        self._mixers = rng.integers(-(2**63), 2**63, family.n_projections, np.int64) | 1
        self._planes = rng.standard_normal((n_dims, _SKETCH_BITS))

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sketch of each unit vector (rows), packed into `SKETCH_WORDS` 64-bit words (columns)."""
        return np.packbits(vectors @ self._planes > 0, axis=1).view(np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector (rows) in each hash table (columns)."""
        bins = np.floor(
            _round_to_grid(vectors) @ self._directions / self._width + self._shifts
        ).astype(np.int64)
        return (bins.reshape(len(vectors), *self._shape) * self._mixers).sum(axis=2)
