"""Selection of documents that resemble a target corpus, using importance resampling (Xie et al., 2023).

Both corpora are modeled by the bucket counts of their hashed n-grams. A document's weight is its log-likelihood ratio
under the two models. Adding Gumbel noise and taking the top k samples without replacement according to these weights.
Weights are integer thousandths of a nat, so sums do not depend on aggregation order.

The texts are scanned twice and never shuffled. Tasks emit one count per bucket, and only the top scores are sorted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.llm.ngram_hashing import NgramHasher
from respframe.llm.texts import chunk_slices, map_texts, to_utf8
from respframe.operators.joins import join_lookup
from respframe.operators.ordering import with_sorted_position
from respframe.session import materialize, materialize_with_metrics

UNITS_PER_NAT = 1000
MAX_BUCKETS = 1 << 20
_MEASURE_COLUMNS = ("n_words", "n_features", "weight")
_QUANTILE_ERROR = 0.001


def _count_buckets(
    batches: Iterator[pa.RecordBatch], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(hasher.n_buckets, np.int64)
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            for ngrams in hasher.ngrams(batch["text"][chunk]):
                counts += np.bincount(ngrams.bucket, minlength=hasher.n_buckets)
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})


@dataclass(frozen=True, eq=False)
class NgramProfile:
    """Per-bucket counts of a corpus's n-grams of up to `max_words` words.

    Profiles can be added and saved, so each increment of a corpus is counted once and reused for any number of targets.
    """

    counts: np.ndarray
    max_words: int

    @classmethod
    def of(
        cls, docs: DataFrame, n_buckets: int = 10_000, max_words: int = 3
    ) -> "NgramProfile":
        """Count all n-grams in `text`, without truncation. Null texts have none, and duplicate rows count each time."""
        if n_buckets > MAX_BUCKETS:
            raise ValueError(
                f"every task holds all buckets, so there may be at most {MAX_BUCKETS}"
            )
        count_ngrams = partial(_count_buckets, hasher=NgramHasher(n_buckets, max_words))
        partial_counts = docs.select(to_utf8("text").alias("text")).mapInArrow(
            count_ngrams, "bucket long, n long"
        )
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        counts = np.zeros(n_buckets, np.int64)
        counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
        return cls(counts, max_words)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramProfile":
        stored = files.read_json(spark, path)
        return cls(np.array(stored["counts"], np.int64), stored["max_words"])

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(
            spark, path, {"max_words": self.max_words, "counts": self.counts.tolist()}
        )

    def __add__(self, other: "NgramProfile") -> "NgramProfile":
        self._require_same_buckets(other)
        return NgramProfile(self.counts + other.counts, self.max_words)

    def ratios(self, other: "NgramProfile") -> np.ndarray:
        """Return each bucket's probability in this profile divided by that in `other`, with add-one smoothing."""
        self._require_same_buckets(other)
        smoothed = self.counts + 1.0
        other_smoothed = other.counts + 1.0
        return smoothed * other_smoothed.sum() / (other_smoothed * smoothed.sum())

    def divergence(self, other: "NgramProfile") -> float:
        """Return KL(self || other) in nats. A good selection is closer to its target than a same-size random sample."""
        return float(np.average(np.log(self.ratios(other)), weights=self.counts + 1.0))

    def _require_same_buckets(self, other: "NgramProfile") -> None:
        if (len(self.counts), self.max_words) != (len(other.counts), other.max_words):
            raise ValueError(
                "the profiles differ in their number of buckets or their longest n-grams"
            )


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed n-gram model whose `gains` hold each bucket's log-likelihood ratio of the target to the raw corpus."""

    hasher: NgramHasher
    gains: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        target: DataFrame,
        n_buckets: int = 10_000,
        max_words: int = 3,
    ) -> "ImportanceModel":
        """Fit the model on all n-grams in the `text` column of both DataFrames, with add-one smoothing.

        Null texts have no n-grams and duplicate rows count each time. An empty DataFrame gives a uniform distribution.
        """
        return cls.between(
            *[
                NgramProfile.of(corpus, n_buckets, max_words)
                for corpus in (docs, target)
            ]
        )

    @classmethod
    def between(cls, raw: NgramProfile, target: NgramProfile) -> "ImportanceModel":
        """Build the model from two precomputed profiles, without reading any text."""
        log_ratios = [
            math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in target.ratios(raw)
        ]
        return cls(
            NgramHasher(len(log_ratios), raw.max_words), np.array(log_ratios, np.int64)
        )

    def _measure(self, texts: pa.Array) -> pa.StructArray:
        n_words, n_features, weight = np.zeros((3, len(texts)), np.int64)
        for ngrams in self.hasher.ngrams(texts):
            ngram_counts = np.bincount(ngrams.row, minlength=len(texts))
            n_words += ngram_counts * (ngrams.n_words == 1)
            n_features += ngram_counts
            weight += np.bincount(
                ngrams.row, self.gains[ngrams.bucket], len(texts)
            ).astype(np.int64)
        return pa.StructArray.from_arrays(
            [n_words, n_features, weight], _MEASURE_COLUMNS
        )

    def weigh(self, text: str = "text") -> Column:
        """Return a struct of the full text's `n_words`, `n_features` and `weight`, the sum of its features' `gains`."""
        return map_texts(
            self._measure, text, ", ".join(f"{name} long" for name in _MEASURE_COLUMNS)
        )


def gumbel_noise(seed: int, key: str = "doc_id") -> Column:
    """Return standard Gumbel noise in weight units, from the SHA-256 of '<seed>:<key>'. A null key counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:".encode()), to_utf8(key)), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-UNITS_PER_NAT * F.ln(-F.ln(uniform)))


def _row_digest() -> Column:
    return F.xxhash64("doc_id", to_utf8("text"))


def _rank_documents(
    docs: DataFrame, model: ImportanceModel, share: float, min_words: int, seed: int
) -> DataFrame:
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, got {share}")
    weighted = docs.select(
        "doc_id", _row_digest().alias("digest"), model.weigh().alias("measures")
    )
    scored = weighted.select("doc_id", "digest", "measures.*").withColumn(
        "score", F.col("weight") + gumbel_noise(seed)
    )
    is_eligible = F.col("n_words") >= min_words
    # A unique tiebreaker lets the sort split even a run of identical rows across range partitions.
    scored, metrics = materialize_with_metrics(
        scored.withColumn("serial", F.monotonically_increasing_id()),
        n_eligible=F.count_if(is_eligible),
    )
    sample_size = math.floor(Fraction(str(share)) * metrics["n_eligible"])
    unranked = scored.withColumn("rank", F.lit(None).cast("long"))
    if not sample_size:
        return unranked

    # The quantile's error bound is guaranteed, so every row to be sampled scores at or above this cutoff.
    quantile = max(0.0, 1 - share - 2 * _QUANTILE_ERROR)
    (min_score,) = scored.where(is_eligible).approxQuantile(
        "score", [quantile], _QUANTILE_ERROR
    )
    is_candidate = is_eligible & (F.col("score") >= min_score)
    candidates = with_sorted_position(
        scored.where(is_candidate),
        "rank",
        [F.desc("score"), "doc_id", "digest", "serial"],
    )
    ranked = candidates.withColumn(
        "rank", F.when(F.col("rank") < sample_size, F.col("rank") + 1)
    )
    return ranked.unionByName(unranked.where(~is_candidate))


def importance_ranking(
    docs: DataFrame,
    model: ImportanceModel,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return doc_id, n_features, weight, score, rank and n_words for each row of `docs` (doc_id, text).

    Among rows with at least `min_words` words, the top-scoring fraction `share` (rounded down) is sampled and ranked
    from 1; other ranks are null. Ties are broken by ascending doc_id, nulls first. Texts are never truncated, and null
    or empty ones have weight 0. Duplicate rows get distinct ranks. Other columns are ignored. Empty input returns no rows.
    """
    ranked = _rank_documents(docs, model, share, min_words, seed)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Return the rows sampled by `importance_ranking` with all columns, plus any with the same doc_id and text."""
    join_key = F.struct("doc_id", "digest").alias("key")
    sampled_keys = materialize(
        _rank_documents(docs, model, share, min_words, seed)
        .where("rank IS NOT NULL")
        .select(join_key)
        .distinct()
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), "doc_id", _row_digest().alias("digest")
    ).select("row", join_key)
    return join_lookup(keyed_docs, sampled_keys, "key", "semi").select("row.*")
