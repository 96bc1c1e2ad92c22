"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998).

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key goes to the highest-scoring
shard. Scores are independent across shards, so adding a shard or raising its weight only moves records to it, and
removing a shard or lowering its weight only moves records off it.

Records are shuffled once, in blocks, so no task processes an entire large shard. Small shard counts are scored with a
native column expression. The thousands of shards in a large corpus get the same scores from vectorized NumPy code,
which receives only eight bytes per record.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe import files
from respframe.functions import ColumnLike
from respframe.functions.draws import seeded_hash
from respframe.llm.texts import to_utf8
from respframe.operators.ordering import with_running_total
from respframe.schema import DEFAULT_SEED
from respframe.session import get_shuffle_partitions

# Either a count of equally weighted shards numbered from 0, or a mapping of shard id to weight.
Shards = int | Mapping[int, float]
MAX_NATIVE_SHARDS = 32
_BLOCKS_PER_TASK = 8
# Sized so that the hash matrix fits in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
# XXH64 constants needed to hash a four-byte input.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)


def _active_shard_weights(shards: Shards) -> dict[int, float]:
    """Validate `shards` and return weights by shard id, excluding zero-weight shards, which are being drained."""
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "shard weights must be finite and not negative, and at least one must be positive"
        )
    if not all(0 <= shard < 1 << 31 for shard in weights):
        raise ValueError("shard numbers must be from 0 to 2^31 - 1")
    return {shard: float(weight) for shard, weight in sorted(weights.items()) if weight}


def _rendezvous_shard_native(digest: Column, weights: Mapping[int, float]) -> Column:
    shards_sql = ", ".join(
        f"named_struct('shard', {shard}, 'weight', {weight}D)"
        for shard, weight in weights.items()
    )

    def select_shard(key_hash: Column) -> Column:
        def score_shard(candidate: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key_hash, candidate.shard), 12) + 0.5
            ) / float(1 << 52)
            return F.struct(
                (F.ln(uniform) / candidate.weight).alias("bid"),
                candidate.shard.alias("shard"),
            )

        return F.array_max(
            F.transform(F.expr(f"array({shards_sql})"), score_shard)
        ).shard

    # Bind the digest through a single-element array so a long key is hashed once rather than once per shard.
    return F.transform(F.array(digest), select_shard)[0]


def _highest_hashes(
    seeds: np.ndarray, shards: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each seed, return the maximum XXH64 hash over all shard ids and the shard that produced it."""
    # XXH64 starts by rotating the XOR of two terms. Rotating each term first avoids running that step on the matrix.
    terms = seeds + _PRIME_5 + shards.itemsize, shards.astype(np.uint64) * _PRIME_1
    seed_terms, shard_terms = (term << 23 | term >> 41 for term in terms)
    max_hashes = np.empty(len(seeds), np.uint64)
    max_indices = np.empty(len(seeds), np.int64)
    batch_rows = max(1, _HASH_BATCH_SIZE // len(shards))
    for start in range(0, len(seeds), batch_rows):
        rows = slice(start, start + batch_rows)
        hashes = seed_terms[rows, None] ^ shard_terms
        hashes *= _PRIME_2
        hashes += _PRIME_3
        for shift, factor in ((33, _PRIME_2), (29, _PRIME_3)):
            hashes ^= hashes >> shift
            hashes *= factor
        hashes ^= hashes >> 32
        max_indices[rows] = hashes.argmax(axis=1)
        max_hashes[rows] = hashes[np.arange(len(hashes)), max_indices[rows]]
    return max_hashes, shards[max_indices]


def _rendezvous_shard_vectorized(
    digest: Column, weights: Mapping[int, float]
) -> Column:
    """Select the highest-scoring shard with an Arrow UDF.

    Among equally weighted shards the highest hash scores highest, so only one logarithm is needed per distinct weight.
    """
    shards_by_weight = defaultdict(list)
    for shard, weight in weights.items():
        shards_by_weight[weight].append(shard)
    weight_groups = [
        (weight, np.array(shards, np.int32))
        for weight, shards in shards_by_weight.items()
    ]

    def select_shards(key_hashes: pa.Array) -> pa.Array:
        seeds = key_hashes.to_numpy().view(np.uint64)
        best_scores = np.full(len(seeds), -np.inf)
        best_shards = np.zeros(len(seeds), np.int32)
        for weight, shards in weight_groups:
            hashes, candidates = _highest_hashes(seeds, shards)
            scores = np.log(((hashes >> 12) + 0.5) / float(1 << 52)) / weight
            best_shards = np.where(scores >= best_scores, candidates, best_shards)
            best_scores = np.maximum(scores, best_scores)
        return pa.array(best_shards)

    # Spark seeds each argument's hash with the hash of the preceding ones, so this matches the native implementation.
    return F.arrow_udf(select_shards, "int")(F.xxhash64(digest))


def owner(key: ColumnLike, shards: Shards, seed: int = DEFAULT_SEED) -> Column:
    """Return the shard for `key`, chosen with probability proportional to its weight.

    Keys are hashed as strings, so widening the key type does not change assignments. Null is treated as empty.
    """
    weights = _active_shard_weights(shards)
    select_shard = (
        _rendezvous_shard_native
        if len(weights) <= MAX_NATIVE_SHARDS
        else _rendezvous_shard_vectorized
    )
    return select_shard(seeded_hash(seed, "rendezvous", to_utf8(key)), weights)


def assign_shards(
    docs: DataFrame,
    shards: Shards,
    key: ColumnLike = "doc_id",
    shuffle_by: Sequence[ColumnLike] = ("doc_id", "text"),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each row a `shard` based on `key`, and a `slot`, its contiguous zero-based position within that shard.

    Slots are ordered by a hash of `shuffle_by`, so each shard is shuffled and relative order is stable when rows are
    added or removed. With `key="text"`, identical texts share a shard, but a skewed key is still spread across tasks.
    Null keys share a shard. Texts of any length, including null and empty ones, are unchanged, and duplicate rows get
    adjacent slots. Existing `shard` and `slot` columns are overwritten and other columns are preserved. Empty input
    returns an empty DataFrame.
    """
    sort_key = seeded_hash(seed, "slots", *shuffle_by).alias("order")
    sharded_df = docs.select(
        F.struct("*").alias("row"), owner(key, shards, seed).alias("shard"), sort_key
    )
    n_blocks = -(
        -_BLOCKS_PER_TASK
        * get_shuffle_partitions(docs.sparkSession)
        // len(_active_shard_weights(shards))
    )
    block = F.shiftright("order", 64 - max(1, (n_blocks - 1).bit_length()))
    indexed_df = with_running_total(
        sharded_df, "slot", ["order"], [block], within=["shard"]
    )
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return indexed_df.select(row.alias("row")).select("row.*")


def write_shards(assigned_df: DataFrame, folder: str) -> DataFrame:
    """Write `assign_shards` output to a new `folder`, partitioned by shard and sorted by slot, and read it back."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
    return assigned_df.sparkSession.read.schema(assigned_df.schema).parquet(
        files.escape_glob(folder)
    )


def find_moved_rows(
    docs: DataFrame,
    old_shards: Shards,
    new_shards: Shards,
    key: ColumnLike = "doc_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the rows moved by a change of shards or weights, with `from_shard` and `to_shard`. Needs no shuffle."""
    shard_cols = {
        "from_shard": owner(key, old_shards, seed),
        "to_shard": owner(key, new_shards, seed),
    }
    return docs.withColumns(shard_cols).where(F.col("from_shard") != F.col("to_shard"))
