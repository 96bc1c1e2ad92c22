"""Bin-pack documents into training sequences, splitting only those that exceed the sequence capacity.

Spark splits documents into pieces, builds a length histogram and ranks the pieces within each length. The packing plan
is computed from the histogram alone, which has at most one row per possible length, and is then joined back. This packs
the corpus globally, with no waste at partition boundaries, while each task processes only a block of it.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.llm.linear_grouping import Placement, plan_packing
from respframe.llm.texts import chunk_slices, concat_ranges, to_utf8
from respframe.llm.tokenizing import ENCODED_BYTES, TokenizerFile
from respframe.operators.ordering import with_running_total
from respframe.session import (
    materialize,
    create_local_dataframe,
    get_shuffle_partitions,
)

CAPACITY = 2048
_MAX_CAPACITY = 1 << 17
_PLAN_SCHEMA = ", ".join(f"{name} long" for name in Placement._fields)


def _split_batches(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"], ENCODED_BYTES):
            encoded = encode(batch["text"][chunk])
            n_ids = np.diff(encoded.offsets.to_numpy()).astype(np.int64) + 1
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
            ).astype("<u4", copy=False)
            n_pieces = -(-n_ids // capacity)
            row = np.repeat(np.arange(len(n_ids)), n_pieces)
            piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(n_ids[row] - piece * capacity, capacity)
            buffers = [
                None,
                pa.py_buffer(4 * np.r_[0, np.cumsum(lengths)].astype(np.int32)),
                pa.py_buffer(ids),
            ]
            columns = {
                "piece": piece.astype(np.int32),
                "start": piece * capacity,
                "length": lengths,
            }
            binary_ids = pa.Array.from_buffers(pa.binary(), len(row), buffers)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(row),
                    **columns,
                    "ids": binary_ids,
                }
            )


def split_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int = CAPACITY, end_id: int = 0
) -> DataFrame:
    """Tokenize `docs` (doc_id, text) and split them into pieces (doc_id, piece, start, length, ids).

    `ids` holds little-endian 32-bit token IDs. `end_id` is appended to every document, so null or empty text yields
    only that ID. Only documents longer than `capacity` are split, into full-length pieces and a remainder. Rows are
    processed independently, even if doc_id is null or duplicated. Other columns are ignored. Empty input produces
    empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    split_fn = partial(
        _split_batches,
        encode=tokenizer.ship(docs.sparkSession),
        capacity=capacity,
        end_id=end_id,
    )
    texts = docs.select(F.col("doc_id").cast("long"), to_utf8("text").alias("text"))
    return texts.mapInArrow(
        split_fn, "doc_id long, piece int, start long, length long, ids binary"
    )


def _coprime_stride(n_pieces: int) -> int:
    """Return a stride coprime to `n_pieces` for permuting ranks. The golden ratio spreads consecutive ranks apart."""
    return next(
        step
        for step in count(round(n_pieces * (math.sqrt(5) - 1) / 2))
        if math.gcd(step, n_pieces) == 1
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    n_groups: int = 256,
    small_share: float = 0.125,
) -> DataFrame:
    """Assign each row of `pieces` (doc_id, piece, length) a `sequence_id` and an `offset` within it, leaving no gaps.

    Existing columns with those two names are overwritten; all others are preserved. Raises ValueError if a length is
    null or outside 1 to `capacity`. Duplicate rows are all packed, as far apart as their length allows. Empty input
    produces empty output. `n_groups` and `small_share` tune `linear_grouping`; more groups waste less capacity.
    """
    if not (0 < capacity <= _MAX_CAPACITY and n_groups > 0 and 0 < small_share < 1):
        raise ValueError(
            f"capacity must be from 1 to {_MAX_CAPACITY}, n_groups positive and small_share a fraction"
        )
    sort_key = F.xxhash64("doc_id", "piece").alias("order")
    rows = materialize(
        pieces.select(
            F.zeroifnull("length").alias("length"),
            sort_key,
            F.struct("*").alias("piece"),
        )
    )
    histogram = dict(rows.groupBy("length").count().limit(capacity + 1).collect())
    placements = [
        placement._asdict()
        for placement in plan_packing(histogram, capacity, n_groups, small_share)
    ]
    # Safe to broadcast: the size is bounded by capacity and n_groups, with a few placements per sequence run.
    plan = F.broadcast(
        create_local_dataframe(rows.sparkSession, placements, _PLAN_SCHEMA)
    )

    block_keys = [
        F.shiftright(
            "order", 64 - get_shuffle_partitions(rows.sparkSession).bit_length()
        )
    ]
    ranked = with_running_total(rows, "rank", ["order"], block_keys, within=["length"])
    # Duplicate pieces have adjacent ranks, so permute the ranks to avoid packing them together.
    strides = [
        {"length": length, "n": n, "stride": _coprime_stride(n)}
        for length, n in histogram.items()
    ]
    strides = F.broadcast(
        create_local_dataframe(
            rows.sparkSession, strides, "length long, n long, stride long"
        )
    )
    permuted = ranked.join(strides, "length").withColumn(
        "rank", F.expr("bigint(rank::decimal(19) * stride % n)")
    )
    candidates = permuted.join(plan, "length").withColumn(
        "nth", F.col("rank") - F.col("first_rank")
    )
    piece = (
        F.col("piece")
        .withField("sequence_id", F.expr("first_sequence + nth DIV per_sequence"))
        .withField("offset", F.expr("offset + nth % per_sequence * length"))
    )
    return (
        candidates.where("nth >= 0 AND nth < n_pieces")
        .select(piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces by sequence into sequence_id, n_tokens, concatenated ids, doc_ids and offsets."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), pieces)
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
