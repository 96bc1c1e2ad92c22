"""Batch and data loader assignments as columns, for trainers that read the store in batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from respframe.functions.draws import seeded_hash, seeded_uniform
from respframe.functions.numbers import ceil_div, floor_div
from respframe.functions.vectors import collect_ordered
from respframe.operators.ordering import (
    with_position_by_id,
    with_running_total,
    with_shuffled_position,
)
from respframe.operators.shards import SHARD_GROUP, SHARD_KEY, ShardBoundaries
from respframe.reporting import log
from respframe.schema import DEFAULT_SEED, FOLDER_KEYS, SHARD_ROWS
from respframe.session import materialize, materialize_with_metrics

BUFFER_ROWS = 1_000_000
# Simulated time is measured in integer ticks so that sums don't depend on partitioning.
_TICKS = 2**32


def sequential_batches(
    df: DataFrame, batch_size: int, leading: Sequence[str] = FOLDER_KEYS
) -> DataFrame:
    """Add `batch_no` and `slot`, ordered by the `leading` columns and `row_id`. Only the last batch may be partial."""
    _check_batch_size(batch_size)
    return _assign_batches(
        with_position_by_id(df, "_position", leading=leading), batch_size
    )


def shuffled_batches(
    df: DataFrame, batch_size: int, epochs: Sequence[int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per epoch and input row, with `batch_no` and `slot` from a uniform shuffle of each epoch."""
    _check_batch_size(batch_size)
    indexed = with_shuffled_position(
        explode_epochs(df, epochs),
        "_position",
        ["row_id"],
        seed,
        "rows",
        within=["epoch"],
    )
    return _assign_batches(indexed, batch_size)


def rank_shards(
    shards: DataFrame,
    key: Sequence[str],
    epochs: Sequence[int],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return one row per epoch and shard, with `shard_rank` giving that epoch's random shard order."""
    return with_shuffled_position(
        explode_epochs(shards, epochs),
        "shard_rank",
        key,
        seed,
        "shards",
        within=["epoch"],
    )


def assign_shards_round_robin(
    ranked_shards: DataFrame, nodes: int, workers_per_node: int
) -> DataFrame:
    """Assign shards to a `node` and `worker` round-robin, so worker loads differ by at most one shard."""
    if min(nodes, workers_per_node) < 1:
        raise ValueError("there must be at least one node and one worker per node")
    worker_id = F.col("shard_rank") % (nodes * workers_per_node)
    return ranked_shards.withColumns(
        {
            "node": floor_div(worker_id, workers_per_node),
            "worker": worker_id % workers_per_node,
        }
    )


@dataclass(frozen=True)
class ShuffleBuffer:
    """Simulates a data loader with a two-level shuffle, where each batch needs only recently read shards.

    Shards enter the buffer in rank order. Random batches are emitted while the buffer exceeds `capacity` rows, and
    the remainder is flushed at the end. If `batch_size` is None, each shard is one batch. If `seed` is None, rows
    are emitted in FIFO order.

    The buffer is never held in memory. Removing rows at random is equivalent to giving each row an exponential wait
    time, and shard arrival times depend only on shard sizes, so a single sort by exit time works at any scale.
    """

    batch_size: int | None
    capacity: int = BUFFER_ROWS
    seed: int | None = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.batch_size is not None:
            _check_batch_size(self.batch_size)
            if self.batch_size > self.capacity:
                raise ValueError(
                    f"a batch of {self.batch_size} rows does not fit a buffer of {self.capacity}"
                )

    def batches(
        self,
        df: DataFrame,
        shards: DataFrame,
        key: Sequence[str],
        order_col: str,
        readers: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per epoch and input row, with its shard's columns, `batch_no` and `slot`.

        `shards` has one row per `epoch` and shard `key`, with `n_rows` and `shard_rank`. `order_col` orders the rows
        within a shard. Each combination of epoch and `readers` columns has its own buffer and batch numbering.
        """
        shards, metrics = materialize_with_metrics(shards, largest=F.max("n_rows"))
        if (metrics["largest"] or 0) > self.capacity:
            log.warning(
                "The largest shard exceeds the buffer of %d rows, so shards mix poorly",
                self.capacity,
            )
        output_cols = [
            *dict.fromkeys([*df.columns, *shards.drop("n_rows").columns]),
            "batch_no",
            "slot",
        ]
        within = ["epoch", *readers]

        def with_shard_offset(
            shard_df: DataFrame, output_col: str, weight: str | None
        ) -> DataFrame:
            return with_running_total(
                shard_df,
                output_col,
                ["shard_rank"],
                [F.shiftright("shard_rank", 16)],
                within,
                weight,
            )

        if self.batch_size is None or self.seed is None:
            order_by = (
                [order_col]
                if self.seed is None
                else [
                    seeded_hash(self.seed, "in shard", "epoch", *key, order_col),
                    order_col,
                ]
            )
            row_index = (
                F.row_number()
                .over(Window.partitionBy("epoch", "shard_rank").orderBy(*order_by))
                .cast("long")
                - 1
            )
            if self.batch_size is None:
                numbered_shards = materialize(
                    with_shard_offset(shards, "batch_no", None)
                )
                return (
                    df.join(numbered_shards, list(key))
                    .withColumn("slot", row_index)
                    .select(output_cols)
                )
            indexed = df.join(
                materialize(with_shard_offset(shards, "_before", "n_rows")), list(key)
            )
            indexed = indexed.withColumn("_position", F.col("_before") + row_index)
            return _assign_batches(indexed, self.batch_size).select(output_cols)

        drain_times = materialize(
            with_shard_offset(shards, "_before", "n_rows").withColumn(
                "_drain", self._drain_time()
            )
        )
        wait_time = F.floor(
            -F.log1p(
                -seeded_uniform(self.seed, "buffer", "epoch", "shard_rank", order_col)
            )
            * _TICKS
        )
        timed_rows = df.join(
            materialize(with_shard_offset(drain_times, "_enters", "_drain")), list(key)
        )
        timed_rows = timed_rows.withColumn("_leaves", F.col("_enters") + wait_time)
        # About `capacity` rows are emitted per unit of time, so each inner block holds about 1/64 of that.
        blocks = [F.shiftright("_leaves", 46), F.shiftright("_leaves", 26)]
        indexed = with_running_total(
            timed_rows,
            "_position",
            ["_leaves", "shard_rank", order_col],
            blocks,
            within,
        )
        return _assign_batches(indexed, self.batch_size).select(output_cols)

    def _drain_time(self) -> Column:
        """Return how long the buffer drains after a shard arrives. Draining from a to b rows takes ln(a / b)."""
        rows_before = F.col("_before")
        n_rows = F.col("n_rows")
        return F.ceil(
            F.log(
                (self._level(rows_before) + n_rows) / self._level(rows_before + n_rows)
            )
            * _TICKS
        )

    def _level(self, rows_read: Column) -> Column:
        """Return how many of `rows_read` are expected to still be buffered when the next shard arrives.

        The actual count has at most Poisson variance. Once batches are due, the level is therefore biased slightly
        low (by 0.75% for a million rows). By the Wilson-Hilferty approximation, the probability that a shard arrives
        before those batches are complete is then below 1e-13.
        """
        rows_due = (
            ceil_div(F.greatest(rows_read - self.capacity, F.lit(0)), self.batch_size)
            * self.batch_size
        )
        overflow_level = rows_read - rows_due + 1
        safe_level = (
            overflow_level
            * F.greatest(1 - 2.5 / F.sqrt(overflow_level), F.lit(2e-5)) ** 3
        )
        return F.when(rows_due == 0, rows_read).otherwise(safe_level)


def buffered_batches(
    df: DataFrame,
    batch_size: int | None,
    epoch: int = 1,
    seed: int = DEFAULT_SEED,
    buffer_rows: int = BUFFER_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return `row_id`, `shard_rank`, `batch_no` and `slot` for shards read in random order by one `ShuffleBuffer`."""
    buffer = ShuffleBuffer(batch_size, buffer_rows, seed)
    boundaries = ShardBoundaries(
        materialize(df.select("row_id", *SHARD_GROUP)), shard_rows
    )
    shards = rank_shards(boundaries.shards(), SHARD_KEY, [epoch], seed)
    return buffer.batches(boundaries.rows(), shards, SHARD_KEY, "row_id").select(
        "row_id", "shard_rank", "batch_no", "slot"
    )


def pack_ragged(batched: DataFrame, codes_col: str) -> DataFrame:
    """Return one row per batch with the `codes_col` arrays concatenated and the start offset of each."""
    preceding_rows = (
        Window.partitionBy("batch_no")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        batched.withColumn(
            "_offset",
            F.coalesce(F.sum(F.size(codes_col)).over(preceding_rows), F.lit(0)),
        )
        .groupBy("batch_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.flatten(collect_ordered(codes_col, "slot")).alias("flat_codes"),
            F.sort_array(F.collect_list("_offset")).alias("offsets"),
        )
    )


def explode_epochs(df: DataFrame, epochs: Sequence[int]) -> DataFrame:
    return df.withColumn("epoch", F.explode(F.lit(list(epochs)).cast("array<long>")))


def _assign_batches(indexed: DataFrame, batch_size: int) -> DataFrame:
    position = F.col("_position")
    return indexed.withColumns(
        {"batch_no": floor_div(position, batch_size), "slot": position % batch_size}
    ).drop("_position")


def _check_batch_size(batch_size: int) -> None:
    if batch_size < 1:
        raise ValueError(f"a batch must hold at least one row, got {batch_size}")
