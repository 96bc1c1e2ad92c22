"""Distributed row numbers and running totals that avoid moving a whole table or group into one task.

`row_number() over (partition by g order by k)` sorts each group on a single core. This module first splits the sort
order into contiguous ranges called blocks. A cumulative sum of block sizes gives each block's start offset, and the
window runs only within a block. The resulting positions are independent of the block boundaries.

The only window that spans a group processes one row per outermost block. The number of those blocks depends on the
cluster's task count or a few leading values rather than the row count, so Spark's unpartitioned window warning is
safe to ignore.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from respframe.functions import ColumnLike
from respframe.functions.draws import seeded_hash
from respframe.operators.joins import join_lookup
from respframe.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

_BLOCKS_PER_TASK = 64
_COPIES_PER_TASK = 10_000


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add a unique `row_id` if missing. New ids are materialized so that they are stable across task retries."""
    if "row_id" in rows.columns:
        return rows
    return materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))


def replicate_rows(
    rows: DataFrame, name: str, size: Column, key: Sequence[str]
) -> DataFrame:
    """Replicate each row `size` times with a 0-based index in `name`, spreading each key's copies across tasks."""
    chunk_starts = F.when(
        size > 0, F.sequence(F.lit(0), size - 1, F.lit(_COPIES_PER_TASK))
    )
    chunks = rows.withColumn("_first", F.explode(chunk_starts)).repartition(
        get_shuffle_partitions(rows.sparkSession), *key, "_first"
    )
    chunk_end = F.least(F.col("_first") + _COPIES_PER_TASK, size) - 1
    return chunks.withColumn(name, F.explode(F.sequence("_first", chunk_end))).drop(
        "_first"
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    order_by: Sequence[ColumnLike],
    blocks: Sequence[Column],
    within: Sequence[str] = (),
    weight: str | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add `name`: the sum of `weight` over the preceding rows in each `within` group, or their count if unweighted.

    Rows are ordered by `blocks`, listed from coarsest to finest, and then by `order_by`. The `blocks` and `within`
    columns must be non-null. If `total` is given, the group total is added as a column of that name.
    """
    block_cols = [f"_block_{level}" for level in range(len(blocks))]
    keys = [*within, *block_cols]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    agg_expr = F.sum(weight) if weight else F.count("*")
    if weight:
        local_offset = F.coalesce(
            agg_expr.over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
    else:
        local_offset = F.row_number().over(window).cast("long") - 1
    if not blocks:
        group_total = agg_expr.over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        return rows.withColumns(
            {name: local_offset} | ({total: group_total} if total else {})
        )

    size_col = f"_size_{len(blocks)}"
    start_col = f"_start_{len(blocks)}"
    with_blocks = rows.withColumns(dict(zip(block_cols, blocks)))
    block_sizes = with_blocks.groupBy(keys).agg(agg_expr.alias(size_col))
    block_offsets = with_running_total(
        block_sizes,
        start_col,
        block_cols[-1:],
        [F.col(outer) for outer in block_cols[:-1]],
        within,
        size_col,
        total,
    )
    new_cols = [
        (F.col(start_col) + local_offset).alias(name),
        *([total] if total else []),
    ]
    return with_blocks.join(block_offsets, keys, "left").select(
        *rows.columns, *new_cols
    )


class IdBlockIndex:
    """An index of block start offsets for groups ordered by the `leading` columns and a unique 64-bit id.

    `blocks` has one row per group and block of 2^16 ids, with start offset `_first` and row count `_n_rows`. Since
    ids are unique, block size is bounded regardless of their distribution. Offsets are accumulated 16 bits at a time,
    so no window processes more than 2^16 rows per value of the `leading` columns, which must have low cardinality.
    """

    def __init__(
        self,
        rows: DataFrame,
        id_col: str = "row_id",
        leading: Sequence[str] = (),
        within: Sequence[str] = (),
    ):
        self._id = id_col
        self._key = [*within, *leading, "_block"]
        self._rows = rows.withColumn(
            "_block", F.shiftright(F.col(id_col).cast("long"), 16)
        )
        block_sizes = self._rows.groupBy(self._key).agg(F.count("*").alias("_n_rows"))
        # Struct keys prevent null filter pushdown into only one use of `block_sizes`, so both uses share one scan.
        group_cols = {"_group": F.struct(*within)} if within else {}
        ranges = [
            F.struct(*leading, F.shiftright("_block", bits).alias("_range"))
            for bits in (32, 16)
        ]
        block_offsets = with_running_total(
            block_sizes.withColumns(group_cols),
            "_first",
            ["_block"],
            ranges,
            list(group_cols),
            weight="_n_rows",
        )
        self.blocks, metrics = materialize_with_metrics(
            block_offsets.drop("_group").withColumn(
                "_block_no", F.monotonically_increasing_id()
            ),
            n_rows=F.sum("_n_rows"),
            largest_group=F.max(F.col("_first") + F.col("_n_rows")),
        )
        self.n_rows: int = metrics["n_rows"] or 0
        self.largest_group: int = metrics["largest_group"] or 0

    def rows_of(self, blocks: DataFrame) -> DataFrame:
        """Return the rows in the given blocks, joined with the block columns."""
        return join_lookup(self._rows, blocks, self._key, "inner")

    def numbered(self, name: str, blocks: DataFrame) -> DataFrame:
        """Like `rows_of`, but add each row's position as `name`. Only the given blocks are shuffled and sorted."""
        rank_in_block = F.row_number().over(
            Window.partitionBy("_block_no").orderBy(self._id)
        )
        return self.rows_of(blocks).withColumn(
            name, F.col("_first") + rank_in_block - 1
        )


def with_position_by_id(
    rows: DataFrame,
    name: str,
    id_col: str = "row_id",
    leading: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 0, ordered by the `leading` columns and then by a unique 64-bit id."""
    index = IdBlockIndex(rows, id_col, leading, within)
    return index.numbered(name, index.blocks).select(*rows.columns, name)


def with_shuffled_position(
    rows: DataFrame,
    name: str,
    key: Sequence[str],
    seed: int,
    salt: str,
    within: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 0 in a random order determined by the seed, salt and unique `key`."""
    hashed = rows.withColumn("_draw", seeded_hash(seed, salt, *within, *key))
    block_bits = (
        _BLOCKS_PER_TASK * get_shuffle_partitions(rows.sparkSession) - 1
    ).bit_length()
    blocks = [F.shiftright("_draw", 64 - block_bits)]
    return with_running_total(
        hashed, name, ["_draw", *key], blocks, within, total=total
    ).drop("_draw")


def with_sorted_position(
    rows: DataFrame,
    name: str,
    order_by: Sequence[ColumnLike],
    within: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 0 by any total ordering, such as a string sort key.

    Spark's sort produces balanced range partitions. Their boundaries are sampled, so the sorted rows are
    materialized to ensure that counting and numbering use the same partitioning.
    """
    sorted_rows = materialize(
        rows.orderBy(*within, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # Wrap the group keys in a struct to make the join null-safe.
    sorted_rows = sorted_rows.withColumn("_stretch", F.struct(*within, "_range"))
    blocks = sorted_rows.groupBy("_stretch").agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    window = Window.partitionBy([F.col("_stretch")[key] for key in within]).orderBy(
        "_first"
    )
    block_start = F.sum("_size").over(window) - F.col("_size")
    offsets = blocks.select("_stretch", (block_start - F.col("_first")).alias("_shift"))
    position = F.col("_serial") + F.col("_shift")
    return sorted_rows.join(offsets, "_stretch", "left").select(
        *rows.columns, position.alias(name)
    )
