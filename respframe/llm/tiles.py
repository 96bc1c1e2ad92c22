"""Pairwise comparison within hash buckets, without materializing all pairs or capping the bucket size.

*Host* rows are compared with every row in their bucket, while *guest* rows are compared only with hosts. A small
bucket is a single tile. An oversized bucket is split into blocks, with one tile for each pair of blocks that must be
compared. Each row pair is therefore compared in exactly one tile, and tile size does not grow with the data.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.llm.skew import broadcast_or_salted_join
from respframe.llm.texts import concat_ranges, slice_by_size
from respframe.session import materialize_with_metrics, get_shuffle_partitions

BLOCK_ROWS = 1024
_PAIR_BATCH_SIZE = 1 << 16


class Tiles(NamedTuple):
    """A batch of complete tiles in one task. Tile `t` is `rows[starts[t]:stops[t]]`; its hosts end at `host_stops[t]`.

    Hosts are compared with all non-host rows in their tile, and with each other only if `hosts_meet[t]` is true.
    """

    rows: pa.Table
    starts: np.ndarray
    host_stops: np.ndarray
    stops: np.ndarray
    hosts_meet: np.ndarray

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of candidate pairs in bounded batches, skipping pairs of hosts in the same clique."""
        hosts = concat_ranges(self.starts, self.host_stops - self.starts)
        tile_ids = np.repeat(np.arange(len(self.starts)), self.host_stops - self.starts)
        cliques = self.rows["clique"].fill_null(-1).to_numpy()
        clique_bounds = np.flatnonzero(
            np.r_[True, (cliques[1:] != cliques[:-1]) | (cliques[1:] < 0), True]
        )
        clique_stops = np.minimum(
            clique_bounds[np.searchsorted(clique_bounds, hosts, "right")],
            self.stops[tile_ids],
        )
        candidate_starts = np.where(
            self.hosts_meet[tile_ids], clique_stops, self.host_stops[tile_ids]
        )
        n_pairs = self.stops[tile_ids] - candidate_starts
        for batch in slice_by_size(n_pairs, _PAIR_BATCH_SIZE):
            yield np.repeat(hosts[batch], n_pairs[batch]), concat_ranges(
                candidate_starts[batch], n_pairs[batch]
            )


def _build_tiles(rows: pa.Table, bounds: np.ndarray) -> Tiles:
    rows = rows.slice(0, bounds[-1])
    starts = bounds[:-1]
    n_hosts = np.add.reduceat(rows["_host"].to_numpy(), starts, dtype=np.int64)
    is_diagonal = rows["_low"].to_numpy()[starts] == rows["_high"].to_numpy()[starts]
    return Tiles(rows, starts, starts + n_hosts, bounds[1:], is_diagonal)


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Tiles]:
    """Regroup sorted batches so that no tile is split across batches."""
    remainder = None
    for batch in batches:
        rows = pa.Table.from_batches(
            [*(remainder.to_batches() if remainder else ()), batch]
        ).combine_chunks()
        key_arrays = [rows[key].to_numpy() for key in keys]
        bounds = np.flatnonzero(
            np.r_[
                True,
                np.any([values[1:] != values[:-1] for values in key_arrays], axis=0),
            ]
        )
        if len(bounds) > 1:
            yield _build_tiles(rows, bounds)
        remainder = rows.slice(bounds[-1])
    if remainder:
        yield _build_tiles(remainder, np.array([0, len(remainder)]))


def _plan_oversized_buckets(
    entries: DataFrame, bucket_cols: Sequence[str], block_rows: int
) -> tuple[DataFrame, int]:
    """Return the block layout of each bucket larger than `block_rows`, and the number of such buckets.

    The rows of a bucket's largest clique become its guests.
    """
    clique_sizes = entries.groupBy(*bucket_cols, "clique").agg(F.count("*").alias("n"))
    largest_clique = F.max(F.when(F.col("clique").isNotNull(), F.struct("n", "clique")))
    bucket_stats = clique_sizes.groupBy(*bucket_cols).agg(
        F.sum("n").alias("n"), largest_clique.alias("guests")
    )
    n_guests = F.coalesce("guests.n", F.lit(0))
    layouts = bucket_stats.where(F.col("n") > block_rows).select(
        *bucket_cols,
        F.col("guests.clique").alias("_guest_clique"),
        F.ceil((F.col("n") - n_guests) / block_rows).cast("int").alias("_host_blocks"),
        F.ceil(n_guests / block_rows).cast("int").alias("_guest_blocks"),
    )
    layouts, metrics = materialize_with_metrics(layouts, n=F.count("*"))
    return layouts, metrics["n"]


def compare_in_tiles(
    entries: DataFrame,
    bucket_cols: Sequence[str],
    compare: Callable[[Tiles], pa.RecordBatch],
    schema: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply `compare` to the tiles of every bucket and return its output rows.

    `entries` must have the numeric `bucket_cols`, an `id` that is unique within a bucket, and a `clique`. Rows that
    share a non-null clique need not be compared, but may still be paired, so `compare` must handle such pairs.
    """
    joined = broadcast_or_salted_join(
        entries,
        *_plan_oversized_buckets(entries, bucket_cols, block_rows),
        bucket_cols,
        "id",
    )
    host_blocks = F.coalesce("_host_blocks", F.lit(1))
    guest_blocks = F.coalesce("_guest_blocks", F.lit(0))
    is_guest = F.coalesce(F.col("clique") == F.col("_guest_clique"), F.lit(False))
    id_hash = F.xxhash64(F.lit("block"), "id")
    block = F.when(is_guest, host_blocks + F.pmod(id_hash, guest_blocks)).otherwise(
        F.pmod(id_hash, host_blocks)
    )
    n_paired_blocks = F.when(is_guest, host_blocks).otherwise(
        host_blocks + guest_blocks
    )
    paired_block = F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    exploded = joined.select(
        *entries.columns, block.cast("int").alias("_block"), paired_block.alias("_to")
    )
    tiled = exploded.select(
        *entries.columns,
        F.least("_block", "_to").alias("_low"),
        F.greatest("_block", "_to").alias("_high"),
        (F.col("_block") <= F.col("_to")).alias("_host"),
    )
    tile_keys = [*bucket_cols, "_low", "_high"]
    partitioned = tiled.repartition(
        get_shuffle_partitions(entries.sparkSession), *tile_keys
    )
    ordered = partitioned.sortWithinPartitions(
        *tile_keys, F.desc("_host"), F.asc_nulls_first("clique")
    )
    return ordered.mapInArrow(
        lambda batches: map(compare, _iter_complete_tiles(batches, tile_keys)), schema
    )
