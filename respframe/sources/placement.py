"""Assign a store's rows to numbered shards, and shards to write tasks.

Shard ids and row order depend only on the data. Tasks just parallelize the write: for a given folder, each writes a
*run* of consecutive shards from one source file and split. Spark's writer starts a new file per folder and after every
`shard_rows` rows, so file boundaries match the shard boundaries within a run.
"""

from collections.abc import Sequence, Set
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from respframe.functions.numbers import ceil_div, floor_div
from respframe.operators.labels import label_rows
from respframe.operators.shards import (
    CountBasedBoundaries,
    ShardBoundaries,
    SortBasedBoundaries,
)
from respframe.schema import PAIR_KEYS, RESPONSE_COLUMNS, SPLITS
from respframe.session import (
    collect_metadata,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

BROADCAST_PAIR_BYTES = 32 << 20
# Each write task sorts its rows, so larger writes use more tasks.
ROWS_PER_TASK = 1_000_000
# Maximum split table size per task for a shuffle hash join, whose hash table cannot spill to disk.
_MAX_HASH_JOIN_PAIR_BYTES = 128 << 20
# Hash table overhead per row, excluding strings, which are stored in both the key and the value.
_ROW_BYTES = 128
_MAX_SHARDS_PER_RUN = 512


class FolderPlan(NamedTuple):
    keys: tuple[str, ...]
    n_shards: int
    n_rows: int


@dataclass(frozen=True)
class Placement:
    """A shard write plan. `rows` is partitioned for writing, and tasks sort each folder's rows by the `order` columns.

    `runs` holds the split and shard numbers to write for each folder and task.
    """

    rows: DataFrame
    order: Sequence[str]
    runs: DataFrame
    folders: dict[str, FolderPlan]
    shard_rows: int
    n_unlabelled: int

    @property
    def n_rows(self) -> int:
        return sum(plan.n_rows for plan in self.folders.values())

    def without(self, folders: Set[str]) -> "Placement":
        remaining_plans = {
            name: plan for name, plan in self.folders.items() if name not in folders
        }
        return replace(
            self,
            rows=self.rows.where(~F.col("folder").isin(sorted(folders))),
            folders=remaining_plans,
        )


def with_splits(rows: DataFrame, pairs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` and the load order columns, and join each pair's `split` (null if unmatched).

    Shard placement scans its input up to three times. A small split table is broadcast to each scan. A large one is
    joined once and the result is materialized, so the rows are shuffled by pair key only once. That join avoids a sort
    unless the split table's size per task is also large.
    """
    selected_cols = [
        name
        for name in rows.columns
        if name in {*columns, "row_id", "source_file"} - {"split"}
    ]
    estimated_bytes = F.sum(
        _ROW_BYTES + 2 * F.octet_length(F.concat_ws("", *PAIR_KEYS))
    )
    pairs, metrics = materialize_with_metrics(
        pairs.select(*PAIR_KEYS, "split"), n_bytes=estimated_bytes
    )
    rows, n_bytes = rows.select(selected_cols), metrics["n_bytes"] or 0
    if n_bytes <= BROADCAST_PAIR_BYTES:
        return label_rows(rows, F.broadcast(pairs), keep_unlabelled=True)
    if n_bytes <= _MAX_HASH_JOIN_PAIR_BYTES * get_shuffle_partitions(rows.sparkSession):
        pairs = pairs.hint("shuffle_hash")
    return materialize(label_rows(rows, pairs, keep_unlabelled=True))


def with_source_file(rows: DataFrame) -> DataFrame:
    """Add an empty `source_file` column if it is missing, so that all rows are treated as a single file."""
    return (
        rows
        if "source_file" in rows.columns
        else rows.withColumn("source_file", F.lit(""))
    )


def plan_shard_placement(
    rows: DataFrame,
    keys: Sequence[str],
    folder: Column,
    shard_rows: int,
    counts: DataFrame | None = None,
    columns: Sequence[str] = RESPONSE_COLUMNS,
) -> Placement:
    """Plan the shards for rows with `source_file` and `split` columns. Rows with a null split are excluded.

    Rows are ordered by `row_id` if that column exists, otherwise by `columns`. Pass `counts` for rows that are already
    numbered as `CountBasedBoundaries` expects.
    """
    group_keys = [*keys, "source_file", "split"]
    if counts is not None:
        boundaries = CountBasedBoundaries(rows, shard_rows, group_keys, counts)
    elif "row_id" in rows.columns:
        boundaries = ShardBoundaries(rows, shard_rows, group_keys)
    else:
        boundaries = SortBasedBoundaries(rows, shard_rows, group_keys, columns)
    n_tasks = max(
        get_shuffle_partitions(rows.sparkSession), boundaries.n_rows // ROWS_PER_TASK
    )
    shards_per_run = min(
        _MAX_SHARDS_PER_RUN, boundaries.n_rows // (shard_rows * n_tasks) + 1
    )
    groups_df = boundaries.groups().withColumn("folder", folder)

    is_labelled = F.col("split").isNotNull()
    n_shards = F.when(is_labelled, ceil_div("n_rows", shard_rows)).otherwise(0)
    n_runs = ceil_div(n_shards, shards_per_run)
    window = Window.partitionBy("folder").orderBy("source_file", "split")
    numbering_cols = {
        "first_no": F.sum(n_shards).over(window) - n_shards,
        "first_run": F.sum(n_runs).over(window) - n_runs,
        "n_runs": n_runs,
    }
    groups_df, metrics = materialize_with_metrics(
        groups_df.withColumns(numbering_cols),
        n_unlabelled=F.sum(F.when(~is_labelled, F.col("n_rows"))),
        most_runs=F.max(F.col("first_run") + F.col("n_runs")),
        unknown=F.min(F.when(~F.col("split").isin(*SPLITS), F.col("split"))),
        n_homeless=F.sum(
            F.when(
                is_labelled & F.concat(*keys, "source_file").isNull(), F.col("n_rows")
            )
        ),
    )
    if metrics["n_homeless"]:
        raise ValueError(
            f"{metrics['n_homeless']} labelled rows have a null among {[*keys, 'source_file']}"
        )
    if metrics["unknown"] is not None:
        raise ValueError(
            f"unknown splits such as {metrics['unknown']!r}; a store takes {SPLITS}"
        )
    sizes_df = (
        groups_df.where(is_labelled)
        .groupBy("folder", F.array(*keys))
        .agg(F.sum(n_shards), F.sum("n_rows"))
    )
    folders = {
        name: FolderPlan(tuple(key), *size)
        for name, key, *size in sorted(collect_metadata(sizes_df, "folders"))
    }

    # Assign each of a folder's runs to a different task, and hash the folder name to spread out the starting tasks.
    n_tasks = max(n_tasks, metrics["most_runs"] or 0)
    first_task = (F.hash("folder") + F.col("first_run")).alias("first_task")
    groups_df = groups_df.where("n_runs > 0").select("*", first_task)
    assigned_df = boundaries.rows(
        groups_df.select(*dict.fromkeys([*group_keys, "folder"]), "first_task")
    )
    task_id = F.pmod(
        F.col("first_task") + floor_div("cut", shards_per_run), n_tasks
    ).cast("int")
    runs_df = groups_df.withColumn(
        "run", F.explode(F.sequence(F.lit(0), F.col("n_runs") - 1))
    ).select(
        "folder",
        F.pmod(F.col("first_task") + F.col("run"), n_tasks).alias("task"),
        "split",
        (F.col("first_no") + F.col("run") * shards_per_run).alias("first_no"),
        (F.col("n_rows") - F.col("run") * shards_per_run * shard_rows).alias(
            "rows_left"
        ),
    )
    assigned_df = assigned_df.repartitionById(n_tasks, task_id)
    return Placement(
        assigned_df,
        boundaries.order,
        runs_df,
        folders,
        shard_rows,
        metrics["n_unlabelled"] or 0,
    )


def with_shard_numbers(files_df: DataFrame, placement: Placement) -> DataFrame:
    """Add `split` and `shard_no` to the written files (folder, shard, n_rows).

    The query fails if a file's row count does not match the plan.
    """
    runs_df = placement.runs
    shard_rows = placement.shard_rows
    task_id = F.regexp_extract("shard", r"/part-(\d+)-[^/]*$", 1).cast("long")
    matches_plan = F.col("n_rows") == F.least(
        F.col("rows_left") - extract_index_in_run("shard") * shard_rows,
        F.lit(shard_rows),
    )
    mismatch_error = F.raise_error(
        F.concat(
            "shard", F.lit(" does not hold the rows planned for it; is row_id unique?")
        )
    )
    shard_no = F.when(
        matches_plan, F.col("first_no") + extract_index_in_run("shard")
    ).otherwise(mismatch_error)
    return (
        files_df.withColumn("task", task_id)
        .join(runs_df, ["folder", "task"], "left")
        .withColumn("shard_no", shard_no)
    )


def extract_run_id(shard: str) -> Column:
    """Extract the path prefix shared by a run's files, named 'part-<task>-<job>.c<index>.<codec>.parquet' by Spark."""
    # Readers evaluate this for every row. Use byte lengths, since counting characters requires scanning the path.
    n_bytes = F.octet_length(shard) - F.octet_length(_extract_file_suffix(shard))
    return F.substring(F.col(shard).cast("binary"), 1, n_bytes).cast("string")


def extract_index_in_run(shard: str) -> Column:
    return F.zeroifnull(
        F.substr(
            F.substring_index(_extract_file_suffix(shard), ".", 1), F.lit(2)
        ).try_cast("long")
    )


def _extract_file_suffix(shard: str) -> Column:
    return F.substring_index(shard, ".", -3)
