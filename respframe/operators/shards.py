"""Partition labelled rows into single-split shards and build the shard catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.functions.numbers import ceil_div, floor_div, nan_to_null
from respframe.functions.symbols import components
from respframe.operators.joins import join_lookup
from respframe.operators.ordering import (
    IdBlockIndex,
    with_running_total,
    with_sorted_position,
)
from respframe.schema import COVARIATES, FOLDER_KEYS, SHARD_ROWS
from respframe.session import materialize, materialize_with_metrics

# A shard is a contiguous range of rows in one of these groups; `cut` is its index within the group.
SHARD_GROUP = (*FOLDER_KEYS, "source_file", "split")
SHARD_KEY = (*SHARD_GROUP, "cut")


def describe_shards(
    rows: DataFrame, shard_key: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Return each shard's row count and its sorted distinct datasets, components, readouts, doses and times.

    Array lengths are bounded by the shard size. Vocabularies and sizes are later derived from this metadata without
    scanning the rows. `labels` are shard-level columns populated on one row per shard, which keeps long strings out
    of the shard key.
    """
    # collect_set is slow per row, so first hash-aggregate each shard to its distinct samples and readouts.
    sample_cols = [
        name
        for name in ("dataset", "perturbation", *COVARIATES)
        if name not in shard_key
    ] + list(labels)
    grouping_sets = [[*shard_key, *sample_cols], [*shard_key, "readout"]]
    aggregated = rows.groupingSets(
        grouping_sets, *shard_key, *sample_cols, "readout"
    ).agg(F.count("*").alias("n"))

    distinct_components = F.array_distinct(
        F.flatten(F.transform(F.collect_set("perturbation"), lambda x: components(x)))
    )
    return aggregated.groupBy(*shard_key).agg(
        *[F.max(name).alias(name) for name in labels],
        F.sum(F.when(F.col("readout").isNotNull(), F.col("n"))).alias("n_rows"),
        F.sort_array(F.collect_set("dataset")).alias("datasets"),
        F.sort_array(distinct_components).alias("perturbations"),
        F.sort_array(F.collect_set("readout")).alias("readouts"),
        F.sort_array(F.collect_set(nan_to_null("log_dose"))).alias("log_doses"),
        F.sort_array(F.collect_set(nan_to_null("time_h"))).alias("times"),
    )


class ShardBoundaries:
    """Assign rows to shards within each `group`, in `row_id` order."""

    order = ("row_id",)

    def __init__(
        self,
        rows: DataFrame,
        shard_rows: int = SHARD_ROWS,
        group: Sequence[str] = SHARD_GROUP,
    ):
        _check_shard_rows(shard_rows)
        self._rows = rows
        self._shard_rows = shard_rows
        self._group = group
        self._index = IdBlockIndex(rows, within=group)
        self.n_rows = self._index.n_rows

    def groups(self) -> DataFrame:
        """Return the row count (`n_rows`) of each group."""
        return self._index.blocks.groupBy(*self._group).agg(
            F.sum("_n_rows").alias("n_rows")
        )

    def shards(self) -> DataFrame:
        """Return the row count (`n_rows`) of each shard."""
        return shard_sizes(self.groups(), self._shard_rows, self._group)

    def rows(self, groups: DataFrame | None = None) -> DataFrame:
        """Return the rows with their shard index (`cut`), inner-joined to `groups` if provided.

        The rows are not shuffled. Only the IDs in blocks containing a shard boundary are sorted, to find each shard's
        starting ID. Each row is then assigned by a binary search over its group's starting IDs.
        """
        max_boundaries = max(0, self._index.largest_group - 1) // self._shard_rows
        if max_boundaries:
            groups = self.groups().drop("n_rows") if groups is None else groups
            groups = materialize(
                groups.join(self._openers(), list(self._group), "left")
            )
        df = (
            self._rows
            if groups is None
            else join_lookup(self._rows, groups, self._group, "inner")
        )
        df = df.withColumn("cut", F.lit(0).cast("long"))
        shard_index = F.col("cut")
        for step in [1 << bit for bit in reversed(range(max_boundaries.bit_length()))]:
            reached_boundary = F.get(
                "_openers", (shard_index + step - 1).cast("int")
            ) <= F.col("row_id")
            df = df.withColumn(
                "cut", shard_index + F.when(reached_boundary, step).otherwise(0)
            )
        return df.select(*dict.fromkeys([*self._rows.columns, *df.columns])).drop(
            "_openers"
        )

    def _openers(self) -> DataFrame:
        """Return the sorted starting row IDs of all shards but the first, for each group with multiple shards."""
        shard_rows = self._shard_rows
        offset = F.col("_first")
        n_rows = F.col("_n_rows")
        position = F.col("_position")
        blocks = self._index.blocks.where(
            (F.pmod(-offset, shard_rows) < n_rows) & (offset + n_rows > shard_rows)
        )
        numbered = self._index.numbered("_position", materialize(blocks))
        boundary_rows = numbered.where((position % shard_rows == 0) & (position > 0))
        return boundary_rows.groupBy(*self._group).agg(
            F.sort_array(F.collect_list("row_id")).alias("_openers")
        )


class CountBasedBoundaries:
    """Assign shards when `row_id` is consecutive from 0 in each group. Group `counts` (`n_rows`) avoid any row scans."""

    order = ("row_id",)

    def __init__(
        self, rows: DataFrame, shard_rows: int, group: Sequence[str], counts: DataFrame
    ):
        self._rows = rows
        self._shard_rows = shard_rows
        self._group = group
        self._counts = counts
        self.n_rows = counts.agg(F.sum("n_rows")).first()[0] or 0

    def groups(self) -> DataFrame:
        """Return the row count (`n_rows`) of each group."""
        return self._counts.groupBy(*self._group).agg(F.sum("n_rows").alias("n_rows"))

    def rows(self, groups: DataFrame) -> DataFrame:
        """Inner-join the rows to `groups` and add their shard index (`cut`)."""
        return join_lookup(self._rows, groups, self._group, "inner").withColumn(
            "cut", floor_div("row_id", self._shard_rows)
        )


class SortBasedBoundaries:
    """Assign rows without a `row_id` to shards within each `group`, ordered by `columns`.

    Rows that match on all columns up to and including the perturbation form a block. Block sizes determine the shard
    of most rows, so only blocks that span a shard boundary are sorted. Sort the output of `rows` by `order` to get the
    row order within each shard.
    """

    def __init__(
        self,
        rows: DataFrame,
        shard_rows: int,
        group: Sequence[str],
        columns: Sequence[str],
    ):
        n_leading = columns.index("perturbation") + 1
        self._leading = leading = [
            name for name in columns[:n_leading] if name not in group
        ]
        self._rows = rows.select(*dict.fromkeys([*group, *columns]))
        self._shard_rows = shard_rows
        self._group = group
        self.order = ("_first", *columns[n_leading:])

        block_sizes = materialize(
            self._rows.groupBy(*group, *leading).agg(F.count("*").alias("_n_rows"))
        )
        # Wrap the group keys in a struct for null-safe equality.
        ranked = with_sorted_position(
            block_sizes, "_rank", leading, within=group
        ).withColumn("_group", F.struct(*group))
        blocks = with_running_total(
            ranked,
            "_first",
            ["_rank"],
            [F.shiftright("_rank", 16)],
            ["_group"],
            "_n_rows",
        )
        spans_shards = F.col("_first") % shard_rows + F.col("_n_rows") > shard_rows
        self._blocks, metrics = materialize_with_metrics(
            blocks.withColumn("_is_divided", spans_shards).drop("_group", "_rank"),
            n_rows=F.sum("_n_rows"),
            n_divided=F.sum(F.when(F.col("_is_divided"), F.col("_n_rows"))),
        )
        self.n_rows = metrics["n_rows"] or 0
        self._n_divided = metrics["n_divided"] or 0

    def groups(self) -> DataFrame:
        """Return the row count (`n_rows`) of each group."""
        return self._blocks.groupBy(*self._group).agg(F.sum("_n_rows").alias("n_rows"))

    def rows(self, groups: DataFrame) -> DataFrame:
        """Inner-join the rows to `groups` and add their shard index (`cut`)."""
        key_aliases = {
            name: f"_block_{name}" for name in (*self._group, *self._leading)
        }
        blocks = join_lookup(self._blocks.drop("_n_rows"), groups, self._group, "inner")
        blocks = materialize(blocks.withColumnsRenamed(key_aliases))
        join_conditions = [
            F.col(name) == F.col(key_aliases[name]) for name in self._group
        ]
        join_conditions += [
            F.col(name).eqNullSafe(F.col(key_aliases[name])) for name in self._leading
        ]

        def join_blocks(selected_blocks: DataFrame) -> DataFrame:
            return self._rows.join(selected_blocks, join_conditions).drop(
                *key_aliases.values(), "_is_divided"
            )

        single_shard_df = join_blocks(blocks.where("not _is_divided")).withColumn(
            "cut", floor_div("_first", self._shard_rows)
        )
        if not self._n_divided:
            return single_shard_df
        multi_shard_df = join_blocks(blocks.where("_is_divided"))
        if 2 * self._n_divided < self.n_rows:
            # Sorting scans its input twice, so it is cheaper to materialize a small subset first.
            multi_shard_df = materialize(multi_shard_df)
        ranked = with_sorted_position(
            multi_shard_df, "_rank", self.order[1:], within=[*self._group, "_first"]
        )
        shard_index = floor_div(F.col("_first") + F.col("_rank"), self._shard_rows)
        return single_shard_df.unionByName(
            ranked.withColumn("cut", shard_index).drop("_rank")
        )


def shard_sizes(
    counts: DataFrame, shard_rows: int = SHARD_ROWS, group: Sequence[str] = SHARD_GROUP
) -> DataFrame:
    """Compute each shard's `n_rows` from row counts (`n_rows`) at shard-group granularity or finer."""
    _check_shard_rows(shard_rows)
    group_counts = counts.groupBy(*group).agg(F.sum("n_rows").alias("n"))
    shards = group_counts.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), ceil_div("n", shard_rows) - 1))
    )
    n_rows = F.least(F.col("n") - F.col("cut") * shard_rows, F.lit(shard_rows))
    return shards.select(*group, "cut", n_rows.alias("n_rows"))


def assign_shard_ids(shards: DataFrame) -> DataFrame:
    """Add a sequential, 0-based `shard_id` within each (dataset, context) folder."""
    return with_sorted_position(
        shards, "shard_id", ["source_file", "split", "cut"], within=FOLDER_KEYS
    )


def plan_catalog(rows: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Build the shard catalog for `rows`, with one row per shard and shard IDs assigned."""
    shards = assign_shard_ids(
        describe_shards(ShardBoundaries(rows, shard_rows).rows(), SHARD_KEY)
    )
    path = F.format_string("%s_%s/shard_%06d.parquet", *FOLDER_KEYS, "shard_id")
    array_cols = ["perturbations", "readouts", "log_doses", "times"]
    return shards.select(
        *FOLDER_KEYS,
        "shard_id",
        path.alias("shard_path"),
        "split",
        "n_rows",
        *array_cols,
    )


def size_summary(
    catalog: DataFrame, batch_size: int, folder_keys: Sequence[str] = FOLDER_KEYS
) -> DataFrame:
    """Count rows, folders, shards and training batches per split using only the catalog."""
    return catalog.groupBy("split").agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct(*folder_keys).alias("n_folders"),
        F.count("*").alias("n_shards"),
        ceil_div(F.sum("n_rows"), batch_size).alias("n_batches"),
    )


def _check_shard_rows(shard_rows: int) -> None:
    if shard_rows < 1:
        raise ValueError(f"a shard must hold at least one row, got {shard_rows}")
