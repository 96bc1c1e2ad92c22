"""Compute exact average ranks within groups without sending a whole group or set of ties to a single task.

Quantile boundaries divide the values into buckets of bounded size. Every frequent value is itself a boundary and is
ranked from counts alone, so its rows need not be colocated. All other rows are ranked within their bucket.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from respframe.operators.joins import join_lookup
from respframe.session import materialize, get_shuffle_partitions

_BOUNDARIES_PER_TASK = 4


def with_average_ranks(
    df: DataFrame, rank_cols: Mapping[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based average ranks per `within` group. `rank_cols` maps each input column to its output column.

    The input columns must contain finite numbers. `df` is scanned several times, so materialize it first if it is
    expensive to compute.
    """
    n_quantiles = _BOUNDARIES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    quantiles = df.approxQuantile(
        list(rank_cols),
        [i / n_quantiles for i in range(n_quantiles + 1)],
        0.25 / n_quantiles,
    )
    # Wrap the group keys in a struct to make the join null-safe.
    ranked = df
    group_key = F.struct(F.lit(0), *within)
    for (input_col, output_col), boundaries in zip(rank_cols.items(), quantiles):
        # Adding 0 normalizes -0.0, which Bucketizer's binary search would otherwise order before 0.0.
        value, boundaries = F.col(input_col).cast("double") + 0.0, {
            x + 0.0 for x in boundaries
        } or {0.0}
        splits = sorted(
            {
                -math.inf,
                *boundaries,
                *[math.nextafter(x, math.inf) for x in boundaries],
                math.inf,
            }
        )
        bucketizer = Bucketizer(splits=splits, inputCol="_value", outputCol="_stretch")
        key_cols = {"_group": group_key, "_value": value}
        bucket_counts = (
            bucketizer.transform(df.withColumns(key_cols))
            .groupBy("_group", "_stretch")
            .count()
        )
        cum_count = F.sum("count").over(
            Window.partitionBy("_group").orderBy("_stretch")
        )
        # Sorting by a single numeric ID is much faster than sorting by group and bucket.
        bucket_cols = {
            "_before": cum_count - F.col("count"),
            "_last": cum_count,
            "_part": F.monotonically_increasing_id(),
        }
        bucket_offsets = materialize(
            bucket_counts.withColumns(bucket_cols).drop("count")
        )

        bucketed = join_lookup(
            bucketizer.transform(ranked.withColumns(key_cols)),
            bucket_offsets,
            ["_group", "_stretch"],
        )
        is_boundary = F.col("_value").isin(boundaries)
        bucketed = bucketed.withColumn(
            "_from_task", F.when(is_boundary, F.spark_partition_id())
        )
        window = Window.partitionBy("_part", "_from_task").orderBy("_value")
        boundary_rank = (F.col("_before") + 1 + F.col("_last")) / 2
        interior_rank = (
            F.col("_before") + (F.rank().over(window) + F.count("*").over(window)) / 2
        )
        ranked = bucketed.withColumn(
            output_col, F.when(is_boundary, boundary_rank).otherwise(interior_rank)
        )
        ranked = ranked.drop(*key_cols, *bucket_cols, "_stretch", "_from_task")
    return ranked.select(*df.columns, *rank_cols.values())
