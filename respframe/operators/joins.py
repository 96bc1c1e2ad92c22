"""Lookup joins that handle skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.session import get_shuffle_partitions


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup` table that has at most one row per join key.

    No broadcast hint is set: Spark broadcasts the lookup table if it is below the session's threshold and shuffles
    both sides otherwise. Adaptive query execution then splits skewed partitions across tasks, but only if both sides
    come directly from a shuffle. `coalesce` hides any partitioning left by a preceding aggregation on the join key,
    which would otherwise prevent the skew join optimisation.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(
        lookup.coalesce(max(2, get_shuffle_partitions(lookup.sparkSession))),
        join_keys,
        how,
    )


def replace_values(df: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    """Replace values in `col_name` using a two-column (old, new) `mapping`. Unmapped values are unchanged."""
    joined = join_lookup(df, mapping.toDF(col_name, "_replacement"), col_name)
    return joined.withColumn(col_name, F.coalesce("_replacement", col_name)).select(
        df.columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)
