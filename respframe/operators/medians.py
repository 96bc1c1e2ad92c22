"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.operators.joins import join_lookup
from respframe.operators.ordering import with_sorted_position, with_row_id
from respframe.session import materialize

MAX_ROWS_IN_ONE_TASK = 100_000


def exact_median(
    rows: DataFrame, keys: Sequence[str], name: str, largest_group: int
) -> DataFrame:
    """Return the median of the double column `name` per group, ignoring nulls. `keys` must be non-null.

    Spark's `median` holds all of a group's values in one task, so it is only used for groups known to be small.
    `largest_group` is an upper bound on group size. If it exceeds `MAX_ROWS_IN_ONE_TASK`, groups over that limit
    use a distributed sort and their middle rows are selected by rank.
    """
    if largest_group <= MAX_ROWS_IN_ONE_TASK:
        return rows.groupBy(*keys).agg(F.median(name).alias(name))

    group_sizes = rows.groupBy(*keys).agg(F.count(name).alias("_n"))
    large_groups = materialize(group_sizes.where(F.col("_n") > MAX_ROWS_IN_ONE_TASK))
    small_group_medians = (
        join_lookup(rows, large_groups, keys, "left_anti")
        .groupBy(*keys)
        .agg(F.median(name).alias(name))
    )

    large_group_rows = join_lookup(
        rows.select(*keys, name).where(F.col(name).isNotNull()),
        large_groups,
        keys,
        "inner",
    )
    # Break ties by row id so that the sort can spread long runs of equal values across tasks.
    ranked = with_sorted_position(
        with_row_id(large_group_rows), "_rank", [name, "row_id"], within=keys
    )
    middle_rows = ranked.where(F.abs(2 * F.col("_rank") + 1 - F.col("_n")) <= 1)
    return small_group_medians.unionByName(
        middle_rows.groupBy(*keys).agg(F.avg(name).alias(name))
    )
