"""Skew-tolerant joins and sampling: one key may hold a third of all rows, with or without adaptive query execution."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.functions import ColumnLike
from respframe.session import materialize_with_metrics, get_shuffle_partitions

BROADCAST_ROWS = 200_000
# An id plus one or two numeric columns takes about 50 bytes in a hash table.
BROADCAST_IDS = 1_000_000


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: ColumnLike
) -> DataFrame:
    """Left-join `rows` to a lookup `table` with one row per key, salting the keys to spread them across all tasks.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no overhead and a hot
    key adds one row per task. `rows` is scanned twice.
    """
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(rows.sparkSession))
    )
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    table: DataFrame,
    n_rows: int,
    keys: Sequence[str],
    salt_by: ColumnLike,
) -> DataFrame:
    """Left-join `rows` to a narrow `table` of `n_rows` rows: broadcast it if small, otherwise use `salted_join`."""
    if n_rows <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(keys), "left")
    return salted_join(rows, table, keys, salt_by)


def has_unique_ids(docs: DataFrame) -> bool:
    """Return whether doc_id is unique and non-null, so results can be computed on narrow rows and joined back by id."""
    return docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]


def join_by_id(
    rows: DataFrame, lookup: DataFrame, how: str, on: str = "doc_id"
) -> DataFrame:
    """Join wide `rows` to a narrow `lookup` on an id that is unique on both sides.

    The lookup is broadcast when it is small enough, which avoids shuffling `rows`.
    """
    lookup, metrics = materialize_with_metrics(lookup, n=F.count("*"))
    return rows.join(
        F.broadcast(lookup) if metrics["n"] <= BROADCAST_IDS else lookup, on, how
    )


def training_sample(rows: DataFrame, sample_key: Column, limit: int) -> DataFrame:
    """Sample up to `limit` training rows: those with the lowest `sample_key`, a uniform random value from 0 to 1."""
    n_rows = rows.count()
    if n_rows <= limit:
        return rows
    cutoff = min(1.0, 2 * (limit + 10) / n_rows)
    lowest = (
        rows.select(sample_key.alias("chance"))
        .where(F.col("chance") < cutoff)
        .orderBy("chance")
        .limit(limit + 1)
    )
    n_lowest, first_excluded = lowest.agg(F.count("*"), F.max("chance")).first()
    return rows.where(sample_key < (first_excluded if n_lowest > limit else cutoff))
