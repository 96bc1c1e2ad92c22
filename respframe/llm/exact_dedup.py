"""Exact deduplication using Grace hash partitioning.

Records are spilled to shared storage and hashed into buckets. A bucket that fits the memory budget is deduplicated in an
open-addressing hash table that compares full texts. An oversized bucket is spilled again, partially deduplicated by
several tasks and repartitioned with a new hash, until every bucket fits. Duplicates within a batch send only one
representative (`head`) to a bucket, so a text that makes up a third of all rows is shuffled once per batch, not per row.

Python workers receive the texts but return only numbers. Returning texts while Spark is still sending input would fill
the connection's buffers in both directions, which can stall the task.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.llm.skew import join_by_id, broadcast_or_salted_join
from respframe.llm.texts import to_utf8
from respframe.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

BUCKET_BYTES = 32 << 20
_RECORD_OVERHEAD = 128
_COMPARISON_COLUMNS = ("record", "doc_id", "copies", "hash", "content")
_MERGED_SCHEMA = "record long, head long, group_size long"
_DECISION_SCHEMA = "head long, keep_id long, group_size long, kept boolean"


class _PartitionLevel(NamedTuple):
    """One recursion level: its `spill`, its `records` with their `head`, and the representatives whose bucket fits."""

    spill: DataFrame
    records: DataFrame
    fitting: DataFrame

    def verdicts(self) -> DataFrame:
        """Deduplicate each bucket that fits the budget. Buckets are assigned round-robin to balance the tasks."""
        representatives = self.fitting.select("bucket", *_COMPARISON_COLUMNS)
        partitioned = representatives.repartitionById(
            get_shuffle_partitions(representatives.sparkSession), "bucket"
        )
        return partitioned.groupBy("bucket").applyInArrow(
            _dedup_bucket, _DECISION_SCHEMA
        )


def _find_representatives(records: pa.Table) -> np.ndarray:
    """Return, for each record, the index of the record with the same content and the largest doc_id."""
    hashes = records["hash"].to_pylist()
    contents = records["content"].combine_chunks()
    mask = (1 << (2 * len(records)).bit_length()) - 1
    slots = [-1] * (mask + 1)
    representatives = np.empty(len(records), np.int64)
    for row in pc.sort_indices(records, [("doc_id", "descending")]).to_pylist():
        slot = hashes[row] & mask
        while (existing := slots[slot]) >= 0 and not (
            hashes[existing] == hashes[row] and contents[existing].equals(contents[row])
        ):
            slot = (slot + 1) & mask
        if existing < 0:
            slots[slot] = existing = row
        representatives[row] = existing
    return representatives


def _group_sizes(records: pa.Table, representatives: np.ndarray) -> np.ndarray:
    sizes = np.zeros(len(records), np.int64)
    np.add.at(sizes, representatives, records["copies"].to_numpy())
    return sizes[representatives]


def _merge_duplicates(records: pa.Table) -> pa.Table:
    """Return `head` and `group_size` for each record that has a duplicate in `records`."""
    representatives = _find_representatives(records)
    group_columns = {
        "head": records["record"].take(representatives),
        "group_size": _group_sizes(records, representatives),
    }
    return pa.table({"record": records["record"], **group_columns}).filter(
        np.bincount(representatives)[representatives] > 1
    )


def _merge_duplicates_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_duplicates(pa.Table.from_batches([batch])).to_batches()


def _dedup_bucket(bucket: pa.Table) -> pa.Table:
    representatives = _find_representatives(bucket)
    group_columns = {
        "keep_id": bucket["doc_id"].take(representatives),
        "group_size": _group_sizes(bucket, representatives),
    }
    return pa.table(
        {
            "head": bucket["record"],
            **group_columns,
            "kept": representatives == np.arange(len(bucket)),
        }
    )


def _with_representatives(spill: DataFrame, depth: int) -> DataFrame:
    """Merge duplicates within each batch of the first spill, or within each subpartition of an oversized bucket."""
    if depth:
        merged = (
            spill.select("bucket", "part", *_COMPARISON_COLUMNS)
            .groupBy("bucket", "part")
            .applyInArrow(_merge_duplicates, _MERGED_SCHEMA)
        )
    else:
        merged = spill.select(*_COMPARISON_COLUMNS).mapInArrow(
            _merge_duplicates_per_batch, _MERGED_SCHEMA
        )
    group_columns = {
        "head": F.coalesce("head", "record"),
        "copies": F.coalesce("group_size", "copies"),
    }
    return (
        join_by_id(spill.drop("payload"), merged, "left", "record")
        .withColumns(group_columns)
        .drop("group_size")
    )


def _partition_recursively(
    df: DataFrame, bucket_bytes: int, depth: int = 0
) -> list[_PartitionLevel]:
    """Spill and partially deduplicate records, bucket their representatives, and recurse on oversized buckets."""
    # A retried task replaces all the ids that it generated.
    spill = materialize(df.withColumn("record", F.monotonically_increasing_id()))
    records = _with_representatives(spill, depth)
    representatives = records.where("head = record")
    n_tasks = get_shuffle_partitions(spill.sparkSession)
    n_buckets = n_tasks * (
        2
        * (representatives.agg(F.sum("bytes")).first()[0] or 0)
        // (bucket_bytes * n_tasks)
        + 1
    )
    representatives = representatives.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(depth), "digest"), n_buckets).cast("int")
    )

    split_counts = representatives.groupBy("bucket").agg(
        F.ceil(F.sum("bytes") / bucket_bytes).alias("parts")
    )
    oversized_buckets, metrics = materialize_with_metrics(
        split_counts.where("parts > 1"), n=F.count("*")
    )
    if not metrics["n"]:
        return [_PartitionLevel(spill, records, representatives)]
    flagged = broadcast_or_salted_join(
        representatives, oversized_buckets, metrics["n"], ["bucket"], "record"
    )
    split_columns = {
        "origin": F.col("record"),
        "part": F.pmod(F.xxhash64(F.lit(depth), "record"), F.col("parts")),
    }
    overflow = (
        flagged.where("parts > 1")
        .withColumns(split_columns)
        .drop("record", "head", "parts")
    )
    return [
        _PartitionLevel(spill, records, flagged.where("parts IS NULL")),
        *_partition_recursively(overflow, bucket_bytes, depth + 1),
    ]


def _build_partition_levels(
    docs: DataFrame, payload: Column, bucket_bytes: int
) -> list[_PartitionLevel]:
    if bucket_bytes < 8 * _RECORD_OVERHEAD:
        raise ValueError(f"a bucket needs at least {8 * _RECORD_OVERHEAD} bytes")
    content = to_utf8("text")
    records = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.lit(None).cast("long").alias("origin"),
        F.lit(1).cast("long").alias("copies"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        F.xxhash64(content).alias("hash"),
        # Cap the size estimate so any four records fit a bucket, since partitioning cannot split an oversized record.
        F.least(
            F.length(content).cast("long") + _RECORD_OVERHEAD, F.lit(bucket_bytes // 4)
        ).alias("bytes"),
        content.alias("content"),
        payload.alias("payload"),
    )
    return _partition_recursively(records, bucket_bytes)


def _propagate_decisions(deeper: DataFrame | None, level: _PartitionLevel) -> DataFrame:
    """Join each record to its representative's decision. Each join key covers at most one batch, so none is hot."""
    decisions = level.verdicts()
    if deeper is not None:
        decisions = decisions.union(
            deeper.select("origin", "keep_id", "group_size", "kept")
        )
    records = level.records.select("record", "head", "origin", "doc_id", "digest")
    return records.join(decisions, "head").withColumn(
        "kept", F.col("kept") & (F.col("head") == F.col("record"))
    )


def exact_groups(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for each row of `docs` (doc_id, text).

    Texts are grouped by byte equality, with null treated as empty. Exactly one row per group is kept, the one with the
    largest doc_id, even if entire rows are duplicated. A null doc_id sorts lowest. Other columns are ignored. Empty
    input returns no rows. `bucket_bytes` limits the text held in one hash table and does not affect the result; longer
    texts are still compared in full.
    """
    records = reduce(
        _propagate_decisions,
        reversed(_build_partition_levels(docs, F.lit(True), bucket_bytes)),
        None,
    )
    return records.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that `exact_groups` keeps, with all their columns unchanged."""
    # Spill the text only once, as `content`. The payload's placeholder just distinguishes empty text from null.
    payload = F.struct("*").withField("text", F.when(F.col("text").isNotNull(), ""))
    levels = _build_partition_levels(docs, payload, bucket_bytes)
    duplicates = (
        reduce(_propagate_decisions, reversed(levels), None)
        .where(~F.col("kept"))
        .select("record")
    )
    deduplicated = join_by_id(levels[0].spill, duplicates, "anti", "record")
    text = F.when(F.col("payload.text").isNotNull(), F.col("content").cast("string"))
    return deduplicated.select(
        F.col("payload").withField("text", text).alias("doc")
    ).select("doc.*")
