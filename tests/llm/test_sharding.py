import math
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from respframe.llm import queries
from respframe.llm.sharding import (
    MAX_NATIVE_SHARDS,
    assign_shards,
    find_moved_rows,
    owner,
    write_shards,
)
from tests.llm.helpers import rows_of


def reference_owner(key, weights):
    """Return the key's shard by weighted rendezvous hashing. As in Spark's xxhash64, each hash seeds the next."""
    key_bytes = b"" if key is None else str(key).encode()
    digest = xxhash.xxh64_intdigest(
        key_bytes, xxhash.xxh64_intdigest(b"rendezvous/13", 42)
    )
    seed = xxhash.xxh64_intdigest(digest.to_bytes(8, "little"), 42)

    def score_shard(shard):
        shard_hash = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed)
        return math.log(((shard_hash >> 12) + 0.5) / 2**52) / weights[shard]

    return max(weights, key=score_shard)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def keys(spark):
    return spark.range(60_000).select(F.col("id").alias("doc_id"))


def test_query_matches_brute_force(spark, learnable_dir, documents):
    rows = queries.sharded_documents(spark, learnable_dir).collect()
    weights, new_weights = (dict.fromkeys(range(n), 1) for n in (8, 9))
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in documents}
    assert sorted((*row[:5], row.grown_shard) for row in rows) == sorted(
        (
            key,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            reference_owner(key, weights),
            reference_owner(key, new_weights),
        )
        for key, text in texts.items()
    )
    assert_contiguous_slots(rows)


def test_shard_sizes_are_proportional_to_weights(keys):
    weights = {0: 5, 3: 2.5, 4: 0, 900: 0.5}
    owners = dict(keys.select("doc_id", owner("doc_id", weights)).collect())
    fractions = {
        shard: n / len(owners) for shard, n in Counter(owners.values()).items()
    }
    assert fractions == pytest.approx({0: 5 / 8, 3: 2.5 / 8, 900: 0.5 / 8}, abs=0.01)
    assert all(
        owners[key] == reference_owner(key, {0: 5, 3: 2.5, 900: 0.5})
        for key in range(2000)
    )


@pytest.mark.parametrize(
    ("before", "after", "end", "shard", "share"),
    [
        (8, 9, "to_shard", 8, 1 / 9),
        (3, {0: 1, 2: 1}, "from_shard", 1, 1 / 3),
        (2, {0: 1, 1: 3}, "to_shard", 1, 1 / 4),
    ],
    ids=["added", "removed", "heavier"],
)
def test_resharding_moves_minimal_rows(keys, before, after, end, shard, share):
    moved_counts = dict(
        find_moved_rows(keys, before, after).groupBy(end).count().collect()
    )
    assert moved_counts == {shard: pytest.approx(60_000 * share, rel=0.04)}


@pytest.mark.parametrize(
    ("weights", "n_keys"),
    [
        (dict.fromkeys(range(40_000), 1), 10),
        (
            {7 * shard: (0.5, 1, 4)[shard % 3] for shard in range(300)}
            | {2**31 - 1: 50},
            1000,
        ),
        ({shard: 1 + shard / 8 for shard in range(MAX_NATIVE_SHARDS + 1)}, 1000),
    ],
    ids=["one weight", "few weights", "all different"],
)
def test_assignment_with_many_shards_matches_brute_force(frame, weights, n_keys):
    ids = [None, *range(n_keys)]
    owners = frame("doc_id long", [(key,) for key in ids]).select(
        "doc_id", owner("doc_id", weights)
    )
    assert dict(owners.collect()) == {key: reference_owner(key, weights) for key in ids}


def test_exceeding_native_shard_limit_moves_rows_only_to_new_shard(keys):
    moved_counts = dict(
        find_moved_rows(keys, MAX_NATIVE_SHARDS, MAX_NATIVE_SHARDS + 1)
        .groupBy("to_shard")
        .count()
        .collect()
    )
    assert moved_counts == {
        MAX_NATIVE_SHARDS: pytest.approx(60_000 / (MAX_NATIVE_SHARDS + 1), rel=0.1)
    }


def test_edge_case_rows_get_contiguous_slots_with_many_shards(awkward_docs):
    assigned = assign_shards(awkward_docs, 1000)
    assert rows_of(assigned.drop("shard", "slot")) == rows_of(awkward_docs)
    assert_contiguous_slots(assigned.collect())


def test_adding_shard_preserves_row_order(keys):
    docs = keys.withColumn("text", F.lit("a"))
    before, after = (
        assign_shards(docs, n).where("shard = 1").orderBy("slot").collect()
        for n in (3, 4)
    )
    retained_ids = {row.doc_id for row in after}
    assert [row.doc_id for row in before if row.doc_id in retained_ids] == [
        row.doc_id for row in after
    ]


def test_hot_key_is_spread_across_tasks_and_output_is_independent_of_partitioning(
    keys, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = keys.withColumn(
        "text",
        F.when(F.col("doc_id") % 2 == 0, "copy").otherwise(
            F.col("doc_id").cast("string")
        ),
    )
    rows = (
        assign_shards(docs, 4, key="text")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.shard for row in rows if row.text == "copy"}) == 1
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3
    assert_contiguous_slots(rows)
    settings({"spark.sql.shuffle.partitions": "3"})
    assert rows_of(assign_shards(docs.repartition(5), 4, key="text")) == sorted(
        (row[:-1] for row in rows), key=repr
    )


def test_edge_case_rows_round_trip_in_slot_order(awkward_docs, tmp_path):
    with_conflicting_columns = awkward_docs.withColumns(
        {"slot": F.lit("old"), "shard": F.lit("old")}
    )
    stored = write_shards(
        assign_shards(with_conflicting_columns, 3), str(tmp_path / "out[1]")
    )
    assert rows_of(stored.drop("shard", "slot")) == rows_of(awkward_docs)
    assert_contiguous_slots(stored.collect())
    assert all(
        row.shard == reference_owner(row.doc_id, {0: 1, 1: 1, 2: 1})
        for row in stored.collect()
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)


def test_accepts_empty_input_and_rejects_invalid_shards(no_docs, tmp_path):
    assert (
        write_shards(assign_shards(no_docs, 5000), str(tmp_path / "out")).collect()
        == []
    )
    for shards in (0, {0: 0}, {0: -1, 1: 2}, {0: math.nan}, {-1: 1}, {2**31: 1}):
        with pytest.raises(ValueError):
            owner("doc_id", shards)
