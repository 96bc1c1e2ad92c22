import statistics
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from respframe.operators import batches, shards
from respframe.plans import batching
from tests.comparison import to_sorted_tuples

N_ROWS = 6000


@pytest.fixture(scope="module")
def rows(spark):
    """Build skewed data: one hot group holds a third of the rows, and the other groups vary widely in size."""
    context = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.floor(F.sqrt(F.col("id") / 10)).cast("string")
    )
    return spark.range(N_ROWS).select(
        (F.col("id") * 37).alias("row_id"),
        F.lit("d").alias("dataset"),
        context.alias("context"),
        F.lit("f").alias("source_file"),
        F.lit("train").alias("split"),
    )


def test_shards_cover_contiguous_id_ranges(rows):
    boundaries = shards.ShardBoundaries(rows, 150)
    hot_group_rows = to_sorted_tuples(
        boundaries.rows().where("context = 'hot'"), "row_id", "cut"
    )
    assert [shard_idx for _, shard_idx in hot_group_rows] == [
        i // 150 for i in range(N_ROWS // 3)
    ]
    shard_counts_df = boundaries.rows().groupBy(*shards.SHARD_KEY).count()
    assert to_sorted_tuples(boundaries.shards()) == to_sorted_tuples(shard_counts_df)


def test_each_epoch_is_an_independent_permutation(rows):
    shuffled = to_sorted_tuples(
        batches.shuffled_batches(rows, 7, [1, 2]), "epoch", "row_id", "batch_no", "slot"
    )
    first, second = (
        [
            7 * batch + slot
            for row_epoch, _, batch, slot in shuffled
            if row_epoch == epoch
        ]
        for epoch in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(N_ROWS))
    assert abs(statistics.correlation(first, second)) < 0.06


@pytest.mark.parametrize(
    ("batch_size", "buffer_rows"), [(17, 500), (100, 100), (64, 10_000)]
)
def test_buffered_batches_emit_each_row_once_after_its_shard_is_loaded(
    rows, caplog, batch_size, buffer_rows
):
    result = batches.buffered_batches(
        rows, batch_size, buffer_rows=buffer_rows, shard_rows=150
    ).collect()
    assert len({row.row_id for row in result}) == N_ROWS
    assert sorted(row.batch_no * batch_size + row.slot for row in result) == list(
        range(N_ROWS)
    )

    shard_sizes = Counter(row.shard_rank for row in result)
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    shard_offsets = [0, *accumulate(shard_sizes[rank] for rank in sorted(shard_sizes))]
    assert all(
        row.batch_no * batch_size >= shard_offsets[row.shard_rank] - buffer_rows
        for row in result
    )
    assert (
        len({(row.batch_no, row.shard_rank) for row in result})
        > 3 * N_ROWS / batch_size
    )
    assert ("exceeds the buffer" in caplog.text) == (buffer_rows < 150)


def test_buffered_batches_are_deterministic_and_differ_between_epochs(rows):
    def collect_batches(df, epoch):
        return to_sorted_tuples(
            batches.buffered_batches(df, 20, epoch, buffer_rows=500, shard_rows=150)
        )

    assert (
        collect_batches(rows, 1)
        == collect_batches(rows.repartition(3), 1)
        != collect_batches(rows, 2)
    )


def test_each_shard_is_one_batch_when_batch_size_is_none(rows):
    result = batches.buffered_batches(rows, None, shard_rows=150).collect()
    shard_sizes = Counter(row.shard_rank for row in result)
    expected = {
        (rank, slot) for rank in shard_sizes for slot in range(shard_sizes[rank])
    }
    assert {(row.batch_no, row.slot) for row in result} == expected


@pytest.mark.parametrize(
    "call",
    [
        lambda df: batches.sequential_batches(df, 0),
        lambda df: batches.shuffled_batches(df, -1, [1]),
        lambda df: batches.buffered_batches(df, 0),
        lambda df: batches.buffered_batches(df, 11, buffer_rows=10),
    ],
)
def test_rejects_invalid_batch_sizes(rows, call):
    with pytest.raises(ValueError, match="batch"):
        call(rows)


def test_shards_are_assigned_round_robin_and_reshuffled_each_epoch(
    spark, learnable_dir
):
    assignments = sorted(
        batching.assign_shards_to_workers(spark, learnable_dir).collect()
    )
    first, second = (
        [shard for shard in assignments if shard.epoch == epoch] for epoch in (1, 2)
    )
    assert [shard[1:5] for shard in first] == [shard[1:5] for shard in second]
    assert sorted(shard.shard_rank for shard in first) == list(range(len(first)))
    assert [shard.shard_rank for shard in first] != [
        shard.shard_rank for shard in second
    ]
    assert all(
        (shard.node, shard.worker) == divmod(shard.shard_rank % 96, 6)
        for shard in assignments
    )
