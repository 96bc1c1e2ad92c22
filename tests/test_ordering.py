import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from respframe.operators import medians
from respframe.operators.ordering import (
    IdBlockIndex,
    with_position_by_id,
    with_running_total,
    with_shuffled_position,
    with_sorted_position,
)
from respframe.operators.slicing import RowIndex, resolve_position_range
from tests.comparison import to_sorted_tuples

IDS = [
    -(2**63),
    -70_000,
    -1,
    0,
    1,
    65_535,
    65_536,
    2**40,
    2**40 + 1,
    2**63 - 1,
    *range(10**6, 10**7, 40_009),
]


def numbered(rows, group_key):
    """Yield the sorted rows with their position in each group, as a brute-force reference."""
    group_counts = Counter()
    for row in sorted(rows):
        yield (*row, group_counts[group_key(row)])
        group_counts[group_key(row)] += 1


@pytest.fixture
def grouped_ids():
    rng = random.Random(1)
    return [
        (rng.choice(["hot", "hot", "", "é"]), row_id)
        for row_id in rng.sample(IDS, len(IDS))
    ]


def test_position_by_id_within_and_across_groups(frame, grouped_ids):
    df = frame("g string, row_id long", grouped_ids)
    assert to_sorted_tuples(with_position_by_id(df, "at", within=["g"])) == list(
        numbered(grouped_ids, lambda row: row[0])
    )
    assert to_sorted_tuples(with_position_by_id(df, "at", leading=["g"])) == list(
        numbered(grouped_ids, lambda row: None)
    )


def test_sparse_64_bit_ids_are_indexed_in_one_pass(spark):
    df = spark.range(20_000).select(F.xxhash64("id").alias("row_id"))
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    index = IdBlockIndex(df.mapInArrow(count_rows, "row_id long"))
    assert n_read.value == index.n_rows == 20_000
    assert [
        position
        for _, position in to_sorted_tuples(
            index.numbered("at", index.blocks), "row_id", "at"
        )
    ] == list(range(20_000))


def test_weighted_running_total_with_group_total(spark):
    df = spark.range(50).withColumn("weight", F.col("id") % 7)
    blocks = [F.shiftright("id", 4), F.shiftright("id", 2)]
    totals_df = with_running_total(
        df, "before", ["id"], blocks, weight="weight", total="all"
    )
    assert to_sorted_tuples(totals_df, "id", "before", "all") == [
        (i, sum(j % 7 for j in range(i)), 147) for i in range(50)
    ]


def test_sorted_position_spans_multiple_range_partitions(frame, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    words = [f"{prefix}{i}" for prefix in ("", "Z", "z", "😀", "￮") for i in range(20)]
    grouped_words = [(group, word) for group in ("a", "b") for word in words]
    df = frame("g string, word string", [*grouped_words, (None, "x"), (None, "y")])
    expected = [
        (None, "x", 0),
        (None, "y", 1),
        *numbered(grouped_words, lambda row: row[0]),
    ]
    assert to_sorted_tuples(with_sorted_position(df, "at", ["word"], ["g"])) == expected


def test_shuffled_position_is_seeded_permutation_independent_of_partitioning(
    spark, settings
):
    def get_shuffled_positions(df, seed):
        return [
            position
            for _, position in to_sorted_tuples(
                with_shuffled_position(df, "at", ["id"], seed, "test")
            )
        ]

    positions = get_shuffled_positions(spark.range(2000), 1)
    assert sorted(positions) == list(range(2000))
    assert abs(statistics.correlation(positions, range(2000))) < 0.1
    assert (
        abs(
            statistics.correlation(
                positions, get_shuffled_positions(spark.range(2000), 2)
            )
        )
        < 0.1
    )
    settings({"spark.sql.shuffle.partitions": "3"})
    assert get_shuffled_positions(spark.range(2000).repartition(5), 1) == positions


def test_exact_median_handles_groups_too_large_for_one_task(
    frame, monkeypatch, settings
):
    monkeypatch.setattr(medians, "MAX_ROWS_IN_ONE_TASK", 10)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    values_by_group = defaultdict(list)
    for group, size in {"odd": 101, "even": 200, "small": 4, "single": 1}.items():
        values_by_group[group] = [rng.gauss(0, 1) for _ in range(size)]
    values_by_group["ties"] = [0.0] * 60 + [1.0] * 60
    rows = [
        (group, value)
        for group, values in values_by_group.items()
        for value in (*values, None)
    ] + [("none", None)]
    actual = dict(
        medians.exact_median(
            frame("g string, x double", rows), ["g"], "x", largest_group=201
        ).collect()
    )
    assert actual == {
        group: statistics.median(values) for group, values in values_by_group.items()
    } | {"none": None}


@pytest.mark.parametrize(
    ("positions", "expected"),
    [
        (3, [3]),
        (-1, [9]),
        (slice(None, 2), [0, 1]),
        (slice(8, None), [8, 9]),
        (slice(8, 99), [8, 9]),
        ([4, 5], [4, 5]),
    ],
)
def test_resolve_position_range_accepts_ints_slices_and_lists(positions, expected):
    assert list(resolve_position_range(positions, 10)) == expected


@pytest.mark.parametrize(
    ("positions", "error"),
    [([1, 3], ValueError), (slice(0, 6, 2), ValueError), (10, IndexError)],
)
def test_resolve_position_range_rejects_non_contiguous_or_out_of_range_positions(
    positions, error
):
    with pytest.raises(error):
        resolve_position_range(positions, 10)


def test_row_index_fetches_across_folders(frame, grouped_ids):
    rows = [("d", *row) for row in grouped_ids]
    index = RowIndex(frame("dataset string, context string, row_id long", rows))
    assert len(index) == len(rows)
    assert (
        to_sorted_tuples(index[30:200])
        == [(position, *row) for position, row in enumerate(sorted(rows))][30:200]
    )
