from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from respframe.functions.draws import seeded_uniform
from respframe.llm.components import connected_components
from respframe.llm.skew import BROADCAST_ROWS, broadcast_or_salted_join, training_sample
from respframe.llm.tiles import compare_in_tiles
from tests.llm.helpers import components


def test_connected_components_on_path_star_and_random_graphs(frame):
    rng = np.random.default_rng(0)
    shuffled_nodes = (1000 + rng.permutation(200)).tolist()
    edges = [
        *zip(range(300), range(1, 301)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(2999, node) for node in range(2000, 2600)],
        *rng.integers(-900, -1, (500, 2)).tolist(),
        (-(2**63), 2**63 - 1),
    ]
    edges = [(a, b) for a, b in edges if a != b]
    edges_df = frame(
        "a long, b long", [*edges, *edges[:9], (5000, 5000), (None, 1), (None, None)]
    )
    actual = connected_components(edges_df, edges_per_task=100).collect()
    assert sorted(actual) == sorted(
        components({node for edge in edges for node in edge}, edges).items()
    )


def test_salted_join_spreads_hot_key_across_tasks_without_aqe(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(8000).select(
        "id", F.when(F.col("id") < 7000, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(7500).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    joined = broadcast_or_salted_join(
        skewed_df, lookup_df, BROADCAST_ROWS + 1, ["key"], "id"
    ).withColumn("task", F.spark_partition_id())
    joined = joined.collect()
    assert len(joined) == 8000 and all(
        row.value == (-row.key if row.key < 7500 else None) for row in joined
    )
    assert max(Counter(row.task for row in joined).values()) < 3500


def test_training_sample_respects_row_limit(spark):
    random_col = seeded_uniform(1, "test", "id")
    assert training_sample(spark.range(5000), random_col, 70).count() == 70
    assert training_sample(spark.range(50), random_col, 70).count() == 50
    assert (
        training_sample(
            spark.range(500).select(F.lit(1).alias("id")), random_col, 70
        ).count()
        <= 70
    )


def test_each_pair_is_compared_once_and_tile_size_is_bounded(frame):
    def list_pairs(tiles):
        ids, (a, b) = tiles.rows["id"].to_numpy(), np.concatenate(
            list(tiles.pairs()), axis=1
        )
        return pa.record_batch(
            {
                "a": ids[a],
                "b": ids[b],
                "size": np.full(len(a), max(tiles.stops - tiles.starts)),
            }
        )

    entries = [
        (0 if n < 150 else n // 3, n, 7 if n < 90 else 8 if n < 100 else None)
        for n in range(200)
    ]
    entries_df = frame("bucket long, id long, clique int", entries)
    compared_pairs = compare_in_tiles(
        entries_df, ["bucket"], list_pairs, "a long, b long, size long", block_rows=16
    ).collect()
    pair_counts = Counter(frozenset((row.a, row.b)) for row in compared_pairs)
    required_pairs = {
        frozenset((a[1], b[1]))
        for a, b in combinations(entries, 2)
        if a[0] == b[0] and (a[2] is None or a[2] != b[2])
    }
    assert required_pairs <= set(pair_counts) and set(pair_counts.values()) == {1}
    assert not any(max(pair) < 90 for pair in pair_counts)
    assert max(row.size for row in compared_pairs) <= 3 * 16
