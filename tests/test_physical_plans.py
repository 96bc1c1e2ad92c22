"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

from pyspark.sql import functions as F

from respframe import ShardStore
from respframe.operators.labels import label_rows, pair_splits
from respframe.operators.shards import ShardBoundaries
from respframe.operators.vocabulary import Vocabulary
from respframe.plans import encoding, ingest, scoring, splitting
from respframe.plans.inputs import labelled_pairs, labelled_rows, responses
from respframe.schema import PAIR_KEYS
from respframe.sources import placement, store_files
from respframe.sources.store_files import StoreFiles
from tests.comparison import final_plan, to_sorted_tuples
from tests.stores import labelled, make_store_rows

# Make Spark use large-table join strategies on small test tables.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
    "spark.sql.shuffle.partitions": "40",
}


def test_labelling_uses_skew_join_when_labels_are_too_large_to_broadcast(
    spark, settings
):
    settings(LARGE_TABLE_CONF)
    id_str = F.col("id").cast("string")
    pair_cols = {
        "dataset": F.substring(id_str, 1, 1),
        "context": F.substring(id_str, -1, 1),
        "perturbation": id_str,
    }
    labels_df = spark.range(1000).withColumns(
        pair_cols | {"label_id": F.col("id"), "split": F.lit("train")}
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    ids_df = spark.range(60_000).select(skewed_key, "id").toDF("id", "row_id")
    assert "skew=true" in final_plan(
        label_rows(ids_df.withColumns(pair_cols), pair_splits(labels_df))
    )


def test_encoding_uses_skew_join_when_vocabulary_is_too_large_to_broadcast(
    spark, settings
):
    skewed_key = F.when(F.col("id") % 3 == 0, "Control").otherwise(
        (F.col("id") % 1000).cast("string")
    )
    uniform_cols = dict.fromkeys(
        ["dataset", "context", "readout"], (F.col("id") % 997).cast("string")
    )
    numeric_cols = dict.fromkeys(["log_dose", "time_h", "value"], F.sqrt("id"))
    df = (
        spark.range(60_000)
        .withColumns(uniform_cols | numeric_cols | {"perturbation": skewed_key})
        .withColumnRenamed("id", "row_id")
    )
    vocabulary = Vocabulary.from_rows(df)
    settings(LARGE_TABLE_CONF)
    assert re.search(
        r"skew=true\) \[\w*perturbation", final_plan(vocabulary.encode(df))
    )


def test_baselines_and_metrics_share_one_holdout_scan(spark, data_dir):
    plan = final_plan(scoring.baseline_leaderboard(spark, data_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bvalue#", plan)) == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_scan_prunes_unused_columns(spark, data_dir):
    assert "ReadSchema: struct<perturbation:string>" in final_plan(
        splitting.sample_perturbations(spark, data_dir)
    )


def test_store_read_does_not_shuffle(spark, data_dir, tmp_path):
    store = ShardStore(spark, str(tmp_path))
    store.write(
        responses(spark, data_dir).where("dataset = 'atlas_p2'"),
        "v1",
        labelled_pairs(spark, data_dir),
    )
    assert "ShuffleQueryStage" not in final_plan(store.read(splits=["val"]))


def test_write_scans_input_once_when_split_table_is_too_large_to_broadcast(
    spark, tmp_path, monkeypatch, reports
):
    monkeypatch.setattr(placement, "BROADCAST_PAIR_BYTES", 0)
    split = F.get(
        F.lit(["train"] * 5 + ["val", "test"]), (F.col("row_id") % 9).cast("int")
    )
    df = make_store_rows(spark).withColumn("split", split)
    n_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_scanned.add(len(batch))
            yield batch

    store = ShardStore(spark, str(tmp_path), shard_rows=40)
    unlabelled_df = df.drop("split")
    store.write(
        unlabelled_df.mapInArrow(count_rows, unlabelled_df.schema),
        "v1",
        df.select(*PAIR_KEYS, "split").distinct(),
    )
    expected = labelled(df)
    assert n_scanned.value == 700 and to_sorted_tuples(store.read()) == expected
    assert reports("Shard store rows") == [
        {"stored": len(expected), "dropped_without_label": 700 - len(expected)}
    ]


def test_single_large_raw_file_is_flattened_in_parallel(spark, learnable_dir, tmp_path):
    for name in ("signatures", "panel_genes"):
        df = spark.read.parquet(f"{learnable_dir}/{name}.parquet").withColumn(
            "source_file", F.lit("one/file")
        )
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    flattened_df = ingest.flatten_signatures(spark, str(tmp_path))
    assert len(flattened_df.inputFiles()) == spark.sparkContext.defaultParallelism


def test_encoding_scans_labelled_rows_only_twice(spark, data_dir, monkeypatch):
    df = labelled_rows(spark, data_dir)
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        encoding, "labelled_rows", lambda *_: df.mapInArrow(count_rows, df.schema)
    )
    encoding.encode_responses(spark, data_dir).collect()
    assert n_read.value == 2 * df.count()


def test_read_does_not_compute_unused_shard_ids(spark, tmp_path):
    store = ShardStore(spark, str(tmp_path))
    df = make_store_rows(spark)
    store.write(df, "v1")
    values_df = store.read(columns=["shard_id", "shard_row", "value"]).select("value")
    for plan in map(final_plan, (store.read(), values_df)):
        assert "Join" not in plan and "substring_index" not in plan
    assert to_sorted_tuples(store.read()) == labelled(df)


def test_sparse_ids_are_assigned_to_shards_without_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = spark.range(20_000).withColumns(
        {"row_id": F.col("id") * 20_000, "file": F.col("id") % 2}
    )
    sharded_df = ShardBoundaries(df, 900, ["file"]).rows()
    assert "ShuffleQueryStage" not in final_plan(sharded_df) and sharded_df.columns == [
        *df.columns,
        "cut",
    ]
    assert to_sorted_tuples(sharded_df, "id", "cut") == [
        (i, i // 2 // 900) for i in range(20_000)
    ]


def test_compaction_reads_undersized_shards_once(spark, tmp_path, monkeypatch):
    store = ShardStore(spark, str(tmp_path), shard_rows=20)
    n_read = spark.sparkContext.accumulator(0)
    df = make_store_rows(spark).where("dataset = 'second'")
    for increment in ("early", "late"):
        store.append(df, increment, "v1")

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    def open_with_row_counter(*args, original=StoreFiles.open):
        opened = original(*args)
        return opened._replace(
            rows=opened.rows.mapInArrow(count_rows, opened.rows.schema)
        )

    with monkeypatch.context() as patch:
        patch.setattr(StoreFiles, "open", open_with_row_counter)
        store.compact()
    expected = labelled(df.union(df))
    assert n_read.value == len(expected) and to_sorted_tuples(store.read()) == expected


def test_each_build_step_computes_its_own_pairs_once(spark, tmp_path, monkeypatch):
    df = make_store_rows(spark).drop("split")
    n_scanned = spark.sparkContext.accumulator(0)
    joined_datasets = []
    pairs_df = df.select(*PAIR_KEYS, F.lit("train").alias("split")).distinct()

    def count_rows(batches):
        for batch in batches:
            n_scanned.add(len(batch))
            yield batch

    def spy_label_rows(rows, pairs, keep_unlabelled):
        joined_datasets.append({row.dataset for row in pairs.collect()})
        return label_rows(rows, pairs, keep_unlabelled)

    monkeypatch.setattr(placement, "label_rows", spy_label_rows)
    store = ShardStore(spark, str(tmp_path))
    store.build(
        df, "v1", pairs_df.mapInArrow(count_rows, pairs_df.schema), datasets_per_step=1
    )
    # One scan per step, plus one to find the datasets that have not been written yet.
    assert n_scanned.value == 3 * pairs_df.count()
    assert joined_datasets == [{"first"}, {"second"}] and store.read().count() == 700


def test_large_split_table_join_avoids_sort_and_handles_skew(
    spark, settings, monkeypatch
):
    settings(LARGE_TABLE_CONF)
    monkeypatch.setattr(placement, "BROADCAST_PAIR_BYTES", 0)
    monkeypatch.setattr(placement, "materialize", lambda df: df)
    pair_cols = dict.fromkeys(PAIR_KEYS, F.col("id").cast("string"))
    pairs_df = spark.range(1000).withColumns(pair_cols | {"split": F.lit("train")})
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    skewed_df = (
        spark.range(60_000)
        .select(skewed_key, "id")
        .toDF("id", "row_id")
        .withColumns(pair_cols)
    )
    plan = final_plan(placement.with_splits(skewed_df, pairs_df, PAIR_KEYS))
    assert "Sort" not in plan and "skew=true" in plan


def test_write_partition_count_scales_with_input_size(spark, settings, monkeypatch):
    settings({"spark.sql.shuffle.partitions": "2"})
    monkeypatch.setattr(placement, "ROWS_PER_TASK", 50)
    df = make_store_rows(spark).withColumns(
        {"dataset": F.lit("one"), "source_file": F.lit(""), "split": F.lit("train")}
    )
    placed_df = placement.plan_shard_placement(
        df, ["dataset"], F.col("dataset"), shard_rows=10
    ).rows
    partition_sizes = [
        n
        for _, n in placed_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 700 and max(partition_sizes) <= 60


def test_run_id_and_index_are_parsed_from_shard_path_without_regex(spark):
    run_id = "λ.c7.x-0a1b/shards=2c3d/part-00003-4e5f."
    paths_df = spark.range(0, 1500, 7).select(
        F.format_string(f"{run_id}c%03d.zstd.parquet", "id").alias("shard")
    )
    parsed_df = paths_df.select(
        placement.extract_run_id("shard").alias("run"),
        placement.extract_index_in_run("shard").alias("place"),
    )
    assert "regexp" not in final_plan(parsed_df)
    assert to_sorted_tuples(parsed_df) == [
        (run_id, index) for index in range(0, 1500, 7)
    ]


def test_catalog_is_built_without_grouping_every_row_by_path(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []

    def spy_describe_shards(df, *args, original=store_files.describe_shards):
        captured_dfs.append(df)
        return original(df, *args)

    monkeypatch.setattr(store_files, "describe_shards", spy_describe_shards)
    store = ShardStore(spark, str(tmp_path), shard_rows=40)
    store.write(make_store_rows(spark), "v1")
    assert captured_dfs[0].count() == 600
    assert to_sorted_tuples(
        captured_dfs[0].where("shard IS NOT NULL"), "shard"
    ) == to_sorted_tuples(store.catalog(), "shard")
