"""Pipeline that converts raw fold-change matrices into a training-ready shard store.

out_dir/long           flatten:   long-format rows, partitioned by source file
out_dir/annotations    annotate:  distinct experimental conditions
out_dir/splits         split:     a leakage-safe split of the pairs
out_dir/store          store:     labelled rows as shards, with catalogs and manifests
"""

from pyspark.sql import SparkSession

from respframe import files
from respframe.operators.labels import distinct_sample_annotations
from respframe.operators.splits import write_split_table
from respframe.schema import DEFAULT_SEED
from respframe.session import repartition_small_scan
from respframe.sources.signatures import read_long_files, write_long_files
from respframe.sources.store import ShardStore
from respframe.sources.tables import read_table

STAGES = ("flatten", "annotate", "split", "store")


def prepare_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    start_at: str = "flatten",
    seed: int = DEFAULT_SEED,
) -> ShardStore:
    """Run the pipeline from `start_at`. Each stage reads only persisted upstream output, so any stage can be rerun."""
    if start_at not in STAGES:
        raise ValueError(f"unknown stage {start_at!r}; choose one of {STAGES}")
    stages = STAGES[STAGES.index(start_at) :]
    long_dir, annotations_dir, splits_dir, store_dir = (
        f"{out_dir}/{name}" for name in ("long", "annotations", "splits", "store")
    )

    if "flatten" in stages:
        signatures_df = repartition_small_scan(
            read_table(spark, data_dir, "signatures"), "sample_id"
        )
        write_long_files(
            signatures_df, read_table(spark, data_dir, "panel_genes"), long_dir
        )
    long_df = read_long_files(spark, long_dir)
    if "annotate" in stages:
        files.replace_table(distinct_sample_annotations(long_df), annotations_dir)
    if "split" in stages:
        write_split_table(
            spark.read.parquet(files.escape_glob(annotations_dir)), splits_dir, seed
        )
    store = ShardStore(spark, store_dir)
    store.write(
        long_df,
        files.fingerprint(spark, long_dir, splits_dir),
        pairs=spark.read.parquet(files.escape_glob(splits_dir)),
    )
    return store
