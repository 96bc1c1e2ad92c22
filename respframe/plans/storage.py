"""Jobs that build, update, describe and read shard stores."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.functions.numbers import finite_abs_sum
from respframe.operators import shards
from respframe.operators.joins import union_all
from respframe.operators.slicing import RowIndex
from respframe.plans.inputs import (
    labelled_counts,
    labelled_pairs,
    labelled_rows,
    labelled_source_hash,
    responses,
)
from respframe.schema import FOLDER_KEYS, PAIR_KEYS, POSITION_COLUMNS, RESPONSE_COLUMNS
from respframe.session import materialize, run_concurrently, scratch_folder
from respframe.sources.preparation import prepare_store
from respframe.sources.store import ShardStore

FOLDER_SPLIT_KEYS = [*FOLDER_KEYS, "split"]
REQUESTED_CONTEXTS = ("NRV", "LINE_01", "LINE_0104")
REQUESTED_COMPOUND = "lunupotecan"
REQUESTED_READOUT = "XUXEQ19"
REDELIVERED_DATASET = "atlas_p2"
TRAINING_BATCH_ROWS = 16_384


def compute_checksums(
    df: DataFrame, keys: Sequence[str] = FOLDER_SPLIT_KEYS, *extra_aggs: Column
) -> DataFrame:
    """Compute the row count and sum of absolute finite values per group, to reconcile a store with its source."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *extra_aggs,
        finite_abs_sum("value").alias("abs_sum"),
    )


def compute_catalog_checksums(store: ShardStore) -> DataFrame:
    """Compute a store's checksums per folder and split, along with the catalog's row count as `catalog_rows`."""
    catalog_df = store.catalog()
    catalog_counts_df = catalog_df.groupBy(FOLDER_SPLIT_KEYS).agg(
        F.sum("n_rows").alias("catalog_rows")
    )
    summary_df = compute_checksums(store.read_folders(catalog_df)).join(
        catalog_counts_df, FOLDER_SPLIT_KEYS
    )
    return summary_df.select(*FOLDER_SPLIT_KEYS, "n_rows", "catalog_rows", "abs_sum")


def write_shard_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled responses and summarise the written data per folder and split."""
    store = create_scratch_store(spark, data_dir)
    catalog_df = store.catalog()
    summary_df = compute_checksums(store.read_folders(catalog_df)).join(
        _count_catalog_entries(catalog_df), FOLDER_SPLIT_KEYS
    )
    return summary_df.select(
        *FOLDER_SPLIT_KEYS,
        "n_rows",
        "n_components",
        "n_readouts",
        "abs_sum",
        "n_shards",
    )


def signatures_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten, split and store the fold-change matrices, and return checksums for each stored pair."""
    store = prepare_store(spark, data_dir, scratch_folder(spark, "prepared"))
    return compute_checksums(store.read(), [*PAIR_KEYS, "split"])


def replace_store_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first delivery, then load the later deliveries, fully overwriting each affected folder."""
    store = ShardStore(spark, scratch_folder(spark, "store"))
    source_hash = labelled_source_hash(spark, data_dir)
    responses_df = responses(spark, data_dir)
    pairs_df = labelled_pairs(spark, data_dir)
    store.write(
        responses_df.where(F.col("delivery") == 1), source_hash, pairs_df, load_no=1
    )
    store.write(
        responses_df.where(F.col("delivery") != 1), source_hash, pairs_df, load_no=2
    )

    catalog_df = store.catalog()
    manifests_df = (
        catalog_df.select(*FOLDER_KEYS, "folder")
        .distinct()
        .join(store.manifests(), "folder")
    )
    summary_df = compute_checksums(store.read_folders(catalog_df)).join(
        manifests_df, list(FOLDER_KEYS)
    )
    return summary_df.select(
        *FOLDER_SPLIT_KEYS, F.col("load_no").alias("written_in"), "n_rows", "abs_sum"
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the first and later deliveries, compact the small shards, and compare shard counts before and after."""
    store = ShardStore(spark, scratch_folder(spark, "store"))
    source_hash = labelled_source_hash(spark, data_dir)
    responses_df = responses(spark, data_dir)
    pairs_df = materialize(labelled_pairs(spark, data_dir))
    store.append(
        responses_df.where(F.col("delivery") == 1), "first", source_hash, pairs_df
    )
    store.append(
        responses_df.where(F.col("delivery") != 1), "later", source_hash, pairs_df
    )
    before_df = materialize(
        store.catalog()
        .groupBy(FOLDER_SPLIT_KEYS)
        .agg(F.count("*").alias("shards_before"))
    )

    ShardStore.open(spark, store.root).compact()
    catalog_df = materialize(store.catalog())
    after_df = catalog_df.groupBy(FOLDER_SPLIT_KEYS).agg(
        F.count("*").alias("shards_after"), F.sum("n_rows").alias("catalog_rows")
    )
    counts_df = before_df.join(after_df, FOLDER_SPLIT_KEYS).join(
        _count_catalog_entries(catalog_df), FOLDER_SPLIT_KEYS
    )
    return counts_df.join(
        compute_checksums(store.read_folders(catalog_df)), FOLDER_SPLIT_KEYS
    ).drop("n_readouts", "n_shards")


def update_live_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load late rows with four concurrent writers: a retry of an interrupted overwrite, two appends and a compaction.

    Return the row count visible at the interruption and the final shard and catalog totals, per folder and split.
    """
    store = ShardStore(spark, scratch_folder(spark, "store"))
    source_hash = labelled_source_hash(spark, data_dir)
    responses_df = responses(spark, data_dir)
    pairs_df = materialize(labelled_pairs(spark, data_dir))
    store.write(responses_df.where(F.col("delivery") == 1), source_hash, pairs_df)

    late_df = responses_df.where(F.col("delivery") != 1)
    is_redelivered = F.col("dataset") == REDELIVERED_DATASET
    store.write_shards(late_df.where(is_redelivered), pairs_df)
    snapshot_df = materialize(
        store.read().groupBy(FOLDER_SPLIT_KEYS).agg(F.count("*").alias("rows_at_stop"))
    )

    def append_late_rows(parity: int, writer: ShardStore) -> None:
        batch_df = late_df.where(~is_redelivered & (F.pmod("row_id", 2) == parity))
        writer.append(batch_df, f"late-{parity}", source_hash, pairs_df)

    def retry_overwrite(writer: ShardStore) -> None:
        writer.write(late_df.where(is_redelivered), source_hash, pairs_df, load_no=2)

    jobs = [
        retry_overwrite,
        partial(append_late_rows, 0),
        partial(append_late_rows, 1),
        ShardStore.compact,
    ]
    run_concurrently(
        spark,
        lambda job: job(ShardStore.open(spark, store.root)),
        jobs,
        at_once=len(jobs),
    )
    summary_df = (
        compute_catalog_checksums(store)
        .join(snapshot_df, FOLDER_SPLIT_KEYS, "full")
        .fillna(0)
    )
    return summary_df.select(
        *FOLDER_SPLIT_KEYS, "rows_at_stop", "n_rows", "catalog_rows", "abs_sum"
    )


def fetch_stored_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled responses, then query by compound, readout and both, using the catalog to prune shards."""
    store = create_scratch_store(spark, data_dir)
    requests = {
        "perturbation": (REQUESTED_COMPOUND, None),
        "readout": (None, REQUESTED_READOUT),
        "both": (REQUESTED_COMPOUND, REQUESTED_READOUT),
    }

    def fetch_rows(request_name: str) -> DataFrame:
        matched_df, n_shards_opened = store.fetch(*requests[request_name])
        columns = dict.fromkeys(
            [*FOLDER_KEYS, *POSITION_COLUMNS, "split", *RESPONSE_COLUMNS]
        )
        shards_opened_col = F.lit(n_shards_opened).cast("long").alias("shards_opened")
        return matched_df.select(
            F.lit(request_name).alias("request"), *columns, shards_opened_col
        )

    return union_all(
        run_concurrently(spark, fetch_rows, requests, at_once=len(requests))
    )


def load_contexts_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled responses, then read selected columns for contexts matched by exact name or substring."""
    store = create_scratch_store(spark, data_dir, ["row_id", *RESPONSE_COLUMNS])
    return store.read(
        REQUESTED_CONTEXTS,
        columns=["row_id", "context", "perturbation", "readout", "value"],
    )


def shard_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition each source file's labelled rows into numbered single-split shards; write and return their catalog."""
    return materialize(
        shards.plan_catalog(labelled_rows(spark, data_dir)),
        scratch_folder(spark, "catalog"),
    )


def store_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, folder, shard and training batch counts per split from the shard sizes."""
    shard_sizes_df = shards.shard_sizes(labelled_counts(spark, data_dir, "source_file"))
    return shards.size_summary(shard_sizes_df, TRAINING_BATCH_ROWS)


def slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the responses by global row index, from one third to one half of the row count."""
    index = RowIndex(
        responses(spark, data_dir).select("row_id", *PAIR_KEYS, "readout", "value")
    )
    return index[len(index) // 3 : len(index) // 2]


def slice_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled responses and return rows `[n_rows // 6, n_rows // 3)`, reading only overlapping shards."""
    store = create_scratch_store(spark, data_dir, ["row_id", *RESPONSE_COLUMNS])
    n_rows = store.catalog().agg(F.sum("n_rows")).first()[0] or 0
    return store.slice(slice(n_rows // 6, n_rows // 3))


def create_scratch_store(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = RESPONSE_COLUMNS
) -> ShardStore:
    """Create a store of the labelled responses in a new scratch folder."""
    store = ShardStore(spark, scratch_folder(spark, "store"))
    source_hash = labelled_source_hash(spark, data_dir)
    store.write(
        responses(spark, data_dir),
        source_hash,
        labelled_pairs(spark, data_dir),
        columns,
    )
    return store


def _count_catalog_entries(catalog_df: DataFrame) -> DataFrame:
    """Count the distinct components, readouts and shards in the catalog per folder and split."""
    array_cols = {
        "n_components": F.col("perturbations"),
        "n_readouts": F.col("readouts"),
        "n_shards": F.array("shard"),
    }
    long_df = catalog_df.unpivot(
        FOLDER_SPLIT_KEYS,
        [col.alias(name) for name, col in array_cols.items()],
        "counted",
        "items",
    )
    distinct_df = long_df.select(
        *FOLDER_SPLIT_KEYS, "counted", F.explode("items")
    ).distinct()
    return distinct_df.groupBy(FOLDER_SPLIT_KEYS).agg(
        *[F.count_if(F.col("counted") == name).alias(name) for name in array_cols]
    )
