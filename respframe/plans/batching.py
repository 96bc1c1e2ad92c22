"""Jobs that batch training rows and assign shards to data loader workers."""

from pyspark.sql import DataFrame, SparkSession

from respframe.operators import batches, shards
from respframe.operators.joins import join_lookup
from respframe.operators.vocabulary import Vocabulary
from respframe.plans.inputs import (
    labelled_counts,
    labelled_rows,
    filter_splits,
    responses,
)
from respframe.plans.storage import create_scratch_store
from respframe.schema import FOLDER_KEYS
from respframe.session import materialize
from respframe.sources.store import POSITION_COLUMNS
from respframe.sources.store_batches import store_batches

BATCH_ROWS = 5_000
BUFFERED_BATCH_ROWS = 16_384
EPOCHS = (1, 2)
NODES, WORKERS_PER_NODE = 16, 6


def sequential_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to consecutive batches in storage order."""
    train_df = _training_rows(spark, data_dir).select("row_id", *FOLDER_KEYS)
    return batches.sequential_batches(train_df, BATCH_ROWS).drop(*FOLDER_KEYS)


def shuffled_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to batches, reshuffling deterministically for each epoch."""
    shuffled = batches.shuffled_batches(
        _training_rows(spark, data_dir).select("row_id"), BATCH_ROWS, EPOCHS
    )
    return shuffled.select("epoch", "row_id", "batch_no", "slot")


def buffered_shuffle_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training rows to batches, emulating a data loader that reads shuffled shards into a bounded buffer."""
    return batches.buffered_batches(
        _training_rows(spark, data_dir), BUFFERED_BATCH_ROWS
    )


def batches_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled responses to a store, then build each worker's batches per epoch using only that store."""
    batched = store_batches(
        create_scratch_store(spark, data_dir),
        BUFFERED_BATCH_ROWS,
        None,
        EPOCHS,
        NODES,
        WORKERS_PER_NODE,
    )
    row_cols = [*FOLDER_KEYS, *POSITION_COLUMNS, "perturbation", "readout", "value"]
    return batched.select(
        "epoch", *row_cols, "shard_rank", "node", "worker", "batch_no", "slot"
    )


def assign_shards_to_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training shards round-robin to a cluster's data loader workers, reshuffling for each epoch."""
    shard_key = [*FOLDER_KEYS, "shard_id"]
    shards_df = shards.assign_shard_ids(
        shards.shard_sizes(labelled_counts(spark, data_dir, "source_file"))
    )
    ranked = batches.rank_shards(filter_splits(shards_df, "train"), shard_key, EPOCHS)
    return batches.assign_shards_round_robin(
        ranked.select("epoch", *shard_key, "n_rows", "shard_rank"),
        NODES,
        WORKERS_PER_NODE,
    )


def ragged_batch_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each batch's perturbation codes into a flat array with offsets, the input format of embedding-bag layers."""
    df = responses(spark, data_dir).select("row_id", "perturbation")
    perturbations = materialize(df.select("perturbation").distinct())
    code_lookup = materialize(
        Vocabulary.from_rows(perturbations).perturbation_codes(perturbations)
    )
    batched = batches.sequential_batches(df, BATCH_ROWS, leading=())
    return batches.pack_ragged(
        join_lookup(batched, code_lookup, "perturbation"), "perturbation_codes"
    )


def _training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_splits(labelled_rows(spark, data_dir), "train")
