"""Compute each data loader worker's training batches directly from a shard store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.operators import batches
from respframe.operators.labels import Terms
from respframe.operators.ordering import with_position_by_id
from respframe.schema import DEFAULT_SEED, POSITION_COLUMNS, RESPONSE_COLUMNS
from respframe.session import materialize
from respframe.sources.store import SHARD_COLUMNS, ShardStore

_SHARD_KEYS = ["folder", "shard_id"]


def store_batches(
    store: ShardStore,
    batch_size: int | None,
    sources: Terms | None = None,
    epochs: Sequence[int] = (1,),
    nodes: int = 1,
    workers_per_node: int = 1,
    shuffle: bool = True,
    seed: int = DEFAULT_SEED,
    buffer_rows: int = batches.BUFFER_ROWS,
) -> DataFrame:
    """Return one row per epoch and training row in the store's `sources` (default: all folders).

    In each epoch, training shards are assigned round-robin by `shard_rank` to a `node` and `worker`. Each worker passes
    its shards through its own `batches.ShuffleBuffer`, which assigns `batch_no` and `slot`. If `shuffle` is False,
    shards and rows keep their stored order. The result is deterministic across clusters.
    """
    buffer = batches.ShuffleBuffer(batch_size, buffer_rows, seed if shuffle else None)
    catalog = materialize(store.catalog(sources).select(*SHARD_COLUMNS, "folder_no"))
    train_df = store.read_folders(
        catalog, ["train"], ["folder", *POSITION_COLUMNS, *RESPONSE_COLUMNS]
    ).drop("split")
    shards_df = catalog.where(F.col("split") == "train").select(
        *_SHARD_KEYS, "folder_no", "n_rows"
    )
    if shuffle:
        ranked_df = batches.rank_shards(shards_df, _SHARD_KEYS, epochs, seed)
    else:
        ranked_df = batches.explode_epochs(
            with_position_by_id(
                shards_df, "shard_rank", "shard_id", leading=["folder_no"]
            ),
            epochs,
        )
    assigned_df = batches.assign_shards_round_robin(
        ranked_df.drop("folder_no"), nodes, workers_per_node
    )
    return buffer.batches(
        train_df, assigned_df, _SHARD_KEYS, "shard_row", readers=["node", "worker"]
    ).drop("folder")
