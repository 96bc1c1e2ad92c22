"""Jobs that replay a table through a streaming job, one delivery at a time, and return the final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.models.network.scoring import Scorer
from respframe.plans.inputs import (
    labelled_pairs,
    labelled_source_hash,
    load_saved_network,
)
from respframe.plans.storage import compute_catalog_checksums, compute_checksums
from respframe.session import materialize, scratch_folder
from respframe.sources.signatures import read_long_files
from respframe.sources.store import ShardStore
from respframe.sources.tables import read_table
from respframe.streaming import jobs, windows
from respframe.streaming.backfill import DELIVERIES, backfill


def stream_flatten_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten a stream of fold-change matrices and summarise the output per dataset, context and readout."""
    genes_df = read_table(spark, data_dir, "panel_genes")
    out_dir = scratch_folder(spark, "long")
    backfill(
        spark,
        data_dir,
        "signatures",
        partial(jobs.flatten_arrivals, panel_genes=genes_df, out_dir=out_dir),
    )
    n_samples = F.count_distinct("sample_id").alias("n_samples")
    return compute_checksums(
        read_long_files(spark, out_dir), ["dataset", "context", "readout"], n_samples
    )


def stream_shard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label streaming responses, append them to a store and compact it, then reconcile its shards and catalogs."""
    store = ShardStore(spark, scratch_folder(spark, "store"))
    pairs_df = materialize(labelled_pairs(spark, data_dir))
    source_hash = labelled_source_hash(spark, data_dir)
    job = partial(
        jobs.store_arrivals,
        pairs=pairs_df,
        store=store,
        source_hash=source_hash,
        compact_every=DELIVERIES,
    )
    backfill(spark, data_dir, "responses", job)
    return compute_catalog_checksums(store)


def stream_score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming responses with a saved network; out-of-vocabulary rows get a status but no prediction."""
    scorer = Scorer([load_saved_network(spark, data_dir)])
    out_dir = scratch_folder(spark, "scores")
    backfill(
        spark,
        data_dir,
        "responses",
        partial(jobs.score_arrivals, scorer=scorer, out_dir=out_dir),
    )
    return (
        spark.read.schema(jobs.SCORED_SCHEMA)
        .parquet(out_dir)
        .select("row_id", "status", "prediction")
    )


def stream_context_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a saved network's running RMSE per context over streaming responses, and return the final metrics."""
    scorer = Scorer([load_saved_network(spark, data_dir)])
    out_dir = scratch_folder(spark, "errors")
    backfill(
        spark,
        data_dir,
        "responses",
        partial(jobs.track_errors, scorer=scorer, out_dir=out_dir),
    )
    return jobs.read_published_errors(spark, out_dir)


def stream_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming events by type in daily event-time windows; late or untimestamped ones get a null window."""
    out_dir = scratch_folder(spark, "windows")
    job = partial(windows.track_windows, out_dir=out_dir, time="ts", key="event_type")
    backfill(spark, data_dir, "events", job, time="ts")
    return windows.read_window_totals(spark, out_dir).withColumnRenamed(
        "key", "event_type"
    )
