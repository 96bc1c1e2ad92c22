"""Streaming jobs that process all available files and then stop. Rerun a job to pick up new files.

Progress is tracked in the `checkpoint` directory and all writes are idempotent per micro-batch, so a job can be
interrupted at any time without losing or duplicating rows. Late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.functions.numbers import is_finite
from respframe.models.metrics import error_aggregates
from respframe.models.network.scoring import Scorer
from respframe.reporting import log_metrics
from respframe.session import scratch_scope, create_local_dataframe
from respframe.sources.signatures import flatten
from respframe.sources.store import ShardStore
from respframe.sources.tables import SCHEMAS

SCORED_SCHEMA = (
    "row_id long, context string, value double, status string, prediction double"
)
_ERRORS_SCHEMA = "context string, n_rows long, sum_sq double, rmse double"
# Published snapshots rotate through this many directories, giving readers that many micro-batches before an overwrite.
_PUBLICATION_SLOTS = 8


def read_input_stream(
    spark: SparkSession, inbox: str, table: str, files_per_increment: int | None = None
) -> DataFrame:
    """Stream Parquet files from `inbox` and its subdirectories, using the declared schema of the input `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if files_per_increment is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_increment)
    return reader.parquet(inbox)


def process_available_batches(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Call `batch_handler` with each available micro-batch and its id, cleaning up intermediate tables after each."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(rows.sparkSession):
            batch_handler(rows, batch_id)

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def flatten_arrivals(
    signatures: DataFrame, checkpoint: str, panel_genes: DataFrame, out_dir: str
) -> None:
    """Append incoming fold-change matrices to a Parquet table in long format, logging drop counts per micro-batch."""

    def append_batch(matrices_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        write_increment(
            flatten(matrices_df, panel_genes, observation).drop("folder"),
            batch_id,
            out_dir,
        )
        log_metrics("Flattened rows", observation.get)

    files.make_folder(signatures.sparkSession, out_dir)
    process_available_batches(signatures, append_batch, checkpoint)


def store_arrivals(
    responses: DataFrame,
    checkpoint: str,
    pairs: DataFrame,
    store: ShardStore,
    source_hash: str,
    compact_every: int = 50,
) -> None:
    """Label incoming rows using the split table `pairs` and append them to the store.

    The source files of a micro-batch are sharded together, so it adds at most one partial shard per folder and split.
    Partial shards and their catalogs are compacted every `compact_every` micro-batches; 0 disables compaction.
    """

    def append_batch(rows: DataFrame, batch_id: int) -> None:
        store.append(
            rows.drop("source_file"),
            _stream_id(rows),
            source_hash,
            pairs,
            sequence=batch_id,
        )
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact()

    process_available_batches(responses, append_batch, checkpoint)


def score_arrivals(
    responses: DataFrame, checkpoint: str, scorer: Scorer, out_dir: str
) -> None:
    """Append incoming rows with a `prediction` and a `status`: 'scored', or 'unknown_<kind>' for an unknown symbol."""

    def append_batch(rows: DataFrame, batch_id: int) -> None:
        scored_df = scorer.with_prediction(
            scorer.networks[0].vocabulary.with_unknown_kind(rows)
        )
        status = F.coalesce(
            F.concat(F.lit("unknown_"), "unknown_kind"), F.lit("scored")
        )
        result_df = scored_df.select(
            "row_id", "context", "value", status.alias("status"), "prediction"
        )
        write_increment(result_df, batch_id, out_dir)

    files.make_folder(responses.sparkSession, out_dir)
    process_available_batches(responses, append_batch, checkpoint)


def track_errors(
    responses: DataFrame, checkpoint: str, scorer: Scorer, out_dir: str
) -> None:
    """Track a network's cumulative error metrics per context and publish a snapshot after each micro-batch.

    Each micro-batch's counts and sums are added to the previous snapshot, which is the job's only state.
    """

    def publish_metrics(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        scored_df = scorer.with_prediction(rows.where(is_finite("value"))).where(
            F.col("prediction").isNotNull()
        )
        totals_df = scored_df.groupBy("context").agg(*error_aggregates())
        if batch_id:
            totals_df = totals_df.union(
                _read_published_batch(spark, out_dir, batch_id - 1)
            )
        n_rows, sum_sq = F.sum("n_rows"), F.sum("sum_sq")
        metrics_df = totals_df.groupBy("context").agg(
            n_rows, sum_sq, F.sqrt(sum_sq / n_rows), F.lit(batch_id)
        )
        files.replace_table(
            metrics_df.toDF(*totals_df.columns, "as_of"), _slot_path(out_dir, batch_id)
        )
        files.write_json(spark, f"{out_dir}/_latest.json", {"as_of": batch_id})

    process_available_batches(responses, publish_metrics, checkpoint)


def read_published_errors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the latest complete snapshot published by `track_errors`. Safe to call while that job is running."""
    if not files.exists(spark, f"{out_dir}/_latest.json"):
        return create_local_dataframe(spark, [], _ERRORS_SCHEMA)
    return _read_published_batch(
        spark, out_dir, files.read_json(spark, f"{out_dir}/_latest.json")["as_of"]
    )


def _slot_path(out_dir: str, batch_id: int) -> str:
    return f"{out_dir}/slot={batch_id % _PUBLICATION_SLOTS}"


def _read_published_batch(
    spark: SparkSession, out_dir: str, batch_id: int
) -> DataFrame:
    return spark.read.schema(_ERRORS_SCHEMA).parquet(
        files.escape_glob(_slot_path(out_dir, batch_id))
    )


def _stream_id(rows: DataFrame) -> str:
    """Return the streaming query id, which is stable across restarts and distinguishes streams that share a sink."""
    return rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def write_increment(rows: DataFrame, batch_id: int, out_dir: str) -> None:
    """Append a micro-batch to a Parquet table idempotently: a replay overwrites the earlier attempt."""
    # A partitioned write would make each task buffer and sort all of its rows, even for a single partition.
    files.replace_table(
        rows, f"{out_dir}/increment={_stream_id(rows)[:8]}-{batch_id:06d}"
    )
