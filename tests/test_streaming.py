import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from respframe import ShardStore
from respframe.models.network import weights
from respframe.operators.labels import label_rows
from respframe.plans import streams, streams_sql
from respframe.plans.inputs import labelled_pairs, responses
from respframe.schema import PAIR_KEYS, RESPONSE_COLUMNS
from respframe.streaming import jobs
from respframe.streaming.backfill import backfill
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples
from tests.stores import make_store_rows


@pytest.fixture
def inbox(spark, data_dir, tmp_path):
    """Return an input directory containing three Parquet files of responses."""
    responses(spark, data_dir).where("dataset = 'atlas_p2'").repartition(
        3
    ).write.parquet(str(tmp_path / "inbox"))
    return str(tmp_path / "inbox")


@pytest.mark.parametrize("has_committed", [False, True])
def test_ingestion_is_exactly_once_despite_crash_before_or_after_commit(
    spark, data_dir, inbox, tmp_path, monkeypatch, has_committed
):
    store = ShardStore(spark, str(tmp_path / "store"))
    pairs_df = labelled_pairs(spark, data_dir)

    def ingest():
        stream_df = jobs.read_input_stream(spark, inbox, "responses", 1)
        jobs.store_arrivals(
            stream_df, str(tmp_path / "progress"), pairs_df, store, "v1"
        )

    def crash(*args, original_commit=ShardStore._commit):
        if has_committed:
            original_commit(*args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(ShardStore, "_commit", crash)
        ingest()
    ingest()
    assert (
        store.read().count()
        == label_rows(spark.read.parquet(inbox), pairs_df).count()
        > 0
    )


def test_streaming_rmse_matches_sql_when_network_is_too_large_to_broadcast(
    spark, data_dir, duck, monkeypatch
):
    monkeypatch.setattr(weights, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        streams.stream_context_rmse(spark, data_dir).toArrow(),
        run_sql(duck, streams_sql.CONTEXT_ERRORS),
    )


def test_flattening_reports_row_counts_per_micro_batch(spark, data_dir, reports):
    n_written = (
        streams.stream_flatten_signatures(spark, data_dir)
        .groupBy()
        .sum("n_rows")
        .first()[0]
    )
    batch_counts = reports("Flattened rows")
    assert (
        len(batch_counts) == 3
        and sum(counts["kept"] for counts in batch_counts) == n_written
    )
    assert sum(counts["dropped"] for counts in batch_counts) > 0


def test_backfill_avoids_sorting_and_skips_empty_batches(spark, tmp_path, monkeypatch):
    timestamp_expr = "make_timestamp_ntz(2020, 1, if(id < 40, 1, 30), 0, 0, 0) AS ts"
    events_df = spark.range(100).selectExpr(
        "id AS event_id", timestamp_expr, "'view' AS event_type", "1D AS value"
    )
    events_df.write.parquet(str(tmp_path / "events.parquet"))
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("a partitioned write sorts its rows"),
    )
    batches = []

    def collect_batches(stream_df, checkpoint):
        jobs.process_available_batches(
            stream_df,
            lambda batch_df, _: batches.append(
                [key for (key,) in to_sorted_tuples(batch_df, "event_id")]
            ),
            checkpoint,
        )

    backfill(spark, str(tmp_path), "events", collect_batches, time="ts")
    assert batches == [list(range(40)), list(range(40, 100))]


def test_write_increment_avoids_sorting_and_overwrites_on_replay(
    spark, tmp_path, monkeypatch
):
    def assert_unpartitioned(writer, *columns):
        assert not columns, "a partitioned write sorts its rows"
        return writer

    monkeypatch.setattr(DataFrameWriter, "partitionBy", assert_unpartitioned)
    monkeypatch.setattr(jobs, "_stream_id", lambda batch_df: "stream")
    for batch_id, n_partitions in ((0, 2), (1, 3), (1, 2)):
        jobs.write_increment(
            spark.range(10 * batch_id, 10 * batch_id + 10, 1, n_partitions),
            batch_id,
            str(tmp_path),
        )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path))) == [
        (key, f"stream-{key // 10:06d}") for key in range(20)
    ]


def test_micro_batch_with_many_source_files_writes_one_partial_shard_per_folder_and_split(
    spark, tmp_path
):
    df = (
        make_store_rows(spark)
        .where("row_id < 400")
        .withColumn("source_file", (F.col("row_id") % 20).cast("string"))
    )
    df.drop("split").write.parquet(str(tmp_path / "inbox"))
    pairs_df = df.select(*PAIR_KEYS).distinct().withColumn("split", F.lit("train"))
    store = ShardStore(spark, str(tmp_path / "store"), shard_rows=150)
    input_dir = str(tmp_path / "inbox")
    jobs.store_arrivals(
        jobs.read_input_stream(spark, input_dir, "responses"),
        str(tmp_path / "progress"),
        pairs_df,
        store,
        "v1",
    )
    assert to_sorted_tuples(store.catalog(), "shard_id", "n_rows") == [
        (0, 150),
        (1, 150),
        (2, 100),
    ]
    assert to_sorted_tuples(store.read(), *RESPONSE_COLUMNS) == to_sorted_tuples(
        df, *RESPONSE_COLUMNS
    )
