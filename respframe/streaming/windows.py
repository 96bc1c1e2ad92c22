"""Event-time window aggregation of out-of-order rows, backed by Spark's state store.

The watermark closes a window once event time is `lateness` past its end, and the window's state is then evicted, so
state stays bounded. Late rows do not update a closed window, but they are still counted: every row is also added to a
sentinel window that never closes, and the late totals are the sentinel's totals minus those of all other windows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.functions.numbers import finite_or
from respframe.streaming.jobs import process_available_batches, write_increment

_UPDATE_SCHEMA = "start long, key string, n_rows long, total double, as_of long"
# Sentinel timestamp in epoch microseconds, over ten thousand years after the year 9999, so no real event reaches it.
_MAX_TIME_SENTINEL = 1 << 60
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_epoch_micros(rows: DataFrame, time: str) -> Column:
    """Convert a time column to epoch microseconds. Naive timestamps are read as UTC, regardless of the session time zone."""
    if dict(rows.dtypes)[time] == "timestamp":
        return F.unix_micros(time)
    return (
        (F.col(time).cast("timestamp_ntz") - F.expr(_EPOCH)).cast("decimal(18, 6)")
        * 1_000_000
    ).cast("long")


def track_windows(
    rows: DataFrame,
    checkpoint: str,
    out_dir: str,
    time: str,
    key: str,
    width: str = "1 day",
    lateness: str = "1 hour",
) -> None:
    """Count incoming rows and sum their finite `value` per `key` and tumbling window of `time`.

    Each micro-batch writes only the windows it updated. Read the results with `read_window_totals`.
    """
    key_value_cols = [
        F.col(key).cast("string").alias("key"),
        finite_or("value", 0).cast("double").alias("value"),
    ]
    events_df = rows.select(
        F.timestamp_micros(to_epoch_micros(rows, time)).alias("time"), *key_value_cols
    ).dropna(subset="time")
    sentinel_df = rows.select(
        F.timestamp_micros(F.lit(_MAX_TIME_SENTINEL)), *key_value_cols
    )
    windows = (
        events_df.withWatermark("time", lateness)
        .union(sentinel_df)
        .groupBy(F.window("time", width), "key")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata_cols = {
            "start": F.unix_micros("window.start"),
            "as_of": F.lit(batch_id).cast("long"),
        }
        write_increment(
            batch_df.withColumns(metadata_cols).drop("window"), batch_id, out_dir
        )

    files.make_folder(rows.sparkSession, out_dir)
    process_available_batches(
        windows.agg(F.count("*").alias("n_rows"), F.sum("value").alias("total")),
        write_batch,
        checkpoint,
        "update",
    )


def read_window_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the latest `n_rows` and `total` for each `window_start` (in UTC) and `key`.

    Late rows and rows with a null event time are aggregated per key under a null `window_start`.
    """
    updates_df = spark.read.schema(_UPDATE_SCHEMA).parquet(files.escape_glob(out_dir))
    latest_df = updates_df.groupBy("start", "key").agg(
        *[F.max_by(name, "as_of").alias(name) for name in ("n_rows", "total")]
    )
    is_event_window = F.col("start") < _MAX_TIME_SENTINEL // 2
    late_aggs = [
        F.sum(F.when(is_event_window, -F.col(name)).otherwise(F.col(name))).alias(name)
        for name in ("n_rows", "total")
    ]
    late_df = latest_df.groupBy("key").agg(*late_aggs).where(F.col("n_rows") > 0)
    window_start = F.expr(
        f"{_EPOCH} + make_dt_interval(0, 0, 0, start * 0.000001) AS window_start"
    )
    return (
        latest_df.where(is_event_window)
        .select(window_start, "key", "n_rows", "total")
        .unionByName(late_df, allowMissingColumns=True)
    )
