"""Replay an existing table through a streaming job, so historical data follows the same code path as new files."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.functions.numbers import floor_div
from respframe.session import (
    hadoop_path,
    materialize,
    scratch_folder,
    repartition_small_scan,
)
from respframe.sources.tables import read_table
from respframe.streaming.jobs import read_input_stream
from respframe.streaming.windows import to_epoch_micros

DELIVERIES = 3


def backfill(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, str], None],
    n_deliveries: int = DELIVERIES,
    time: str | None = None,
) -> None:
    """Replay all rows of a table through `job(stream, checkpoint)` in `n_deliveries` batches of files.

    The job is restarted for each delivery and resumes from its checkpoint, as it would under a scheduler. If a `time`
    column is given, deliveries are ordered by it so that a watermark drops no rows as late.
    """
    scratch_dir = scratch_folder(spark, "backfill")
    df = read_table(spark, data_dir, table)
    key = df.columns[0]
    bucket = (
        F.pmod(F.xxhash64(key), F.lit(n_deliveries))
        if time is None
        else _assign_time_bucket(df, time, n_deliveries)
    )
    df = repartition_small_scan(df, key)

    file_system, inbox = hadoop_path(spark, f"{scratch_dir}/inbox")
    file_system.mkdirs(inbox)
    for delivery_no in range(n_deliveries):
        # Writing all deliveries at once would make each task buffer and sort all of its rows.
        has_rows = not materialize(
            df.where(bucket == delivery_no), f"{scratch_dir}/pending-{delivery_no}"
        ).isEmpty()
        _, staged_path = hadoop_path(spark, f"{scratch_dir}/pending-{delivery_no}")
        _, target_path = hadoop_path(
            spark, f"{scratch_dir}/inbox/delivery-{delivery_no}"
        )
        if has_rows and not file_system.rename(staged_path, target_path):
            raise OSError(f"could not deliver {staged_path}")
        job(
            read_input_stream(spark, f"{scratch_dir}/inbox", table),
            f"{scratch_dir}/checkpoint",
        )


def _assign_time_bucket(df: DataFrame, time: str, n_buckets: int) -> Column:
    """Assign each row to one of `n_buckets` equal-width time buckets. Null timestamps go in the first bucket."""
    epoch_micros = to_epoch_micros(df, time)
    min_micros, max_micros = (
        bound or 0 for bound in df.agg(F.min(epoch_micros), F.max(epoch_micros)).first()
    )
    return F.zeroifnull(
        floor_div(epoch_micros - min_micros, (max_micros - min_micros) // n_buckets + 1)
    )
