"""Utilities for the Spark session, shared scratch space and intermediate tables."""

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_METADATA_ROWS = 1_000_000
_PROCESS_FOLDER = f"respframe-{uuid.uuid4().hex}"
# Thread-local Spark property, inherited by threads that submit concurrent jobs.
_SCRATCH_SCOPE_KEY = "respframe.scratch.scope"


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Jobs rely on adaptive query execution to handle skewed join keys."""
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("respframe").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for `path`. Works with any storage that Spark can read."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/{_PROCESS_FOLDER}"
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    # In local mode, Spark's spill directory serves as shared storage. Our subfolder is deleted when the JVM exits.
    local_dirs = spark.conf.get(
        "spark.local.dir", None
    ) or spark._jvm.System.getProperty("java.io.tmpdir")
    root = f"file:{os.path.abspath(local_dirs.split(',')[0])}/{_PROCESS_FOLDER}"
    file_system, jvm_path = hadoop_path(spark, root)
    if not file_system.exists(jvm_path) and file_system.mkdirs(jvm_path):
        file_system.deleteOnExit(jvm_path)
    return root


def scratch_folder(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique path in the shared checkpoint folder. Set `lasting` to exempt it from `scratch_scope` cleanup."""
    scope_dir = (
        None if lasting else spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
    )
    return f"{scope_dir or _scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def release_scratch(spark: SparkSession) -> None:
    """Delete all scratch folders created by this process, invalidating any DataFrames that read from them."""
    file_system, jvm_path = hadoop_path(spark, _scratch_root(spark))
    file_system.delete(jvm_path, True)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch folder path and delete the folder on exit."""
    folder = scratch_folder(spark, label)
    try:
        yield folder
    finally:
        file_system, jvm_path = hadoop_path(spark, folder)
        file_system.delete(jvm_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate across repeated runs."""
    with temporary_folder(spark, "scope") as folder:
        outer_scope = spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY)
        spark.sparkContext.setLocalProperty(_SCRATCH_SCOPE_KEY, folder)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)


def materialize(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write `frame` to a new Parquet table on shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also replaces the planner's size estimate
    with the measured size, so a small result is broadcast in joins and a large one is not.
    """
    spark = frame.sparkSession
    path = path or scratch_folder(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_with_metrics(
    frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `frame` and compute `aggregates` over its rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        frame.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return materialized_df, observation.get


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Checkpoint `frame`. Unlike `materialize`, this preserves its partitions and their order.

    Without it, an iterative estimator serializes its input's full lineage with every task of every iteration.
    """
    # Only local mode runs without a checkpoint directory, and executor loss is not a risk there.
    return (
        frame.checkpoint()
        if frame.sparkSession.sparkContext.getCheckpointDir()
        else frame.localCheckpoint()
    )


def collect_metadata(frame: DataFrame, description: str) -> list[Row]:
    """Collect a metadata table, such as one with a row per folder, dataset or run.

    Raises ValueError above `MAX_METADATA_ROWS` rows to protect driver memory.
    """
    rows = frame.limit(MAX_METADATA_ROWS + 1).collect()
    if len(rows) > MAX_METADATA_ROWS:
        raise ValueError(f"there are more than {MAX_METADATA_ROWS} {description}")
    return rows


def repartition_small_scan(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a file scan with few splits so that costly per-row work uses all cores. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_local_dataframe(
    spark: SparkSession, records: list[dict[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local records, using Arrow so that the planner knows its size."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T], at_once: int
) -> list[R]:
    """Submit independent Spark jobs concurrently, so that short stages don't leave the cluster idle."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
