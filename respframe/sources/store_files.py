"""File layout and I/O for a shard store. Files are immutable once written.

    root/folder=<name>/shards=<write>/part-*.parquet     one split per file, at most `shard_rows` rows
    root/folder=<name>/catalog=<write>/part-*.parquet    one row per shard: number, path, size, split and symbols
    root/folder=<name>/versions/<n>/manifest.json        format version, source hash, shard size and catalog parts

Readers resolve shard paths through manifests and catalogs. They never list shard directories, so compacted,
overwritten or uncommitted files add no read overhead.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from respframe import files
from respframe.operators.joins import union_all
from respframe.operators.shards import describe_shards
from respframe.schema import RESPONSE_SCHEMA
from respframe.session import (
    collect_metadata,
    hadoop_path,
    create_local_dataframe,
    get_shuffle_partitions,
)
from respframe.sources.manifests import Manifest
from respframe.sources.placement import (
    Placement,
    extract_index_in_run,
    extract_run_id,
    with_shard_numbers,
)

# `shard_no` is relative to a write, because shard ids are only assigned at commit time. Entries that a compaction
# carries over into its own catalog part store their existing id in `kept_id` instead.
CATALOG_ENTRY_SCHEMA = (
    "shard_no long, kept_id long, file string, split string, dataset string, context string, datasets array<string>, "
    "n_rows long, perturbations array<string>, readouts array<string>, log_doses array<double>, times array<double>"
)
_PART_SCHEMA = (
    "part string, folder string, folder_no long, first_id long, row_schema string"
)


class OpenShards(NamedTuple):
    """Rows from `n_shards` shards, with the `stored` columns plus `shard`, `shard_id`, `shard_row` and `split`."""

    rows: DataFrame
    stored: list[str]
    n_shards: int


class StoreFiles:
    """Access to the store files under `root`. A shard is identified by the part of its path after 'folder='."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, relative_path: str) -> str:
        return f"{self.root}/folder={relative_path}"

    def present(self, folders: Iterable[str]) -> DataFrame:
        """List the `shard` path of every shard file in `folders`, cataloged or not. The folders must exist."""
        files_df = files.list_files(
            self.spark,
            [files.escape_glob(self.path(name)) for name in folders],
            "*.parquet",
        )
        return files_df.select(_extract_shard_path("path").alias("shard")).where(
            F.col("shard").contains("/shards=")
        )

    def catalog(
        self, manifests: Mapping[str, Manifest], skip_damaged: bool = False
    ) -> DataFrame:
        """Return one row per shard referenced by `manifests`. `folder_no` is the folder's position in that mapping."""
        parts = [
            {"part": f"{folder}/catalog={part.write_id}", "first_id": part.first_id}
            | {
                "folder": folder,
                "folder_no": folder_no,
                "row_schema": manifest.row_schema,
            }
            for folder_no, (folder, manifest) in enumerate(manifests.items())
            for part in manifest.catalog
        ]
        part_paths = [part["part"] for part in parts]
        if skip_damaged:
            part_paths = [
                path for path in part_paths if files.exists(self.spark, self.path(path))
            ]
        entries_df = self._load(
            part_paths, CATALOG_ENTRY_SCHEMA, ignoreCorruptFiles=skip_damaged
        )
        if not skip_damaged and entries_df.count() != sum(
            manifest.n_shards for manifest in manifests.values()
        ):
            raise FileNotFoundError(
                f"a catalog of {self.root} is incomplete; refresh the store"
            )
        entries_df = entries_df.withColumn(
            "part",
            F.substring_index(_extract_shard_path("_metadata.file_path"), "/", 2),
        )
        id_columns = {
            "shard_id": F.coalesce("kept_id", F.col("first_id") + F.col("shard_no")),
            "shard": F.concat_ws("/", "folder", "file"),
        }
        catalog = entries_df.join(
            create_local_dataframe(self.spark, parts, _PART_SCHEMA), "part"
        ).withColumns(id_columns)
        return catalog.drop("part", "first_id", "shard_no", "kept_id")

    def scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given shard files or directories, adding `shard` and `shard_row` columns."""
        shard = _extract_shard_path("_metadata.file_path").alias("shard")
        return self._load(paths, schema).select(
            "*", shard, F.col("_metadata.row_index").alias("shard_row")
        )

    def describe(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        """Return `describe_shards` statistics and the `context` for each `shard` in the given files or directories."""
        # The path is larger than the rest of the row, so group by its hash and keep it only on each file's first row.
        first_row_path = F.when(
            F.col("_metadata.row_index") == 0,
            _extract_shard_path("_metadata.file_path"),
        )
        file_columns = [
            F.xxhash64("_metadata.file_path").alias("_file"),
            first_row_path.alias("shard"),
        ]
        df = self._load(paths, schema).select("*", *file_columns)
        return describe_shards(df, ["_file", "context"], ["shard"]).drop("_file")

    def open(
        self, catalog: DataFrame, shard_filter: Column | None = None
    ) -> OpenShards:
        """Read the shards in `catalog` that match the optional filter. Raise FileNotFoundError if one is missing.

        Each split is scanned separately, so a downstream filter on `split` prunes entire scans from the plan. Rows are
        not shuffled. The driver holds the file names, as for any scan, plus one row per run of shards.
        """
        selected_shard = (
            F.col("shard")
            if shard_filter is None
            else F.when(shard_filter, F.col("shard"))
        )
        first_id = (F.col("shard_id") - extract_index_in_run("shard")).alias("first_id")
        by_run = catalog.groupBy(
            "row_schema", "split", extract_run_id("shard").alias("run"), first_id
        )
        suffixes = F.sort_array(
            F.collect_list(F.substring_index(selected_shard, ".", -3))
        ).alias("endings")
        runs = sorted(collect_metadata(by_run.agg(suffixes), "runs of shards"))
        schemas = {run.row_schema for run in runs} or {RESPONSE_SCHEMA}
        if len(schemas) > 1:
            raise ValueError(
                f"folders with different schemas cannot be stacked: {sorted(schemas)}"
            )

        schema = StructType.fromDDL(schemas.pop())
        paths_by_split = defaultdict(list, train=[])
        first_ids = {}
        for run in runs:
            if run.endings:
                paths_by_split[run.split] += [
                    run.run + suffix for suffix in run.endings
                ]
                first_ids[run.run] = {"run": run.run, "first_id": run.first_id}
        df = union_all(
            self.scan(paths, schema).withColumn("split", F.lit(split))
            for split, paths in paths_by_split.items()
        )
        # `collect_metadata` has already bounded the number of runs. Grouping tells the optimizer that the join key is
        # unique, so it can eliminate the join and all path parsing from plans that do not use the shard id.
        runs_df = create_local_dataframe(
            self.spark, list(first_ids.values()), "run string, first_id long"
        ).coalesce(1)
        first_ids_df = F.broadcast(
            runs_df.groupBy("run").agg(F.min("first_id").alias("first_id"))
        )
        df = df.withColumn("run", extract_run_id("shard")).join(
            first_ids_df, "run", "left"
        )
        df = df.withColumn(
            "shard_id", F.col("first_id") + extract_index_in_run("shard")
        ).drop("run", "first_id")
        return OpenShards(df, schema.names, sum(map(len, paths_by_split.values())))

    def _load(
        self, paths: Sequence[str], schema: StructType | str, **options: bool
    ) -> DataFrame:
        # Recursive lookup disables partition discovery, so directory names do not become columns.
        reader = self.spark.read.schema(schema).options(
            recursiveFileLookup=True, **options
        )
        try:
            return reader.format("parquet").load(
                [files.escape_glob(self.path(path)) for path in paths]
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing_path = error.getMessageParameters()["path"]
            raise FileNotFoundError(
                f"{missing_path} is listed but missing; refresh the store"
            ) from None


class StagedWrite:
    """The shards and catalog parts of one write, invisible to readers until a manifest references its `write_id`."""

    def __init__(
        self, store_files: StoreFiles, placement: Placement, columns: Sequence[str]
    ):
        self.write_id = uuid.uuid4().hex[:16]
        self.folders = placement.folders
        self._files = store_files
        self._placement = placement
        self._columns = columns
        self._schema = placement.rows.select(*columns).schema
        self.row_schema = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in self._schema
        )

    def write_shards(self) -> None:
        if self.folders:
            # This sort satisfies the writer's required ordering, so the writer does not re-sort the rows.
            df = self._placement.rows.withColumn("shards", F.lit(self.write_id))
            df = df.sortWithinPartitions("folder", "shards", *self._placement.order)
            df = df.select("folder", "shards", *self._columns)
            writer = _dynamic_overwrite_writer(df, "shards").option(
                "maxRecordsPerFile", self._placement.shard_rows
            )
            writer.parquet(self._files.root)

    def write_catalogs(self, retained_df: DataFrame | None = None) -> None:
        """Write catalog entries for the staged shard files, plus any that a compaction carries over in `retained_df`."""
        if not self.folders:
            return
        placement = self._placement
        shard_dirs = [f"{folder}/shards={self.write_id}" for folder in self.folders]
        shards_df = self._files.describe(shard_dirs, self._schema).withColumn(
            "folder", extract_folder("shard")
        )
        entries_df = with_shard_numbers(shards_df, placement).withColumns(
            {
                "file": F.substr("shard", F.length("folder") + 2),
                "dataset": F.when(F.size("datasets") == 1, F.col("datasets")[0]),
                "kept_id": F.lit(None).cast("long"),
            }
        )
        if retained_df is not None:
            retained_entries_df = retained_df.withColumnRenamed("shard_id", "kept_id")
            entries_df = entries_df.unionByName(
                retained_entries_df, allowMissingColumns=True
            )
        columns = [
            "folder",
            F.lit(self.write_id).alias("catalog"),
            *StructType.fromDDL(CATALOG_ENTRY_SCHEMA).names,
        ]
        # Bucket the entries so that a small folder gets one catalog file and a large one is written by several tasks.
        n_buckets = sum(1 + (plan.n_shards >> 10) for plan in self.folders.values())
        bucket = F.shiftright(F.coalesce("kept_id", "shard_no"), 10)
        entries_df = entries_df.repartition(
            min(get_shuffle_partitions(self._files.spark), n_buckets), "folder", bucket
        )
        _dynamic_overwrite_writer(entries_df.select(columns), "catalog").parquet(
            self._files.root
        )

    def discard(self, folders: Iterable[str]) -> None:
        """Delete this write's staged files from `folders`. Only pass folders known not to have committed it."""
        for path in (
            f"{folder}/{kind}={self.write_id}"
            for folder in folders
            for kind in ("shards", "catalog")
        ):
            file_system, staged_path = hadoop_path(
                self._files.spark, self._files.path(path)
            )
            file_system.delete(staged_path, True)


def extract_folder(shard: str) -> Column:
    return F.substring_index(shard, "/", 1)


def _dynamic_overwrite_writer(
    table: DataFrame, partition_column: str
) -> DataFrameWriter:
    """Return a writer for new partitions. Unlike append, dynamic overwrite gives each job its own staging directory."""
    writer = table.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", compression="zstd"
    )
    return writer.partitionBy("folder", partition_column)


def _extract_shard_path(path: str) -> Column:
    return F.substring_index(path, "/folder=", -1)
