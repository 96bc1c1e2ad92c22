"""Shard store for labelled response rows: numbered Parquet shards, in one folder per dataset and context.

Each writer stages new shards and their catalog alongside the existing files, then commits one manifest per folder.
Overwrites, appends and compactions can therefore run concurrently or fail at any step: readers always see a consistent
snapshot of each folder. See `manifests` for the commit protocol and `store_files` for the file layout.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.functions.symbols import components, folder_name
from respframe.operators.joins import join_lookup
from respframe.operators.labels import Terms, count_rows_by_pair, match_names
from respframe.operators.ordering import with_running_total
from respframe.operators.slicing import Positions, resolve_position_range
from respframe.reporting import log_metrics
from respframe.schema import (
    FOLDER_KEYS,
    POSITION_COLUMNS,
    RESPONSE_COLUMNS,
    SHARD_ROWS,
    require_columns,
)
from respframe.session import (
    collect_metadata,
    materialize,
    materialize_with_metrics,
    scratch_scope,
    create_local_dataframe,
)
from respframe.sources.manifests import (
    FORMAT_VERSION,
    ManifestUpdate,
    Manifest,
    ManifestLog,
    ManifestVersion,
)
from respframe.sources.placement import (
    Placement,
    plan_shard_placement,
    with_source_file,
    with_splits,
)
from respframe.sources.store_files import StagedWrite, StoreFiles, extract_folder

# Wildcard source that selects every folder.
ALL_FOLDERS = "*"
# Catalog columns required to read shards.
SHARD_COLUMNS = ("folder", "shard", "shard_id", "split", "n_rows", "row_schema")
_MANIFEST_SCHEMA = "folder string, version long, format_version int, source_hash string, shard_rows long, load_no long"


class FetchResult(NamedTuple):
    rows: DataFrame
    shards_opened: int


class RefreshResult(NamedTuple):
    """The folder `states` before a refresh, and the folders that were already `fresh` or were `rebuilt`.

    A stale folder that received no rows is in neither list, and its old shards must not be read.
    """

    states: DataFrame
    fresh: list[str]
    rebuilt: list[str]


class ShardStore:
    """A store at `root`, partitioned into folders by `keys`. `label` overrides the readable part of folder names.

    Within a folder, rows are sharded per `source_file` and split in `row_id` order, and shards are numbered in that
    order. Row placement is therefore deterministic, regardless of which cluster wrote the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = FOLDER_KEYS,
        shard_rows: int = SHARD_ROWS,
        label: Column | None = None,
    ):
        if shard_rows < 1:
            raise ValueError(f"a shard must hold at least one row, got {shard_rows}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.shard_rows = shard_rows
        self._folder = folder_name(*keys, label=label)
        self._files, self._log = StoreFiles(spark, self.root), ManifestLog(
            spark, self.root
        )

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "ShardStore":
        """Open the store at `root`, using the shard size recorded in its manifests."""
        shard_sizes = {
            manifest.shard_rows for manifest in cls(spark, root)._log.current().values()
        }
        if len(shard_sizes) > 1:
            raise ValueError(f"the folders of {root} have different shard sizes")
        return cls(spark, root, shard_rows=min(shard_sizes, default=SHARD_ROWS))

    def write(
        self,
        df: DataFrame,
        source_hash: str,
        pairs: DataFrame | None = None,
        columns: Sequence[str] = RESPONSE_COLUMNS,
        load_no: int = 1,
    ) -> list[str]:
        """Overwrite the folders that the rows belong to and return their names. Other folders are left untouched.

        Splits come from the split table `pairs` if given, otherwise from the `split` column. Rows without a split are
        dropped and reported. Manifests record `source_hash` and `load_no`. Each folder retains its history of applied
        increments, so replaying one cannot restore overwritten rows.
        """
        with scratch_scope(self.spark):
            staged = self.write_shards(df, pairs, columns)
            staged.write_catalogs()

        def apply_overwrite(latest: ManifestVersion) -> Manifest:
            increments = latest.manifest.increments if latest.manifest else {}
            base = replace(
                self._empty(staged, latest.folder, source_hash),
                load_no=load_no,
                increments=increments,
            )
            return base.extended(
                staged.write_id, staged.folders[latest.folder].n_shards
            )

        return self._commit(staged, apply_overwrite)

    def write_shards(
        self,
        df: DataFrame,
        pairs: DataFrame | None = None,
        columns: Sequence[str] = RESPONSE_COLUMNS,
    ) -> StagedWrite:
        """Stage the shard files of a write without making them visible to readers."""
        return self._draft(self._place(df, pairs, columns), columns)

    def append(
        self,
        df: DataFrame,
        increment_id: str,
        source_hash: str,
        pairs: DataFrame | None = None,
        columns: Sequence[str] = RESPONSE_COLUMNS,
        sequence: int = 0,
    ) -> list[str]:
        """Append rows to their folders under the next shard ids, and return the updated folders.

        Appends are idempotent per folder and `increment_id`. A stream reuses one id with an increasing `sequence`, and
        each folder records only the latest value. Only the manifests of the target folders are read.
        """
        with scratch_scope(self.spark):
            placement = self._place(df, pairs, columns)
            existing = self._log.current(placement.folders)
            replayed = {
                folder
                for folder, manifest in existing.items()
                if manifest.has_taken(increment_id, sequence)
            }
            staged = self._draft(placement.without(replayed), columns)
            staged.write_catalogs()

        def apply_append(latest: ManifestVersion) -> Manifest | None:
            manifest = latest.intact() or self._empty(
                staged, latest.folder, source_hash
            )
            if manifest.has_taken(increment_id, sequence):
                return None
            if (manifest.row_schema, manifest.shard_rows) != (
                staged.row_schema,
                self.shard_rows,
            ):
                raise ValueError(
                    f"{latest.folder} takes shards of {manifest.shard_rows} rows of {manifest.row_schema}"
                )
            updated = replace(
                manifest,
                source_hash=source_hash,
                increments={**manifest.increments, increment_id: sequence},
            )
            return updated.extended(
                staged.write_id, staged.folders[latest.folder].n_shards
            )

        return self._commit(staged, apply_append)

    def compact(self) -> list[str]:
        """Merge partial shards until at most one remains per folder and split. Return the folders that changed.

        Full shards and concurrently appended shards keep their ids and files. A folder is retried if another writer
        overwrites or compacts it concurrently. Old files are retained, so active readers are unaffected.
        """
        compacted, pending = [], self._log.current()
        while pending:
            committed, conflicted = self._merge_short_shards(pending)
            compacted = compacted + committed
            pending = self._log.current(conflicted)
        return sorted(compacted)

    def catalog(self, sources: Terms | None = None) -> DataFrame:
        """Return one row per current shard in `sources` (default: all). Later commits do not affect the result.

        Each source must be an exact folder name, an exact '<dataset>_<context>' or `ALL_FOLDERS`; anything else raises
        ValueError. `folder_no` is the folder's position in `sources`, or in dataset and context order by default.
        `shard` is the part of the shard's path after 'folder='.
        """
        return self._files.catalog(
            self._manifests_of(_as_list(ALL_FOLDERS if sources is None else sources))
        )

    def manifests(self) -> DataFrame:
        """Return one row per folder with a readable manifest, including its `version` number."""
        readable = [version for version in self._log.latest() if version.manifest]
        records = [
            vars(manifest) | {"folder": folder, "version": version_no}
            for folder, version_no, manifest in readable
        ]
        return create_local_dataframe(self.spark, records, _MANIFEST_SCHEMA)

    def unlisted(self) -> DataFrame:
        """Return the `path` of each shard file that no current catalog lists: compacted, overwritten or uncommitted.

        These orphan files are safe to delete once all currently active writers and readers have finished.
        """
        files_df = self._files.present(version.folder for version in self._log.latest())
        orphans_df = files_df.join(self.catalog(), "shard", "anti")
        return orphans_df.select(
            F.concat(F.lit(self._files.path("")), "shard").alias("path")
        )

    def read(
        self,
        contexts: Terms | None = None,
        splits: Sequence[str] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read rows with their `split`, optionally selecting contexts (by name or substring), splits and columns.

        Only the requested files and columns are scanned. `columns` may include the `POSITION_COLUMNS`.
        """
        catalog = self.catalog()
        if contexts is not None:
            catalog = catalog.join(
                match_names(catalog, contexts), "context", "left_semi"
            )
        return self.read_folders(catalog, splits, columns)

    def read_folders(
        self,
        catalog: DataFrame,
        splits: Sequence[str] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Like `read`, but for the shards in a subset of the catalog."""
        df, stored_columns, _ = self._files.open(
            catalog, None if splits is None else F.col("split").isin(*splits)
        )
        df = df.select(
            *stored_columns,
            *POSITION_COLUMNS,
            extract_folder("shard").alias("folder"),
            "split",
        )
        require_columns(df, columns or [], "the store")
        return df.select(*(columns or stored_columns), "split")

    def fetch(
        self,
        component_names: Terms | None = None,
        readouts: Terms | None = None,
        sources: Terms | None = None,
    ) -> FetchResult:
        """Fetch rows whose perturbation includes any of `component_names` and whose readout is in `readouts`.

        Names must match exactly, and None disables that filter. `sources` selects folders as in `catalog`, and shards
        whose catalog entry does not match are skipped. The result includes `split` and the `POSITION_COLUMNS`.
        """
        shard_filter = row_filter = F.lit(True)
        if component_names is not None:
            component_array = _string_array_literal(component_names)
            shard_filter &= F.arrays_overlap("perturbations", component_array)
            row_filter &= F.arrays_overlap(components("perturbation"), component_array)
        if readouts is not None:
            shard_filter &= F.arrays_overlap(
                "readouts", _string_array_literal(readouts)
            )
            row_filter &= F.col("readout").isin(_as_list(readouts))
        df, stored_columns, n_shards = self._files.open(
            self.catalog(sources), shard_filter
        )
        return FetchResult(
            df.where(row_filter).select(*stored_columns, *POSITION_COLUMNS, "split"),
            n_shards,
        )

    def slice(self, positions: Positions, sources: Terms | None = None) -> DataFrame:
        """Return the rows at `positions` with their `row_index`, counted in `catalog` folder order, then by shard id.

        Cumulative row counts from the catalog identify the shards that overlap the range, and only those are read.
        """
        shards_df = self.catalog(sources).select(*SHARD_COLUMNS, "folder_no")
        blocks = [F.struct("folder_no", F.shiftright("shard_id", 16).alias("stretch"))]
        shards_df, metrics = materialize_with_metrics(
            with_running_total(
                shards_df, "first_row", ["shard_id"], blocks, weight="n_rows"
            ),
            n_rows=F.sum("n_rows"),
        )
        row_range = resolve_position_range(positions, metrics["n_rows"] or 0)
        first_row = F.col("first_row")
        overlaps = (first_row < row_range.stop) & (
            first_row + F.col("n_rows") > row_range.start
        )
        df, stored_columns, _ = self._files.open(shards_df, overlaps)
        df = join_lookup(
            df,
            materialize(shards_df.where(overlaps).select("shard", "first_row")),
            "shard",
            "inner",
        )
        row_index = first_row + F.col("shard_row")
        df = df.where((row_index >= row_range.start) & (row_index < row_range.stop))
        return df.select(row_index.alias("row_index"), *stored_columns, "split")

    def states(self, keys_df: DataFrame, source_hash: str) -> DataFrame:
        """Return the `folder` and `state` for each distinct folder key in `keys_df`, based only on the stored files."""
        return self._state_table(self._judge(keys_df, source_hash))

    def refresh(
        self,
        keys_df: DataFrame,
        load_rows: Callable[[DataFrame], DataFrame],
        source_hash: str,
        pairs: DataFrame | None = None,
    ) -> RefreshResult:
        """Rebuild the folders in `keys_df` that are not fresh.

        `load_rows` returns the rows for a DataFrame of folder keys, and is not called if all folders are fresh. Splits
        come from the `split` column or from `pairs`. Passing `pairs` joins a large split table once, not once per scan.
        """
        folder_states = self._judge(keys_df, source_hash)
        fresh = [
            record["folder"] for record in folder_states if record["state"] == "fresh"
        ]
        states_df = self._state_table(folder_states)
        n_stale = len(folder_states) - len(fresh)
        stale_keys_df = states_df.where(F.col("state") != "fresh").select(*self.keys)
        rebuilt = (
            self.write(load_rows(stale_keys_df), source_hash, pairs) if n_stale else []
        )
        log_metrics(
            "Store folders", {"fresh": len(fresh), "stale": n_stale, "rebuilt": rebuilt}
        )
        return RefreshResult(states_df, fresh, rebuilt)

    def build(
        self,
        df: DataFrame,
        source_hash: str,
        pairs: DataFrame | None = None,
        datasets_per_step: int = 4,
    ) -> None:
        """Write datasets in batches, so a failure loses at most one batch. A restart skips completed datasets."""
        labelled_df = (
            df.where(F.col("split").isNotNull())
            if pairs is None
            else count_rows_by_pair(df, pairs)
        )
        folder_states = self._judge(labelled_df, source_hash)
        datasets = sorted(
            {
                record["dataset"]
                for record in folder_states
                if record["state"] != "fresh"
            }
        )
        for start in range(0, len(datasets), datasets_per_step):
            in_batch = F.col("dataset").isin(
                datasets[start : start + datasets_per_step]
            )
            self.write(
                df.where(in_batch),
                source_hash,
                None if pairs is None else pairs.where(in_batch),
            )

    def _manifests_of(self, sources: Sequence[str]) -> dict[str, Manifest]:
        versions = [version for version in self._log.latest() if version.number]
        versions.sort(
            key=lambda version: version.manifest.keys if version.manifest else ()
        )
        by_name = {ALL_FOLDERS: versions} | {
            version.folder: [version] for version in versions
        }
        by_keys: dict[str, list[ManifestVersion]] = {}
        for version in versions:
            if version.manifest:
                by_keys.setdefault("_".join(version.manifest.keys), []).append(version)

        selected = {}
        for source in sources:
            if source not in by_name and len(by_keys.get(source, ())) != 1:
                error_prefix = (
                    "several folders are" if source in by_keys else "no folder is"
                )
                raise ValueError(f"{error_prefix} named {source!r} in {self.root}")
            selected |= {
                version.folder: version.intact()
                for version in by_name.get(source, by_keys.get(source))
            }
        return selected

    def _place(
        self, df: DataFrame, pairs: DataFrame | None, columns: Sequence[str]
    ) -> Placement:
        require_columns(
            df, [*columns, "split"] if pairs is None else columns, "the rows to store"
        )
        require_columns(df.select(*columns), RESPONSE_COLUMNS, "a shard")
        labelled_df = (
            df if pairs is None else with_splits(df, pairs, [*self.keys, *columns])
        )
        return plan_shard_placement(
            with_source_file(labelled_df),
            self.keys,
            self._folder,
            self.shard_rows,
            columns=columns,
        )

    def _draft(self, placement: Placement, columns: Sequence[str]) -> StagedWrite:
        log_metrics(
            "Shard store rows",
            {
                "stored": placement.n_rows,
                "dropped_without_label": placement.n_unlabelled,
            },
        )
        staged = StagedWrite(self._files, placement, columns)
        staged.write_shards()
        return staged

    def _empty(self, staged: StagedWrite, folder: str, source_hash: str) -> Manifest:
        keys = staged.folders[folder].keys
        return Manifest(
            source_hash=source_hash,
            shard_rows=self.shard_rows,
            keys=keys,
            row_schema=staged.row_schema,
        )

    def _commit(self, staged: StagedWrite, update: ManifestUpdate) -> list[str]:
        committed = self._log.commit(staged.folders, update)
        staged.discard(staged.folders.keys() - committed)
        return committed

    def _merge_short_shards(
        self, snapshot: Mapping[str, Manifest]
    ) -> tuple[list[str], list[str]]:
        """Compact the folders as of `snapshot`. Return the committed folders and those with a commit conflict."""
        with scratch_scope(self.spark):
            catalog = self._files.catalog(snapshot)
            partial_shards_df = catalog.where(
                F.col("n_rows") != self.shard_rows
            ).select(*SHARD_COLUMNS)
            fragmented_splits_df = (
                partial_shards_df.groupBy("folder", "split").count().where("count > 1")
            )
            to_merge_df = partial_shards_df.join(
                fragmented_splits_df, ["folder", "split"], "semi"
            )
            to_merge_df = materialize(
                with_running_total(
                    to_merge_df,
                    "first_row",
                    ["shard_id"],
                    [],
                    ["folder", "split"],
                    "n_rows",
                )
            )
            merge_counts = dict(
                collect_metadata(to_merge_df.groupBy("folder").count(), "folders")
            )
            if not merge_counts:
                return [], []
            if mismatched := next(
                (
                    folder
                    for folder in merge_counts
                    if snapshot[folder].shard_rows != self.shard_rows
                ),
                None,
            ):
                raise ValueError(
                    f"{mismatched} takes shards of {snapshot[mismatched].shard_rows} rows; use ShardStore.open"
                )

            df, columns, _ = self._files.open(to_merge_df)
            df = df.select(
                F.struct(*columns).alias("row"), "split", "shard", "shard_row"
            )
            df = join_lookup(
                df, to_merge_df.select("shard", "folder", "first_row"), "shard", "inner"
            )
            constant_source = {"source_file": F.lit("")}
            df = df.withColumns(
                constant_source | {"row_id": F.col("first_row") + F.col("shard_row")}
            )
            placement = plan_shard_placement(
                df,
                ["folder"],
                F.col("folder"),
                self.shard_rows,
                to_merge_df.withColumns(constant_source),
            )
            staged = StagedWrite(self._files, placement, ["row.*"])
            staged.write_shards()
            staged.write_catalogs(
                catalog.join(to_merge_df, "folder", "semi").join(
                    to_merge_df, "shard", "anti"
                )
            )

        def apply_compaction(latest: ManifestVersion) -> Manifest | None:
            folder = latest.folder
            n_new_shards = staged.folders[latest.folder].n_shards
            return latest.intact().compacted(
                snapshot[folder], staged.write_id, merge_counts[folder], n_new_shards
            )

        committed = self._commit(staged, apply_compaction)
        log_metrics(
            "Compaction",
            {"folders": len(committed), "rewritten_rows": placement.n_rows},
        )
        return committed, sorted(merge_counts.keys() - committed)

    def _judge(self, keys_df: DataFrame, source_hash: str) -> list[dict[str, str]]:
        folders_df = (
            keys_df.select(*self.keys).distinct().withColumn("folder", self._folder)
        )
        folders = {
            row.folder: row.asDict() for row in collect_metadata(folders_df, "folders")
        }
        versions = self._log.latest(sorted(folders))
        expected = (FORMAT_VERSION, source_hash, self.shard_rows)
        matching = {
            folder: manifest
            for folder, _, manifest in versions
            if manifest
            and (manifest.format_version, manifest.source_hash, manifest.shard_rows)
            == expected
        }
        shard_counts = self._tally(matching) if matching else {}

        def get_state(folder: str, version_no: int, manifest: Manifest | None) -> str:
            if manifest is None:
                return "manifest_unreadable" if version_no else "absent"
            if folder not in matching:
                return "manifest_differs"
            n_listed, n_present = shard_counts.get(folder, (0, 0))
            if n_listed != manifest.n_shards:
                return "catalog_unreadable"
            return "fresh" if n_present == n_listed else "shard_count_differs"

        return [
            folders[version.folder] | {"state": get_state(*version)}
            for version in versions
        ]

    def _tally(self, manifests: Mapping[str, Manifest]) -> dict[str, tuple[int, int]]:
        """Count each folder's readable catalog entries and how many of their shard files exist."""
        files_df = self._files.present(manifests).withColumn("is_present", F.lit(True))
        entries_df = self._files.catalog(manifests, skip_damaged=True).join(
            files_df, "shard", "left"
        )
        counts = collect_metadata(
            entries_df.groupBy("folder").agg(F.count("*"), F.count("is_present")),
            "folders",
        )
        return {folder: (n_listed, n_present) for folder, n_listed, n_present in counts}

    def _state_table(self, folder_states: list[dict[str, str]]) -> DataFrame:
        return create_local_dataframe(
            self.spark,
            folder_states,
            ", ".join(f"{name} string" for name in (*self.keys, "folder", "state")),
        )


def _as_list(terms: Terms) -> list[str]:
    return [terms] if isinstance(terms, str) else list(terms)


def _string_array_literal(terms: Terms) -> Column:
    return F.lit(_as_list(terms)).cast("array<string>")
