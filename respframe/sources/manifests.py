"""Versioned manifests, through which every change to a shard store folder is committed.

A manifest lists the catalog parts of its folder, and the highest version is the current one. Commits use optimistic
concurrency control: a writer stages its shards and catalog part, invisible to readers, then claims the next version
number. On a conflict, it reapplies its update to the latest manifest and retries, without moving any data. No locks
are held, so a stalled or failed writer cannot block others.

Claiming a version requires a file system with atomic directory renames, such as HDFS or a local file system.
"""

import json
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from respframe import files
from respframe.session import run_concurrently

FORMAT_VERSION = 1
MANIFEST_FILE = "manifest.json"
_MAX_CONCURRENT_FOLDERS = 8


@dataclass(frozen=True)
class CatalogPart:
    """The `n_shards` catalog entries of a single write. Ids of the shards it created start at `first_id`."""

    write_id: str
    first_id: int
    n_shards: int


@dataclass(frozen=True, kw_only=True)
class Manifest:
    """A folder's contents and lineage. `increments` holds the last committed sequence number of each appender."""

    format_version: int = FORMAT_VERSION
    source_hash: str
    shard_rows: int
    load_no: int = 1
    keys: tuple[str, ...]
    row_schema: str
    catalog: tuple[CatalogPart, ...] = ()
    next_id: int = 0
    increments: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "Manifest":
        payload = json.loads(text)
        nested = {
            "keys": tuple(payload["keys"]),
            "catalog": tuple(CatalogPart(**part) for part in payload["catalog"]),
        }
        return cls(**payload | nested)

    @property
    def n_shards(self) -> int:
        return sum(part.n_shards for part in self.catalog)

    def has_taken(self, appender_id: str, sequence_number: int) -> bool:
        return self.increments.get(appender_id, -1) >= sequence_number

    def extended(self, write_id: str, n_shards: int) -> "Manifest":
        """Return a manifest with a write's shards appended and assigned the next available ids."""
        part = CatalogPart(write_id, self.next_id, n_shards)
        return replace(
            self, catalog=(*self.catalog, part), next_id=self.next_id + n_shards
        )

    def compacted(
        self, snapshot: "Manifest", write_id: str, n_merged: int, n_created: int
    ) -> "Manifest | None":
        """Return the manifest after compacting `n_merged` shards of `snapshot` into `n_created` and relisting the rest.

        Appends committed since `snapshot` are preserved. Returns None if a concurrent overwrite or compaction has
        invalidated this write.
        """
        if self.catalog[: len(snapshot.catalog)] != snapshot.catalog:
            return None
        part = CatalogPart(
            write_id, self.next_id, snapshot.n_shards - n_merged + n_created
        )
        return replace(
            self,
            catalog=(part, *self.catalog[len(snapshot.catalog) :]),
            next_id=self.next_id + n_created,
        )


class ManifestVersion(NamedTuple):
    """A folder's latest manifest. `number` is 0 before the first commit; `manifest` is None if missing or corrupt."""

    folder: str
    number: int
    manifest: Manifest | None

    def intact(self) -> Manifest | None:
        """Return the manifest, or None before the first commit.

        Raises ValueError if the manifest is corrupt or has an unsupported format version.
        """
        if self.number and (
            self.manifest is None or self.manifest.format_version != FORMAT_VERSION
        ):
            raise ValueError(
                f"manifest {self.number} of folder {self.folder} cannot be used; refresh the store"
            )
        return self.manifest


# Builds the next manifest from a given version, or returns None to skip the commit.
ManifestUpdate = Callable[[ManifestVersion], Manifest | None]


class ManifestLog:
    """The commit log of all folders under `root`. Versions must be contiguous, so manifests must not be deleted."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def latest(self, folders: Iterable[str] | None = None) -> list[ManifestVersion]:
        """Return the latest version of each folder in `folders` (default: all)."""
        if folders is None:
            paths = files.matches(
                self.spark, f"{files.escape_glob(self.root)}/folder=*"
            )
            folders = sorted(path.rpartition("/folder=")[2] for path in paths)
        return run_concurrently(
            self.spark, self._latest, folders, _MAX_CONCURRENT_FOLDERS
        )

    def current(self, folders: Iterable[str] | None = None) -> dict[str, Manifest]:
        """Return the current manifest of each folder, skipping folders with no commits."""
        return {
            version.folder: version.intact()
            for version in self.latest(folders)
            if version.number
        }

    def commit(self, folders: Iterable[str], update: ManifestUpdate) -> list[str]:
        """Apply `update` to each folder in a separate atomic commit and return the folders that were updated."""
        folders = list(folders)
        results = run_concurrently(
            self.spark,
            lambda folder: self._commit(folder, update),
            folders,
            _MAX_CONCURRENT_FOLDERS,
        )
        return [
            folder for folder, is_committed in zip(folders, results) if is_committed
        ]

    def _commit(self, folder: str, update: ManifestUpdate) -> bool:
        while manifest := update(latest := self._latest(folder)):
            text = json.dumps(asdict(manifest), indent=2)
            if files.claim_folder(
                self.spark, self._path(folder, latest.number + 1), MANIFEST_FILE, text
            ):
                return True
        return False

    def _latest(self, folder: str) -> ManifestVersion:
        version = files.find_last_path_number(self.spark, partial(self._path, folder))
        return ManifestVersion(
            folder, version, self._read(folder, version) if version else None
        )

    def _read(self, folder: str, version: int) -> Manifest | None:
        try:
            return Manifest.parse(
                files.read_text(
                    self.spark, f"{self._path(folder, version)}/{MANIFEST_FILE}"
                )
            )
        except (FileNotFoundError, KeyError, TypeError, ValueError):
            return None

    def _path(self, folder: str, version: int) -> str:
        return f"{self.root}/folder={folder}/versions/{version:06}"
