"""Tests for concurrent and failed writes, injecting a competing writer or a crash at each step of a write."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from respframe import ShardStore, files
from respframe.sources.manifests import Manifest, ManifestLog
from respframe.sources.store_files import StagedWrite
from tests.comparison import to_sorted_tuples
from tests.stores import labelled, make_store_rows


@pytest.fixture(scope="module")
def delivery(spark):
    """Return a factory for two-folder batches with values offset by batch ID. One folder gets full and partial shards."""
    df = (
        make_store_rows(spark)
        .where("row_id BETWEEN 340 AND 439 AND context IN ('a/b', 'A/B')")
        .coalesce(1)
    )
    return lambda batch_id: df.withColumn("value", F.col("value") + 1000 * batch_id)


@pytest.fixture
def store(spark, delivery, tmp_path):
    """Return a store containing batches 0 and 1, with shards eligible for compaction."""
    shard_store = ShardStore(spark, str(tmp_path / "store"), shard_rows=40)
    shard_store.write(
        delivery(0)
        .union(delivery(1))
        .withColumn("source_file", (F.col("value") > 999).cast("string")),
        "v1",
    )
    return shard_store


@pytest.fixture
def writers(spark, store, delivery):
    def open_store():
        return ShardStore.open(spark, store.root)

    return {
        "append 2": lambda: open_store().append(delivery(2), "second", "v1"),
        "append 3": lambda: open_store().append(delivery(3), "third", "v1"),
        "replace by 4": lambda: open_store().write(delivery(4), "v2"),
        "compact": lambda: open_store().compact(),
    }


def assert_store_contains(store, delivery, batch_ids):
    catalog = store.catalog()
    assert to_sorted_tuples(store.read_folders(catalog)) == sorted(
        row for batch_id in batch_ids for row in labelled(delivery(batch_id))
    )
    shard_keys = to_sorted_tuples(catalog, "folder", "shard_id")
    assert len(shard_keys) == len(set(shard_keys))


@pytest.mark.parametrize(
    ("slow", "fast", "deliveries"),
    [
        ("append 2", "append 3", [0, 1, 2, 3]),
        ("append 2", "append 2", [0, 1, 2]),
        ("append 2", "compact", [0, 1, 2]),
        ("append 2", "replace by 4", [2, 4]),
        ("compact", "append 2", [0, 1, 2]),
        ("compact", "compact", [0, 1]),
        ("compact", "replace by 4", [4]),
        ("replace by 4", "compact", [4]),
    ],
)
def test_concurrent_writes_are_serialised_in_commit_order(
    store, delivery, writers, monkeypatch, slow, fast, deliveries
):
    original_commit = ManifestLog.commit

    def commit_after_competing_write(log, folders, change):
        monkeypatch.setattr(ManifestLog, "commit", original_commit)
        writers[fast]()
        return original_commit(log, folders, change)

    monkeypatch.setattr(ManifestLog, "commit", commit_after_competing_write)
    writers[slow]()
    assert_store_contains(store, delivery, deliveries)
    if slow == fast:
        # The writer that lost the race has cleaned up its staged files.
        assert len(list(Path(store.root).glob("folder=*/shards=*"))) == 2 * 2


@pytest.mark.parametrize(
    ("writer", "deliveries"),
    [("append 2", [0, 1, 2]), ("replace by 4", [4]), ("compact", [0, 1])],
)
def test_interrupted_write_is_atomic_per_folder_and_completes_on_retry(
    store, delivery, writers, monkeypatch, writer, deliveries
):
    initial_rows = to_sorted_tuples(store.read())
    original_claim_folder = files.claim_folder

    def crash(*_):
        raise InterruptedError

    def crash_in_one_folder(spark, folder, name, text):
        if "first_A_B" in folder:
            files.write_text(
                spark,
                f"{folder.rpartition('/')[0]}/_draft-of-a-dead-writer/{name}",
                text,
            )
            crash()
        return original_claim_folder(spark, folder, name, text)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StagedWrite, "write_catalogs", crash)
        writers[writer]()
    assert to_sorted_tuples(store.read()) == initial_rows

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "claim_folder", crash_in_one_folder)
        writers[writer]()
    committed_rows = [
        row
        for batch_id in deliveries
        for row in labelled(delivery(batch_id))
        if row[1] == "a/b"
    ]
    assert to_sorted_tuples(store.read()) == sorted(
        committed_rows + [row for row in initial_rows if row[1] == "A/B"]
    )

    writers[writer]()
    assert_store_contains(store, delivery, deliveries)


def test_reader_keeps_snapshot_and_replay_does_not_restore_overwritten_rows(
    store, delivery, writers
):
    snapshot_df = store.read()
    initial_rows = to_sorted_tuples(store.read())
    for name in ("append 2", "replace by 4"):
        assert len(writers[name]()) == 2
    assert writers["append 2"]() == [] and to_sorted_tuples(snapshot_df) == initial_rows
    assert_store_contains(store, delivery, [4])


def test_append_rejects_schema_mismatch(store, delivery):
    with pytest.raises(ValueError, match="takes shards of"):
        store.append(
            delivery(2), "wider", "v1", columns=delivery(2).drop("split").columns
        )
    assert_store_contains(store, delivery, [0, 1])


def test_streaming_appends_keep_one_high_water_mark_and_clean_up_checkpoints(
    spark, store, delivery
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_checkpoints = set(checkpoint_dir.glob("*/*"))
    for batch_id in (2, 3, 2):
        store.append(delivery(batch_id), "stream", "v1", sequence=batch_id)
    store.compact()
    assert set(checkpoint_dir.glob("*/*")) == initial_checkpoints
    manifests = ManifestLog(spark, store.root).current().values()
    assert [(manifest.increments, len(manifest.catalog)) for manifest in manifests] == [
        ({"stream": 3}, 1)
    ] * 2
    assert_store_contains(store, delivery, [0, 1, 2, 3])


def test_concurrent_commits_are_applied_exactly_once(spark, tmp_path):
    empty_manifest = Manifest(
        source_hash="v1", shard_rows=1, keys=("k",), row_schema="value double"
    )

    def commit(writer_id):
        log = ManifestLog(spark, str(tmp_path))
        return log.commit(
            ["one"],
            lambda latest: (latest.intact() or empty_manifest).extended(
                str(writer_id), 2
            ),
        )

    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(commit, range(37))) == [["one"]] * 37
    ((_, version, manifest),) = ManifestLog(spark, str(tmp_path)).latest()
    assert (
        sorted(int(part.write_id) for part in manifest.catalog)
        == list(range(version))
        == list(range(37))
    )
    assert [part.first_id for part in manifest.catalog] == list(range(0, 74, 2))
    assert not list(tmp_path.rglob("_draft-*"))
