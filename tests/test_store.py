import json
import shutil
from collections import Counter, defaultdict
from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from respframe import ShardStore, Vocabulary, files, session
from respframe.operators import ordering, shards
from respframe.operators.shards import size_summary
from respframe.plans import storage
from respframe.plans.inputs import labelled_rows
from respframe.schema import PAIR_KEYS, RESPONSE_COLUMNS
from respframe.session import hadoop_path
from respframe.sources import placement
from respframe.sources.preparation import prepare_store
from respframe.sources.store_batches import store_batches
from respframe.sources.store_files import StagedWrite
from tests.comparison import to_sorted_tuples
from tests.stores import (
    CORRUPT_BYTES,
    STORED_COLUMNS,
    labelled,
    snapshot_mtimes,
    make_store_rows,
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_store_rows(spark)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "a store [1]"


@pytest.fixture
def store(spark, rows, root):
    shard_store = ShardStore(spark, str(root), shard_rows=40)
    shard_store.write(rows, "v1")
    return shard_store


def get_row_positions(store):
    """Return each row's shard position and value. Values are unique and increase with row_id."""
    return to_sorted_tuples(
        store.read(columns=["dataset", "context", "shard_id", "shard_row", "value"])
    )


def test_layout_and_round_trip(spark, rows, root, reports):
    store = ShardStore(spark, str(root), shard_rows=40)
    store.write(rows, "v1")
    replaced_paths = set(root.glob("folder=*/shards=*/*.parquet"))
    store.write(rows, "v1")
    assert to_sorted_tuples(store.unlisted()) == sorted(
        (str(path),) for path in replaced_paths
    )
    assert reports("Shard store rows")[-1] == {
        "stored": 600,
        "dropped_without_label": 100,
    }
    assert to_sorted_tuples(store.read()) == labelled(rows)

    catalog = store.catalog().collect()
    current_paths = set(root.glob("folder=*/shards=*/*.parquet")) - replaced_paths
    assert {root / f"folder={shard.shard}" for shard in catalog} == current_paths
    for shard in catalog:
        table = pq.ParquetFile(root / f"folder={shard.shard}").read()
        assert (
            table.column_names == list(RESPONSE_COLUMNS)
            and table.num_rows == shard.n_rows <= 40
        )
        assert shard.readouts == sorted(set(table["readout"].to_pylist()))
        assert (shard.perturbations[0], shard.log_doses, shard.times) == (
            "A",
            [float("-inf")],
            [],
        )
    manifests = [
        json.loads(path.read_text())
        for path in root.glob("folder=*/versions/000002/manifest.json")
    ]
    expected_fields = {
        "format_version": 1,
        "source_hash": "v1",
        "shard_rows": 40,
        "load_no": 1,
    }
    assert [
        {name: manifest[name] for name in expected_fields} for manifest in manifests
    ] == [expected_fields] * 8


def test_catalog_queries_do_not_read_shards(store, rows, root):
    for shard in root.glob("folder=*/shards=*/*.parquet"):
        shard.write_bytes(CORRUPT_BYTES)
    assert Vocabulary.from_catalog(store.catalog()).equals(Vocabulary.from_rows(rows))
    assert to_sorted_tuples(
        size_summary(store.catalog(), 64), "split", "n_rows", "n_batches"
    )[1] == ("train", 400, 7)


def test_read_prunes_shards_by_context_and_split(store, rows, root):
    for shard in store.catalog().where("context != 'A/B' OR split != 'val'").collect():
        (root / f"folder={shard.shard}").write_bytes(CORRUPT_BYTES)
    expected_df = rows.where("context = 'A/B' AND split = 'val'")
    assert to_sorted_tuples(
        store.read(["/B", "A/B"], ["val"], ["value"])
    ) == to_sorted_tuples(expected_df, "value", "split")
    with pytest.raises(ValueError, match="no context matches"):
        store.read("missing")
    with pytest.raises(ValueError, match="lacks the columns"):
        store.read(columns=["dose"])


def test_slice_reads_only_overlapping_shards(store, root):
    all_rows = to_sorted_tuples(store.slice(slice(None)))
    assert [row[0] for row in all_rows] == list(range(600))
    for shard in store.catalog().where("dataset = 'second'").collect():
        (root / f"folder={shard.shard}").write_bytes(CORRUPT_BYTES)
    assert to_sorted_tuples(store.slice(slice(55, 170))) == all_rows[55:170]
    assert (
        to_sorted_tuples(store.slice(3)) == [all_rows[3]]
        and to_sorted_tuples(store.slice([])) == []
    )


def test_write_fully_overwrites_only_affected_folders(store, rows, root):
    mtimes_before = snapshot_mtimes(root)
    in_target_folder = (F.col("dataset") == "first") & (F.col("context") == "a/b")
    store.write(rows.where(in_target_folder & (F.col("split") == "val")), "v2")
    assert to_sorted_tuples(store.read()) == labelled(
        rows.where(~in_target_folder | (F.col("split") == "val"))
    )
    changed_folders = {
        path.relative_to(root).parts[0]
        for path, _ in mtimes_before.items() ^ snapshot_mtimes(root).items()
    }
    assert len(changed_folders) == 1


def test_read_rejects_folders_with_different_schemas(store, rows):
    store.write(
        rows.where("dataset = 'second'"), "v1", columns=["row_id", *RESPONSE_COLUMNS]
    )
    with pytest.raises(ValueError, match="different schemas"):
        store.read()


def test_refresh_rebuilds_only_stale_or_corrupt_folders(spark, store, rows, root):
    folders = sorted(root.glob("folder=*"))
    outdated_manifest = next(folders[0].rglob("manifest.json"))
    files.write_json(
        spark,
        str(outdated_manifest),
        json.loads(outdated_manifest.read_text()) | {"format_version": 0},
    )
    next(folders[1].rglob("manifest.json")).write_bytes(CORRUPT_BYTES)
    next(folders[2].glob("shards=*/*.parquet")).unlink()
    next(folders[3].glob("catalog=*/*.parquet")).write_bytes(CORRUPT_BYTES)
    next(folders[4].glob("catalog=*/*.parquet")).unlink()
    for index, error in {
        0: ValueError,
        1: ValueError,
        2: FileNotFoundError,
        4: FileNotFoundError,
    }.items():
        with pytest.raises(error, match="refresh the store"):
            store.read_folders(
                store.catalog(folders[index].name.removeprefix("folder="))
            )
    intact_mtimes = {
        path: mtime
        for path, mtime in snapshot_mtimes(root).items()
        if set(path.parents) & set(folders[5:])
    }

    states = store.refresh(
        rows,
        lambda stale_df: rows.join(stale_df, ["dataset", "context"], "left_semi"),
        "v1",
    ).states
    assert [state for _, state in to_sorted_tuples(states, "folder", "state")] == [
        "manifest_differs",
        "manifest_unreadable",
        "shard_count_differs",
        *["catalog_unreadable"] * 2,
        *["fresh"] * 3,
    ]
    assert intact_mtimes.items() <= snapshot_mtimes(root).items() and to_sorted_tuples(
        store.read()
    ) == labelled(rows)
    store.refresh(rows, lambda stale_df: pytest.fail("everything is fresh"), "v1")
    assert {row.state for row in store.states(rows, "v2").collect()} == {
        "manifest_differs"
    }


def test_interrupted_build_resumes_without_rewriting_completed_datasets(
    spark, rows, root, monkeypatch
):
    store = ShardStore(spark, str(root))
    write_catalogs = StagedWrite.write_catalogs

    def fail_on_second_dataset(staged_write):
        if min(staged_write.folders).startswith("second"):
            raise InterruptedError
        write_catalogs(staged_write)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedWrite, "write_catalogs", fail_on_second_dataset)
        store.build(rows, "v1", datasets_per_step=1)
    assert to_sorted_tuples(store.read()) == labelled(rows.where("dataset = 'first'"))

    mtimes_at_failure = snapshot_mtimes(root)
    ShardStore(spark, str(root)).build(rows, "v1")
    assert to_sorted_tuples(store.read()) == labelled(rows)
    assert all(
        "folder=second" in str(path)
        for path, _ in mtimes_at_failure.items() ^ snapshot_mtimes(root).items()
    )
    assert to_sorted_tuples(store.unlisted()) == sorted(
        (str(path),) for path in mtimes_at_failure if "folder=second" in str(path)
    )


def test_append_is_idempotent(store, rows):
    increment_df = rows.where("row_id >= 550").withColumn("value", -F.col("value"))
    for _ in range(2):
        store.append(increment_df, "late", "v1")
    assert to_sorted_tuples(store.read()) == labelled(rows.union(increment_df))
    assert store.slice(0).first().value >= 0 > store.slice(-1).first().value
    assert {row.state for row in store.states(rows, "v1").collect()} == {"fresh"}


def test_write_accepts_empty_input_and_rejects_unknown_splits_and_null_keys(
    spark, rows, root
):
    store = ShardStore(spark, str(root))
    store.write(rows.where("split IS NULL"), "v1")
    assert store.read().columns == STORED_COLUMNS and store.read().isEmpty()
    with pytest.raises(ValueError, match="unknown splits"):
        store.write(rows.withColumn("split", F.lit("holdout")), "v1")
    with pytest.raises(ValueError, match="have a null"):
        store.write(rows.withColumn("context", F.nullif("context", F.lit(""))), "v1")


def test_prepare_store_resumes_from_intermediate_output(spark, data_dir, tmp_path):
    full_run_rows = to_sorted_tuples(
        prepare_store(spark, data_dir, str(tmp_path)).read()
    )
    assert (
        to_sorted_tuples(
            prepare_store(
                spark, "no longer there", str(tmp_path), start_at="split"
            ).read()
        )
        == full_run_rows
        != []
    )


def test_stored_slice_contains_consecutive_source_rows(spark, data_dir):
    source_by_id = {
        row.row_id: row
        for row in labelled_rows(spark, data_dir)
        .select("row_id", *PAIR_KEYS, "split")
        .collect()
    }
    sliced_rows = sorted(
        storage.slice_stored_rows(spark, data_dir)
        .select("row_index", "row_id", *PAIR_KEYS, "split")
        .collect()
    )
    start = len(source_by_id) // 6
    stop = len(source_by_id) // 3
    assert [row.row_index for row in sliced_rows] == list(range(start, stop))
    assert [row[2:4] for row in sliced_rows] == sorted(
        row[1:3] for row in source_by_id.values()
    )[start:stop]
    assert all(row[1:] == source_by_id.pop(row.row_id) for row in sliced_rows)


def test_row_order_is_independent_of_partition_count(spark, rows, tmp_path, settings):
    def write_and_read(source_df, n_partitions):
        settings({"spark.sql.shuffle.partitions": str(n_partitions)})
        store = ShardStore(
            spark,
            str(tmp_path / f"{n_partitions}-{len(source_df.columns)}"),
            shard_rows=40,
        )
        store.write(source_df.repartition(n_partitions), "v1")
        return to_sorted_tuples(store.slice(slice(None)), "row_index", "value")

    sorted_rows = to_sorted_tuples(
        rows.where("split IS NOT NULL"), "dataset", "context", "split", "value"
    )
    expected = list(enumerate(value for *_, value in sorted_rows))
    assert (
        write_and_read(rows, 3)
        == write_and_read(rows, 4)
        == write_and_read(rows, 16)
        == expected
    )
    assert write_and_read(rows.drop("row_id"), 3) == write_and_read(
        rows.drop("row_id"), 16
    )


def test_slice_concatenates_folders_in_requested_order(store):
    sliced_rows = to_sorted_tuples(
        store.slice(slice(None), ["second_A/B", "first_a/b"]),
        "row_index",
        "dataset",
        "context",
    )
    assert list(dict.fromkeys(row[1:] for row in sliced_rows)) == [
        ("second", "A/B"),
        ("first", "a/b"),
    ]
    for unknown_folder in ("third", "first_a", "first_A/b", ""):
        with pytest.raises(ValueError, match="no folder"):
            store.slice(0, [unknown_folder])


def test_fetch_prunes_shards_by_perturbation_and_readout(spark, rows, root):
    store = ShardStore(spark, str(root), shard_rows=40)
    rare_perturbation = F.when(F.col("row_id").isin(1, 2, 402), "rare+A+rare").when(
        F.col("row_id") == 200, "rare +Rare"
    )
    rows = rows.withColumn(
        "perturbation", F.coalesce(rare_perturbation, "perturbation")
    )
    rows = rows.withColumn(
        "readout",
        F.when(F.col("row_id").isin(2, 301), "seldom").otherwise(F.col("readout")),
    )
    store.write(rows, "v1")

    def run_fetch(*filters):
        matched_df, n_opened = store.fetch(*filters)
        return [
            2 * value for (value,) in to_sorted_tuples(matched_df, "value")
        ], n_opened

    assert len(run_fetch()[0]) == 600
    is_matching_shard = F.array_contains("perturbations", "rare") | F.array_contains(
        "readouts", "seldom"
    )
    for shard in store.catalog().where(~is_matching_shard).collect():
        (root / f"folder={shard.shard}").unlink()
    assert run_fetch("rare") == ([1, 2, 402], 2) and run_fetch(None, "seldom") == (
        [2, 301],
        2,
    )
    assert run_fetch(["rare", "unknown"], ["seldom"]) == ([2], 1) and run_fetch(
        "rare", None, "first_a/b"
    ) == ([1, 2], 1)
    assert run_fetch("rare", "r4") == ([], 2) and run_fetch("rar") == run_fetch([]) == (
        [],
        0,
    )
    with pytest.raises(FileNotFoundError, match="listed but missing"):
        store.fetch("Rare")


def test_shard_split_is_read_from_its_own_folder_catalog(spark, store, rows, root):
    (shard,) = (
        store.catalog()
        .where("dataset = 'first' AND context = 'a/b' AND shard_id = 3")
        .collect()
    )
    (path,) = root.glob(f"folder={shard.folder}/catalog=*/*.parquet")
    catalog = pq.ParquetFile(path).read()
    buffer = pa.BufferOutputStream()
    entries = [
        entry | {"split": "val"} if entry["shard_no"] == 3 else entry
        for entry in catalog.to_pylist()
    ]
    positions_before = get_row_positions(store)
    pq.write_table(pa.Table.from_pylist(entries, catalog.schema), buffer)
    file_system, location = hadoop_path(spark, str(path))
    with closing(file_system.create(location, True)) as stream:
        stream.write(buffer.getvalue().to_pybytes())

    expected = [
        (*row[:-1], "val") if row[:3] == ("first", "a/b", 3) else row
        for row in positions_before
    ]
    assert get_row_positions(store) == expected != positions_before
    assert to_sorted_tuples(store.read(splits=["val"]), "value") == sorted(
        row[-2:-1] for row in expected if row[-1] == "val"
    )


def test_orphan_shard_is_ignored_and_does_not_mask_missing_shard(store, rows, root):
    listed_path = (
        root
        / f"folder={store.catalog().where(F.col('split') == 'train').first().shard}"
    )
    orphan_path = shutil.copy(
        listed_path, listed_path.with_name(listed_path.name.replace(".c0", ".c9"))
    )
    assert to_sorted_tuples(store.read()) == labelled(rows) and to_sorted_tuples(
        store.unlisted()
    ) == [(str(orphan_path),)]
    listed_path.unlink()
    for read in (store.read, lambda: store_batches(store, 10)):
        with pytest.raises(FileNotFoundError, match=listed_path.name):
            read()


def test_compaction_preserves_rows_across_interruption_and_replay(
    spark, store, rows, root, monkeypatch
):
    def make_increment(increment_no):
        return (
            rows.where("dataset = 'second'")
            .repartition(3)
            .withColumn("value", F.col("value") + 1000 * increment_no)
        )

    for increment_no in (1, 2, 3):
        store.append(make_increment(increment_no), f"late-{increment_no}", "v1")
    positions_before = get_row_positions(store)
    unaffected_mtimes = {
        path: mtime
        for path, mtime in snapshot_mtimes(root).items()
        if "=first" in str(path)
    }
    shard_ids = [
        shard_id
        for (shard_id,) in to_sorted_tuples(
            store.catalog().where("dataset = 'second' AND context = ''"), "shard_id"
        )
    ]
    assert shard_ids == list(range(12))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StagedWrite, "write_catalogs", lambda *_: 1 / 0)
        store.compact()
    assert get_row_positions(store) == positions_before
    assert len(ShardStore.open(spark, str(root)).compact()) == 4

    rows_by_split = defaultdict(list)
    for dataset, context, shard_id, _, value, split in get_row_positions(store):
        rows_by_split[dataset, context, split].append((shard_id, value))
    for key, stored_rows in rows_by_split.items():
        assert [value for _, value in stored_rows] == sorted(
            row[4] for row in positions_before if (*row[:2], row[5]) == key
        )
        assert set(
            list(Counter(shard_id for shard_id, _ in stored_rows).values())[:-1]
        ) <= {40}
    assert (
        sum(map(len, rows_by_split.values())) == len(positions_before)
        and unaffected_mtimes.items() <= snapshot_mtimes(root).items()
    )

    store.append(make_increment(2), "late-2", "v1")
    assert store.compact() == [] and store.read().count() == len(positions_before)
    store.append(make_increment(4), "late-4", "v1")
    assert (
        store.read().count()
        == len(positions_before) + make_increment(4).where("split IS NOT NULL").count()
    )
    assert {row.state for row in store.states(rows, "v1").collect()} == {"fresh"}


def test_store_batches_reads_only_train_shards(store, root, settings):
    train_rows = [row[:-1] for row in get_row_positions(store) if row[-1] == "train"]
    for shard in store.catalog().where("split != 'train'").collect():
        (root / f"folder={shard.shard}").write_bytes(CORRUPT_BYTES)

    def collect_batches(batch_size, **options):
        batches_df = store_batches(
            store, batch_size, nodes=2, workers_per_node=2, buffer_rows=64, **options
        )
        assignment_cols = ["epoch", "node", "worker", "batch_no", "slot", "shard_rank"]
        return to_sorted_tuples(
            batches_df,
            *assignment_cols,
            "dataset",
            "context",
            "shard_id",
            "shard_row",
            "value",
        )

    shuffled = collect_batches(16, epochs=[1, 2])
    sequential = collect_batches(16, shuffle=False)
    per_shard = collect_batches(None)
    for result in (
        shuffled[: len(train_rows)],
        shuffled[len(train_rows) :],
        sequential,
    ):
        assert sorted(row[6:] for row in result) == train_rows
        for worker_rank in range(4):
            worker_rows = [row for row in result if row[5] % 4 == worker_rank]
            assert [row[1:5] for row in worker_rows] == [
                (*divmod(worker_rank, 2), *divmod(position, 16))
                for position in range(len(worker_rows))
            ]
            assert (worker_rows == sorted(worker_rows, key=lambda row: row[6:])) == (
                result is sequential
            )
    assert [row[6:] for row in shuffled[: len(train_rows)]] != [
        row[6:] for row in shuffled[len(train_rows) :]
    ]
    assert all(row[3] == row[5] // 4 for row in per_shard) and len(
        {row[:5] for row in per_shard}
    ) == len(train_rows)
    settings({"spark.sql.shuffle.partitions": "3"})
    assert collect_batches(16, epochs=[1, 2]) == shuffled


def test_refresh_labels_rows_from_split_table(spark, rows, root):
    expected_df = rows.where("perturbation != 'A+p0'").withColumn("split", F.lit("val"))
    store = ShardStore(spark, str(root))
    pairs_df = expected_df.select(*PAIR_KEYS, "split").distinct()
    assert (
        len(
            store.refresh(
                rows, lambda stale_df: rows.drop("split"), "v1", pairs_df
            ).rebuilt
        )
        == 8
    )
    assert to_sorted_tuples(store.read()) == labelled(expected_df)


@pytest.mark.parametrize("n_controls, most_copied", [(0, 600), (1500, 1700)])
def test_rows_without_ids_are_stored_in_order_without_full_materialization(
    spark, root, monkeypatch, n_controls, most_copied
):
    # The input has duplicate rows, null perturbations, and a control that may span several shards.
    key = F.col("id") % 1000
    perturbation = F.when(F.col("id") < n_controls, "Control").when(
        key % 67 > 0, (key % 67).cast("string")
    )
    string_cols = {
        "dataset": F.lit("d"),
        "context": F.lit("c"),
        "perturbation": perturbation,
        "split": F.lit("train"),
    }
    numeric_cols = {
        "log_dose": F.when(key % 2 == 0, 1.0),
        "time_h": F.lit(24.0),
        "value": key / 2,
    }
    df = (
        spark.range(2000)
        .withColumns(string_cols | numeric_cols | {"readout": (key % 7).cast("string")})
        .select(STORED_COLUMNS)
    )
    materialized_counts = []
    materialize = session.materialize

    def spy_materialize(input_df, path=None):
        materialized_df = materialize(input_df, path)
        materialized_counts.append(materialized_df.count())
        return materialized_df

    for module in (session, placement, ordering, shards):
        monkeypatch.setattr(module, "materialize", spy_materialize)
    store = ShardStore(spark, str(root), shard_rows=300)
    store.write(df, "v1")
    assert max(materialized_counts) < most_copied

    stored_rows = (
        store.read(columns=[*RESPONSE_COLUMNS, "shard_id", "shard_row"])
        .orderBy("shard_id", "shard_row")
        .collect()
    )
    assert [(row.shard_id, row.shard_row) for row in stored_rows] == [
        divmod(position, 300) for position in range(2000)
    ]
    assert [row[:7] for row in stored_rows] == [
        row[:7] for row in df.orderBy(*RESPONSE_COLUMNS).collect()
    ]
