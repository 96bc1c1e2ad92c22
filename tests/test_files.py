import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from respframe import files, session
from respframe.sources.tables import read_table
from tests.comparison import to_sorted_tuples


def test_csv_round_trip_preserves_special_characters_and_nulls(spark, frame, tmp_path):
    names = [
        "a,b",
        'say "hi"',
        " padded ",
        "",
        None,
        "NA",
        "null",
        "two\nlines",
        "back\\slash",
        "#first",
        "λ",
    ]
    df = frame("symbol string, no int", [(name, i) for i, name in enumerate(names)])
    files.write_csv(df, str(tmp_path / "names"))
    assert to_sorted_tuples(
        files.read_csv(spark, str(tmp_path / "names"), df.schema)
    ) == to_sorted_tuples(df)


def test_cached_table_is_built_once(spark, frame, tmp_path):
    path = str(tmp_path / "map.csv")
    files.read_or_build_csv(
        spark, path, "symbol string", lambda: frame("symbol string", [("A",)])
    )
    assert to_sorted_tuples(
        files.read_or_build_csv(
            spark, path, "symbol string", lambda: pytest.fail("it is cached")
        )
    ) == [("A",)]


def test_line_numbers_are_preserved_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    contents = {
        "net work/a+b%.genes": [f"gene {i}" if i % 7 else "" for i in range(150)],
        "top.txt": ["only"],
    }
    for name, lines in contents.items():
        path = tmp_path / "vector_lines" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n")
    expected = [
        (name, line_no, line)
        for name, lines in contents.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert (
        to_sorted_tuples(read_table(spark, str(tmp_path), "vector_lines")) == expected
    )


def test_rejects_table_with_missing_schema_columns(spark, tmp_path):
    pq.write_table(pa.table({"sample_id": [1]}), tmp_path / "signatures.parquet")
    with pytest.raises(ValueError, match="lacks the columns .*'logfc'"):
        read_table(spark, str(tmp_path), "signatures")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "a").write_text("1")
    before = files.fingerprint(spark, str(tmp_path))
    assert files.fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "b").write_text("2")
    assert files.fingerprint(spark, str(tmp_path)) != before


def test_replace_table_overwrites_existing_table_but_not_unrelated_files(
    spark, tmp_path
):
    for n_rows in (5, 3):
        files.replace_table(spark.range(n_rows), str(tmp_path / "table"))
    with pytest.raises(FileExistsError, match="'table'"):
        files.replace_table(spark.range(1), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3


def test_materialize_requires_checkpoint_dir_outside_local_mode(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_SETTING", "a setting that nobody made")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert session.materialize(spark.range(3)).count() == 3
    for master in ("yarn", "local-cluster[2,1,1024]"):
        monkeypatch.setattr(spark.sparkContext, "master", master)
        with pytest.raises(ValueError, match="all executors"):
            session.materialize(spark.range(3))


def test_finds_last_path_number_for_any_path_count(spark, tmp_path):
    for n_paths in range(18):
        assert (
            files.find_last_path_number(spark, lambda i: str(tmp_path / str(i)))
            == n_paths
        )
        (tmp_path / str(n_paths + 1)).mkdir()
