"""Compare result tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_sql(connection, statement: str) -> pa.Table:
    return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_nested(actual.type):
        np.testing.assert_array_equal(
            actual.value_lengths(), expected.value_lengths(), f"lengths of {name}"
        )
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_floating(actual.type):
        assert actual.type == expected.type, name
        np.testing.assert_allclose(
            np.array(actual), np.array(expected), tolerance, tolerance, err_msg=name
        )
    else:
        np.testing.assert_array_equal(np.array(actual), np.array(expected), name)


def to_sorted_tuples(frame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting only `columns`."""
    rows = frame.select(*columns or frame.columns).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def final_plan(frame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    return (
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    ).toString()
