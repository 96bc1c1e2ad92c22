import math
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from respframe import PREPROCESSINGS, ContextCache, ContextRegistry, Matrix, Vocabulary
from respframe.operators.preprocessing import standard_count_preprocessing
from respframe.sources.contexts import GeneNameMapping
from tests.comparison import to_sorted_tuples
from tests.stores import snapshot_mtimes

SAMPLES_SCHEMA = "context string, perturbation string, values array<double>"
READOUTS_SCHEMA = "pos long, readout string"


@pytest.mark.parametrize(
    ("name", "expected"),
    [("mean_aggregation", (4 + 20) / 2), ("median_aggregation", (2.5 + 20) / 2)],
)
def test_replicates_are_aggregated_by_position_before_readout(frame, name, expected):
    measurements = [
        [1.0, 20.0, None],
        [2.0, math.nan, None],
        [3.0, None, math.nan],
        [10.0, None, None],
    ]
    matrix = Matrix(
        frame(SAMPLES_SCHEMA, [("c", "p", row) for row in measurements]),
        frame(READOUTS_SCHEMA, enumerate("RRS")),
    )
    aggregated_df = PREPROCESSINGS.get(name)(matrix)
    assert to_sorted_tuples(aggregated_df, "readout", "value", "n_samples") == [
        ("R", expected, 4),
        ("S", None, 4),
    ]


def test_count_preprocessing_of_dense_matrix_matches_numpy(frame):
    counts = (
        np.random.default_rng(3)
        .negative_binomial(1, np.linspace(0.1, 0.6, 120), (30, 120))
        .astype(float)
    )
    counts[0] = 0
    samples_df = frame(
        SAMPLES_SCHEMA,
        [("c", f"p{i % 2}", row.tolist()) for i, row in enumerate(counts)],
    )
    matrix = Matrix(
        samples_df, frame(READOUTS_SCHEMA, [(pos, str(pos)) for pos in range(120)])
    )
    result = standard_count_preprocessing(matrix, top=10).collect()

    totals = counts.sum(axis=1, keepdims=True)
    scaled = counts * np.median(totals[totals > 0]) / np.maximum(totals, 1)
    log_mean = np.log1p(scaled.mean(0))
    log_dispersion = np.log(scaled.var(0, ddof=1) / scaled.mean(0))
    bins = np.digitize(
        log_mean, np.linspace(log_mean.min(), log_mean.max(), 21)[1:-1], right=True
    )
    bin_dispersions = [log_dispersion[bins == bin_idx] for bin_idx in bins]
    z_scores = [
        (x - d.mean()) / d.std(ddof=1) if len(d) > 1 else 1
        for x, d in zip(log_dispersion, bin_dispersions)
    ]
    expected = {
        (f"p{group}", str(pos)): np.log1p(scaled[group::2, pos]).mean()
        for pos in np.argsort(z_scores)[-10:]
        for group in (0, 1)
    }
    assert {
        (row.perturbation, row.readout): row.value for row in result
    } == pytest.approx(expected)


def test_custom_context_is_cached_until_its_version_changes(spark, frame, tmp_path):
    loader_spy = Mock()

    def load_pilot():
        """A pilot screen."""
        loader_spy()
        samples = [
            ("KO", target, [1.0, 2.0]) for target in ("Control", "A+B", *"CDEFGHIJK")
        ]
        return Matrix.from_targets(
            frame(
                "perturbation_type string, perturbation_target string, values array<double>",
                samples,
            ),
            frame(
                "pos long, readout_type string, readout_target string",
                [(0, "RNA", "X"), (1, "RNA", "Y")],
            ),
        )

    registry = ContextRegistry()
    cache = ContextCache(spark, str(tmp_path))
    registry.add_context("Pilot/1", load_pilot)
    assert (registry.names(), registry.describe("Pilot/1")) == (
        ["Pilot/1"],
        "A pilot screen.",
    )
    rows = to_sorted_tuples(
        registry.load("Pil", cache),
        "context",
        "perturbation",
        "readout",
        "value",
        "split",
    )
    assert (
        rows[0] == ("Pilot/1", "Control", "RNA_X", 1, "train")
        and rows[2][1] == "KO_A+KO_B"
    )
    assert [
        sum(row[-1] == split for row in rows) for split in ("train", "val", "test")
    ] == [18, 2, 2]
    assert registry.load("Pilot/1", cache).count() == 22 and loader_spy.call_count == 1

    with pytest.raises(ValueError, match="already defined"):
        registry.add_context("Pilot/1", load_pilot)
    with pytest.raises(ValueError, match="unknown context"):
        registry.load("pilot", cache)
    with pytest.raises(ValueError, match="unknown preprocessing"):
        registry.load("Pilot", cache, "smoothing")

    updated_registry = ContextRegistry()
    updated_registry.add_context("Pilot/1", load_pilot, version="2")
    assert (
        updated_registry.load("Pilot", cache).count() == 22
        and loader_spy.call_count == 2
    )


def test_code_or_input_changes_rebuild_only_affected_contexts(spark, frame, tmp_path):
    def load_matrix(name, scale_fn):
        wide_df = spark.read.parquet(str(tmp_path / name))
        return Matrix.from_wide(wide_df.withColumn("R", scale_fn(F.col("R"))), ["R"])

    def append_input(name, *values):
        frame(
            "perturbation string, R double", [("p", value) for value in values]
        ).coalesce(1).write.parquet(str(tmp_path / name), mode="append")

    def refresh_with_new_registry(scale_fn_a, agg_fn):
        registry = ContextRegistry()
        preprocessings = PREPROCESSINGS.copy()
        group_cols = ["context", "perturbation", "readout"]
        preprocessings.add(
            "own",
            lambda matrix: matrix.entries()
            .groupBy(group_cols)
            .agg(agg_fn("value").alias("value")),
        )
        for name, scale_fn in {"a": scale_fn_a, "b": F.abs}.items():
            registry.add_context(
                name,
                partial(load_matrix, name, scale_fn),
                inputs=[str(tmp_path / name)],
            )
        cache = ContextCache(
            spark, str(tmp_path / "cache"), preprocessings=preprocessings
        )
        df, rebuilt = registry.refresh(["a", "b"], cache, "own")
        return [value for _, value in to_sorted_tuples(df, "context", "value")], rebuilt

    append_input("a", 1.0, 2.0)
    append_input("b", 5.0, 6.0)
    assert refresh_with_new_registry(lambda value: value * 1, F.max) == (
        [2, 6],
        ["a", "b"],
    )
    mtimes_before = snapshot_mtimes(tmp_path)
    assert (
        refresh_with_new_registry(lambda value: value * 1, F.max) == ([2, 6], [])
        and snapshot_mtimes(tmp_path) == mtimes_before
    )
    assert refresh_with_new_registry(lambda value: value * 10, F.max) == (
        [20, 6],
        ["a"],
    )
    append_input("b", 7.0)
    assert refresh_with_new_registry(lambda value: value * 10, F.max) == (
        [20, 7],
        ["b"],
    )
    assert refresh_with_new_registry(lambda value: value * 10, F.min) == (
        [10, 5],
        ["a", "b"],
    )


def test_rejects_context_with_null_perturbation(spark, frame, tmp_path):
    registry = ContextRegistry()
    wide_df = frame("perturbation string, `R.1` double", [(None, 1.0)])
    registry.add_context("c", lambda: Matrix.from_wide(wide_df, ["R.1"]))
    with pytest.raises(ValueError, match="lack a perturbation or readout name"):
        registry.load("c", ContextCache(spark, str(tmp_path)), "raw")


def test_preprocessing_treats_missing_sparse_counts_as_zero(frame):
    schema = (
        "context string, perturbation string, counts array<struct<pos: int, n: int>>"
    )
    matrix = Matrix(
        frame(schema, [("c", "p", [(1, 6)]), ("c", "p", [])]),
        frame(READOUTS_SCHEMA, enumerate("RS")),
    )
    assert to_sorted_tuples(
        PREPROCESSINGS.get("mean_aggregation")(matrix), "readout", "value"
    ) == [("R", 0), ("S", 3)]


def test_loads_with_and_without_gene_renaming_are_cached_separately(
    spark, frame, tmp_path
):
    registry = ContextRegistry(
        GeneNameMapping(lambda: frame("old string, new string", [("OLD", "NEW")]), "1")
    )
    samples_df = frame(SAMPLES_SCHEMA, [("c", "OLD", [1.0]), ("c", "NEW", [3.0])])
    registry.add_context(
        "c", lambda: Matrix(samples_df, frame(READOUTS_SCHEMA, [(0, "OLD")]))
    )
    original = [("NEW", "OLD", 3), ("OLD", "OLD", 1)]
    renamed = [("NEW", "NEW", 2)]
    for rename_genes in (False, True, False):
        df = registry.load(
            "c", ContextCache(spark, str(tmp_path)), rename_genes=rename_genes
        )
        assert to_sorted_tuples(df, "perturbation", "readout", "value") == (
            renamed if rename_genes else original
        )


def test_encodes_matrix_with_given_vocabulary(spark, frame):
    matrix = Matrix(
        frame(SAMPLES_SCHEMA, [("c", "new+A", [1.0, 2.0])]),
        frame(READOUTS_SCHEMA, enumerate("SR")),
    )
    encoded = matrix.encoded(
        Vocabulary.from_symbols(spark, context="bc", perturbation="A", readout="RS")
    )
    assert to_sorted_tuples(
        encoded.samples, "context_code", "perturbation_codes", "values"
    ) == [(1, [0, 1], [1, 2])]
    assert to_sorted_tuples(encoded.readouts, "pos", "readout_code") == [(0, 1), (1, 0)]
    for known_symbols in (
        {"context": "b", "readout": "RS"},
        {"context": "c", "readout": "R"},
    ):
        with pytest.raises(ValueError, match="outside the vocabulary"):
            matrix.encoded(Vocabulary.from_symbols(spark, **known_symbols))
