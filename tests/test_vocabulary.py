import bisect

import pytest
from pyspark.sql import functions as F

from respframe import Vocabulary
from respframe.operators.profiling import estimate_replicate_medians
from respframe.plans import encoding, encoding_sql
from tests.comparison import run_sql, to_sorted_tuples

ROWS_SCHEMA = (
    "id int, dataset string, context string, perturbation string, readout string"
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.from_symbols(
        spark,
        dataset=["d"],
        context=["c", "Control"],
        perturbation=["B", "A"],
        readout=["r"],
    )


def test_control_perturbation_gets_code_zero_even_if_absent(vocabulary):
    assert to_sorted_tuples(vocabulary.of("perturbation")) == [
        ("A", 1),
        ("B", 2),
        ("Control", 0),
    ]
    assert vocabulary.sizes() == {
        "dataset": 1,
        "context": 2,
        "perturbation": 3,
        "readout": 1,
    }


def test_duplicate_symbols_are_rejected(spark):
    with pytest.raises(ValueError, match="more than once"):
        Vocabulary.from_symbols(spark, readout=["r", "r"])


def test_encode_handles_known_and_unknown_symbols(frame, vocabulary, reports):
    df = frame(
        ROWS_SCHEMA,
        [
            (1, "d", "c", "B+A+B", "r"),
            (2, "d", "c", "Z++A", "r"),
            (3, "d", "new", "A", "new"),
        ],
    )
    encoded_df = vocabulary.encode(df)
    assert to_sorted_tuples(encoded_df) == [
        (1, 0, 1, [2, 1, 2], 0),
        (2, 0, 1, [0, 0, 1], 0),
    ]
    assert reports("Rows with an unknown dataset, context or readout") == [
        {"left_out": 1}
    ]
    assert to_sorted_tuples(vocabulary.unknown_rows(df), "id", "unknown_kind") == [
        (3, "context")
    ]
    assert vocabulary.encode(encoded_df) is encoded_df
    with pytest.raises(ValueError, match="outside the vocabulary"):
        vocabulary.encode(df, strict=True)


@pytest.mark.parametrize("codes", [(0, 7, [0], 0), (0, 0, [1, 7], 0)])
def test_decode_rejects_out_of_vocabulary_codes(frame, vocabulary, codes):
    encoded_df = frame(
        "dataset_code long, context_code long, perturbation_codes array<long>, readout_code long",
        [codes],
    )
    with pytest.raises(Exception, match="code 7 is outside the vocabulary"):
        vocabulary.decode(encoded_df).collect()


def test_equality_and_save_load_round_trip(spark, vocabulary, tmp_path):
    vocabulary.save(str(tmp_path))
    assert Vocabulary.load(spark, str(tmp_path)).equals(vocabulary)
    assert not Vocabulary(vocabulary.table.where("symbol != 'B'")).equals(vocabulary)


def test_approximate_symbol_counts_are_within_tolerance(spark, data_dir, duck):
    exact_counts = sorted(
        tuple(row.values())
        for row in run_sql(duck, encoding_sql.EXACT_SYMBOL_COUNTS).to_pylist()
    )
    for estimated, exact in zip(
        to_sorted_tuples(encoding.approx_symbol_counts(spark, data_dir)),
        exact_counts,
        strict=True,
    ):
        assert estimated[:3] == exact[:3] and estimated[3:] == pytest.approx(
            exact[3:], rel=0.05
        )


def test_approximate_medians_are_within_rank_tolerance(spark):
    group = F.when(F.col("id") >= 200, "Control").otherwise(
        F.floor(F.sqrt("id")).cast("string")
    )
    value = F.when(F.col("id") % 50 == 49, float("nan")).otherwise(
        F.exp(F.hash("id") / 1e9)
    )
    columns = {
        "context": F.lit("c"),
        "perturbation": group,
        "readout": F.lit("r"),
        "value": value,
    }
    df = spark.range(60_000).withColumns(columns)
    finite_groups = df.where("NOT isnan(value)").groupBy("perturbation")
    values_by_group = dict(
        finite_groups.agg(F.sort_array(F.collect_list("value"))).collect()
    )
    for row in estimate_replicate_medians(df).collect():
        values = values_by_group[row.perturbation]
        n_below = bisect.bisect_left(values, row.median_value)
        n_above = len(values) - bisect.bisect_right(values, row.median_value)
        assert row.n_rows == len(values) and max(n_below, n_above) <= 0.51 * len(values)
