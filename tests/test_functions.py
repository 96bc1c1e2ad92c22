import math

import pytest

from respframe.functions import documents, numbers, symbols, vectors
from respframe.registry import Registry

INF, NAN = math.inf, math.nan


@pytest.fixture
def apply(frame):
    def evaluate(expression, values, dtype="string"):
        return [
            row[0]
            for row in frame(f"x {dtype}", [(value,) for value in values])
            .select(expression)
            .collect()
        ]

    return evaluate


def test_log_dose_is_negative_infinity_for_zero_and_null_for_negative_doses(apply):
    assert apply(numbers.log10_dose("x"), [10.0, 1.0, 0.0, -1.0, None], "double") == [
        1,
        0,
        -INF,
        None,
        None,
    ]


def test_model_inputs_are_finite(frame):
    df = frame(
        "log_dose double, value double",
        [(x, x) for x in (None, NAN, INF, -INF, 1e300, 0.5)],
    )
    finite_df = df.select(
        numbers.finite_model_input("log_dose", "float"),
        numbers.finite_model_input("value", "float"),
    )
    assert finite_df.collect() == [(0, 0), (0, 0), (5, 0), (-5, 0), (5, 0), (0.5, 0.5)]


def test_parse_floats_accepts_only_finite_decimals(apply):
    texts = [
        "1.5",
        "-2e1",
        "3.",
        "1f",
        "2D",
        "nan",
        "Infinity",
        "1e39",
        "",
        "n/a",
        None,
    ]
    assert apply(numbers.parse_floats("x"), [texts], "array<string>") == [
        [1.5, -20, 3] + [None] * 8
    ]


def test_floor_fraction_avoids_floating_point_error(apply):
    assert apply(numbers.floor_fraction("x", 0.29), [100, 3, 10**15], "long") == [
        29,
        0,
        29 * 10**13,
    ]


def test_typed_perturbation_prefixes_all_components_except_control(apply):
    prefixed = apply(
        symbols.typed_perturbation("x", "CRISPRi", "none"),
        ["A+B", "none", "A+none", "Control", "+", None],
    )
    assert prefixed == [
        "CRISPRi_A+CRISPRi_B",
        "Control",
        "CRISPRi_A+Control",
        "Control",
        "CRISPRi_+CRISPRi_",
        None,
    ]


def test_informative_symbols(apply):
    informative = ["CRISPRi_A", "aspirin", "vitaminD", "Q", "a\nb😀"]
    uninformative = ["Control", "ZQ-1", "9a", "", "éa", "aBc"]
    assert (
        apply(symbols.is_informative("x"), informative + uninformative)
        == [True] * 5 + [False] * 6
    )


def test_folder_names_are_short_safe_and_distinct(apply):
    names = apply(
        symbols.folder_name("x"), ["a/b", "a b", "A/B", "", "..", "λ" * 500, "λ" * 501]
    )
    assert len({name.lower() for name in names}) == len(names)
    assert all(name.isascii() and "/" not in name and len(name) < 128 for name in names)


@pytest.mark.parametrize(
    ("pooling", "expected"), [("mean", [2, -1]), ("sum", [4, -2]), ("max", [3, 2])]
)
def test_pooling(apply, pooling, expected):
    assert apply(
        vectors.pool("x", pooling), [[[1.0, 2.0], [3.0, -4.0]]], "array<array<float>>"
    ) == [expected]


def test_parse_json_object_accepts_only_well_formed_objects(apply):
    # The malformed inputs are synthetic test data.
    texts = [
        ' {"a": 1}\n',
        "{}",
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": ',
        "[1]",
        "null",
        "",
    ]
    assert (
        apply(documents.parse_json_object("x").isNotNull(), texts)
        == [True, True] + [False] * 6
    )


def test_canonical_json_ignores_formatting_but_not_content(apply):
    equivalent = [
        '{"b": [1, {"y": 1e-05, "x": "1.0"}], "a": 1000}',
        '{"a":1e3,"b":[1.0,{"x":"\\u0031.0","y":0.00001}]}',
    ]
    different = [
        '{"a": 1000, "b": [1, {"y": 1e-05, "x": "1"}]}',
        '{"a": null}',
        "{}",
        '{"A": null}',
    ]
    canonical = apply(
        documents.canonical_json(documents.parse_json_object("x")),
        equivalent + different,
    )
    assert canonical[0] == canonical[1] and len(set(canonical)) == 5


def test_registry_rejects_unknown_and_conflicting_names():
    registry = Registry("thing")

    @registry.register("one")
    def one():
        """The first."""

    registry.add("one", one)
    assert (registry.names(), registry.describe("one"), registry.get("one")) == (
        ["one"],
        "The first.",
        one,
    )
    with pytest.raises(ValueError, match="already defined"):
        registry.add("one", print)
    with pytest.raises(ValueError, match="unknown thing"):
        registry.get("two")


def test_parse_json_object_rejects_trailing_content_but_allows_duplicate_keys(apply):
    texts = ['{"a":1},"x":2', '{"a":1},"x"]', '{"a":1}]', '{"a":1,"a":2}']
    assert apply(documents.field(documents.parse_json_object("x"), "a"), texts) == [
        None,
        None,
        None,
        "2",
    ]
