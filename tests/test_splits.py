import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from respframe.operators import labels, split_reports, splits
from respframe.plans import splitting
from tests.comparison import to_sorted_tuples

PAIRS_SCHEMA = "dataset string, context string, perturbation string"


def assert_repair_invariants(pairs):
    """Check the holdout repair invariants on (dataset, perturbation, was_holdout, is_holdout) tuples."""
    initial_train_perturbations = {
        perturbation for _, perturbation, was_holdout, _ in pairs if not was_holdout
    }
    train_datasets = defaultdict(set)
    unfilled_slots = Counter()
    for dataset, perturbation, was_holdout, is_holdout in pairs:
        unfilled_slots[dataset] += was_holdout - is_holdout
        if not is_holdout:
            train_datasets[perturbation].add(dataset)
    assert min(unfilled_slots.values()) >= 0
    for dataset, perturbation, was_holdout, is_holdout in pairs:
        if was_holdout:
            assert is_holdout == (perturbation in initial_train_perturbations)
        if is_holdout:
            assert train_datasets[perturbation]
        if unfilled_slots[dataset] and not was_holdout and not is_holdout:
            assert train_datasets[perturbation] == {
                dataset
            }, "a possible substitute was left unused"


@pytest.mark.parametrize("seed", range(3))
def test_repair_exhausts_substitutes_before_shrinking_holdout(frame, reports, seed):
    rng, holdout_by_pair = random.Random(seed), {}
    for scenario in range(60):
        for _ in range(rng.randint(3, 25)):
            pair = (
                f"{scenario}-{rng.choice('ABC')}",
                rng.choice("xyz"),
                f"{scenario}-{rng.randrange(10)}",
            )
            holdout_by_pair[pair] = rng.random() < 0.55
    df = frame(
        f"{PAIRS_SCHEMA}, was_holdout boolean",
        [(*pair, was_holdout) for pair, was_holdout in holdout_by_pair.items()],
    )
    repaired = to_sorted_tuples(
        splits.repair_holdout(df, seed),
        "dataset",
        "perturbation",
        "was_holdout",
        "is_holdout",
    )
    assert len(repaired) == len(holdout_by_pair)
    assert_repair_invariants(repaired)
    (metrics,) = reports("Holdout repair")
    assert (
        metrics["swapped"] > 0
        and metrics["unreplaced"]
        == sum(was_holdout - is_holdout for *_, was_holdout, is_holdout in repaired)
        > 0
    )


def test_repair_of_stored_split_satisfies_invariants(spark, data_dir):
    repaired = splitting.repair_unseen_holdout(spark, data_dir).collect()
    assert_repair_invariants(
        [
            (p.dataset, p.perturbation, p.old_split != "train", p.new_split != "train")
            for p in repaired
        ]
    )


def test_leakage_safe_split(spark, learnable_dir, reports):
    pairs = splitting.split_pairs_leakage_safe(spark, learnable_dir).collect()
    for dataset, size in Counter(pair.dataset for pair in pairs).items():
        assert (
            sum(
                pair.dataset == dataset and pair.first_split == "holdout"
                for pair in pairs
            )
            == size * 3 // 10
        )
    assert_repair_invariants(
        [
            (p.dataset, p.perturbation, p.first_split != "train", p.split != "train")
            for p in pairs
        ]
    )
    val, test = (
        {pair.perturbation for pair in pairs if pair.split == name}
        for name in ("val", "test")
    )
    assert not val & test and len(val) == round(len(val | test) * 0.15 / 0.3) > 0
    assert reports("Split audit")[0]["perturbation_not_in_train"] == 0

    reordered_df = spark.read.parquet(f"{learnable_dir}/responses.parquet").orderBy(
        F.desc("value")
    )
    assert to_sorted_tuples(splits.leakage_safe_split(reordered_df)) == sorted(
        map(tuple, pairs)
    )


@pytest.mark.parametrize(
    ("second_split", "message"),
    [("test", "share a perturbation"), ("holdout", "neither")],
)
def test_verify_split_rejects_leakage_and_incomplete_splits(
    frame, second_split, message
):
    pairs = frame(
        f"{PAIRS_SCHEMA}, split string",
        [("d", "x", "p", "val"), ("d", "y", "p", second_split)],
    )
    with pytest.raises(ValueError, match=message):
        split_reports.verify_split(pairs)


def test_context_split_sizes_and_independence(frame):
    rows = [
        (context, f"p{i}")
        for context, n in (("six", 6), ("ten", 10), ("many", 47))
        for i in range(n)
    ]
    rows += [("ten", "Control")] * 3
    result = to_sorted_tuples(
        splits.context_splits(frame("context string, perturbation string", rows))
    )
    sizes = Counter((context, split) for context, _, split in result)
    for split in ("val", "test"):
        assert [sizes[context, split] for context in ("six", "ten", "many")] == [
            0,
            1,
            7,
        ]
    assert ("ten", "Control", "train") in result

    single_context_df = frame(
        "context string, perturbation string",
        [row for row in rows if row[0] == "many"] * 2,
    )
    assert set(to_sorted_tuples(splits.with_context_split(single_context_df))) == {
        row for row in result if row[0] == "many"
    }


def test_existing_split_is_preserved_and_must_be_non_null(frame):
    schema = "context string, perturbation string, split string"
    assert to_sorted_tuples(
        splits.with_context_split(frame(schema, [("c", "Control", "test")]))
    ) == [("c", "Control", "test")]
    with pytest.raises(Exception, match="no split"):
        splits.with_context_split(frame(schema, [("c", "p", None)])).collect()


def test_split_balance_rounds_half_to_even(frame):
    pairs = [
        ("d", "c", str(i), "val" if i < 1 else "test" if i < 4 else "train")
        for i in range(80)
    ]
    (balance,) = split_reports.split_balance(
        frame(f"{PAIRS_SCHEMA}, split string", pairs)
    ).collect()
    assert (balance.train_frac, balance.val_frac, balance.test_frac) == (
        0.95,
        0.012,
        0.038,
    )


def test_folds_hold_out_only_from_target_contexts(frame):
    contexts = ["K", "K_a", "K_b", "k_c"]
    df = frame(
        "context string, split string",
        [(c, s) for c in contexts for s in ("train", "val", "test")],
    )
    train_df, val_df, test_df = labels.three_folds(df, "K_")
    assert to_sorted_tuples(val_df) == [("K_a", "val"), ("K_b", "val")] and (
        train_df.count(),
        test_df.count(),
    ) == (8, 2)
    train_df, val_df, test_df = labels.two_folds(df, ["K"])
    assert (train_df.count(), to_sorted_tuples(val_df), test_df) == (
        11,
        [("K", "val")],
        None,
    )
    assert labels.three_folds(df).test.count() == 4
    with pytest.raises(ValueError, match="no context matches 'K.'"):
        labels.three_folds(df, ["K", "K."])
