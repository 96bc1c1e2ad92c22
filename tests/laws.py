"""Invariant checks for randomized results with no single expected output. Each check takes a pandas DataFrame."""

from respframe.schema import PAIR_KEYS


def context_split(rows):
    assignments = rows[["context", "perturbation", "split"]].drop_duplicates()
    assert not assignments.duplicated(["context", "perturbation"]).any()
    assert set(assignments.split[assignments.perturbation == "Control"]) <= {"train"}
    for _, treated in assignments[assignments.perturbation != "Control"].groupby(
        "context"
    ):
        n_holdout = 15 * len(treated) // 100
        expected = [n_holdout, n_holdout, len(treated) - 2 * n_holdout]
        assert [
            (treated.split == split).sum() for split in ("val", "test", "train")
        ] == expected


def leakage_safe_split(pairs):
    train, val, test = (
        set(pairs.perturbation[pairs.split == split])
        for split in ("train", "val", "test")
    )
    assert not pairs.duplicated(list(PAIR_KEYS)).any()
    assert (
        val
        and val | test <= train
        and not val & test
        and abs(len(val) - len(test)) <= 1
    )
    assert all(
        (group.split != "train").sum() <= 3 * len(group) // 10
        for _, group in pairs.groupby("dataset")
    )


def enough_shards(summary):
    assert (summary.n_shards * 200_000 >= summary.n_rows).all() and (
        summary.n_shards <= summary.n_rows
    ).all()


def one_hash_per_group(runs):
    assert runs.config_hash.str.fullmatch("[0-9a-f]{16}").all()
    assert (
        runs.config_hash.nunique()
        == runs.first_run.nunique()
        == runs.groupby(["config_hash", "first_run"]).ngroups
    )


def assert_contiguous_batches(rows, batch_size):
    assert rows.slot.between(0, batch_size - 1).all()
    assert sorted(rows.batch_no * batch_size + rows.slot) == list(range(len(rows)))
