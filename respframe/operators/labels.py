"""Carry the splits of a split table over to response rows, and divide labelled rows into folds."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.functions.numbers import nan_to_null
from respframe.operators.joins import join_lookup
from respframe.schema import COVARIATES, PAIR_KEYS
from respframe.session import materialize_with_metrics

Terms = str | Sequence[str]


class Folds(NamedTuple):
    """Disjoint parts of one data set. A fold that wasn't asked for is None."""

    train: DataFrame
    val: DataFrame | None = None
    test: DataFrame | None = None


def distinct_sample_annotations(rows: DataFrame) -> DataFrame:
    """The distinct experimental conditions of each raw file: all that splitting needs to know of the rows."""
    return rows.select(
        "source_file",
        *PAIR_KEYS,
        *[nan_to_null(name).alias(name) for name in COVARIATES],
    ).distinct()


def pair_splits(split_labels: DataFrame) -> DataFrame:
    """One split per (dataset, context, perturbation). Where a hand-edited table conflicts, its first line wins."""
    # Aggregating numbers instead of the split's text keeps this a hash aggregation.
    first = {
        name: F.min(F.when(F.col("split") == name, F.col("label_id")))
        for name in ("val", "test")
    }
    split = F.coalesce(
        *[F.when(line == F.min("label_id"), name) for name, line in first.items()],
        F.lit("train"),
    )
    return split_labels.groupBy(*PAIR_KEYS).agg(split.alias("split"))


def label_rows(
    rows: DataFrame, pairs: DataFrame, keep_unlabelled: bool = False
) -> DataFrame:
    """Add each pair's `split` to all its rows, whatever their dose and time. Others are dropped or get null."""
    return join_lookup(
        rows,
        pairs.select(*PAIR_KEYS, "split"),
        PAIR_KEYS,
        "left" if keep_unlabelled else "inner",
    )


def count_rows_by_pair(
    rows: DataFrame,
    pairs: DataFrame,
    by: Sequence[str] = (),
    keep_unlabelled: bool = False,
) -> DataFrame:
    """`n_rows` and `split` per pair and `by` columns. Counting comes first, so no response row is ever shuffled."""
    return label_rows(
        rows.groupBy(*by, *PAIR_KEYS).agg(F.count("*").alias("n_rows")),
        pairs,
        keep_unlabelled,
    )


def count_unlabelled_rows(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per raw file, the rows and pairs that the split table lacks."""
    counts = count_rows_by_pair(rows, pairs, ["source_file"], keep_unlabelled=True)
    lost = F.col("split").isNull()
    return counts.groupBy("source_file").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(lost, F.col("n_rows")).otherwise(0)).alias("n_lost"),
        F.count_if(lost).alias("n_lost_pairs"),
    )


def match_names(frame: DataFrame, terms: Terms, name: str = "context") -> DataFrame:
    """The distinct values of column `name` that the terms select. A term that selects nothing is an error.

    A term equal to a value selects only that value; any other term selects all values that contain it.
    """
    terms = [terms] if isinstance(terms, str) else list(terms)
    value = F.col(name)
    # 0: not found, 1: found as a part, 2: found whole.
    closeness = [
        F.max(value.contains(term).cast("int") + (value == term).cast("int"))
        for term in terms
    ]
    names, found = materialize_with_metrics(
        frame.select(name).distinct(), closeness=F.array(closeness)
    )
    selected = F.lit(False)
    for term, how_close in zip(terms, found["closeness"]):
        if not how_close:
            raise ValueError(f"no {name} matches {term!r}")
        selected |= (value == term) if how_close == 2 else value.contains(term)
    return names.where(selected)


def with_fold(
    rows: DataFrame, held_out: Sequence[str], targets: DataFrame | None = None
) -> DataFrame:
    """Add `fold`: a row's split if that is among `held_out` and its context is a target, else 'train'.

    `targets` is a table of distinct contexts; without it every context is one. Other contexts give all their rows
    to training, which is the setting of transfer learning.
    """
    is_held_out = F.col("split").isin(*held_out)
    marked = rows
    if targets is not None:
        marked = join_lookup(
            rows, targets.withColumn("_is_target", F.lit(True)), "context"
        )
        is_held_out &= F.col("_is_target")
    return marked.select(
        *rows.columns,
        F.when(is_held_out, F.col("split")).otherwise("train").alias("fold"),
    )


def two_folds(rows: DataFrame, contexts: Terms | None = None) -> Folds:
    """Training and validation data, the latter from the named contexts or all. Stored test rows go to training."""
    return _build_folds(rows, ["val"], contexts)


def three_folds(rows: DataFrame, contexts: Terms | None = None) -> Folds:
    """Training, validation and test data, the last two from the named contexts or all."""
    return _build_folds(rows, ["val", "test"], contexts)


def _build_folds(
    rows: DataFrame, held_out: Sequence[str], contexts: Terms | None
) -> Folds:
    folded = with_fold(
        rows, held_out, None if contexts is None else match_names(rows, contexts)
    )
    return Folds(
        **{
            name: folded.where(F.col("fold") == name).drop("fold")
            for name in ("train", *held_out)
        }
    )
