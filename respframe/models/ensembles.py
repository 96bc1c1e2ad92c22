"""Ensemble predictions across trials of a model that differ only in random initialization."""

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.models.network.scoring import Scorer
from respframe.models.network.weights import Network
from respframe.operators.joins import join_lookup
from respframe.reporting import log_metrics
from respframe.schema import SYMBOL_KINDS
from respframe.session import collect_metadata

Trials = Mapping[tuple[str, int], Network]
_ENSEMBLE_FIELDS = "model: string, n_trials: long, prediction: double, std_dev: double"


def compare_vocabularies(model_weights: DataFrame) -> DataFrame:
    """Count vocabulary differences per model, trial and layer against the model's lowest-numbered trial."""
    symbols = model_weights.where(F.col("layer").isin(*SYMBOL_KINDS)).drop(
        "weights", "bias"
    )
    reference_trials = symbols.groupBy("model").agg(F.min("trial").alias("trial"))
    reference_symbols = symbols.join(reference_trials, ["model", "trial"], "left_semi")
    reference_sizes = reference_symbols.groupBy("model", "layer").agg(
        F.count("*").alias("n_first")
    )
    reference_codes = reference_symbols.select(
        "model", "layer", "symbol", F.col("row_no").alias("first_code")
    )
    counts = (
        join_lookup(symbols, reference_codes, ["model", "layer", "symbol"])
        .groupBy("model", "trial", "layer")
        .agg(
            F.count("*").alias("n_symbols"),
            F.count("first_code").alias("n_shared"),
            F.count_if(F.col("first_code") != F.col("row_no")).alias("n_recoded"),
        )
    )
    n_missing = F.coalesce("n_first", F.lit(0)) - F.col("n_shared")
    n_extra = F.col("n_symbols") - F.col("n_shared")
    return join_lookup(counts, reference_sizes, ["model", "layer"]).select(
        "model",
        "trial",
        "layer",
        "n_symbols",
        n_missing.alias("n_missing"),
        n_extra.alias("n_extra"),
        "n_recoded",
        (n_missing + n_extra + F.col("n_recoded") == 0).alias("is_equal"),
    )


def find_vocabulary_mismatches(model_weights: DataFrame) -> list[str]:
    mismatched = (
        compare_vocabularies(model_weights)
        .where(~F.col("is_equal"))
        .select("model")
        .distinct()
    )
    return sorted(row.model for row in collect_metadata(mismatched, "models"))


def mean_and_std_dev(predictions: Sequence[Column]) -> list[Column]:
    """Return the mean (`prediction`) and sample standard deviation (`std_dev`, null for one trial) across trials."""
    mean = sum(predictions) / len(predictions)
    sum_squares = sum(
        (prediction - mean) * (prediction - mean) for prediction in predictions
    )
    return [
        mean.alias("prediction"),
        F.sqrt(F.try_divide(sum_squares, F.lit(len(predictions) - 1))).alias("std_dev"),
    ]


def ensemble_predictions(rows: DataFrame, model_weights: DataFrame) -> DataFrame:
    """Return one row per model and scorable input row, with `n_trials`, `prediction` and `std_dev`.

    Models whose trials have mismatched vocabularies cannot be ensembled, so they are logged and skipped.
    """
    mismatched = find_vocabulary_mismatches(model_weights)
    log_metrics("Ensembles", {"models_with_differing_vocabularies": mismatched})
    trials = {
        key: network
        for key, network in Network.restore_all(model_weights).items()
        if key[0] not in mismatched
    }

    ensembles = []
    for model, members in groupby(enumerate(trials), lambda member: member[1][0]):
        predictions = [F.col("predictions")[index] for index, _ in members]
        size = F.lit(len(predictions)).cast("long")
        ensembles.append(
            F.struct(
                F.lit(model).alias("model"),
                size.alias("n_trials"),
                *mean_and_std_dev(predictions),
            )
        )
    entries = F.array(ensembles).cast(f"array<struct<{_ENSEMBLE_FIELDS}>>")
    scored = Scorer(list(trials.values())).with_predictions(rows) if trials else rows
    return scored.select(*rows.columns, F.inline(entries)).where(
        F.col("prediction").isNotNull()
    )


def trial_predictions(rows: DataFrame, trials: Trials) -> DataFrame:
    """Score the input in a single pass, returning one `prediction` row per input row and (`model`, `trial`)."""
    entries = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(trial).cast("long").alias("trial"),
            F.col("predictions")[index].alias("prediction"),
        )
        for index, (model, trial) in enumerate(trials)
    ]
    return (
        Scorer(list(trials.values()))
        .with_predictions(rows)
        .select(*rows.columns, F.inline(F.array(entries)))
    )
