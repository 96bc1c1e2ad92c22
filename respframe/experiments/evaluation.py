"""Evaluate models and log each metric for each held-out split."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.experiments.data import DataConfig, DataSource
from respframe.experiments.grids import data_config_checks
from respframe.experiments.results import (
    EVALUATION_LOG,
    TRAINING_LOG,
    read_current_run_files,
    parse_logs,
)
from respframe.functions.documents import field
from respframe.functions.symbols import folder_name
from respframe.models.base import MODEL_FILE, Model, load_trained_model
from respframe.models.ensembles import trial_predictions
from respframe.models.metrics import METRICS, Metric, evaluate, squared_error
from respframe.models.network.weights import Network
from respframe.operators.joins import union_all
from respframe.operators.labels import Folds
from respframe.registry import Registry
from respframe.reporting import log_metrics
from respframe.session import collect_metadata, materialize, run_concurrently

MODEL_FOLDER = "model"
EvaluationLog = dict[str, dict[str, float | None]]


def mean_value(df: DataFrame) -> float | None:
    return df.agg(F.avg("value")).first()[0]


def evaluate_model(
    model: Model,
    folds: Folds,
    run_dir: str | None = None,
    train_mean: float | None = None,
) -> EvaluationLog:
    """Compute all registered metrics on the val and test folds in one pass, writing the log to `run_dir` if given.

    Besides the rounded metrics, the log contains the scored and excluded row counts and two unrounded sums of squared
    errors over the scored rows: one for the model and one for a baseline that always predicts the training mean.
    Pass `train_mean` to avoid recomputing that mean.
    """
    held_out = [
        df.withColumn("split", F.lit(name))
        for name, df in folds._asdict().items()
        if df is not None
    ][1:]
    scores = []
    if held_out:
        baseline = F.lit(
            mean_value(folds.train) if train_mean is None else train_mean
        ).cast("double")
        truth = F.col("value")
        prediction = F.col("prediction")
        aggs = [
            F.sum(squared_error(truth, prediction)).alias("sum_sq"),
            F.sum(F.when(prediction.isNotNull(), squared_error(truth, baseline))).alias(
                "baseline_sum_sq"
            ),
        ]
        scores = [
            row.asDict()
            for row in evaluate(
                model.predict(union_all(held_out)), ["split"], extra=aggs
            ).collect()
        ]
    evaluation = _to_evaluation_log(scores)
    if run_dir is not None:
        files.write_json(
            folds.train.sparkSession, f"{run_dir}/{EVALUATION_LOG}", evaluation
        )
    return evaluation


def reevaluate_runs(
    spark: SparkSession,
    results_root: str,
    source: DataSource | None = None,
    runs_at_once: int = 4,
) -> list[str]:
    """Re-evaluate each saved model under `results_root` on its config's current data and return the run directories.

    A model is included only if its `save_id` matches its run's training log and no later sweep has superseded the run.
    Data is loaded once per distinct data config. `source` is not required for data configs that reference a store.
    """
    if not files.is_folder(spark, results_root):
        raise NotADirectoryError(results_root)
    run_files = read_current_run_files(spark, results_root, TRAINING_LOG, MODEL_FILE)
    model_run_dir = F.regexp_replace("run_dir", f"/?{MODEL_FOLDER}$", "")
    save_id = field("log", "save_id")
    models = parse_logs(run_files, MODEL_FILE).select(
        model_run_dir.alias("run_dir"), save_id.alias("save_id")
    )
    runs = (
        parse_logs(run_files, TRAINING_LOG)
        .withColumn("save_id", save_id)
        .join(models, models.columns, "left_semi")
    )
    data_config = field("log", "data_config", "variant")
    run_dirs_by_config = defaultdict(list)
    configs = runs.select(
        "run_dir", F.to_json(data_config), *data_config_checks(data_config)
    )
    for name, *config in sorted(collect_metadata(configs, "runs")):
        run_dirs_by_config[DataConfig(*config)].append(f"{results_root}/{name}")

    for config, run_dirs in run_dirs_by_config.items():
        folds = _materialize_held_out_folds((source or DataSource(spark)).folds(config))
        reevaluate = partial(
            _reevaluate_run, folds=folds, train_mean=mean_value(folds.train)
        )
        run_concurrently(spark, reevaluate, run_dirs, runs_at_once)
    return sorted(
        run_dir for run_dirs in run_dirs_by_config.values() for run_dir in run_dirs
    )


def _materialize_held_out_folds(folds: Folds) -> Folds:
    return Folds(
        folds.train, *[None if df is None else materialize(df) for df in folds[1:]]
    )


def _reevaluate_run(run_dir: str, folds: Folds, train_mean: float | None) -> None:
    model = load_trained_model(folds.train.sparkSession, f"{run_dir}/{MODEL_FOLDER}")
    evaluate_model(model, folds, run_dir, train_mean)


def evaluate_networks(
    model_weights: DataFrame,
    held_out_df: DataFrame,
    logs_root: str,
    metrics: Registry[Metric] = METRICS,
) -> DataFrame:
    """Compute metrics per `split` for every network in a weight table in one pass, overwriting each network's log."""
    predictions = trial_predictions(held_out_df, Network.restore_all(model_weights))
    scores = materialize(evaluate(predictions, ["model", "trial", "split"], metrics))
    split_scores = F.collect_list(
        F.struct([name for name in scores.columns if name not in ("model", "trial")])
    )
    network_scores = scores.groupBy(folder_name("model"), "trial").agg(split_scores)
    for folder, trial, splits in collect_metadata(network_scores, "networks"):
        evaluation = _to_evaluation_log(
            [split.asDict() for split in splits], f"{folder}/trial_{trial}"
        )
        files.write_json(
            scores.sparkSession,
            f"{logs_root}/{folder}/trial_{trial}/{EVALUATION_LOG}",
            evaluation,
        )
    return scores.where(F.col("n_rows") > 0).drop("n_left_out")


def load_logged_scores(spark: SparkSession, results_root: str) -> DataFrame:
    """Return one row per run and scored split under `results_root`, with the parsed `training` log and metrics."""
    run_files = read_current_run_files(
        spark, results_root, TRAINING_LOG, EVALUATION_LOG
    )
    training_logs = parse_logs(run_files, TRAINING_LOG).select(
        "run_dir", F.col("log").alias("training")
    )
    metrics_map = F.col("log").cast("map<string, map<string, double>>")
    splits = parse_logs(run_files, EVALUATION_LOG).select(
        "run_dir",
        metrics_map.alias("figures"),
        F.explode(metrics_map["n_rows"]).alias("split", "n_rows"),
    )

    def get_metric(name: str) -> Column:
        return F.coalesce(
            F.col("figures")[name][F.col("split")], F.lit(math.nan)
        ).alias(name)

    score_cols = [
        get_metric(name)
        for name in (*dict(METRICS.items()), "sum_sq", "baseline_sum_sq")
    ]
    scores = splits.where(F.col("n_rows") > 0).select(
        "run_dir", "split", F.col("n_rows").cast("long"), *score_cols
    )
    return training_logs.join(scores, "run_dir")


def errors_by_argument(
    spark: SparkSession, results_root: str, arg_name: str, dtype: str
) -> DataFrame:
    """Return unrounded errors per value of a swept model argument. `selected` flags the best value on validation."""

    def max_for_split(split: str, metric: Column) -> Column:
        return F.max(F.when(F.col("split") == split, metric))

    n_rows = F.col("n_rows")
    arg_value = field("training", f"model_args.{arg_name}", dtype).alias(arg_name)
    scores_by_value = load_logged_scores(spark, results_root).groupBy(arg_value)
    errors = scores_by_value.agg(
        max_for_split("val", n_rows).alias("n_val"),
        max_for_split("test", n_rows).alias("n_test"),
        max_for_split("val", F.sqrt(F.col("baseline_sum_sq") / n_rows)).alias(
            "baseline_rmse"
        ),
        max_for_split("val", F.sqrt(F.col("sum_sq") / n_rows)).alias("val_rmse"),
        max_for_split("test", F.sqrt(F.col("sum_sq") / n_rows)).alias("test_rmse"),
    )
    errors = materialize(errors.fillna(0, ["n_val", "n_test"]))
    best_value = errors.select(F.min(F.struct("val_rmse", arg_name))[arg_name])
    return errors.withColumn("selected", F.col(arg_name) == best_value.scalar())


def _to_evaluation_log(
    scores: Iterable[Mapping[str, Any]], model_name: str = "the model"
) -> EvaluationLog:
    """Pivot per-split scores into metric -> split -> value. Non-finite values are invalid JSON and become null."""
    evaluation: EvaluationLog = {name: {} for name, _ in METRICS.items()}
    for split_scores in sorted(scores, key=lambda row: row["split"]):
        log_metrics(f"Evaluation of {model_name}", split_scores)
        for name, value in split_scores.items():
            if name != "split":
                is_finite = value is not None and math.isfinite(value)
                evaluation.setdefault(name, {})[split_scores["split"]] = (
                    value if is_finite else None
                )
    return evaluation
