"""Analyse training run logs, represented as one (path, body) row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.experiments.grids import config_digest, short_hash, target_contexts
from respframe.functions.documents import field, parse_json_object
from respframe.models.network.model import EPOCHS_LOG
from respframe.operators.joins import join_lookup
from respframe.operators.ordering import with_sorted_position
from respframe.reporting import log_metrics
from respframe.session import materialize, materialize_with_metrics
from respframe.sources.text_files import read_documents

TRAINING_LOG = "training_log.json"
EVALUATION_LOG = "evaluation_log.json"
CURRENT_SWEEP = "current_sweep.json"

LOGGED_METRICS = ("RMSE", "MAE", "R2", "Pearson")
# Metrics used to rank runs, in order of precedence, mapped to whether lower is better.
RANKING_METRICS = {"RMSE": True, "MAE": True, "R2": False}
COMPARISON_KEYS = ("target_contexts", "preprocessing_type")
_HELD_OUT_SPLITS = ("test", "val")


def parse_logs(run_files: DataFrame, *file_names: str) -> DataFrame:
    """Parse the named files into (`run_dir`, `name`, `log`) rows. `log` is null if a file cannot be parsed."""
    file_name = F.substring_index("path", "/", -1)
    run_dir = _parent_path(F.col("path"))
    log_files = run_files.where(file_name.isin(*file_names))
    return log_files.select(
        run_dir.alias("run_dir"),
        file_name.alias("name"),
        parse_json_object("body").alias("log"),
    )


def read_current_run_files(
    spark: SparkSession, results_root: str, *file_names: str
) -> DataFrame:
    """Read the named files under `results_root` as (path, body) rows, excluding the logs of superseded runs.

    A run is superseded if the `sweep_id` in its training log differs from its results directory's current sweep.
    """
    run_files = read_documents(
        spark,
        results_root,
        f"{{{','.join({*file_names, TRAINING_LOG, CURRENT_SWEEP})}}}",
    )
    sweep_id = field("log", "sweep_id")
    sweeps = parse_logs(run_files, CURRENT_SWEEP).select(
        F.col("run_dir").alias("sweep_dir"), sweep_id.alias("current")
    )
    runs = parse_logs(run_files, TRAINING_LOG).withColumn(
        "sweep_dir", _parent_path(_parent_path(F.col("run_dir")))
    )
    stale_runs = (
        runs.join(sweeps, "sweep_dir")
        .where(sweep_id != F.col("current"))
        .select("run_dir")
    )
    log_files = run_files.where(F.substring_index("path", "/", -1).isin(*file_names))
    return (
        log_files.withColumn("run_dir", _parent_path(F.col("path")))
        .join(stale_runs, "run_dir", "anti")
        .drop("run_dir")
    )


def get_evaluated_runs(run_files: DataFrame) -> DataFrame:
    """Return the settings and scores, such as `rmse_val`, of each run that has both logs and a held-out split."""
    logs, counts = materialize_with_metrics(
        parse_logs(run_files, TRAINING_LOG, EVALUATION_LOG).select(
            "run_dir",
            "name",
            F.col("log").isNotNull().alias("is_readable"),
            _settings_struct(),
            _scores_struct(),
        ),
        files=F.count("*"),
        unreadable=F.count_if(~F.col("is_readable")),
    )
    log_metrics("Run logs", counts)
    settings = logs.where(F.col("name") == TRAINING_LOG).select("run_dir", "settings.*")
    scores = logs.where(
        (F.col("name") == EVALUATION_LOG) & F.col("is_readable")
    ).select("run_dir", "scores.*")
    return settings.where(F.col("target_contexts") != "").join(scores, "run_dir")


def write_results_table(runs: DataFrame, csv_path: str) -> DataFrame:
    """Rank runs within each comparison group, write a sorted CSV, and return the runs with their rank as `place`.

    Scores that are null for any run are ignored when ranking, and columns containing nulls are omitted from the CSV.
    """
    has_nulls = (
        runs.agg(
            *[F.bool_or(F.col(name).isNull()).alias(name) for name in runs.columns]
        )
        .first()
        .asDict()
    )
    sort_cols = [
        F.asc(name) if lower_is_better else F.desc(name)
        for metric, lower_is_better in RANKING_METRICS.items()
        for split in _HELD_OUT_SPLITS
        if not has_nulls[name := _score_name(metric, split)]
    ]
    ranked_df = with_sorted_position(
        runs, "place", [*sort_cols, "run_dir"], COMPARISON_KEYS
    )
    ranked_df = ranked_df.withColumn("place", F.col("place") + 1)
    output_df = ranked_df.drop(
        *[name for name, col_has_nulls in has_nulls.items() if col_has_nulls]
    )
    files.write_csv(output_df.orderBy(*COMPARISON_KEYS, "place"), csv_path)
    return ranked_df


def process_results(spark: SparkSession, results_root: str) -> DataFrame:
    """Read logs recursively from `results_root` and write 'results.csv' and 'best_runs.csv' to that directory."""
    runs = get_evaluated_runs(
        read_current_run_files(spark, results_root, TRAINING_LOG, EVALUATION_LOG)
    )
    files.write_csv(best_runs(runs), f"{results_root}/best_runs.csv")
    return write_results_table(runs, f"{results_root}/results.csv")


def best_runs(runs: DataFrame) -> DataFrame:
    """Return the best run on validation, with its test score, for each comparison group, model, trial and metric."""
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            (
                F.col(_score_name(metric, "val")) * (1 if lower_is_better else -1) + 0.0
            ).alias("loss"),
            *[
                F.col(_score_name(metric, split)).alias(f"{split}_score")
                for split in _HELD_OUT_SPLITS
            ],
        )
        for metric, lower_is_better in RANKING_METRICS.items()
    ]
    group_keys = [*COMPARISON_KEYS, "model_id", "trial"]
    scores = runs.select(
        *group_keys, "run_dir", F.inline(F.array(metric_structs))
    ).where(F.col("loss").isNotNull())
    best_df = scores.groupBy(*group_keys, "metric").agg(
        F.min(F.struct("loss", "run_dir", "val_score", "test_score")).alias("best"),
        F.count("*").alias("n_runs"),
    )
    return best_df.select(
        *group_keys,
        "metric",
        "best.run_dir",
        "best.val_score",
        "best.test_score",
        "n_runs",
    )


def config_groups(run_files: DataFrame) -> DataFrame:
    """Return each trained run with its `config_hash` and group size, grouping runs that differ only by trial."""
    logs = parse_logs(run_files, TRAINING_LOG).where(F.col("log").isNotNull())
    trial = field("log", "trial", "long")
    digest = config_digest("log")
    runs = materialize(
        logs.select("run_dir", trial.alias("trial"), digest.alias("digest"))
    )
    groups = runs.groupBy("digest").agg(
        F.min("run_dir").alias("first_run"),
        F.count("*").alias("n_runs"),
        F.count_distinct("trial").alias("n_trials"),
    )
    return join_lookup(runs, groups, "digest").select(
        "run_dir",
        "trial",
        short_hash("digest").alias("config_hash"),
        "first_run",
        "n_runs",
        "n_trials",
    )


def summarize_learning_curves(run_files: DataFrame) -> DataFrame:
    """Return each run's best validation error and mean throughput. Throughput excludes the first (warm-up) epoch."""
    logs = parse_logs(run_files, EPOCHS_LOG).select(
        "run_dir",
        field("log", "batch_size", "double").alias("batch_size"),
        field("log", "epochs", "array<variant>").alias("entries"),
    )
    entries = logs.select(
        "run_dir", "batch_size", F.posexplode("entries").alias("entry_no", "entry")
    )
    seconds = field("entry", "seconds", "double")
    metrics = {
        "train_rmse": field("entry", "train_rmse", "double"),
        "val_rmse": field("entry", "val_rmse", "double"),
        "throughput": F.when(
            seconds > 0,
            F.col("batch_size") * field("entry", "batches", "double") / seconds,
        ),
    }
    # A restart can log an epoch again, so deduplicate by keeping the latest entry.
    epochs = entries.groupBy(
        "run_dir", field("entry", "epoch", "long").alias("epoch")
    ).agg(
        *[F.max_by(metric, "entry_no").alias(name) for name, metric in metrics.items()]
    )
    best = F.min(F.when(F.col("val_rmse").isNotNull(), F.struct("val_rmse", "epoch")))
    warmup_throughput = F.min_by(
        "throughput", F.when(F.col("throughput").isNotNull(), F.col("epoch"))
    )
    return epochs.groupBy("run_dir").agg(
        F.count("*").alias("n_epochs"),
        F.max_by("train_rmse", "epoch").alias("last_train_rmse"),
        best["epoch"].alias("best_epoch"),
        best["val_rmse"].alias("best_val_rmse"),
        F.try_divide(
            F.sum("throughput") - warmup_throughput, F.count("throughput") - 1
        ).alias("rows_per_second"),
    )


def _parent_path(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*\z", "")


def _score_name(metric: str, split: str) -> str:
    return f"{metric.lower()}_{split}"


def _scores_struct() -> Column:
    score_cols = [
        field("log", f"{metric}.{split}", "double").alias(_score_name(metric, split))
        for metric in LOGGED_METRICS
        for split in _HELD_OUT_SPLITS
    ]
    return F.struct(score_cols).alias("scores")


def _settings_struct() -> Column:
    def extract_number(name: str) -> Column:
        return F.regexp_extract(
            field("log", name), r"-?[0-9.]+([eE][+-]?[0-9]+)?", 0
        ).try_cast("double")

    return F.struct(
        target_contexts(field("log", "data_config", "variant")).alias(
            "target_contexts"
        ),
        field("log", "data_config.preprocessing_type").alias("preprocessing_type"),
        field("log", "model_id").alias("model_id"),
        field("log", "trial", "long").alias("trial"),
        field("log", "data_config.training_contexts").alias("training_contexts"),
        field("log", "model_args").alias("model_args"),
        extract_number("training_time").alias("minutes"),
        extract_number("peak_memory").alias("peak_mb"),
    ).alias("settings")
