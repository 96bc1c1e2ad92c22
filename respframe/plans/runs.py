"""Jobs that process sweep configs and the logs of completed runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.experiments import grids, results
from respframe.operators.sampling import thin
from respframe.session import scratch_folder, repartition_small_scan
from respframe.sources.tables import read_table

RANDOM_SEARCH_PROBABILITY = 0.3


def results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the logs of all evaluated runs into a ranked table, write it as CSV and return it."""
    runs_df = results.get_evaluated_runs(_read_run_logs(spark, data_dir))
    return results.write_results_table(runs_df, scratch_folder(spark, "results")).drop(
        "training_contexts", "model_args"
    )


def best_run_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best configuration by validation score and report its test score, for comparison plots."""
    return results.best_runs(
        results.get_evaluated_runs(_read_run_logs(spark, data_dir))
    )


def group_runs_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group runs that differ only in their random seed and could form an ensemble."""
    return results.config_groups(_read_run_logs(spark, data_dir))


def learning_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's learning curve, including its best validation error and throughput after warm-up."""
    return results.summarize_learning_curves(_read_run_logs(spark, data_dir))


def expand_config_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand every sweep config into its individual training runs."""
    return grids.expand_sweeps(_read_sweeps(spark, data_dir)).drop(
        "save_model", "data_config"
    )


def thin_config_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn grid search into random search by sampling each planned run with probability 0.3."""
    runs_df = grids.expand_sweeps(_read_sweeps(spark, data_dir)).select(*grids.RUN_KEY)
    return thin(runs_df, grids.RUN_KEY, RANDOM_SEARCH_PROBABILITY)


def validate_data_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the data configs of planned sweeps and report the folds each would produce."""
    return grids.check_data_configs(_read_sweeps(spark, data_dir))


def _read_run_files(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return read_table(spark, data_dir, "run_files").where(
        F.col("path").startswith(f"{folder}/")
    )


def _read_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(_read_run_files(spark, data_dir, "results"), "path")


def _read_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    return grids.parse_sweeps(_read_run_files(spark, data_dir, "configs"))
