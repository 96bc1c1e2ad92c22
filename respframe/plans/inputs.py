"""Shared helpers that load job inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.functions.numbers import is_finite
from respframe.models.network.weights import Network
from respframe.operators.labels import count_rows_by_pair, label_rows, pair_splits
from respframe.sources.tables import read_table, source_hash

# Default saved network for jobs that use a single model.
PRODUCTION_MODEL = "net_a"
PRODUCTION_TRIAL = 13


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_splits(read_table(spark, data_dir, "split_labels"))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response to the `split` label of its context-perturbation pair."""
    return label_rows(responses(spark, data_dir), labelled_pairs(spark, data_dir))


def labelled_counts(spark: SparkSession, data_dir: str, *group_cols: str) -> DataFrame:
    """Count the labelled rows by pair and `group_cols`, for jobs that only need counts."""
    return count_rows_by_pair(
        responses(spark, data_dir), labelled_pairs(spark, data_dir), group_cols
    )


def labelled_source_hash(spark: SparkSession, data_dir: str) -> str:
    return source_hash(spark, data_dir, "responses", "split_labels")


def modelling_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows with a finite value, used for model training and evaluation."""
    return labelled_rows(spark, data_dir).where(is_finite("value"))


def filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    return df.where(F.col("split").isin(*splits))


def load_saved_network(
    spark: SparkSession, data_dir: str, model: str = PRODUCTION_MODEL
) -> Network:
    return Network.restore_trial(
        read_table(spark, data_dir, "model_weights"), model, PRODUCTION_TRIAL
    )


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[name.lower() for name in df.columns])
