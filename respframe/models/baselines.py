"""Baseline models that predict training means. Any useful learned model should outperform them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.models.base import MODELS, Model
from respframe.operators.joins import join_lookup
from respframe.schema import CONTROL
from respframe.session import materialize

_GROUP_KEYS = ("context", "readout")
_SUMMARY_SCHEMA = "context string, readout string, n long, mean double, n_controls long, control_mean double"


class MeanBaseline(Model):
    """Base class for models that only need training counts and means per context and readout."""

    _summary: DataFrame

    def _fit(
        self, train: DataFrame, val: DataFrame | None, run_dir: str | None
    ) -> None:
        fit_baselines([self], train)

    def _save_state(self, path: str) -> None:
        files.replace_table(self._summary, f"{path}/means")

    def _load_state(self, spark: SparkSession, path: str) -> None:
        self._summary = spark.read.schema(_SUMMARY_SCHEMA).parquet(
            files.escape_glob(f"{path}/means")
        )


def fit_baselines(models: Iterable[MeanBaseline], train: DataFrame) -> None:
    """Fit any number of baselines with one pass over the training rows."""
    control_value = F.when(F.col("perturbation") == CONTROL, F.col("value"))
    summary = materialize(
        train.groupBy(*_GROUP_KEYS).agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.count(control_value).alias("n_controls"),
            F.avg(control_value).alias("control_mean"),
        )
    )
    for model in models:
        model._summary, model.is_fitted = summary, True


@MODELS.register("global_mean")
class GlobalMean(MeanBaseline):
    """Predicts the mean of all training values."""

    def _predict(self, rows: DataFrame) -> DataFrame:
        mean = self._summary.select(
            F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n"))
        )
        return rows.withColumn("prediction", mean.scalar())


@MODELS.register("readout_mean")
class ReadoutMean(MeanBaseline):
    """Predicts the training mean per context and readout, falling back to the mean of group means (`is_fallback`)."""

    def _predict(self, rows: DataFrame) -> DataFrame:
        means = self._summary.select(*_GROUP_KEYS, F.col("mean").alias("_mean"))
        prediction = F.coalesce("_mean", self._summary.select(F.avg("mean")).scalar())
        return join_lookup(rows, means, _GROUP_KEYS).select(
            *rows.columns,
            prediction.alias("prediction"),
            F.col("_mean").isNull().alias("is_fallback"),
        )


@MODELS.register("control_value")
class ControlValue(MeanBaseline):
    """Predicts no effect, using the mean of the `n_controls` training controls with the same context and readout."""

    def _predict(self, rows: DataFrame) -> DataFrame:
        controls = self._summary.select(
            *_GROUP_KEYS, "n_controls", F.col("control_mean").alias("prediction")
        )
        n_controls = F.coalesce("n_controls", F.lit(0)).alias("n_controls")
        return join_lookup(rows, controls, _GROUP_KEYS).select(
            *rows.columns, n_controls, "prediction"
        )
