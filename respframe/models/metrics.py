"""Evaluation metrics registered by name. Most are aggregate expressions, computed for all splits in one scoring pass.

A `TableMetric` can run any other computation. Rows are still scored only once, then materialized for reuse.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import update_wrapper

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from respframe.models.base import Model
from respframe.registry import Registry
from respframe.schema import require_columns
from respframe.session import materialize


class TableMetric:
    """Decorator for DataFrame-level metrics that need multiple passes, such as ranking or nested aggregation.

    The function receives all rows that have a prediction (with `value`, `prediction` and all other columns) and the
    names of the grouping columns that identify the model and split. It returns one `score` per group; any additional
    columns are logged with the score.
    """

    def __init__(self, compute: Callable[[DataFrame, list[str]], DataFrame]):
        self.compute = compute
        update_wrapper(self, compute)


Metric = Callable[[Column, Column], Column] | TableMetric
METRICS: Registry[Metric] = Registry("metric")

# Means of identical values can differ by floating-point error, so relative differences this small are ignored.
_RELATIVE_TOLERANCE = 1e-13


@METRICS.register("RMSE")
def rmse(truth: Column, prediction: Column) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(squared_error(truth, prediction)))


@METRICS.register("MAE")
def mae(truth: Column, prediction: Column) -> Column:
    """The mean absolute error."""
    return F.avg(F.abs(truth - prediction))


@METRICS.register("R2")
def r2(truth: Column, prediction: Column) -> Column:
    """Return the coefficient of determination. If `truth` is constant, return 1 for a perfect fit and 0 otherwise."""
    is_perfect_fit = F.max(F.abs(truth - prediction)) <= _RELATIVE_TOLERANCE * F.abs(
        F.max(truth)
    )
    score = 1 - F.try_divide(F.avg(squared_error(truth, prediction)), F.var_pop(truth))
    return F.when(_is_constant(truth), is_perfect_fit.cast("double")).otherwise(score)


@METRICS.register("Pearson")
def pearson(truth: Column, prediction: Column) -> Column:
    """Return the Pearson correlation coefficient, or NaN if either column is constant."""
    correlation = F.try_divide(
        F.covar_pop(truth, prediction), F.sqrt(F.var_pop(truth) * F.var_pop(prediction))
    )
    return F.when(_is_constant(truth) | _is_constant(prediction), math.nan).otherwise(
        correlation
    )


def squared_error(truth: Column, prediction: Column) -> Column:
    return (truth - prediction) * (truth - prediction)


def evaluate(
    scored: DataFrame,
    by: Sequence[str],
    metrics: Registry[Metric] = METRICS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute each metric (rounded to 4 decimals) and any `extra` aggregates per group.

    `n_rows` counts the rows with a prediction, and `n_left_out` counts those without one.
    """
    table_metrics = {
        name: metric
        for name, metric in metrics.items()
        if isinstance(metric, TableMetric)
    }
    agg_metrics = [
        (name, metric) for name, metric in metrics.items() if name not in table_metrics
    ]
    if table_metrics:
        scored = materialize(scored)
    prediction = F.col("prediction")
    truth = F.when(prediction.isNotNull(), F.col("value"))
    scores = scored.groupBy(*by).agg(
        F.count(prediction).alias("n_rows"),
        *[
            _round_score(metric(truth, prediction)).alias(name)
            for name, metric in agg_metrics
        ],
        F.count_if(prediction.isNull()).alias("n_left_out"),
        *extra,
    )
    # Wrap the grouping columns in a struct to make the join null-safe.
    join_key = {"_group": F.struct(F.lit(0), *by)}
    for name, metric in table_metrics.items():
        result = metric.compute(scored.where(prediction.isNotNull()), list(by))
        require_columns(result, [*by, "score"], f"the result of the metric {name}")
        result = result.withColumns(
            join_key | {"score": _round_score(F.col("score"))}
        ).withColumnRenamed("score", name)
        scores = (
            scores.withColumns(join_key)
            .join(result.drop(*by), "_group", "left")
            .drop("_group")
        )
    return scores


def leaderboard(
    models: Mapping[str, Model],
    held_out: DataFrame,
    metrics: Registry[Metric] = METRICS,
) -> DataFrame:
    """Evaluate fitted models per `model_id` and `split` in a single pass over the held-out rows."""
    columns = held_out.columns
    for model_idx, model in enumerate(models.values()):
        held_out = model.predict(held_out).withColumnRenamed(
            "prediction", f"prediction_{model_idx}"
        )
    predictions = [
        F.col(f"prediction_{model_idx}").alias(name)
        for model_idx, name in enumerate(models)
    ]
    scored = held_out.unpivot(columns, predictions, "model_id", "prediction")
    return (
        evaluate(scored, ["model_id", "split"], metrics)
        .where(F.col("n_rows") > 0)
        .drop("n_left_out")
    )


def error_aggregates() -> list[Column]:
    """Return the aggregates `n_rows`, `sum_sq` and `rmse`. The first two are additive across groups and increments."""
    n_rows = F.count("*")
    sum_sq = F.sum(squared_error(F.col("value"), F.col("prediction")))
    return [
        n_rows.alias("n_rows"),
        sum_sq.alias("sum_sq"),
        F.sqrt(sum_sq / n_rows).alias("rmse"),
    ]


def errors_by_context(scored: DataFrame) -> DataFrame:
    """Aggregate the errors of rows with a prediction per context (scope 'context') and overall (scope 'all')."""
    scope = (
        F.when(F.grouping("context") == 1, "all").otherwise("context").alias("scope")
    )
    totals = (
        scored.where(F.col("prediction").isNotNull())
        .rollup("context")
        .agg(scope, *error_aggregates())
    )
    return totals.select(
        "scope",
        F.coalesce("context", F.lit("")).alias("context"),
        "n_rows",
        "sum_sq",
        "rmse",
    )


def _round_score(score: Column) -> Column:
    """Round to 4 decimals, adding an epsilon so that ties round consistently regardless of summation order."""
    return F.round(score + 1e-10, 4)


def _is_constant(column: Column) -> Column:
    return F.max(column) - F.min(column) <= _RELATIVE_TOLERANCE * F.abs(F.max(column))
