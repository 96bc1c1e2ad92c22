"""Metrics computed over all predictions in a split. They require extra passes, so register only the ones you need."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from respframe.functions.numbers import nan_to_null
from respframe.models.metrics import TableMetric, pearson
from respframe.operators.ranks import with_average_ranks
from respframe.schema import PAIR_KEYS


@TableMetric
def spearman(scored: DataFrame, by: list[str]) -> DataFrame:
    """Compute the exact Spearman rank correlation of true and predicted values. Ties get their average rank."""
    ranked = with_average_ranks(
        scored.select(*by, "value", "prediction"),
        {"value": "true", "prediction": "predicted"},
        by,
    )
    return ranked.groupBy(by).agg(
        pearson(F.col("true"), F.col("predicted")).alias("score")
    )


@TableMetric
def profile_pearson(scored: DataFrame, by: list[str]) -> DataFrame:
    """Compute the Pearson correlation within each (dataset, context, perturbation) profile and return the mean.

    Profiles with constant true or predicted values are excluded; `n_profiles` counts the remaining ones.
    """
    correlation = nan_to_null(pearson(F.col("value"), F.col("prediction"))).alias(
        "correlation"
    )
    profiles = scored.groupBy(*dict.fromkeys([*by, *PAIR_KEYS])).agg(correlation)
    mean_correlation = F.coalesce(F.avg("correlation"), F.lit(math.nan))
    return profiles.groupBy(by).agg(
        F.count("correlation").alias("n_profiles"), mean_correlation.alias("score")
    )
