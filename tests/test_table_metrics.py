import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from respframe import METRICS, TableMetric, create_model
from respframe.models import evaluate, leaderboard, table_metrics
from respframe.operators.ranks import with_average_ranks
from respframe.plans import scoring
from tests.comparison import final_plan, to_sorted_tuples


@pytest.fixture(scope="module")
def tied():
    """Return data heavily skewed to one group, with half the values tied and a mix of tied and unique predictions."""
    rng = np.random.default_rng(0)
    value = np.where(
        rng.random(20_000) < 0.5,
        rng.choice([0.0, -0.0], 20_000),
        rng.normal(size=20_000),
    )
    prediction = np.where(
        value > 1, value, np.round(value + rng.normal(size=20_000), 1)
    )
    groups = rng.choice(
        np.array(["large", "small", None]), 20_000, p=[0.98, 0.01, 0.01]
    )
    return pd.DataFrame(
        {"id": range(20_000), "split": groups, "value": value, "prediction": prediction}
    )


def test_ranks_match_pandas_without_partition_skew(spark, tied, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranked_df = with_average_ranks(
        spark.createDataFrame(tied).repartition(8),
        {"value": "a", "prediction": "b"},
        ["split"],
    )
    actual = (
        ranked_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("id")
    )
    expected = tied.groupby("split", dropna=False)[["value", "prediction"]].rank()
    np.testing.assert_array_equal(actual[["a", "b"]], expected)
    assert actual.task.value_counts().max() < len(tied) / 5


def test_registered_spearman_metric_matches_pandas(spark, frame, tied):
    metrics = METRICS.copy()
    metrics.add("Spearman", table_metrics.spearman)
    edge_cases = [
        (0, "constant", 1.0, 2.0),
        (0, "constant", 3.0, 2.0),
        (0, "small", 9.0, None),
        (0, "unscored", 1.0, None),
    ]
    scored_df = frame(
        "id long, split string, value double, prediction double", edge_cases
    ).union(spark.createDataFrame(tied))
    scores = dict(
        evaluate(scored_df, ["split"], metrics).select("split", "Spearman").collect()
    )
    assert math.isnan(scores.pop("constant")) and scores.pop("unscored") is None
    expected = {
        name: group.value.rank().corr(group.prediction.rank())
        for name, group in tied.fillna("").groupby("split")
    }
    assert {name or "": score for name, score in scores.items()} == pytest.approx(
        expected, abs=5e-5
    )
    assert evaluate(scored_df.limit(0), ["split"], metrics).isEmpty()
    with pytest.raises(ValueError, match="already defined"):
        metrics.add("Spearman", table_metrics.profile_pearson)


def test_custom_metric_receives_all_input_columns(frame):
    metrics = METRICS.copy()

    @metrics.register("WorstContext")
    @TableMetric
    def worst_context_mae(scored_df, by):
        """The mean absolute error of the context that is predicted worst."""
        errors_df = scored_df.groupBy(*by, "context").agg(
            F.avg(F.abs(F.col("value") - F.col("prediction"))).alias("error")
        )
        return errors_df.groupBy(by).agg(F.max("error").alias("score"))

    values = [("a", 0.0), ("a", 2.0), ("b", 7.0)]
    df = frame(
        "context string, value double, readout string, split string",
        [(*row, "r", "val") for row in values],
    )
    models = {
        "mean": create_model("global_mean").fit(
            df.withColumn("perturbation", F.lit("p"))
        )
    }
    assert to_sorted_tuples(
        leaderboard(models, df, metrics), "model_id", "WorstContext"
    ) == [("mean", 4)]
    assert metrics.describe("WorstContext").startswith("The mean absolute error")
    metrics.add(
        "Nameless", TableMetric(lambda scored_df, by: scored_df.groupBy(by).count())
    )
    with pytest.raises(ValueError, match="Nameless lacks the columns"):
        leaderboard(models, df, metrics)


def test_evaluation_logs_include_custom_and_standard_metrics(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(scoring, "scratch_folder", lambda *_: str(tmp_path))
    scores = scoring.evaluate_rank_and_group_metrics(spark, data_dir).collect()
    for row in scores:
        (path,) = tmp_path.glob(f"{row.model}-*/trial_{row.trial}/evaluation_log.json")
        logged = {
            name: by_split[row.split]
            for name, by_split in json.loads(path.read_text()).items()
        }
        assert (logged["spearman"], logged["profile_pearson"]) == (
            row.spearman,
            row.profile_pearson,
        ) and logged["RMSE"]
    assert len(scores) == 12 and "spearman" not in METRICS.names()


def test_each_column_is_ranked_once(spark):
    df = spark.range(3000).selectExpr("id % 1000 AS x", "-id AS y", "id % 3 AS z")
    ranked_df = with_average_ranks(df, {"x": "a", "y": "b", "z": "c"})
    assert final_plan(ranked_df).count("Window [") == 3
    assert all(
        (row.a, row.b, row.c) == (3 * row.x + 2, 3000 + row.y, 1000 * row.z + 500.5)
        for row in ranked_df.collect()
    )
