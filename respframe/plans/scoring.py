"""Jobs that generate and evaluate predictions from baseline models and saved networks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.experiments import exports
from respframe.experiments.evaluation import evaluate_networks
from respframe.models import METRICS, MODELS, create_model, leaderboard, table_metrics
from respframe.models.baselines import fit_baselines
from respframe.models.ensembles import ensemble_predictions
from respframe.models.metrics import errors_by_context
from respframe.models.network.scoring import Scorer, score_rows, with_features
from respframe.models.network.weights import Network
from respframe.plans.inputs import (
    PRODUCTION_MODEL,
    lower_case_columns,
    modelling_rows,
    filter_splits,
    responses,
    load_saved_network,
)
from respframe.reporting import log_metrics
from respframe.schema import RESPONSE_COLUMNS
from respframe.session import scratch_folder
from respframe.sources.tables import read_table

BASELINES = ("global_mean", "readout_mean", "control_value")
LINEAR_MODEL = "net_c"
EXPORT_CONDITIONS = exports.Conditions(dataset="atlas_p1", log_dose=1.0, time_h=24.0)


def readout_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout row using the training mean for its context and readout."""
    return _baseline_predictions(spark, data_dir, "readout_mean")


def control_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout row using the mean control value for its context and readout (a no-effect baseline)."""
    return _baseline_predictions(spark, data_dir, "control_value")


def baseline_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three baselines on the val and test splits using the standard metrics and maximum error.

    All models are fitted in one pass over the training rows and evaluated in one pass over the holdout rows.
    """
    metrics = METRICS.copy()

    @metrics.register("max_error")
    def max_error(y_true: Column, y_pred: Column) -> Column:
        """The maximum absolute error."""
        return F.max(F.abs(y_true - y_pred))

    log_metrics("Compared models", {name: MODELS.describe(name) for name in BASELINES})
    log_metrics("Metrics", {name: metrics.describe(name) for name in metrics.names()})
    modelling_df = modelling_rows(spark, data_dir)
    models = {name: create_model(name) for name in BASELINES}
    fit_baselines(models.values(), filter_splits(modelling_df, "train"))
    return lower_case_columns(
        leaderboard(models, filter_splits(modelling_df, "val", "test"), metrics)
    )


def network_input_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six input embeddings of a saved network's first layer for every row it can score."""
    network = load_saved_network(spark, data_dir, LINEAR_MODEL)
    return with_features(
        responses(spark, data_dir), network, keep_unknown=False
    ).select("row_id", "features")


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a saved network and score every row whose dataset, context and readout are in its vocabulary."""
    return score_rows(
        responses(spark, data_dir), load_saved_network(spark, data_dir)
    ).select("row_id", "prediction")


def context_validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a saved network's validation RMSE, overall and per context."""
    scorer = Scorer([load_saved_network(spark, data_dir)])
    return errors_by_context(
        scorer.with_prediction(filter_splits(modelling_rows(spark, data_dir), "val"))
    )


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved network on the current val and test rows, and write its evaluation log."""
    weights_df = read_table(spark, data_dir, "model_weights")
    holdout_df = filter_splits(modelling_rows(spark, data_dir), "val", "test")
    return lower_case_columns(
        evaluate_networks(weights_df, holdout_df, scratch_folder(spark, "evaluations"))
    )


def evaluate_rank_and_group_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved network's Spearman and mean per-profile Pearson scores; log them with the standard metrics."""
    metrics = METRICS.copy()
    metrics.add("spearman", table_metrics.spearman)
    metrics.add("profile_pearson", table_metrics.profile_pearson)
    weights_df = read_table(spark, data_dir, "model_weights")
    holdout_df = filter_splits(modelling_rows(spark, data_dir), "val", "test").select(
        *RESPONSE_COLUMNS, "split"
    )
    scores_df = evaluate_networks(
        weights_df, holdout_df, scratch_folder(spark, "evaluations"), metrics
    )
    return scores_df.select(
        "model", "trial", "split", "n_rows", "spearman", "n_profiles", "profile_pearson"
    )


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row with all trials of each saved model, and return the mean and standard deviation."""
    scored_df = ensemble_predictions(
        responses(spark, data_dir), read_table(spark, data_dir, "model_weights")
    )
    return scored_df.select("model", "row_id", "n_trials", "prediction", "std_dev")


def export_ensemble_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ensemble predictions for every context, informative perturbation and readout, measured or not."""
    weights_df = read_table(spark, data_dir, "model_weights").where(
        F.col("model") == PRODUCTION_MODEL
    )
    networks_by_trial = {
        trial: network
        for (_, trial), network in Network.restore_all(weights_df).items()
    }
    out_dir = scratch_folder(spark, "export")
    return exports.export_predictions(
        networks_by_trial, responses(spark, data_dir), EXPORT_CONDITIONS, out_dir
    )


def export_learned_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each saved model's context and perturbation embeddings as JSON, then read them back."""
    path = scratch_folder(spark, "vectors")
    exports.write_vectors(
        exports.extract_learned_vectors(read_table(spark, data_dir, "model_weights")),
        path,
    )
    return exports.read_vectors(spark, path)


def _baseline_predictions(
    spark: SparkSession, data_dir: str, model_id: str
) -> DataFrame:
    modelling_df = modelling_rows(spark, data_dir)
    model = create_model(model_id).fit(filter_splits(modelling_df, "train"))
    holdout_df = filter_splits(modelling_df, "val", "test").select(
        "row_id", "split", "value", "context", "readout"
    )
    return model.predict(holdout_df).drop("context", "readout")
