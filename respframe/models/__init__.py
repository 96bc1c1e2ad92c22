"""Response models and metrics. Importing this package registers the built-in implementations."""

from respframe.models.base import (
    MODELS,
    Model,
    NotFittedError,
    create_model,
    list_models,
    load_trained_model,
)
from respframe.models.baselines import ControlValue, GlobalMean, ReadoutMean
from respframe.models.metrics import METRICS, TableMetric, evaluate, leaderboard
from respframe.models.regressors import BoostedTrees, FeatureRegressor, LeastSquares

__all__ = [
    "METRICS",
    "MODELS",
    "BoostedTrees",
    "ControlValue",
    "FeatureRegressor",
    "GlobalMean",
    "LeastSquares",
    "Model",
    "NotFittedError",
    "ReadoutMean",
    "TableMetric",
    "create_model",
    "evaluate",
    "leaderboard",
    "list_models",
    "load_trained_model",
]
