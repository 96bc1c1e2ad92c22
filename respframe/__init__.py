"""Prepare, store, model and evaluate perturbation-response experiments on Apache Spark."""

import sys

from pyspark import cloudpickle

from respframe.models import (
    METRICS,
    MODELS,
    Model,
    TableMetric,
    create_model,
    list_models,
    load_trained_model,
)
from respframe.operators.embeddings import Embedding
from respframe.operators.labels import Folds, three_folds, two_folds
from respframe.operators.matrix import Matrix
from respframe.operators.preprocessing import PREPROCESSINGS
from respframe.operators.vocabulary import Vocabulary
from respframe.schema import CONTROL
from respframe.session import get_session, release_scratch
from respframe.sources.contexts import ContextCache, ContextRegistry
from respframe.sources.store import ShardStore
from respframe.sources.store_batches import store_batches

__all__ = [
    "CONTROL",
    "METRICS",
    "MODELS",
    "PREPROCESSINGS",
    "ContextCache",
    "ContextRegistry",
    "Embedding",
    "Folds",
    "Matrix",
    "Model",
    "ShardStore",
    "TableMetric",
    "Vocabulary",
    "create_model",
    "get_session",
    "list_models",
    "load_trained_model",
    "release_scratch",
    "store_batches",
    "three_folds",
    "two_folds",
]

# Pickle the few executor-side functions by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
