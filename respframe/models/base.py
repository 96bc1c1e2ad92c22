"""Base class and registry for response models."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from respframe import files
from respframe.registry import Registry
from respframe.schema import DEFAULT_SEED

MODEL_FILE = "model.json"


class NotFittedError(RuntimeError):
    """Raised when a model is used before it is fitted or loaded."""


@dataclass(kw_only=True, eq=False)
class Model(ABC):
    """Base class for response models. Subclasses are dataclasses whose fields define the configurable arguments."""

    seed: int = DEFAULT_SEED
    is_fitted = False

    @classmethod
    def from_arguments(cls, arguments: Mapping[str, Any]) -> Self:
        """Create an unfitted model from config arguments. Raise ValueError on unknown arguments."""
        field_names = [field.name for field in fields(cls)]
        if unknown := sorted(arguments.keys() - field_names):
            raise ValueError(
                f"{cls.__name__} does not take {unknown}; it takes {field_names}"
            )
        return cls(**arguments)

    def fit(
        self, train: DataFrame, val: DataFrame | None = None, run_dir: str | None = None
    ) -> Self:
        """Fit on rows with a finite `value`. Models may write checkpoints and learning curves to `run_dir`."""
        self._fit(train, val, run_dir)
        self.is_fitted = True
        return self

    def predict(self, rows: DataFrame) -> DataFrame:
        """Return all input rows with a `prediction` column, which is null for rows the model cannot score."""
        self._require_fitted()
        return self._predict(rows)

    def save(self, spark: SparkSession, path: str) -> str:
        """Save the model for `load_trained_model` and return a unique save id for use in logs.

        The descriptor is written last, so it acts as a commit marker.
        """
        self._require_fitted()
        registered_names = [
            name for name, model_class in MODELS.items() if model_class is type(self)
        ]
        if not registered_names:
            raise ValueError(
                f"{type(self).__name__} must be registered before it can be saved"
            )
        self._save_state(path)
        descriptor = {
            "model_id": registered_names[0],
            "model_args": asdict(self),
            "save_id": uuid.uuid4().hex,
        }
        files.write_json(spark, f"{path}/{MODEL_FILE}", descriptor)
        return descriptor["save_id"]

    def _require_fitted(self) -> None:
        if not self.is_fitted:
            raise NotFittedError(f"{type(self).__name__} is not fitted yet")

    @abstractmethod
    def _fit(
        self, train: DataFrame, val: DataFrame | None, run_dir: str | None
    ) -> None: ...

    @abstractmethod
    def _predict(self, rows: DataFrame) -> DataFrame: ...

    @abstractmethod
    def _save_state(self, path: str) -> None: ...

    @abstractmethod
    def _load_state(self, spark: SparkSession, path: str) -> None: ...


MODELS: Registry[type[Model]] = Registry("model")


def list_models() -> list[str]:
    """Return the registered model names, excluding preconfigured variants such as 'trees_on_pathways'."""
    return [name for name in MODELS.names() if "_on_" not in name]


def create_model(
    model_id: str, model_args: Mapping[str, Any] | None = None, seed: int = DEFAULT_SEED
) -> Model:
    """Create an unfitted model from its registered name."""
    return MODELS.get(model_id).from_arguments({"seed": seed, **(model_args or {})})


def load_trained_model(spark: SparkSession, path: str) -> Model:
    descriptor = files.read_json(spark, f"{path}/{MODEL_FILE}")
    model = create_model(descriptor["model_id"], descriptor["model_args"])
    model._load_state(spark, path)
    model.is_fitted = True
    return model
