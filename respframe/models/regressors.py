"""Spark ML regressors on fixed features. To add a regressor, subclass `FeatureRegressor` and register it."""

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, fields
from typing import Any, Self

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.models.base import MODELS, Model
from respframe.models.features import (
    FEATURE_COLUMNS,
    FEATURE_KEY,
    FixedFeatures,
    PerturbationVectors,
)
from respframe.operators.joins import join_lookup
from respframe.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
    truncate_lineage,
)
from respframe.sources.embedding_files import load_embedding

_EXAMPLES_PER_TASK = 20_000


@dataclass(kw_only=True, eq=False)
class FeatureRegressor(Model):
    """Base class that fits an estimator on features from a registered gene `embedding` loaded from `data_dir`.

    Rows with identical features are aggregated into one example, labeled with their mean and weighted by row count.
    Under squared error this gives the same fit with far fewer examples. These rows also share one prediction.
    `estimator_args` sets params on the Spark ML estimator, such as `subsamplingRate`; a config can also pass them
    directly as model arguments.
    """

    data_dir: str
    embedding: str = "pathways"
    symbol_prefix: str = "CRISPR-KO_"
    pca_dimensions: int | None = 20
    estimator_args: dict[str, Any] | None = None

    def __post_init__(self) -> None:
        if self.estimator_args:
            self._configured(has_val=False)

    @classmethod
    def from_arguments(cls, arguments: Mapping[str, Any]) -> Self:
        model_args = {
            field.name: arguments[field.name]
            for field in fields(cls)
            if field.name in arguments
        }
        extra_args = {
            name: value for name, value in arguments.items() if name not in model_args
        }
        return cls(
            **model_args
            | {"estimator_args": (model_args.get("estimator_args") or {}) | extra_args}
        )

    @abstractmethod
    def estimator(self, has_val: bool) -> Estimator:
        """Return a regressor that uses the `features`, `label` and `weight` columns.

        Its input includes validation examples, flagged by `is_val`. They are used for training unless the estimator
        holds them out.
        """

    def _configured(self, has_val: bool) -> Estimator:
        estimator = self.estimator(has_val)
        for name, value in (self.estimator_args or {}).items():
            if not estimator.hasParam(name):
                raise ValueError(
                    f"neither {type(self).__name__} nor its {type(estimator).__name__} takes {name!r}"
                )
            estimator.set(estimator.getParam(name), value)
        return estimator

    def _fit(
        self, train: DataFrame, val: DataFrame | None, run_dir: str | None
    ) -> None:
        spark = train.sparkSession
        columns = ["context", "perturbation", "readout", "value"]
        df = train.select(*columns, F.lit(False).alias("is_val"))
        if val is not None:
            df = df.unionByName(val.select(*columns, F.lit(True).alias("is_val")))
        genes = load_embedding(
            spark,
            self.embedding,
            self.data_dir,
            self.symbol_prefix,
            self.pca_dimensions,
        )
        vectors = PerturbationVectors.of(df, genes)
        grouped = vectors.with_key(df).groupBy(*FEATURE_KEY, "is_val")
        n_rows = F.count("*")
        agg_df = grouped.agg(
            (F.sum("value") / n_rows).alias("label"),
            n_rows.cast("double").alias("weight"),
        )
        agg_df, counts = materialize_with_metrics(
            agg_df, n=F.count("*"), n_val=F.count_if("is_val")
        )
        estimator = self._configured(counts["n_val"] > 0)
        holds_out_val = estimator.hasParam(
            "validationIndicatorCol"
        ) and estimator.isSet("validationIndicatorCol")

        fit_df = agg_df.where(~F.col("is_val")) if holds_out_val else agg_df
        self._features = FixedFeatures.fit(fit_df, genes, self.seed)
        self._regressor = PipelineModel(
            [estimator.fit(self._examples(vectors.with_vector(agg_df), counts["n"]))]
        )

    def _examples(self, agg_df: DataFrame, n_examples: int) -> DataFrame:
        keys = ["context", "perturbation_vector", "readout", "is_val"]
        # Estimators sample per partition, so seeded fits need deterministic partitioning and order to be reproducible.
        partitioned_df = agg_df.repartition(
            n_examples // _EXAMPLES_PER_TASK + 1, *keys
        ).sortWithinPartitions(keys)
        examples = self._features.with_symbol_vectors(partitioned_df).dropna(
            subset=list(FEATURE_COLUMNS)
        )
        return truncate_lineage(
            self._features.assembled(examples).select(
                "features", "label", "weight", "is_val"
            )
        )

    def _predict(self, df: DataFrame) -> DataFrame:
        vectors = PerturbationVectors.of(df, self._features.genes)
        keyed_df = vectors.with_key(df)
        # The distinct keys are small but expensive to score, so repartition explicitly to prevent AQE coalescing.
        distinct_keys = (
            keyed_df.select(*FEATURE_KEY)
            .distinct()
            .repartition(get_shuffle_partitions(df.sparkSession))
        )
        features = self._features.assembled(
            self._features.with_symbol_vectors(vectors.with_vector(distinct_keys))
        )
        is_known = (
            F.col("context_vector").isNotNull() & F.col("readout_vector").isNotNull()
        )
        scored = materialize(
            self._regressor.transform(features.where(is_known)).select(
                *FEATURE_KEY, "prediction"
            )
        )
        return join_lookup(keyed_df, scored, FEATURE_KEY).select(
            *df.columns, "prediction"
        )

    def _save_state(self, path: str) -> None:
        self._features.save(f"{path}/features")
        self._regressor.write().overwrite().save(f"{path}/regressor")

    def _load_state(self, spark: SparkSession, path: str) -> None:
        self._features = FixedFeatures.load(spark, f"{path}/features")
        self._regressor = PipelineModel.load(f"{path}/regressor")


@MODELS.register("boosted_trees")
@dataclass(kw_only=True, eq=False)
class BoostedTrees(FeatureRegressor):
    """Gradient-boosted regression trees on fixed features. Validation rows are used for early stopping."""

    iterations: int = 300
    depth: int = 6
    learning_rate: float = 0.25

    def estimator(self, has_val: bool) -> Estimator:
        gbt = GBTRegressor(
            maxIter=self.iterations,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            weightCol="weight",
            validationTol=0.0,
            seed=self.seed,
        )
        return gbt.setValidationIndicatorCol("is_val") if has_val else gbt


@MODELS.register("least_squares")
@dataclass(kw_only=True, eq=False)
class LeastSquares(FeatureRegressor):
    """Linear least squares on fixed features, fitted on both training and validation rows."""

    ridge: float = 0.0

    def estimator(self, has_val: bool) -> Estimator:
        # One-hot contexts and the intercept are collinear, which makes Spark solve the normal equations iteratively.
        # Above 4,096 features it switches to L-BFGS, which keeps the vectors sparse.
        return LinearRegression(
            regParam=self.ridge, weightCol="weight", maxIter=2000, tol=1e-14
        )
