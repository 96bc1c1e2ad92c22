"""Fixed features for regressors that cannot learn their own symbol embeddings.

Features are Spark ML vectors that preserve the sparsity of their source, so the cost per row does not depend on the
number of contexts or the dimension of a sparse embedding.
"""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.functions.draws import seeded_uniform
from respframe.functions.vectors import one_hot, sparse_vector
from respframe.operators.embeddings import Embedding
from respframe.operators.joins import join_lookup
from respframe.operators.ordering import with_sorted_position
from respframe.operators.sparse_embeddings import SparseEmbedding
from respframe.schema import DEFAULT_SEED
from respframe.session import materialize, materialize_with_metrics

READOUT_WIDTH = 20
FEATURE_COLUMNS = ("context_vector", "perturbation_vector", "readout_vector")
# Rows with the same values in these columns have identical features.
FEATURE_KEY = ("context", "_vector_key", "readout")
_SHAPE_FILE = "shape.json"


@dataclass(frozen=True)
class PerturbationVectors:
    """Lookup table mapping each perturbation to its pooled vector and a hash key of that vector.

    All perturbations missing from the embedding share the same vector. Rows can be aggregated by the key first, so
    that vectors only need to be joined to the aggregated rows.
    """

    table: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, genes: Embedding | SparseEmbedding
    ) -> "PerturbationVectors":
        pooled = genes.mean_vectors(df.select("perturbation").distinct())
        key = F.unhex(F.md5(F.to_json(F.unwrap_udt("vector")))).alias("_vector_key")
        return cls(
            materialize(
                pooled.select(
                    "perturbation", key, F.col("vector").alias("perturbation_vector")
                )
            )
        )

    def with_key(self, df: DataFrame) -> DataFrame:
        """Add `_vector_key`, which is empty for rows without a perturbation."""
        keyed_df = join_lookup(
            df, self.table.select("perturbation", "_vector_key"), "perturbation"
        )
        return keyed_df.withColumn("_vector_key", F.coalesce("_vector_key", F.lit(b"")))

    def with_vector(self, keyed_df: DataFrame) -> DataFrame:
        """Add `perturbation_vector` by joining on `_vector_key`."""
        return join_lookup(
            keyed_df,
            materialize(self.table.drop("perturbation").distinct()),
            "_vector_key",
        )


@dataclass(frozen=True)
class FixedFeatures:
    """A one-hot context, the mean gene embedding of the perturbation's components and a random readout vector."""

    contexts: DataFrame
    genes: Embedding | SparseEmbedding
    readouts: DataFrame
    widths: tuple[int, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, genes: Embedding | SparseEmbedding, seed: int = DEFAULT_SEED
    ) -> "FixedFeatures":
        """Build feature vectors for the distinct contexts and readouts in `df`."""
        is_context = F.col("kind") == "context"
        symbols, counts = materialize_with_metrics(
            df.unpivot([], ["context", "readout"], "kind", "symbol").distinct(),
            n_contexts=F.count_if(is_context),
        )
        indexed = with_sorted_position(symbols.where(is_context), "place", ["symbol"])
        contexts = indexed.select("symbol", one_hot("place", counts["n_contexts"]))
        noise = F.array(
            [
                2 * seeded_uniform(seed, f"readout vector {i}", "symbol") - 1
                for i in range(READOUT_WIDTH)
            ]
        )
        return cls(
            materialize(contexts.toDF("context", "context_vector")),
            genes,
            symbols.where(~is_context)
            .select("symbol", array_to_vector(noise))
            .toDF("readout", "readout_vector"),
            (counts["n_contexts"], genes.width(), READOUT_WIDTH),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FixedFeatures":
        shape = files.read_json(spark, f"{path}/{_SHAPE_FILE}")
        genes = (SparseEmbedding if shape["is_sparse"] else Embedding).load(
            spark, f"{path}/embedding"
        )
        contexts, readouts = (
            spark.read.parquet(files.escape_glob(f"{path}/{name}"))
            for name in ("contexts", "readouts")
        )
        return cls(contexts, genes, readouts, tuple(shape["widths"]))

    def save(self, path: str) -> None:
        files.replace_table(self.contexts, f"{path}/contexts")
        files.replace_table(self.readouts, f"{path}/readouts")
        self.genes.save(f"{path}/embedding")
        shape = {
            "widths": self.widths,
            "is_sparse": isinstance(self.genes, SparseEmbedding),
        }
        files.write_json(self.contexts.sparkSession, f"{path}/{_SHAPE_FILE}", shape)

    def with_perturbation_vector(self, df: DataFrame) -> DataFrame:
        """Add `perturbation_vector`, pooled once per perturbation. The control and unknown components map to zeros."""
        pooled = self.genes.mean_vectors(df.select("perturbation").distinct())
        return join_lookup(
            df,
            materialize(pooled.withColumnRenamed("vector", "perturbation_vector")),
            "perturbation",
        )

    def with_symbol_vectors(self, df: DataFrame) -> DataFrame:
        """Add `context_vector` and `readout_vector`, which are null for symbols not seen during fitting."""
        return join_lookup(
            join_lookup(df, self.contexts, "context"), self.readouts, "readout"
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        return self.with_symbol_vectors(self.with_perturbation_vector(df))

    def assembled(self, df: DataFrame) -> DataFrame:
        """Concatenate the three feature vectors into a `features` column, replacing null vectors with zeros."""
        inputs = {
            f"_{name}": (name, width)
            for name, width in zip(FEATURE_COLUMNS, self.widths)
        }
        filled = [
            F.coalesce(name, sparse_vector(width, F.array(), F.array())).alias(
                temp_col, metadata=_size_hint(width)
            )
            for temp_col, (name, width) in inputs.items()
        ]
        assembled = VectorAssembler(
            inputCols=list(inputs), outputCol="features"
        ).transform(df.select("*", *filled))
        # Replace VectorAssembler's per-element schema metadata, which would otherwise be serialized with every task.
        return assembled.drop(*inputs).withMetadata(
            "features", _size_hint(sum(self.widths))
        )


def _size_hint(width: int) -> dict:
    return {"ml_attr": {"num_attrs": width}}
