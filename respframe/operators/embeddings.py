"""Embedding tables that map each symbol to a vector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe import files
from respframe.functions.symbols import with_prefix
from respframe.functions.vectors import all_finite, collect_ordered, pool, zeros
from respframe.operators import pca
from respframe.operators.joins import join_lookup, replace_values
from respframe.operators.ordering import with_sorted_position
from respframe.operators.vocabulary import Vocabulary, explode_perturbation_components
from respframe.operators.wide_pca import principal_scores
from respframe.reporting import log_metrics
from respframe.schema import CONTROL
from respframe.session import materialize


@dataclass(frozen=True)
class Embedding:
    """`table` has one row per `symbol` with a float `vector`; `dimensions` holds the dimension names, if known.

    Loaders may add `origin` (the row order in the source) and `n_lines` (the number of source lines per row).
    """

    table: DataFrame
    dimensions: Sequence[str] | None = None

    @classmethod
    def of_scores(cls, table: DataFrame, n_dimensions: int) -> "Embedding":
        """Create an embedding from PCA scores, with the control vector set to zero."""
        return cls(table, [f"PCA_{i}" for i in range(n_dimensions)]).with_zero_control()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Embedding":
        return cls(spark.read.parquet(files.escape_glob(f"{path}/table")))

    def save(self, path: str) -> None:
        """Write the symbols and their vectors."""
        files.replace_table(self.table.select("symbol", "vector"), f"{path}/table")

    def width(self) -> int:
        return self.table.agg(F.max(F.size("vector"))).first()[0] or 0

    def materialized(self) -> "Embedding":
        return replace(self, table=materialize(self.table))

    def verified(self) -> "Embedding":
        """The embedding, computed once. Fails on missing or repeated symbols and on missing or uneven vectors."""
        table = materialize(self.table)
        error_counts = table.agg(
            *symbol_error_counts(),
            F.count_if(~all_finite("vector")).alias(
                "vectors with missing or non-finite values"
            ),
            (F.max(F.size("vector")) - F.min(F.size("vector"))).alias(
                "difference in vector length"
            ),
        )
        raise_if_invalid(error_counts.first().asDict())
        return replace(self, table=table)

    def prefixed(self, prefix: str) -> "Embedding":
        """Prefix gene symbols to form perturbation symbols, e.g. 'A' becomes 'CRISPR-KO_A'."""
        return replace(
            self, table=self.table.withColumn("symbol", with_prefix("symbol", prefix))
        )

    def with_zero_control(self) -> "Embedding":
        """Set the control vector, if present, to all zeros, since it represents no treatment."""
        vector = F.col("vector").cast("array<float>")
        zeroed = F.when(
            F.col("symbol") == CONTROL, zeros(F.size(vector), "float")
        ).otherwise(vector)
        return replace(self, table=self.table.withColumn("vector", zeroed))

    def renamed(self, mapping: DataFrame) -> "Embedding":
        """Rename symbols using an (old, new) mapping and add `old_symbol`. On collision, keep the first row."""
        return replace(self, table=rename_symbols(self.table, mapping))

    def reduced(self, n_dimensions: int) -> "Embedding":
        """Standardise the dimensions and reduce them with PCA. The control vector is set to zero."""
        if self.width() > pca.MAX_WIDTH:
            entries = self.verified().table.select(
                "symbol", F.posexplode("vector").alias("dimension", "value")
            )
            table = principal_scores(
                self.table, entries.where(F.col("value") != 0), n_dimensions
            )
        else:
            axes = pca.fit_axes(self.table, n_dimensions)
            table = (
                self.table
                if axes is None
                else self.table.withColumn("vector", pca.scores(axes))
            )
        return Embedding.of_scores(table, n_dimensions)

    def mean_vectors(self, perturbations: DataFrame) -> DataFrame:
        """Mean-pool each distinct perturbation's components into a Spark ML `vector`, using zeros for unknown ones."""
        zero_vector = zeros(
            self.table.select(F.max(F.size("vector"))).scalar(), "float"
        )
        pooled = pool_components(perturbations, self.table, zero_vector, ["mean"])
        return pooled.select(
            "perturbation", array_to_vector("mean_vector").alias("vector")
        )

    def numbered(self) -> DataFrame:
        """Return the table with `row_no`, numbering the control first and the other symbols in sorted order."""
        return with_sorted_position(
            self.table, "row_no", [F.col("symbol") != CONTROL, "symbol"]
        )

    def encoded(self, vocabulary: Vocabulary, strict: bool = False) -> DataFrame:
        """Return vectors by perturbation code. Drop out-of-vocabulary symbols and log a count, or raise if `strict`."""
        with_codes = self.table.join(vocabulary.of("perturbation"), "symbol", "left")
        n_unknown = with_codes.where(F.col("code").isNull()).count()
        log_metrics("Embedding symbols outside the vocabulary", {"left_out": n_unknown})
        if strict and n_unknown:
            raise ValueError(
                f"{n_unknown} symbols of the embedding are outside the vocabulary"
            )
        return with_codes.where(F.col("code").isNotNull()).select(
            "code", "symbol", "vector"
        )


def symbol_error_counts() -> list[Column]:
    """Return aggregate expressions that count null and duplicate symbols."""
    n_duplicates = F.count("symbol") - F.count_distinct("symbol")
    return [
        F.count_if(F.col("symbol").isNull()).alias("missing symbols"),
        n_duplicates.alias("repeated symbols"),
    ]


def raise_if_invalid(error_counts: Mapping[str, int | None]) -> None:
    if errors := {check: count for check, count in error_counts.items() if count}:
        raise ValueError(f"invalid embedding: {errors}")


def rename_symbols(table: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rename symbols using an (old, new) mapping and deduplicate them, keeping the original in `old_symbol`."""
    df = table.withColumn("old_symbol", F.col("symbol"))
    if "origin" not in df.columns:
        df = df.withColumn("origin", F.col("symbol"))
    return deduplicate_symbols(replace_values(df, "symbol", mapping))


def deduplicate_symbols(df: DataFrame) -> DataFrame:
    """Keep the row with the lowest `origin` per symbol, with the symbol's total source line count in `n_lines`."""
    other_cols = [name for name in df.columns if name not in ("symbol", "n_lines")]
    n_lines = F.sum("n_lines") if "n_lines" in df.columns else F.count("*")
    deduplicated = df.groupBy("symbol").agg(
        F.min_by(F.struct(other_cols), "origin").alias("first"),
        n_lines.alias("n_lines"),
    )
    return deduplicated.select("symbol", "first.*", "n_lines")


def pool_components(
    perturbations: DataFrame,
    vectors: DataFrame,
    default: Column,
    poolings: Sequence[str],
) -> DataFrame:
    """Pool each perturbation's component vectors from a (symbol, vector) table. `perturbation` must be unique.

    Returns `n_pieces`, `n_unknown` and one column per pooling method, such as `mean_vector`. Unknown components use
    the `default` vector. Components are pooled in symbol order, so 'A+B' and 'B+A' give bitwise identical results.
    """
    components = join_lookup(
        explode_perturbation_components(perturbations.select("perturbation")),
        vectors.select("symbol", "vector"),
        "symbol",
    )
    grouped = components.groupBy("perturbation").agg(
        F.count("*").alias("n_pieces"),
        F.count_if(F.col("vector").isNull()).alias("n_unknown"),
        collect_ordered(F.coalesce("vector", default), "symbol").alias("vectors"),
    )
    return grouped.withColumns(
        {f"{pooling}_vector": pool("vectors", pooling) for pooling in poolings}
    ).drop("vectors")
