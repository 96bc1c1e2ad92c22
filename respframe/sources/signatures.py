"""Flatten fold-change matrices from compound studies into long-format response rows."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from respframe.files import escape_glob, replace_table
from respframe.functions.numbers import log10_dose, nan_to_null
from respframe.functions.symbols import folder_name
from respframe.operators.joins import join_lookup
from respframe.reporting import log_metrics

LONG_COLUMNS = (
    "sample_id",
    "pos",
    "dataset",
    "context",
    "perturbation",
    "log_dose",
    "time_h",
    "readout",
    "value",
)
LONG_SCHEMA = (
    "sample_id long, pos long, dataset string, context string, perturbation string, log_dose double, time_h double, "
    "readout string, value double, source_file string"
)


def flatten(
    signatures_df: DataFrame,
    panel_genes: DataFrame,
    observation: Observation | None = None,
) -> DataFrame:
    """Explode to one row per sample and gene, dropping samples without a compound and rows with any missing value.

    Infinite values are preserved, since dose 0 has a log dose of negative infinity. `folder` is the sanitized source
    file name. If given, `observation` records the `kept` and `dropped` row counts.
    """
    samples_df = signatures_df.where(F.col("compound_id").isNotNull()).select(
        "sample_id",
        "source_file",
        folder_name("source_file").alias("folder"),
        "panel",
        "logfc",
        *[condition.alias(name) for name, condition in _condition_columns().items()],
        _has_conditions().alias("has_conditions"),
    )
    exploded_df = samples_df.select(
        "*", F.posexplode("logfc").alias("pos", "value")
    ).drop("logfc")
    genes_df = panel_genes.select("panel", "pos", F.col("gene_symbol").alias("readout"))
    is_complete = (
        F.col("has_conditions")
        & F.col("readout").isNotNull()
        & nan_to_null("value").isNotNull()
    )
    long_df = join_lookup(
        exploded_df.withColumn("pos", F.col("pos").cast("long")),
        genes_df,
        ["panel", "pos"],
    ).select(*LONG_COLUMNS, "source_file", "folder", is_complete.alias("is_complete"))
    if observation is not None:
        is_valid = F.col("is_complete")
        long_df = long_df.observe(
            observation,
            F.count_if(is_valid).alias("kept"),
            F.count_if(~is_valid).alias("dropped"),
        )
    return long_df.where("is_complete").drop("is_complete")


def write_long_files(
    signatures_df: DataFrame, panel_genes: DataFrame, path: str
) -> DataFrame:
    """Write the flattened rows as Parquet partitioned by source file, overwriting any existing output."""
    observation = Observation()
    replace_table(
        flatten(signatures_df, panel_genes, observation), path, partition_by=["folder"]
    )
    log_metrics("Flattened rows", observation.get)
    return read_long_files(signatures_df.sparkSession, path)


def read_long_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(LONG_SCHEMA)
        .parquet(escape_glob(path))
        .drop("folder", "increment")
    )


def quality_counts(signatures_df: DataFrame) -> DataFrame:
    """Count the samples and matrix cells that flattening keeps and drops per source file, without exploding arrays."""
    has_compound = F.col("compound_id").isNotNull()
    n_present = F.size(F.filter("logfc", lambda value: nan_to_null(value).isNotNull()))
    n_cells = F.sum(F.when(has_compound, F.size("logfc")).otherwise(0))
    n_valid = F.sum(F.when(_has_conditions(), n_present).otherwise(0))
    return signatures_df.groupBy("source_file").agg(
        F.count("*").alias("n_samples"),
        F.count_if(~has_compound).alias("n_no_compound"),
        n_cells.alias("n_cells"),
        (n_cells - n_valid).alias("n_missing"),
        n_valid.alias("n_kept"),
    )


def _condition_columns() -> dict[str, Column]:
    """Return a sample's experimental condition columns keyed by standard name, with missing values as null."""
    return {
        "dataset": F.col("dataset"),
        "context": F.col("cell_type"),
        "perturbation": F.col("compound_id"),
        "log_dose": log10_dose(nan_to_null("dose_um")),
        "time_h": nan_to_null("time_h"),
    }


def _has_conditions() -> Column:
    return reduce(
        and_, [condition.isNotNull() for condition in _condition_columns().values()]
    )
