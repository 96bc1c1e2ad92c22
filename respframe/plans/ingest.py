"""Jobs that convert raw experiment matrices to long-format response rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.operators import counts
from respframe.operators.matrix import Matrix
from respframe.operators.preprocessing import (
    raw_rows,
    replicate_means,
    replicate_medians,
)
from respframe.reporting import log_metrics
from respframe.session import materialize, scratch_folder, repartition_small_scan
from respframe.sources import bead_assay, cell_screen, signatures, studies
from respframe.sources.annotations import build_symbol_mapping
from respframe.sources.contexts import ContextCache, ContextRegistry, Study
from respframe.sources.tables import read_table


def flatten_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fold-change matrices in long format, one row per sample and gene, and return the rows."""
    signatures_df = read_table(spark, data_dir, "signatures")
    genes_df = read_table(spark, data_dir, "panel_genes")
    long_df = signatures.write_long_files(
        repartition_small_scan(signatures_df, "sample_id"),
        genes_df,
        scratch_folder(spark, "long"),
    )
    return long_df.select(*signatures.LONG_COLUMNS)


def signature_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples and matrix entries kept or dropped during flattening, per source file."""
    return signatures.quality_counts(read_table(spark, data_dir, "signatures"))


def strict_assay_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bead-assay signature passes the strict quality filter, with the reason if rejected."""
    return bead_assay.judge_signatures(*_read_assay_tables(spark, data_dir)).select(
        "sig_id", "assay", "verdict"
    )


def assay_context_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bead assay's cell lines and register those with enough high-quality signatures as contexts."""
    contexts_df = materialize(
        studies.assay_contexts(*_read_assay_tables(spark, data_dir))
    )
    registry = ContextRegistry()
    studies.register_assay_contexts(registry, data_dir, contexts_df)
    log_metrics(
        "Registered contexts",
        {name: registry.describe(name) for name in registry.names()},
    )
    return contexts_df


def ingest_compound_assay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the compound assay per cell line as replicate means with split labels.

    Only high-quality signatures and landmark genes are included.
    """
    return _cached_rows(spark, studies.assay_study(spark, data_dir, "compound"))


def ingest_knockout_assay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the knockout assay per cell line, using untreated signatures as the control."""
    return _cached_rows(spark, studies.assay_study(spark, data_dir, "knockout"))


def ingest_cell_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the single-cell screen per cell line as mean z-scores per knockdown, with split labels."""
    return _cached_rows(spark, studies.cell_study(spark, data_dir))


def ingest_growth_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the growth screen per cell line as standardised viability per gene pair, with split labels."""
    return _cached_rows(spark, studies.growth_study(spark, data_dir))


def preprocess_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache molecule counts as mean log expression of each cell line's highly variable genes, with split labels."""
    return _cached_rows(spark, studies.cell_study(spark, data_dir, counts=True))


def raw_cell_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-cell z-scores in long format with standardised names, without aggregating replicates."""
    long_df = raw_rows(
        cell_screen.with_standard_names(_read_zscore_matrix(spark, data_dir))
    )
    return long_df.select(
        "cell_id", "pos", "context", "perturbation", "readout", "value"
    )


def replicate_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each knockdown's cells using exact medians, which are robust to outliers."""
    medians_df = replicate_medians(
        cell_screen.with_standard_names(_read_zscore_matrix(spark, data_dir))
    )
    return medians_df.withColumnRenamed("n_samples", "n_cells")


def rename_screen_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the screen's gene symbols before averaging, so replicates with old and new symbols are merged."""
    renamed_matrix = _read_zscore_matrix(spark, data_dir).renamed(
        build_symbol_mapping(read_table(spark, data_dir, "annotation_lines"))
    )
    means_df = replicate_means(renamed_matrix).select(
        "context", "perturbation", "readout", "n_samples", "value"
    )
    return means_df.toDF("cell_line", "target", "readout", "n_cells", "value")


def normalize_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise counts for sequencing depth within each cell line and log-transform them."""
    cells_df = read_table(spark, data_dir, "cells").select(
        "cell_id", F.col("cell_line").alias("context"), "counts"
    )
    return counts.normalize_counts(cells_df).drop("context")


def variable_readouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each gene's variability per cell line against genes of similar expression, and flag the top 5,000."""
    matrix = cell_screen.count_matrix(
        read_table(spark, data_dir, "cells"), read_table(spark, data_dir, "panel_genes")
    )
    scores_df = counts.variable_readouts(
        matrix.samples, counts.normalize_counts(matrix.samples), matrix.readouts
    )
    return scores_df.withColumnRenamed("context", "cell_line")


def _read_assay_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("assay_matrix", "assay_info")
    ]


def _read_zscore_matrix(spark: SparkSession, data_dir: str) -> Matrix:
    return cell_screen.zscore_matrix(
        read_table(spark, data_dir, "cells"), read_table(spark, data_dir, "panel_genes")
    )


def _cached_rows(spark: SparkSession, study: Study) -> DataFrame:
    cached_df = ContextCache(spark, scratch_folder(spark, "contexts")).load(study)
    return cached_df.select("context", "perturbation", "readout", "value", "split")
