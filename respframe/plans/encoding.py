"""Jobs that build vocabularies, encode rows as model input and profile the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from respframe.experiments.exports import (
    EXPORTED_KINDS,
    describe_symbols,
    write_symbol_info,
)
from respframe.functions.vectors import collect_ordered
from respframe.models.ensembles import compare_vocabularies
from respframe.operators import profiling
from respframe.operators.vocabulary import (
    CODE_COLUMNS,
    Census,
    Vocabulary,
    finite_inputs,
    symbol_counts,
    with_control,
)
from respframe.plans.inputs import (
    labelled_rows,
    filter_splits,
    responses,
    load_saved_network,
)
from respframe.plans.storage import shard_catalog
from respframe.schema import COVARIATES, SYMBOL_KINDS
from respframe.session import materialize, scratch_folder
from respframe.sources.contexts import ContextRegistry
from respframe.sources.studies import gene_names, register_cell_contexts
from respframe.sources.tables import read_table


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign codes to all datasets, contexts, perturbation components and readouts. The control is perturbation 0."""
    return Vocabulary.from_rows(responses(spark, data_dir)).verify().table


def vocabulary_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shard catalog and build the training vocabulary using only the catalog."""
    return Vocabulary.from_catalog(
        filter_splits(shard_catalog(spark, data_dir), "train")
    ).table


def encode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the labelled rows with the training vocabulary and convert numeric inputs to finite 32-bit floats."""
    labelled_df = labelled_rows(spark, data_dir)
    symbol_stats = Census.of(labelled_df, "split")
    vocabulary = Vocabulary.from_rows(*symbol_stats.where(F.col("split") == "train"))
    encoded_df = labelled_df.transform(
        vocabulary.encode, census=symbol_stats
    ).transform(finite_inputs)
    return encoded_df.select("row_id", "split", *CODE_COLUMNS, *COVARIATES, "value")


def encode_context_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the single-cell contexts as one matrix with current gene names and split labels, then encode it."""
    registry = ContextRegistry(gene_names(spark, data_dir))
    contexts = register_cell_contexts(registry, spark, data_dir)
    matrix = registry.matrix(contexts, rename_genes=True).encoded()
    readout_codes = materialize(
        matrix.readouts.agg(collect_ordered("readout_code", "pos").alias("codes"))
    ).scalar()
    label_cols = [
        "context",
        "perturbation",
        "context_code",
        "perturbation_codes",
        readout_codes.alias("readout_codes"),
    ]
    return matrix.samples.select(
        "cell_id", *label_cols, F.col("values").alias("zscores"), "split"
    )


def decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the responses through a saved network's vocabulary to show what its encoding preserves."""
    vocabulary = load_saved_network(spark, data_dir).vocabulary
    input_df = responses(spark, data_dir).select(
        "row_id", *SYMBOL_KINDS, F.col("perturbation").alias("original")
    )
    decoded_df = vocabulary.decode(vocabulary.encode(input_df))
    return decoded_df.select(
        "row_id",
        *SYMBOL_KINDS,
        (F.col("perturbation") == F.col("original")).alias("lossless")
    )


def unknown_symbols_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the out-of-vocabulary symbols for a saved network, with the number of affected rows."""
    return load_saved_network(spark, data_dir).vocabulary.unknown_symbols(
        responses(spark, data_dir)
    )


def compare_model_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all trials of each saved model share the same vocabulary, as required for ensembling."""
    return compare_vocabularies(read_table(spark, data_dir, "model_weights"))


def export_symbol_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export context, perturbation and readout metadata as one CSV table per symbol kind."""
    metadata_df = materialize(
        describe_symbols(
            with_control(symbol_counts(responses(spark, data_dir), EXPORTED_KINDS))
        )
    )
    write_symbol_info(metadata_df, scratch_folder(spark, "symbols"))
    return metadata_df


def approx_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sizes of the vocabularies and of the split table, per dataset and overall."""
    return profiling.estimate_symbol_counts(responses(spark, data_dir))


def approx_replicate_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians per context, perturbation and readout. Scales to very large control groups."""
    return profiling.estimate_replicate_medians(responses(spark, data_dir))
